"""Parquet tables of admission data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.schema import FEED_SCHEMA, RAW_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    """Path of table `name` stored as `<base_dir>/<name>.parquet`."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns in order, cast to its types.

    Columns missing from df become typed nulls, so files written by older
    exports (without treatment, say) still read.
    """
    present = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_admissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw admissions table with the 17 source columns."""
    return conform(read_table(spark, base_dir, "admissions"), RAW_SCHEMA)


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The admission message feed as a batch table."""
    return conform(read_table(spark, base_dir, "admission_feed"), FEED_SCHEMA)


def read_selections(spark: SparkSession, base_dir: str, dashboard: str) -> DataFrame:
    """Saved cohort selections of one dashboard."""
    return read_table(spark, base_dir, "cohort_selections").where(F.col("dashboard") == dashboard)
