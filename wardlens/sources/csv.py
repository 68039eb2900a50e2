"""Admission records from CSV files with a header row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.schema import RAW_SCHEMA


def snake_name(header: str) -> str:
    """Canonical column name of a source header: lower case, underscores."""
    return header.strip().lstrip("\ufeff").replace(" ", "_").lower()


def normalize_headers(df: DataFrame, style: str = "snake") -> DataFrame:
    """Rename every column.

    'underscore' replaces each space by an underscore and keeps case;
    'snake' also lower-cases; 'title' turns underscores into spaces and
    capitalises each word.
    """
    if style == "underscore":
        names = [c.replace(" ", "_") for c in df.columns]
    elif style == "snake":
        names = [snake_name(c) for c in df.columns]
    elif style == "title":
        names = [" ".join(w[:1].upper() + w[1:].lower() for w in c.replace("_", " ").split(" "))
                 for c in df.columns]
    else:
        raise ValueError(f"unknown header style {style!r}")
    return df.toDF(*names)


def read_admissions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read admission CSV files with a header row into the raw schema.

    Headers are matched to columns by name, ignoring case and treating spaces
    as underscores: columns may come in any order, missing ones are null and
    others are left out. Values that don't fit their column's type are null.
    Files read together must share one header; others raise an error.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("enforceSchema", False)
    rows = normalize_headers(reader.csv(path), "snake")
    return rows.select(
        [
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).try_cast(f.dataType).alias(f.name)
            for f in RAW_SCHEMA.fields
        ]
    )
