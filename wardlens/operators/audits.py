"""Data-quality audits of raw admissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions import parse_mdy_date
from wardlens.schema import VISIT_KEY


def duplicate_audit(df: DataFrame, key: str = "hospital", visit_key=tuple(VISIT_KEY)) -> DataFrame:
    """(key, raw_rows, distinct_rows, visits) per value of key.

    Three aggregations, each collapsing the previous: rows to distinct rows
    with their multiplicity, distinct rows to visits, visits to the key.
    The key must be part of the visit key.
    """
    visit_key = list(visit_key)
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    visits = rows.groupBy(*visit_key).agg(
        F.sum("_copies").alias("_raw"), F.count(F.lit(1)).alias("_distinct")
    )
    return visits.groupBy(key).agg(
        F.sum("_raw").cast("bigint").alias("raw_rows"),
        F.sum("_distinct").cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("visits"),
    )


def date_quality_audit(df: DataFrame, key: str = "hospital") -> DataFrame:
    """Per key: rows, missing and unparseable admission and discharge texts,
    and stays whose discharge precedes admission."""
    adm, dis = F.col("date_of_admission"), F.col("discharge_date")
    adm_d, dis_d = parse_mdy_date(adm), parse_mdy_date(dis)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(adm.isNull()).alias("admission_missing"),
        F.count_if(adm.isNotNull() & adm_d.isNull()).alias("admission_unparsed"),
        F.count_if(dis.isNull()).alias("discharge_missing"),
        F.count_if(dis.isNotNull() & dis_d.isNull()).alias("discharge_unparsed"),
        F.count_if(dis_d < adm_d).alias("negative_stays"),
    )
