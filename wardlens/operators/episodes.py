"""Care episodes: chains of stays of one patient with short gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.schema import PATIENT_KEY


def stay_end(admission: str = "date_of_admission", discharge: str = "discharge_date"):
    """The discharge date when known and not before admission, else the admission date."""
    a, d = F.col(admission), F.col(discharge)
    return F.when(d.isNotNull() & (d >= a), d).otherwise(a)


def patient_episodes(df: DataFrame, gap_days: int = 30, patient: Sequence[str] = PATIENT_KEY) -> DataFrame:
    """(patient..., episode_no, first_admission, last_end, stays).

    Taking a patient's stays by admission date, a stay joins the open episode
    when it starts at most gap_days after the latest end of the stays already
    in it, else it opens the next episode. The latest end of everything
    before a stay equals the open episode's latest end, so a running maximum
    decides each break. Stays sharing an admission date always share an
    episode, so they are collapsed first; the result cannot depend on their
    order.
    """
    keys = list(patient)
    src = df.where(F.col("date_of_admission").isNotNull())
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    days = src.groupBy(*keys, "date_of_admission").agg(
        F.max(stay_end()).alias("_end"), F.count(F.lit(1)).alias("_stays")
    )
    w = Window.partitionBy(*keys).orderBy("date_of_admission")
    prior_end = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(prior_end.isNull() | (F.datediff("date_of_admission", prior_end) > gap_days), 1).otherwise(0)
    flagged = days.withColumn("_open", opens)
    numbered = flagged.withColumn(
        "episode_no", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return numbered.groupBy(*keys, "episode_no").agg(
        F.min("date_of_admission").alias("first_admission"),
        F.max("_end").alias("last_end"),
        F.sum("_stays").cast("bigint").alias("stays"),
    )
