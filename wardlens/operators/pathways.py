"""What a patient's stays say about each other: returns after a discharge and moves between hospitals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.schema import PATIENT_KEY


def known(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows without a null in the given columns."""
    return df.dropna(subset=list(columns))


def days_since_discharge(stays: DataFrame, patient: Sequence[str] = PATIENT_KEY, within: int = 30) -> DataFrame:
    """Stays with days_since_discharge and readmitted, from the same patient's earlier stays.

    Only stays admitted on an earlier day count, and only if they ended after
    they began and by the day of this admission. Admissions and discharges
    are reduced to one event per patient and day; a running maximum over a
    patient's days then gives the latest discharge before each admission, so
    stays are never paired. Without a patient or admission date both are null.
    """
    keys = list(patient)
    rows = known(stays, [*keys, "date_of_admission"])
    admitted, discharged = F.col("date_of_admission"), F.col("discharge_date")
    events = rows.select(*keys, admitted.alias("_day"), F.lit(False).alias("_end"), F.lit(False).alias("_longer")).union(
        rows.where(discharged >= admitted).select(*keys, discharged, F.lit(True), discharged > admitted)
    )
    days = events.groupBy(*keys, "_day").agg(F.max("_end").alias("_end"), F.max("_longer").alias("_longer"))
    before = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.max(F.when(F.col("_end"), F.col("_day"))).over(before)
    # A stay that ends today counts for today's admissions only if it began on an earlier day.
    days = days.withColumn("_last", F.when(F.col("_longer"), F.col("_day")).otherwise(earlier))
    since = days.select(*keys, F.col("_day").alias("date_of_admission"), F.datediff("_day", "_last").alias("days_since_discharge"), F.lit(True).alias("_known"))
    return stays.join(since, [*keys, "date_of_admission"], "left").withColumn(
        "readmitted", F.when(F.col("_known"), F.coalesce(F.col("days_since_discharge") <= within, F.lit(False)))
    ).drop("_known")


def patient_flow(stays: DataFrame, patient: Sequence[str] = PATIENT_KEY, within: int = 30) -> DataFrame:
    """(from_hospital, to_hospital, moves, patients, mean_gap) of stays that begin soon after the patient's stay before.

    Repeated stays count once. Moves are added up per patient first, so distinct patients are counted without sets.
    """
    keys = list(patient)
    rows = known(stays, [*keys, "hospital", "date_of_admission"]).select(*keys, "date_of_admission", "discharge_date", "hospital").distinct()
    order = Window.partitionBy(*keys).orderBy("date_of_admission", F.asc_nulls_last("discharge_date"), "hospital")
    then = F.lead(F.struct("date_of_admission", "hospital")).over(order)
    moves = rows.withColumn("_next", then).withColumn("_gap", F.datediff("_next.date_of_admission", "discharge_date")).where(F.col("_gap").between(0, within))
    edge = [F.col("hospital").alias("from_hospital"), F.col("_next.hospital").alias("to_hospital")]
    by_patient = moves.groupBy(*edge, *keys).agg(F.count("*").alias("_moves"), F.sum("_gap").alias("_days"))
    return by_patient.groupBy("from_hospital", "to_hospital").agg(
        F.sum("_moves").alias("moves"), F.count("*").alias("patients"), (F.sum("_days") / F.sum("_moves")).alias("mean_gap")
    )
