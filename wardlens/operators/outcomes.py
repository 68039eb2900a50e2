"""Comparisons that allow for who was treated and for stays that have not ended."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions import parse_mdy_date
from wardlens.operators.pathways import known
from wardlens.plans.workspace import stored


def discharge_curve(visits: DataFrame, group: str = "medical_condition") -> DataFrame:
    """(group, days, at_risk, discharged, still_in): the Kaplan-Meier estimate of who is still in hospital.

    Takes raw visits, whose date texts are parsed here. A stay without a discharge text is still open on the latest
    date of all. Stays with an unreadable discharge, or one before admission, are left out. Rows are counted per
    group and dates first; from then on the work depends on the number of days.
    """
    admitted, discharged = parse_mdy_date("date_of_admission"), parse_mdy_date("discharge_date")
    rows = known(visits, [group]).select(group, admitted.alias("a"), discharged.alias("d"), F.col("discharge_date").isNull().alias("open"))
    counts = stored(rows.where("a is not null").groupBy(group, "a", "d", "open").agg(F.count("*").alias("n")))
    as_of = counts.agg(F.max(F.greatest("a", "d")).alias("as_of"))
    stays = counts.where("open or d >= a").join(F.broadcast(as_of)).withColumn("days", F.datediff(F.coalesce("d", "as_of"), "a"))
    days = stays.groupBy(group, "days").agg(F.sum("n").alias("all"), F.sum(F.when(~F.col("open"), F.col("n")).otherwise(0)).alias("discharged"))
    longest_first, shortest_first = Window.partitionBy(group).orderBy(F.desc("days")), Window.partitionBy(group).orderBy("days")
    days = days.withColumn("at_risk", F.sum("all").over(longest_first)).where("discharged > 0")
    stay_on = 1 - F.col("discharged") / F.col("at_risk")
    # A product as a sum of logarithms; only the last factor can be 0, when nobody is left.
    product = F.exp(F.sum(F.when(stay_on > 0, F.ln(stay_on)).otherwise(0.0)).over(shortest_first))
    return days.select(group, "days", "at_risk", "discharged", F.when(stay_on > 0, product).otherwise(0.0).alias("still_in"))


def age_band(age: str = "age") -> Column:
    """Ten-year age band: the age divided by 10, rounded down."""
    return F.floor(F.col(age) / 10)


def adjusted_mortality(visits: DataFrame) -> DataFrame:
    """(hospital, admissions, deaths, expected_deaths, ratio), expected from the hospital's mix of patients.

    Every stratum of condition, gender and age band has one death rate over all hospitals. Only counts per hospital
    and stratum are joined with these rates.
    """
    stratum = ["medical_condition", "gender", "band"]
    rows = known(visits, ["medical_condition", "gender", "age"]).withColumn("band", age_band())
    died = F.count_if(F.col("survived") == "No")
    counts = stored(rows.groupBy("hospital", *stratum).agg(F.count("*").alias("n"), died.alias("deaths")))
    rates = counts.groupBy(*stratum).agg((F.sum("deaths") / F.sum("n")).alias("rate"))
    table = counts.join(rates, stratum).groupBy("hospital").agg(
        F.sum("n").alias("admissions"), F.sum("deaths").alias("deaths"), F.sum(F.col("n") * F.col("rate")).alias("expected_deaths")
    )
    return table.withColumn("ratio", F.try_divide("deaths", "expected_deaths"))


def treatment_comparison(visits: DataFrame) -> DataFrame:
    """Mantel-Haenszel odds ratios of success and survival for every two treatments of a condition.

    Treatments are compared within strata of the same hospital, gender and age band. Rows are counted per stratum and
    treatment before treatments meet, so a stratum's pairs depend on its few treatments, not on its visits.
    """
    stratum = ["medical_condition", "hospital", "gender", "band"]
    rows = known(visits, [*stratum[:3], "age", "treatment"]).withColumn("band", age_band())
    good = {"success": F.col("test_results") == "Normal", "survival": F.col("survived") == "Yes"}
    counts = stored(rows.groupBy(*stratum, "treatment").agg(F.count("*").alias("visits"), *(F.count_if(v).alias(k) for k, v in good.items())))
    side = lambda s: counts.select(*stratum, *(F.col(c).alias(f"{c}_{s}") for c in ("treatment", "visits", *good)))
    pairs = side("a").join(side("b"), stratum).where("treatment_a < treatment_b").withColumn("n", F.col("visits_a") + F.col("visits_b"))

    def odds_ratio(what: str) -> Column:
        weight = lambda x, y: F.sum(F.col(f"{what}_{x}") * (F.col(f"visits_{y}") - F.col(f"{what}_{y}")) / F.col("n"))
        return F.try_divide(weight("a", "b"), weight("b", "a")).alias(f"{what}_ratio")

    return pairs.groupBy("medical_condition", "treatment_a", "treatment_b").agg(
        F.sum("visits_a").alias("visits_a"), F.sum("visits_b").alias("visits_b"), odds_ratio("success"), odds_ratio("survival")
    )
