"""Reports: many statistics over one cleaned table.

Each report cleans its input once (a stored snapshot), then derives every
section from that copy. Sections are DataFrames; `write_sections` stores the
side sections as Parquet, running several Spark jobs at once.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators import distributions as dist
from wardlens.operators import grouped, profiling
from wardlens.operators.cohorts import facet_values, preview_per_group
from wardlens.schema import FACETS, HISTOGRAM_MEASURES

CONDITION = "medical_condition"
REPORT_MEASURES = [
    "admissions", "mean_stay", "readmission_rate", "mortality_rate",
    "survival_rate", "success_rate", "survivors",
]


def by_condition(df: DataFrame, measures=REPORT_MEASURES, keys=(), drop_null=False) -> DataFrame:
    """All condition measures in a single aggregation."""
    return grouped.group_agg(df, [*keys, CONDITION], grouped.outcome_measures(measures), drop_null_keys=drop_null)


def stay_trend(df: DataFrame, keys=()) -> DataFrame:
    """Mean stay per admission date and condition; absent dates stay absent."""
    src = df.where(F.col("date_of_admission").isNotNull() & F.col(CONDITION).isNotNull())
    return src.groupBy(*keys, "date_of_admission", CONDITION).agg(
        F.avg("length_of_stay").alias("mean_stay")
    )


def stay_trend_steps(df: DataFrame, keys=()) -> DataFrame:
    return dist.step_intervals(stay_trend(df, keys), [*keys, CONDITION], "date_of_admission")


def stay_by_gender(df: DataFrame, keys=()) -> DataFrame:
    """Mean stay per known gender."""
    return grouped.group_mean(df, [*keys, "gender"], "length_of_stay", drop_null_keys=True)


def profile_sections(df: DataFrame) -> dict:
    return {
        "summary_stats": profiling.summary_stats(df),
        "approx_medians": profiling.approx_medians(df),
        "missing_values": profiling.missing_values(df),
        "describe_numeric": profiling.describe_numeric(df),
    }


def distribution_sections(df: DataFrame, keys=()) -> dict:
    return {
        "histogram": dist.histogram(df, HISTOGRAM_MEASURES, keys=keys),
        "density_curve": dist.density_curve(df, HISTOGRAM_MEASURES, keys=keys),
        "stay_box_stats": dist.box_stats(df, [*keys, CONDITION], "length_of_stay"),
        "stay_outliers": dist.box_outliers(df, [*keys, CONDITION], "length_of_stay"),
        "condition_share": dist.share(df, CONDITION, keys=keys),
    }


def overview_sections(df: DataFrame, with_steps: bool = False) -> dict:
    """Sections of the overview report over standard- or signed-cleaned rows."""
    out = {"by_condition": by_condition(df), **profile_sections(df)}
    out["stay_by_age_gender"] = grouped.group_mean(df, ["age", "gender"], "length_of_stay", scale=2)
    out["readmission_by_hospital"] = grouped.group_rate(df, "hospital", "readmission", "Yes", "readmission_rate", scale=2)
    out["count_by_blood_type"] = grouped.group_count(df, "blood_type")
    out["stay_by_gender"] = stay_by_gender(df)
    out["billing_by_insurer"] = grouped.group_mean(df, "insurance_provider", "billing_amount", scale=2)
    out.update(distribution_sections(df))
    out["stay_trend"] = stay_trend(df)
    if with_steps:
        out["stay_trend_steps"] = stay_trend_steps(df)
    return out


def recent_sections(df: DataFrame) -> dict:
    """Sections of the recent-admissions report."""
    out = {"by_condition": by_condition(df), **profile_sections(df)}
    out["stay_by_age_gender"] = grouped.group_mean(df, ["age", "gender"], "length_of_stay", scale=2)
    out["count_by_blood_type"] = grouped.group_count(df, "blood_type")
    out["stay_by_gender"] = stay_by_gender(df)
    out["stay_by_condition"] = grouped.group_mean(df, CONDITION, "length_of_stay", scale=2)
    out["survival_by_condition"] = grouped.group_rate(df, CONDITION, "survived", "Yes", "survival_rate", scale=2)
    out["readmission_by_hospital"] = grouped.group_rate(df, "hospital", "readmission", "Yes", "readmission_rate", scale=2)
    out["billing_by_insurer"] = grouped.group_mean(df, "insurance_provider", "billing_amount", scale=2)
    out.update(distribution_sections(df))
    out["stay_trend_steps"] = stay_trend_steps(df)
    return out


HOSPITAL_COHORT_MEASURES = ["admissions", "mean_stay", "success_rate", "survivors"]
OUTCOME_COHORT_MEASURES = [
    "admissions", "mean_stay", "success_rate", "readmission_rate", "mortality_rate", "survivors",
]


def hospital_cohort_sections(kept: DataFrame, key: str = "selection_id") -> dict:
    """Per-selection sections of the hospital-and-treatment dashboard."""
    keys = [key]
    return {
        "by_condition": by_condition(kept, HOSPITAL_COHORT_MEASURES, keys, drop_null=True),
        "facet_values": facet_values(kept, FACETS, keys),
        "preview": preview_per_group(kept, keys, 20),
        "billing_by_insurer_exact": grouped.group_mean(
            kept, [key, "insurance_provider"], "billing_amount", drop_null_keys=True, skip_nan=True
        ),
        "stay_box_stats": dist.box_stats(kept, [key, CONDITION], "length_of_stay"),
        "stay_outliers": dist.box_outliers(kept, [key, CONDITION], "length_of_stay"),
    }


def outcome_cohort_sections(kept: DataFrame, key: str = "selection_id") -> dict:
    """Per-selection sections of the outcome dashboard."""
    keys = [key]
    missing = kept.groupBy(key).agg(
        *[F.count_if(F.col(c).isNull() | (F.isnan(c) if c == "billing_amount" else F.lit(False))).alias(c)
          for c in kept.columns if c != key]
    ).unpivot([key], [c for c in kept.columns if c != key], "column_name", "n_missing")
    return {
        "by_condition": by_condition(kept, OUTCOME_COHORT_MEASURES, keys, drop_null=True),
        "facet_values": facet_values(kept, FACETS, keys),
        "missing_values": missing,
        "describe_numeric": profiling.describe_numeric(kept, keys=keys),
        "preview": preview_per_group(kept, keys, 20),
        "stay_by_gender": stay_by_gender(kept, keys),
        **distribution_sections(kept, keys),
        "stay_trend_steps": stay_trend_steps(kept, keys),
    }


def write_sections(sections: dict, out_dir: str, skip=("by_condition",), parallel: int = 4) -> dict:
    """Write every section except `skip` to out_dir/<name> as Parquet.

    Returns the written paths. Sections are independent Spark jobs, so a few
    run concurrently.
    """
    todo = {k: v for k, v in sections.items() if k not in skip}

    def write(item):
        name, df = item
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        return name, path

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return dict(pool.map(write, todo.items()))
