"""Statistical models fitted on the cluster."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.plans.workspace import stored

#: The fit is convex and ends long before this.
NEWTON_STEPS = 50
CATEGORICAL = ["medical_condition", "admission_type", "gender", "insurance_provider"]


def stay_regression(df: DataFrame, keys: Sequence[str], x: str = "age", y: str = "length_of_stay") -> DataFrame:
    """(keys, n, slope, intercept, r2): least-squares line y = intercept + slope * x per group.

    Built from mergeable moments (covariance and variances), so each group
    is one partial-plus-final aggregation. slope and intercept are null when
    x has no spread; r2 is null then or when y has no spread.
    """
    keys = list(keys)
    src = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    cov, vx, vy = F.covar_pop(xv, yv), F.var_pop(xv), F.var_pop(yv)
    slope = F.try_divide(cov, F.when(vx != 0, vx))
    return src.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        slope.alias("slope"),
        (F.avg(yv) - slope * F.avg(xv)).alias("intercept"),
        F.try_divide(cov * cov, F.when((vx != 0) & (vy != 0), vx * vy)).alias("r2"),
    )


@dataclass
class LogisticModel:
    """Coefficients of a logistic model on age/100 and 0/1 indicators of category values."""

    intercept: float
    age: float
    values: dict[str, dict[str, float]]

    def score(self) -> Column:
        """The chance of the outcome for a row. Values that the model doesn't know count like null."""
        total = F.lit(self.intercept) + F.col("age") / 100.0 * self.age
        for c, known in self.values.items():
            if known:
                weights = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
                total += F.coalesce(F.try_element_at(weights, F.col(c)), F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def training_rows(df: DataFrame) -> DataFrame:
    """Rows with readmission exactly 'Yes' or 'No' and a known age."""
    return df.where(F.col("readmission").isin("Yes", "No") & F.col("age").isNotNull())


def _slope_and_curvature(x: np.ndarray, y: np.ndarray, weight: np.ndarray, b: np.ndarray) -> np.ndarray:
    p = 1 / (1 + np.exp(-np.clip(x @ b, -700, 700)))
    return np.column_stack([x.T @ (weight * (p - y)), (x * (weight * p * (1 - p))[:, None]).T @ x])


def fit_readmission(df: DataFrame, categorical: Sequence[str] = CATEGORICAL, l2: float = 0.005) -> LogisticModel | None:
    """A ridge-penalised logistic model of readmission, or None if the rows don't have both outcomes.

    The features are an intercept, age/100 and, per categorical column, a 0/1
    indicator for every non-null value except the first in code-point order.
    The fit minimises the mean log-loss plus l2 times the sum of squared
    coefficients (intercept excluded) by Newton steps. Each step is one pass
    over the counts of distinct feature combinations; only sums as large as
    the square of the number of features reach Spark's driver.
    """
    rows = stored(training_rows(df).groupBy("readmission", "age", *categorical).agg(F.count("*").cast("double").alias("weight")))
    found = rows.agg(F.count_distinct("readmission"), F.sum("weight"), *(F.array_sort(F.collect_set(c)).alias(c) for c in categorical)).first()
    if found[0] < 2:
        return None
    names = [(c, v) for c in categorical for v in found[c][1:]]
    size = len(names) + 2

    def sums(b: np.ndarray) -> np.ndarray:
        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((size, size + 1))
            for rows in batches:
                x = np.column_stack([np.ones(len(rows)), rows["age"] / 100.0, *(rows[c] == v for c, v in names)]).astype(float)
                total += _slope_and_curvature(x, (rows["readmission"] == "Yes").to_numpy(float), rows["weight"].to_numpy(), b)
            yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

        got = rows.mapInPandas(part, "at int, value double").groupBy("at").agg(F.sum("value")).collect()
        return np.array([v for _, v in sorted(got)]).reshape(size, size + 1) / found[1]

    b, penalty = np.zeros(size), np.full(size, 2 * l2)
    penalty[0] = 0.0
    for _ in range(NEWTON_STEPS):
        total = sums(b)
        step = np.linalg.solve(total[:, 1:] + np.diag(penalty), total[:, 0] + penalty * b)
        b = b - step
        if np.abs(step).max() < 1e-10:
            break
    values = {c: {v: float(w) for (k, v), w in zip(names, b[2:], strict=True) if k == c} for c in categorical}
    return LogisticModel(float(b[0]), float(b[1]), values)


def readmission_logistic(df: DataFrame, categorical: Sequence[str] = CATEGORICAL, l2: float = 0.005) -> DataFrame:
    """(feature, coefficient) of the readmission model; no rows if the data lacks an outcome."""
    model = fit_readmission(df, categorical, l2)
    rows = [] if model is None else [("intercept", model.intercept), ("age", model.age), *((f"{c}={v}", w) for c, known in model.values.items() for v, w in known.items())]
    return df.sparkSession.createDataFrame(rows, "feature string, coefficient double")


def monthly_quality(scored: DataFrame) -> DataFrame:
    """(month, n, observed_rate, predicted_rate, log_loss, auc) of scored rows, by month of admission.

    The area under the curve comes from ranks: rows are counted per month and score, and every 'Yes' row counts the
    'No' rows that score lower, and half of those that score the same.
    """
    month = F.trunc("date_of_admission", "month").alias("month")
    yes = F.col("readmission") == "Yes"
    counts = scored.groupBy(month, "score").agg(F.count_if(yes).alias("yes"), F.count_if(~yes).alias("no"))
    below = Window.partitionBy("month").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("won", F.col("yes") * (F.coalesce(F.sum("no").over(below), F.lit(0)) + F.col("no") / 2))
    n, loss = F.sum(F.col("yes") + F.col("no")), -(F.col("yes") * F.ln("score") + F.col("no") * F.ln(1 - F.col("score")))
    return counts.groupBy("month").agg(
        n.alias("n"), (F.sum("yes") / n).alias("observed_rate"), (F.sum(F.col("score") * (F.col("yes") + F.col("no"))) / n).alias("predicted_rate"),
        (F.sum(loss) / n).alias("log_loss"), F.try_divide(F.sum("won"), F.sum("yes") * F.sum("no")).alias("auc"),
    )
