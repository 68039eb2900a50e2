"""Episodes, regression and the readmission model against direct computations."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from wardlens.operators.episodes import patient_episodes
from wardlens.operators.models import fit_readmission, monthly_quality, stay_regression


def _episodes_by_hand(stays, gap=30):
    out = {}
    for key in {s[0] for s in stays}:
        mine = sorted((a, e) for k, a, e in stays if k == key)
        eps = []
        for a, e in mine:
            if eps and (a - eps[-1]["end"]).days <= gap:
                eps[-1]["end"] = max(eps[-1]["end"], e)
                eps[-1]["n"] += 1
            else:
                eps.append({"first": a, "end": e, "n": 1})
        for i, ep in enumerate(eps, 1):
            out[(key, i)] = (ep["first"], ep["end"], ep["n"])
    return out


def test_episodes_same_day_stays(spark):
    d = dt.date
    df = spark.createDataFrame(
        [("p", "F", "A", d(2022, 1, 1), d(2022, 1, 2)), ("p", "F", "A", d(2022, 3, 1), d(2022, 3, 1)),
         ("p", "F", "A", d(2022, 3, 1), d(2022, 5, 1)), ("p", "F", "A", d(2022, 5, 25), None)],
        "name string, gender string, blood_type string, date_of_admission date, discharge_date date",
    )
    got = sorted((r.episode_no, r.stays) for r in patient_episodes(df).collect())
    assert got == [(1, 1), (2, 3)]


def test_regression_matches_numpy(spark):
    x = [20, 30, 40, 50, 60]
    y = [3, 5, 4, 8, 9]
    df = spark.createDataFrame([("c", a, b) for a, b in zip(x, y)] + [("flat", 5, 1), ("flat", 5, 2)],
                               "k string, age int, length_of_stay int")
    got = {r.k: r for r in stay_regression(df, ["k"]).collect()}
    slope, intercept = np.polyfit(x, y, 1)
    pred = intercept + slope * np.array(x)
    r2 = 1 - ((np.array(y) - pred) ** 2).sum() / ((np.array(y) - np.mean(y)) ** 2).sum()
    assert np.isclose(got["c"].slope, slope) and np.isclose(got["c"].intercept, intercept)
    assert np.isclose(got["c"].r2, r2)
    assert got["flat"].slope is None and got["flat"].r2 is None


def test_monthly_quality_matches_all_pairs(spark):
    day = dt.date(2022, 3, 9)
    rows = [(day, y, s) for y, s in [("Yes", 0.9), ("No", 0.9), ("Yes", 0.2), ("No", 0.1), ("No", 0.2), ("Yes", 0.7)]] + [(dt.date(2022, 4, 1), "No", 0.5)]
    got = {r.month: r for r in monthly_quality(spark.createDataFrame(rows, "date_of_admission date, readmission string, score double")).collect()}
    yes, no = ([s for d, y, s in rows if d == day and y == outcome] for outcome in ("Yes", "No"))
    march = got[dt.date(2022, 3, 1)]
    assert np.isclose(march.auc, np.mean([(a > b) + (a == b) / 2 for a in yes for b in no]))
    assert np.isclose(march.log_loss, -np.mean([*np.log(yes), *np.log(1 - np.array(no))]))
    assert (march.n, march.observed_rate) == (6, 0.5) and np.isclose(march.predicted_rate, 0.5)
    assert got[dt.date(2022, 4, 1)].auc is None


def test_scores_of_unknown_categories_count_as_null(spark):
    rows = [("Yes", 40, "A"), ("No", 50, "B"), ("Yes", 60, "B"), ("No", 20, None)]
    model = fit_readmission(spark.createDataFrame(rows, "readmission string, age int, gender string"), ["gender"])
    scores = spark.createDataFrame([(30, None), (30, "A"), (30, "new"), (30, "B")], "age int, gender string").select(model.score()).collect()
    assert scores[0] == scores[1] == scores[2] != scores[3]
    assert fit_readmission(spark.createDataFrame(rows[::2], "readmission string, age int, gender string"), ["gender"]) is None
