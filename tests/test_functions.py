"""Column functions and operators on small inputs built here, odd rows included."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardlens.functions import clamp_min, indicator, normalize_name, parse_mdy_date, round_half_up, title_header
from wardlens.operators import distributions as dist
from wardlens.operators import profiling
from wardlens.operators.cohorts import filter_cohort, preview_order, preview_per_group, select_cohorts
from wardlens.operators.dedup import dedup_rows, dedup_visits, may_repeat
from wardlens.operators.quantiles import column_quantiles, exact_quantiles, slice_of
from wardlens.schema import RAW_SCHEMA, VISIT_KEY


def test_parse_dates(spark):
    good = ["1/5/2022", "01/05/2022 10:30", " 01/05/2022", "\t1/05/2022x"]
    bad = ["02/30/2022", "13/01/2022", "01/05/22", "2022-01-05", "unknown", "", None]
    df = spark.createDataFrame([(s,) for s in good + bad], "s string")
    got = [r[0] for r in df.select(parse_mdy_date("s")).collect()]
    assert got[: len(good)] == [dt.date(2022, 1, 5)] * len(good)
    assert got[len(good):] == [None] * len(bad)


def test_names(spark):
    df = spark.createDataFrame([("aNNa__lEE",), ("o'NEIL",), ("ß straße",), ("  x  y ",), (None,)], "n string")
    collapse = [r[0] for r in df.select(normalize_name("n")).collect()]
    each = [r[0] for r in df.select(normalize_name("n", collapse=False)).collect()]
    assert collapse == ["Anna Lee", "O'neil", "ß Straße", "  X  Y ", None]
    assert each[0] == "Anna  Lee"


def test_names_map_letters_one_by_one(spark):
    want = {"İBRAHİM": "İbrahim", "ΓΙΩΡΓΟΣ": "Γιωργοσ", "გია": "Გია", "ẞA": "ẞa", "ﬁONA": "ﬁona", "ßA ıB": "ßa Ib"}
    df = spark.createDataFrame([(n,) for n in want], "n string")
    assert {r[0]: r[1] for r in df.select("n", normalize_name("n")).collect()} == want


def test_title_header(spark):
    df = spark.createDataFrame([("Date_of_Admission",), ("blood type",), ("x-ray_id",)], "h string")
    assert [r[0] for r in df.select(title_header("h")).collect()] == ["Date Of Admission", "Blood Type", "X-Ray Id"]


def test_round_and_clamp(spark):
    df = spark.createDataFrame([(1.005,), (-2.675,), (float("nan"),), (None,), (-0.0,), (-3.0,)], "b double")
    rows = df.select(round_half_up("b", 2), clamp_min("b", 0.0)).collect()
    assert rows[0][0] == 1.01 and rows[1][0] == -2.68
    assert math.isnan(rows[2][0]) and math.isnan(rows[2][1])
    assert rows[3] == (None, None)
    assert rows[5][1] == 0.0 and math.copysign(1, rows[4][1]) == -1


def test_indicator_never_null(spark):
    df = spark.createDataFrame([("Yes",), ("yes",), ("Yes ",), (None,)], "r string")
    assert [r[0] for r in df.select(indicator("r", "Yes")).collect()] == [1, 0, 0, 0]


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _row(name="a", age=30, cond="Asthma", adm="01/05/2022", bill=1.0, dis="01/07/2022", readm="Yes", surv="Yes", treat="T"):
    return (name, age, "Female", "A+", cond, adm, "Dr A", "H", "I", bill, 101, "Urgent", dis, "Normal", readm, surv, treat)


def test_dedup(spark):
    rows = [_row(), _row(), _row(age=33), _row(age=None), _row(bill=float("nan")), _row(bill=float("nan"))]
    df = _raw(spark, rows)
    assert dedup_rows(df).count() == 4
    assert dedup_rows(dedup_rows(df)).count() == 4
    v = dedup_visits(df).collect()
    assert len(v) == 2
    kept = [r for r in v if r.billing_amount == 1.0][0]
    assert kept.age is None  # nulls sort first
    shuffled = dedup_visits(df.repartition(3)).collect()
    assert sorted(map(str, v)) == sorted(map(str, shuffled))


def test_only_repeated_visits_are_compared(spark):
    df = _raw(spark, [_row(name=f"n{i}") for i in range(200)] + [_row(name="n7", age=3), _row(name=None), _row(name=None)])
    rows, repeats = may_repeat(df, VISIT_KEY)
    assert sorted(map(str, (r["name"] for r in rows.where(repeats).collect()))) == ["None", "None", "n7", "n7"]
    assert dedup_visits(df).count() == 201


def test_quartiles_and_medians(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    q = exact_quantiles(df, "x").first()
    assert (q.n, q.q1, q.median, q.q3) == (4, 1.75, 2.5, 4.75)
    m = profiling.approx_medians(df, ["x"]).first()
    assert m.rows == 5 and m.median_x in (2.0, 3.0)
    d = profiling.describe_numeric(df, ["x"]).first()
    assert d["count"] == 4 and d.q50 == 2.5 and d["min"] == 1.0


def test_empty_profiles(spark):
    df = spark.createDataFrame([], "x double")
    s = profiling.summary_stats(df, ["x"]).first()
    assert s["count"] == 0 and s.mean_x is None and s.stddev_x is None
    d = profiling.describe_numeric(df, ["x"]).first()
    assert d["count"] == 0 and d.q25 is None


@pytest.mark.parametrize("values", [list(range(63)), list(range(251)), [5, 5], [0.1 * i for i in range(97)] + [1e6]])
def test_histogram_matches_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "x double")
    rows = dist.histogram(df, ["x"], bins=30).orderBy("bin").collect()
    arr = np.array(values, dtype=float)
    lo, hi = arr.min(), arr.max()
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts, _ = np.histogram(arr, bins=30, range=(lo, hi))
    assert [r.n for r in rows] == counts.tolist()
    assert rows[0].lo == lo and rows[-1].hi == hi


def test_density_matches_numpy(spark):
    vals = [1.0, 2.0, 2.0, 3.5, 7.0, 11.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = dist.density_curve(df, ["x"], points=200, bins=30).orderBy("i").collect()
    a = np.array(vals)
    n, s = len(a), a.std(ddof=1)
    h = s * n ** (-0.2)
    grid = a.min() + np.arange(200) * (a.max() - a.min()) / 199
    dens = np.exp(-0.5 * ((grid[:, None] - a[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert np.allclose([r.density for r in rows], dens, rtol=1e-12)
    assert np.allclose([r.scaled for r in rows], dens * n * (a.max() - a.min()) / 30, rtol=1e-12)
    one = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert dist.density_curve(one, ["x"]).count() == 0


def test_box_stats_groups_with_different_spreads(spark):
    data = [("a", float(v)) for v in [1, 2, 3, 10]] + [("b", float(v)) for v in [1, 2, 3, 4, 5, 100, -50]]
    df = spark.createDataFrame(data + [(None, 1.0), ("a", None)], "k string, v double")
    got = {r.k: r for r in dist.box_stats(df, ["k"], "v").collect()}
    for k in ("a", "b"):
        x = np.array([v for kk, v in data if kk == k])
        q1, med, q3 = np.percentile(x, [25, 50, 75])
        iqr = q3 - q1
        inside = x[(x >= q1 - 1.5 * iqr) & (x <= q3 + 1.5 * iqr)]
        r = got[k]
        assert (r.q1, r.median, r.q3) == (q1, med, q3)
        assert r.whisker_lo == min(q1, inside.min()) and r.whisker_hi == max(q3, inside.max())
        assert r.n_outliers == len(x) - len(inside)
        assert dist.box_outliers(df, ["k"], "v").where(F.col("k") == k).count() == r.n_outliers


def test_share_rounds_half_to_even(spark):
    df = spark.createDataFrame([("a",)] * 1 + [("b",)] * 15 + [(None,)], "k string")
    got = {r.k: r.pct for r in dist.share(df, "k").collect()}
    assert got == {"a": 6.2, "b": 93.8}


def test_filter_cohort_null_and_empty(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "c string")
    assert filter_cohort(df, {"c": ["a", None]}).count() == 2
    assert filter_cohort(df, {"c": []}).count() == 0
    assert filter_cohort(df, {"c": None}).count() == 3


def test_select_cohorts(spark):
    rows = spark.createDataFrame([("a", "x"), (None, "x"), ("b", None), ("b", "y")], "h string, t string")
    sel = spark.createDataFrame(
        [(1, ["a", None], None), (2, [], ["x"]), (3, None, None), (4, ["b"], ["y", None]), (5, ["b", "b"], None)],
        "selection_id long, h array<string>, t array<string>",
    )
    def key(r):
        return (r[0], r[1] is not None, r[1] or "", r[2] is not None, r[2] or "")

    got = sorted(((r.selection_id, r.h, r.t) for r in select_cohorts(rows, sel, ["h", "t"]).collect()), key=key)
    want = [(1, None, "x"), (1, "a", "x"), (3, None, "x"), (3, "a", "x"), (3, "b", None), (3, "b", "y"),
            (4, "b", None), (4, "b", "y"), (5, "b", None), (5, "b", "y")]
    assert got == sorted(want, key=key)


def test_column_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    wide = np.round(rng.lognormal(8, 2, 5000), 2)
    rows = [(int(i % 3), float(v), float(v) if i == 7 else 4.0 if i % 2 else None) for i, v in enumerate(wide)]
    df = spark.createDataFrame(rows + [(9, 1.0, 2.0), (9, 3.0, None), (8, None, float("nan"))], "k int, a double, b double")
    for keys in ([], ["k"]):
        found = {(*(r[k] for k in keys), r["column_name"]): (r["q1"], r["median"], r["q3"]) for r in column_quantiles(df, ["a", "b"], keys=keys).collect()}
        values = {}
        for r in df.collect():
            for c in "ab":
                if r[c] is not None and not np.isnan(r[c]):
                    values.setdefault((*(r[k] for k in keys), c), []).append(r[c])
        assert found.keys() == values.keys()
        for group, v in values.items():
            assert np.allclose(found[group], np.quantile(v, [0.25, 0.5, 0.75]), rtol=1e-12)


def test_slices_equal_numpy(spark):
    cuts = [1.0, 2.0, 2.0, 5.0, 9.0]
    values = [0.5, 1.0, 1.5, 2.0, 2.1, 5.0, 7.0, 9.0, 10.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert [r[0] for r in df.select(slice_of(F.col("x"), cuts)).collect()] == np.searchsorted(cuts, values).tolist()


def test_previews_per_selection_hold_the_newest_rows(spark):
    days = [None, None, *(dt.date(2022, 1, 1 + i % 9) for i in range(60))]
    rows = [(i % 2, d, i * 37 % 61) for i, d in enumerate(days)] + [(2, None, 1), (2, dt.date(2022, 1, 1), 2), (None, None, 3)]
    df = spark.createDataFrame(rows, "k int, date_of_admission date, x int")
    found = [tuple(r) for r in preview_per_group(df, ["k"], 7).collect()]
    for k in (0, 1, 2, None):
        group = df.where(F.col("k").eqNullSafe(F.lit(k))).orderBy(*preview_order(df.drop("k"))).limit(7)
        assert sorted(map(str, (r for r in found if r[0] == k))) == sorted(str(tuple(r)) for r in group.collect())


def test_histograms_per_selection_equal_numpy(spark):
    rng = np.random.default_rng(4)
    values = {"s1": np.round(rng.normal(50, 9, 300)), "s2": np.round(rng.normal(5, 2, 40), 1), "s3": np.array([7.0, 7.0])}
    rows = [(s, float(v)) for s, vs in values.items() for v in vs] + [("s1", None), ("s4", None)]
    found = {}
    for r in dist.histogram(spark.createDataFrame(rows, "s string, x double"), ["x"], bins=10, keys=["s"]).orderBy("s", "bin").collect():
        found.setdefault(r["s"], []).append(r["n"])
    assert found.keys() == values.keys()
    for s, vs in values.items():
        assert found[s] == np.histogram(vs, bins=10)[0].tolist()


def test_box_statistics_of_counted_values_equal_those_of_all_rows(spark):
    rows = [("a", v, n) for v, n in [(1, 3), (2, 5), (4, 2), (90, 1), (None, 4)]] + [(None, 1, 2), ("b", 7, 1)]
    df = spark.createDataFrame(rows, "k string, v int, n long")
    each = df.select("k", "v", F.explode(F.sequence(F.lit(1), "n")))
    found = dist.box_stats(df, ["k"], "v", times="n").orderBy("k").collect()
    assert found == dist.box_stats(each, ["k"], "v").orderBy("k").collect() and len(found) == 2
