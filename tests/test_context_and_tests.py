"""Rollup, nearest-bucket join, summaries and hypothesis tests on small rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cohortlab.operators.asof import nearest_bucket_join
from cohortlab.operators.describe import correlation_matrix, mean_ci
from cohortlab.operators.inference import anova_oneway, chi_square_2x2, kruskal_wallis, mann_whitney
from cohortlab.operators.rollup import watch_rollup
from cohortlab.plans.models import qq_frame
from cohortlab.plans.summaries import rolling_trend_frame

WATCH = "row_id long, time string, month int, hours_after_sunset double, bat_landing_number long, food_availability double, rat_minutes double, rat_arrival_number long"


def test_rollup_sums_means_and_first_season(spark):
    rows = [
        (1, "01/06/2026 10:05", None, None, 1, None, None, None),
        (2, "01/06/2026 10:10", 7, None, 1, None, None, 2),
        (2, "01/06/2026 10:10", 7, None, 1, None, None, 2),  # a replayed log line
        (3, "??", 7, None, 1, 1.0, 5.0, 1),
    ]
    out = watch_rollup(spark.createDataFrame(rows, WATCH)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.sum_rat_minutes, r.mean_food, r.first_season, r.n_rows, r.sum_arrivals) == (0.0, None, "Winter", 2, 2)


def test_nearest_bucket_preference_and_no_fill(spark):
    t = lambda h, m: dt.datetime(2026, 1, 1, h, m)
    buckets = spark.createDataFrame(
        [(t(10, 0), None), (t(10, 30), 3.0), (t(12, 0), 1.0)], "bucket timestamp_ntz, food double"
    )
    events = spark.createDataFrame(
        [(1, t(9, 29)), (2, t(9, 30)), (3, t(10, 5)), (4, t(10, 59)), (5, t(11, 59)), (6, t(12, 31)), (7, None), (8, t(11, 0))],
        "id long, ts timestamp_ntz",
    )
    out = {r.id: (r.match, r["_ctx"]) for r in nearest_bucket_join(events, "ts", buckets).collect()}
    assert out[1][0] == "none"
    assert out[2][0] == "later" and out[2][1].bucket == t(10, 0)
    assert out[3][0] == "same" and out[3][1].bucket == t(10, 0) and out[3][1].food is None
    assert out[4][0] == "same" and out[4][1].bucket == t(10, 30)
    assert out[8][0] == "earlier" and out[8][1].bucket == t(10, 30)
    assert out[5][0] == "later" and out[5][1].bucket == t(12, 0)
    assert out[6][0] == "earlier"
    assert out[7] == ("none", None)
    assert len(out) == 8


def test_nearest_bucket_tie_goes_to_earlier(spark):
    t = lambda h, m: dt.datetime(2026, 1, 1, h, m)
    buckets = spark.createDataFrame([(t(10, 0),), (t(11, 0),)], "bucket timestamp_ntz")
    events = spark.createDataFrame([(1, t(10, 45)), (2, t(10, 59))], "id long, ts timestamp_ntz")
    out = {r.id: r["_ctx"].bucket for r in nearest_bucket_join(events, "ts", buckets).collect()}
    assert out == {1: t(10, 0), 2: t(10, 0)}


def test_mean_ci_and_correlation(spark):
    df = spark.createDataFrame([(0,), (1,), (1,), (1,)], "x int").withColumn("g", F.lit(1))
    r = mean_ci(df, ["g"], {"x": "x"}).collect()[0]
    assert r.mean == 0.75 and r.half_width == pytest.approx(0.49)
    c = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (None, 9.0), (3.0, 4.0)], "a double, b double")
    got = {(r.col_a, r.col_b): r.r for r in correlation_matrix(c, ["a", "b"]).collect()}
    assert got[("a", "b")] == pytest.approx(0.981981, abs=1e-6) and got[("b", "a")] == got[("a", "b")]
    assert got[("a", "a")] == 1.0


def test_rolling_trend(spark):
    vals = [1.0, None, 4.0, 8.0, 16.0, 32.0, 64.0]
    df = spark.createDataFrame([(i, float(i), v) for i, v in enumerate(vals)], "row_id long, x double, y double")
    got = [r.trend for r in rolling_trend_frame(df, "x", "y").orderBy("x").collect()]
    want = [None, 4.333333, 7.25, 15.0, 24.8, 30.0, 37.333333]
    for g, w in zip(got, want):
        assert (g is None and w is None) or g == pytest.approx(w, abs=1e-6)


def test_qq_points(spark):
    df = spark.createDataFrame([(1, -1.0), (2, 0.0), (3, 2.0)], "row_id long, residual double")
    out = sorted(qq_frame(df).collect(), key=lambda r: r.order_index)
    assert [round(r.theoretical, 6) for r in out] == [-0.819329, 0.0, 0.819329]
    assert out[0].slope == pytest.approx(1.830767, abs=1e-6) and out[0].intercept == pytest.approx(0.333333, abs=1e-6)


def test_mann_whitney_goldens(spark):
    rows = [(1, v) for v in (1, 2, 2, 5)] + [(0, v) for v in (2, 3, 6, 7, 8)]
    r = mann_whitney(spark.createDataFrame(rows, "f int, x int"), "f", "x").collect()[0]
    assert (r.u, r.method, r.delta) == (3.0, "normal", pytest.approx(-0.7))
    assert r.p_value == pytest.approx(0.105364, abs=1e-6)
    rows = [(1, v) for v in (1, 2, 3)] + [(0, v) for v in (4, 5, 6)]
    r = mann_whitney(spark.createDataFrame(rows, "f int, x int"), "f", "x").collect()[0]
    assert (r.u, r.method, r.p_value, r.delta) == (0.0, "exact", pytest.approx(0.1), -1.0)


def test_mann_whitney_equals_pairwise_wins(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 1), rnd.randint(0, 30)) for _ in range(300)]
    r = mann_whitney(spark.createDataFrame(rows, "f int, x int"), "f", "x").collect()[0]
    a = [x for f, x in rows if f == 1]
    b = [x for f, x in rows if f == 0]
    wins = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    assert r.u == wins and (r.n1, r.n0) == (len(a), len(b))


def test_chi_square_golden(spark):
    rows = [(0, 0)] * 10 + [(0, 1)] * 20 + [(1, 0)] * 30 + [(1, 1)] * 40
    r = chi_square_2x2(spark.createDataFrame(rows, "f int, o int"), "f", "o").collect()[0]
    assert r.chi2 == pytest.approx(0.446429, abs=1e-6) and r.p_value == pytest.approx(0.504036, abs=1e-6) and r.dof == 1


def test_anova_kruskal_goldens(spark):
    rows = [("a", float(v)) for v in (1, 2, 3)] + [("b", float(v)) for v in (2, 3, 4)] + [("c", float(v)) for v in (5, 6, 7)]
    df = spark.createDataFrame(rows, "g string, x double")
    with_single = df.unionByName(spark.createDataFrame([("d", 3.0)], "g string, x double"))
    for data in (df, with_single):
        a = anova_oneway(data, "g", "x").collect()[0]
        assert (a.k, a.f_stat) == (3, pytest.approx(13.0)) and a.p_value == pytest.approx(0.006592, abs=1e-6)
        k = kruskal_wallis(data, "g", "x").collect()[0]
        assert k.h_stat == pytest.approx(6.056497, abs=1e-6) and k.p_value == pytest.approx(0.0484, abs=1e-4)
    const = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0), ("b", 1.0)], "g string, x double")
    assert kruskal_wallis(const, "g", "x").collect()[0].h_stat is None
    assert anova_oneway(const, "g", "x").collect()[0].f_stat is None


def _f_and_h(groups: list) -> tuple:
    """One-way F and tie-corrected Kruskal-Wallis H by brute force."""
    import numpy as np

    allv = np.concatenate(groups)
    n, k = len(allv), len(groups)
    mean = allv.mean()
    ssb = sum(len(g) * (g.mean() - mean) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    f = (ssb / (k - 1)) / (ssw / (n - k))
    order = np.argsort(allv, kind="mergesort")
    ranks = np.empty(n)
    sorted_v = allv[order]
    i = 0
    ties = 0.0
    while i < n:
        j = i
        while j + 1 < n and sorted_v[j + 1] == sorted_v[i]:
            j += 1
        ranks[order[i : j + 1]] = (i + j) / 2.0 + 1.0
        t = j - i + 1
        ties += t**3 - t
        i = j + 1
    h = 0.0
    start = 0
    for g in groups:
        r = ranks[start : start + len(g)]
        h += r.sum() ** 2 / len(g)
        start += len(g)
    h = (12.0 / (n * (n + 1)) * h - 3 * (n + 1)) / (1 - ties / (n**3 - n))
    return f, h


def test_night_bin_tests_match_brute_force(spark):
    import numpy as np

    from cohortlab.plans.comparisons import night_bin_tests_frame

    rng = random.Random(11)
    rows = []
    for i in range(400):
        season = rng.choice(["Summer", "Winter", None])
        hours = rng.choice([0.5, 1.0, 2.0, 3.5, 4.0, 5.5, 7.0, 30.0, -1.0, None])
        delay = rng.choice([0.0, 0.0, 1.0, 2.5, None]) if i % 3 else round(rng.uniform(0, 20), 1)
        rows.append((season, hours, delay))
    capped = spark.createDataFrame(rows, "season_label string, hours_after_sunset double, bat_landing_to_food double")
    got = {(r["scope"], r["test"]): r for r in night_bin_tests_frame(capped).collect()}

    def bin_of(h):
        if h is None:
            return None
        for name, lo, hi, closed_lo in (("Early", 0, 2, True), ("Mid-Early", 2, 4, False), ("Mid-Late", 4, 6, False), ("Late", 6, 24, False)):
            if (h >= lo if closed_lo else h > lo) and h <= hi:
                return name
        return None

    for scope in ("all", "Summer", "Winter"):
        by_bin = {}
        for season, hours, delay in rows:
            if (scope == "all" or season == scope) and delay is not None and bin_of(hours) is not None:
                by_bin.setdefault(bin_of(hours), []).append(delay)
        groups = [np.array(v) for _, v in sorted(by_bin.items()) if len(v) >= 2]
        f, h = _f_and_h(groups)
        assert got[(scope, "anova")]["k"] == len(groups)
        assert got[(scope, "anova")]["statistic"] == pytest.approx(f, rel=1e-9)
        assert got[(scope, "kruskal")]["statistic"] == pytest.approx(h, rel=1e-9)
        assert 0.0 <= got[(scope, "kruskal")]["p_value"] <= 1.0
    assert not any(scope is None for scope, _ in got)
