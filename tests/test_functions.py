"""Column expressions: time parsing, cleaning rules, bins and the normal quantile."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from cohortlab.functions.clean import (
    binarize,
    guarded_ratio,
    interval_flag,
    month_to_season,
    night_bin,
    normalize_season_label,
    seconds_since_end,
)
from cohortlab.functions.distributions import (
    chi2_sf,
    f_sf,
    mann_whitney_exact_p,
    mann_whitney_p,
    normal_quantile,
)
from cohortlab.functions.timeparse import parse_local_time, time_floor


def test_parse_local_time(spark):
    rows = [
        ("03/04/2018 10:05", dt.datetime(2018, 4, 3, 10, 5)),
        ("3/4/2018 1:05:07", dt.datetime(2018, 4, 3, 1, 5, 7)),
        ("31/02/2018 10:05", None),
        ("  2018-04-03 10:05:07 ", dt.datetime(2018, 4, 3, 10, 5, 7)),
        ("1/1/2026 25:00", None),
        ("03/04/2018 10:5", None),
        ("13/13/2026 10:00", None),
        ("n/a", None),
        ("", None),
        (None, None),
        ("10/03/2024 02:30", dt.datetime(2024, 3, 10, 2, 30)),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_local_time("s")).collect()]
    assert got == [r[1] for r in rows]


def test_time_floor(spark):
    df = spark.createDataFrame([("29/01/2026 10:59:59",), ("29/01/2026 10:30",), (None,)], "s string")
    got = [r[0] for r in df.select(time_floor(parse_local_time("s"))).collect()]
    assert got == [dt.datetime(2026, 1, 29, 10, 30), dt.datetime(2026, 1, 29, 10, 30), None]


def test_binarize_and_seasons(spark):
    df = spark.createDataFrame([(None, None), (float("nan"), 0), (-1.0, 2), (0.5, 3), (0.51, 8), (7.0, 11), (2.0, 12), (1.0, 13)], "x double, m int")
    out = df.select(binarize("x").alias("b"), month_to_season("m").alias("s")).collect()
    assert [r.b for r in out] == [0, 0, 0, 0, 1, 1, 1, 1]
    assert [r.s for r in out] == [None, None, "Summer", "Autumn", "Winter", "Spring", "Summer", None]


def test_interval_features(spark):
    t = lambda h, m: dt.datetime(2026, 1, 1, h, m)
    df = spark.createDataFrame(
        [(t(9, 59),), (t(10, 0),), (t(10, 10),), (t(10, 11),), (None,)], "ts timestamp_ntz"
    ).withColumn("a", F.lit(t(10, 0))).withColumn("b", F.lit(t(10, 10)))
    out = df.select(
        interval_flag(F.col("ts"), F.col("a"), F.col("b")).alias("f"), seconds_since_end(F.col("ts"), F.col("b")).alias("s")
    ).collect()
    assert [r.f for r in out] == [0, 1, 1, 0, 0]
    assert [r.s for r in out] == [None, None, None, 60.0, None]


def test_guarded_ratio(spark):
    df = spark.createDataFrame([(1, 4.0), (1, 0.0), (1, -2.0), (1, None)], "r int, d double")
    assert [r[0] for r in df.select(guarded_ratio(F.col("r"), F.col("d"))).collect()] == [0.25, 1.0, 1.0, 1.0]


def test_night_bins(spark):
    df = spark.createDataFrame([(-0.1,), (0.0,), (2.0,), (2.01,), (6.0,), (24.0,), (24.1,), (None,)], "h double")
    label, ordinal = night_bin(F.col("h"))
    out = df.select(label.alias("l"), ordinal.alias("o")).collect()
    assert [r.l for r in out] == [None, "Early", "Early", "Mid-Early", "Mid-Late", "Late", None, None]
    assert [r.o for r in out] == [None, 1, 1, 2, 3, 4, None, None]


def test_season_label_normalisation(spark):
    df = spark.createDataFrame([(" spring",), ("WINTER",), ("0",), (None,)], "s string")
    assert [r[0] for r in df.select(normalize_season_label("s")).collect()] == ["Spring", "Winter", "other", None]


def test_tails_match_known_values():
    assert chi2_sf(0.446429, 1) == pytest.approx(0.504036, abs=1e-6)
    assert f_sf(13, 2, 6) == pytest.approx(0.006592, abs=1e-6)
    assert chi2_sf(6.056497, 2) == pytest.approx(0.048400, abs=1e-6)


def test_exact_mann_whitney_by_enumeration():
    from itertools import combinations

    for m, n in ((3, 3), (4, 5), (2, 7), (5, 6)):
        total = 0
        counts = {}
        for pos in combinations(range(m + n), m):
            u = sum(pos) - m * (m - 1) // 2
            counts[u] = counts.get(u, 0) + 1
            total += 1
        for u in range(m * n + 1):
            k = min(u, m * n - u)
            want = min(1.0, 2 * sum(c for v, c in counts.items() if v <= k) / total)
            assert mann_whitney_exact_p(u, m, n) == pytest.approx(want)


def test_mann_whitney_normal_branch():
    p, method = mann_whitney_p(3, 4, 5, 24.0, 2)
    assert method == "normal"
    assert p == pytest.approx(0.105364, abs=1e-6)


def test_normal_quantile(spark):
    ps = [1e-10, 0.001, 0.02425, 0.3, 0.5, 0.77, 0.975, 0.999999]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(normal_quantile(F.col("p"))).collect()]
    for p, g in zip(ps, got):
        assert g == pytest.approx(statistics.NormalDist().inv_cdf(p), abs=1e-9)


def test_unreadable_time_reasons(spark):
    from cohortlab.plans.quality import unreadable_reason

    # Made-up observer entries covering every reason and a few readable forms.
    cases = [
        (None, "missing"),
        ("", "blank"),
        ("   \t", "blank"),
        ("n/a", "unknown_layout"),
        ("??", "unknown_layout"),
        ("2026/01/05 21:10", "unknown_layout"),
        ("31/02/2026 21:10", "impossible_time"),
        ("5/1/2026 25:10", "impossible_time"),
        ("2026-02-30 21:10:00", "impossible_time"),
        ("5/1/2026 21:10", None),
        (" 05/01/2026 21:10:30 ", None),
        ("2026-01-05 21:10:00", None),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r.i: r.reason for r in df.select("i", unreadable_reason("t").alias("reason")).collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]
