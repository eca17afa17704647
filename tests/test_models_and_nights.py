"""Regressions of flags and counts, paired night tests and behaviour tests, with own rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators.glm import LOGISTIC, POISSON, fit, standard_design
from cohortlab.operators.moments import cross_products
from cohortlab.plans.habits import behaviour_tests, false_discovery_rates
from cohortlab.plans.nights import night_differences, signed_ranks
from cohortlab.plans.odds import landing_rates


def _rows(n: int) -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for _ in range(n):
        a, b, s = rng.gauss(3, 2), rng.choice([0.0, 1.0, 5.0, None]), rng.choice(["Winter", "Autumn", "Spring", None])
        eta = -1 + 0.4 * a + 0.2 * (b or 1) - 0.7 * (s == "Winter")
        flag = int(rng.random() < 1 / (1 + math.exp(-eta)))
        rows.append((a, b, s, flag, int(rng.expovariate(1 / math.exp(eta / 2)))))
    return rows


def test_fits_satisfy_their_equations(spark):
    """At the best fit, residuals add up to 0, alone and weighted by each feature."""
    rows = _rows(500)
    df = spark.createDataFrame([(*r, 7.0, None) for r in rows], "a double, b double, season string, flag int, n int, same double, none double")
    design = standard_design(df, ["a", "b", "same", "none"], "season", ["flag", "n"])
    assert design.features == ["a", "b", "season_Spring", "season_Winter"] and design.n == 500
    median = float(np.median([r[1] for r in rows if r[1] is not None]))
    x = np.array([[r[0], median if r[1] is None else r[1], r[2] == "Spring", r[2] == "Winter"] for r in rows], float)
    x = np.column_stack([(x - x.mean(0)) / x.std(0), np.ones(500)])
    for outcome, place, family in (("flag", 3, LOGISTIC), ("n", 4, POISSON)):
        model = fit(design, [outcome], family)[outcome]
        y, mu = np.array([r[place] for r in rows]), family.mean(x @ model.coefficients)
        assert np.abs(x.T @ (y - mu)).max() < 1e-6
        information = (x * family.variance(mu)[:, None]).T @ x
        assert np.allclose(model.errors, np.sqrt(np.diag(np.linalg.inv(information))))
        assert math.isclose(model.dispersion, ((y - mu) ** 2 / family.variance(mu)).sum() / 495)
    assert set(fit(design, ["flag"], LOGISTIC)) == {"flag"}


def test_outcomes_without_a_single_best_fit_end_cleanly(spark):
    rows = [(float(i), 2.0 * i, int(i > 20), 1, 0) for i in range(40)]
    df = spark.createDataFrame(rows, "a double, twice double, split int, always int, never int")
    design = standard_design(df, ["a", "twice"], None, ["split", "always", "never"])
    found = fit(design, ["split", "always", "never"], LOGISTIC)
    assert set(found) == {"split"} and np.isfinite(found["split"].coefficients).all()
    assert fit(design, ["never"], POISSON) == {}
    assert math.isclose(fit(design, ["always"], POISSON)["always"].coefficients[-1], 0, abs_tol=1e-9)
    nothing = standard_design(df.limit(0), ["a"], None, ["split"])
    assert fit(nothing, ["split"], LOGISTIC) == {}


def test_arrivals_before_come_from_the_previous_half_hour(spark):
    rng = random.Random(9)
    lines = [(f"2026-01-05 {20 + i // 12}:{i % 12 * 5:02d}:00", rng.randint(0, 5), rng.randint(0, 3), 999.0 if i % 7 == 0 else float(i % 4)) for i in range(48)]
    df = spark.createDataFrame(lines, "t string, bat_landing_number long, rat_arrival_number long, rat_minutes double").select(
        "*", F.col("t").cast("timestamp_ntz").alias("time_dt"), F.lit(1.0).alias("food_availability"), F.lit(None).cast("double").alias("hours_after_sunset"), F.lit("Summer").alias("month_season"))
    found = {r.feature: r for r in landing_rates(df).collect()}
    assert set(found) == {"rat_arrival_number", "rat_minutes", "arrivals_before", "intercept"} and found["intercept"].n == 48
    assert landing_rates(df.withColumn("bat_landing_number", F.lit(0))).count() == 0


def test_cross_products_leave_nulls_out_pair_by_pair(spark):
    rows = [("a", 1.0, 1.0), ("a", 2.0, 3.0), ("a", None, 9.0), ("a", 3.0, 4.0), (None, 5.0, float("nan")), ("b", 4.0, None)]
    found = cross_products(spark.createDataFrame(rows, "g string, x double, y double"), ["x", "y"], "g", {"a": [1.5, 2.0]})
    a = found["a"]
    assert a.n.tolist() == [[3, 3], [3, 4]] and found[None].n.tolist() == [[1, 0], [0, 0]]
    r = a.covariance()[0, 1] / math.sqrt(a.variance()[0, 1] * a.variance()[1, 0])
    assert round(r, 6) == 0.981981


def _signed(values: list[float]) -> tuple[float, float]:
    """Rank sum and p-value of the normal approximation, straight from the definition."""
    sizes = [abs(v) for v in values if v]
    rank = lambda s: sum(x < s for x in sizes) + (sizes.count(s) + 1) / 2
    w, m = sum(rank(v) for v in values if v > 0), len(sizes)
    ties = sum(sizes.count(s) ** 3 - sizes.count(s) for s in set(sizes))
    z = (w - m * (m + 1) / 4) / math.sqrt(m * (m + 1) * (2 * m + 1) / 24 - ties / 48)
    return w, math.erfc(abs(z) / math.sqrt(2))


def test_signed_ranks(spark):
    rng = random.Random(1)
    groups = {"example": [1.0, -2.0, 3.0, 0.0], "ties": [rng.choice([-2, -1, 0, 0, 1, 1, 2, 3]) / 4 for _ in range(60)], "zeros": [0.0, 0.0], "one": [4.0]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "metric string, d double")
    found = {r.metric: r for r in signed_ranks(df).collect()}
    assert set(found) == {"example", "ties", "zeros"}
    assert (found["example"].w, round(found["example"].z, 6), round(found["example"].p_value, 6)) == (4, 0.534522, 0.592980)
    assert (found["ties"].w, found["ties"].p_value) == pytest.approx(_signed(groups["ties"]))
    assert tuple(found["zeros"])[1:] == (2, 0.0, 0, 0.0, None, None)


def test_nights_begin_at_noon(spark):
    rows = [("2026-01-05 22:00:00", 1, 4.0), ("2026-01-06 02:00:00", 0, 1.0), ("2026-01-06 11:59:00", 0, None), ("2026-01-06 12:00:00", 1, 8.0), (None, 0, 2.0)]
    df = spark.createDataFrame(rows, "t string, rat_present int, x double").withColumn("start_dt", F.col("t").cast("timestamp_ntz"))
    assert [(str(r.night), r.d) for r in night_differences(df, ["x"]).collect()] == [("2026-01-05", 3.0)]


def test_behaviours_by_exposure(spark):
    during, apart = ("03/11/2025 21:00", "03/11/2025 22:00"), (None, None)
    many = [("feed", during)] * 30 + [(" FEED ", apart)] * 10 + [("look  \tup", during)] * 12 + [("look up", apart)] * 30 + [("rare", apart), ("", apart), (None, apart), (" \n", during)]
    df = spark.createDataFrame([(h, "03/11/2025 21:30", *p) for h, p in many], "habit string, start_time string, rat_period_start string, rat_period_end string")
    found = {r.code: r for r in behaviour_tests(df).collect()}
    assert {c: (r.n1, r.n0) for c, r in found.items()} == {"feed": (30, 10), "look up": (12, 30), "rare": (0, 1)}
    table = np.array([[30, 10], [12, 31]])
    expected = table.sum(1, keepdims=True) * table.sum(0) / 83
    assert math.isclose(found["feed"].chi2, ((abs(table - expected) - 0.5) ** 2 / expected).sum())
    assert found["rare"].chi2 is None and found["rare"].q_value is None and found["rare"].share0 == 1 / 41
    assert behaviour_tests(df.limit(0)).count() == 0


def test_false_discovery_rates(spark):
    p = {"a": 0.01, "b": 0.02, "c": 0.9, "d": 0.9}
    for names in ("abc", "abcd", "c", ""):
        df = spark.createDataFrame([(c, p[c]) for c in names], "code string, p_value double")
        found = {r.code: r.q_value for r in false_discovery_rates(df, "code").collect()}
        upto = lambda x: sum(p[c] <= x for c in names)
        assert found == pytest.approx({c: min(len(names) * p[d] / upto(p[d]) for d in names if p[d] >= p[c]) for c in names})
