"""Quantiles, prefix sums and ranks against brute force, including the
distributed range path and heavily tied values."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.operators import ranking
from cohortlab.operators.quantiles import cap_columns, exact_quantiles, fences_by_column, tukey_fences
from cohortlab.operators.ordered import midranks
from cohortlab.operators.ranking import bounded_sample, ordered_prefix, positions


def _values(seed: int, n: int) -> list:
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        r = rnd.random()
        if r < 0.33:
            out.append(0.0)  # a value holding a third of the rows
        elif r < 0.4:
            out.append(None)
        else:
            out.append(round(rnd.lognormvariate(2, 1.5), 2))
    return out


def test_golden_fences(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    f = tukey_fences(df, ["x"]).collect()[0]
    assert (f.q1, f.q3, f.lower, f.upper, f.n_capped) == (1.75, 4.75, -2.75, 9.25, 1)
    capped = cap_columns(df, fences_by_column(tukey_fences(df, ["x"])), ["x"])
    assert [r.x for r in capped.collect()] == [1.0, 2.0, 3.0, 9.25, None]


def test_zero_iqr_flattens(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (0.0,), (0.0,), (5.0,)], "x double")
    capped = cap_columns(df, fences_by_column(tukey_fences(df, ["x"])), ["x"])
    assert [r.x for r in capped.collect()] == [0.0] * 5


@pytest.mark.parametrize("band_rows", [0, 200_000])
@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantiles_match_numpy(spark, monkeypatch, seed, band_rows):
    from cohortlab.operators import quantiles

    # 0 ranks the band in Spark; the default ranks the small band on the driver.
    monkeypatch.setattr(quantiles, "MAX_COLLECTED_BAND", band_rows)
    vals = _values(seed, 3000)
    groups = [i % 3 for i in range(len(vals))]
    df = spark.createDataFrame(list(zip(groups, vals)), "g int, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r.g, r.prob): r.value for r in exact_quantiles(df, "x", probs, by=["g"]).collect()}
    for g in range(3):
        arr = np.array([v for gg, v in zip(groups, vals) if gg == g and v is not None])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(arr, p)), rel=1e-12, abs=1e-12)


def test_exact_quantiles_coarse_sketch_falls_back(spark):
    vals = [v for v in _values(3, 2000) if v is not None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = {r.prob: r.value for r in exact_quantiles(df, "x", [0.25, 0.5], accuracy=10).collect()}
    assert got[0.5] == pytest.approx(float(np.quantile(vals, 0.5)))
    assert got[0.25] == pytest.approx(float(np.quantile(vals, 0.25)))


def test_exact_quantiles_sketch_miss_is_recomputed(spark, monkeypatch):
    from cohortlab.operators import quantiles

    # Force every band onto the largest value, so each wanted rank misses it.
    monkeypatch.setattr(quantiles, "_band_edges", lambda probs, accuracy: [1.0, 1.0] * len(probs))
    vals = [v for v in _values(4, 1500) if v is not None]
    groups = [i % 2 for i in range(len(vals))]
    df = spark.createDataFrame(list(zip(groups, vals)), "g int, x double")
    got = {(r.g, r.prob): r.value for r in exact_quantiles(df, "x", [0.25, 0.5], by=["g"]).collect()}
    for g in range(2):
        arr = np.array([v for gg, v in zip(groups, vals) if gg == g])
        for p in (0.25, 0.5):
            assert got[(g, p)] == pytest.approx(float(np.quantile(arr, p)), rel=1e-12, abs=1e-12)


def test_prefix_sums_distributed_path(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 50)
    rnd = random.Random(5)
    rows = [(i % 2, float(rnd.randint(0, 400)) + i * 1e-6, rnd.randint(1, 5)) for i in range(600)]
    df = spark.createDataFrame(rows, "g int, v double, w long")
    out = ordered_prefix(df, ["v"], "w", by=["g"], single_task_rows=10).collect()
    for r in out:
        want = sum(w for g, v, w in rows if g == r.g and v < r.v)
        assert r._before == want


def test_midranks_brute_force(spark):
    vals = [v for v in _values(7, 400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "row_id long, x double")
    got = {r.row_id: r.midrank for r in midranks(df, "x").collect()}
    known = [v for v in vals if v is not None]
    for i, v in enumerate(vals):
        if v is None:
            assert i not in got
        else:
            less = sum(1 for u in known if u < v)
            ties = sum(1 for u in known if u == v)
            assert got[i] == less + (ties + 1) / 2
    n = len(known)
    assert sum(got.values()) == n * (n + 1) / 2


def test_positions_and_sample(spark):
    df = spark.range(0, 300).withColumnRenamed("id", "row_id").withColumn("k", (F.col("row_id") * 7) % 50)
    pos = positions(df, ["k", "row_id"]).collect()
    ordered = sorted((r.k, r.row_id) for r in df.collect())
    assert {(r.k, r.row_id): r.position for r in pos} == {key: i + 1 for i, key in enumerate(ordered)}
    s1 = {r.row_id for r in bounded_sample(df, 40, seed=42).collect()}
    s2 = {r.row_id for r in bounded_sample(df.repartition(7), 40, seed=42).collect()}
    assert len(s1) == 40 and s1 == s2
    assert bounded_sample(df, 1000).count() == 300


@pytest.mark.parametrize("window_rows", [10, 1_000_000])
def test_smallest_k_cut_matches_sorting(spark, monkeypatch, window_rows):
    from cohortlab.operators import ranking
    from cohortlab.operators.ranking import at_or_below_cut, smallest_k_cut

    monkeypatch.setattr(ranking, "CUT_WINDOW_ROWS", window_rows)
    rng = random.Random(7)
    rows = []
    for g, n in (("a", 900), ("b", 37), ("c", 5)):
        for i in range(n):
            # Few distinct keys in group a, so ties in the key are common.
            key = rng.randint(-50, 50) if g == "a" else rng.randint(-(2**62), 2**62)
            rows.append((g, key, len(rows)))
    df = spark.createDataFrame(rows, "g string, h long, row_id long")
    k = {"a": 271, "b": 12, "c": 5}
    sizes = {"a": 900, "b": 37, "c": 5}
    cuts = smallest_k_cut(df, "h", "row_id", k, "g", sizes)
    for g in k:
        want = sorted((h, r) for gg, h, r in rows if gg == g)[k[g] - 1]
        assert cuts[g] == want
    chosen = df.where(at_or_below_cut("h", "row_id", "g", cuts)).groupBy("g").count().collect()
    assert {r["g"]: r["count"] for r in chosen} == k


def test_cut_of_evenly_spread_keys_needs_no_sketch(spark, monkeypatch):
    from cohortlab.operators import ranking

    monkeypatch.setattr(ranking, "CUT_WINDOW_ROWS", 500)
    monkeypatch.setattr(ranking.F, "percentile_approx", None)
    df = spark.range(5000).select(F.lit("a").alias("g"), F.col("id").alias("row_id"), ranking.sample_key(42, "id").alias("h"))
    rows = sorted((r.h, r.row_id) for r in df.collect())
    assert ranking.smallest_k_cut(df, "h", "row_id", {"a": 1500}, "g", {"a": 5000}) == {"a": rows[1499]}
