"""Behaviour at the ends of the scale: very large cohorts, few rows, no rows."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from cohortlab.functions.distributions import chi2_sf, f_sf, mann_whitney_exact_p, mann_whitney_p
from cohortlab.operators.regression import CANDIDATES
from cohortlab.plans.models import delay_design
from cohortlab.sources.delimited import read_csv_table
from cohortlab.sources.ingest import ingest_landings_to
from cohortlab.sources.readers import profile_table
from cohortlab.sources.schemas import LANDINGS_EXPECTED, LANDINGS_SCHEMA


def test_exact_p_has_no_size_limit():
    below, above = (mann_whitney_p(1000.0, n, 8, 0.0, 1) for n in (2_499_999, 2_500_001))
    assert below[1] == above[1] == "exact"
    assert below[0] == pytest.approx(above[0], rel=1e-4) and below[0] < 1e-30
    assert 0 < mann_whitney_exact_p(4e9, 8, 4_000_000_000) < 1
    assert mann_whitney_p(2.0, 2, 2, 60.0, 4) == (1.0, "normal")


@pytest.mark.parametrize("m, n", [(1, 9), (3, 7), (5, 6), (8, 8)])
def test_exact_p_counts_arrangements(m, n):
    sums = [sum(ranks) - m * (m + 1) // 2 for ranks in itertools.combinations(range(1, m + n + 1), m)]
    for u in range(0, m * n + 1, 3):
        low = sum(s <= min(u, m * n - u) for s in sums)
        assert mann_whitney_exact_p(u, m, n) == pytest.approx(min(1.0, 2 * low / math.comb(m + n, m)))


def test_tails_against_closed_forms():
    for x in (0.01, 1.0, 30.0, 400.0):
        assert chi2_sf(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-12)
        assert chi2_sf(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-12)
        assert chi2_sf(x, 4) == pytest.approx(math.exp(-x / 2) * (1 + x / 2), rel=1e-12)
    for f in (0.001, 0.9, 8.0, 60.0):
        for d2 in (1, 2, 7, 500, 10**9):
            assert f_sf(f, 2, d2) == pytest.approx(math.exp(-d2 / 2 * math.log1p(2 * f / d2)), rel=1e-6)
        assert f_sf(f, 1, 1) == pytest.approx(1 - 2 / math.pi * math.atan(math.sqrt(f)), rel=1e-9)
        assert f_sf(f, 3, 10**10) == pytest.approx(chi2_sf(3 * f, 3), rel=1e-5)


def study(spark, n: int, delay, season="Spring"):
    rows = spark.range(n).withColumnRenamed("id", "row_id")
    features = [(F.pmod(F.xxhash64("row_id", F.lit(c)), F.lit(97)) / 97.0).alias(c) for c in CANDIDATES]
    rest = [c for c in ("efficiency", "seconds_after_rat_arrival") if c not in CANDIDATES]
    return rows.select(
        "row_id", *features, *[F.lit(0.5).alias(c) for c in rest], delay.cast("double").alias("bat_landing_to_food"),
        (F.lit(season) if isinstance(season, str) else season).alias("season_label"),
    )


def test_design_of_few_delays_keeps_the_delay_target(spark):
    found = delay_design(study(spark, 60, F.when(F.col("row_id") < 5, F.col("row_id") + 1)))
    rows = {r.row_id: r.label for r in found.filled.collect()}
    assert rows == {i: pytest.approx(math.log1p(i + 1)) for i in range(5)}
    assert found.models["overall"].known[: len(CANDIDATES)] == list(CANDIDATES)


def test_season_without_delays_is_no_baseline(spark):
    names = F.element_at(F.array(*map(F.lit, ["Autumn", "Spring", "Summer", "Winter"])), (F.col("row_id") % 4 + 1).cast("int"))
    found = delay_design(study(spark, 80, F.when(F.col("row_id") % 4 > 0, F.col("row_id")), names))
    assert found.dummies == ["Summer", "Winter"]


def test_design_of_no_rows(spark):
    assert delay_design(study(spark, 0, F.lit(1.0))).filled.count() == 0


def test_profile_of_an_empty_table(spark):
    nothing = spark.createDataFrame([], LANDINGS_SCHEMA)
    found = profile_table(nothing, LANDINGS_EXPECTED, nothing.columns).collect()
    assert len(found) == len(LANDINGS_EXPECTED) and all(r.null_share is None for r in found)


def test_csv_with_line_breaks_and_suffixes(spark, tmp_path):
    (tmp_path / "log.csv").write_text('row_id,habit,risk,reward\n1,"fed,\nthen ""left""",12d,0.5\n2,fed,7f,1e0\n')
    found = read_csv_table(spark, f"{tmp_path}/log.csv", LANDINGS_SCHEMA).orderBy("row_id").collect()
    assert [(r.row_id, r.habit, r.risk, r.reward) for r in found] == [(1, 'fed,\nthen "left"', None, 0.5), (2, "fed", None, 1.0)]


def test_quarantine_holds_unreadable_landings(spark, tmp_path):
    times = ["01/02/2026 21:10", "31/02/2026 21:10", None, "??", "2026-02-01 21:10:00"]
    rows = [tuple({"row_id": i, "start_time": t}.get(f.name) for f in LANDINGS_SCHEMA) for i, t in enumerate(times)]
    spark.createDataFrame(rows, LANDINGS_SCHEMA).write.parquet(f"{tmp_path}/in.parquet")
    typed = ingest_landings_to(spark, f"{tmp_path}/in.parquet", f"{tmp_path}/out")
    bad = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert typed.count() == 5 and sorted((r.row_id, r.start_time) for r in bad.collect()) == [(i, times[i]) for i in (1, 2, 3)]
