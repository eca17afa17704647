"""Reports over a small study whose answers are worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import cleaning, comparisons, models, summaries
from cohortlab.sources.schemas import LANDINGS_SCHEMA, RAT_WATCH_SCHEMA

# Made-up landings of one evening; a rodent is about from 20:00 to 20:30.
BASE = {"rat_period_start": "30/12/2025 20:00", "rat_period_end": "30/12/2025 20:30", "sunset_time": "30/12/2025 19:40"}
LANDINGS = [
    {"row_id": 1, "start_time": "30/12/2025 20:10", "risk": 1.0, "reward": 0.0, "month": 12, "bat_landing_to_food": 2.0},
    {"row_id": 2, "start_time": "30/12/2025 20:40", "risk": 0.7, "reward": 0.0, "month": 1, "bat_landing_to_food": 4.0},
    {"row_id": 3, "start_time": "30/12/2025 19:10", "risk": 0.5, "reward": None, "month": 4, "bat_landing_to_food": 6.0},
    {"row_id": 4, "start_time": "01/01/2026 19:10", "risk": None, "reward": -1.0, "month": 7, "bat_landing_to_food": None},
    {"row_id": 5, "start_time": "??", "risk": 0.0, "reward": 0.0, "month": 13, "hours_after_sunset": 3.5, "bat_landing_to_food": 9.0},
]
WATCH = [{"row_id": i, "time": "30/12/2025 20:00", "month": 12, "food_availability": x} for i, x in enumerate([0.4, None, float("nan"), -0.1])]


def _table(spark, rows, schema):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("study"))
    _table(spark, [BASE | row for row in LANDINGS], LANDINGS_SCHEMA).write.parquet(f"{out}/landings.parquet")
    _table(spark, WATCH, RAT_WATCH_SCHEMA).write.parquet(f"{out}/rat_watch.parquet")
    return out


def _by_id(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_season_comes_from_the_month_only_without_any_label(spark, folder):
    seasons = {1: "Summer", 2: "Summer", 3: "Autumn", 4: "Winter", 5: None}
    assert _by_id(cleaning.resolve_season(spark, folder)) == {i: (s, "month") for i, s in seasons.items()}
    labelled = _table(spark, LANDINGS, LANDINGS_SCHEMA).withColumn("season", F.when(F.col("row_id") == 2, " dry "))
    assert _by_id(cleaning.resolve_season_frame(labelled)) == {i: (" dry " if i == 2 else None, "provided") for i in seasons}
    without = labelled.drop("season")
    assert _by_id(cleaning.resolve_season_frame(without)) == {i: (s, "month") for i, s in seasons.items()}


def test_hours_are_rebuilt_only_if_mostly_missing(spark, folder):
    """Landings before sunset have no hours, and none has more than 24."""
    found = _by_id(cleaning.backfill_hours_after_sunset(spark, folder))
    assert found == {1: (pytest.approx(0.5), True), 2: (1.0, True), 3: (None, True), 4: (24.0, True), 5: (None, True)}
    half = _table(spark, LANDINGS[3:], LANDINGS_SCHEMA)
    assert _by_id(cleaning.backfill_hours_frame(half)) == {4: (None, False), 5: (3.5, False)}


def test_food_depletion(spark, folder):
    found = {r.row_id: r[-1] for r in cleaning.food_depletion_rate(spark, folder).collect()}
    assert found == {0: pytest.approx(2.0), 1: None, 2: None, 3: None}


def test_season_levels_and_dummies(spark, folder):
    assert tuple(summaries.season_level_count(spark, folder).first()) == (3, 1)
    found = {(r.row_id, r.level): r.is_level for r in cleaning.season_dummies(spark, folder).collect()}
    want = {1: "Summer", 2: "Summer", 3: "Autumn", 4: "Winter", 5: None}
    assert found == {(i, level): float(s == level) for i, s in want.items() for level in ("Summer", "Winter")}


def test_outcomes_by_exposure(spark, folder):
    """Nobody got food, so only reward 0 has cells; one exposed landing took a risk."""
    found = {(r.outcome, r.rat_present, r.outcome_value): r.n for r in summaries.exposure_outcome_crosstab(spark, folder).collect()}
    assert found == {("risk", 1, 1): 1, ("risk", 1, 0): 0, ("risk", 0, 1): 1, ("risk", 0, 0): 3, ("reward", 1, 0): 1, ("reward", 0, 0): 4}


def test_stacked_offsets(spark):
    rows = [("Summer", "Early")] * 3 + [("Summer", "Late")] * 2 + [("Winter", "Mid-Late"), (None, "Early"), ("Winter", None)]
    bins = [("Early", 1), ("Mid-Late", 2), ("Late", 3)]
    found = summaries.binned_counts(spark.createDataFrame(rows, "season string, bin string"), "season", "bin", bins).collect()
    assert {(r.season, r.night_bin): (r.n, r.offset) for r in found} == {
        ("Summer", "Early"): (3, 0), ("Summer", "Mid-Late"): (0, 3), ("Summer", "Late"): (2, 3),
        ("Winter", "Early"): (0, 0), ("Winter", "Mid-Late"): (1, 0), ("Winter", "Late"): (0, 1),
    }


def test_top_coefficients_keep_sign_and_break_ties_by_name(spark):
    rows = [("m", "b", -3.0), ("m", "a", 3.0), ("m", "c", 1.0), ("m", "intercept", 99.0), ("m", "d", -5.0), ("other", "a", 0.0)]
    found = models.top_coefficients_frame(spark.createDataFrame(rows, "model string, feature string, coefficient double"), 3)
    assert sorted(map(tuple, found.collect())) == [("m", 1, "d", -5.0), ("m", 2, "a", 3.0), ("m", 3, "b", -3.0), ("other", 1, "a", 0.0)]


def test_medians_fill_missing_features(spark):
    """Rows without a target neither count for the median nor appear."""
    hours = [1.0, 2.0, None, 10.0, 100.0]
    delay = [1.0, 2.0, 3.0, 4.0, None]
    columns = ["row_id", "bat_landing_to_food", "hours_after_sunset"]
    df = spark.createDataFrame([(i, d, h) for i, (d, h) in enumerate(zip(delay, hours))], "row_id long, bat_landing_to_food double, hours_after_sunset double")
    others = [c for c in (*models.CANDIDATES, "efficiency", "seconds_after_rat_arrival") if c not in columns]
    df = df.select("*", *[F.lit(None).cast("double").alias(c) for c in others], F.lit("Summer").alias("season_label"))
    design = models.delay_design(df)
    assert {r.row_id: r.hours_after_sunset for r in design.filled.collect()} == {0: 1.0, 1: 2.0, 2: 2.0, 3: 10.0}
    assert design.models["overall"].kept == ["hours_after_sunset"]


def test_battery_holds_every_test_once(spark):
    """Delay differs by exposure and season; flags that never vary have no test."""
    rows = [(i % 2, float(i % 2 * 10 + i // 2 % 5), 1.0, 0, i // 2 % 2, ("Summer", "Winter")[i // 20]) for i in range(40)]
    schema = "rat_present int, bat_landing_to_food double, efficiency double, risk_bin int, reward_bin int, season_label string"
    found = {(r.family, r.metric, r.test): r for r in comparisons.battery_frame(spark.createDataFrame(rows, schema)).collect()}
    names = sorted((family, test) for family, metric, test in found if metric == "bat_landing_to_food")
    assert [n[0] for n in names] == ["exposure", "season", "season"]
    exposure = next(r for (family, metric, _), r in found.items() if (family, metric) == ("exposure", "bat_landing_to_food"))
    assert exposure.n == 40 and exposure.effect == 1.0 and exposure.p_value < 1e-6
    assert not any(metric.startswith("risk") for _, metric, _ in found)
