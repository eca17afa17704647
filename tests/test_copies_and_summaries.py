"""Copied landings row by row, the study's summaries, and sessions left without caches."""

from __future__ import annotations

import math

from cohortlab.plans.quality import repeated_rows
from cohortlab.plans.report import summary_rows
from cohortlab.plans.study import STUDY_COLUMNS, exposure_summary
from cohortlab.sources.schemas import LANDINGS_SCHEMA


def _landing(row_id, **values):
    return tuple(row_id if f.name == "row_id" else values.get(f.name) for f in LANDINGS_SCHEMA)


def test_copies_with_nulls_nan_and_a_large_group(spark):
    rows = [
        _landing(7, habit="pick", risk=math.nan),
        _landing(3, habit="pick", risk=math.nan),
        _landing(4, habit="pick"),
        _landing(5),
        _landing(9),
        _landing(6, habit=""),
        *[_landing(100 + i, habit="fast", month=1) for i in range(2000)],
    ]
    found = repeated_rows(spark.createDataFrame(rows, LANDINGS_SCHEMA))
    got = {(r.first_row_id, r.row_id) for r in found.collect()}
    assert got == {(3, 7), (5, 9)} | {(100, 100 + i) for i in range(1, 2000)}
    assert repeated_rows(spark.createDataFrame([], LANDINGS_SCHEMA)).count() == 0


def test_summaries_of_hand_made_landings(spark):
    columns = {c: "double" for c in STUDY_COLUMNS} | {"row_id": "long", "rat_present": "int", "season_label": "string"}
    columns |= {"risk_bin": "int", "reward_bin": "int"}
    given = [
        {"rat_present": 1, "bat_landing_to_food": 1.0, "ctx_food": 2.0, "risk_bin": 1, "hours_after_sunset": 1.0},
        {"rat_present": 1, "bat_landing_to_food": 2.0, "ctx_food": 4.0, "risk_bin": 0, "hours_after_sunset": 2.0},
        {"rat_present": 1, "bat_landing_to_food": 6.0, "ctx_food": 12.0, "risk_bin": None, "hours_after_sunset": 5.0},
        {"rat_present": 0, "bat_landing_to_food": None, "ctx_food": 1.0, "risk_bin": 0, "hours_after_sunset": None},
    ]
    rows = [tuple({"row_id": i, "season_label": "Winter", **r}.get(c) for c in STUDY_COLUMNS) for i, r in enumerate(given)]
    study = spark.createDataFrame(rows, ", ".join(f"{c} {columns[c]}" for c in STUDY_COLUMNS))
    got = {(r.section, r.subject, r.statistic): r.value for part in summary_rows(study) for r in part.collect()}
    want = {
        ("cohort_sizes", "1", "n"): 3,
        ("cohort_sizes", "0", "share"): 0.25,
        ("median_delay", "1", "median_delay"): 2,
        ("means", "risk:1", "n"): 2,
        ("means", "risk:1", "mean"): 0.5,
        ("delay_box", "all:1", "q1"): 1.5,
        ("delay_box", "Winter:1", "q3"): 4,
        ("delay_box", "all:1", "whisker_high"): 6,
        ("night_bins", "Winter:Early", "n"): 2,
        ("night_bins", "Winter:Mid-Late", "n"): 1,
        ("night_bins", "Winter:Late", "n"): 0,
        ("correlations", "bat_landing_to_food:ctx_food", "n"): 3,
        ("correlations", "bat_landing_to_food:ctx_food", "r"): 1,
    }
    for key, value in want.items():
        assert math.isclose(got[key], value, rel_tol=1e-9), (key, got[key], value)


def test_reports_leave_nothing_cached(spark, sf0001):
    spark.catalog.clearCache()
    exposure_summary(spark, sf0001).collect()
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
