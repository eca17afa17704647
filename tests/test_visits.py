"""Sweeps over intervals and ranks over ranges, against brute force with tiny ranges."""

from __future__ import annotations

import random

import pytest

from cohortlab.operators.intervals import sweep
from cohortlab.operators.ordered import midranks
from cohortlab.plans.visits import exposure_of, visits_of

COLUMNS = "row_id long, start_time string, rat_period_start string, rat_period_end string, risk double"


def _clock(minute: int) -> str:
    return f"03/11/2025 {minute // 60:02d}:{minute % 60:02d}"


@pytest.mark.parametrize("rows_per_range", [3, 40, 10_000])
@pytest.mark.parametrize("span", [0, 4, 2_000])
def test_sweep(spark, rows_per_range, span):
    """With ``span`` 2,000 one stretch reaches over all ranges."""
    rng = random.Random(span)
    intervals = [(a, a + rng.randint(0, 3)) for a in rng.choices(range(300), k=40)] + [(5, 5 + span)] * 3
    moments = rng.choices(range(-5, 320), k=60) + [7] * 50
    found = sweep(
        spark.createDataFrame(intervals, "at long, end long"), spark.createDataFrame([(m, i) for i, m in enumerate(moments)], "at long, id long"), rows_per_range
    ).collect()
    assert len(found) == len(intervals) + len(moments)
    merged = []
    for a, b in sorted(intervals):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b)
        else:
            merged.append([a, b])
    for r in found:
        assert r.stretch == max((a for a, _ in merged if a <= r.at), default=None)
        if r.id is not None:
            assert r.latest_end == max((b for a, b in intervals if a <= r.at), default=None)


def test_exposure_and_visits(spark):
    # Made-up landings: overlapping, touching, reversed, unreadable and missing intervals.
    rows = [
        (1, _clock(59), _clock(60), _clock(65), 1.0),
        (2, _clock(70), _clock(63), _clock(70), 0.7),
        (3, _clock(71), None, _clock(90), None),
        (4, _clock(64), _clock(200), _clock(100), float("nan")),
        (5, "??", _clock(80), _clock(80), 1.0),
        (6, None, "31/02/2026 21:10", _clock(99), 1.0),
        (7, _clock(80), _clock(70), _clock(72), 0.5),
        (8, _clock(81), None, None, 1.0),
    ]
    landings = spark.createDataFrame(rows, COLUMNS)
    found = {r.row_id: tuple(r)[1:] for r in exposure_of(landings).collect()}
    assert found == {
        1: (0, 0, None), 2: (1, 1, None), 3: (0, 1, None), 4: (0, 1, None),
        5: (0, 0, None), 6: (0, 0, None), 7: (0, 1, None), 8: (0, 0, 60.0),
    }
    visits = sorted((r.visit_start.minute, r.visit_end.minute, r.n_reports, r.n_landings, r.n_risk) for r in visits_of(landings).collect())
    assert visits == [(0, 12, 3, 3, 1), (20, 20, 1, 1, 0)]
    assert exposure_of(landings.limit(0)).count() == visits_of(landings.limit(0)).count() == 0


@pytest.mark.parametrize("rows_per_range", [5, 60, 10_000])
def test_midranks_of_a_value_in_many_ranges(spark, rows_per_range):
    rng = random.Random(2)
    values = [rng.randint(0, 60) / 4 for _ in range(120)] + [7.25] * 90 + [None, None]
    rng.shuffle(values)
    found = midranks(spark.createDataFrame(list(enumerate(values)), "row_id long, x double"), "x", rows_per_range=rows_per_range).collect()
    known = [v for v in values if v is not None]
    assert len(found) == len(known)
    for r in found:
        assert r.midrank == sum(v < r.x for v in known) + (known.count(r.x) + 1) / 2
