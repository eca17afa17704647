"""Validation over held-out nights, against plain least squares."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from cohortlab.operators.regression import CANDIDATES
from cohortlab.plans.unseen import validate_by_night

SCHEMA = "start_dt timestamp_ntz, bat_landing_to_food double, season_label string, " + ", ".join(f"{c} double" for c in CANDIDATES)


def test_folds_of_nights(spark):
    rng = random.Random(8)
    rows = []
    for i in range(300):
        start = datetime(2026, 1, 1, 20) + timedelta(hours=rng.randrange(16), days=rng.randrange(23))
        # One season occurs only on nights of a single fold.
        fold = ((start - timedelta(hours=12)).date() - date(1970, 1, 1)).days % 5
        season = "Autumn" if fold == 2 and rng.random() < 0.5 else rng.choice(["Summer", "Winter", "Spring", None])
        x = [rng.choice([None, rng.gauss(0, 1), rng.gauss(2, 1)]) for _ in CANDIDATES[:-2]] + [4.0, None]
        rows.append((start, rng.choice([None, -1.0, 0.0, math.exp(1 + (x[0] or 0) + rng.random())]), season, *x))
    found = {r.fold: r for r in validate_by_night(spark.createDataFrame(rows, SCHEMA)).collect()}
    used = [(((r[0] - timedelta(hours=12)).date() - date(1970, 1, 1)).days, r) for r in rows if r[1] is not None and r[1] > -1]
    assert sorted(found) == list(range(5))
    for fold, got in found.items():
        train, test = ([r for n, r in used if (n % 5 == fold) == held] for held in (False, True))
        levels = sorted({r[2] for r in train if r[2]})[1:]
        medians = [np.median([r[3 + j] for r in train if r[3 + j] is not None]) for j in range(len(CANDIDATES) - 2)]
        design = lambda part: np.array([[1.0, *(m if v is None else v for v, m in zip(r[3:], medians)), *(r[2] == s for s in levels)] for r in part])
        y, z = (np.log1p([r[1] for r in part]) for part in (train, test))
        error = z - design(test) @ np.linalg.lstsq(design(train), y, rcond=None)[0]
        want = (len({n for n, _ in used if n % 5 == fold}), len(train), len(test), 1 - (error**2).sum() / ((z - z.mean()) ** 2).sum(),
                abs(error).mean(), math.sqrt((error**2).mean()), math.sqrt(((z - y.mean()) ** 2).mean()))
        assert tuple(got)[1:] == pytest.approx(want)


def test_too_few_rows(spark):
    row = (datetime(2026, 1, 1, 20), 3.0, None, *[None] * len(CANDIDATES))
    assert validate_by_night(spark.createDataFrame([row] * 7, SCHEMA)).count() == 0
    assert validate_by_night(spark.createDataFrame([], SCHEMA)).count() == 0
