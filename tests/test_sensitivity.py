"""Exposure effects under every combination of choices, against plain Python and the study's own table."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest

from cohortlab.operators.inference import mann_whitney
from cohortlab.plans.nights import METRICS
from cohortlab.plans.sensitivity import CHOICES, effects_by_choice, sensitivity_analysis
from cohortlab.plans.study import load_capped
from cohortlab.sources.schemas import LANDINGS_SCHEMA


def _landings(n: int) -> list[dict]:
    rng = random.Random(3)
    rows = []
    for i in range(n):
        if rows and rng.random() < 0.3:
            rows.append({**rng.choice(rows), "row_id": i})
            continue
        rows.append({
            "row_id": i, "start_time": rng.choice(["03/11/2025 21:30", "03/11/2025 23:30", "??", None]),
            "rat_period_start": rng.choice(["03/11/2025 21:00"] * 4 + [None]), "rat_period_end": "03/11/2025 22:00",
            "bat_landing_to_food": rng.choice([None, float("nan"), 0.0, 1.0, 2.0, 3.5, 4.0, 500.0]),
            "risk": rng.choice([None, float("nan"), 0.0, 0.7, 1.0]), "reward": rng.choice([None, 0.0, 1.0, 2.0]),
        })
    return rows


def _number(x):
    return None if x is None or x != x else x


def _expected(rows: list[dict], copies: str, exposure: str, outcomes: str, outliers: str) -> dict:
    seen, found = set(), {m: {0: [], 1: []} for m in METRICS}
    for r in rows:
        content = repr([v for k, v in r.items() if k != "row_id"])
        times = [r["start_time"], r["rat_period_start"], r["rat_period_end"]]
        readable = None not in times and "??" not in times
        repeated = content in seen
        seen.add(content)
        if (copies == "dropped" and repeated) or (exposure == "excluded" and not readable):
            continue
        flag = int(readable and "21:30" in times[0])
        risk, reward = (None if outcomes == "unknown" and _number(r[c]) is None else int((_number(r[c]) or 0) > 0.5) for c in ("risk", "reward"))
        delay = _number(r["bat_landing_to_food"])
        efficiency = None if reward is None else reward / delay if delay else reward
        for m, v in zip(METRICS, (delay, efficiency, risk, reward)):
            if v is not None:
                found[m][flag].append(v)
    for m in METRICS[:2] if outliers == "capped" else []:
        q1, q3 = np.quantile(found[m][0] + found[m][1], [0.25, 0.75])
        found[m] = {f: np.clip(v, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)).tolist() for f, v in found[m].items()}
    return found


def test_every_combination(spark):
    rows = _landings(150)
    df = spark.createDataFrame([tuple(r.get(f.name) for f in LANDINGS_SCHEMA) for r in rows], LANDINGS_SCHEMA)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in effects_by_choice(df).collect()}
    assert len(got) == 64
    for ways in product(*CHOICES.values()):
        for metric, sides in _expected(rows, *ways).items():
            a, b = sides[1], sides[0]
            delta = np.mean([np.sign(x - y) for x in a for y in b])
            assert got[(*ways, metric)] == pytest.approx((len(a), len(b), np.mean(a), np.mean(b), delta)), (ways, metric)


def test_no_landings(spark):
    found = effects_by_choice(spark.createDataFrame([], LANDINGS_SCHEMA)).collect()
    assert len(found) == 64 and {tuple(r)[5:] for r in found} == {(0, 0, None, None, None)}


def test_first_choices_give_the_study_itself(spark, sf0001):
    own = [ways[0] for ways in CHOICES.values()]
    found = {r.metric: r for r in sensitivity_analysis(spark, sf0001).collect() if list(r)[:4] == own}
    study = load_capped(spark, sf0001)
    for metric in METRICS:
        want = mann_whitney(study, "rat_present", metric).first()
        assert (found[metric].n1, found[metric].n0, found[metric].cliffs_delta) == pytest.approx((want.n1, want.n0, want.delta))
