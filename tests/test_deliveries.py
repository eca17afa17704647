"""Merged deliveries and removed resubmissions, with own rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortlab.plans.quality import remove_resubmissions
from cohortlab.sources.deliveries import merge_delivery
from cohortlab.sources.schemas import LANDINGS_SCHEMA

NAN = float("nan")


def _plain(rows) -> set:
    return {tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows}


def test_merged_delivery_and_log(spark, tmp_path):
    schema = "row_id long, risk double, season string"
    stored = spark.createDataFrame([(1, 1.0, "dry"), (2, NAN, None), (3, 0.5, "Dry"), (4, None, "wet")], schema)
    second = spark.createDataFrame([(2, NAN, None), (3, 0.5, "dry"), (4, 2.0, None), (5, None, None)], schema)
    merged = merge_delivery(stored, second, f"{tmp_path}/one")
    assert _plain(merged.collect()) == {
        (1, 1.0, "dry", "not_sent"), (2, "nan", None, "same"), (3, 0.5, "dry", "corrected"), (4, 2.0, None, "corrected"), (5, None, None, "added")}
    log = spark.read.parquet(f"{tmp_path}/one/log").collect()
    assert _plain(log) == {(3, "season", "Dry", "dry"), (4, "risk", None, "2.0"), (4, "season", "wet", None)}
    again = merge_delivery(merged.drop("change"), second, f"{tmp_path}/two")
    assert _plain(again.drop("change").collect()) == _plain(merged.drop("change").collect())
    assert spark.read.parquet(f"{tmp_path}/two/log").count() == 0


def test_resubmissions_are_removed_once(spark, tmp_path):
    """A third of all rows has one content; case and blanks tell texts apart."""
    rows = [{"row_id": i, "habit": "feed", "risk": NAN} for i in range(50, 90)]
    rows += [{"row_id": i, "habit": h} for i, h in enumerate(["feed", "Feed", "feed ", None, "feed", None])]
    rows += [{"row_id": i, "habit": f"h{i}"} for i in range(100, 170)]
    raw = spark.createDataFrame([tuple(r.get(f.name) for f in LANDINGS_SCHEMA) for r in rows], LANDINGS_SCHEMA)
    kept = remove_resubmissions(raw, f"{tmp_path}/one")
    copies = {r.row_id: r.n_copies for r in kept.collect()}
    assert copies == {50: 40, 0: 2, 1: 1, 2: 1, 3: 2} | {i: 1 for i in range(100, 170)}
    ledger = {(r.row_id, r.first_row_id) for r in spark.read.parquet(f"{tmp_path}/one/ledger").collect()}
    assert ledger == {(i, 50) for i in range(51, 90)} | {(4, 0), (5, 3)}
    again = remove_resubmissions(kept.drop("n_copies"), f"{tmp_path}/two")
    assert again.count() == len(copies) and again.where(F.col("n_copies") > 1).count() == 0
