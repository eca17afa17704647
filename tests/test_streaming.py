"""Streaming jobs: replays across batches, late lines and restarts from a
checkpoint give the batch answer."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cohortlab.operators.rollup import watch_rollup
from cohortlab.sources.readers import read_named
from cohortlab.sources.schemas import LANDINGS_SCHEMA, RAT_WATCH_SCHEMA
from cohortlab.streaming.jobs import exposure_counts_stream, landing_enrichment_stream, run, watch_rollup_stream
from cohortlab.streaming.versions import latest, publish

ROLLUP_COLS = ["bucket", "mean_intensity", "mean_food", "sum_rat_minutes", "sum_arrivals", "n_rows"]


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) else v for v in r))
    return sorted(out, key=str)


def test_watch_rollup_stream_restarts(spark, sf0001):
    raw = read_named(spark, sf0001, "rat_watch")
    src = tempfile.mkdtemp(prefix="watch-src-")
    # Newest lines first, so older (late) lines and replays arrive in later files.
    parts = raw.withColumn("_p", (F.col("row_id") % 4).cast("int"))
    for p in (3, 2):
        parts.where(F.col("_p") == p).drop("_p").write.parquet(os.path.join(src, f"part{p}"))
    base = tempfile.mkdtemp(prefix="watch-out-")
    run(watch_rollup_stream(spark, src + "/*", f"{base}/out", f"{base}/ck", files_per_batch=1))
    for p in (1, 0):
        parts.where(F.col("_p") == p).drop("_p").write.parquet(os.path.join(src, f"part{p}"))
    # A second copy of some lines, replayed later into the stream.
    raw.where(F.col("row_id") % 5 == 0).write.parquet(os.path.join(src, "replay"))
    run(watch_rollup_stream(spark, src + "/*", f"{base}/out", f"{base}/ck", files_per_batch=1))
    got = latest(spark, f"{base}/out/rollup")
    want = watch_rollup(raw)
    assert _rows(got, ROLLUP_COLS) == _rows(want, ROLLUP_COLS)


def test_exposure_counts_stream_matches_batch(spark, sf0001):
    raw = read_named(spark, sf0001, "landings")
    src = tempfile.mkdtemp(prefix="landing-src-")
    raw.where(F.col("row_id") % 2 == 1).write.parquet(os.path.join(src, "a"))
    base = tempfile.mkdtemp(prefix="counts-out-")
    run(exposure_counts_stream(spark, src + "/*", f"{base}/out", f"{base}/ck"))
    raw.where(F.col("row_id") % 2 == 0).write.parquet(os.path.join(src, "b"))
    run(exposure_counts_stream(spark, src + "/*", f"{base}/out", f"{base}/ck"))
    got = latest(spark, f"{base}/out/counts")
    assert got.agg(F.sum("n")).first()[0] == raw.count()
    from cohortlab.functions.clean import binarize

    assert got.agg(F.sum("n_risk")).first()[0] == raw.select(F.sum(binarize("risk"))).first()[0]


def _made_up_landings(spark):
    """Landings on both sides of noon, in and out of the rodent interval, and one unreadable start."""
    known = {"rat_period_start": "30/12/2017 22:30", "rat_period_end": "30/12/2017 23:30", "month": 12}
    given = [
        {"row_id": 1, "start_time": "30/12/2017 23:00", "bat_landing_to_food": 4.0, "risk": 1.0, "reward": 1.0},
        {"row_id": 2, "start_time": "31/12/2017 03:00", "risk": 0.0, "reward": 1.0},
        {"row_id": 3, "start_time": "31/12/2017 12:00", "risk": 1.0, "reward": 0.0},
        {"row_id": 4, "start_time": "soon after dusk", "risk": 1.0, "reward": 0.0},
    ]
    rows = [tuple((known | r).get(f.name) for f in LANDINGS_SCHEMA) for r in given]
    return spark.createDataFrame(rows, LANDINGS_SCHEMA)


def test_exposure_counts_per_night_around_noon(spark):
    src, base = tempfile.mkdtemp(prefix="noon-src-"), tempfile.mkdtemp(prefix="noon-out-")
    _made_up_landings(spark).write.parquet(os.path.join(src, "a"))
    run(exposure_counts_stream(spark, src + "/*", f"{base}/out", f"{base}/ck"))
    got = {(str(r.night), r.rat_present): (r.n, r.n_risk, r.n_reward) for r in latest(spark, f"{base}/out/counts").collect()}
    assert got == {
        ("2017-12-30", 1): (1, 1, 1),
        ("2017-12-30", 0): (1, 0, 1),
        ("2017-12-31", 0): (1, 1, 0),
        ("None", 0): (1, 1, 0),
    }


def test_landing_enrichment_stream_restarts_with_quarantine(spark):
    src, base = tempfile.mkdtemp(prefix="enrich-src-"), tempfile.mkdtemp(prefix="enrich-out-")
    line = {"row_id": 1, "time": "30/12/2017 23:05", "month": 12, "food_availability": 2.0, "rat_minutes": 3.0, "rat_arrival_number": 1}
    watch = spark.createDataFrame([tuple(line.get(f.name) for f in RAT_WATCH_SCHEMA)], RAT_WATCH_SCHEMA)
    landings = _made_up_landings(spark)
    for part, wanted in (("a", "row_id <= 2"), ("b", "row_id > 2")):
        landings.where(wanted).write.parquet(os.path.join(src, part))
        run(landing_enrichment_stream(spark, src + "/*", watch, f"{base}/out", f"{base}/ck"))
    rows = spark.read.parquet(f"{base}/out/enriched").collect()
    assert sorted(r.row_id for r in rows) == [1, 2, 3, 4]
    first = next(r for r in rows if r.row_id == 1)
    assert (first.rat_present, first.efficiency, first.ctx_food, first.ctx_arrivals) == (1, 0.25, 2.0, 1)
    assert (first.bucket.hour, first.bucket.minute) == (23, 0)
    assert [r.row_id for r in spark.read.parquet(f"{base}/out/quarantine").collect()] == [4]


def test_readers_always_find_a_complete_version(spark):
    out = tempfile.mkdtemp(prefix="versions-") + "/table"
    write = publish(out)
    write(spark.range(3), 0)
    reader = latest(spark, out)
    # A batch that died while it was being written leaves a folder that nobody is pointed to.
    os.makedirs(f"{out}/batch-1-lost")
    write(spark.range(5), 1)
    write(spark.range(6), 1)
    assert latest(spark, out).count() == 6 and reader.count() == 3
    write(spark.range(0), 2)
    assert latest(spark, out).count() == 0
