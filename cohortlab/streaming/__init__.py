"""Structured Streaming jobs and their report entry points.

The report functions stream a raw table from a folder through the job,
wait for it to finish, and read back the written result; the checkpoint
and output folders are fresh subfolders of the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.session import work_dir
from cohortlab.sources.readers import read_named, table_path
from cohortlab.streaming.jobs import (
    exposure_counts_stream,
    landing_enrichment_stream,
    run,
    watch_rollup_stream,
)
from cohortlab.streaming.versions import latest


def stream_watch_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The half-hour watch rollup maintained by a stream over the watch log."""
    base = work_dir(spark, "watch-stream")
    run(watch_rollup_stream(spark, table_path(folder, "rat_watch"), f"{base}/out", f"{base}/checkpoint"))
    return latest(spark, f"{base}/out/rollup")


def stream_landing_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Landings enriched as they stream in, read back from the appended table."""
    base = work_dir(spark, "enrich-stream")
    watch = read_named(spark, folder, "rat_watch")
    run(
        landing_enrichment_stream(
            spark, table_path(folder, "landings"), watch, f"{base}/out", f"{base}/checkpoint"
        )
    )
    return spark.read.parquet(f"{base}/out/enriched")


def stream_exposure_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts per night, season and exposure after the whole stream."""
    base = work_dir(spark, "counts-stream")
    run(exposure_counts_stream(spark, table_path(folder, "landings"), f"{base}/out", f"{base}/checkpoint"))
    return latest(spark, f"{base}/out/counts")
