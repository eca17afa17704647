"""Structured Streaming versions of the rollup, the enrichment and the counts.

Every job reads its raw table as a file stream with the explicit schema,
keeps its progress in a checkpoint folder, and can be stopped and restarted
at any time: file sinks append each micro-batch exactly once, and the
running aggregates are written whole, each batch as a new version.
``run`` drives a job with an available-now trigger (process everything
present, then stop); a long-running deployment uses a processing-time
trigger instead.

State: the watch rollup remembers every ``row_id`` it has seen so that a
replayed log line is never counted twice, however late it arrives; the
running aggregates keep one row per bucket or per (night, season, cohort),
which grows with the study's time span, not with the data volume. Use the
RocksDB state store provider for large deployments.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlab.functions.clean import guarded_ratio, interval_flag
from cohortlab.functions.timeparse import evening_of, time_floor
from cohortlab.operators.asof import nearest_bucket_join
from cohortlab.operators.rollup import typed_watch, watch_rollup
from cohortlab.plans.study import typed_landings
from cohortlab.sources.schemas import LANDINGS_SCHEMA, RAT_WATCH_SCHEMA
from cohortlab.streaming.versions import publish


def _names_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file itself, not a folder of files."""
    files = spark.read.format("text").load(path).inputFiles()
    return len(files) == 1 and unquote(files[0]).rstrip("/").endswith("/" + path.rstrip("/").rpartition("/")[2])


def _source(spark: SparkSession, path: str, schema, files_per_batch: int | None) -> DataFrame:
    """File stream over a folder of Parquet files, or over one Parquet file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if any(ch in path for ch in "*?[{") or not _names_file(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent)


def run(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish, surfacing any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def watch_rollup_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> list[StreamingQuery]:
    """Maintain the half-hour rollup at ``out_dir/rollup`` (see ``versions``) and a quarantine.

    Lines are de-replayed by ``row_id`` across batches before aggregation,
    so a replay arriving in a later batch changes nothing; late lines still
    update their bucket because the aggregate keeps every bucket's state.
    """
    lines = _source(spark, source, RAT_WATCH_SCHEMA, files_per_batch)
    typed = typed_watch(lines)
    readable = typed.where(F.col("time_dt").isNotNull())
    rollup = readable.groupBy(time_floor(F.col("time_dt"), 30).alias("bucket")).agg(
        F.avg("rat_activity_intensity").alias("mean_intensity"),
        F.avg("food_availability").alias("mean_food"),
        F.coalesce(F.sum("rat_minutes"), F.lit(0.0)).alias("sum_rat_minutes"),
        F.coalesce(F.sum("rat_arrival_number"), F.lit(0).cast("bigint")).alias("sum_arrivals"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    q1 = (
        rollup.writeStream.outputMode("complete")
        .foreachBatch(publish(f"{out_dir}/rollup"))
        .option("checkpointLocation", f"{checkpoint}/rollup")
        .trigger(availableNow=True)
        .start()
    )
    bad = lines.where(typed_watch_time_missing()).dropDuplicates(["row_id"])
    q2 = (
        bad.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    return [q1, q2]


def typed_watch_time_missing():
    from cohortlab.functions.timeparse import parse_local_time

    return parse_local_time(F.col("time")).isNull()


def landing_enrichment_stream(
    spark: SparkSession,
    source: str,
    watch: DataFrame,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Append enriched landings to ``out_dir/enriched`` exactly once per row.

    The rodent context is the static rollup of ``watch``, resolved to the
    preferred bucket per half hour once and broadcast after a size check.
    Landings with an unreadable start also go to ``out_dir/quarantine``.
    """
    raw = _source(spark, source, LANDINGS_SCHEMA, files_per_batch)
    t = typed_landings(raw)
    feats = t.select(
        "row_id",
        "start_dt",
        interval_flag(F.col("start_dt"), F.col("period_start_dt"), F.col("period_end_dt")).alias("rat_present"),
        guarded_ratio(F.col("reward_bin"), F.col("bat_landing_to_food")).alias("efficiency"),
        F.col("month_season").alias("season_label"),
    )
    joined = nearest_bucket_join(feats, "start_dt", watch_rollup(watch))
    enriched = joined.select(
        "row_id", "start_dt", "rat_present", "efficiency", "season_label",
        F.col("_ctx.bucket").alias("bucket"),
        F.col("_ctx.mean_intensity").alias("ctx_intensity"),
        F.col("_ctx.mean_food").alias("ctx_food"),
        F.col("_ctx.sum_rat_minutes").alias("ctx_rat_minutes"),
        F.col("_ctx.sum_arrivals").alias("ctx_arrivals"),
    )
    q1 = (
        enriched.writeStream.outputMode("append").format("parquet")
        .option("path", f"{out_dir}/enriched")
        .option("checkpointLocation", f"{checkpoint}/enriched")
        .trigger(availableNow=True)
        .start()
    )
    from cohortlab.functions.timeparse import parse_local_time

    bad = raw.where(parse_local_time(F.col("start_time")).isNull())
    q2 = (
        bad.writeStream.outputMode("append").format("parquet")
        .option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    return [q1, q2]


def exposure_counts_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None
) -> list[StreamingQuery]:
    """Running landings, risk and reward counts per night, season and cohort, at ``out_dir/counts`` (see ``versions``)."""
    raw = _source(spark, source, LANDINGS_SCHEMA, files_per_batch)
    t = typed_landings(raw)
    keyed = t.select(
        evening_of(F.col("start_dt")).alias("night"),
        F.col("month_season").alias("season_label"),
        interval_flag(F.col("start_dt"), F.col("period_start_dt"), F.col("period_end_dt")).alias("rat_present"),
        "risk_bin",
        "reward_bin",
    )
    counts = keyed.groupBy("night", "season_label", "rat_present").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("risk_bin").cast("bigint").alias("n_risk"),
        F.sum("reward_bin").cast("bigint").alias("n_reward"),
    )
    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish(f"{out_dir}/counts"))
        .option("checkpointLocation", f"{checkpoint}/counts")
        .trigger(availableNow=True)
        .start()
    )
    return [q]
