"""Enriched and capped landings: the table every comparison and model reads.

``typed_landings`` parses and cleans the raw rows, ``enrich`` adds the
exposure flag, derived features and the nearest half-hour rodent context,
and ``capped_study`` clips the three study measures to their Tukey fences
computed over the enriched table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.clean import (
    as_double,
    binarize,
    guarded_ratio,
    interval_flag,
    month_to_season,
    seconds_since_end,
)
from cohortlab.functions.timeparse import parse_local_time
from cohortlab.operators.asof import nearest_bucket_join
from cohortlab.operators.quantiles import bounds_of, cap_columns, fence_rows, fences_frame, tukey_fences
from cohortlab.operators.rollup import rollup_typed, typed_watch
from cohortlab.session import reuse
from cohortlab.plans.sqltext import study_ctes
from cohortlab.sources.readers import read_named

CAPPED_MEASURES = ["bat_landing_to_food", "seconds_after_rat_arrival", "efficiency"]

ENRICHED_COLUMNS = [
    "row_id", "start_dt", "rat_present", "time_since_rat_left", "bat_landing_to_food",
    "seconds_after_rat_arrival", "risk_bin", "reward_bin", "efficiency", "hours_after_sunset",
    "season_label", "bucket", "ctx_intensity", "ctx_food", "ctx_rat_minutes", "ctx_arrivals",
]

STUDY_COLUMNS = [
    "row_id", "rat_present", "bat_landing_to_food", "seconds_after_rat_arrival", "efficiency",
    "risk_bin", "reward_bin", "hours_after_sunset", "season_label", "ctx_intensity", "ctx_food",
    "ctx_rat_minutes", "ctx_arrivals", "time_since_rat_left",
]


def typed_landings(raw: DataFrame) -> DataFrame:
    """Parsed times, NaN-free numbers, 0/1 flags and the month's season."""
    return raw.select(
        "row_id",
        parse_local_time(F.col("start_time")).alias("start_dt"),
        parse_local_time(F.col("rat_period_start")).alias("period_start_dt"),
        parse_local_time(F.col("rat_period_end")).alias("period_end_dt"),
        parse_local_time(F.col("sunset_time")).alias("sunset_dt"),
        as_double("bat_landing_to_food").alias("bat_landing_to_food"),
        as_double("seconds_after_rat_arrival").alias("seconds_after_rat_arrival"),
        binarize("risk").alias("risk_bin"),
        binarize("reward").alias("reward_bin"),
        F.col("month"),
        month_to_season(F.col("month")).alias("month_season"),
        as_double("hours_after_sunset").alias("hours_after_sunset"),
        F.col("habit"),
        F.col("season"),
    )


def resolved_season(raw: DataFrame, typed: DataFrame, source: str) -> DataFrame:
    """Attach ``season_label`` chosen by ``source``.

    ``month`` (default) maps the month number; ``provided`` keeps the
    observer's label as text. Both are per-row projections.
    """
    if source == "month":
        return typed.withColumn("season_label", F.col("month_season"))
    if source == "provided":
        return typed.withColumn("season_label", F.col("season").cast("string"))
    raise ValueError(f"unknown season source: {source}")


def enrich(raw_landings: DataFrame, raw_watch: DataFrame, season_source: str = "month") -> DataFrame:
    """Landings with exposure, derived features and nearest rodent context.

    Keeps ``month`` and ``match`` besides the published enriched columns.
    """
    return enrich_typed(typed_landings(raw_landings), typed_watch(raw_watch), season_source)


def enrich_typed(typed_l: DataFrame, typed_w: DataFrame, season_source: str = "month") -> DataFrame:
    """``enrich`` of tables already parsed, as the ingestion jobs write them."""
    typed = resolved_season(typed_l, typed_l, season_source)
    start, ps, pe = F.col("start_dt"), F.col("period_start_dt"), F.col("period_end_dt")
    feats = typed.select(
        "row_id",
        "start_dt",
        interval_flag(start, ps, pe).alias("rat_present"),
        seconds_since_end(start, pe).alias("time_since_rat_left"),
        "bat_landing_to_food",
        "seconds_after_rat_arrival",
        "risk_bin",
        "reward_bin",
        guarded_ratio(F.col("reward_bin"), F.col("bat_landing_to_food")).alias("efficiency"),
        "hours_after_sunset",
        "season_label",
        "month",
    )
    joined = nearest_bucket_join(feats, "start_dt", rollup_typed(typed_w))
    return joined.select(
        *[c for c in feats.columns],
        F.col("_ctx.bucket").alias("bucket"),
        F.col("_ctx.mean_intensity").alias("ctx_intensity"),
        F.col("_ctx.mean_food").alias("ctx_food"),
        F.col("_ctx.sum_rat_minutes").alias("ctx_rat_minutes"),
        F.col("_ctx.sum_arrivals").alias("ctx_arrivals"),
        "match",
    )


def capped_study(raw_landings: DataFrame, raw_watch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(capped enriched landings, fences with counts outside them).

    The enriched table is written once; the fence passes and the capping
    projection read the columns they need from it. Efficiency comes from the
    uncapped delay and is capped on its own. Fences use every row, so test
    rows of a later split influence them, as in the study's design.
    """
    return capped_from_enriched(enrich(raw_landings, raw_watch))


def capped_from_enriched(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(capped table, fences) of an enriched table, which is written first."""
    enriched = reuse(enriched)
    rows = fence_rows(enriched, CAPPED_MEASURES)
    capped = cap_columns(enriched, bounds_of(rows), CAPPED_MEASURES)
    # n_capped is counted only by jobs that read the fences.
    return capped, fences_frame(enriched, rows)


def load_capped(spark: SparkSession, folder: str) -> DataFrame:
    """Capped study table (with ``month`` and ``match``) from a raw folder."""
    capped, _ = capped_study(read_named(spark, folder, "landings"), read_named(spark, folder, "rat_watch"))
    return capped


def enrich_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing with exposure flag, derived features and rodent context."""
    e = enrich(read_named(spark, folder, "landings"), read_named(spark, folder, "rat_watch"))
    return e.select(*ENRICHED_COLUMNS)


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Tukey fences of delay, seconds after arrival and efficiency (enriched)."""
    e = reuse(enrich(read_named(spark, folder, "landings"), read_named(spark, folder, "rat_watch")))
    return tukey_fences(e, CAPPED_MEASURES)


def write_study_table(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the capped study table and its fences under ``out_dir``.

    Returns the written study table read back.
    """
    capped, fences = capped_study(read_named(spark, folder, "landings"), read_named(spark, folder, "rat_watch"))
    capped.select(*STUDY_COLUMNS).write.mode("errorifexists").parquet(f"{out_dir}/study")
    fences.write.mode("errorifexists").parquet(f"{out_dir}/fences")
    return spark.read.parquet(f"{out_dir}/study")


def prepare_study_table(spark: SparkSession, folder: str) -> DataFrame:
    """The capped study table, written to a fresh folder of the shared workspace."""
    from cohortlab.session import work_dir

    return write_study_table(spark, folder, work_dir(spark, "study"))


def cohort_summary(capped: DataFrame) -> DataFrame:
    """Per exposure cohort: n, mean capped delay, its 95% interval and mean food."""
    d = F.col("bat_landing_to_food")
    return capped.groupBy("rat_present").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(d).alias("n_delay"),
        F.avg(d).alias("mean_delay"),
        (F.lit(1.96) * F.stddev_samp(d) / F.sqrt(F.count(d))).alias("delay_half_width"),
        F.avg("ctx_food").alias("mean_ctx_food"),
    )


def exposure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Does capped delay differ by exposure, and in what context? (one row per cohort)"""
    return cohort_summary(load_capped(spark, folder))


ENRICH_LANDINGS_SQL = f"""WITH {study_ctes()}
SELECT {", ".join(ENRICHED_COLUMNS)} FROM enriched"""

PREPARE_STUDY_TABLE_SQL = f"""WITH {study_ctes()}
SELECT {", ".join(STUDY_COLUMNS)} FROM study"""


def _fence_sql(col: str) -> str:
    return f"""SELECT '{col}' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower,
       q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM enriched WHERE {col} < q1 - 1.5 * (q3 - q1) OR {col} > q3 + 1.5 * (q3 - q1)) AS n_capped
FROM (SELECT quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.75) AS q3 FROM enriched
      WHERE {col} IS NOT NULL)"""


IQR_FENCES_SQL = f"WITH {study_ctes()} " + " UNION ALL ".join(_fence_sql(c) for c in CAPPED_MEASURES)
