"""Ingestion of the raw field tables into typed tables plus quarantines.

Each job reads with the explicit schema, reports absent expected columns,
writes the typed table and writes the rows whose time cannot be read, in
full, to a quarantine folder beside it. Both writes are plain Parquet
folders, so a rerun into a fresh folder is idempotent.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.timeparse import parse_local_time
from cohortlab.operators.rollup import typed_watch
from cohortlab.sources.readers import absent_columns, read_table, table_path
from cohortlab.sources.schemas import LANDINGS_EXPECTED, LANDINGS_SCHEMA, RAT_WATCH_EXPECTED, RAT_WATCH_SCHEMA

log = logging.getLogger(__name__)

INGESTED_LANDINGS_COLUMNS = [
    "row_id", "start_dt", "period_start_dt", "period_end_dt", "sunset_dt", "bat_landing_to_food",
    "seconds_after_rat_arrival", "risk_bin", "reward_bin", "month", "month_season",
    "hours_after_sunset", "habit", "season",
]


def ingest_landings_to(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Write ``out_dir/typed`` and ``out_dir/quarantine``; return the typed table."""
    from cohortlab.plans.study import typed_landings

    missing = absent_columns(spark, source, LANDINGS_EXPECTED)
    if missing:
        log.warning("landings lacks expected columns: %s", ", ".join(missing))
    raw = read_table(spark, source, LANDINGS_SCHEMA)
    typed = typed_landings(raw).select(*INGESTED_LANDINGS_COLUMNS)
    typed.write.mode("errorifexists").parquet(f"{out_dir}/typed")
    stored = spark.read.parquet(f"{out_dir}/typed")
    raw.where(parse_local_time("start_time").isNull()).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return stored


def ingest_rat_watch_to(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Drop replayed lines, parse, write typed and quarantine tables."""
    missing = absent_columns(spark, source, RAT_WATCH_EXPECTED)
    if missing:
        log.warning("rat_watch lacks expected columns: %s", ", ".join(missing))
    raw = read_table(spark, source, RAT_WATCH_SCHEMA)
    typed = typed_watch(raw)
    typed.write.mode("errorifexists").parquet(f"{out_dir}/typed")
    stored = spark.read.parquet(f"{out_dir}/typed")
    # Only the few unreadable lines are de-replayed.
    unread = raw.where(parse_local_time("time").isNull()).dropDuplicates(["row_id"])
    unread.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return stored


def ingest_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed landings written to a fresh workspace folder, with a quarantine."""
    from cohortlab.session import work_dir

    return ingest_landings_to(spark, table_path(folder, "landings"), work_dir(spark, "landings"))


def ingest_rat_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-replayed watch log written to a fresh workspace folder."""
    from cohortlab.session import work_dir

    return ingest_rat_watch_to(spark, table_path(folder, "rat_watch"), work_dir(spark, "rat_watch"))


def _ingest_landings_sql() -> str:
    from cohortlab.plans.sqltext import sql_bin, sql_num, sql_season, sql_time

    return f"""
SELECT row_id, {sql_time('start_time')} AS start_dt, {sql_time('rat_period_start')} AS period_start_dt,
       {sql_time('rat_period_end')} AS period_end_dt, {sql_time('sunset_time')} AS sunset_dt,
       {sql_num('bat_landing_to_food')} AS bat_landing_to_food,
       {sql_num('seconds_after_rat_arrival')} AS seconds_after_rat_arrival,
       {sql_bin('risk')} AS risk_bin, {sql_bin('reward')} AS reward_bin, month,
       {sql_season('month')} AS month_season, {sql_num('hours_after_sunset')} AS hours_after_sunset, habit, season
FROM landings"""


def _ingest_rat_watch_sql() -> str:
    from cohortlab.plans.sqltext import sql_num, sql_season, sql_time

    return f"""
SELECT row_id, {sql_time('time')} AS time_dt, month, {sql_season('month')} AS month_season,
       {sql_num('hours_after_sunset')} AS hours_after_sunset, bat_landing_number,
       {sql_num('food_availability')} AS food_availability, {sql_num('rat_minutes')} AS rat_minutes,
       rat_arrival_number,
       CASE WHEN bat_landing_number + 1 <> 0 THEN rat_arrival_number / (bat_landing_number + 1.0) END
         AS rat_activity_intensity
FROM (SELECT DISTINCT * FROM rat_watch)"""


INGEST_LANDINGS_SQL = _ingest_landings_sql()
INGEST_RAT_WATCH_SQL = _ingest_rat_watch_sql()
