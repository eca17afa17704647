"""Rodent context reports: the half-hour rollup and the nearest-bucket join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.timeparse import parse_local_time
from cohortlab.operators.asof import nearest_bucket_join
from cohortlab.operators.rollup import watch_rollup as rollup_frame
from cohortlab.plans.sqltext import sql_floor30, sql_num, sql_season, sql_time
from cohortlab.sources.readers import read_named


def watch_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Half-hour buckets of intensity, food, rodent minutes, arrivals and season."""
    return rollup_frame(read_named(spark, folder, "rat_watch"))


_WATCH_BUCKETS = f"""
SELECT {sql_floor30(sql_time('time'))} AS bucket,
       avg(CASE WHEN bat_landing_number + 1 <> 0 THEN rat_arrival_number / (bat_landing_number + 1.0) END)
         AS mean_intensity,
       avg({sql_num('food_availability')}) AS mean_food,
       coalesce(sum({sql_num('rat_minutes')}), 0.0) AS sum_rat_minutes,
       CAST(coalesce(sum(rat_arrival_number), 0) AS BIGINT) AS sum_arrivals,
       arg_min({sql_season('month')}, CASE WHEN {sql_season('month')} IS NOT NULL THEN row_id END)
         FILTER (WHERE {sql_season('month')} IS NOT NULL) AS first_season,
       count(*) AS n_rows
FROM (SELECT DISTINCT * FROM rat_watch)
WHERE {sql_time('time')} IS NOT NULL
GROUP BY 1
"""
WATCH_ROLLUP_SQL = _WATCH_BUCKETS


def nearest_watch_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing with its nearest half-hour rodent bucket (earlier wins a tie)."""
    landings = read_named(spark, folder, "landings").select(
        "row_id", parse_local_time(F.col("start_time")).alias("start_dt")
    )
    joined = nearest_bucket_join(landings, "start_dt", rollup_frame(read_named(spark, folder, "rat_watch")))
    return joined.select(
        "row_id",
        F.col("_ctx.bucket").alias("matched_bucket"),
        "match",
        F.col("_ctx.mean_intensity").alias("mean_intensity"),
        F.col("_ctx.mean_food").alias("mean_food"),
        F.col("_ctx.sum_rat_minutes").alias("sum_rat_minutes"),
        F.col("_ctx.sum_arrivals").alias("sum_arrivals"),
        F.col("_ctx.first_season").alias("first_season"),
    )


NEAREST_WATCH_JOIN_SQL = f"""
WITH b AS ({_WATCH_BUCKETS}),
l AS (SELECT row_id, {sql_floor30(sql_time('start_time'))} AS k FROM landings),
m AS (
  SELECT l.row_id,
         CASE WHEN s.bucket IS NOT NULL THEN 'same' WHEN e.bucket IS NOT NULL THEN 'earlier'
              WHEN a.bucket IS NOT NULL THEN 'later' ELSE 'none' END AS match,
         coalesce(s.bucket, e.bucket, a.bucket) AS matched_bucket
  FROM l
  LEFT JOIN b s ON s.bucket = l.k
  LEFT JOIN b e ON e.bucket = l.k - INTERVAL 30 MINUTE
  LEFT JOIN b a ON a.bucket = l.k + INTERVAL 30 MINUTE)
SELECT m.row_id, m.matched_bucket, m.match, b.mean_intensity, b.mean_food, b.sum_rat_minutes,
       b.sum_arrivals, b.first_season
FROM m LEFT JOIN b ON b.bucket = m.matched_bucket
"""
