"""Half-hour rollup of the rodent watch log.

Each distinct log line (``row_id``) counts once: replayed lines are whole
copies, so they are dropped by key before aggregating. The rollup is a
plain ``groupBy`` on the floored time; partial aggregation keeps a busy
half hour from landing on one task, and null times drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.clean import as_double, month_to_season, smoothed_ratio
from cohortlab.functions.timeparse import parse_local_time, time_floor


def typed_watch(raw: DataFrame) -> DataFrame:
    """Distinct watch rows with parsed time, season and intensity columns.

    Lines are parsed before replays are dropped, so the de-duplication
    shuffles and hashes fixed-width values only (a text column would force
    a sort-based aggregate); text-derived columns are added afterwards.
    """
    parsed = raw.select(
        "row_id",
        parse_local_time(F.col("time")).alias("time_dt"),
        F.col("month"),
        as_double("hours_after_sunset").alias("hours_after_sunset"),
        F.col("bat_landing_number"),
        as_double("food_availability").alias("food_availability"),
        as_double("rat_minutes").alias("rat_minutes"),
        F.col("rat_arrival_number"),
    )
    return parsed.dropDuplicates(["row_id"]).select(
        "row_id",
        "time_dt",
        "month",
        month_to_season(F.col("month")).alias("month_season"),
        "hours_after_sunset",
        "bat_landing_number",
        "food_availability",
        "rat_minutes",
        "rat_arrival_number",
        smoothed_ratio(F.col("rat_arrival_number"), F.col("bat_landing_number")).alias(
            "rat_activity_intensity"
        ),
    )


def watch_rollup(raw: DataFrame, minutes: int = 30) -> DataFrame:
    """One row per grid bucket that has readable watch rows.

    Columns: bucket, mean_intensity, mean_food, sum_rat_minutes,
    sum_arrivals (0 when all null), first_season (season of the lowest
    row_id with a known season) and n_rows.
    """
    return rollup_typed(typed_watch(raw), minutes)


def rollup_typed(typed: DataFrame, minutes: int = 30) -> DataFrame:
    """``watch_rollup`` of a watch table already de-replayed and parsed.

    The first season is taken as the month of the lowest ``row_id`` whose
    month names a season, and named after the aggregation: every buffer is
    then fixed-width, so the rollup stays a hash aggregate.
    """
    w = typed.where(F.col("time_dt").isNotNull())
    month = F.col("month").try_cast("int")
    rolled = w.groupBy(time_floor(F.col("time_dt"), minutes).alias("bucket")).agg(
        F.avg("rat_activity_intensity").alias("mean_intensity"),
        F.avg("food_availability").alias("mean_food"),
        F.coalesce(F.sum("rat_minutes"), F.lit(0.0)).alias("sum_rat_minutes"),
        F.coalesce(F.sum("rat_arrival_number"), F.lit(0).cast("bigint")).alias("sum_arrivals"),
        F.min_by(month, F.when(F.col("month_season").isNotNull(), F.col("row_id"))).alias("_first_month"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return rolled.select(
        "bucket", "mean_intensity", "mean_food", "sum_rat_minutes", "sum_arrivals",
        month_to_season(F.col("_first_month")).alias("first_season"), "n_rows",
    )
