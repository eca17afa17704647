"""Per-row cleaning and feature reports over the raw tables.

Each report is a projection (no shuffle) unless it needs a whole-table
fact, which is computed as a scalar subquery that Catalyst runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.clean import (
    as_double,
    binarize,
    guarded_ratio,
    interval_flag,
    log1p_target,
    month_to_season,
    night_bin,
    seconds_since_end,
    smoothed_ratio,
    smoothed_reciprocal,
)
from cohortlab.functions.timeparse import parse_local_time, seconds_between
from cohortlab.operators.quantiles import bounds_of, cap_columns, fence_rows
from cohortlab.plans.sqltext import sql_bin, sql_num, sql_season, sql_time
from cohortlab.sources.readers import absent_columns, profile_table, read_named, table_path
from cohortlab.sources.schemas import LANDINGS_EXPECTED, RAT_WATCH_EXPECTED

TIME_COLUMNS = {
    "start_time": "start_dt",
    "rat_period_start": "period_start_dt",
    "rat_period_end": "period_end_dt",
    "sunset_time": "sunset_dt",
}


def _landings(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "landings")


def _profile(spark: SparkSession, folder: str, name: str, expected: list[str]) -> DataFrame:
    path = table_path(folder, name)
    missing = set(absent_columns(spark, path, expected))
    raw = spark.read.parquet(path)
    return profile_table(raw, expected, [c for c in expected if c not in missing])


def profile_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, absent expected columns and null share per landings column."""
    return _profile(spark, folder, "landings", LANDINGS_EXPECTED)


def profile_rat_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Row count (replays included), absent columns and null share per watch column."""
    return _profile(spark, folder, "rat_watch", RAT_WATCH_EXPECTED)


def parse_landing_times(spark: SparkSession, folder: str) -> DataFrame:
    """The four time texts of each landing with their parsed timestamps."""
    df = _landings(spark, folder)
    cols = ["row_id"]
    for raw, parsed in TIME_COLUMNS.items():
        cols += [F.col(raw), parse_local_time(F.col(raw)).alias(parsed)]
    return df.select(*cols)


PARSE_LANDING_TIMES_SQL = f"""
SELECT row_id,
       start_time, {sql_time('start_time')} AS start_dt,
       rat_period_start, {sql_time('rat_period_start')} AS period_start_dt,
       rat_period_end, {sql_time('rat_period_end')} AS period_end_dt,
       sunset_time, {sql_time('sunset_time')} AS sunset_dt
FROM landings
"""


def binarize_risk_reward(spark: SparkSession, folder: str) -> DataFrame:
    """Raw risk and reward with their 0/1 flags (1 when above 0.5)."""
    df = _landings(spark, folder)
    return df.select(
        "row_id", "risk", binarize("risk").alias("risk_bin"), "reward", binarize("reward").alias("reward_bin")
    )


BINARIZE_RISK_REWARD_SQL = f"""
SELECT row_id, risk, {sql_bin('risk')} AS risk_bin, reward, {sql_bin('reward')} AS reward_bin
FROM landings
"""


def month_season(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing's month and its southern-hemisphere season name."""
    df = _landings(spark, folder)
    return df.select("row_id", "month", month_to_season(F.col("month")).alias("season_from_month"))


MONTH_SEASON_SQL = f"SELECT row_id, month, {sql_season('month')} AS season_from_month FROM landings"


def resolve_season_frame(df: DataFrame) -> DataFrame:
    """Supplied label everywhere if any row has one, else the month's season."""
    if "season" in df.columns:
        has_label = df.select((F.count("season") > 0).alias("has")).scalar()
    else:
        has_label = F.lit(False)
    supplied = F.col("season").cast("string") if "season" in df.columns else F.lit(None).cast("string")
    return df.select(
        "row_id",
        F.when(has_label, supplied).otherwise(month_to_season(F.col("month"))).alias("season_resolved"),
        F.when(has_label, F.lit("provided")).otherwise(F.lit("month")).alias("source"),
    )


def resolve_season(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-table choice between the supplied season labels and the month's season."""
    return resolve_season_frame(_landings(spark, folder))


RESOLVE_SEASON_SQL = f"""
WITH s AS (SELECT count(season) > 0 AS has FROM landings)
SELECT row_id,
       CASE WHEN s.has THEN CAST(season AS VARCHAR) ELSE {sql_season('month')} END AS season_resolved,
       CASE WHEN s.has THEN 'provided' ELSE 'month' END AS source
FROM landings, s
"""


def backfill_hours_frame(df: DataFrame, max_null_share: float = 0.5, cap: float = 24.0) -> DataFrame:
    """Replace the whole hours column by elapsed hours when it is mostly null."""
    share = df.select(
        (F.count_if(as_double("hours_after_sunset").isNull()) / F.count(F.lit(1))).alias("s")
    ).scalar()
    elapsed = seconds_between(parse_local_time(F.col("sunset_time")), parse_local_time(F.col("start_time"))) / 3600.0
    repaired = F.when(elapsed < 0, F.lit(None).cast("double")).when(elapsed > cap, F.lit(cap)).otherwise(elapsed)
    backfilled = F.coalesce(share > F.lit(max_null_share), F.lit(False))
    return df.select(
        "row_id",
        F.when(backfilled, repaired).otherwise(as_double("hours_after_sunset")).alias("hours_fixed"),
        backfilled.alias("backfilled"),
    )


def backfill_hours_after_sunset(spark: SparkSession, folder: str) -> DataFrame:
    """Hours after sunset, rebuilt from the times only when mostly missing."""
    return backfill_hours_frame(_landings(spark, folder))


BACKFILL_HOURS_AFTER_SUNSET_SQL = f"""
WITH s AS (SELECT avg(CASE WHEN {sql_num('hours_after_sunset')} IS NULL THEN 1.0 ELSE 0.0 END) > 0.5 AS b
           FROM landings),
e AS (SELECT row_id, hours_after_sunset,
             date_diff('microsecond', {sql_time('sunset_time')}, {sql_time('start_time')}) / 3.6e9 AS el
      FROM landings)
SELECT row_id,
       CASE WHEN s.b THEN (CASE WHEN el < 0 THEN NULL WHEN el > 24 THEN 24.0 ELSE el END)
            ELSE {sql_num('hours_after_sunset')} END AS hours_fixed,
       s.b AS backfilled
FROM e, s
"""


def _times(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[parse_local_time(F.col(raw)).alias(parsed) for raw, parsed in TIME_COLUMNS.items()]
    )


def rat_presence_flag(spark: SparkSession, folder: str) -> DataFrame:
    """1 when the landing falls inside its own rodent interval, else 0."""
    t = _times(_landings(spark, folder))
    return t.select(
        "row_id", interval_flag(F.col("start_dt"), F.col("period_start_dt"), F.col("period_end_dt")).alias("rat_present")
    )


RAT_PRESENCE_SQL_EXPR = (
    f"(CASE WHEN {sql_time('start_time')} BETWEEN {sql_time('rat_period_start')} "
    f"AND {sql_time('rat_period_end')} THEN 1 ELSE 0 END)"
)
RAT_PRESENCE_FLAG_SQL = f"SELECT row_id, {RAT_PRESENCE_SQL_EXPR} AS rat_present FROM landings"


def seconds_since_rat_left(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from the rodent interval's end to a later landing, else null."""
    t = _times(_landings(spark, folder))
    return t.select("row_id", seconds_since_end(F.col("start_dt"), F.col("period_end_dt")).alias("time_since_rat_left"))


SECONDS_SINCE_RAT_LEFT_SQL = f"""
SELECT row_id,
       CASE WHEN {sql_time('start_time')} > {sql_time('rat_period_end')}
            THEN date_diff('microsecond', {sql_time('rat_period_end')}, {sql_time('start_time')}) / 1e6 END
         AS time_since_rat_left
FROM landings
"""


def foraging_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Reward per second of approach delay, or the reward when the delay is not positive."""
    df = _landings(spark, folder)
    return df.select("row_id", guarded_ratio(binarize("reward"), as_double("bat_landing_to_food")).alias("efficiency"))


FORAGING_EFFICIENCY_SQL = f"""
SELECT row_id,
       CASE WHEN {sql_num('bat_landing_to_food')} > 0 THEN {sql_bin('reward')} / bat_landing_to_food
            ELSE CAST({sql_bin('reward')} AS DOUBLE) END AS efficiency
FROM landings
"""


def rat_activity_intensity(spark: SparkSession, folder: str) -> DataFrame:
    """Rodent arrivals per bat landing, smoothed by one, per distinct watch row."""
    w = read_named(spark, folder, "rat_watch").dropDuplicates(["row_id"])
    return w.select("row_id", smoothed_ratio(F.col("rat_arrival_number"), F.col("bat_landing_number")).alias("intensity"))


RAT_ACTIVITY_INTENSITY_SQL = """
SELECT DISTINCT row_id,
       CASE WHEN bat_landing_number + 1 <> 0
            THEN rat_arrival_number / (bat_landing_number + 1.0) END AS intensity
FROM rat_watch
"""


def food_depletion_rate(spark: SparkSession, folder: str) -> DataFrame:
    """1 / (food availability + 0.1) per distinct watch row."""
    w = read_named(spark, folder, "rat_watch").dropDuplicates(["row_id"])
    return w.select("row_id", smoothed_reciprocal(F.col("food_availability")).alias("depletion_rate"))


FOOD_DEPLETION_RATE_SQL = f"""
SELECT DISTINCT row_id,
       CASE WHEN {sql_num('food_availability')} + 0.1 <> 0 THEN 1.0 / (food_availability + 0.1) END
         AS depletion_rate
FROM rat_watch
"""


def time_of_night_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Right-closed time-of-night bin and its ordinal from hours after sunset."""
    df = _landings(spark, folder)
    label, ordinal = night_bin(F.col("hours_after_sunset"))
    return df.select("row_id", label.alias("night_bin"), ordinal.alias("bin_ordinal"))


NIGHT_BIN_SQL_EXPR = (
    "CASE WHEN h >= 0 AND h <= 2 THEN {a} WHEN h > 2 AND h <= 4 THEN {b} "
    "WHEN h > 4 AND h <= 6 THEN {c} WHEN h > 6 AND h <= 24 THEN {d} END"
)
TIME_OF_NIGHT_BINS_SQL = f"""
SELECT row_id,
       {NIGHT_BIN_SQL_EXPR.format(a="'Early'", b="'Mid-Early'", c="'Mid-Late'", d="'Late'")} AS night_bin,
       {NIGHT_BIN_SQL_EXPR.format(a=1, b=2, c=3, d=4)} AS bin_ordinal
FROM (SELECT row_id, {sql_num('hours_after_sunset')} AS h FROM landings)
"""


def log_delay(spark: SparkSession, folder: str) -> DataFrame:
    """ln(1 + delay) for landings whose delay is known and above -1."""
    df = _landings(spark, folder)
    return df.select("row_id", log1p_target(F.col("bat_landing_to_food")).alias("log_delay")).where(
        F.col("log_delay").isNotNull()
    )


LOG_DELAY_SQL = f"""
SELECT row_id, ln(1 + bat_landing_to_food) AS log_delay
FROM landings WHERE {sql_num('bat_landing_to_food')} > -1
"""


def cap_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Delay and seconds after arrival clipped to their whole-table Tukey fences."""
    df = _landings(spark, folder).select("row_id", "bat_landing_to_food", "seconds_after_rat_arrival")
    cols = ["bat_landing_to_food", "seconds_after_rat_arrival"]
    capped = cap_columns(df, bounds_of(fence_rows(df, cols)), cols)
    return capped.select(
        "row_id",
        as_double("bat_landing_to_food").alias("delay_capped"),
        as_double("seconds_after_rat_arrival").alias("seconds_after_arrival_capped"),
    )


def _cap_sql(col: str) -> str:
    return f"""(SELECT quantile_cont({sql_num(col)}, 0.25) AS q1, quantile_cont({sql_num(col)}, 0.75) AS q3
              FROM landings)"""


CAP_OUTLIERS_SQL = f"""
WITH d AS {_cap_sql('bat_landing_to_food')}, s AS {_cap_sql('seconds_after_rat_arrival')}
SELECT row_id,
       CASE WHEN {sql_num('bat_landing_to_food')} < d.q1 - 1.5 * (d.q3 - d.q1) THEN d.q1 - 1.5 * (d.q3 - d.q1)
            WHEN {sql_num('bat_landing_to_food')} > d.q3 + 1.5 * (d.q3 - d.q1) THEN d.q3 + 1.5 * (d.q3 - d.q1)
            ELSE {sql_num('bat_landing_to_food')} END AS delay_capped,
       CASE WHEN seconds_after_rat_arrival < s.q1 - 1.5 * (s.q3 - s.q1) THEN s.q1 - 1.5 * (s.q3 - s.q1)
            WHEN seconds_after_rat_arrival > s.q3 + 1.5 * (s.q3 - s.q1) THEN s.q3 + 1.5 * (s.q3 - s.q1)
            ELSE {sql_num('seconds_after_rat_arrival')} END AS seconds_after_arrival_capped
FROM landings, d, s
"""


def season_dummies_frame(df: DataFrame, label: str, key: str = "row_id") -> DataFrame:
    """Long one-hot rows (key, level, is_level), alphabetically first level dropped.

    The distinct levels are a handful of labels, collected to plan the
    columns; with fewer than two levels the result is empty.
    """
    levels = sorted(r[0] for r in df.select(label).where(F.col(label).isNotNull()).distinct().collect())
    kept = levels[1:] if len(levels) >= 2 else []
    if not kept:
        return df.select(F.col(key), F.lit(None).cast("string").alias("level"), F.lit(None).cast("double").alias("is_level")).where(F.lit(False))
    return df.select(
        F.col(key),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(lv).alias("level"),
                        F.when(F.col(label) == F.lit(lv), F.lit(1.0)).otherwise(F.lit(0.0)).alias("is_level"),
                    )
                    for lv in kept
                ]
            )
        ).alias("d"),
    ).select(key, "d.level", "d.is_level")


def season_dummies(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 season indicators per landing for the regression design."""
    df = _landings(spark, folder).select("row_id", month_to_season(F.col("month")).alias("season_label"))
    return season_dummies_frame(df, "season_label")


SEASON_DUMMIES_SQL = f"""
WITH l AS (SELECT row_id, {sql_season('month')} AS s FROM landings),
lv AS (SELECT s AS level FROM (SELECT DISTINCT s FROM l WHERE s IS NOT NULL)
       WHERE s > (SELECT min(s) FROM l))
SELECT row_id, level, CASE WHEN s = level THEN 1.0 ELSE 0.0 END AS is_level FROM l, lv
"""


def _profile_sql(table: str, cols: list[str], doubles: set[str]) -> str:
    parts = []
    for c in cols:
        miss = f"{c} IS NULL" + (f" OR isnan({c})" if c in doubles else "")
        parts.append(
            f"SELECT '{c}' AS column_name, true AS present, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {miss}) AS n_null, count(*) FILTER (WHERE {miss}) / count(*) AS null_share FROM {table}"
        )
    return " UNION ALL ".join(parts)


PROFILE_LANDINGS_SQL = _profile_sql(
    "landings", LANDINGS_EXPECTED,
    {"bat_landing_to_food", "seconds_after_rat_arrival", "risk", "reward", "hours_after_sunset"},
)
PROFILE_RAT_WATCH_SQL = _profile_sql(
    "rat_watch", RAT_WATCH_EXPECTED, {"hours_after_sunset", "food_availability", "rat_minutes"}
)
