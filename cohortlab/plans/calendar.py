"""Per-night reports that use the study's night calendar.

The calendar holds one row per night, so it is small by construction; it
is still broadcast only after its size is counted. Landings reach their
night through an equi-join on the calendar date (a landing after midnight
can only belong to the night that began the day before), never a range
join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.clean import as_double
from cohortlab.functions.timeparse import parse_local_time, seconds_between, time_floor
from cohortlab.operators.rollup import typed_watch
from cohortlab.plans.sqltext import sql_num, sql_time, study_ctes
from cohortlab.plans.summaries import exposed_landings
from cohortlab.session import broadcast_if_small, reuse
from cohortlab.sources.readers import read_named

MAX_CALENDAR_ROWS = 1_000_000


def parsed_nights(spark: SparkSession, folder: str) -> DataFrame:
    nights = read_named(spark, folder, "nights")
    return nights.select(
        "night_date",
        parse_local_time(F.col("sunset_time")).alias("sunset_dt"),
        parse_local_time(F.col("sunrise_time")).alias("sunrise_dt"),
    )


def night_of(events: DataFrame, ts: str, nights: DataFrame) -> DataFrame:
    """Add ``night_date``: the night with the latest sunset at or before ``ts``,
    provided ``ts`` is before that night's sunrise.

    Each calendar day ``d`` gets one lookup row holding the night whose
    sunset falls on ``d`` and the one whose sunset falls on ``d - 1``.
    """
    by_day = nights.where(F.col("sunset_dt").isNotNull()).select(
        F.to_date("sunset_dt").alias("_d"), "night_date", "sunset_dt", "sunrise_dt"
    )
    today = by_day.select(
        F.col("_d").alias("_day"),
        F.struct("night_date", "sunset_dt", "sunrise_dt").alias("_same"),
    )
    prev = by_day.select(
        F.date_add("_d", 1).alias("_day"),
        F.struct("night_date", "sunset_dt", "sunrise_dt").alias("_prev"),
    )
    lookup = today.join(prev, on="_day", how="full_outer")
    lookup = broadcast_if_small(reuse(lookup), MAX_CALENDAR_ROWS)
    keyed = events.withColumn("_day", F.to_date(F.col(ts)))
    j = keyed.join(lookup, on="_day", how="left")
    t = F.col(ts)
    same_started = F.col("_same").isNotNull() & (F.col("_same.sunset_dt") <= t)
    chosen = F.when(same_started, F.col("_same")).otherwise(F.col("_prev"))
    j = j.withColumn("_night", chosen)
    inside = F.col("_night.sunset_dt") <= t
    inside = inside & (t < F.col("_night.sunrise_dt"))
    return j.withColumn("night_date", F.when(inside, F.col("_night.night_date"))).drop("_day", "_same", "_prev", "_night")


def nightly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per night: landings, exposed share, mean raw delay and landings per dark hour."""
    nights = parsed_nights(spark, folder)
    landings = exposed_landings(spark, folder).select(
        parse_local_time(F.col("start_time")).alias("start_dt"),
        "rat_present",
        as_double("bat_landing_to_food").alias("d"),
    )
    assigned = night_of(landings, "start_dt", nights).where(F.col("night_date").isNotNull())
    per_night = assigned.groupBy("night_date").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rat_present").alias("exposed_share"), F.avg("d").alias("mean_delay")
    )
    dark = nights.select("night_date", (seconds_between(F.col("sunset_dt"), F.col("sunrise_dt")) / 3600.0).alias("dark_hours"))
    out = dark.join(per_night, on="night_date", how="left")
    return out.select(
        "night_date", "dark_hours",
        F.coalesce(F.col("n"), F.lit(0).cast("bigint")).alias("n"),
        "exposed_share", "mean_delay",
        (F.coalesce(F.col("n"), F.lit(0)) / F.col("dark_hours")).alias("per_dark_hour"),
    )


NIGHTLY_ACTIVITY_SQL = f"""
WITH n AS (SELECT night_date, {sql_time('sunset_time')} AS ss, {sql_time('sunrise_time')} AS sr FROM nights),
l AS (SELECT {sql_time('start_time')} AS s,
             CASE WHEN {sql_time('start_time')} BETWEEN {sql_time('rat_period_start')}
                  AND {sql_time('rat_period_end')} THEN 1 ELSE 0 END AS rp,
             {sql_num('bat_landing_to_food')} AS d FROM landings),
a AS (SELECT l.*, (SELECT arg_max(night_date, ss) FROM n WHERE n.ss <= l.s) AS nd,
             (SELECT max(ss) FROM n WHERE n.ss <= l.s) AS mss FROM l WHERE s IS NOT NULL),
b AS (SELECT a.* FROM a JOIN n ON n.night_date = a.nd WHERE a.s < n.sr),
c AS (SELECT nd, count(*) AS cnt, avg(rp) AS es, avg(d) AS md FROM b GROUP BY nd)
SELECT n.night_date, date_diff('second', n.ss, n.sr) / 3600.0 AS dark_hours, coalesce(c.cnt, 0) AS n,
       c.es AS exposed_share, c.md AS mean_delay, coalesce(c.cnt, 0) / (date_diff('second', n.ss, n.sr) / 3600.0)
         AS per_dark_hour
FROM n LEFT JOIN c ON c.nd = n.night_date"""


def watch_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per night: expected, covered and missing half-hour watch windows."""
    nights = parsed_nights(spark, folder)
    start = time_floor(F.col("sunset_dt"), 30)
    first = F.when(start < F.col("sunset_dt"), F.timestamp_add("MINUTE", F.lit(30), start)).otherwise(start)
    last = F.timestamp_add("MICROSECOND", F.lit(-1), F.col("sunrise_dt"))
    grid = nights.where(F.col("sunset_dt") < F.col("sunrise_dt")).select(
        "night_date",
        F.explode(F.sequence(first, last, F.expr("INTERVAL 30 MINUTES"))).alias("g"),
    )
    watch = typed_watch(read_named(spark, folder, "rat_watch")).where(F.col("time_dt").isNotNull())
    buckets = watch.groupBy(time_floor(F.col("time_dt"), 30).alias("g")).agg(F.count(F.lit(1)).alias("_rows"))
    joined = grid.join(buckets, on="g", how="left")
    per_night = joined.groupBy("night_date").agg(
        F.count(F.lit(1)).alias("n_expected"),
        F.count("_rows").alias("n_covered"),
        F.coalesce(F.sum("_rows"), F.lit(0).cast("bigint")).alias("n_rows"),
    )
    out = nights.select("night_date").join(per_night, "night_date", "left")
    return out.select(
        "night_date",
        F.coalesce("n_expected", F.lit(0).cast("bigint")).alias("n_expected"),
        F.coalesce("n_covered", F.lit(0).cast("bigint")).alias("n_covered"),
        (F.coalesce("n_expected", F.lit(0)) - F.coalesce("n_covered", F.lit(0))).cast("bigint").alias("n_missing"),
        F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows"),
    )


WATCH_COVERAGE_SQL = f"""
WITH n AS (SELECT night_date, {sql_time('sunset_time')} AS ss, {sql_time('sunrise_time')} AS sr FROM nights),
g AS (SELECT night_date, unnest(generate_series(
        time_bucket(INTERVAL 30 MINUTE, ss) + CASE WHEN time_bucket(INTERVAL 30 MINUTE, ss) < ss
                                                   THEN INTERVAL 30 MINUTE ELSE INTERVAL 0 MINUTE END,
        sr - INTERVAL 1 MICROSECOND, INTERVAL 30 MINUTE)) AS g FROM n WHERE ss < sr),
w AS (SELECT time_bucket(INTERVAL 30 MINUTE, {sql_time('time')}) AS g, count(DISTINCT row_id) AS r
      FROM rat_watch WHERE {sql_time('time')} IS NOT NULL GROUP BY 1),
c AS (SELECT g.night_date, count(*) AS e, count(w.r) AS cv, coalesce(sum(w.r), 0) AS r
      FROM g LEFT JOIN w ON w.g = g.g GROUP BY g.night_date)
SELECT n.night_date, coalesce(c.e, 0) AS n_expected, coalesce(c.cv, 0) AS n_covered,
       coalesce(c.e, 0) - coalesce(c.cv, 0) AS n_missing, coalesce(c.r, 0) AS n_rows
FROM n LEFT JOIN c ON c.night_date = n.night_date"""


MATCH_KINDS = ("same", "earlier", "later", "none")


def context_match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How landings found their rodent context, per night, per season and overall.

    Each landing is matched to the same, the earlier or the later half hour
    of the rodent log, or to none. A drop in the matched share flags nights
    whose watch log is thin, so their context features rest on neighbours
    or are missing. One ``rollup`` pass over (season, night) gives all three
    levels: ``level`` is 'night' (one row per season and night; landings
    outside every night have a null night), 'season' or 'all'.
    """
    from cohortlab.plans.study import enrich

    landings = enrich(read_named(spark, folder, "landings"), read_named(spark, folder, "rat_watch")).select(
        "start_dt", "match", "season_label"
    )
    assigned = night_of(landings, "start_dt", parsed_nights(spark, folder))
    counts = [F.count_if(F.col("match") == F.lit(m)).alias(f"n_{m}") for m in MATCH_KINDS]
    rolled = assigned.rollup("season_label", "night_date").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n_landings"), *counts
    )
    level = F.when(F.col("_gid") == 0, F.lit("night")).when(F.col("_gid") == 1, F.lit("season")).otherwise(F.lit("all"))
    return rolled.select(
        level.alias("level"),
        "season_label",
        "night_date",
        "n_landings",
        *[f"n_{m}" for m in MATCH_KINDS],
        ((F.col("n_landings") - F.col("n_none")) / F.col("n_landings")).alias("matched_share"),
    )


CONTEXT_MATCH_SUMMARY_SQL = f"""
WITH {study_ctes()},
cal AS (SELECT night_date, {sql_time('sunset_time')} AS ss, {sql_time('sunrise_time')} AS sr FROM nights),
latest AS (SELECT en.*, (SELECT arg_max(night_date, ss) FROM cal WHERE cal.ss <= en.start_dt) AS nd
           FROM enriched en),
placed AS (SELECT latest.*, CASE WHEN latest.start_dt < cal.sr THEN latest.nd END AS night_date
           FROM latest LEFT JOIN cal ON cal.night_date = latest.nd)
SELECT CASE GROUPING(season_label, night_date) WHEN 0 THEN 'night' WHEN 1 THEN 'season' ELSE 'all' END AS level,
       season_label, night_date, count(*) AS n_landings,
       count(*) FILTER (WHERE match = 'same') AS n_same, count(*) FILTER (WHERE match = 'earlier') AS n_earlier,
       count(*) FILTER (WHERE match = 'later') AS n_later, count(*) FILTER (WHERE match = 'none') AS n_none,
       (count(*) - count(*) FILTER (WHERE match = 'none')) / count(*) AS matched_share
FROM placed GROUP BY ROLLUP (season_label, night_date)"""
