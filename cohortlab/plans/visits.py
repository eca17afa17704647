"""Rodents at the site: separate visits, and every landing's exposure to any of them.

Each landing reports one interval during which a rodent was about. Taken
together, the intervals of all landings say when the site had rodents at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.clean import as_double, interval_flag
from cohortlab.functions.timeparse import epoch_micros, from_epoch_micros, parse_local_time
from cohortlab.operators.intervals import sweep
from cohortlab.plans.sqltext import sql_time
from cohortlab.session import reuse
from cohortlab.sources.readers import read_named


def _reports(raw: DataFrame) -> DataFrame:
    """``row_id, at, begin, end, own, risky``: parsed once; unusable intervals are null."""
    start, begin, end = (parse_local_time(F.col(c)) for c in ("start_time", "rat_period_start", "rat_period_end"))
    parsed = raw.select("row_id", "risk", start.alias("s"), begin.alias("b"), end.alias("e"))
    usable = lambda c: F.when(F.col("b") <= F.col("e"), epoch_micros(F.col(c)))
    risky = F.coalesce((as_double("risk") > 0.5).cast("long"), F.lit(0).cast("long"))
    own = interval_flag(F.col("s"), F.col("b"), F.col("e"))
    return reuse(parsed.select("row_id", epoch_micros(F.col("s")).alias("at"), usable("b").alias("begin"), usable("e").alias("end"), own.alias("own"), risky.alias("risky")))


def _intervals(reports: DataFrame) -> DataFrame:
    """Intervals that begin together as one, with their latest end and their number."""
    known = reports.where("begin is not null")
    return known.groupBy(F.col("begin").alias("at")).agg(F.max("end").alias("end"), F.count("*").alias("n_reports"))


def exposure_of(landings: DataFrame) -> DataFrame:
    """``row_id, own_present, site_present, seconds_since_rodent`` of every landing.

    A landing whose start can't be read counts as not exposed, with no time
    since the last rodent.
    """
    reports = _reports(landings)
    moments = reports.where("at is not null").select("row_id", "at", "own")
    swept = sweep(_intervals(reports).drop("n_reports"), moments).where("row_id is not null")
    present = F.col("latest_end") >= F.col("at")
    since = F.when(~present, (F.col("at") - F.col("latest_end")) / F.lit(1_000_000.0))
    found = swept.select("row_id", F.col("own").alias("own_present"), F.coalesce(present.cast("int"), F.lit(0)).alias("site_present"), since.alias("seconds_since_rodent"))
    none = reports.where("at is null").select("row_id", F.lit(0).alias("own_present"), F.lit(0).alias("site_present"), F.lit(None).cast("double").alias("seconds_since_rodent"))
    return found.unionByName(none)


def visits_of(landings: DataFrame) -> DataFrame:
    """``visit_start, visit_end, n_reports, n_landings, n_risk``: overlapping intervals merged.

    Landings are counted per moment first, so a moment with very many of them
    is one row from there on.
    """
    reports = _reports(landings)
    moments = reports.where("at is not null").groupBy("at").agg(F.count("*").alias("n_landings"), F.sum("risky").alias("n_risk"))
    swept = sweep(_intervals(reports), moments).where("latest_end >= at")
    counts = [F.coalesce(F.sum(c), F.lit(0).cast("long")).alias(c) for c in ("n_reports", "n_landings", "n_risk")]
    visits = swept.groupBy("stretch").agg(F.max("end").alias("end"), *counts)
    time: list[Column] = [from_epoch_micros(F.col("stretch")).alias("visit_start"), from_epoch_micros(F.col("end")).alias("visit_end")]
    return visits.select(*time, "n_reports", "n_landings", "n_risk")


def site_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Was any rodent at the site when a bat landed, and if not, since when?"""
    return exposure_of(read_named(spark, folder, "landings"))


def rodent_visits(spark: SparkSession, folder: str) -> DataFrame:
    """The separate rodent visits, with the landings and risks taken during each."""
    return visits_of(read_named(spark, folder, "landings"))


_REPORTS = f"""l AS (SELECT row_id, risk, {sql_time('start_time')} AS s, {sql_time('rat_period_start')} AS b,
              {sql_time('rat_period_end')} AS e FROM landings),
i AS (SELECT b, e FROM l WHERE b <= e)"""

SITE_EXPOSURE_SQL = f"""
WITH {_REPORTS},
t AS (SELECT s, coalesce(bool_or(e >= s), false) AS present, max(e) AS latest
      FROM (SELECT DISTINCT s FROM l WHERE s IS NOT NULL) LEFT JOIN (SELECT DISTINCT b, e FROM i) ON b <= s GROUP BY s)
SELECT row_id, CASE WHEN l.s BETWEEN b AND e THEN 1 ELSE 0 END AS own_present,
       CASE WHEN present THEN 1 ELSE 0 END AS site_present,
       CASE WHEN NOT present THEN date_diff('second', latest, l.s)::DOUBLE END AS seconds_since_rodent
FROM l LEFT JOIN t ON l.s = t.s"""

RODENT_VISITS_SQL = f"""
WITH {_REPORTS},
m AS (SELECT b, e, max(e) OVER (ORDER BY b, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM i),
v AS (SELECT b, e, sum(CASE WHEN latest IS NULL OR b > latest THEN 1 ELSE 0 END) OVER (ORDER BY b, e ROWS UNBOUNDED PRECEDING) AS v FROM m),
w AS (SELECT min(b) AS visit_start, max(e) AS visit_end, count(*) AS n_reports FROM v GROUP BY v)
SELECT visit_start, visit_end, n_reports, count(s) AS n_landings,
       count(*) FILTER (WHERE risk > 0.5 AND NOT isnan(risk)) AS n_risk
FROM w LEFT JOIN l ON s BETWEEN visit_start AND visit_end GROUP BY visit_start, visit_end, n_reports"""
