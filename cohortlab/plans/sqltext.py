"""Shared SQL fragments for the reference SQL kept beside each report.

The reference SQL states, in DuckDB's dialect over views named after the
raw tables, what a report returns; the test suite compares each report
with it. These helpers spell the same parsing and mapping rules in SQL.
"""

from __future__ import annotations

_DMY = r"\s*\d{1,2}/\d{1,2}/\d{4} \d{1,2}:[0-5]\d(:[0-5]\d)?\s*"
_ISO = r"\s*\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d\s*"
# The two accepted layouts as whole-text patterns, for SQL elsewhere.
DAY_FIRST_SQL_PATTERN = _DMY
ISO_SQL_PATTERN = _ISO


def sql_time(col: str) -> str:
    """SQL that parses a local time text as the library does."""
    t = f"trim({col}, ' \t\n\r')"
    return (
        f"(CASE WHEN regexp_full_match({col}, '{_DMY}') "
        f"THEN try_strptime({t}, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M']) "
        f"WHEN regexp_full_match({col}, '{_ISO}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END)"
    )


def sql_season(col: str) -> str:
    """SQL that maps a month number to its southern-hemisphere season."""
    return (
        f"(CASE WHEN {col} IN (12, 1, 2) THEN 'Summer' WHEN {col} IN (3, 4, 5) THEN 'Autumn' "
        f"WHEN {col} IN (6, 7, 8) THEN 'Winter' WHEN {col} IN (9, 10, 11) THEN 'Spring' END)"
    )


def sql_num(col: str) -> str:
    """SQL for a double with NaN as null."""
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def sql_bin(col: str) -> str:
    """SQL for the 0/1 flag: 1 when the value is above 0.5."""
    return f"(CASE WHEN {sql_num(col)} > 0.5 THEN 1 ELSE 0 END)"


def sql_floor30(ts: str) -> str:
    """SQL flooring a timestamp to the half hour."""
    return f"time_bucket(INTERVAL 30 MINUTE, {ts})"


def _clip(col: str, q: str) -> str:
    lo = f"({q}[1] - 1.5 * ({q}[2] - {q}[1]))"
    hi = f"({q}[2] + 1.5 * ({q}[2] - {q}[1]))"
    return f"(CASE WHEN {col} < {lo} THEN {lo} WHEN {col} > {hi} THEN {hi} ELSE {col} END)"


def study_ctes() -> str:
    """CTEs ending in ``enriched`` and ``study`` (capped, with ``month``)."""
    bucket = sql_floor30(sql_time("time"))
    season_w = sql_season("month")
    return f"""
w AS (SELECT DISTINCT * FROM rat_watch),
b AS (
  SELECT {bucket} AS bucket,
         avg(CASE WHEN bat_landing_number + 1 <> 0 THEN rat_arrival_number / (bat_landing_number + 1.0) END)
           AS mean_intensity,
         avg({sql_num('food_availability')}) AS mean_food,
         coalesce(sum({sql_num('rat_minutes')}), 0.0) AS sum_rat_minutes,
         CAST(coalesce(sum(rat_arrival_number), 0) AS BIGINT) AS sum_arrivals,
         arg_min({season_w}, row_id) FILTER (WHERE {season_w} IS NOT NULL) AS first_season
  FROM w WHERE {sql_time('time')} IS NOT NULL GROUP BY 1),
l AS (
  SELECT row_id, {sql_time('start_time')} AS s, {sql_time('rat_period_start')} AS ps,
         {sql_time('rat_period_end')} AS pe, {sql_num('bat_landing_to_food')} AS d,
         {sql_num('seconds_after_rat_arrival')} AS sa, {sql_bin('risk')} AS risk_bin,
         {sql_bin('reward')} AS reward_bin, month, {sql_num('hours_after_sunset')} AS hours_after_sunset,
         {sql_season('month')} AS season_label
  FROM landings),
e AS (
  SELECT l.*, CASE WHEN s BETWEEN ps AND pe THEN 1 ELSE 0 END AS rat_present,
         CASE WHEN s > pe THEN date_diff('microsecond', pe, s) / 1e6 END AS time_since_rat_left,
         CASE WHEN d > 0 THEN reward_bin / d ELSE CAST(reward_bin AS DOUBLE) END AS efficiency,
         {sql_floor30('s')} AS k
  FROM l),
j AS (
  SELECT e.*, coalesce(b0.bucket, b1.bucket, b2.bucket) AS bucket,
         CASE WHEN b0.bucket IS NOT NULL THEN 'same' WHEN b1.bucket IS NOT NULL THEN 'earlier'
              WHEN b2.bucket IS NOT NULL THEN 'later' ELSE 'none' END AS match
  FROM e LEFT JOIN b b0 ON b0.bucket = e.k
         LEFT JOIN b b1 ON b1.bucket = e.k - INTERVAL 30 MINUTE
         LEFT JOIN b b2 ON b2.bucket = e.k + INTERVAL 30 MINUTE),
enriched AS (
  SELECT j.row_id, j.s AS start_dt, j.rat_present, j.time_since_rat_left, j.d AS bat_landing_to_food,
         j.sa AS seconds_after_rat_arrival, j.risk_bin, j.reward_bin, j.efficiency, j.hours_after_sunset,
         j.season_label, j.bucket, b.mean_intensity AS ctx_intensity, b.mean_food AS ctx_food,
         b.sum_rat_minutes AS ctx_rat_minutes, b.sum_arrivals AS ctx_arrivals, j.month, j.match
  FROM j LEFT JOIN b ON b.bucket = j.bucket),
fq AS (
  SELECT quantile_cont(bat_landing_to_food, [0.25, 0.75]) AS qd,
         quantile_cont(seconds_after_rat_arrival, [0.25, 0.75]) AS qs,
         quantile_cont(efficiency, [0.25, 0.75]) AS qe
  FROM enriched),
study AS (
  SELECT row_id, rat_present, {_clip('bat_landing_to_food', 'qd')} AS bat_landing_to_food,
         {_clip('seconds_after_rat_arrival', 'qs')} AS seconds_after_rat_arrival,
         {_clip('efficiency', 'qe')} AS efficiency, risk_bin, reward_bin, hours_after_sunset, season_label,
         ctx_intensity, ctx_food, ctx_rat_minutes, ctx_arrivals, time_since_rat_left, month
  FROM enriched, fq)"""
