"""Data-quality reports over the raw landings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.clean import month_to_season, normalize_season_label
from cohortlab.functions.timeparse import DAY_FIRST_PATTERN, ISO_PATTERN, parse_local_time
from cohortlab.operators.ranking import join_on_keys
from cohortlab.plans.sqltext import DAY_FIRST_SQL_PATTERN, ISO_SQL_PATTERN, sql_season, sql_time
from cohortlab.session import broadcast_if_small, reuse, work_dir
from cohortlab.sources.readers import read_named
from cohortlab.sources.schemas import LANDINGS_EXPECTED


# Content hashes seen twice are sent to every task up to this count (about 50 MB).
MAX_REPEATED_HASHES = 2_000_000
# Whole contents are wider than hashes, so fewer are sent.
MAX_REPEATED_GROUPS = 200_000


def _repeated(raw: DataFrame, content: list[str]) -> DataFrame:
    """Landings whose content hash ``_hash`` occurs more than once, written once.

    Few landings have a copy, so only their full content goes on to be
    compared; counting 64-bit hashes combines copies before the shuffle.
    """
    hashed = raw.select("row_id", *content, F.xxhash64(*content).alias("_hash"))
    twice = reuse(hashed.groupBy("_hash").count().where("count > 1").select("_hash"))
    return reuse(hashed.join(broadcast_if_small(twice, MAX_REPEATED_HASHES), "_hash", "left_semi"))


def _content(raw: DataFrame) -> list[str]:
    return [c for c in LANDINGS_EXPECTED if c in raw.columns]


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of landings identical in every column but ``row_id``.

    Grouping treats null as equal to null and NaN as equal to NaN. The ids
    of a group end up together in ``other_row_ids``; ``duplicate_rows`` lists
    the same copies one per row, for groups of any size.
    """
    raw = read_named(spark, folder, "landings")
    content = _content(raw)
    groups = _repeated(raw, content).groupBy(*content).agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.min("row_id").alias("first_row_id"),
        F.collect_list("row_id").alias("_ids"),
    ).where(F.col("n_copies") >= 2)
    return groups.select(
        "first_row_id",
        "n_copies",
        F.array_sort(F.filter(F.col("_ids"), lambda i: i != F.col("first_row_id"))).alias("other_row_ids"),
    )


DUPLICATE_LANDINGS_SQL = f"""
SELECT min(row_id) AS first_row_id, count(*) AS n_copies,
       list_sort(list_filter(list(row_id), lambda x: x <> min(row_id))) AS other_row_ids
FROM landings
GROUP BY {", ".join(LANDINGS_EXPECTED)}
HAVING count(*) >= 2"""


def repeated_rows(raw: DataFrame) -> DataFrame:
    """``first_row_id, row_id`` for every landing that copies an earlier one.

    Null equals null and NaN equals NaN. The first id of each group is found
    by a combined aggregate and joined back to the copies, so no group is
    gathered in one place; adaptive execution splits a very large one.
    """
    content = _content(raw)
    rows = _repeated(raw, content)
    first = rows.groupBy("_hash", *content).agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("_n"))
    first = reuse(first.where("_n > 1").drop("_n"))
    found = join_on_keys(rows, broadcast_if_small(first, MAX_REPEATED_GROUPS), ["_hash", *content])
    return found.where("row_id != first_row_id").select("first_row_id", "row_id")


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every copied landing with the id of the first landing it equals."""
    return repeated_rows(read_named(spark, folder, "landings"))


DUPLICATE_ROWS_SQL = f"""
SELECT first_row_id, row_id
FROM (SELECT row_id, min(row_id) OVER (PARTITION BY {", ".join(LANDINGS_EXPECTED)}) AS first_row_id FROM landings)
WHERE row_id <> first_row_id"""


def remove_resubmissions(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write landings without copies to ``out_dir/landings`` and what was removed to ``out_dir/ledger``.

    Of landings that are equal but for their id, the smallest id stays;
    ``n_copies`` tells how many there were. The ledger names each removed row
    and the one kept for it. Returns the written landings.
    """
    spark = raw.sparkSession
    repeated_rows(raw).write.mode("errorifexists").parquet(f"{out_dir}/ledger")
    ledger = spark.read.parquet(f"{out_dir}/ledger")
    kept = ledger.groupBy(F.col("first_row_id").alias("row_id")).agg((F.count("*") + 1).alias("n_copies"))
    # Copies have no count, so one join tells them from rows that stay and from rows never repeated.
    marks = reuse(kept.unionByName(ledger.select("row_id", F.lit(0).cast("long").alias("n_copies"))))
    marked = raw.join(broadcast_if_small(marks, MAX_REPEATED_HASHES), "row_id", "left")
    marked = marked.withColumn("n_copies", F.coalesce("n_copies", F.lit(1).cast("long"))).where("n_copies > 0")
    marked.select(*raw.columns, "n_copies").write.mode("errorifexists").parquet(f"{out_dir}/landings")
    return spark.read.parquet(f"{out_dir}/landings")


def drop_resubmissions(spark: SparkSession, folder: str) -> DataFrame:
    """The landings without resubmitted copies, written with a ledger of the removed rows."""
    return remove_resubmissions(read_named(spark, folder, "landings"), work_dir(spark, "resubmissions"))


DROP_RESUBMISSIONS_SQL = f"""
SELECT row_id, {", ".join(LANDINGS_EXPECTED)}, n_copies
FROM (SELECT *, min(row_id) OVER w AS first_row_id, count(*) OVER w AS n_copies FROM landings
      WINDOW w AS (PARTITION BY {", ".join(LANDINGS_EXPECTED)}))
WHERE row_id = first_row_id"""


def season_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Observers' season labels against the month's season, with counts."""
    raw = read_named(spark, folder, "landings")
    x = raw.select(
        normalize_season_label(F.col("season")).alias("supplied"),
        month_to_season(F.col("month")).alias("derived"),
    )
    return x.groupBy("supplied", "derived").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "agree", F.coalesce(F.col("supplied") == F.col("derived"), F.lit(False))
    )


SEASON_LABEL_AGREEMENT_SQL = f"""
WITH x AS (
  SELECT CASE WHEN season IS NULL THEN NULL
              WHEN lower(trim(season, ' \t\n\r')) IN ('summer', 'autumn', 'winter', 'spring')
              THEN upper(substr(lower(trim(season, ' \t\n\r')), 1, 1)) || substr(lower(trim(season, ' \t\n\r')), 2)
              ELSE 'other' END AS supplied,
         {sql_season('month')} AS derived
  FROM landings)
SELECT supplied, derived, count(*) AS n, coalesce(supplied = derived, false) AS agree
FROM x GROUP BY supplied, derived"""


def field_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of checked and invalid values per landings check."""
    raw = read_named(spark, folder, "landings")
    checks: list[tuple[str, F.Column, F.Column]] = []
    for col in ("start_time", "rat_period_start", "rat_period_end", "sunset_time"):
        present = F.col(col).isNotNull()
        checks.append((f"{col}_bad", present, present & parse_local_time(F.col(col)).isNull()))
    m = F.col("month")
    checks.append(("month_bad", m.isNotNull(), m.isNotNull() & ~m.between(1, 12)))
    for col in ("risk", "reward"):
        x = F.col(col)
        ok = x.isNotNull()
        checks.append((f"{col}_bad", ok, ok & ~F.isnan(x) & ~x.isin(0.0, 1.0)))
    d = F.col("bat_landing_to_food")
    checks.append(("delay_nan", d.isNotNull(), d.isNotNull() & F.isnan(d)))
    h = F.col("hours_after_sunset")
    checks.append(("hours_negative", h.isNotNull() & ~F.isnan(h), h < 0))
    ps, pe = parse_local_time(F.col("rat_period_start")), parse_local_time(F.col("rat_period_end"))
    both = ps.isNotNull() & pe.isNotNull()
    checks.append(("interval_reversed", both, both & (pe < ps)))
    aggs = []
    for name, checked, bad in checks:
        aggs += [F.count_if(checked).alias(f"c__{name}"), F.count_if(F.coalesce(bad, F.lit(False))).alias(f"b__{name}")]
    counts = raw.agg(*aggs)
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("check_name"), F.col(f"c__{n}").alias("n_checked"), F.col(f"b__{n}").alias("n_bad"))
                    for n, _, _ in checks
                ]
            )
        ).alias("q")
    ).select("q.check_name", "q.n_checked", "q.n_bad")


def _time_check_sql(col: str) -> str:
    return (
        f"SELECT '{col}_bad' AS check_name, count({col}) AS n_checked, "
        f"count(*) FILTER (WHERE {col} IS NOT NULL AND {sql_time(col)} IS NULL) AS n_bad FROM landings"
    )


FIELD_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [_time_check_sql(c) for c in ("start_time", "rat_period_start", "rat_period_end", "sunset_time")]
    + [
        "SELECT 'month_bad', count(month), count(*) FILTER (WHERE month NOT BETWEEN 1 AND 12) FROM landings",
        "SELECT 'risk_bad', count(risk), count(*) FILTER (WHERE NOT isnan(risk) AND risk NOT IN (0, 1)) FROM landings",
        "SELECT 'reward_bad', count(reward), count(*) FILTER (WHERE NOT isnan(reward) AND reward NOT IN (0, 1)) FROM landings",
        "SELECT 'delay_nan', count(bat_landing_to_food), count(*) FILTER (WHERE isnan(bat_landing_to_food)) FROM landings",
        "SELECT 'hours_negative', count(*) FILTER (WHERE NOT isnan(hours_after_sunset)), "
        "count(*) FILTER (WHERE hours_after_sunset < 0) FROM landings",
        f"SELECT 'interval_reversed', count(*) FILTER (WHERE {sql_time('rat_period_start')} IS NOT NULL "
        f"AND {sql_time('rat_period_end')} IS NOT NULL), count(*) FILTER (WHERE "
        f"{sql_time('rat_period_end')} < {sql_time('rat_period_start')}) FROM landings",
    ]
)


# Time columns whose unreadable values send a row to quarantine, per table.
QUARANTINE_TIME_COLUMNS = {
    "landings": ("start_time", "rat_period_start", "rat_period_end", "sunset_time"),
    "rat_watch": ("time",),
}
UNREADABLE_REASONS = ("missing", "blank", "unknown_layout", "impossible_time")


def unreadable_reason(col: str) -> F.Column:
    """Why a time text cannot be read, or null when it can.

    'missing' (null), 'blank' (only white space), 'unknown_layout' (neither
    day-first nor ISO) or 'impossible_time' (the layout fits but names no
    calendar moment, such as 31 February).
    """
    text = F.col(col)
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(text.rlike(r"^\s*$"), F.lit("blank"))
        .when(~text.rlike(DAY_FIRST_PATTERN) & ~text.rlike(ISO_PATTERN), F.lit("unknown_layout"))
        .when(parse_local_time(text).isNull(), F.lit("impossible_time"))
    )


def _unreadable_counts(df: DataFrame, table: str, cols: tuple) -> DataFrame:
    """One pass: rows of the table, and unreadable values per column and reason."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), unreadable_reason(c).alias("reason")) for c in cols])
    counted = df.select(F.inline(entries)).groupBy("column_name", "reason").agg(F.count(F.lit(1)).alias("n"))
    # Every row yields one entry per column, so a column's entries total the rows.
    with_total = counted.withColumn("n_rows", F.sum("n").over(Window.partitionBy("column_name")))
    return with_total.where(F.col("reason").isNotNull()).select(
        F.lit(table).alias("table_name"), "column_name", "reason", "n", "n_rows", (F.col("n") / F.col("n_rows")).alias("share")
    )


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable time values per table, column and reason, with their share of rows.

    Landings are counted as submitted; watch lines once per ``row_id``,
    since replayed lines are whole copies. Each table takes one pass and a
    grouped count; only (column, reason) pairs that occur have a row.
    """
    landings = read_named(spark, folder, "landings")
    # Lines equal in row_id are whole copies, so distinct (row_id, time) pairs
    # are the distinct lines; a keys-only distinct stays a hash aggregate.
    watch = read_named(spark, folder, "rat_watch").select("row_id", "time").distinct()
    return _unreadable_counts(landings, "landings", QUARANTINE_TIME_COLUMNS["landings"]).unionByName(
        _unreadable_counts(watch, "rat_watch", QUARANTINE_TIME_COLUMNS["rat_watch"])
    )


def _quarantine_sql(table: str, source: str, col: str) -> str:
    reason = (
        f"CASE WHEN {col} IS NULL THEN 'missing' WHEN regexp_full_match({col}, '\\s*') THEN 'blank' "
        f"WHEN NOT regexp_full_match({col}, '{DAY_FIRST_SQL_PATTERN}') AND NOT regexp_full_match({col}, '{ISO_SQL_PATTERN}') "
        f"THEN 'unknown_layout' WHEN {sql_time(col)} IS NULL THEN 'impossible_time' END"
    )
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, reason, count(*) AS n, "
        f"(SELECT count(*) FROM {source}) AS n_rows, count(*) / (SELECT count(*) FROM {source}) AS share "
        f"FROM (SELECT {reason} AS reason FROM {source}) WHERE reason IS NOT NULL GROUP BY reason"
    )


QUARANTINE_SUMMARY_SQL = "WITH w AS (SELECT DISTINCT * FROM rat_watch) " + " UNION ALL ".join(
    [_quarantine_sql("landings", "landings", c) for c in QUARANTINE_TIME_COLUMNS["landings"]]
    + [_quarantine_sql("rat_watch", "w", "time")]
)
