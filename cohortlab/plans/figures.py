"""The numbers behind the study's figures, in one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.describe import correlation_matrix, mean_ci
from cohortlab.operators.inference import unpivot_metrics
from cohortlab.operators.quantiles import exact_quantiles
from cohortlab.plans.sqltext import study_ctes
from cohortlab.plans.study import load_capped
from cohortlab.plans.summaries import BOX_STATS_DELAY_SQL, box_stats_frame, night_bin_frame
from cohortlab.session import work_dir

KEYS = {
    "section": "string", "metric": "string", "other_metric": "string", "season_label": "string",
    "rat_present": "int", "night_bin": "string", "statistic": "string",
}
MEDIANS = ["bat_landing_to_food", "efficiency"]
FLAGS = ["risk_bin", "reward_bin"]
BOX = ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]
COMPARED = ["bat_landing_to_food", "seconds_after_rat_arrival", "risk_bin", "reward_bin", "hours_after_sunset", "efficiency", "rat_present"]


def _numbers(table: DataFrame, section: str, statistics: list[str], **keys: Column) -> DataFrame:
    """One row per number of ``table``; keys that it lacks are null."""
    keys = {c: F.col(c) for c in table.columns if c in KEYS} | keys | {"section": F.lit(section)}
    known = [keys.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in KEYS.items() if c != "statistic"]
    numbers = F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in statistics])
    return table.select(*known, F.inline(numbers)).select(*KEYS, "value")


def figure_numbers(study: DataFrame) -> DataFrame:
    """Medians, box numbers, intervals, time-of-night counts and correlations of a capped study table.

    The key columns tell what a ``value`` describes: its section, metrics,
    groups and statistic; those that don't apply are null. Landings without a
    season count in figures over all seasons only.
    """
    medians = exact_quantiles(unpivot_metrics(study, MEDIANS, ["rat_present"]), "value", [0.5], by=["metric", "rat_present"])
    parts = [
        _numbers(medians.withColumnRenamed("value", "median"), "median", ["n", "median"]),
        _numbers(box_stats_frame(study), "box", BOX, metric=F.lit("bat_landing_to_food")),
        _numbers(mean_ci(study, ["rat_present"], {c: c for c in FLAGS}), "mean_ci", ["n", "mean", "half_width"]),
        _numbers(night_bin_frame(study), "night_bin", ["n"]),
        _numbers(correlation_matrix(study, COMPARED), "correlation", ["r"], metric=F.col("col_a"), other_metric=F.col("col_b")),
    ]
    return reduce(DataFrame.unionByName, parts)


def study_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The figure numbers, written as one table to a fresh folder of the shared workspace."""
    out = work_dir(spark, "summaries")
    figure_numbers(load_capped(spark, folder)).coalesce(1).write.parquet(out)
    return spark.read.parquet(out)


def _section(source: str, section: str, statistics: list[str], **keys: str) -> str:
    named = ", ".join(f"CAST({keys.get(c, 'NULL')} AS {'INT' if kind == 'int' else 'VARCHAR'}) AS {c}" for c, kind in KEYS.items() if c not in ("section", "statistic"))
    return " UNION ALL ".join(f"SELECT '{section}' AS section, {named}, '{s}' AS statistic, CAST({s} AS DOUBLE) AS value FROM {source}" for s in statistics)


def _correlation(a: str, b: str) -> str:
    r = "1.0" if a == b else f"regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a}))"
    source = f"(SELECT CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 THEN {r} END AS r FROM study)"
    return _section(source, "correlation", ["r"], metric=f"'{a}'", other_metric=f"'{b}'")


def _sql() -> str:
    present, season = {"rat_present": "rat_present"}, {"season_label": "season_label"}
    median = lambda c: f"(SELECT rat_present, count({c}) AS n, median({c}) AS median FROM study WHERE {c} IS NOT NULL GROUP BY 1)"
    interval = lambda c: f"(SELECT rat_present, count({c}) AS n, avg({c}) AS mean, 1.96 * stddev_samp({c}) / sqrt(count({c})) AS half_width FROM study GROUP BY 1)"
    bins = """(SELECT season_label, b.night_bin, count(*) FILTER (WHERE h > lo AND h <= hi) AS n
      FROM (SELECT season_label, hours_after_sunset AS h FROM study WHERE season_label IS NOT NULL AND hours_after_sunset BETWEEN 0 AND 24),
           (VALUES ('Early', -1, 2), ('Mid-Early', 2, 4), ('Mid-Late', 4, 6), ('Late', 6, 24)) b(night_bin, lo, hi) GROUP BY ALL)"""
    parts = [_section(median(c), "median", ["n", "median"], metric=f"'{c}'", **present) for c in MEDIANS]
    parts.append(_section(f"({BOX_STATS_DELAY_SQL})", "box", BOX, metric="'bat_landing_to_food'", **present, **season))
    parts += [_section(interval(c), "mean_ci", ["n", "mean", "half_width"], metric=f"'{c}'", **present) for c in FLAGS]
    parts.append(_section(bins, "night_bin", ["n"], night_bin="night_bin", **season))
    parts += [_correlation(a, b) for a in COMPARED for b in COMPARED]
    return f"WITH {study_ctes()} " + " UNION ALL ".join(parts)


STUDY_SUMMARIES_SQL = _sql()
