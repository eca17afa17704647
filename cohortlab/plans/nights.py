"""Comparisons between nights: landings of one night are alike, nights are not."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.distributions import chi2_sf_col
from cohortlab.functions.timeparse import evening_of
from cohortlab.operators.inference import unpivot_metrics
from cohortlab.plans.study import load_capped

METRICS = ["bat_landing_to_food", "efficiency", "risk_bin", "reward_bin"]


def signed_ranks(differences: DataFrame, by: str = "metric", value: str = "d") -> DataFrame:
    """Wilcoxon's signed-rank test of paired differences, one row per group with two or more.

    Columns: ``by``, n_nights, mean_diff, n_nonzero, w (the rank sum of positive
    differences), z and p_value (normal, corrected for ties); z and p are null
    when every difference is 0. One group's pairs are ranked by one task: they
    are nights, not landings.
    """
    size = F.abs(F.col(value))
    moved = F.col(value) != 0
    order = Window.partitionBy(by, moved).orderBy(size)
    ties = F.count("*").over(Window.partitionBy(by, size))
    ranked = differences.withColumn("_t", ties.cast("double")).withColumn("_rank", F.rank().over(order) + (F.col("_t") - 1) / 2)
    sums = ranked.groupBy(by).agg(
        F.count("*").alias("n_nights"),
        F.avg(value).alias("mean_diff"),
        F.count_if(moved).alias("n_nonzero"),
        F.coalesce(F.sum(F.when(F.col(value) > 0, F.col("_rank"))), F.lit(0.0)).alias("w"),
        # Each of t tied values adds t^2 - 1, so a tie adds t^3 - t.
        F.coalesce(F.sum(F.when(moved, F.col("_t") * F.col("_t") - 1)), F.lit(0.0)).alias("_ties"),
    ).where("n_nights >= 2")
    m = F.col("n_nonzero").cast("double")
    spread = F.sqrt(m * (m + 1) * (2 * m + 1) / 24 - F.col("_ties") / 48)
    z = F.when(m > 0, F.try_divide(F.col("w") - m * (m + 1) / 4, spread))
    tested = sums.withColumn("z", z)
    # The square of a normal value has one degree of freedom.
    p = F.when(F.col("z").isNotNull(), chi2_sf_col(F.coalesce(F.col("z") * F.col("z"), F.lit(0.0)), F.lit(1)))
    return tested.select(by, "n_nights", "mean_diff", "n_nonzero", "w", "z", p.alias("p_value"))


def night_differences(study: DataFrame, metrics: list[str] = METRICS) -> DataFrame:
    """``metric, night, d``: each night's exposed mean less its unexposed one, where both exist."""
    known = study.where("start_dt is not null").withColumn("night", evening_of(F.col("start_dt")))
    long = unpivot_metrics(known, metrics, ["night", "rat_present"])
    mean = lambda flag: F.avg(F.when(F.col("rat_present") == flag, F.col("value")))
    nights = long.groupBy("metric", "night").agg(F.round(mean(1) - mean(0), 9).alias("d"))
    return nights.where("d is not null")


def night_paired_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Do exposed landings differ from unexposed ones of the same night?"""
    return signed_ranks(night_differences(load_capped(spark, folder)))
