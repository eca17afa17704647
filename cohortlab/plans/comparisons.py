"""Exposure and season comparisons: the study's hypothesis tests.

Raw-table tests read landings directly; the study tests read the capped
study table. Metrics are unpivoted so one distributed job tests them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.clean import as_double, night_bin
from cohortlab.operators.inference import anova_oneway, chi_square_2x2, kruskal_wallis, mann_whitney, unpivot_metrics
from cohortlab.operators.quantiles import exact_quantiles
from cohortlab.plans.study import load_capped
from cohortlab.plans.summaries import exposed_landings
from cohortlab.session import reuse

CONTINUOUS = ["bat_landing_to_food", "efficiency"]
BINARY = ["risk_bin", "reward_bin"]


def mann_whitney_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mann-Whitney and Cliff's delta of raw delay, inside vs outside the rodent interval."""
    x = reuse(exposed_landings(spark, folder).select("rat_present", as_double("bat_landing_to_food").alias("d")))
    test = mann_whitney(x, "rat_present", "d")
    med = exact_quantiles(x, "d", [0.5], by=["rat_present"])
    meds = med.agg(
        F.max(F.when(F.col("rat_present") == 1, F.col("value"))).alias("median1"),
        F.max(F.when(F.col("rat_present") == 0, F.col("value"))).alias("median0"),
    )
    return test.withColumn("_k", F.lit(1)).join(meds.withColumn("_k", F.lit(1)), "_k").select(
        "n1", "n0", "u", "p_value", "method", "delta", "median1", "median0"
    )


def _binary_long(df: DataFrame) -> DataFrame:
    return df.select(
        "rat_present",
        F.explode(
            F.array(
                F.struct(F.lit("risk").alias("outcome"), F.col("risk_bin").alias("o")),
                F.struct(F.lit("reward").alias("outcome"), F.col("reward_bin").alias("o")),
            )
        ).alias("b"),
    ).select("rat_present", "b.outcome", "b.o")


def chi_square_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Yates chi-square of exposure against risk-taking and against reward."""
    long = _binary_long(exposed_landings(spark, folder))
    out = chi_square_2x2(long, "rat_present", "o", by=["outcome"])
    return out.select("outcome", "n00", "n01", "n10", "n11", "chi2", "dof", "p_value")


def _season_values(spark: SparkSession, folder: str) -> DataFrame:
    return exposed_landings(spark, folder).select("season_label", as_double("bat_landing_to_food").alias("d"))


def anova_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """One-way ANOVA of raw delay across month-derived seasons."""
    return anova_oneway(_season_values(spark, folder), "season_label", "d")


def kruskal_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Kruskal-Wallis test of raw delay across month-derived seasons."""
    return kruskal_wallis(_season_values(spark, folder), "season_label", "d")


def exposure_tests_frame(capped: DataFrame) -> DataFrame:
    """Mann-Whitney on delay and efficiency, chi-square on risk and reward."""
    cont = unpivot_metrics(capped, CONTINUOUS, ["rat_present"])
    mw = mann_whitney(cont, "rat_present", "value", by=["metric"]).select(
        "metric", F.lit("mann_whitney").alias("test"), "n1", "n0", F.col("u").alias("statistic"),
        "p_value", F.col("delta").alias("effect"), F.lit(None).cast("int").alias("dof"),
    )
    binary = capped.select(
        "rat_present",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("o")) for m in BINARY])
        ).alias("b"),
    ).select("rat_present", "b.metric", "b.o")
    chi = chi_square_2x2(binary, "rat_present", "o", by=["metric"]).select(
        "metric", F.lit("chi_square").alias("test"),
        (F.col("n10") + F.col("n11")).alias("n1"), (F.col("n00") + F.col("n01")).alias("n0"),
        F.col("chi2").alias("statistic"), "p_value", F.lit(None).cast("double").alias("effect"), "dof",
    )
    return mw.unionByName(chi)


def season_tests_frame(capped: DataFrame) -> DataFrame:
    """ANOVA and Kruskal-Wallis of delay and efficiency across season labels."""
    long = unpivot_metrics(capped, CONTINUOUS, ["season_label"])
    anova = anova_oneway(long, "season_label", "value", by=["metric"]).select(
        "metric", F.lit("anova").alias("test"), "k", "n", F.col("f_stat").alias("statistic"), "p_value"
    )
    kw = kruskal_wallis(long, "season_label", "value", by=["metric"]).select(
        "metric", F.lit("kruskal").alias("test"), "k", "n", F.col("h_stat").alias("statistic"), "p_value"
    )
    return anova.unionByName(kw)


def exposure_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Exposed vs unexposed landings on the capped study table."""
    return exposure_tests_frame(load_capped(spark, folder))


def season_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Seasons compared on the capped study table."""
    return season_tests_frame(load_capped(spark, folder))


def battery_frame(capped: DataFrame) -> DataFrame:
    """Every exposure and season test in one long table (no multiplicity correction)."""
    exp = exposure_tests_frame(capped).select(
        F.lit("exposure").alias("family"), "metric", "test", (F.col("n1") + F.col("n0")).alias("n"),
        "statistic", "p_value", "effect", "dof",
    )
    sea = season_tests_frame(capped).select(
        F.lit("season").alias("family"), "metric", "test", "n", "statistic", "p_value",
        F.lit(None).cast("double").alias("effect"), (F.col("k") - 1).alias("dof"),
    )
    return exp.unionByName(sea)


def hypothesis_battery(spark: SparkSession, folder: str) -> DataFrame:
    """All of the study's tests on the capped study table, one row per test."""
    return battery_frame(load_capped(spark, folder))


def exposure_effect_within_season(spark: SparkSession, folder: str) -> DataFrame:
    """Mann-Whitney of capped delay by exposure, ranked within each season."""
    capped = load_capped(spark, folder).where(F.col("season_label").isNotNull())
    return mann_whitney(capped, "rat_present", "bat_landing_to_food", by=["season_label"]).select(
        "season_label", "n1", "n0", "u", "p_value", "method", "delta"
    )


def night_bin_tests_frame(capped: DataFrame) -> DataFrame:
    """ANOVA and Kruskal-Wallis of capped delay across time-of-night bins.

    ``scope`` is 'all' for every landing, else a season label: each landing
    is tested once overall and once within its season, in the same jobs.
    """
    label, _ = night_bin(F.col("hours_after_sunset"))
    scoped = capped.select(
        label.alias("night_bin"),
        "bat_landing_to_food",
        F.explode(F.array(F.lit("all"), F.col("season_label"))).alias("scope"),
    ).where(F.col("scope").isNotNull())
    anova = anova_oneway(scoped, "night_bin", "bat_landing_to_food", by=["scope"]).select(
        "scope", F.lit("anova").alias("test"), "k", "n", F.col("f_stat").alias("statistic"), "p_value"
    )
    kw = kruskal_wallis(scoped, "night_bin", "bat_landing_to_food", by=["scope"]).select(
        "scope", F.lit("kruskal").alias("test"), "k", "n", F.col("h_stat").alias("statistic"), "p_value"
    )
    return anova.unionByName(kw)


def delay_by_night_bin_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Does capped delay change through the night? Overall and within each season."""
    return night_bin_tests_frame(load_capped(spark, folder))
