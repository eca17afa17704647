"""The study's results table and the end-to-end study job.

The results table holds numbers only, in long form
``(section, subject, statistic, value)``: fences, test results, fit
metrics, top coefficients and the cohort summaries: sizes, medians, means
with intervals, box-plot numbers, time-of-night counts and correlations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators.describe import correlation_matrix, mean_ci, value_counts
from cohortlab.operators.regression import RegressionStudy
from cohortlab.plans.comparisons import battery_frame
from cohortlab.plans.models import top_coefficients_frame
from cohortlab.plans.study import STUDY_COLUMNS, capped_from_enriched, enrich, enrich_typed
from cohortlab.plans.summaries import CORRELATED, box_stats_frame, median_delay_frame, night_bin_frame
from cohortlab.session import work_dir
from cohortlab.sources.ingest import ingest_landings_to, ingest_rat_watch_to
from cohortlab.sources.readers import read_named, table_path

RESULT_SCHEMA = "section string, subject string, statistic string, value double"


def _long(df: DataFrame, section: str, subject: F.Column, stats: list[str]) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        subject.cast("string").alias("subject"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in stats])).alias("x"),
    ).select("section", "subject", "x.statistic", "x.value")


def summary_rows(capped: DataFrame) -> list[DataFrame]:
    """The cohort summaries of a capped study table, each in long form.

    Subjects join their keys by colons; ``all`` stands for all seasons.
    """
    season = F.coalesce("season_label", F.lit("all"))
    means = mean_ci(capped, ["rat_present"], {"risk": "risk_bin", "reward": "reward_bin"})
    quartiles = ["n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]
    return [
        _long(value_counts(capped, "rat_present"), "cohort_sizes", F.col("rat_present"), ["n", "share"]),
        _long(median_delay_frame(capped), "median_delay", F.col("rat_present"), ["n", "median_delay"]),
        _long(means, "means", F.concat_ws(":", "metric", "rat_present"), ["n", "mean", "se", "half_width"]),
        _long(box_stats_frame(capped), "delay_box", F.concat_ws(":", season, "rat_present"), quartiles),
        _long(night_bin_frame(capped), "night_bins", F.concat_ws(":", "season_label", "night_bin"), ["n"]),
        _long(correlation_matrix(capped, CORRELATED), "correlations", F.concat_ws(":", "col_a", "col_b"), ["n", "r"]),
    ]


def results_table(capped: DataFrame, fences: DataFrame, seed: int = 42) -> DataFrame:
    """Collect the study's numbers from the capped table into one long table."""
    parts = [
        _long(fences, "fences", F.col("column_name"), ["q1", "q3", "iqr", "lower", "upper", "n_capped"]),
        _long(
            battery_frame(capped),
            "tests",
            F.concat_ws(":", "family", "metric", "test"),
            ["n", "statistic", "p_value", "effect", "dof"],
        ),
        *summary_rows(capped),
    ]
    overall = RegressionStudy(capped, None, seed).fit()
    seasonal = RegressionStudy(capped, "season_label", seed).fit()
    for name, model in (("overall", overall), ("by_season", seasonal)):
        met = model.metrics()
        parts.append(_long(met, f"fit_{name}", F.col("_seg"), ["n_test", "p", "r2", "adj_r2", "mae", "rmse"]))
    coefs = overall.coefficient_rows().select(F.lit("overall").alias("model"), "feature", "coefficient").unionByName(
        seasonal.coefficient_rows().select(F.col("segment").alias("model"), "feature", "coefficient")
    )
    top = top_coefficients_frame(coefs)
    parts.append(
        top.select(
            F.lit("top_coefficients").alias("section"),
            F.concat_ws(":", "model", "feature").alias("subject"),
            F.lit("coefficient").alias("statistic"),
            F.col("coefficient").alias("value"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def study_results_table(spark: SparkSession, folder: str) -> DataFrame:
    """The study's results table computed from the raw tables."""
    enriched = enrich(read_named(spark, folder, "landings"), read_named(spark, folder, "rat_watch"))
    capped, fences = capped_from_enriched(enriched.select(*STUDY_COLUMNS))
    return results_table(capped, fences)


def run_study(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Ingest, enrich, cap, test, summarise and model; write everything.

    Writes ``landings/``, ``rat_watch/`` (typed tables with quarantines),
    ``study/`` (the capped study table), ``fences/`` and ``results/`` under
    ``out_dir`` and returns the results table read back.
    """
    typed_l = ingest_landings_to(spark, table_path(folder, "landings"), f"{out_dir}/landings")
    typed_w = ingest_rat_watch_to(spark, table_path(folder, "rat_watch"), f"{out_dir}/rat_watch")
    # The study reads the typed tables just written: each raw table is
    # scanned and parsed once.
    capped, fences = capped_from_enriched(enrich_typed(typed_l, typed_w))
    capped.select(*STUDY_COLUMNS, "month").write.parquet(f"{out_dir}/study")
    fences.write.parquet(f"{out_dir}/fences")
    study = spark.read.parquet(f"{out_dir}/study")
    results_table(study, spark.read.parquet(f"{out_dir}/fences")).write.parquet(f"{out_dir}/results")
    return spark.read.parquet(f"{out_dir}/results")


def cohort_study(spark: SparkSession, folder: str) -> DataFrame:
    """The whole study, written to a fresh workspace folder."""
    return run_study(spark, folder, work_dir(spark, "cohort-study"))
