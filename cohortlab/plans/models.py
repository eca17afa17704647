"""Regression reports: design, imputation, split, scaling, fit and diagnostics.

All reports read the capped study table and share one overall model
definition (``overall_model``); the seasonal report fits the same model
independently within each season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.functions.clean import log1p_target
from cohortlab.functions.distributions import normal_quantile
from cohortlab.operators.ranking import at_or_below_cut, positions, sample_key, smallest_k_cut
from cohortlab.operators.regression import CANDIDATES, INTERCEPT_ONLY, TARGETS, RegressionStudy, holdout_size
from cohortlab.plans.study import load_capped
from cohortlab.sources.readers import read_named

IMPUTED = ["hours_after_sunset", "ctx_food", "ctx_rat_minutes", "ctx_arrivals", "ctx_intensity", "time_since_rat_left"]


def overall_model(spark: SparkSession, folder: str, seed: int = 42) -> RegressionStudy:
    """The overall model of the study, designed and fitted."""
    return RegressionStudy(load_capped(spark, folder), segment=None, seed=seed).fit()


def seasonal_models(spark: SparkSession, folder: str, seed: int = 42) -> RegressionStudy:
    """One independently designed and fitted model per season label."""
    return RegressionStudy(load_capped(spark, folder), segment="season_label", seed=seed).fit()


def regression_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients (with intercept) and held-out metrics of the overall model."""
    return overall_model(spark, folder).report().drop("segment")


def regression_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """The same regression fitted separately within each season."""
    return seasonal_models(spark, folder).report()


def delay_design(study: DataFrame) -> RegressionStudy:
    """The design of log delay over all rows that have one, however few."""
    return RegressionStudy(study, segment=None, min_rows=1, targets=TARGETS[:1])


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Target and cleaned, imputed, non-constant features of each target row."""
    model = delay_design(load_capped(spark, folder))
    m = model.models.get("overall")
    kept = m.kept if m else []
    return model.filled.select("row_id", "label", *kept)


def drop_constant_features(spark: SparkSession, folder: str) -> DataFrame:
    """Which candidate features survive imputation, by name and position."""
    model = delay_design(load_capped(spark, folder))
    m = model.models.get("overall")
    kept = set(m.kept) if m else set()
    rows = [(c, i + 1, c in kept) for i, c in enumerate(model.all_features)]
    return spark.createDataFrame(rows, "feature string, position int, kept boolean")


def impute_median_features(spark: SparkSession, folder: str) -> DataFrame:
    """Median-filled values of the continuous features over target rows."""
    model = delay_design(load_capped(spark, folder))
    m = model.models.get("overall")
    feats = [c for c in IMPUTED if m and c in m.known]
    if not feats:
        return spark.createDataFrame([], "row_id long, feature string, value double")
    return model.filled.select(
        "row_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in feats])).alias("f"),
    ).select("row_id", "f.feature", "f.value")


def train_test_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Seeded uniform hold-out of exactly ceil(share n) target rows."""
    raw = read_named(spark, folder, "landings")
    rows = raw.select("row_id", log1p_target(F.col("bat_landing_to_food")).alias("y")).where(F.col("y").isNotNull())
    n = rows.count()
    keyed = rows.select("row_id", sample_key(seed).alias("_h"), F.lit("all").alias("_g"))
    cuts = smallest_k_cut(keyed, "_h", "row_id", k={"all": holdout_size(n)}, by="_g", sizes={"all": n})
    return keyed.select("row_id", at_or_below_cut("_h", "row_id", "_g", cuts).alias("is_test"))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Z-scores of kept features with training mean and population SD."""
    return overall_model(spark, folder).standardized().drop("_seg")


def ols_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients per training SD, plus the intercept."""
    return overall_model(spark, folder).coefficient_rows().select("feature", "coefficient")


def test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows with label, prediction and residual."""
    return overall_model(spark, folder).predictions().drop("_seg")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out R-squared, adjusted R-squared, MAE and RMSE of the overall model."""
    return overall_model(spark, folder).metrics().drop("_seg")


def top_coefficients_frame(coefs: DataFrame, k: int = 10) -> DataFrame:
    """Top-k coefficients by magnitude per model, sign kept (intercept excluded)."""
    w = Window.partitionBy("model").orderBy(F.desc(F.abs("coefficient")), F.col("feature"))
    ranked = coefs.where(F.col("feature") != "intercept").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("model", F.col("rank").cast("int"), "feature", "coefficient")


def top_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Ten largest coefficients of the overall and each seasonal model."""
    study = load_capped(spark, folder)
    models = [RegressionStudy(study, segment).fit().coefficient_rows() for segment in (None, "season_label")]
    return top_coefficients_frame(models[0].unionByName(models[1]).withColumnRenamed("segment", "model"))


def qq_frame(residuals: DataFrame, value: str = "residual", key: str = "row_id") -> DataFrame:
    """Normal Q-Q points (Filliben positions) and the least-squares line."""
    pos = positions(residuals.select(key, value), [value, key], out="order_index")
    n = residuals.select(F.count(F.lit(1))).scalar()
    i = F.col("order_index").cast("double")
    last = F.pow(F.lit(0.5), F.lit(1.0) / n)
    m = F.when(F.col("order_index") == n, last).when(F.col("order_index") == 1, F.lit(1.0) - last).otherwise(
        (i - F.lit(0.3175)) / (n + F.lit(0.365))
    )
    points = pos.withColumn("_m", m).withColumn(
        "theoretical", F.when(F.lit(n) == 1, F.lit(0.0)).otherwise(normal_quantile(F.col("_m")))
    ).drop("_m")
    from cohortlab.session import reuse

    points = reuse(points)
    line = points.agg(F.regr_slope(value, "theoretical").alias("s"), F.regr_intercept(value, "theoretical").alias("i"))
    return points.select(
        key, "order_index", value, "theoretical",
        line.select("s").scalar().alias("slope"), line.select("i").scalar().alias("intercept"),
    )


def residual_qq(spark: SparkSession, folder: str) -> DataFrame:
    """Normal Q-Q points and line of the overall model's held-out residuals."""
    return qq_frame(overall_model(spark, folder).predictions())


__all__ = [
    "CANDIDATES", "INTERCEPT_ONLY", "design_matrix", "drop_constant_features", "impute_median_features",
    "ols_coefficients", "regression_by_season", "regression_metrics", "regression_overall", "residual_qq",
    "standardize_features", "test_predictions", "top_coefficients", "train_test_split",
]
