"""Does the regression of landing delay predict nights that it has never seen?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.clean import as_double, log1p_target
from cohortlab.functions.timeparse import evening_of
from cohortlab.operators.moments import cross_products
from cohortlab.operators.quantiles import exact_quantiles
from cohortlab.operators.regression import CANDIDATES, MIN_ROWS, least_squares
from cohortlab.plans.study import load_capped
from cohortlab.session import reuse


def _of_model(values: dict[str, Column | float | None]) -> Column:
    """The value that belongs to the row's ``model``, or null."""
    columns = [F.when(F.col("model") == name, F.lit(value).cast("double")) for name, value in values.items()]
    return F.coalesce(*columns, F.lit(None).cast("double"))


def validate_by_night(study: DataFrame, folds: int = 5) -> DataFrame:
    """Predict each fold of nights by a model of the other folds; one row per fold.

    Nights go to folds in turn. Medians, season levels, constant features and
    scales come from the training rows alone. Folds with fewer than 8 training
    rows, or none to test, have no row; neither has an empty table.
    """
    night = evening_of(F.col("start_dt"))
    rows = study.select(
        night.alias("night"), F.pmod(F.unix_date(night), F.lit(folds)).cast("int").alias("fold"), "season_label",
        log1p_target(F.col("bat_landing_to_food")).alias("label"), *[as_double(c).alias(c) for c in CANDIDATES],
    )
    rows = reuse(rows.where("night is not null and label is not null"))
    seasons = sorted(r[0] for r in rows.select("season_label").distinct().collect() if r[0] is not None)
    dummy = {f"season_{s}": s for s in seasons}
    rows = rows.select("*", *[F.coalesce((F.col("season_label") == s).cast("double"), F.lit(0.0)).alias(c) for c, s in dummy.items()])
    features = [*CANDIDATES, *dummy]
    others = F.filter(F.array(*[F.lit(str(k)) for k in range(folds)]), lambda k: k != F.col("fold").cast("string"))
    train = rows.withColumn("model", F.explode(others))

    measures = {"n": F.count, "mean": F.avg, "low": F.min, "high": F.max}
    stats = train.groupBy("model").agg(*[f(c).alias(f"{name}_{c}") for name, f in measures.items() for c in [*features, "label"]]).collect()
    stats = {r["model"]: r for r in stats if r["n_label"] >= MIN_ROWS}
    schema = "fold int, n_nights long, n_train long, n_test long, r2 double, mae double, rmse double, baseline_rmse double"
    if not stats:
        return study.sparkSession.createDataFrame([], schema)
    kept = {}
    for k, r in stats.items():
        baseline = next((c for c in dummy if r[f"high_{c}"] > 0), None)
        kept[k] = [c for c in features if c != baseline and r[f"n_{c}"] and r[f"high_{c}"] > r[f"low_{c}"]]
    gaps = [c for c in CANDIDATES if any(r[f"n_{c}"] < r["n_label"] for r in stats.values())]
    medians: dict[tuple[str, str], float] = {}
    if gaps:
        long = train.select("model", F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in gaps])))
        medians = {(r["model"], r["feature"]): r["value"] for r in exact_quantiles(long, "v", [0.5], ["model", "feature"]).collect()}
    filled = {c: F.coalesce(F.col(c), _of_model({k: medians.get((k, c)) for k in stats})).alias(c) for c in features}

    columns = [*features, "label"]
    shift = {k: {c: r[f"mean_{c}"] or 0.0 for c in columns} for k, r in stats.items()}
    products = cross_products(train.where(F.col("model").isin(*stats)).select("model", "label", *filled.values()), columns, "model", {k: list(s.values()) for k, s in shift.items()})
    lines = {k: least_squares(products[k], columns, kept[k], shift[k]) for k in stats}

    def predicted(k: str) -> Column:
        line = lines[k]
        terms = [(F.col(c) - line.means[c]) * (b / line.sds[c]) for c, b in line.coefficients.items()]
        return reduce(Column.__add__, terms, F.lit(line.intercept))

    test = rows.withColumn("model", F.col("fold").cast("string")).where(F.col("model").isin(*stats))
    test = test.select("fold", "night", "model", "label", *filled.values())
    error = F.col("label") - _of_model({k: predicted(k) for k in stats})
    plain = F.col("label") - _of_model({k: line.intercept for k, line in lines.items()})
    sizes = _of_model({k: r["n_label"] for k, r in stats.items()}).cast("long")
    scored = test.select("fold", "night", "label", sizes.alias("n_train"), error.alias("error"), plain.alias("plain"))
    found = scored.groupBy("fold", "n_train").agg(
        F.count_distinct("night").alias("n_nights"), F.count("*").alias("n_test"), F.var_pop("label").alias("spread"),
        F.avg(F.abs("error")).alias("mae"), F.avg(F.col("error") * F.col("error")).alias("mse"), F.sqrt(F.avg(F.col("plain") * F.col("plain"))).alias("baseline_rmse"),
    )
    r2 = F.when(F.col("spread") > 0, 1 - F.col("mse") / F.col("spread")).otherwise((F.col("mse") == 0).cast("double"))
    return found.select("fold", "n_nights", "n_train", "n_test", r2.alias("r2"), "mae", F.sqrt("mse").alias("rmse"), "baseline_rmse")


def unseen_night_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the delay regression on nights held out in turn, beside those of a plain mean."""
    return validate_by_night(load_capped(spark, folder))
