"""Linear regression of landing outcomes, overall or per segment.

The design is built in Spark: target choice by usable-row counts, season
dummies, median imputation (exact, distributed quantiles), removal of
all-null and constant features, a seeded hash split of exact size and
z-scoring with training moments. The fit aggregates first and second
moments of the training rows in one pass per segment; only those p x p
summaries reach the Spark driver, where the minimum-norm least-squares
solution comes from a pseudo-inverse of the correlation matrix. No
segment's rows are ever gathered in one place.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.clean import as_double, log1p_target
from cohortlab.operators.moments import CrossProducts, cross_products
from cohortlab.operators.quantiles import exact_quantiles
from cohortlab.operators.ranking import at_or_below_cut, sample_key, smallest_k_cut
from cohortlab.session import reuse

CANDIDATES = [
    "rat_present", "hours_after_sunset", "risk_bin", "reward_bin", "ctx_food",
    "ctx_rat_minutes", "ctx_arrivals", "ctx_intensity", "time_since_rat_left",
]
# Targets in order of preference: (name, column, log-transformed).
TARGETS = [
    ("bat_landing_to_food", "bat_landing_to_food", True),
    ("efficiency", "efficiency", False),
    ("seconds_after_rat_arrival", "seconds_after_rat_arrival", False),
]
MIN_ROWS = 8
INTERCEPT_ONLY = "intercept_only"


def target_value(column: str, log: bool) -> Column:
    return log1p_target(F.col(column)) if log else as_double(column)


def holdout_share(n: int) -> float:
    return 0.3 if n >= 10 else (0.2 if n >= 5 else 0.5)


def holdout_size(n: int) -> int:
    """Rows held out of n: ceil(share n), computed without float noise."""
    share = holdout_share(n)
    return -((-n * int(round(share * 10))) // 10)


@dataclass
class SegmentModel:
    segment: str
    target: str
    log_target: bool
    n_rows: int
    n_test: int
    candidates: list[str]
    known: list[str] = field(default_factory=list)
    kept: list[str] = field(default_factory=list)
    medians: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    sds: dict[str, float] = field(default_factory=dict)
    coefficients: dict[str, float] = field(default_factory=dict)
    intercept: float = 0.0
    n_train: int = 0

    @property
    def features(self) -> list[str]:
        return self.kept or [INTERCEPT_ONLY]


def _seg_when(seg: Column, values: dict[str, Column], default: Column | None = None) -> Column:
    expr = None
    for s, v in values.items():
        expr = F.when(seg == F.lit(s), v) if expr is None else expr.when(seg == F.lit(s), v)
    if expr is None:
        return default if default is not None else F.lit(None)
    return expr.otherwise(default) if default is not None else expr


@dataclass(frozen=True)
class Line:
    """A fitted line: coefficients of z-scores, with the means and deviations they use."""

    intercept: float
    means: dict[str, float]
    sds: dict[str, float]
    coefficients: dict[str, float]


def least_squares(found: CrossProducts, columns: list[str], kept: list[str], shift: dict[str, float]) -> Line:
    """The minimum-norm fit of ``label`` on the ``kept`` columns.

    ``found`` holds the cross products of ``columns``, which include ``label``,
    each less its ``shift``.
    """
    n, covariance = int(found.n.max()), found.covariance()
    mean = {c: found.sums[i, i] / n + shift[c] for i, c in enumerate(columns)}

    def cov(a: str, b: str) -> float:
        return float(covariance[columns.index(a), columns.index(b)])

    if not kept:
        return Line(mean["label"], {}, {}, {})
    # A feature constant on these rows keeps only rounding noise in its
    # variance; treat that as zero (its SD counts as 1).
    var = {a: cov(a, a) for a in kept}
    sds = {a: math.sqrt(v) if v > 1e-13 * (1.0 + mean[a] ** 2) else 1.0 for a, v in var.items()}
    corr = np.array([[cov(a, b) / (sds[a] * sds[b]) for b in kept] for a in kept])
    beta = np.linalg.pinv(corr, rcond=1e-10, hermitian=True) @ np.array([cov(a, "label") / sds[a] for a in kept])
    return Line(mean["label"], {a: mean[a] for a in kept}, sds, {a: float(b) for a, b in zip(kept, beta)})


class RegressionStudy:
    """Builds designs and fits one model per segment of a study table.

    ``study`` must hold ``row_id``, the candidate features, the target
    columns and ``season_label``. ``segment`` names a grouping column, or
    None for a single overall model (whose design includes season dummies).

    The rows with a target are written once; the imputed and split design is
    a projection of them.
    """

    def __init__(self, study: DataFrame, segment: str | None = None, seed: int = 42, min_rows: int = MIN_ROWS, targets=TARGETS):
        self.spark: SparkSession = study.sparkSession
        self.seed = seed
        self.targets = targets
        seg = F.col(segment).cast("string") if segment else F.lit("overall")
        base = study.select("*", seg.alias("_seg")).where(F.col("_seg").isNotNull())
        self.base = base
        counts = self._target_counts()
        self.models = self._choose_targets(counts, min_rows)
        self.dummies = self._season_levels(counts) if segment is None else []
        self._build_design()

    # -- design -----------------------------------------------------------
    def _target_counts(self) -> list[Row]:
        """Rows with a value of each target, by segment and season."""
        return self.base.groupBy("_seg", "season_label").agg(
            *[F.count(target_value(col, log)).alias(name) for name, col, log in self.targets]
        ).collect()

    def _choose_targets(self, counts: list[Row], min_rows: int) -> dict[str, SegmentModel]:
        models = {}
        for seg in dict.fromkeys(r["_seg"] for r in counts):
            for name, _, log in self.targets:
                n = sum(r[name] for r in counts if r["_seg"] == seg)
                if n >= min_rows:
                    models[seg] = SegmentModel(seg, name, log, n, holdout_size(n), list(CANDIDATES))
                    break
        return models

    def _season_levels(self, counts: list[Row]) -> list[str]:
        # Only rows with a target count: a season without any would leave the rest collinear.
        levels = sorted(
            {
                r["season_label"] for r in counts
                if r["season_label"] is not None and r["_seg"] in self.models and r[self.models[r["_seg"]].target] > 0
            }
        )
        return levels[1:] if len(levels) >= 2 else []

    def _label(self) -> Column:
        """Each row's target value under its segment's model, or null."""
        values = [F.lit(None).cast("double")]
        for name, col, log in self.targets:
            # Segments with the same target share one expression, so the generated code stays small.
            if segments := [s for s, m in self.models.items() if m.target == name]:
                values.append(F.when(F.col("_seg").isin(segments), target_value(col, log)))
        return F.coalesce(*values)

    def _build_design(self) -> None:
        label = self._label()
        dummy_cols = [
            F.when(F.col("season_label") == F.lit(lv), F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"season_{lv}")
            for lv in self.dummies
        ]
        for m in self.models.values():
            m.candidates = list(CANDIDATES) + [f"season_{lv}" for lv in self.dummies]
        self.all_features = list(CANDIDATES) + [f"season_{lv}" for lv in self.dummies]
        rows = self.base.select(
            "row_id", "_seg", label.alias("label"),
            *[as_double(c).alias(c) for c in CANDIDATES], *dummy_cols,
        ).where(F.col("label").isNotNull())
        self.raw_design = reuse(rows)
        self._impute_and_prune()
        self._split()

    def _impute_and_prune(self) -> None:
        stats = self.raw_design.groupBy("_seg").agg(
            F.count(F.lit(1)).alias("_rows"),
            F.avg("label").alias("_mean_label"),
            *[F.avg(c).alias(f"m__{c}") for c in self.all_features],
            *[F.count(c).alias(f"n__{c}") for c in self.all_features],
            *[F.min(c).alias(f"lo__{c}") for c in self.all_features],
            *[F.max(c).alias(f"hi__{c}") for c in self.all_features],
        ).collect()
        # Only features with a null somewhere need a median to fill it.
        needs = sorted(
            {c for r in stats if r["_seg"] in self.models for c in self.all_features if 0 < r[f"n__{c}"] < r["_rows"]}
        )
        if needs:
            long = self.raw_design.select(
                "_seg",
                F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("v")) for c in needs])).alias("u"),
            ).select("_seg", "u.feature", "u.v")
            for r in exact_quantiles(long, "v", [0.5], by=["_seg", "feature"]).collect():
                if r["_seg"] in self.models:
                    self.models[r["_seg"]].medians[r["feature"]] = r["value"]
        self.shift = {}
        for r in stats:
            if r["_seg"] in self.models:
                self.shift[r["_seg"]] = {c: (r[f"m__{c}"] or 0.0) for c in self.all_features}
                self.shift[r["_seg"]]["label"] = r["_mean_label"] or 0.0
        for r in stats:
            m = self.models.get(r["_seg"])
            if m is None:
                continue
            m.known = [c for c in m.candidates if r[f"n__{c}"] > 0]
            m.kept = [
                c for c in m.candidates if r[f"n__{c}"] > 0 and r[f"hi__{c}"] > r[f"lo__{c}"]
            ]
        seg = F.col("_seg")
        filled = []
        for c in self.all_features:
            meds_c = {s: F.lit(m.medians[c]) for s, m in self.models.items() if c in m.medians}
            filled.append(F.coalesce(F.col(c), _seg_when(seg, meds_c, F.lit(None).cast("double"))).alias(c))
        self.filled = self.raw_design.select("row_id", "_seg", "label", *filled, F.lit(0.0).alias(INTERCEPT_ONLY))

    def _split(self) -> None:
        """Hold out the ``n_test`` rows of each segment with the smallest seeded hash.

        The cut in (hash, row_id) order is found by narrowing passes, so the
        split is a per-row comparison: no row is shuffled or joined back.
        """
        keyed = self.raw_design.select("_seg", "row_id", sample_key(self.seed).alias("_h"))
        cuts = smallest_k_cut(
            keyed, "_h", "row_id",
            k={s: m.n_test for s, m in self.models.items()},
            by="_seg",
            sizes={s: m.n_rows for s, m in self.models.items()},
        )
        is_test = at_or_below_cut("_h", "row_id", "_seg", cuts)
        self.design = self.filled.withColumn("_h", sample_key(self.seed)).withColumn("is_test", is_test).drop("_h")

    # -- fit ----------------------------------------------------------------
    def fit(self) -> "RegressionStudy":
        """Least squares per segment from one pass of shifted sums.

        Values are shifted by their segment means before summing, so the
        covariances derived from the sums keep full precision.
        """
        cols = self.all_features + ["label"]
        shift = {s: [sh[c] for c in cols] for s, sh in self.shift.items()}
        train = self.design.where(~F.col("is_test"))
        for segment, found in cross_products(train, cols, "_seg", shift).items():
            m = self.models.get(segment)
            if m is None:
                continue
            m.n_train = int(found.n.max())
            line = least_squares(found, cols, m.kept, self.shift[segment])
            m.intercept = line.intercept
            if not m.kept:
                m.means, m.sds, m.coefficients = {INTERCEPT_ONLY: 1.0}, {INTERCEPT_ONLY: 1.0}, {INTERCEPT_ONLY: 0.0}
                continue
            m.means, m.sds, m.coefficients = line.means, line.sds, line.coefficients
        return self

    # -- outputs ------------------------------------------------------------
    def standardized(self) -> DataFrame:
        """Long z-scores (row_id, _seg, is_test, feature, z) of kept features."""
        seg = F.col("_seg")
        structs = []
        for c in self.all_features:
            z = _seg_when(
                seg,
                {
                    s: (F.col(c) - F.lit(m.means[c])) / F.lit(m.sds[c])
                    for s, m in self.models.items()
                    if c in m.kept
                },
                F.lit(None).cast("double"),
            )
            structs.append(F.struct(F.lit(c).alias("feature"), z.alias("z")))
        return self.design.select(
            "row_id", "_seg", "is_test", F.explode(F.array(*structs)).alias("s")
        ).select("row_id", "_seg", "is_test", "s.feature", "s.z").where(F.col("z").isNotNull())

    def predicted(self) -> Column:
        seg = F.col("_seg")
        per_seg = {}
        for s, m in self.models.items():
            expr = F.lit(m.intercept)
            for c, b in m.coefficients.items():
                if c == INTERCEPT_ONLY:
                    continue
                expr = expr + F.lit(b) * (F.col(c) - F.lit(m.means[c])) / F.lit(m.sds[c])
            per_seg[s] = expr
        return _seg_when(seg, per_seg, F.lit(None).cast("double"))

    def predictions(self) -> DataFrame:
        """Held-out rows with label, prediction and residual."""
        test = self.design.where(F.col("is_test"))
        return test.select("row_id", "_seg", "label", self.predicted().alias("predicted")).withColumn(
            "residual", F.col("label") - F.col("predicted")
        )

    def metrics(self) -> DataFrame:
        """Per segment: n_test, p, r2, adj_r2, mae, rmse over held-out rows."""
        pred = self.predictions()
        agg = pred.groupBy("_seg").agg(
            F.count(F.lit(1)).alias("n_test"),
            F.sum(F.col("residual") * F.col("residual")).alias("_sse"),
            (F.var_pop("label") * F.count(F.lit(1))).alias("_sst"),
            F.avg(F.abs("residual")).alias("mae"),
            F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"),
        )
        p = _seg_when(F.col("_seg"), {s: F.lit(len(m.features)) for s, m in self.models.items()}, F.lit(0))
        r2 = F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).when(
            F.col("_sse") == 0, F.lit(1.0)
        ).otherwise(F.lit(0.0))
        n = F.col("n_test").cast("double")
        adj = F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * (n - 1) / F.greatest(n - F.col("p") - 1, F.lit(1.0))
        return agg.select("_seg", "n_test", p.cast("int").alias("p"), r2.alias("r2"), "mae", "rmse").withColumn(
            "adj_r2", adj
        ).select("_seg", "n_test", "p", "r2", "adj_r2", "mae", "rmse")

    def coefficient_rows(self) -> DataFrame:
        """Small table: segment, target, log_target, feature, coefficient, n_train."""
        rows = []
        for s, m in self.models.items():
            for c, b in m.coefficients.items():
                rows.append((s, m.target, m.log_target, c, float(b), m.n_train))
            rows.append((s, m.target, m.log_target, "intercept", float(m.intercept), m.n_train))
        schema = "segment string, target string, log_target boolean, feature string, coefficient double, n_train bigint"
        return self.spark.createDataFrame(rows, schema)

    def report(self) -> DataFrame:
        """Coefficient rows carrying each model's held-out metrics."""
        met = self.metrics().withColumnRenamed("_seg", "segment")
        return self.coefficient_rows().join(met, on="segment", how="left").select(
            "segment", "target", "log_target", "feature", "coefficient", "n_train", "n_test",
            "r2", "adj_r2", "mae", "rmse",
        )
