"""Descriptive summaries: frequencies, cohort means with intervals, box-plot
numbers, zero-filled binned counts and pairwise correlations.

All are grouped aggregations with map-side combine, so a skewed key (a
behaviour code holding a tenth of the rows) costs one partial row per task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.clean import as_double
from cohortlab.operators.moments import cross_products
from cohortlab.operators.quantiles import exact_quantiles
from cohortlab.operators.ranking import join_on_keys
from cohortlab.session import broadcast_if_small, reuse


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency ``n`` and ``share`` of each value of ``col``, null included."""
    total = df.select(F.count(F.lit(1))).scalar()
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).withColumn("share", F.col("n") / total)


def mean_ci(df: DataFrame, by: Sequence[str], metrics: dict[str, str], z: float = 1.96) -> DataFrame:
    """Per group and metric: n, mean, se = sample SD / sqrt(n), half_width = z se.

    Rows where the metric is null are not counted; with n = 1 the SD and
    everything built on it are null. The interval is not clipped.
    """
    long = df.select(
        *by,
        F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), F.col(v).cast("double").alias("x")) for k, v in metrics.items()])).alias("m"),
    ).select(*by, "m.metric", "m.x").where(F.col("x").isNotNull())
    agg = long.groupBy("metric", *by).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("_sd")
    )
    se = F.col("_sd") / F.sqrt(F.col("n"))
    return agg.select("metric", *by, "n", "mean", se.alias("se"), (F.lit(z) * se).alias("half_width"))


def box_stats(df: DataFrame, value: str, by: Sequence[str], whis: float = 1.5) -> DataFrame:
    """n, quartiles, whiskers and outlier count of ``value`` per group."""
    by = list(by)
    rows = df.select(*by, as_double(value).alias("_x")).where(F.col("_x").isNotNull())
    q = exact_quantiles(rows, "_x", [0.25, 0.5, 0.75], by=by)
    stats = q.groupBy(*by).agg(
        F.first("n").alias("n"),
        F.max(F.when(F.col("prob") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("prob") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("prob") == 0.75, F.col("value"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    stats = stats.withColumn("_lo", F.col("q1") - F.lit(whis) * iqr).withColumn("_hi", F.col("q3") + F.lit(whis) * iqr)
    small = broadcast_if_small(reuse(stats), 100_000)
    joined = join_on_keys(rows, small.select(*by, "_lo", "_hi"), by)
    tails = joined.groupBy(*by).agg(
        F.min(F.when(F.col("_x") >= F.col("_lo"), F.col("_x"))).alias("_wl"),
        F.max(F.when(F.col("_x") <= F.col("_hi"), F.col("_x"))).alias("_wh"),
        F.count_if((F.col("_x") < F.col("_lo")) | (F.col("_x") > F.col("_hi"))).alias("n_outliers"),
    )
    out = join_on_keys(small, tails, by)
    return out.select(
        *by,
        "n", "q1", "median", "q3",
        F.least(F.col("_wl"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("_wh"), F.col("q3")).alias("whisker_high"),
        "n_outliers",
    )


def binned_counts(df: DataFrame, group: str, bin_label: str, labels: Sequence[tuple[str, int]]) -> DataFrame:
    """Zero-filled counts per observed group and every bin, with stacked offsets.

    ``labels`` lists (label, ordinal) pairs. The pivot over the fixed bin
    list fills empty cells without joining onto a grid; ``offset`` is the
    count of earlier bins in the same group.
    """
    kept = df.where(F.col(group).isNotNull() & F.col(bin_label).isNotNull())
    wide = kept.groupBy(group).pivot(bin_label, [lbl for lbl, _ in labels]).count().fillna(0)
    long = wide.select(
        group,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(lbl).alias("night_bin"), F.lit(o).alias("bin_ordinal"), F.col(f"`{lbl}`").cast("bigint").alias("n"))
                    for lbl, o in labels
                ]
            )
        ).alias("b"),
    ).select(group, "b.night_bin", "b.bin_ordinal", "b.n")
    w = Window.partitionBy(group).orderBy("bin_ordinal").rowsBetween(Window.unboundedPreceding, -1)
    return long.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0)).cast("bigint"))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair, over rows where both are non-null.

    One pass adds up the cross products of all pairs, after one that takes rough
    means off for precision. r is null with fewer than two rows or a constant
    column, and r(a, a) is 1.
    """
    cols = [c for c in cols if c in df.columns]
    x = df.select(*[as_double(c).alias(c) for c in cols])
    about = x.agg(*[F.avg(c).alias(c) for c in cols]).first()
    found = cross_products(x, cols, shift={None: [about[c] or 0.0 for c in cols]}).get(None)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            n = int(found.n[i, j]) if found else 0
            r = None
            if n >= 2:
                spread = [found.variance()[i, j], found.variance()[j, i]]
                # A constant column keeps only rounding noise in its variance.
                least = [1e-13 * (1.0 + (about[c] or 0.0) ** 2) for c in (a, b)]
                if spread[0] > least[0] and spread[1] > least[1]:
                    r = 1.0 if i == j else float(found.covariance()[i, j] / math.sqrt(spread[0] * spread[1]))
            rows.append((a, b, n, r))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, n long, r double")
