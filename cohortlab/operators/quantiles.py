"""Exact and approximate quantiles, Tukey fences and capping.

``exact_quantiles`` returns linearly interpolated quantiles (position
``p (n - 1)`` in the sorted values) without ever holding a group's values
in one place. A first pass takes each group's count and an approximate
quantile sketch; the sketch's rank error is at most ``n / accuracy``, so
the two order statistics needed for ``p`` lie in a narrow band between the
sketch's values at ``p -/+ 3 / accuracy``. A second pass collapses every
value below the band into one count per task (map-side combine) and keeps
only the distinct values inside the band; their ranks then come from the
distributed prefix sum. Should the sketch ever miss, the affected answer
is recomputed over all distinct values, so the result is always exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.clean import as_double
from cohortlab.operators.ranking import join_on_keys, ordered_prefix
from cohortlab.session import reuse

DEFAULT_ACCURACY = 10_000
# Groups whose sketches and answers are small enough to hold on the driver.
MAX_COLLECTED_GROUPS = 10_000
# Largest proven band table (rows) ranked on the driver instead of in Spark.
MAX_COLLECTED_BAND = 200_000


def _band_edges(probs: Sequence[float], accuracy: int) -> list[float]:
    margin = 3.0 / accuracy
    edges = []
    for p in probs:
        edges += [min(max(p - margin, 0.0), 1.0), min(max(p + margin, 0.0), 1.0)]
    return edges


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Columns ``by..., prob, n, value``: interpolated quantiles of non-null values."""
    user_by = list(by)
    probs = [float(p) for p in probs]
    base = df.select(*[F.col(c) for c in user_by], as_double(value).alias("_v")).where(
        F.col("_v").isNotNull()
    )
    # A constant group key keeps the ungrouped case an equi-join.
    keys = user_by or ["_g"]
    if not user_by:
        base = base.withColumn("_g", F.lit(0))
    stats_df = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", _band_edges(probs, accuracy), accuracy).alias("_e"),
    )
    spark = df.sparkSession
    rows = stats_df.limit(MAX_COLLECTED_GROUPS + 1).collect()
    if len(rows) <= MAX_COLLECTED_GROUPS:
        # Few groups: the sketches are small summaries; keep them on the driver.
        stats = F.broadcast(spark.createDataFrame(rows, stats_df.schema)) if rows else spark.createDataFrame([], stats_df.schema)
        max_n = max((r["_n"] for r in rows), default=0)
        n_groups = len(rows)
    else:
        stats = reuse(stats_df)
        n_groups, max_n = stats.agg(F.count(F.lit(1)), F.max("_n")).first()
    # Distinct in-band values per (group, prob) are bounded by the sketch's
    # rank error, so the band table's size is known before it is built.
    band_hint = (n_groups or 0) * len(probs) * (int(6 * (max_n or 0) / accuracy) + 4)
    margin = 3.0 / accuracy
    out_cols = [*user_by, "prob", "n", "value"]
    if n_groups * len(probs) <= MAX_COLLECTED_GROUPS and band_hint <= MAX_COLLECTED_BAND:
        # The whole band table is provably small: rank it on the driver.
        band = _band(base, stats, probs, keys, margin, False)
        picked = _pick_collected(band, probs, keys, n_groups * len(probs))
        if picked is not None:
            schema = T.StructType(
                [base.schema[c] for c in user_by]
                + [T.StructField("prob", T.DoubleType()), T.StructField("n", T.LongType()), T.StructField("value", T.DoubleType())]
            )
            return spark.createDataFrame([tuple(r[c] for c in out_cols) for r in picked], schema)
        # A sketch missed its band: rank every value, distributed.
        result = _pick(base, stats, probs, keys, margin, True, None)
    else:
        result = _pick(base, stats, probs, keys, margin, False, band_hint)
    if n_groups * len(probs) <= MAX_COLLECTED_GROUPS:
        picked = result.collect()
        if not all(r["_ok"] for r in picked):
            picked = _pick(base, stats, probs, keys, margin, True, None).collect()
        schema = result.select(*out_cols).schema
        return spark.createDataFrame([tuple(r[c] for c in out_cols) for r in picked], schema)
    result = reuse(result)
    if result.where(~F.col("_ok")).limit(1).count() > 0:
        result = reuse(_pick(base, stats, probs, keys, margin, True, None))
    return result.select(*out_cols)


def tallied_quantiles(tallies: DataFrame, value: str, weight: str, probs: Sequence[float], by: Sequence[str]) -> DataFrame:
    """``exact_quantiles`` of values that are given once per group with their number of rows.

    Columns: ``by..., prob, n, value``. A value shared by many rows is one row here.
    """
    by = list(by)
    rows = tallies.select(*by, F.col(value).alias("_v"), F.col(weight).alias("_w"))
    ranked = ordered_prefix(rows, ["_v"], "_w", by)
    sizes = rows.groupBy(*by).agg(F.sum("_w").alias("n"))
    wanted = sizes.withColumn("prob", F.explode(F.array(*[F.lit(float(p)) for p in probs]))).withColumn("_h", F.col("prob") * (F.col("n") - 1))
    joined = join_on_keys(ranked, F.broadcast(wanted) if sizes.count() <= MAX_COLLECTED_GROUPS else wanted, by)
    holds = lambda rank: (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_w"))
    picked = joined.groupBy(*by, "prob", "n", "_h").agg(
        F.max(F.when(holds(F.floor("_h")), F.col("_v"))).alias("_low"),
        F.max(F.when(holds(F.ceil("_h")), F.col("_v"))).alias("_high"),
    )
    between = F.col("_low") + (F.col("_h") - F.floor("_h")) * (F.col("_high") - F.col("_low"))
    return picked.select(*by, "prob", "n", between.alias("value"))


def _pick_collected(band: DataFrame, probs: list[float], keys: list[str], expected: int) -> list[dict] | None:
    """Interpolated quantiles from a collected band table, or None on a miss.

    Each (group, prob) has one row for the values below its band (``_in``
    false, count ``_c``) and one row per distinct value inside it. A miss
    is a wanted rank outside the band, or a (group, prob) with no rows of
    the ``expected`` number.
    """
    groups: dict = {}
    for r in band.collect():
        g = groups.setdefault((tuple(r[k] for k in keys), r["_i"]), {"n": r["_n"], "below": 0, "vals": []})
        if r["_in"]:
            g["vals"].append((r["_bv"], r["_c"]))
        else:
            g["below"] += r["_c"]
    out = []
    for (key, i), g in groups.items():
        h = probs[i] * (g["n"] - 1)
        r0 = math.floor(h)
        r1 = r0 + 1 if h > r0 else r0
        found = {}
        before = g["below"]
        for v, c in sorted(g["vals"], key=lambda t: t[0]):
            for r in (r0, r1):
                if before <= r < before + c:
                    found[r] = v
            before += c
        if r0 not in found or r1 not in found:
            return None
        row = dict(zip(keys, key))
        row.update(prob=probs[i], n=g["n"], value=found[r0] + (h - r0) * (found[r1] - found[r0]))
        out.append(row)
    return out if len(out) == expected else None


def _band(
    base: DataFrame, stats: DataFrame, probs: list[float], keys: list[str], margin: float, full_band: bool
) -> DataFrame:
    """Per (group, prob): the count below the band and each distinct in-band value's count."""
    inf = F.lit(float("inf"))
    ninf = F.lit(float("-inf"))
    bounds = []
    for i, p in enumerate(probs):
        lo = ninf if full_band or p <= margin else F.col("_e")[2 * i]
        hi = inf if full_band or p >= 1 - margin else F.col("_e")[2 * i + 1]
        bounds.append(F.struct(F.lit(i).alias("i"), lo.alias("lo"), hi.alias("hi")))
    edges = stats.select(*keys, "_n", F.array(*bounds).alias("_b"))
    rows = join_on_keys(base, edges, keys)
    v = F.col("_v")
    entries = []
    for i in range(len(probs)):
        b = F.col("_b")[i]
        inband = v >= b["lo"]
        entries.append(
            F.when(
                v <= b["hi"],
                F.struct(F.lit(i).alias("i"), inband.alias("inband"), F.when(inband, v).alias("bv")),
            )
        )
    emitted = (
        rows.select(*keys, "_n", F.explode(F.array(*entries)).alias("e"))
        .where(F.col("e").isNotNull())
        .select(*keys, "_n", F.col("e.i").alias("_i"), F.col("e.inband").alias("_in"), F.col("e.bv").alias("_bv"))
    )
    return emitted.groupBy(*keys, "_n", "_i", "_in", "_bv").agg(F.count(F.lit(1)).alias("_c"))


def _pick(
    base: DataFrame,
    stats: DataFrame,
    probs: list[float],
    keys: list[str],
    margin: float,
    full_band: bool,
    band_hint: int | None,
) -> DataFrame:
    band = _band(base, stats, probs, keys, margin, full_band)
    ranked = ordered_prefix(band, ["_in", "_bv"], "_c", [*keys, "_i"], size_hint=band_hint)
    prob_col = F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1)
    h = prob_col * (F.col("_n") - 1)
    r0 = F.floor(h)
    r1 = F.when(h > r0, r0 + 1).otherwise(r0)

    def covers(r):
        return F.col("_in") & (F.col("_before") <= r) & (r < F.col("_before") + F.col("_c"))

    picked = ranked.groupBy(*keys, "_i").agg(
        F.first(prob_col).alias("prob"),
        F.first("_n").alias("n"),
        F.max(F.when(covers(r0), F.col("_bv"))).alias("_v0"),
        F.max(F.when(covers(r1), F.col("_bv"))).alias("_v1"),
        F.first(h - r0).alias("_frac"),
    )
    return picked.select(
        *keys,
        "prob",
        "n",
        (F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0"))).alias("value"),
        (F.col("_v0").isNotNull() & F.col("_v1").isNotNull()).alias("_ok"),
    )


def unpivot_columns(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``keep..., column_name, _v`` of the chosen numeric columns."""
    return df.select(
        *keep,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), as_double(c).alias("_v")) for c in cols])
        ).alias("_u"),
    ).select(*keep, "_u.column_name", "_u._v")


def fence_rows(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> list[tuple]:
    """(column, q1, q3, iqr, lower, upper) per column; absent or all-null columns have none."""
    cols = [c for c in cols if c in df.columns]
    long = unpivot_columns(df, cols)
    q = {(r["column_name"], r["prob"]): r["value"] for r in exact_quantiles(long, "_v", [0.25, 0.75], by=["column_name"]).collect()}
    rows = []
    for c in cols:
        if (c, 0.25) not in q:
            continue
        q1, q3 = q[(c, 0.25)], q[(c, 0.75)]
        iqr = q3 - q1
        rows.append((c, q1, q3, iqr, q1 - k * iqr, q3 + k * iqr))
    return rows


FENCE_SCHEMA = "column_name string, q1 double, q3 double, iqr double, lower double, upper double"


def fences_frame(df: DataFrame, rows: list[tuple], count_capped: bool = True) -> DataFrame:
    """The fences as a table with ``n_capped``, the count strictly outside.

    The count is an aggregation over ``df`` that runs only when the table
    is read, so a job that only clips by the bounds never pays for it.
    """
    spark = df.sparkSession
    base = spark.createDataFrame(rows, FENCE_SCHEMA)
    if not count_capped or not rows:
        return base.withColumn("n_capped", F.lit(0).cast("bigint"))
    counts = df.agg(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.count_if((as_double(c) < F.lit(lo)) | (as_double(c) > F.lit(hi))).alias("n_capped"),
                    )
                    for c, _, _, _, lo, hi in rows
                ]
            )
        ).alias("x")
    ).select("x.column_name", "x.n_capped")
    # One row per fenced column on each side.
    return base.join(F.broadcast(counts), on="column_name", how="left").select(
        "column_name", "q1", "q3", "iqr", "lower", "upper", "n_capped"
    )


def tukey_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5, count_capped: bool = True) -> DataFrame:
    """Per column: q1, q3, iqr, lower, upper and n_capped (strictly outside).

    An absent or all-null column has no row. The quartiles are computed now;
    the count outside the fences is one more scan, run when it is read.
    """
    return fences_frame(df, fence_rows(df, cols, k), count_capped)


def bounds_of(rows: list[tuple]) -> dict[str, tuple[float, float]]:
    """``{column: (lower, upper)}`` of fence rows."""
    return {r[0]: (r[4], r[5]) for r in rows}


def fences_by_column(fences: DataFrame) -> dict[str, tuple[float, float]]:
    """Collect the (at most one per column) fence rows as a small dict."""
    return {r["column_name"]: (r["lower"], r["upper"]) for r in fences.select("column_name", "lower", "upper").collect()}


def clip_column(col: str, lower: float, upper: float):
    """Clip to [lower, upper]; null stays null (unlike least/greatest)."""
    x = as_double(col)
    return F.when(x < F.lit(lower), F.lit(lower)).when(x > F.lit(upper), F.lit(upper)).otherwise(x)


def cap_columns(df: DataFrame, fences: dict[str, tuple[float, float]], cols: Sequence[str]) -> DataFrame:
    """Replace each fenced column by its clipped value; every row is kept."""
    out = df
    for c in cols:
        if c in fences and c in df.columns:
            lo, hi = fences[c]
            out = out.withColumn(c, clip_column(c, lo, hi))
    return out


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (), accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Sketch quantiles (rank error at most n / accuracy) with exact counts."""
    probs = [float(p) for p in probs]
    base = df.select(*by, as_double(value).alias("_v")).where(F.col("_v").isNotNull())
    agg = base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", probs, accuracy).alias("_q")
    )
    return agg.select(
        *by,
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("prob"), F.col("_q").alias("value"))).alias("z"),
        "n",
    ).select(*by, F.col("z.prob").alias("prob"), "n", F.col("z.value").alias("value"))
