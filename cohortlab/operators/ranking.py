"""Distributed ordering: prefix sums, midranks, positions and hash samples.

Spark has no global row number that scales: an unpartitioned window sends
every row to one task. ``ordered_prefix`` computes, for each row, the total
weight of the rows before it in a unique order. Small inputs use one
window per group; large inputs are range-partitioned on the order (the
range partitioner splits even a single hot group across tasks), frozen by
a checkpoint so partition membership cannot change between passes, summed
per partition, and the small table of partition totals is prefix-summed
and joined back.

Rank tests work on *distinct-value tables*: ties collapse into one row per
value by map-side combine before any shuffle, so a value that holds a
third of all rows costs one row here.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.session import broadcast_if_small, materialize, reuse

# Largest input ordered with one window per group.
SINGLE_TASK_ROWS = 2_000_000
# Target rows per range partition on the distributed path.
ROWS_PER_RANGE = 1_000_000


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as equal to null; keys appear once.

    The right side's keys are renamed first, so tables derived from the
    same source can be joined without ambiguous self-join references.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    rest = [c for c in right.columns if c not in keys]
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") for c in keys], *[F.col(c) for c in rest])
    cond = F.lit(True)
    for c in keys:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_rk_{c}"))
    return left.join(renamed, cond, how).select(*[F.col(c) for c in left.columns], *[F.col(c) for c in rest])


def ordered_prefix(
    df: DataFrame,
    order: Sequence[str],
    weight: str | None = None,
    by: Sequence[str] = (),
    out: str = "_before",
    single_task_rows: int = SINGLE_TASK_ROWS,
    size_hint: int | None = None,
) -> DataFrame:
    """Add ``out``: the summed weight of earlier rows in ``order`` within ``by``.

    ``order`` must be unique within each group. ``weight`` defaults to 1,
    which makes ``out`` the 0-based position. ``size_hint`` is a proven
    upper bound on the row count; without it the input is written and
    counted to choose between one window per group and the range path.
    """
    by = list(by)
    order = list(order)
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    if size_hint is not None and size_hint <= single_task_rows:
        n = size_hint
    else:
        df = reuse(df)
        n = df.count()
    if n <= single_task_rows:
        win = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.coalesce(F.sum(w).over(win), F.lit(0)).cast(_sum_type(df, weight)))

    parts = max(2, math.ceil(n / ROWS_PER_RANGE))
    ranged = materialize(df.repartitionByRange(parts, *[F.col(c) for c in by + order]))
    ranged = ranged.withColumn("_pid", F.spark_partition_id())
    totals = ranged.groupBy("_pid", *by).agg(F.sum(w).alias("_tot"))
    offsets = totals.withColumn(
        "_off",
        F.coalesce(
            F.sum("_tot").over(
                Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_tot")
    offsets = broadcast_if_small(reuse(offsets), 1_000_000)
    joined = join_on_keys(ranged, offsets, ["_pid", *by])
    win = Window.partitionBy("_pid", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return joined.withColumn(
        out, (F.coalesce(F.sum(w).over(win), F.lit(0)) + F.col("_off")).cast(_sum_type(df, weight))
    ).drop("_pid", "_off")


def _sum_type(df: DataFrame, weight: str | None) -> str:
    if weight is None:
        return "bigint"
    t = dict(df.dtypes)[weight]
    return "double" if t in ("double", "float") else "bigint"


def rank_table(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    tallies: dict[str, Column] | None = None,
) -> DataFrame:
    """Distinct non-null values per group with tie size ``t`` and ``midrank``.

    ``tallies`` adds per-value conditional counts (for example the count of
    exposed rows), so rank sums of sub-cohorts follow without a join.
    """
    aggs = [F.count(F.lit(1)).alias("t")]
    for name, cond in (tallies or {}).items():
        aggs.append(F.count_if(cond).alias(name))
    distinct = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(*aggs)
    ranked = ordered_prefix(distinct, [value], "t", by)
    return ranked.withColumn("midrank", F.col("_before") + (F.col("t") + F.lit(1)) / F.lit(2.0))


def positions(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = (), out: str = "position", size_hint: int | None = None
) -> DataFrame:
    """1-based position of each row in ``order`` (unique) within ``by``."""
    return ordered_prefix(df, order, None, by, out="_before", size_hint=size_hint).withColumn(
        out, F.col("_before") + F.lit(1)
    ).drop("_before")


def sample_key(seed: int, key: str = "row_id") -> Column:
    """Uniform pseudo-random order of rows: a seeded hash of the unique key."""
    return F.xxhash64(F.lit(seed), F.col(key))


def bounded_sample(df: DataFrame, n: int = 5000, seed: int = 42, key: str = "row_id") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, the same ones for the same seed.

    Planned as a bounded top-k (each task keeps at most ``n`` rows), so the
    cost is one scan however large the table is.
    """
    return (
        df.withColumn("_h", sample_key(seed, key))
        .orderBy(F.col("_h"), F.col(key))
        .limit(n)
        .drop("_h")
    )



# Rows per group below which the cut is picked by one window directly.
CUT_WINDOW_ROWS = 200_000
# Sketch accuracy of each narrowing pass (rank error at most rows / accuracy).
CUT_ACCURACY = 100_000


def _even_band(k: int, n: int) -> tuple[int, int]:
    """Where the ``k``-th smallest of ``n`` evenly spread random longs lies, give or take six deviations."""
    p = (k - 0.5) / n
    margin = 6 * math.sqrt(p * (1 - p) / n)
    low, high = (int(min(max(x, 0.0), 1.0) * 2**64) - 2**63 for x in (p - margin, p + margin))
    return low, min(high, 2**63 - 1)


def smallest_k_cut(df: DataFrame, key: str, tiebreak: str, k: dict, by: str, sizes: dict) -> dict:
    """Per group, the ``(key, tiebreak)`` pair of its ``k``-th smallest row.

    ``df`` holds long columns ``key`` and ``tiebreak`` (unique together) and
    the group column ``by``; ``k`` and ``sizes`` map each group to the rank
    wanted (1-based) and its row count. Rows ``<=`` the returned pair in
    ``(key, tiebreak)`` order are exactly the ``k`` smallest, so selecting
    them is a per-row comparison with no shuffle or join. Groups are few
    (their parameters travel as literals).

    Keys are meant to be hashes, spread evenly over all longs, so the first
    band is where an even spread puts rank ``k``; counting the rows below and
    inside tells whether the rank is there. If not, each pass sketches the
    quantile of rank ``k`` inside the current window of ``key`` values and
    counts around it. The band becomes the next window. Once a group's window
    holds at most ``CUT_WINDOW_ROWS`` rows, one window function over those
    rows picks the pair. Should a sketch miss its band, that group's window
    is ranked by the distributed prefix sum instead, so the answer is always
    exact. Only the rows of the final band are ever sorted.
    """
    g = F.col(by)
    h = F.col(key)
    # group -> [lo (exclusive) or None, hi (inclusive) or None, rank wanted in window, rows in window]
    state = {s: [None, None, int(k[s]), int(sizes[s])] for s in k if 0 < int(k[s]) <= int(sizes[s])}

    def in_window(groups: list) -> Column:
        cond = F.lit(False)
        for s in groups:
            lo, hi, _, _ = state[s]
            c = g == F.lit(s)
            if lo is not None:
                c = c & (h > F.lit(lo))
            if hi is not None:
                c = c & (h <= F.lit(hi))
            cond = cond | c
        return cond

    def narrow(rows: DataFrame, band: dict) -> list:
        """Make each group's band its window if the wanted row is in it; return the groups where it isn't."""
        counts = rows.agg(
            *[F.count_if((g == F.lit(s)) & (h < F.lit(a))).alias(f"_below{i}") for i, (s, (a, b)) in enumerate(band.items())],
            *[
                F.count_if((g == F.lit(s)) & (h >= F.lit(a)) & (h <= F.lit(b))).alias(f"_band{i}")
                for i, (s, (a, b)) in enumerate(band.items())
            ],
        ).first()
        missed = []
        for i, (s, (a, b)) in enumerate(band.items()):
            below, inside = counts[f"_below{i}"], counts[f"_band{i}"]
            need, rows_in = state[s][2], state[s][3]
            if below < need <= below + inside and inside < rows_in:
                state[s] = [a - 1 if a > -(2**63) else None, b, need - below, inside]
            else:
                missed.append(s)
        return missed

    even = {s: _even_band(st[2], st[3]) for s, st in state.items() if st[3] > CUT_WINDOW_ROWS}
    if even:
        narrow(df.where(in_window(list(even))), even)
    margin = 4.0 / CUT_ACCURACY
    ranked_exactly: list = []
    while True:
        wide = [s for s, st in state.items() if st[3] > CUT_WINDOW_ROWS and s not in ranked_exactly]
        if not wide:
            break
        probs = []
        for s in wide:
            p = (state[s][2] - 0.5) / state[s][3]
            probs += [max(p - margin, 0.0), min(p + margin, 1.0)]
        rows = df.where(in_window(wide))
        edges = {r[by]: r["_e"] for r in rows.groupBy(by).agg(F.percentile_approx(h, probs, CUT_ACCURACY).alias("_e")).collect()}
        band = {s: (int(edges[s][2 * i]), int(edges[s][2 * i + 1])) for i, s in enumerate(wide) if s in edges}
        ranked_exactly += narrow(rows, band)
        ranked_exactly += [s for s in wide if s not in band]
    out = {}
    small = [s for s in state if s not in ranked_exactly]
    if small:
        need_col = F.lit(0)
        for s in small:
            need_col = F.when(g == F.lit(s), F.lit(state[s][2])).otherwise(need_col)
        w = Window.partitionBy(by).orderBy(key, tiebreak)
        picked = (
            df.where(in_window(small))
            .select(by, key, tiebreak, F.row_number().over(w).alias("_rn"), need_col.alias("_need"))
            .where(F.col("_rn") == F.col("_need"))
            .collect()
        )
        out.update({r[by]: (r[key], r[tiebreak]) for r in picked})
    for s in ranked_exactly:
        pos = positions(df.where(in_window([s])).select(key, tiebreak), [key, tiebreak])
        r = pos.where(F.col("position") == F.lit(state[s][2])).first()
        out[s] = (r[key], r[tiebreak])
    return out


def at_or_below_cut(key: str, tiebreak: str, by: str, cuts: dict) -> Column:
    """True for rows at or below their group's ``(key, tiebreak)`` cut."""
    expr = F.lit(False)
    for s, (a, t) in cuts.items():
        below = (F.col(key) < F.lit(a)) | ((F.col(key) == F.lit(a)) & (F.col(tiebreak) <= F.lit(t)))
        expr = F.when(F.col(by) == F.lit(s), below).otherwise(expr)
    return expr
