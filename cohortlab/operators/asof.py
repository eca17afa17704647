"""Nearest-bucket as-of join of events onto a half-hour context rollup.

Both keys lie on the same grid and the tolerance is one step, so an event
floored to ``k`` can only match bucket ``k``, ``k - step`` or ``k + step``,
in that order of preference (a tie goes to the earlier bucket). The
preference is resolved once on the small rollup side: every bucket offers
itself to the three keys it can serve, and each key keeps its best offer.
The event table then takes a single left equi-join, broadcast when the
resolved table is provably small, so a busy half hour never skews a task.
The matched bucket's columns travel as one struct, so a null in the chosen
bucket is never filled from a neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.timeparse import shift_minutes, time_floor
from cohortlab.session import broadcast_if_small, reuse

# Rows of a resolved bucket table that may be broadcast (3 keys per bucket;
# a decade of half hours is about 525,000 keys).
MAX_BROADCAST_KEYS = 2_000_000

MATCH_LABELS = ("same", "earlier", "later")


def resolve_nearest(buckets: DataFrame, key: str = "bucket", minutes: int = 30) -> DataFrame:
    """Map every reachable event key to its preferred bucket.

    Returns ``_key``, ``match`` and a struct ``_ctx`` of all bucket columns.
    """
    payload = F.struct(*[F.col(c) for c in buckets.columns]).alias("_ctx")
    offers = buckets.select(
        F.explode(
            F.array(
                F.struct(F.col(key).alias("_key"), F.lit(0).alias("_pri")),
                F.struct(shift_minutes(F.col(key), minutes).alias("_key"), F.lit(1).alias("_pri")),
                F.struct(shift_minutes(F.col(key), -minutes).alias("_key"), F.lit(2).alias("_pri")),
            )
        ).alias("o"),
        payload,
    ).select("o._key", "o._pri", "_ctx")
    best = offers.groupBy("_key").agg(F.min_by(F.struct("_pri", "_ctx"), F.col("_pri")).alias("b"))
    label = F.element_at(F.array(*[F.lit(m) for m in MATCH_LABELS]), F.col("b._pri") + 1)
    return best.select("_key", label.alias("match"), F.col("b._ctx").alias("_ctx"))


def nearest_bucket_join(
    events: DataFrame,
    ts_col: str,
    buckets: DataFrame,
    key: str = "bucket",
    minutes: int = 30,
    materialize_side: bool = True,
) -> DataFrame:
    """Left-join each event to its nearest bucket within one grid step.

    Adds ``match`` ('same', 'earlier', 'later' or 'none') and ``_ctx``, the
    matched bucket's row as a struct (null when unmatched). The event row
    count is unchanged.
    """
    resolved = resolve_nearest(buckets, key, minutes)
    if materialize_side:
        resolved = broadcast_if_small(reuse(resolved), MAX_BROADCAST_KEYS)
    keyed = events.withColumn("_key", time_floor(F.col(ts_col), minutes))
    joined = keyed.join(resolved, on="_key", how="left")
    return joined.withColumn("match", F.coalesce(F.col("match"), F.lit("none"))).drop("_key")
