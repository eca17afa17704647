"""Mix sources to target weights by balanced sampling.

Every source gets a share of the corpus by weight, at most ``most_repeats``
times its own size. A document is then taken ``floor(r)`` times for the ratio
``r`` of target to size, and once more with the fractional rest as its
probability. The cube method draws these extra copies so that each source's
words and documents come out as expected, not just on average.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.ranking import join_on_keys, positions
from cohortlab.session import broadcast_if_small, materialize

WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"
EDGE = 1e-9
LANDING = 12
# Sources up to this count are sent to every task; more are joined by a shuffle.
MOST_BROADCAST = 100_000


def flight(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move fractional chances to 0 or 1, keeping their sum and size-weighted sum.

    Three open rows at a time move along the null space of both constraints,
    one way or the other with chances that leave each row's expectation as it
    was, until one of them is decided. At most two rows stay open.
    """
    chance, draws = chance.tolist(), rng.random(len(chance)).tolist()
    open_rows: list[int] = []
    for i in range(len(chance)):
        if EDGE < chance[i] < 1 - EDGE:
            open_rows.append(i)
        if len(open_rows) < 3:
            continue
        a, b, c = (float(size[j]) for j in open_rows)
        step = (b - c, c - a, a - b)
        if not any(step):
            step = (1.0, -1.0, 0.0)
        up = min((1 - chance[j] if s > 0 else chance[j]) / abs(s) for j, s in zip(open_rows, step) if s)
        down = min((chance[j] if s > 0 else 1 - chance[j]) / abs(s) for j, s in zip(open_rows, step) if s)
        move = up if draws[i] * (up + down) < down else -down
        for j, s in zip(open_rows, step):
            chance[j] += move * s
        open_rows = [j for j in open_rows if EDGE < chance[j] < 1 - EDGE]
    return np.array(chance)


def land(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Decide the last open rows so that the total size stays nearest its expectation."""
    left = np.flatnonzero((chance > EDGE) & (chance < 1 - EDGE))
    ways = np.arange(1 << len(left))[:, None] >> np.arange(len(left)) & 1
    miss = np.abs(ways @ size[left] - chance[left] @ size[left])
    rows = np.abs(ways.sum(1) - chance[left].sum())
    done = np.round(chance)
    done[left] = ways[np.lexsort((rows, miss))[0]]
    return done


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: float = 3.0) -> DataFrame:
    """``source, source_size, target`` from one row per source.

    Sources in code point order, null last, weigh ``weights`` in turn. A
    source whose share exceeds ``most_repeats`` times its size stops there and
    the others share the rest, until no source exceeds it.
    """
    ranked = positions(sizes.withColumn("_null", F.col("source").isNull()), ["_null", "source"])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("position") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = materialize(ranked.select("source", "source_size", weight.cast("double").alias("weight")))
    room, per = F.col("source_size") * most_repeats, 0.0
    total = float(ranked.agg(F.sum("source_size")).first()[0] or 0)
    while True:
        full = F.col("weight") * per > room
        held, rest = ranked.agg(F.sum(F.when(full, room)), F.sum(F.when(~full, F.col("weight")))).first()
        share = (total - (held or 0.0)) / rest if rest else per
        if share <= per * (1 + 1e-12):
            break
        per = share
    return ranked.select("source", "source_size", F.least(F.col("weight") * per, room).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    most_repeats: float = 3.0,
    seed: int = 42,
    rows_per_flight: int = 5_000,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    ``size`` is the number of words (null text: 0) and ``copies`` a whole
    number up to ``most_repeats``. Each source is dealt by a hash into flights
    of about ``rows_per_flight`` rows; a flight leaves two open rows at most,
    which fly again together until one flight per source is left and lands.
    The same rows and seed give the same mix. A source without words has
    target 0. Repeated rows are drawn one by one; empty tables give an empty
    result; other columns are ignored.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = materialize(docs.select("doc_id", "source", words.alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    targets = source_targets(sources.drop("source_rows"), weights, most_repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = join_on_keys(sized, broadcast_if_small(targets, MOST_BROADCAST), ["source"])
    rows = rows.withColumn("whole", F.floor(ratio + EDGE)).withColumn("chance", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
    largest = sources.agg(F.max("source_rows")).first()[0] or 0
    columns = ["doc_id", "source", "size", "source_size", "target", "whole", "chance"]

    def fly(last: bool):
        def one(group: pd.DataFrame) -> pd.DataFrame:
            # The largest documents first: the rows left open at the end are small.
            group = group.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
            size = group["size"].to_numpy()
            start = int(group["doc_id"].fillna(0).iloc[0]) & 0xFFFFFFFF
            chance = group["chance"].to_numpy().copy()
            # A few rows of all sizes stay for the landing, which can then come close.
            stay = np.linspace(0, len(group) - 1, LANDING).astype(int) if last else []
            flies = ~np.isin(np.arange(len(group)), stay)
            chance[flies] = flight(chance[flies], size[flies], np.random.default_rng([seed, start]))
            return group.assign(chance=land(chance, size) if last else chance)[columns]

        return one

    decided = None
    flying, schema = rows.select(*columns), rows.select(*columns).schema
    while largest > rows_per_flight:
        flights = F.ceil(F.lit(largest) / rows_per_flight)
        part = F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.lit(largest)), flights)
        flown = materialize(flying.groupBy("source", part.alias("part")).applyInPandas(fly(False), schema))
        is_open = F.col("chance").between(EDGE, 1 - EDGE)
        done = flown.where(~is_open)
        decided = done if decided is None else decided.unionByName(done)
        flying = flown.where(is_open)
        largest = flying.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    landed = flying.groupBy("source").applyInPandas(fly(True), schema)
    result = landed if decided is None else decided.unionByName(landed)
    copies = (F.col("whole") + F.round("chance")).cast("long").alias("copies")
    return result.select("doc_id", "source", "size", "source_size", "target", copies)
