"""Near duplicates: documents that share most of their word shingles.

1. ``sketches`` reads each text once: its set of shingles as a size and a
   128-bit key, and a one-permutation MinHash signature cut into bands. Texts
   with equal sets are one class from here on, so copies cost nothing more.
2. Classes that share a band fall into a bucket. Edges run from each member to
   the bucket's smallest id only, a star instead of all pairs. Connected
   classes form a family: similar classes lie in one family.
3. ``linked`` compares the full sets within a family. It walks from text to
   text and only tests texts not reached so far, so a family of close copies
   takes about one comparison per text.
4. Chance matches chain loosely similar texts into families too large for one
   task. Their links are confirmed inside each bucket instead: members with the
   bucket's first text, then what is left between members not yet connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.arrays import Substrings, joined, mixed, row_slices, words
from cohortlab.llm.components import components
from cohortlab.session import broadcast_if_small, materialize

ROWS, BANDS = 4, 32
BINS = ROWS * BANDS
# Shingles that a task holds of one family at a time (about 100 MB of work arrays).
BLOCK_SHINGLES = 2_000_000
MOST_BROADCAST = 2_000_000

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array, lo: int, hi: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of rows ``lo:hi``, row by row, and each row's bounds.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case. A text with fewer than ``width`` words is one shingle; one without
    words has none.
    """
    data, bounds = joined(texts, lo, hi)
    data = _FOLD[data]
    starts, ends, first = words(data, bounds)
    word = Substrings(data).hashes(starts, ends)
    n = np.diff(first)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    owner = np.repeat(np.arange(len(n)), count)
    at = np.arange(count.sum()) + np.repeat(first[:-1] - np.cumsum(count) + count, count)
    left = np.repeat(first[1:], count) - at
    hashes = np.zeros(len(at), np.uint64)
    for i in range(width):
        more = i < left
        hashes[more] = mixed(hashes[more] + word[at[more] + i] + np.uint64(i))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(n) + 1))


def signatures(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One-permutation MinHash: each set's smallest hash in each of ``BINS`` bins.

    An empty bin copies a random full bin of its own set, found by trying bins
    in an order that depends on the empty bin alone, so that two sets agree in
    it as often as they are similar.
    """
    rows = len(bounds) - 1
    owner = np.repeat(np.arange(rows), np.diff(bounds))
    cell = owner * BINS + (hashes % np.uint64(BINS)).astype(np.int64)
    order = np.lexsort((hashes, cell))
    first = np.ones(len(cell), bool)
    first[1:] = cell[order][1:] != cell[order][:-1]
    found = np.full(rows * BINS, EMPTY)
    found[cell[order][first]] = hashes[order][first]
    full = found.reshape(rows, BINS).copy()
    row, column = np.nonzero((full == EMPTY) & (np.diff(bounds) > 0)[:, None])
    out, attempt = full.copy(), 1
    while len(row):
        donor = full[row, (mixed(column.astype(np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(np.int64)]
        out[row, column] = donor
        row, column = row[donor == EMPTY], column[donor == EMPTY]
        attempt += 1
    return out


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, key_a, key_b, bands`` of every text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in row_slices(batch.column(1)):
                hashes, bounds = shingle_sets(batch.column(1), lo, hi, width)
                keys = []
                for salt in (1, 2):
                    total = np.zeros(len(hashes) + 1, np.uint64)
                    np.cumsum(mixed(hashes + np.uint64(salt)), out=total[1:])
                    keys.append((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64))
                signature = signatures(hashes, bounds).reshape(-1, BANDS, ROWS)
                band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), signature.shape[:2])
                for i in range(ROWS):
                    band = mixed(band + signature[:, :, i])
                bands = pa.FixedSizeListArray.from_arrays(pa.array(band.ravel().view(np.int64)), BANDS).cast(pa.list_(pa.int64()))
                columns = [batch.column(0)[lo:hi], pa.array(np.diff(bounds)), *map(pa.array, keys), bands]
                yield pa.record_batch(columns, ["doc_id", "n_shingles", "key_a", "key_b", "bands"])

    schema = "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def shared(codes: np.ndarray, bounds: np.ndarray, one: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """How many members each set (``codes`` cut at ``bounds``) shares with ``one``."""
    mark[one] = True
    hits = np.concatenate([[0], np.cumsum(mark[codes])])[bounds]
    mark[one] = False
    return np.diff(hits)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets are connected by links of at least ``percent`` similarity: a label each."""
    size = np.array([len(x) for x in sets])
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(codes, np.cumsum(size)[:-1])
    mark, label = np.zeros(len(names), bool), np.full(len(sets), -1)
    rest = np.arange(len(sets))
    for i in range(len(sets)):
        if label[i] >= 0:
            continue
        label[i], reached = i, [i]
        rest = rest[label[rest] < 0]
        codes, bounds = _end_to_end(sets, rest)
        while reached and len(rest):
            one = reached.pop()
            both = shared(codes, bounds, sets[one], mark)
            near = 100 * both >= percent * (size[rest] + size[one] - both)
            if near.any():
                label[rest[near]] = i
                reached += rest[near].tolist()
                rest = rest[~near]
                codes, bounds = _end_to_end(sets, rest)
    return label


def near_first(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Label 0 for sets at least ``percent`` similar to the first one, else their own place."""
    size = np.array([len(x) for x in sets])
    hits = np.concatenate([[0], np.cumsum(np.isin(np.concatenate(sets), sets[0]))])
    both = np.diff(hits[np.cumsum([0, *size])])
    return np.where(100 * both >= percent * (size + size[0] - both), 0, np.arange(len(sets)))


def _end_to_end(sets: list[np.ndarray], which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts = [sets[i] for i in which]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64), np.cumsum([0, *map(len, parts)])


def _sets(texts: pd.Series, width: int) -> list[np.ndarray]:
    column, out = pa.array(texts, pa.string()), []
    for lo, hi in row_slices(column):
        hashes, bounds = shingle_sets(column, lo, hi, width)
        out += np.split(hashes, bounds[1:-1])
    return out


def _families(classes: DataFrame) -> DataFrame:
    """``id, family, n_shingles, weight`` of classes that share a band with another one."""
    bucketed = classes.where("n_shingles > 0").select("id", F.explode("bands").alias("band"))
    stars = bucketed.groupBy("band").agg(F.min("id").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    edges = bucketed.join(stars, "band").where("id != centre").select(F.col("id").alias("a"), F.col("centre").alias("b"))
    family = components(edges).withColumnRenamed("component", "family")
    members = materialize(family.join(classes.select("id", "n_shingles"), "id"))
    weights = members.groupBy("family").agg(F.sum("n_shingles").alias("weight"))
    return members.join(weights, "family")


def _confirmed(texts: DataFrame, placed: DataFrame, width: int, percent: int, block_shingles: int, star: bool = False) -> DataFrame:
    """Links ``a, b`` from texts to the smallest id they reach in their group.

    ``placed`` has ``id, place, block, size``; a place and block make a group,
    which one task holds whole. With ``star``, texts are compared with the
    group's smallest id only.
    """
    placed = materialize(placed)
    total = placed.agg(F.sum("size")).first()[0] or 0
    cell = F.pmod(F.xxhash64("place", "block"), F.lit(math.ceil(total / block_shingles) or 1))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "block", "id"], ignore_index=True)
        out = []
        for _, group in rows.groupby(["place", "block"], sort=False):
            ids, sets = group["id"].to_numpy(), _sets(group["text"], width)
            first = ids[near_first(sets, percent) if star else linked(sets, percent)]
            out.append(pd.DataFrame({"a": ids, "b": first})[ids != first])
        return pd.concat(out)

    rows = texts.join(broadcast_if_small(placed.drop("size"), MOST_BROADCAST), "id")
    return materialize(rows.groupBy(cell.alias("cell")).applyInPandas(compare, "a long, b long"))


def _by_bucket(texts: DataFrame, classes: DataFrame, width: int, percent: int, block_shingles: int) -> DataFrame:
    """``id, component`` of linked classes, from comparisons inside buckets only.

    Every pair of a bucket is compared unless its texts are connected already
    or too different in size. No group outgrows ``block_shingles`` by much,
    however large its bucket is.
    """
    members = classes.select("id", F.col("n_shingles").alias("size"), F.explode("bands").alias("band"))
    centres = members.groupBy("band").agg(F.min(F.struct("id", "size")).alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = materialize(members.join(centres, "band").where("id != centre.id"))

    alike = F.lit(100) * F.least("size", "centre.size") >= F.lit(percent) * F.greatest("size", "centre.size")
    pairs = materialize(members.where(alike).select("centre", "id", "size").distinct())
    blocks = pairs.groupBy("centre").agg(F.ceil(F.sum("size") / F.lit(block_shingles)).alias("blocks"))
    block = F.pmod(F.xxhash64("id"), "blocks").alias("block")
    spokes = pairs.join(blocks, "centre").select("id", F.col("centre.id").alias("place"), block, "size")
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    hubs = blocks.select("centre.id", F.col("centre.id").alias("place"), each, "centre.size")
    links = _confirmed(texts, spokes.unionByName(hubs), width, percent, block_shingles, star=True)

    # Members of one component need no more comparisons with each other. The bucket's largest
    # component is the core; the rest is compared with itself and with the core, two blocks at a time.
    members = members.join(components(links), "id", "left").select("band", "id", "size", F.coalesce("component", "id").alias("component"))
    parts = members.groupBy("band", "component").agg(F.sum("size").alias("size"), F.bit_xor(F.xxhash64("id")).alias("mark"))
    buckets = parts.groupBy("band").agg(
        F.max(F.struct("size", "component")).alias("core"), F.sum("size").alias("total"), F.bit_xor("mark").alias("mark"), F.count("*").alias("n")
    )
    half = F.lit(block_shingles / 2)
    rest, core = F.ceil((F.col("total") - F.col("core.size")) / half), F.ceil(F.col("core.size") / half)
    # Buckets with the same members count once.
    unsettled = buckets.where("n > 1").dropDuplicates(["mark", "total", "n"]).select("band", F.col("core.component").alias("core"), rest.alias("rest"), (rest + core).alias("blocks"))
    left = members.join(materialize(unsettled), "band")
    spread = F.xxhash64("id")
    own = F.when(F.col("component") == F.col("core"), F.col("rest") + F.pmod(spread, F.col("blocks") - F.col("rest"))).otherwise(F.pmod(spread, "rest"))
    left = left.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    left = left.where("own != other and least(own, other) < rest")
    pair = F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")
    left = left.select("id", F.col("band").alias("place"), pair.alias("block"), "size")
    return components(links.unionByName(_confirmed(texts, left, width, percent, block_shingles)))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents are linked when their sets of ``width``-word shingles share
    at least ``percent`` of their union; ``component_id`` is the smallest id
    reachable over links, and that document is ``kept``. Links are confirmed on
    the full sets. A similarity of 80% is missed by all bands with a chance of
    about 5 in 100 million.

    Null and empty texts have no shingles and stay alone; repeated rows share
    their component; an empty table gives an empty result; other columns are
    ignored. Ids are unique numbers.
    """
    found = materialize(sketches(docs, width))
    keys = ["n_shingles", "key_a", "key_b"]
    classes = materialize(found.where("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")))
    families = materialize(_families(classes))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    whole = families.where(F.col("weight") <= block_shingles)
    whole = whole.select("id", F.col("family").alias("place"), F.lit(0).cast("long").alias("block"), F.col("n_shingles").alias("size"))
    lowest = _confirmed(texts, whole, width, percent, block_shingles).select(F.col("a").alias("id"), F.col("b").alias("component"))
    large = families.where(F.col("weight") > block_shingles).select("id")
    if not large.isEmpty():
        large = classes.join(broadcast_if_small(large, MOST_BROADCAST), "id", "left_semi")
        lowest = lowest.unionByName(_by_bucket(texts, large, width, percent, block_shingles))
    named = classes.select(*keys, "id").join(lowest, "id", "left").select(*keys, F.coalesce("component", "id").alias("component"))
    rows = found.select("doc_id", *keys).join(named, keys, "left")
    component = F.coalesce("component", "doc_id")
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
