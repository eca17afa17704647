"""Document fingerprints: small samples of a text's shingles that can be compared and merged.

Every string of ``width`` bytes of a text is a shingle. A fingerprint holds the
``k`` smallest distinct hashes of all shingles, a uniform sample of them. Two
fingerprints estimate how alike two texts are and how much of one lies in the
other; one alone tells how many distinct shingles there are. The fingerprint of
a union is ``merged`` from those of its parts, so long texts and whole
collections need no second look at their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.arrays import Substrings, mixed

K, WIDTH = 128, 9
# Texts are hashed in parts of this many bytes.
PART = 1 << 20


def smallest(hashes: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` smallest distinct hashes in order, or all if there are fewer."""
    if len(hashes) > 8 * k:
        few = np.unique(np.partition(hashes, 4 * k)[: 4 * k])
        if len(few) >= k:
            return few[:k]
    return np.unique(hashes)[:k]


def sketch(text: str | None, k: int = K, width: int = WIDTH) -> np.ndarray:
    """The fingerprint of one text: 63-bit hashes as signed integers, in order."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if len(data) <= width:
        return (Substrings(data).hashes(np.array([0]), np.array([len(data)])) >> np.uint64(1)).view(np.int64)
    found = np.zeros(0, np.int64)
    for at in range(0, len(data) - width + 1, PART):
        hashes = mixed(Substrings(data[at : at + PART + width - 1]).windows(width)) >> np.uint64(1)
        part = smallest(hashes.view(np.int64), k)
        found = smallest(np.concatenate([found, part]), k) if at else part
    return found


def fingerprints(docs: DataFrame, columns: tuple[str, ...] = ("text",), k: int = K, width: int = WIDTH) -> DataFrame:
    """``docs`` with each of the text ``columns`` replaced by its fingerprint (an array of longs).

    Equal texts have equal fingerprints. A text of at most ``width`` bytes is
    one shingle, null and empty texts too. Each row is handled by itself, in
    one pass without a shuffle; other columns stay as they are, and an empty
    table gives an empty result.
    """
    schema = T.StructType([T.StructField(f.name, T.ArrayType(T.LongType())) if f.name in columns else f for f in docs.schema.fields])
    names = docs.columns

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for name, column in zip(names, batch.columns):
                if name in columns:
                    found = [sketch(text.as_py(), k, width) for text in column]
                    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                    column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.zeros(0, np.int64)])))
                out.append(column)
            yield pa.record_batch(out, names)

    return docs.mapInArrow(draw, schema)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two texts or collections together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of common shingles among all shingles of both, from 0 to 1."""
    both = merged(a, b, k)
    return F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(F.lit(k - 1.0) * F.lit(2.0**63) / F.element_at(a, -1))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` holds too, from 0 to 1."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.least(F.lit(1.0), common / distinct_shingles(a, k))


def merge_groups(found: DataFrame, by: list[str], column: str = "text", k: int = K, salts: int = 64) -> DataFrame:
    """``by..., column`` with one fingerprint for all rows of each group.

    A group may hold any share of the rows: its hashes are first reduced to
    ``k`` in each of ``salts`` parts. Null keys form their own group.
    """
    hashes = found.select(*by, F.explode(column).alias("_hash")).distinct()
    # A hash lies in one part only, so the parts' samples hold the group's smallest hashes.
    place = lambda *keys: F.row_number().over(Window.partitionBy(*by, *keys).orderBy("_hash"))
    few = hashes.withColumn("_part", F.pmod("_hash", F.lit(salts))).withColumn("_place", place("_part")).where(F.col("_place") <= k)
    least = few.withColumn("_place", place()).where(F.col("_place") <= k)
    return least.groupBy(*by).agg(F.array_sort(F.collect_list("_hash")).alias(column))
