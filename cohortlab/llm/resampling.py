"""Importance resampling: draw the documents that read most like a target corpus.

Features are runs of one to three words, counted in hashed buckets. A bucket
that is commoner in the target than in the documents has a positive gain; a
document's weight is the sum of the gains of its features. Random noise of a
Gumbel distribution is added to the weights, so that the highest scores are a
weighted sample without replacement.

A feature's bucket is its CRC-32. The bytes of a string add to the checksum
independently: each one's part depends on its value and on the number of bytes
behind it. So one table look-up per byte and one exclusive or per feature hash
all features of many texts at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.arrays import row_slices
from cohortlab.operators.ranking import ordered_prefix
from cohortlab.session import reuse

BUCKETS = 10_000
LONGEST = 3
# Text bytes and words that are hashed at a time; work arrays take about 500 times as much per word.
SLICE_BYTES, SLICE_WORDS = 1 << 18, 1 << 16
# Strings are hashed in blocks of this many bytes.
BLOCK = 256

_byte = np.arange(256, dtype=np.uint8)
_WORD = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte)
_WORD = np.where(((_WORD >= 48) & (_WORD <= 57)) | ((_WORD >= 97) & (_WORD <= 122)) | (_byte >= 128), _WORD, 0).astype(np.uint8)


def _positions() -> tuple[np.ndarray, np.ndarray]:
    """What each byte adds to a checksum with 0, 1, 2, ... bytes behind it, and
    the checksum register after as many zero bytes."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = byte >> np.uint32(1) ^ np.uint32(0xEDB88320) * (byte & np.uint32(1))
    push = lambda register: register >> np.uint32(8) ^ byte[register & np.uint32(255)]
    table, zeros = [byte], [np.array([0xFFFFFFFF], np.uint32)]
    for _ in range(BLOCK):
        table.append(push(table[-1]))
        zeros.append(push(zeros[-1]))
    return np.concatenate(table[:BLOCK]), np.concatenate(zeros)


_TABLE, _ZEROS = _positions()


def _added(data: np.ndarray, starts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The joint part of the bytes of each span (1 to ``BLOCK`` bytes) in its checksum."""
    first = np.cumsum(length) - length
    at = np.arange(first[-1] + length[-1])
    behind = np.repeat(first + length - 1, length) - at
    return np.bitwise_xor.reduceat(_TABLE[behind * 256 + data[np.repeat(starts - first, length) + at]], first)


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each ``data[start:end]``; no span is empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    length = (ends - starts - 1) % BLOCK + 1
    register = _added(data, starts, length) ^ _ZEROS[length]
    at = starts + length
    more = np.flatnonzero(at < ends)
    while len(more):
        block = _added(data, at[more], np.full(len(more), BLOCK))
        for i in range(4):
            # The register so far acts like four bytes at the start of the next block.
            block ^= _TABLE[(BLOCK - 1 - i) * 256 + (register[more] >> np.uint32(8 * i) & np.uint32(255)).astype(np.int64)]
        register[more] = block
        at[more] += BLOCK
        more = more[at[more] < ends[more]]
    return ~register


def _words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words in lower case, one space behind each: bytes, starts, ends and text of each word."""
    raw = [(text or "").encode() for text in texts]
    data = _WORD[np.frombuffer(b" ".join([*raw, b""]), np.uint8)]
    inside = data > 0
    behind = np.zeros(len(data), bool)
    behind[1:] = inside[:-1] & ~inside[1:]
    owner = np.searchsorted(np.cumsum([len(x) + 1 for x in raw]), np.flatnonzero(behind), side="right")
    packed = np.where(inside, data, 32)[inside | behind].astype(np.uint8)
    ends = np.flatnonzero(packed == 32)
    return packed, np.append(0, ends + 1)[: len(ends)], ends, owner


def features(texts: list[str | None], buckets: int = BUCKETS) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """How many words each text has, and the ``text, bucket`` of every feature, part by part."""
    data, starts, ends, owner = _words(texts)

    def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for lo in range(0, len(starts), SLICE_WORDS):
            for n in range(LONGEST):
                first = np.arange(lo, min(lo + SLICE_WORDS, len(starts) - n))
                first = first[owner[first] == owner[first + n]]
                yield owner[first], (crc32(data, starts[first], ends[first + n]) % np.uint32(buckets)).astype(np.int64)

    return np.bincount(owner, minlength=len(texts)), parts()


def count_buckets(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text`` rows fall into each bucket.

    A task sends one row per bucket, so the shuffle doesn't grow with the texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for lo, hi in row_slices(batch.column(0), SLICE_BYTES):
                for _, bucket in features(batch.column(0)[lo:hi].to_pylist(), buckets)[1]:
                    total += np.bincount(bucket, minlength=buckets)
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    more = (target + 1.0) * float(source.sum() + len(source))
    return np.floor(1000 * np.log(more / ((source + 1.0) * float(target.sum() + len(target))))).astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every document.

    ``target`` holds the texts to come close to. Of the documents with at least
    ``least_words`` words, ``percent`` in a hundred are drawn: those with the
    highest scores, ties to the smaller id. ``rank`` numbers them from 1 and is
    null for the others. The noise depends on ``seed`` and ``doc_id`` alone.

    Null and empty texts have no features and weight 0. Repeated rows are drawn
    one by one; an empty table gives an empty result, an empty target one that
    prefers rare features; other columns are ignored.
    """
    gain = gains(count_buckets(target), count_buckets(docs))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in row_slices(batch.column(1), SLICE_BYTES):
                n_words, parts = features(batch.column(1)[lo:hi].to_pylist())
                count, weight = np.zeros(hi - lo, np.int64), np.zeros(hi - lo, np.int64)
                for text, bucket in parts:
                    count += np.bincount(text, minlength=hi - lo)
                    weight += np.bincount(text, gain[bucket], hi - lo).astype(np.int64)
                columns = [batch.column(0)[lo:hi], *map(pa.array, (n_words, count, weight))]
                yield pa.record_batch(columns, ["doc_id", "n_words", "n_features", "weight"])

    schema = "doc_id long, n_words long, n_features long, weight long"
    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, schema)
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(F.lit(-1000.0) * F.log(-F.log((noise + 0.5) / F.lit(4294967296.0))))
    scored = reuse(weighed.withColumn("score", F.col("weight") + gumbel))
    eligible = F.col("n_words") >= least_words
    drawn = math.floor(percent * scored.where(eligible).count() / 100)
    keyed = scored.withColumn("_last", ~eligible).withColumn("_low", -F.col("score"))
    ranked = ordered_prefix(keyed, ["_last", "_low", "doc_id"], single_task_rows=0)
    rank = F.when(F.col("_before") < drawn, F.col("_before") + 1).alias("rank")
    return ranked.select("doc_id", "n_words", "n_features", "weight", "score", rank)
