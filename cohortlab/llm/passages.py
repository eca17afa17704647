"""Remove passages that occur earlier in the corpus, byte by byte.

A byte goes when it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or earlier in the same one. Four steps
keep the sorting of suffixes to the text that may repeat:

1. ``anchors.runs`` files all strings of each text in runs under an anchor, so
   that equal strings meet. A run is stored as hashes and positions only.
2. Of runs with equal content, the earliest stays and the others go entirely.
   Copies are combined before the shuffle, whatever their number.
3. Anchors with several different runs, as around an edit, need a closer look.
   Their earliest runs are cut from the texts and dealt into shards by anchor;
   ``refined`` sorts the suffixes of a shard and finds the strings that agree.
4. The intervals found are merged per document and cut out of its text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm import anchors
from cohortlab.llm.arrays import Substrings, joined, row_slices
from cohortlab.session import broadcast_if_small, materialize, reuse, work_dir

# Text of repeated anchors that one task sorts at a time.
SHARD_BYTES = 2_000_000
# Keys, or spans to remove, up to these counts are sent to every task (about 30 MB); more are joined by a shuffle.
MOST_KEYS, MOST_SPANS = 2_000_000, 500_000
RUN = ["content", "anchor", "doc_id", "first", "last"]
RUN_SCHEMA = ", ".join(f"{c} long" for c in RUN)
SPANS = "doc_id long, begin long, end long"


def refined(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A rank for each of ``starts`` by the ``length`` bytes that follow.

    Suffixes are ranked by 8 bytes at first. Each refinement doubles the depth
    by the rank of the suffix where the known part ends, and touches only
    suffixes that still share their rank with another one. Equal ranks mean a
    common prefix of at least ``length`` bytes.
    """
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data) + length]
    rank = np.unique(np.ascontiguousarray(eight).view(">u8").ravel().astype(np.uint64), return_inverse=True)[1]
    depth = 8
    while depth < length:
        step = min(depth, length - depth)
        count = np.bincount(rank)
        open_at = np.flatnonzero(count[rank[: len(data)]] > 1)
        pair = rank[open_at] * np.int64(len(rank) + 1) + rank[open_at + step]
        names, place = np.unique(pair, return_inverse=True)
        # New ranks start inside the old rank's place, so the order of suffixes is kept.
        before = np.cumsum(count) - count
        old = names // (len(rank) + 1)
        inner = np.arange(len(names)) - np.searchsorted(old, old)
        rank = before[rank]
        rank[open_at] = (before[old] + inner)[place]
        depth += step
    return rank[starts]


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """``content, anchor, doc_id, first, last`` of all runs of all texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in row_slices(batch.column(1)):
                data, bounds = joined(batch.column(1), lo, hi)
                if len(data) < length:
                    continue
                anchor, first, last = anchors.runs(data, bounds, length)
                content = Substrings(data).hashes(first, last + length)
                row = np.searchsorted(bounds, first, side="right") - 1
                ids = batch.column(0)[lo:hi].take(pa.array(row))
                columns = [content.view(np.int64), anchor.view(np.int64), ids, first - bounds[row], last - bounds[row]]
                yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], RUN)

    return docs.mapInArrow(find, RUN_SCHEMA)


def _later(runs: DataFrame, earliest: DataFrame, length: int) -> DataFrame:
    """``doc_id, begin, end`` of runs whose content starts earlier elsewhere."""
    copied = earliest.where("n > 1").select("content", "anchor", F.col("doc_id").alias("_doc"), F.col("first").alias("_first"))
    later = runs.join(copied, ["content", "anchor"]).where("doc_id != _doc or first != _first")
    return later.select("doc_id", F.col("first").alias("begin"), (F.col("last") + length).alias("end"))


def _earliest(runs: DataFrame) -> DataFrame:
    """The earliest run of each content and how many there are, as a stored table.

    Two hashes name a content: its own and its anchor's.
    """
    first = F.min(F.struct("doc_id", "first", "last")).alias("at")
    folder = work_dir(runs.sparkSession, "earliest")
    runs.groupBy("content", "anchor").agg(first, F.count("*").alias("n")).select("content", "anchor", "n", "at.*").write.parquet(folder)
    return runs.sparkSession.read.parquet(folder)


def _agreeing(docs: DataFrame, earliest: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """``doc_id, begin, end`` of strings in different runs of one anchor that start earlier elsewhere."""
    size = F.sum(F.col("last") - F.col("first") + length)
    several = earliest.groupBy("anchor").agg(F.count("*").alias("runs"), size.alias("size")).where("runs > 1")
    wanted = materialize(earliest.join(several, "anchor").select("anchor", "doc_id", "first", "last", "size"))
    total = wanted.agg(size).first()[0] or 0
    by_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "last", "size")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                raw = text.encode()
                rows = [(r["anchor"], r["size"], doc, r["first"], raw[r["first"] : r["last"] + length]) for r in runs]
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["anchor", "size", "doc_id", "first", "bytes"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "first"], ignore_index=True)
        sizes = rows["bytes"].str.len().to_numpy()
        data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
        each = sizes - length + 1
        row = np.repeat(np.arange(len(rows)), each)
        offset = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        rank = refined(data, (np.cumsum(sizes) - sizes)[row] + offset, length)
        # Rows are in corpus order, so the first string of a rank is the earliest.
        again = np.ones(len(rank), bool)
        again[np.unique(rank, return_index=True)[1]] = False
        row, begin = row[again], offset[again]
        new = np.ones(len(row), bool)
        new[1:] = (np.diff(row) != 0) | (np.diff(begin) != 1)
        stop = np.ones(len(row), bool)
        stop[:-1] = new[1:]
        first = rows["first"].to_numpy()[row[new]]
        spans = {"doc_id": rows["doc_id"].to_numpy()[row[new]], "begin": first + begin[new], "end": first + begin[stop] + length}
        return pd.DataFrame(spans)

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, doc, first, raw in zip(*(c.to_pylist() for c in batch.columns)):
                content = Substrings(np.frombuffer(raw, np.uint8)).windows(length)
                at = first + np.arange(len(content))
                rest = [pa.repeat(pa.scalar(x, pa.int64()), len(at)) for x in (anchor, doc)]
                yield pa.record_batch([pa.array(content.view(np.int64)), *rest, pa.array(at), pa.array(at)], RUN)

    parts = docs.join(by_doc, "doc_id").select("doc_id", "text", "runs")
    # Stored, as two jobs read these bytes and the texts should move only once.
    parts = reuse(parts.mapInArrow(cut, "anchor long, size long, doc_id long, first long, bytes binary"))
    shard = F.pmod(F.xxhash64("anchor"), F.lit(math.ceil(total / shard_bytes) or 1))
    sorted_spans = parts.where(F.col("size") <= shard_bytes).groupBy(shard.alias("shard")).applyInPandas(compare, SPANS)
    if wanted.where(F.col("size") > shard_bytes).isEmpty():
        return sorted_spans
    # The runs of one anchor may outgrow a shard: their strings are grouped one by one instead.
    strings = parts.where(F.col("size") > shard_bytes).select("anchor", "doc_id", "first", "bytes").mapInArrow(single, RUN_SCHEMA)
    strings = materialize(strings)
    return sorted_spans.unionByName(_later(strings, _earliest(strings), length))


def _merged(spans: DataFrame) -> DataFrame:
    """``doc_id, spans``: each document's spans in order, joined where they touch."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for spans in batch.column(1).to_pylist():
                begins, ends = np.array(sorted((s["begin"], s["end"]) for s in spans)).T
                ends = np.maximum.accumulate(ends)
                new = np.append(True, begins[1:] > ends[:-1])
                last = np.append(new[1:], True)
                out.append([{"begin": b, "end": e} for b, e in zip(begins[new].tolist(), ends[last].tolist())])
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([batch.column(0), pa.array(out, kind)], ["doc_id", "spans"])

    listed = spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return listed.mapInArrow(merge, "doc_id long, spans array<struct<begin:long,end:long>>")


def remove_repeats(docs: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    ``kept`` is the UTF-8 text less its repeated bytes; cuts may fall inside a
    character, so it is binary. ``n_spans`` counts the ranges cut out, merged
    where they touch. Null and empty texts stay empty, texts shorter than
    ``length`` stay whole, an empty table gives an empty result, and other
    columns are ignored. Ids are unique numbers: they define what is earlier.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    stored = work_dir(spark, "runs")
    _runs(docs, length).write.parquet(stored)
    runs = spark.read.parquet(stored)
    # Most anchors occur once in the corpus; their runs need no further look.
    repeated = materialize(runs.groupBy("anchor").count().where("count > 1").select("anchor"))
    runs = runs.join(broadcast_if_small(repeated, MOST_KEYS), "anchor", "left_semi")
    earliest = _earliest(runs)
    spans = _later(runs, earliest, length).unionByName(_agreeing(docs, earliest, length, shard_bytes))
    spans = materialize(_merged(spans))
    few = (spans.agg(F.sum(F.size("spans"))).first()[0] or 0) <= MOST_SPANS

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
                raw, kept, at = text.encode(), [], 0
                for span in spans or ():
                    kept.append(raw[at : span["begin"]])
                    at = span["end"]
                left = b"".join([*kept, raw[at:]])
                rows.append((doc, len(raw), len(raw) - len(left), len(kept), left))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = docs.join(F.broadcast(spans) if few else spans, "doc_id", "left").select("doc_id", "text", "spans")
    return rows.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
