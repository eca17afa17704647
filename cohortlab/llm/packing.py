"""Pack documents into training sequences of a fixed token capacity.

Three steps, and only the first one reads text:

1. ``cut_into_pieces`` tokenizes each document once and cuts it: runs of a
   whole sequence first, then pieces of at most ``longest_piece`` tokens. The
   rest of the work needs only piece lengths, so token ids are never shuffled.
2. Pieces are dealt by a hash into pools of about ``pool_sequences``
   sequences, so the size of a pool doesn't grow with the corpus.
3. ``difference`` packs each pool by Karmarkar-Karp multiway differencing:
   partial partitions with opposing imbalances are merged until one near-equal
   partition is left. If its fullest sequence exceeds the capacity, the number
   of sequences rises by one and the pool is packed again.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.arrays import row_slices
from cohortlab.llm.tokens import shared_encoder
from cohortlab.session import materialize

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = f"{PIECES}, sequence_id long, offset long"


def difference(sizes: list[int], k: int) -> list[list[int]]:
    """Split item positions into at most ``k`` groups of near-equal total size.

    A partial partition is its non-zero group totals in falling order, with
    the items of each group. The two partitions with the widest spread merge:
    the largest totals of one meet the smallest of the other.
    """
    heap = [(-size, i, [(size, i, None)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    stamp = len(sizes)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        over = max(0, len(a) + len(b) - k)
        keep = len(a) - over
        met = [(x[0] + y[0], x, y) for x, y in zip(a[keep:], reversed(b[len(b) - over :]))]
        merged = sorted(a[:keep] + b[: len(b) - over] + met, key=lambda g: -g[0])
        low = merged[-1][0] if len(merged) == k else 0
        heapq.heappush(heap, (low - merged[0][0], stamp, merged))
        stamp += 1
    groups = []
    for root in heap[0][2] if heap else []:
        items, todo = [], [root]
        while todo:
            _, left, right = todo.pop()
            if right is None:
                items.append(left)
            else:
                todo += [left, right]
        groups.append(sorted(items))
    return groups


def pack_sizes(sizes: list[int], capacity: int) -> list[list[int]]:
    """Groups of positions whose totals fit ``capacity``; sizes must fit too."""
    k = math.ceil(sum(sizes) / capacity)
    while True:
        groups = difference(sizes, k)
        if all(sum(sizes[i] for i in g) <= capacity for g in groups):
            return groups
        k += 1


def cut_into_pieces(
    docs: DataFrame, capacity: int = 2048, longest_piece: int = 512, end_id: int = 1, tokenizer: str | None = None
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens``.

    A null text counts as empty: its document is the single end id.
    ``ids_crc32`` is the CRC-32 of the ids as little-endian 32-bit integers.
    """
    import zlib

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        for batch in batches:
            for lo, hi in row_slices(batch.column(1)):
                keys = batch.column(0)[lo:hi].to_pylist()
                out = []
                ids, bounds = encoder.encode(batch.column(1)[lo:hi].to_pylist(), end_id)
                for key, first, last in zip(keys, bounds, bounds[1:]):
                    n = int(last - first)
                    edges = list(range(0, n - n % capacity, capacity)) + list(range(n - n % capacity, n, longest_piece)) + [n]
                    out += [(key, s, e - s, zlib.crc32(ids[first + s : first + e]), n) for s, e in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]), schema=schema
                )

    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")])
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    longest_piece: int = 512,
    pool_sequences: int = 128,
    tokenizer: str | None = None,
) -> DataFrame:
    """Assign every piece of every document a sequence and an offset in it.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``. Every token id lies in exactly one piece; offsets of a sequence
    have no gaps. Repeated rows are packed once per row; an empty table gives
    an empty result. Other columns of ``docs`` are ignored.
    """
    pieces = materialize(cut_into_pieces(docs, capacity, longest_piece, tokenizer=tokenizer))
    total = pieces.agg(F.sum("length")).first()[0] or 0
    pools = math.ceil(total / (capacity * pool_sequences)) or 1

    def pack(key: tuple, pool: pd.DataFrame) -> pd.DataFrame:
        pool = pool.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        whole = pool["length"] == capacity
        rest = np.flatnonzero(~whole)
        groups = [[i] for i in np.flatnonzero(whole)]
        groups += [rest[g] for g in pack_sizes(pool["length"].to_numpy()[rest].tolist(), capacity)]
        order = np.concatenate([np.asarray(g, np.int64) for g in groups])
        sequence = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
        packed = pool.iloc[order].assign(sequence_id=(key[0] << 32) + sequence)
        ends = packed.groupby("sequence_id")["length"].cumsum()
        return packed.assign(offset=ends - packed["length"])[[*columns, "sequence_id", "offset"]]

    columns = pieces.columns
    pool = F.pmod(F.xxhash64("doc_id", "start"), F.lit(pools))
    return pieces.groupBy(pool.alias("pool")).applyInPandas(pack, PACKED)
