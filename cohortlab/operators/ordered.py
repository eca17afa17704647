"""Work that follows one order over all rows, such as running totals and ranks.

Rows are dealt into ranges of the order, so that each task holds a stretch of
it, whatever share of the rows one value has. Every range sums up what later or
earlier ranges need to know; these few facts are combined on the Spark driver,
one entry per range, and each range is then finished by itself.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.session import materialize, reuse

# Rows that one task holds at a time; only narrow tables are put in order.
ROWS_PER_RANGE = 250_000


def in_order(
    df: DataFrame,
    order: Sequence[str],
    summarize: Callable[[pa.Table], Any],
    carry: Callable[[list[Any]], list[Any]],
    finish: Callable[[pa.Table, Any], pa.Table],
    schema: T.StructType | str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Apply ``finish`` to every range of ``df`` in ``order``, with what it needs of the others.

    ``summarize`` turns the sorted rows of a range into a small value; ``carry``
    gets these values in order and returns one for each range, which ``finish``
    receives. The ranges are stored in between: a repeated task sees the same
    rows. An empty table gives an empty result.
    """
    df = reuse(df)
    parts = math.ceil(df.count() / rows_per_range) or 1
    ranges = materialize(df.repartitionByRange(parts, *order).sortWithinPartitions(*order))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := [b for b in batches if b.num_rows]:
            value = pickle.dumps(summarize(pa.Table.from_batches(rows)))
            yield pa.record_batch([pa.array([TaskContext.get().partitionId()]), pa.array([value], pa.binary())], ["range", "value"])

    found = sorted(ranges.mapInArrow(look, "range long, value binary").collect())
    given = dict(zip([r["range"] for r in found], carry([pickle.loads(r["value"]) for r in found])))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := [b for b in batches if b.num_rows]:
            yield from finish(pa.Table.from_batches(rows), given[TaskContext.get().partitionId()]).to_batches()

    return ranges.mapInArrow(work, schema)


def running_min(df: DataFrame, order: Sequence[str], value: str, out: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``df`` with the smallest ``value`` (a double, not null) up to each row in ``order``."""

    def finish(rows: pa.Table, before: float) -> pa.Table:
        return rows.append_column(out, pa.array(np.minimum(np.minimum.accumulate(rows[value].to_numpy()), before)))

    carry = lambda least: np.minimum.accumulate([np.inf, *least[:-1]]).tolist()
    schema = T.StructType([*df.schema.fields, T.StructField(out, T.DoubleType())])
    return in_order(df, order, lambda rows: float(rows[value].to_numpy().min()), carry, finish, schema, rows_per_range)


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First position and length of each run of equal values; NaN equals NaN."""
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) & ~((values[1:] != values[1:]) & (values[:-1] != values[:-1]))
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(values)))


def midranks(df: DataFrame, value: str, key: str = "row_id", rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``df`` with ``midrank``: each row's position by ``value``, ties averaged (from 1).

    ``value`` is numeric; rows where it is null drop out. A value may be held
    by any share of the rows: its rows lie in neighbouring ranges, which tell
    each other how many they are.
    """

    def summarize(rows: pa.Table) -> tuple:
        values = rows[value].to_numpy()
        _, length = _runs(values)
        return len(values), values[0], int(length[0]), values[-1], int(length[-1])

    def carry(ranges: list[tuple]) -> list[tuple[int, int, int]]:
        """Rows before each range, and those beyond it with its first and its last value."""
        same = lambda a, b: a == b or (a != a and b != b)
        before, held, total = [], [], 0
        for i, (n, first, *_) in enumerate(ranges):
            earlier = 0
            if i and same(ranges[i - 1][3], first):
                whole = same(ranges[i - 1][1], first)
                earlier = ranges[i - 1][4] + (held[-1] if whole else 0)
            before.append(total)
            held.append(earlier)
            total += n
        after = [0] * len(ranges)
        for i in reversed(range(len(ranges) - 1)):
            last, following = ranges[i][3], ranges[i + 1]
            if same(last, following[1]):
                after[i] = following[2] + (after[i + 1] if same(following[3], last) else 0)
        return list(zip(before, held, after))

    def finish(rows: pa.Table, given: tuple[int, int, int]) -> pa.Table:
        before, earlier, later = given
        first, length = _runs(rows[value].to_numpy())
        start, size = first + before, length.copy()
        start[0] -= earlier
        size[0] += earlier
        size[-1] += later
        return rows.append_column("midrank", pa.array(np.repeat(start + (size + 1) / 2, length)))

    known = df.where(F.col(value).isNotNull())
    schema = T.StructType([*df.schema.fields, T.StructField("midrank", T.DoubleType())])
    return in_order(known, [value, key], summarize, carry, finish, schema, rows_per_range)
