"""Which intervals cover a moment, for any number of intervals that overlap anyhow.

In order of time, the latest end of all intervals begun so far says everything:
a moment is covered if that end isn't before it, and an interval that begins
after it begins a new stretch. ``sweep`` runs this maximum over all rows, so no
interval is ever joined with the moments inside it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators.ordered import ROWS_PER_RANGE, in_order

NEVER = -(2**63)


def sweep(intervals: DataFrame, moments: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Both tables together, with ``latest_end`` and ``stretch`` for every row.

    ``intervals`` has ``at`` and ``end``, ``moments`` has ``at`` (all long, not
    null, no end before its start); further columns are kept. A moment's
    ``latest_end`` is the latest end of all intervals begun by then; an
    interval's may leave out others that begin with it. ``stretch`` is the start
    of the last stretch of overlapping intervals. Both are null before the first
    interval. Ends belong to their interval.
    """
    rows = intervals.withColumn("_moment", F.lit(0)).unionByName(moments.withColumn("_moment", F.lit(1)), allowMissingColumns=True)

    def ends_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        end = table["end"].fill_null(NEVER).to_numpy()
        return table["at"].to_numpy(), end

    def begins(at: np.ndarray, end: np.ndarray, before: int) -> tuple[np.ndarray, np.ndarray]:
        """The running latest end, and which rows begin a new stretch."""
        latest = np.maximum(np.maximum.accumulate(end), before)
        return latest, (end != NEVER) & (at > np.append(before, latest[:-1]))

    def summarize(table: pa.Table) -> tuple[int, int]:
        at, end = ends_of(table)
        first = begins(at, end, NEVER)[1]
        return int(end.max()), int(at[first][-1]) if first.any() else NEVER

    def carry(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
        given, latest, stretch = [], NEVER, NEVER
        for end, begun in ranges:
            given.append((latest, stretch))
            # A stretch that seems to begin in a range may belong to an earlier one.
            stretch = begun if begun > latest else stretch
            latest = max(latest, end)
        return given

    def finish(table: pa.Table, given: tuple[int, int]) -> pa.Table:
        at, end = ends_of(table)
        latest, first = begins(at, end, given[0])
        stretch = np.maximum.accumulate(np.where(first, at, given[1]))
        for name, values in (("latest_end", latest), ("stretch", stretch)):
            table = table.append_column(name, pa.array(values, mask=values == NEVER))
        return table

    schema = T.StructType([*rows.schema.fields, T.StructField("latest_end", T.LongType()), T.StructField("stretch", T.LongType())])
    return in_order(rows, ["at", "_moment"], summarize, carry, finish, schema, rows_per_range).drop("_moment")
