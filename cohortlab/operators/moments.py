"""Sums over all pairs of columns, as matrices that tasks build and Spark adds up.

Each task turns its Arrow batches into matrices and multiplies them, so the cost
per row is a few products however many pairs there are, and a task sends one
number per pair instead of one row per pair and row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Numeric columns of a batch side by side, null as NaN."""
    values = [batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in columns]
    return np.stack(values, 1) if values else np.zeros((batch.num_rows, 0))


def added(df: DataFrame, measure: Callable[[pa.RecordBatch], Iterator[tuple[str | None, np.ndarray]]]) -> dict[str | None, np.ndarray]:
    """The sum of the arrays that ``measure`` gives for each group, over all batches.

    A group's arrays have equal lengths. Only sums reach the Spark driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str | None, np.ndarray] = {}
        for batch in batches:
            for group, values in measure(batch):
                total[group] = total[group] + values if group in total else values
        for group, values in total.items():
            columns = [pa.repeat(pa.scalar(group, pa.string()), len(values)), pa.array(np.arange(len(values))), pa.array(values, pa.float64())]
            yield pa.record_batch(columns, ["group", "cell", "value"])

    sums = df.mapInArrow(add, "group string, cell long, value double").groupBy("group", "cell").agg(F.sum("value").alias("value"))
    found: dict[str | None, dict[int, float]] = {}
    for r in sums.collect():
        found.setdefault(r["group"], {})[r["cell"]] = r["value"]
    return {group: np.array([cells[i] for i in range(len(cells))]) for group, cells in found.items()}


@dataclass(frozen=True)
class CrossProducts:
    """Sums over the rows where both columns of a pair are known; ``[i, j]`` stands for columns i and j.

    ``sums`` adds column i, ``squares`` its squares and ``products`` i times j.
    """

    n: np.ndarray
    sums: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    def covariance(self) -> np.ndarray:
        """Population covariance of each pair, null pairs as NaN."""
        with np.errstate(invalid="ignore", divide="ignore"):
            return self.products / self.n - self.sums / self.n * (self.sums.T / self.n)

    def variance(self) -> np.ndarray:
        """Population variance of column i over the pair's rows."""
        with np.errstate(invalid="ignore", divide="ignore"):
            return self.squares / self.n - (self.sums / self.n) ** 2


def cross_products(df: DataFrame, columns: Sequence[str], by: str | None = None, shift: dict[str | None, Sequence[float]] | None = None) -> dict[str | None, CrossProducts]:
    """``CrossProducts`` of numeric ``columns`` for each value of ``by`` (one group, None, without it).

    Nulls and NaN are left out pair by pair. ``shift`` names, per group, a
    value to take off each column: with rough means the sums keep their
    precision. Groups are few and hold any share of the rows.
    """
    columns, shift = list(columns), shift or {}

    def measure(batch: pa.RecordBatch) -> Iterator[tuple[str | None, np.ndarray]]:
        values = matrix(batch, columns)
        names = batch.column(by) if by else None
        for group in names.unique().to_pylist() if by else [None]:
            rows = values
            if by:
                same = names.is_null() if group is None else pa.compute.fill_null(pa.compute.equal(names, group), False)
                rows = values[same.to_numpy(zero_copy_only=False)]
            rows = rows - np.asarray(shift.get(group, np.zeros(len(columns))))
            known = ~np.isnan(rows)
            rows, known = np.where(known, rows, 0.0), known.astype(float)
            yield group, np.stack([known.T @ known, rows.T @ known, (rows * rows).T @ known, rows.T @ rows]).ravel()

    kept = df.select(*([F.col(by).cast("string").alias(by)] if by else []), *[F.col(c).cast("double").alias(c) for c in columns])
    size = len(columns)
    return {group: CrossProducts(*sums.reshape(4, size, size)) for group, sums in added(kept, measure).items()}
