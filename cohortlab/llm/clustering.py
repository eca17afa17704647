"""Cluster vectors around centroids, with a progressive search for the nearest one.

Vectors become whole numbers and are moved to Walsh-Hadamard coordinates once:
sums and differences of their components. Distances there are the usual ones
times the number of components, and the first few coordinates, which describe
whole blocks of components, tell most centroids apart. ``nearest`` adds up
squared differences from coarse to fine and drops a centroid as soon as it is
farther than one whose full distance is known. All arithmetic is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import reuse

# Components stop here, so that squared distances fit 64 bits.
LARGEST = 1 << 24
ROWS = 1 << 13


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coordinates of whole-number rows, coarse ones first.

    The first ``2**i`` coordinates come from the sums of ``2**i`` equal blocks
    of components. The number of components is a power of two.
    """
    rows, width = vectors.shape
    out = vectors.astype(np.int64).reshape(rows, 1, width)
    while out.shape[2] > 1:
        halves = out.reshape(rows, out.shape[1], 2, out.shape[2] // 2)
        out = np.concatenate([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], 1)
    return out.reshape(rows, width)


def components_of(coordinates: np.ndarray) -> np.ndarray:
    """The components that ``hadamard`` turned into ``coordinates``, times their number."""
    rows, width = coordinates.shape
    out = coordinates.astype(object).reshape(rows, width, 1)
    while out.shape[1] > 1:
        half = out.shape[1] // 2
        out = np.concatenate([out[:, :half] + out[:, half:], out[:, :half] - out[:, half:]], 2)
    return out.reshape(rows, width)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; ties go to the smaller number.

    Both are rows of ``hadamard`` coordinates.
    """
    width = vectors.shape[1]

    def apart(row: np.ndarray, other: np.ndarray, lo: int, hi: int) -> np.ndarray:
        step = vectors[row, lo:hi].astype(np.int64) - centroids[other, lo:hi]
        return np.einsum("ij,ij->i", step, step)

    each = np.arange(len(vectors))
    row, other = np.repeat(each, len(centroids)), np.tile(np.arange(len(centroids)), len(vectors))
    known, lo = np.zeros(len(row), np.int64), 0
    for hi in (width // 8 or 1, width // 4 or 1, width // 2 or 1, width):
        known += apart(row, other, lo, hi)
        if not lo:
            likely = known.reshape(len(vectors), len(centroids)).argmin(1)
            bound = apart(each, likely, 0, width)
        near = known <= bound[row]
        row, other, known, lo = row[near], other[near], known[near], hi
    order = np.lexsort((other, known, row))
    first = order[np.searchsorted(row[order], each)]
    return other[first], known[first] // width


def quantized(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id, at`` with the coordinates of each usable ``embedding`` as 32-bit numbers."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = pc.fill_null(pc.equal(pc.list_value_length(batch.column(1)), width), False)
            batch = batch.filter(whole)
            values = pc.list_flatten(batch.column(1)).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
            good = np.isfinite(values).all(1)
            steps = np.clip(np.floor(scale * values[good]), -LARGEST, LARGEST).astype(np.int64)
            rows = [x.tobytes() for x in hadamard(steps).astype("<i4")]
            yield pa.record_batch([batch.column(0).filter(pa.array(good)), pa.array(rows, pa.binary())], ["vec_id", "at"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(move, "vec_id long, at binary")


def _rows(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    for lo in range(0, len(column), ROWS):
        part = column[lo : lo + ROWS].to_pylist()
        yield lo, np.frombuffer(b"".join(part), "<i4").reshape(-1, width)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    ``embedding`` components become ``floor(scale * x)``. The first centroids
    are the vectors whose ids have the smallest seeded hashes. Each of
    ``rounds`` assigns every vector to its nearest centroid and moves the
    centroids to the means of their vectors, rounded down; empty ones stay.
    ``distance`` is squared, ``inertia`` the sum of distances over the cluster
    and over all. Only sums per cluster reach the Spark driver.

    Vectors of another length than ``width`` and those with a null, NaN or
    infinite component are left out. Components beyond 2**24 count as 2**24.
    Fewer vectors than clusters make fewer clusters, none an empty result;
    repeated rows count each; other columns are ignored.
    """
    spark = vectors.sparkSession
    moved = reuse(quantized(vectors, width, scale))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = moved.orderBy(drawn.asc_nulls_last(), "at").limit(clusters).select("at").collect()
    centroids = np.array([np.frombuffer(r["at"], "<i4") for r in first], np.int64).reshape(-1, width)
    centres = [[int(x) // width for x in row] for row in components_of(centroids)]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for _, rows in _rows(batch.column(0), width):
                cluster, _ = nearest(rows, centroids)
                count += np.bincount(cluster, minlength=len(count))
                np.add.at(total, cluster, rows)
        number, place = np.indices(total.shape).reshape(2, -1)
        columns = [number, place, np.repeat(count, width), total.ravel()]
        yield pa.record_batch(list(map(pa.array, columns)), ["cluster", "place", "n", "total"])

    for _ in range(rounds if len(centroids) else 0):
        sums = moved.select("at").mapInArrow(totals, "cluster long, place long, n long, total long")
        found = sums.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        count, total = np.zeros(len(centroids), object), np.zeros(centroids.shape, object)
        for r in found.collect():
            count[r["cluster"]], total[r["cluster"], r["place"]] = r["n"], int(r["total"])
        sums_of = components_of(total)
        centres = [[int(x) // width // n for x in row] if n else old for row, n, old in zip(sums_of, count, centres)]
        centroids = hadamard(np.array(centres, np.int64))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, rows in _rows(batch.column(1), width):
                cluster, distance = nearest(rows, centroids)
                columns = [batch.column(0)[lo : lo + len(rows)], pa.array(cluster, pa.int32()), pa.array(distance)]
                yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

    placed = reuse(moved.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    inertia = {r["cluster"]: int(r["d"]) for r in placed.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centres]
    summary = [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)]
    table = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    return placed.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
