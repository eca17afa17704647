"""Reading raw tables with an explicit schema, and profiling them.

A raw file may lack some expected columns. ``read_table`` reads the file's
footer schema first (no data is scanned), reports the absent columns, and
projects the file onto the explicit schema with typed nulls in their place,
so every later step sees the same columns.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def absent_columns(spark: SparkSession, path: str, expected: list[str]) -> list[str]:
    """Expected column names missing from the file at ``path``."""
    present = set(spark.read.parquet(path).columns)
    return [c for c in expected if c not in present]


def spread(df: DataFrame, key: str = "row_id") -> DataFrame:
    """Hash-partition a scan that yields fewer splits than the session's cores.

    Large inputs arrive as many file splits and pass through untouched; a
    small single-split file would otherwise run all per-row parsing in one
    task. Partitioning by the unique key is deterministic on retry.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key) if key in df.columns else df.repartition(cores)
    return df


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", spread_scan: bool = True
) -> DataFrame:
    """Read ``path`` projected onto ``schema``; absent columns become nulls."""
    if fmt == "csv":
        from cohortlab.sources.delimited import read_csv_table

        return read_csv_table(spark, path, schema)
    file_columns = set(spark.read.format(fmt).load(path).columns)
    missing = [f.name for f in schema.fields if f.name not in file_columns]
    if missing:
        log.warning("%s lacks expected columns: %s", path, ", ".join(missing))
    present = T.StructType([f for f in schema.fields if f.name in file_columns])
    df = spark.read.schema(present).format(fmt).load(path)
    if spread_scan:
        df = spread(df)
    return df.select(
        *[
            F.col(f.name) if f.name in file_columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the study's tables (``landings``, ``rat_watch``, ``nights``).

    The watch log is always de-replayed by a shuffle on ``row_id`` before
    any per-row work, so its scan is not spread.
    """
    return read_table(spark, table_path(folder, name), SCHEMAS[name], spread_scan=(name == "landings"))


def profile_table(df: DataFrame, expected: list[str], present: list[str]) -> DataFrame:
    """One row per expected column: present, n_rows, n_null, null_share.

    Nulls, and NaN in double columns, count as missing; empty text does not.
    All counts come from a single aggregation over the table.
    """
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in expected:
        if c in present:
            miss = F.col(c).isNull()
            if types[c] in ("double", "float"):
                miss = miss | F.isnan(F.col(c))
            aggs.append(F.count_if(miss).alias(f"null__{c}"))
    counts = df.agg(*aggs)
    rows = []
    for c in expected:
        if c in present:
            n_null = F.col(f"null__{c}")
        else:
            n_null = F.lit(None).cast("bigint")
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(c in present).alias("present"), n_null.alias("n_null")))
    return (
        counts.select("n_rows", F.explode(F.array(*rows)).alias("p"))
        .select(
            F.col("p.column_name").alias("column_name"),
            F.col("p.present").alias("present"),
            F.col("n_rows"),
            F.col("p.n_null").alias("n_null"),
            F.try_divide("p.n_null", "n_rows").alias("null_share"),
        )
    )
