"""Shuffle a corpus into training shards of equal row counts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_shards(
    docs: DataFrame, out: str, shards: int = 16, seed: int = 42, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Write ``docs`` in random order to ``out``, one Parquet folder per shard.

    Pass one scatters the rows over buckets of about ``bucket_bytes`` of text
    by a seeded hash of ``doc_id``. Pass two shuffles each bucket in memory
    (Fisher-Yates). The buckets in turn form one random order of the corpus,
    and shard ``i`` is its ``i``-th equal stretch, so row counts differ by one
    at most. The order depends on rows and seed alone, also when tasks are
    repeated. Only one count per bucket reaches the Spark driver.

    Returns the written rows: the columns of ``docs`` and ``shard`` and
    ``slot`` (position in the shard, from 0), which replace columns of those
    names. Nulls are kept; repeated rows each get a slot; an empty table
    gives an empty result.
    """
    docs = docs.drop("shard", "slot", "_bucket")
    size = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    buckets = max(1, math.ceil((size[0] or 0) / bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(buckets)).cast("int")
    counts = np.zeros(buckets + 1, np.int64)
    for row in docs.groupBy(bucket.alias("bucket")).count().collect():
        counts[row["bucket"] + 1] = row["count"]
    first = np.cumsum(counts)
    edges = np.array([size[1] * i // shards for i in range(shards + 1)])

    def shuffle(key: tuple, rows: pa.Table) -> pa.Table:
        at = key[0].as_py()
        rows = rows.drop_columns("_bucket")
        # A canonical order first, so that a repeated task draws the same shuffle.
        rows = rows.take(pa.array(np.argsort(rows["doc_id"].to_numpy(), kind="stable")))
        rows = rows.take(pa.array(np.random.default_rng([seed, at]).permutation(len(rows))))
        position = first[at] + np.arange(len(rows))
        shard = np.searchsorted(edges, position, side="right") - 1
        return rows.append_column("slot", pa.array(position - edges[shard])).append_column(
            "shard", pa.array(shard, pa.int32())
        )

    schema = T.StructType([*docs.schema.fields, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    # As many tasks as buckets: one task never holds many of them.
    dealt = docs.withColumn("_bucket", bucket).repartition(buckets, "_bucket").groupBy("_bucket").applyInArrow(shuffle, schema)
    dealt.write.partitionBy("shard").parquet(out)
    return docs.sparkSession.read.schema(schema).parquet(out)
