"""Prepare a text corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the stage before kept and returns
documents again; the last one returns sequences. ``run`` stores every stage's
output, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.exact_dedup import MOST_BROADCAST, exact_duplicates, without
from cohortlab.llm.mixing import mix_sources
from cohortlab.llm.near_dedup import near_duplicates
from cohortlab.llm.packing import pack_documents
from cohortlab.llm.quality import apply_rules, fit_rules
from cohortlab.session import broadcast_if_small, materialize, work_dir


def _set_apart(docs: DataFrame, used: list[str]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with plain names for all columns but those ``used``, and the columns that restore it.

    An operator's results can then be added without touching a column of the same name.
    """
    plain = [c if c in used else f"column_{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*plain), [F.col(new).alias(c) for new, c in zip(plain, docs.columns)]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, learned from the folder's labels."""
    rules = fit_rules(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    renamed, columns = _set_apart(docs, ["text"])
    return apply_rules(renamed, rules).where("kept").select(*columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return without(docs, materialize(exact_duplicates(docs).where("not kept").select("doc_id")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word shingles."""
    return without(docs, materialize(near_duplicates(docs).where("not kept").select("doc_id")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that each source reaches its share of the words."""
    copies = materialize(mix_sources(docs).where("copies > 0").select("doc_id", "copies"))
    renamed, columns = _set_apart(docs, ["doc_id"])
    taken = renamed.join(broadcast_if_small(copies, MOST_BROADCAST), "doc_id")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(*columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stored = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
