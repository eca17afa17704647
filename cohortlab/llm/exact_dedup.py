"""Exact duplicates: equal texts keep one document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import broadcast_if_small

# Ids up to this count are sent to every task (about 32 MB); more are joined by a shuffle.
MOST_BROADCAST = 2_000_000


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The group of each document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Documents are grouped by a 128-bit hash of the text and, within a hash, by
    the text itself, so texts that merely collide stay apart. Copies are
    combined before the shuffle: however large a group is, each task sends one
    row of it. ``keep`` chooses the ``smallest`` or ``largest`` id of a group.

    Null texts count as empty, and equal empty texts are copies of each other.
    Repeated rows with one id share its fate. An empty table gives an empty
    result; other columns are ignored.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]("doc_id")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hashed = texts.withColumn("digest", F.unhex(F.md5("text")))
    groups = hashed.groupBy("digest", "text").agg(chosen.alias("keep_id"), F.count("*").alias("group_size"))
    sha = F.sha2("text", 256).alias("text_sha256")
    # Groups were told apart by their bytes; both hashes together name a group here.
    rows = hashed.select("doc_id", "digest", sha)
    return rows.join(groups.select("digest", sha, "keep_id", "group_size"), ["digest", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped`` (a ``doc_id`` column)."""
    return docs.join(broadcast_if_small(dropped, MOST_BROADCAST), "doc_id", "left_anti")
