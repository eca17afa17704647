"""Jobs over the tables of a folder: each takes ``(spark, folder)``.

A job runs one operator over a whole table and returns a row per document or
page, with digests of what the operator made in place of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import language, mixing, packing, quality, secrets, sharding, warc
from cohortlab.llm.clustering import cluster_vectors
from cohortlab.llm.exact_dedup import exact_duplicates
from cohortlab.llm.near_dedup import near_duplicates
from cohortlab.llm.passages import remove_repeats
from cohortlab.llm.resampling import resample
from cohortlab.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents, of which the one with the largest id stays."""
    return exact_duplicates(_table(spark, folder, "documents"), keep="largest")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    files = warc.write_archives(_table(spark, folder, "pages"), work_dir(spark, "warc"))
    page = lambda column: F.regexp_extract(column, r"(\d+)>$", 1).try_cast("long")
    return warc.read_archives(spark, files).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials, with counts of the main kinds."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    kinds = F.array(*[F.lit(rule.kind) for rule in secrets.RULES])

    def listed(spans: Column) -> Column:
        one = lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"].cast("string"), s["end"].cast("string"))
        return F.array_join(F.transform(spans, one), ",")

    count = lambda i: F.size(F.filter("spans", lambda s: s["rule"] == i)).cast("long")
    base = F.filter("spans", lambda s: s["rule"] < secrets.BASE)
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{secrets.RULES[i].kind}") for i in range(secrets.BASE)],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte strings that occur earlier."""
    left = remove_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document and what its source should give."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = language.fit_languages(docs.where(~held_out))
    return language.identify_languages(docs, known).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose two-word shingles are at least 80% alike."""
    return near_duplicates(_table(spark, folder, "documents"), width=2)


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in random order to 16 shards of equal row counts."""
    written = sharding.write_shards(_table(spark, folder, "documents"), work_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of each document and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents")
    rules = quality.fit_rules(docs, _table(spark, folder, "labels"))
    return quality.apply_rules(docs.select("doc_id", "text"), rules).drop("text")


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Draw 5% of the documents so that they read like the benchmark texts."""
    drawn = resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 16 centroids of each embedding, with the sums of squared distances."""
    return cluster_vectors(_table(spark, folder, "embeddings"))
