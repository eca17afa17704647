"""Find credentials in texts with DataFrame functions alone.

Rules with mandatory trigrams are looked up in an inverted index and verified
on the candidates only; the others scan every text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm import trigrams
from cohortlab.session import broadcast_if_small, materialize

# Candidate rows up to this count are sent to every task (under 100 MB); more are joined by a shuffle.
MOST_BROADCAST = 1_000_000


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    # Published token formats of code hosts, chat services, clouds and key files.
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("google", r"AIza[0-9A-Za-z_-]+", 0, 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
BASE = 3
SPANS = "array<struct<start:long,rule:int,end:long>>"


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """Spans of a rule's matches, from the lengths of the text between them."""
    between = F.split(text, rule.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    long = lambda column: column.cast("long")

    def add(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["between"])
        end = start + F.length(F.coalesce(pair["found"], F.lit("")))
        kept = F.regexp_extract(pair["found"], rule.pattern, rule.group) if rule.group else pair["found"]
        span = F.array(F.struct(long(start).alias("start"), F.lit(number).alias("rule"), long(end).alias("end")))
        spans = F.when(F.length(kept) >= max(1, rule.least), F.concat(seen["spans"], span)).otherwise(seen["spans"])
        return F.struct(long(end).alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))
    pairs = F.arrays_zip(between.alias("between"), found.alias("found"))
    return F.aggregate(pairs, start, add, lambda seen: seen["spans"])


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id, rules``: the numbers of indexed rules that a text may match."""
    queries = {i: q for i, rule in enumerate(rules) if (q := trigrams.required(rule.pattern))}
    if not queries:
        return docs.select("doc_id", F.array().cast("array<int>").alias("rules")).limit(0)
    index = trigrams.postings(docs, trigrams.vocabulary(list(queries.values())))
    numbered = lambda i: lambda doc: F.struct(doc.alias("doc_id"), F.lit(i).alias("rule"))
    able = [F.transform(trigrams.matches(F.col("lists"), q), numbered(i)) for i, q in queries.items()]
    return index.select(F.inline(F.concat(*able))).groupBy("doc_id").agg(F.collect_set("rule").alias("rules"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` for every row: each match's ``start, rule, end``, in order.

    Offsets are code points, ends exclusive; ``rule`` numbers ``rules``. Per
    rule, matches are the leftmost ones that don't overlap, less those whose
    group is too short. A null text has none, repeated rows have theirs each,
    an empty table gives an empty result, other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    able = broadcast_if_small(materialize(candidates(texts, rules)), MOST_BROADCAST)
    rows = texts.join(able, "doc_id", "left")
    none = F.array().cast(SPANS)
    spans = []
    for i, rule in enumerate(rules):
        indexed = trigrams.required(rule.pattern)
        may = F.array_contains("rules", i) if indexed else F.col("text").rlike(rule.pattern)
        spans.append(F.when(may, _spans(F.col("text"), i, rule)).otherwise(none))
    return rows.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))
