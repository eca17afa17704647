"""Trigram index: which texts can match a regular expression at all.

From a regular expression follow trigrams that every match must contain.
``required`` derives them as clauses: a match satisfies every clause, and a
clause is satisfied when all trigrams of one of its alternatives occur.
Expressions with no such trigrams get no clause and need a full scan.
``postings`` lists the texts of each trigram, and ``matches`` intersects and
unites these lists as the clauses say.
"""

from __future__ import annotations

import math
from functools import reduce
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Clause = frozenset[frozenset[str]]
MOST_STRINGS = 64
BLOCK_DOCS = 10_000


def _clause(strings: set[str]) -> list[Clause]:
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    least = frozenset(x for x in sets if not any(y < x for y in sets))
    return [] if frozenset() in least else [least]


def _strings(op: str, value: object) -> tuple[set[str] | None, list[Clause]]:
    """The exact strings of one part of an expression, or none and its clauses."""
    if op == "LITERAL":
        return {chr(value).lower()}, []
    if op == "SUBPATTERN":
        return _walk(value[-1])
    if op == "BRANCH":
        found = [_walk(part) for part in value[1]]
        if all(exact is not None for exact, _ in found):
            return set().union(*(exact for exact, _ in found)), []
        each = [clauses or _clause(exact or {""}) for exact, clauses in found]
        return None, [frozenset().union(*(c[0] for c in each))] if all(each) else []
    if op == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
        return {chr(c).lower() for _, c in value}, []
    if op == "MAX_REPEAT":
        least, most, part = value
        exact, clauses = _walk(part)
        if exact is not None and (least, most) == (0, 1):
            return exact | {""}, []
        if least:
            return None, clauses if exact is None else _clause(exact)
    return None, []


def _walk(parts) -> tuple[set[str] | None, list[Clause]]:
    """Exact strings of a sequence while it has few; beyond that, its clauses."""
    strings, clauses, whole = {""}, [], True
    for op, value in parts:
        exact, more = _strings(str(op), value)
        if exact is not None and len(strings) * len(exact) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in exact}
            continue
        clauses += _clause(strings) + more
        strings, whole = exact or {""}, False
    return (strings, []) if whole else (None, clauses + _clause(strings))


def required(pattern: str) -> list[Clause]:
    """Clauses of lower-case trigrams that any text matching ``pattern`` satisfies."""
    exact, clauses = _walk(_parser.parse(pattern))
    return clauses if exact is None else _clause(exact)


def vocabulary(queries: list[list[Clause]]) -> list[str]:
    return sorted({gram for clauses in queries for clause in clauses for grams in clause for gram in grams})


def postings(docs: DataFrame, grams: list[str], block_docs: int = BLOCK_DOCS) -> DataFrame:
    """The inverted index: ``block, lists`` with the ids of all texts that hold each of ``grams``.

    Documents are dealt into blocks of about ``block_docs``, so that no posting
    list outgrows a row, however common its trigram is.
    """
    block = F.pmod(F.xxhash64("doc_id"), F.lit(math.ceil(docs.count() / block_docs) or 1)).alias("block")
    lower = docs.select("doc_id", block, F.lower("text").alias("text"))
    held = F.filter(F.array(*map(F.lit, grams)), lambda gram: F.contains(F.col("text"), gram))
    lists = lower.select("block", "doc_id", F.explode(held).alias("gram")).groupBy("block", "gram").agg(F.collect_list("doc_id").alias("ids"))
    return lists.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("gram", "ids"))).alias("lists"))


def matches(lists: Column, clauses: list[Clause]) -> Column:
    """The ids in a block's posting ``lists`` that satisfy all ``clauses`` (at least one)."""
    ids = lambda gram: F.coalesce(F.try_element_at(lists, F.lit(gram)), F.array().cast("array<long>"))
    one = lambda alternative: reduce(F.array_intersect, map(ids, sorted(alternative)))
    any_of = lambda clause: reduce(F.array_union, map(one, sorted(clause, key=sorted)))
    return reduce(F.array_intersect, map(any_of, clauses))
