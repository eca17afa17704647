"""Exact, near and passage duplicates against brute force on small corpora."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import near_dedup
from cohortlab.llm.components import components
from cohortlab.llm.exact_dedup import exact_duplicates, without
from cohortlab.llm.near_dedup import near_duplicates
from cohortlab.llm.passages import remove_repeats

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


@pytest.mark.parametrize("keep, chosen", [("smallest", min), ("largest", max)])
def test_exact_groups(corpus, texts, keep, chosen):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text].append(i)
    found = exact_duplicates(corpus, keep).collect()
    assert len(found) == len(texts)
    for r in found:
        same = groups[texts[r.doc_id]]
        sha = hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
        assert tuple(r) == (r.doc_id, chosen(same), len(same), r.doc_id == chosen(same), sha)


def test_without_keeps_other_rows(corpus):
    dropped = corpus.where("doc_id % 3 = 0").select("doc_id")
    assert without(corpus, dropped).where("doc_id % 3 != 0").count() == corpus.where("doc_id % 3 != 0").count()


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5), (7, 200), (None, 3)]
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in [7, *range(200, 260)]}}


def near_groups(texts: dict[int, str], width: int) -> dict[int, tuple[int, int]]:
    """Shingle count and component of each document, from all pairs."""
    sets = {}
    for i, text in texts.items():
        words = text.encode().translate(LOWER).split()
        many = {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}
        sets[i] = many or ({tuple(words)} if words else set())
    component = {i: i for i in sets}
    for i in sorted(sets):
        for j in sets:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * len(sets[i] | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = {k: low if c == high else c for k, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


@pytest.mark.parametrize("width, block", [(2, 2_000_000), (5, 2_000_000), (2, 1_500)])
def test_near_groups(corpus, texts, width, block):
    """The small block splits families over tasks."""
    found = {r.doc_id: r for r in near_duplicates(corpus, width, block_shingles=block).collect()}
    for i, (size, component) in near_groups(texts, width).items():
        assert tuple(found[i]) == (i, size, component, i == component)


def test_near_groups_of_a_chain_stay_small(spark, monkeypatch, tmp_path):
    """Loosely similar texts in a row make one family, but no task compares all of it."""
    read = near_dedup._sets

    def noted(texts, width):
        sets = read(texts, width)
        with open(tmp_path / "sizes", "a") as out:
            out.write(f"{sum(map(len, sets))}\n")
        return sets

    monkeypatch.setattr(near_dedup, "_sets", noted)
    # Made-up texts: each shares 60% with the next; every tenth one has a close copy.
    texts = {i: " ".join(f"w{k}" for k in range(15 * i, 15 * i + 60)) for i in range(200)}
    texts |= {1000 + i: f"{texts[i]} new{i}" for i in range(0, 200, 10)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, 1, block_shingles=1_000).collect()}
    assert found == {i: i % 1000 for i in texts}
    assert max(map(int, (tmp_path / "sizes").read_text().split())) < 2_000


def without_repeats(texts: dict[int, str], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for i in sorted(texts):
        raw = texts[i].encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - length + 1):
            if (string := raw[k : k + length]) in seen:
                gone[k : k + length] = b"\1" * length
            seen.add(string)
        spans = sum(1 for k, x in enumerate(gone) if x and not (k and gone[k - 1]))
        out[i] = (i, len(raw), sum(gone), spans, bytes(b for b, x in zip(raw, gone) if not x))
    return out


@pytest.mark.parametrize("shard", [2_000_000, 400])
def test_repeated_passages(corpus, texts, shard):
    """The small shard sends frequent anchors the way of oversized ones."""
    found = {r.doc_id: (*r[:4], bytes(r.kept)) for r in remove_repeats(corpus, shard_bytes=shard).collect()}
    assert found == without_repeats(texts, 100)


def test_no_rows(empty):
    assert exact_duplicates(empty).count() == near_duplicates(empty).count() == remove_repeats(empty).count() == 0


def test_one_group_holds_most_rows(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "one two three").otherwise(F.col("id").cast("string")).alias("text"))
    assert exact_duplicates(docs).where("kept").count() == near_duplicates(docs, 2).where("kept").count() == 1001
