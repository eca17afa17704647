"""Small corpora that the tests build themselves."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string"


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up documents: copies, near copies, a shared passage, odd and null texts.

    Two extra columns have names that operators use for results.
    """
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    texts = [prose(rng.randint(1, 300)) for _ in range(60)]
    passage = prose(70)
    texts += [f"{prose(20)}\n{passage} {prose(rng.randint(0, 30))}" for _ in range(15)]
    for _ in range(25):
        near = texts[rng.randrange(30)].split()
        for _ in range(max(1, len(near) // 25)):
            near[rng.randrange(len(near))] = rng.choice(words)
        texts.append(" ".join(near))
    texts += [texts[3]] * 12 + [None, None, "", "", " \n\t ", "é" * 150, "a" * 700, "ab " * 400, "\x1cx\x85y z", prose(9000)]
    ids = rng.sample(range(1000), len(texts))
    sources = ["web", "books", None, "Ähre", "web", "web"]
    rows = [(i, t, None, sources[k % 6], None, "old", None) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str]:
    """Each document's text, null as empty."""
    return {r.doc_id: r.text or "" for r in corpus.collect()}


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
