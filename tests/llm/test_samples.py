"""Importance resampling, clustering and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm import clustering, fingerprints, resampling


def features(text: str | None) -> tuple[int, list[int]]:
    """Word count and the bucket of every run of one to three words."""
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def test_checksums_of_short_and_long_spans():
    rng = np.random.default_rng(5)
    data = rng.integers(0, 256, 5_000).astype(np.uint8)
    starts = rng.integers(0, 3_000, 200)
    ends = starts + np.append([1, 255, 256, 257, 512, 513, 2_000], rng.integers(1, 1_500, 193))
    assert resampling.crc32(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    assert len(resampling.crc32(data, starts[:0], ends[:0])) == 0


@pytest.mark.parametrize("words", [1 << 16, 7])
def test_resampling(spark, corpus, texts, monkeypatch, words):
    """A small ``words`` cuts texts into many parts."""
    monkeypatch.setattr(resampling, "SLICE_WORDS", words)
    target = [texts[i] for i in sorted(texts)[::9]] + [None, "", "Only, here! ONLY here"]
    source, goal = Counter(), Counter()
    found = {i: features(text) for i, text in texts.items()}
    for _, buckets in found.values():
        source.update(buckets)
    for text in target:
        goal.update(features(text)[1])
    s, t = sum(source.values()), sum(goal.values())
    gain = lambda b: math.floor(1000 * math.log((goal[b] + 1) * (s + 10_000) / ((source[b] + 1) * (t + 10_000))))
    want = {}
    for i, (n_words, buckets) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        want[i] = [i, n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((w for w in want.values() if w[1] >= 20), key=lambda w: (-w[4], w[0]))
    for rank, w in enumerate(able[: 30 * len(able) // 100]):
        w[5] = rank + 1
    drawn = resampling.resample(corpus, spark.createDataFrame([(x,) for x in target], "text string"), percent=30)
    assert {r.doc_id: list(r) for r in drawn.collect()} == want


def by_hand(vectors: dict[int, list[int]], clusters: int, rounds: int) -> dict[int, tuple]:
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:clusters]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for last in [False] * rounds + [True]:
        near = {i: min((apart(v, c), k) for k, c in enumerate(centroids)) for i, v in vectors.items()}
        for k in range(0 if last else len(centroids)):
            if own := [vectors[i] for i in near if near[i][1] == k]:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return {i: (i, k, d, sum(e for e, j in near.values() if j == k), sum(e for e, _ in near.values()),
                hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, (d, k) in near.items()}


def test_clusters(spark):
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)], "a") for i in range(300)]
    rows += [(400 + i, rows[7][1], "a") for i in range(150)]
    whole = {i: [math.floor(64 * x) for x in np.float32(v).astype(float)] for i, v, _ in rows}
    odd = [None, [], [0.5] * 63, [0.5] * 63 + [None], [0.5] * 63 + [math.nan], [math.inf] * 64]
    docs = spark.createDataFrame(rows + [(900 + i, v, None) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, cluster string")
    found = clustering.cluster_vectors(docs.repartition(5))
    assert {r.vec_id: tuple(r) for r in found.collect()} == by_hand(whole, 16, 3)
    few = clustering.cluster_vectors(docs.where("vec_id < 4"))
    assert {r.vec_id: tuple(r) for r in few.collect()} == by_hand({i: whole[i] for i in range(4)}, 16, 3)
    assert clustering.cluster_vectors(docs.where("vec_id >= 900")).count() == 0


def test_ties_go_to_the_smaller_centroid():
    rows = np.array([[0, 0, 0, 0, 0, 0, 0, 0], [5, 0, 0, 0, 0, 0, 0, 0], [-5, 0, 0, 0, 0, 0, 0, 3]])
    centroids = clustering.hadamard(np.array([[1] + [0] * 7, [-1] + [0] * 7, [1] + [0] * 7]))
    number, distance = clustering.nearest(clustering.hadamard(rows), centroids)
    assert number.tolist() == [0, 0, 1] and distance.tolist() == [1, 16, 25]
    assert (clustering.components_of(clustering.hadamard(rows)) == 8 * rows).all()


def shingles(text: str) -> set[bytes]:
    raw = text.encode()
    return {raw[i : i + 9] for i in range(max(1, len(raw) - 8))}


def test_fingerprint_estimates(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "PART", 700)
    rng = random.Random(11)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    a, b = prose(900), prose(900)
    pairs = [(a, a), (a, b), (a, a[:2700] + b[:2700]), (a, a[:1500]), ("ab", "ab"), ("ab", "ba"), ("", None), (None, a), ("one two three", "one two four"), (a[:2000], a * 3)]
    docs = spark.createDataFrame([(i, *p, "x") for i, p in enumerate(pairs)], "id int, text string, other string, k string")
    found = fingerprints.fingerprints(docs, ("text", "other"))
    one, two = F.col("text"), F.col("other")
    found = found.select("*", fingerprints.resemblance(one, two).alias("r"), fingerprints.containment(two, one).alias("c"),
                         fingerprints.distinct_shingles(two).alias("n"))
    for r in found.collect():
        x, y = (shingles(t or "") for t in pairs[r.id])
        assert r.k == "x" and len(r.text) == min(128, len(x)) and r.text == sorted(r.text)
        exact = len(x | y) <= 128
        assert abs(r.r - len(x & y) / len(x | y)) < (1e-9 if exact else 0.15)
        assert abs(r.c - len(x & y) / len(y)) < (1e-9 if exact else 0.25)
        assert abs(r.n / len(y) - 1) < (1e-9 if len(y) < 128 else 0.3)


def test_fingerprints_of_groups_equal_those_of_their_union(spark, corpus, texts):
    found = fingerprints.merge_groups(fingerprints.fingerprints(corpus), ["source"])
    sources = {r.doc_id: r.source for r in corpus.collect()}
    for r in found.collect():
        parts = [fingerprints.sketch(text) for i, text in texts.items() if sources[i] == r.source]
        assert r.text == np.unique(np.concatenate(parts))[:128].tolist()


def test_no_rows_and_no_target(spark, corpus, empty):
    assert resampling.resample(empty, corpus).count() == fingerprints.fingerprints(empty).count() == 0
    assert resampling.resample(corpus, empty).count() == corpus.count()
