"""Mixing, packing, shards, archives and the whole pipeline."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from cohortlab.llm import warc
from cohortlab.llm.mixing import flight, mix_sources
from cohortlab.llm.packing import pack_documents, pack_sizes
from cohortlab.llm.sharding import write_shards
from cohortlab.llm.tokens import VOCABULARY


@pytest.mark.parametrize("rows, near", [(5_000, 0.02), (20, 0.15)])
def test_mix_meets_targets(corpus, texts, rows, near):
    """Few rows a flight make a source fly in several rounds, where one huge text weighs more."""
    mix = mix_sources(corpus, rows_per_flight=rows).collect()
    assert sorted(mix) == sorted(mix_sources(corpus, rows_per_flight=rows).collect())
    assert {r.doc_id: r["size"] for r in mix} == {i: len(t.encode().split()) for i, t in texts.items()}
    by_source = defaultdict(list)
    for r in mix:
        assert 0 <= r.copies <= 3
        by_source[r.source].append(r)
    total = sum(r["size"] for r in mix)
    assert sum(g[0].target for g in by_source.values()) == pytest.approx(total)
    for group in by_source.values():
        assert group[0].target <= 3 * group[0].source_size + 1e-6
        assert sum(r.copies * r["size"] for r in group) == pytest.approx(group[0].target, rel=near)


def test_flight_keeps_totals_and_expectations():
    rng = np.random.default_rng(0)
    size, chance = rng.integers(1, 500, 300), rng.random(300)
    flown = np.array([flight(chance, size, np.random.default_rng(i)) for i in range(400)])
    assert np.allclose(flown.sum(1), chance.sum()) and np.allclose(flown @ size, chance @ size)
    assert (((flown > 1e-9) & (flown < 1 - 1e-9)).sum(1) <= 2).all()
    assert np.abs(flown.mean(0) - chance).max() < 0.12


def test_pack_sizes_fits_and_balances():
    rng = np.random.default_rng(5)
    sizes = rng.integers(1, 513, 700).tolist()
    groups = pack_sizes(sizes, 2048)
    assert sorted(i for g in groups for i in g) == list(range(700))
    assert max(sum(sizes[i] for i in g) for g in groups) <= 2048
    assert len(groups) * 2048 < 1.03 * sum(sizes)
    assert pack_sizes([], 10) == [] and sorted(pack_sizes([6, 6, 6], 10)) == [[0], [1], [2]]


def test_packed_pieces_hold_every_token(corpus, texts):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(corpus).collect():
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    assert docs.keys() == texts.keys()
    for i, pieces in docs.items():
        ids = np.array([*encoder.encode(texts[i], add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for pieces in sequences.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_shards_hold_every_row_once(corpus, empty, tmp_path):
    for name, size in (("one", 32 << 20), ("many", 20_000)):
        rows = write_shards(corpus, f"{tmp_path}/{name}", 16, bucket_bytes=size).collect()
        assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((r.doc_id, r.text or "") for r in corpus.collect())
        slots = defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert len(slots) == 16 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert write_shards(empty, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("split, chunk", [(16 << 20, 1 << 20), (700, 64)])
def test_archives_round_trip(spark, tmp_path, monkeypatch, split, chunk):
    """Small chunks put record starts, headers and magic numbers on every kind of edge."""
    html = ["<p>é</p>" * n for n in (0, 1, 5, 40, 3000)] + [None, "\x1f<html>" * 30] + ["<b>same page</b>" * 10] * 30
    pages = [(i, None if i % 5 == 0 else f"http://x.test/a b\n{i}", h) for i, h in enumerate(html)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    files = warc.write_archives(frame, f"{tmp_path}/archives")
    found = {r.record_id: r for r in warc.read_archives(spark, files, split).collect()}
    assert len(found) == len(pages)
    monkeypatch.setattr(warc, "CHUNK", chunk)
    local = [x for f in files.collect() for a in range(0, f["size"], split) for x in warc.read_range(f.path, a, min(f["size"], a + split))]
    assert sorted(x[3] for x in local) == sorted(found)
    for i, (_, _, text) in enumerate(pages):
        raw, r = (text or "").encode(), found[f"<urn:page:{i}>"]
        again = i > 7
        assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "<urn:page:7>") if again else ("response", None))
        assert bytes(r.payload) == (b"" if again else raw)


def test_damaged_archives_lose_only_damaged_records(tmp_path):
    records = [warc.record(i, None, b"x" * 50 * i, "", None, "2000-01-01T00:00:00Z") for i in range(5)]
    records[2] = records[2][:-30]
    (tmp_path / "a.warc.gz").write_bytes(b"junk" + b"".join(records) + records[1][:40])
    found = [x[3] for x in warc.read_range(str(tmp_path / "a.warc.gz"), 0, 10**6)]
    assert found == [f"<urn:page:{i}>" for i in (0, 1, 3, 4)]


def test_pipeline_stages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    columns = spark.read.parquet(f"{folder}/documents.parquet").columns
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count() > 50
