"""Word by word encoding gives the ids of the whole text."""

from __future__ import annotations

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from cohortlab.llm.arrays import Substrings
from cohortlab.llm.tokens import WordEncoder


def test_ids_equal_the_tokenizers_own():
    # Made-up texts: marks, capitals outside ASCII, combining accents and special tokens as text.
    texts = [
        "",
        "Word, word. WORD; don't, DON'T. a..b ., 12, x!\n\tend",
        "J̌ É, İ, É. ß! Ωσς. ª, º. µ, Ǆ, Ÿÿ",
        "<|endoftext|> <|ENDOFTEXT|>",
        "word, " * 3000,
    ]
    for most_bytes in (100 << 20, 500):
        encoder = WordEncoder(most_bytes=most_bytes)
        for _ in range(2):
            ids, bounds = encoder.encode(texts, 1)
            want = [x.ids + [1] for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
            assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == want


def test_vocabulary_that_keeps_case_and_marks(tmp_path):
    own = Tokenizer(models.WordLevel({"?": 0, "Word": 1, "word": 2, "word,": 3, ",": 4}, unk_token="?"))
    own.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    own.save(str(tmp_path / "own.json"))
    encoder = WordEncoder(str(tmp_path / "own.json"))
    assert encoder.encode(["Word word word, WORD"], 9)[0].tolist() == [1, 2, 3, 0, 9]
    assert not encoder.by_parts and WordEncoder().by_parts


def test_full_cache_keeps_the_words_used_most():
    encoder = WordEncoder(most_bytes=100_000)
    for i in range(20):
        text = " ".join(f"often, x{i}y{j}z" for j in range(200))
        ids, _ = encoder.encode([text], 1)
        assert ids[:-1].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) < 1000 and "often," in encoder.known


def test_a_megabyte_holds_6000_words():
    encoder = WordEncoder(most_bytes=1 << 20)
    encoder.encode([" ".join(f"x{i}y" for i in range(6000))], 1)
    encoder.encode(["x1y"], 1)
    assert len(encoder.known) >= 6000


def test_words_with_equal_hashes_keep_their_own_ids(monkeypatch):
    monkeypatch.setattr(Substrings, "hashes", lambda self, starts, ends: np.zeros(len(starts), np.uint64))
    encoder = WordEncoder()
    for text in ("some words, Some more", "more words. other words, some", ""):
        ids, _ = encoder.encode([text, text], 1)
        assert ids.tolist() == 2 * (encoder.tokenizer.encode(text, add_special_tokens=False).ids + [1])
