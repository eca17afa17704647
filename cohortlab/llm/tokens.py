"""Tokenize many texts quickly by encoding each distinct word once."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortlab.llm.arrays import Substrings

VOCABULARY = "word_bpe_49k.json"
# Latin letters with at most one mark behind them. Many vocabularies lower their case and
# encode the mark apart, so "Word," has the ids of "word" and ",".
MARKS = ",.;:!?"
LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
PLAIN = re.compile(f"{LETTERS}[{MARKS}]?")

SPACES = bytes.maketrans(b"\t\n\r", b"   ")
# The part of a full cache that stays.
KEPT = 0.5


def lowers_and_splits(tokenizer) -> bool:
    """Whether ``tokenizer`` treats each plain word as its lower-case letters and a mark."""
    if not tokenizer.normalizer or not tokenizer.pre_tokenizer:
        return False
    if any(PLAIN.fullmatch(token.content) for token in tokenizer.get_added_tokens_decoder().values()):
        return False

    def pieces(text: str) -> list[str]:
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]

    words = [letter + "B" for letter in map(chr, range(256)) if PLAIN.fullmatch(letter)]
    return all(pieces(word + mark) == pieces(word.lower()) + pieces(mark) for word in words for mark in MARKS)


def runs(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``which`` of ``values`` end to end, and their new bounds; run i ends where i + 1 begins."""
    starts = bounds[which]
    count = bounds[which + 1] - starts
    after = np.zeros(len(which) + 1, np.int64)
    np.cumsum(count, out=after[1:])
    return values[np.repeat(starts - after[:-1], count) + np.arange(after[-1])], after


def letters_of(words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of ``words`` end to end, and the bounds of each word."""
    bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    return np.frombuffer(words.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


class WordTable:
    """Words with their ids in a few flat arrays, a fraction of a dictionary's size.

    A word is looked up by its hash and then compared byte by byte, so words
    with equal hashes are never mixed up: the later one just isn't found.
    """

    def __init__(self):
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.letters, self.letter_bounds = np.zeros(0, np.uint8), np.zeros(1, np.int64)
        self.ids, self.id_bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.uses)

    def __contains__(self, word: str) -> bool:
        return self.find(pa.array([word], pa.large_string()))[0] >= 0

    @property
    def nbytes(self) -> int:
        """Memory of all arrays, twice, as they are copied when they grow."""
        return 2 * sum(x.nbytes for x in vars(self).values())

    def find(self, words: pa.LargeStringArray) -> np.ndarray:
        """The place of each word, -1 for unknown ones."""
        place = np.full(len(words), -1)
        if not len(self) or not len(words):
            return place
        letters, bounds = letters_of(words)
        hashes = Substrings(letters).hashes(bounds[:-1], bounds[1:])
        order = np.argsort(hashes)
        at = np.minimum(np.searchsorted(self.hashes, hashes[order]), len(self) - 1)
        place[order] = np.where(self.hashes[at] == hashes[order], self.places[at], -1)
        place[np.diff(self.letter_bounds)[place] != np.diff(bounds)] = -1
        found = np.flatnonzero(place >= 0)
        ours, ends = runs(self.letters, self.letter_bounds, place[found])
        differs = np.flatnonzero(ours != runs(letters, bounds, found)[0])
        place[found[np.searchsorted(ends, differs, side="right") - 1]] = -1
        return place

    def add(self, words: pa.LargeStringArray, counts: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Store new words with ``counts`` ids each; returns their places."""
        letters, bounds = letters_of(words)
        hashes, places = Substrings(letters).hashes(bounds[:-1], bounds[1:]), np.arange(len(self), len(self) + len(words))
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order], side="right")
        self.hashes, self.places = np.insert(self.hashes, at, hashes[order]), np.insert(self.places, at, places[order])
        self.letter_bounds = np.append(self.letter_bounds, self.letter_bounds[-1] + bounds[1:])
        self.id_bounds = np.append(self.id_bounds, self.id_bounds[-1] + np.cumsum(counts, dtype=np.int64))
        self.letters, self.ids = np.append(self.letters, letters), np.append(self.ids, ids)
        self.uses = np.append(self.uses, np.zeros(len(words), np.int64))
        return places

    def ids_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at ``places`` end to end, and the bounds of each word."""
        return runs(self.ids, self.id_bounds, places)

    def most_used(self, part: float) -> WordTable:
        """The most used ``part`` of the words; what they were used for counts half from now on."""
        kept = np.argsort(-self.uses, kind="stable")[: int(part * len(self))]
        letters, bounds = runs(self.letters, self.letter_bounds, kept)
        ids, ends = self.ids_of(kept)
        table = WordTable()
        table.add(pa.LargeStringArray.from_buffers(len(kept), pa.py_buffer(bounds), pa.py_buffer(letters)), np.diff(ends), ids)
        table.uses = self.uses[kept] // 2
        return table


class WordEncoder:
    """Encoder for vocabularies whose tokens never span white space.

    Texts are cut at spaces, tabs and line ends; a word's ids don't depend on
    its neighbours, so they are looked up in a cache of about ``most_bytes``.
    When it is full, only the words used most stay. The ids equal those of the
    whole text.
    ``path`` names the vocabulary file; by default it is the file
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names on each worker.
    """

    def __init__(self, path: str | None = None, most_bytes: int = 64 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        self.most_bytes = most_bytes
        self.by_parts = lowers_and_splits(self.tokenizer)
        self.ends_word = self._word_ends()
        self.known = WordTable()

    def _word_ends(self) -> np.ndarray | None:
        """Which ids end a word, if the vocabulary marks its word ends."""
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if not suffix:
            return None
        vocabulary = self.tokenizer.get_vocab()
        ends = np.zeros(max(vocabulary.values()) + 1, bool)
        ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        return ends

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and all ids."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(map(len, found), np.int64), np.fromiter(chain.from_iterable(found), np.uint32)

    def _encode_line(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters: one text is quicker than many, and its ids tell where words end."""
        if self.ends_word is not None and words:
            _, ids = self._encode_each([" ".join(words)])
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            unknown = self.tokenizer.token_to_id(self.tokenizer.model.unk_token or "")
            if len(ends) == len(words) and unknown not in ids:
                return np.diff(ends, prepend=0), ids
        return self._encode_each(words)

    def _encode_new(self, words: pa.LargeStringArray) -> np.ndarray:
        """Encode words and store them; returns their places."""
        plain = pc.match_substring_regex(words, f"^{LETTERS}$") if self.by_parts else pa.array([False] * len(words), pa.bool_())
        places = np.zeros(len(words), np.int64)
        for chosen, encode in ((plain, self._encode_line), (pc.invert(plain), self._encode_each)):
            fresh = words.filter(chosen)
            places[chosen.to_numpy(zero_copy_only=False)] = self.known.add(fresh, *encode(fresh.to_pylist()))
        return places

    def _places(self, words: pa.LargeStringArray, learn) -> np.ndarray:
        """Where the table has each word, after ``learn`` has stored the unknown ones."""
        places = self.known.find(words)
        unknown = places < 0
        if unknown.any():
            places[unknown] = learn(words.filter(pa.array(unknown)))
        return places

    def _learn(self, new: pa.LargeStringArray) -> np.ndarray:
        """Store new words; plain ones by their parts if the vocabulary does so too."""
        if not self.by_parts:
            return self._encode_new(new)
        plain = pc.match_substring_regex(new, f"^{PLAIN.pattern}$")
        stems = pc.if_else(plain, pc.utf8_lower(pc.utf8_rtrim(new, characters=MARKS)), new)
        last = pc.utf8_slice_codeunits(new, -1)
        marked = pc.and_(plain, pc.is_in(last, pa.array(list(MARKS), pa.large_string())))
        marks = pc.if_else(marked, last, pa.scalar("", pa.large_string()))
        parts = pa.concat_arrays([stems, marks]).dictionary_encode()
        places = self._places(parts.dictionary, self._encode_new)[parts.indices.to_numpy()].reshape(2, -1)
        whole = pc.not_equal(new, stems)
        mask = whole.to_numpy(zero_copy_only=False)
        ids, bounds = self.known.ids_of(places.T[mask].ravel())
        places[0, mask] = self.known.add(new.filter(whole), np.diff(bounds[::2]), ids)
        return places[0]

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, each text followed by ``end_id``,
        as little-endian unsigned 32-bit integers, and the bounds of each text."""
        if self.known.nbytes > self.most_bytes:
            self.known = self.known.most_used(KEPT)
        rows = [t.encode() for t in texts]
        data = b" ".join([*rows, b""]).translate(SPACES)
        cuts = np.append(0, np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" ")) + 1)
        # Each word keeps the space behind it, so the words are slices of the text as it is.
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        places = self._places(pc.ascii_rtrim(words.dictionary, characters=" "), self._learn)[words.indices.to_numpy()]
        self.known.uses += np.bincount(places, minlength=len(self.known))
        ids, before = self.known.ids_of(places)
        ends = before[np.searchsorted(cuts, np.cumsum([len(r) + 1 for r in rows]))]
        bounds = np.append(0, ends + np.arange(1, len(texts) + 1))
        return np.insert(ids, ends, end_id).astype("<u4"), bounds


@lru_cache(maxsize=1)
def shared_encoder(path: str | None = None) -> WordEncoder:
    """One encoder per Python worker: later tasks know the words of earlier ones."""
    return WordEncoder(path)
