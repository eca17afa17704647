"""Language identification with one Bloom filter for all languages.

The filter is stored as bit slices: each slot holds a bit mask with one bit
per language, so looking an n-gram up once returns every language that
contains it. A text goes to the language that contains most of its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.arrays import Substrings, joined, row_slices

GRAM = 4
UNKNOWN = "und"

_byte = np.arange(256, dtype=np.uint8)
# ASCII letters in lower case and all bytes of other letters; the rest is a space.
_FOLD = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte)
_FOLD = np.where(((_FOLD >= 97) & (_FOLD <= 122)) | (_byte >= 128), _FOLD, 32).astype(np.uint8)


def grams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all four-byte n-grams with a letter, and each text's bounds in them."""
    folded = _FOLD[data]
    hashes = Substrings(folded).windows(GRAM)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    good = owner[GRAM - 1 :] == owner[: len(hashes)]
    letters = np.concatenate([[0], np.cumsum(folded != 32)])
    good &= letters[GRAM:] > letters[: len(hashes)]
    return hashes[good], np.searchsorted(owner[: len(hashes)][good], np.arange(len(bounds)))


@dataclass
class LanguageFilter:
    """``slots x words`` masks of 64 languages each, and each language's false positive rate."""

    languages: list[str]
    masks: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def build(cls, by_language: dict[str, np.ndarray], bits_per_gram: int = 16) -> LanguageFilter:
        names = sorted(by_language)
        most = max([1, *map(len, by_language.values())])
        masks = np.zeros((1 << (most * bits_per_gram - 1).bit_length(), (len(names) + 63) // 64 or 1), np.uint64)
        for i, name in enumerate(names):
            for slot in cls._slots(by_language[name], len(masks)):
                masks[slot, i // 64] |= np.uint64(1 << i % 64)
        filled = [np.mean(masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(names))]
        return cls(names, masks, np.array(filled, float) ** 2)

    @staticmethod
    def _slots(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        return (hashes & np.uint64(size - 1)).astype(np.int64), (hashes >> np.uint64(32) & np.uint64(size - 1)).astype(np.int64)

    def shares(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The share of each text's n-grams in each language, less false positives."""
        one, two = self._slots(hashes, len(self.masks))
        count = np.maximum(np.diff(bounds), 1)
        out = np.zeros((len(bounds) - 1, len(self.languages)))
        for i, rate in enumerate(self.false_rate):
            if i % 64 == 0:
                # 64 languages at a time: masks of all of them for each n-gram could outgrow a task.
                found = self.masks[one, i // 64] & self.masks[two, i // 64]
            hits = np.concatenate([[0], np.cumsum((found >> np.uint64(i % 64) & np.uint64(1)).astype(np.int64))])
            out[:, i] = np.clip((np.diff(hits[bounds]) / count - rate) / (1 - rate), 0, 1)
        return out


def fit_languages(labelled: DataFrame, texts_per_language: int = 2_000, grams_per_language: int = 5_000) -> LanguageFilter:
    """Learn the commonest n-grams of every language from ``text, lang`` rows.

    About ``texts_per_language`` distinct texts of each language are used, chosen
    by a hash of the text; copies count once. Rows without text or label are left
    out, and no rows give an empty filter. The filter takes about 16 KB per language.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("key"))
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("key").alias("texts"))
    chance = F.pmod("key", F.lit(1 << 30)) / (1 << 30)
    chosen = rows.join(F.broadcast(sizes), "lang").where(chance * F.col("texts") < texts_per_language)
    chosen = chosen.groupBy("lang", "key").agg(F.any_value("text").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("lang").unique():
                texts = batch.filter(pa.compute.equal(batch.column("lang"), name)).column("text")
                for lo, hi in row_slices(texts):
                    found, n = np.unique(grams(*joined(texts, lo, hi))[0], return_counts=True)
                    yield pa.record_batch([pa.repeat(name, len(n)), pa.array(found.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counted = chosen.select("text", "lang").mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("place", place).where(F.col("place") <= grams_per_language)
    learned = top.groupBy("lang").agg(F.collect_list("gram").alias("grams")).toArrow()
    grams_of = zip(learned["lang"].to_pylist(), learned["grams"])
    return LanguageFilter.build({lang: found.values.to_numpy().view(np.uint64) for lang, found in grams_of})


def identify_languages(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its whole text alone.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter, or where nothing was learned; an empty table gives an empty result. ``score`` is the winner's share among
    all languages' shares, from 0 to 1; ties go to the first name.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for lo, hi in row_slices(texts):
                shares = known.shares(*grams(*joined(texts, lo, hi)))
                total = shares.sum(1)
                best = shares.argmax(1) if known.languages else np.zeros(hi - lo, int)
                names, scores = [], []
                for i, text in enumerate(texts[lo:hi].to_pylist()):
                    if not known.languages or not text or not any(map(str.isalpha, text)):
                        names.append(UNKNOWN)
                        scores.append(0.0)
                    else:
                        names.append(known.languages[best[i]])
                        scores.append(float(shares[i, best[i]] / total[i]) if total[i] else 0.0)
                yield pa.record_batch([batch.column(0)[lo:hi], pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
