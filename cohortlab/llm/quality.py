"""Quality rules: plain limits first, then trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm import boosting
from cohortlab.llm.arrays import Substrings, joined, mixed, row_slices, words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Statistics the trees see, and the direction in which each may move the score.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "digit_share": 0,
    "upper_share": 0,
    "stops_per_word": 0,
    "words_per_line": 0,
    "letter_share": 0,
    "distinct_share": 0,
}
WINDOW = 5

_byte = np.arange(256)
_LEAD = (_byte & 0xC0) != 0x80
_SYMBOL = np.isin(_byte, list(b"#*$%&|<>"))
_DIGIT = np.isin(_byte, list(b"0123456789"))
_UPPER = (_byte >= 65) & (_byte <= 90)
_STOP = np.isin(_byte, list(b".!?"))
_LETTER = _UPPER | ((_byte >= 97) & (_byte <= 122)) | (_byte >= 0xC0)


def _twice(keys: np.ndarray) -> np.ndarray:
    """Which keys occur at least twice."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def statistics(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``COUNTS`` and ``FEATURES`` of each text of a byte array, as columns."""

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[bounds[1:]] - total[bounds[:-1]]

    starts, ends, first = words(data, bounds)
    n_words = np.diff(first)
    text = Substrings(data)
    inside = np.zeros(len(data) + 1, np.int64)
    inside[starts] += 1
    np.subtract.at(inside, ends, 1)
    inside = np.cumsum(inside[:-1]) > 0

    # Lines that hold a word and equal an earlier line of their text.
    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(bounds[:-1], breaks + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_text = np.searchsorted(bounds, line_starts, side="right") - 1
    line_ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)], bounds[line_text + 1])
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text, hashes = line_text[full], text.hashes(line_starts[full], line_ends[full])
    n_lines = np.bincount(line_text, minlength=len(n_words))
    distinct = np.unique(mixed(hashes + line_text.astype(np.uint64)), return_index=True)[1]
    n_dup_lines = n_lines - np.bincount(line_text[distinct], minlength=len(n_words))

    # Words in windows of five that their text holds at least twice.
    word = text.hashes(starts, ends)
    owner = np.repeat(np.arange(len(n_words)), n_words)
    at = np.flatnonzero(owner[WINDOW - 1 :] == owner[: max(0, len(owner) - WINDOW + 1)])
    window = owner[at].astype(np.uint64)
    for i in range(WINDOW):
        window = mixed(window + word[at + i])
    hits = at[_twice(window)]
    cover = np.zeros(len(word) + WINDOW, np.int64)
    np.add.at(cover, hits, 1)
    np.subtract.at(cover, hits + WINDOW, 1)
    n_repeat = np.bincount(owner[np.cumsum(cover)[: len(word)] > 0], minlength=len(n_words))
    own_words = np.unique(mixed(word + owner.astype(np.uint64)), return_index=True)[1]
    n_distinct = np.bincount(owner[own_words], minlength=len(n_words))

    word_chars, n_symbols = per_text(_LEAD[data] & inside), per_text(_SYMBOL[data])
    counts = np.stack([n_words, word_chars, n_symbols, n_dup_lines, n_repeat], 1).astype(np.int64)
    per_word, per_char = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    features = np.stack(
        [
            np.log1p(n_words),
            word_chars / per_word,
            n_symbols / per_word,
            n_dup_lines / np.maximum(n_lines, 1),
            n_repeat / per_word,
            per_text(_DIGIT[data]) / per_char,
            per_text(_UPPER[data]) / per_char,
            per_text(_STOP[data]) / per_word,
            n_words / np.maximum(n_lines, 1),
            per_text(_LETTER[data]) / per_char,
            n_distinct / per_word,
        ],
        1,
    )
    return counts, features


def _each_slice(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    texts = batch.column(batch.schema.get_field_index("text"))
    for lo, hi in row_slices(texts):
        yield batch.slice(lo, hi - lo), *statistics(*joined(texts, lo, hi))


def fit_rules(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> boosting.Forest:
    """Trees that tell good from poor documents by ``labels`` (``doc_id, quality``).

    At most ``most_labels`` labelled documents are used, those with the
    smallest hashed ids; rows with a null label are left out. Only their
    statistics reach the Spark driver.
    """
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("_good"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, features in _each_slice(batch):
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("_good"), pa.array(features.tolist(), pa.list_(pa.float64()))],
                    ["doc_id", "good", "features"],
                )

    found = rows.mapInArrow(measure, "doc_id long, good int, features array<double>").toPandas().sort_values("doc_id")
    x = np.array(found["features"].tolist(), float).reshape(-1, len(FEATURES))
    return boosting.fit(x, found["good"].to_numpy(float), list(FEATURES.values()))


def apply_rules(docs: DataFrame, forest: boosting.Forest, least_score: float = 0.5) -> DataFrame:
    """``docs`` with the counts of ``COUNTS``, ``base_failed``, ``quality_score`` and ``kept``.

    A text fails the plain limits with fewer than 10 words, or when over 20%
    of its words lie in repeated five-word windows; other documents are kept
    if the trees score them ``least_score`` or more. A null text has no words.
    Every row is judged by itself, in one pass without a shuffle; columns of
    the names above are replaced.
    """
    added = [T.StructField(c, T.LongType()) for c in COUNTS]
    added += [T.StructField("base_failed", T.BooleanType()), T.StructField("quality_score", T.DoubleType()), T.StructField("kept", T.BooleanType())]
    docs = docs.drop(*[f.name for f in added])
    schema = T.StructType([*docs.schema.fields, *added])
    names = schema.names

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts, features in _each_slice(batch):
                n_words, n_repeat = counts[:, 0], counts[:, 4]
                failed = (n_words < 10) | (100 * n_repeat > 20 * n_words)
                score = forest.score(features)
                new = [*counts.T, failed, score, ~failed & (score >= least_score)]
                yield pa.record_batch([*part.columns, *map(pa.array, new)], names)

    return docs.mapInArrow(judge, schema)
