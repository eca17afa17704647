"""Text as numpy arrays: bounded slices of Arrow batches and rolling hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def row_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` text bytes each; a longer text stands alone.

    Work arrays are several times as large as the text, so tasks handle a
    batch in such slices and their memory doesn't depend on the batch size.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    lo = 0
    while lo < len(ends):
        before = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield lo, hi
        lo = hi


def joined(texts: pa.Array, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of rows ``lo:hi`` end to end, and the bounds of each row."""
    parts = [x if x is not None else "" for x in texts[lo:hi].to_pylist()]
    raw = [x if isinstance(x, bytes) else x.encode() for x in parts]
    bounds = np.zeros(len(raw) + 1, np.int64)
    np.cumsum([len(x) for x in raw], out=bounds[1:])
    return np.frombuffer(b"".join(raw), np.uint8), bounds


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64))
# Strings are hashed in pieces of PIECE bytes, and data is read STRIDE bytes at a time, so the
# power tables take 1 MB however long a text is.
PIECE, STRIDE = 256, 1 << 16
_UP, _DOWN = (np.cumprod(np.append(np.uint64(1), np.full(STRIDE + PIECE, base, np.uint64))) for base in (_BASE, _INVERSE))


def _sums(data: np.ndarray) -> np.ndarray:
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTERS[data] * _UP[: len(data)], out=out[1:])
    return out


class Substrings:
    """Hashes of any substrings of a byte array, from cumulative sums.

    A sum holds each byte's random number times a power of an odd base, modulo
    2**64; a substring's hash is a difference of two sums, shifted back by the
    inverse power. Such sums confuse some regular strings of 1,000 bytes and
    more, so longer strings combine the scrambled hashes of their pieces.
    """

    def __init__(self, data: np.ndarray):
        self.data = data

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each ``data[start:end]``."""
        count = np.maximum(1, -(-(ends - starts) // PIECE))
        first = np.cumsum(count) - count
        place = np.arange(count.sum()) - np.repeat(first, count)
        low = np.repeat(starts, count) + place * PIECE
        high = np.minimum(low + PIECE, np.repeat(ends, count))
        # Long strings may overlap, so their pieces need not ascend.
        order = np.argsort(low, kind="stable")
        low, high, sorted_pieces = low[order], high[order], np.zeros(len(low), np.uint64)
        for at in range(0, len(self.data), STRIDE):
            i, j = np.searchsorted(low, [at, at + STRIDE])
            if i < j:
                sums = _sums(self.data[at : at + STRIDE + PIECE])
                sorted_pieces[i:j] = (sums[high[i:j] - at] - sums[low[i:j] - at]) * _DOWN[low[i:j] - at]
        pieces = np.empty_like(sorted_pieces)
        pieces[order] = sorted_pieces
        pieces = mixed(pieces + place.astype(np.uint64))
        if len(pieces) > len(starts):
            pieces = np.add.reduceat(pieces, first)
        return mixed(pieces + (ends - starts).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """The hash of every substring of ``length`` bytes (at most ``PIECE``), by start."""
        out = np.zeros(max(0, len(self.data) - length + 1), np.uint64)
        for at in range(0, len(out), STRIDE):
            sums = _sums(self.data[at : at + STRIDE + length - 1])
            n = len(sums) - length
            out[at : at + n] = mixed((sums[length:] - sums[:n]) * _DOWN[:n])
        return out


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs of bytes other than ASCII white space, and the
    first word of each row; words never cross rows."""
    inside = ~_SPACE[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return starts, ends, np.searchsorted(starts, bounds)
