"""Anchors: which byte strings of a fixed length may occur twice.

Every string of ``length`` bytes is filed under its anchor, the substring of
``GRAM`` bytes in it with the smallest hash. Equal strings have equal anchors,
and neighbouring strings mostly share theirs, so one entry stands for a run of
about 40 strings.
"""

from __future__ import annotations

import numpy as np

from cohortlab.llm.arrays import Substrings

GRAM = 20


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = np.minimum(values[: len(values) - step], values[step:]), done + step
    return values


def runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor hash and the first and last start of each run of strings.

    ``bounds`` cut ``data`` into texts; strings don't cross them.
    """
    hashes = Substrings(data).windows(GRAM)
    bits = np.uint64(int(len(data)).bit_length())
    # The leftmost of equal hashes wins, which depends on the string alone.
    ranked = _smallest((hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64), length - GRAM + 1)
    anchor = (ranked & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(anchor) + 1, np.int64)
    whole = np.diff(bounds) >= length
    np.add.at(inside, bounds[:-1][whole], 1)
    np.subtract.at(inside, bounds[1:][whole] - length + 1, 1)
    starts = np.flatnonzero(np.cumsum(inside[:-1]))
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(anchor[starts]) != 0) | (np.diff(starts) != 1)
    first = starts[new]
    last = np.append(starts[np.flatnonzero(new)[1:] - 1], starts[-1:])
    return hashes[anchor[first]], first, last
