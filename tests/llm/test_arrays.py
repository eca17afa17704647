"""Hashes of substrings."""

from __future__ import annotations

import resource

import numpy as np

from cohortlab.llm.arrays import Substrings


def alternating(n: int, a: bytes, b: bytes) -> bytes:
    """The string of 2**n letters that plain polynomial hashes confuse with its opposite."""
    return a if n == 0 else alternating(n - 1, a, b) + alternating(n - 1, b, a)


def test_regular_strings_differ():
    one, two = alternating(10, b"a", b"b"), alternating(10, b"b", b"a")
    hashes = Substrings(np.frombuffer(one + two + one, np.uint8)).hashes(np.array([0, 1024, 2048]), np.array([1024, 2048, 3072]))
    assert hashes[0] == hashes[2] != hashes[1]


def test_hashes_depend_on_content_alone():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 150_000).astype(np.uint8)
    starts = rng.integers(0, len(data) - 900, 4_000)
    ends = starts + np.where(rng.random(4_000) < 0.5, rng.integers(0, 12, 4_000), rng.integers(0, 900, 4_000))
    found = {}
    for start, end, value in zip(starts, ends, Substrings(data).hashes(starts, ends)):
        assert found.setdefault(data[start:end].tobytes(), value) == value
        assert Substrings(data[start:end]).hashes(np.array([0]), np.array([end - start]))[0] == value
    assert len(set(found.values())) == len(found)
    windows = Substrings(data).windows(100)
    assert len(windows) == len(data) - 99 == len(np.unique(windows))
    assert all(windows[i] == Substrings(data[i : i + 100]).windows(100)[0] for i in (0, 65_436, 65_500, 65_536, len(windows) - 1))


def test_a_very_long_text_leaves_nothing_behind():
    def resident() -> int:
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * resource.getpagesize()

    before = resident()
    Substrings(np.full(32 << 20, 97, np.uint8)).hashes(np.array([0]), np.array([32 << 20]))
    assert resident() - before < 100 << 20
