"""Hashes of all words of many texts at once, without making the words themselves."""

from __future__ import annotations

import numpy as np

_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power of 0, 1, 2 and so on, in 64 bits."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        known = np.full(max(size, 1 << 20), base, np.uint64)
        known[0] = 1
        _powers[base] = known = np.multiply.accumulate(known)
    return known[:size]


def forget_powers() -> None:
    """Free the powers, which are as many as the longest text so far has bytes."""
    _powers.clear()


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word in order, the number of its line and the number of its text.
    Lines are numbered through all texts. Words are told apart by ASCII white space; case
    doesn't matter."""
    encoded = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True))  # the data ends in white space
    start, end = edge[::2], edge[1::2]
    total = np.cumsum((data + np.uint64(1)) * powers(_BASE, len(data)))
    before = np.where(start > 0, total[start - 1], np.uint64(0))
    inverse = powers(pow(_BASE, -1, 2**64), len(data))
    hashes = mix((total[end - 1] - before) * inverse[start] + (end - start).astype(np.uint64))
    line = np.searchsorted(np.flatnonzero(data == 10), start)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in encoded]), start, side="right")
    return hashes, line, text
