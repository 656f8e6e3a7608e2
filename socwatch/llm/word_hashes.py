"""Words of many texts as arrays of 64-bit hashes, computed on bytes without a Python step per word."""

from __future__ import annotations

import numpy as np

#: Bytes hashed at once; longer texts are hashed in parts that end between words.
PART = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def byte_table(characters: str) -> np.ndarray:
    """Which bytes are ASCII ``characters``."""
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode("ascii"))] = True
    return table


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others; equal numbers stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(codes: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every longest run of bytes that are not in the table ``between``."""
    inside = np.zeros(len(codes) + 2, dtype=bool)
    inside[1:-1] = ~between[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash for each of the words, never 0.  Equal words have equal hashes."""
    out, at = np.zeros(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        low = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, low + PART, "right")))
        size = int(ends[stop - 1] - low)
        powers, back = _powers(_BASE, size + 1), _powers(pow(_BASE, -1, 2**64), size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_CODES[codes[low : low + size]] * powers[:-1], out=sums[1:])
        a, b = starts[at:stop] - low, ends[at:stop] - low
        out[at:stop] = mixed((sums[b] - sums[a]) * back[a])
        at = stop
    return np.maximum(out, np.uint64(1))
