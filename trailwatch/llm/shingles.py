"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

CHUNK_BYTES = 1 << 19
_ODD = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=1)
def _chunk_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = int(_ODD)
    return _powers(n, base), _powers(n, pow(base, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Consecutive runs of texts of about ``CHUNK_BYTES``; a longer text is a run of its own."""
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > CHUNK_BYTES:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text) + 1
    if run:
        yield run


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, A-Z lower-cased, and the number of words of each text.

    Words are runs of anything but space, tab, line feed, vertical tab, form
    feed and carriage return.
    """
    raw = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
    gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(np.diff(gap, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _chunk_powers(1 << max(20, int(len(raw)).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_byte_codes()[raw] * down[:len(raw)], out=sums[1:])
    words = _mixed((sums[ends] - sums[starts]) * up[starts])
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    return words, np.diff(np.searchsorted(starts, begins))


def shingle_sets(texts: list[bytes], size: int = 5) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A shingle is ``size`` consecutive words.  A text of fewer words has one
    shingle, its whole word sequence; a text without words has none.
    """
    sets = []
    for run in chunks(texts):
        words, counts = word_hashes(run)
        if len(words) >= size:
            joined = np.zeros(len(words) - size + 1, np.uint64)
            for k in range(size):
                joined = joined * _ODD + words[k:len(words) - size + 1 + k]
            joined = _mixed(joined)
        end = 0
        for n in counts.tolist():
            begin, end = end, end + n
            if n >= size:
                sets.append(np.unique(joined[begin:end - size + 1]))
            elif n:
                whole = np.full(1, n, np.uint64)
                for k in range(begin, end):
                    whole = whole * _ODD + words[k]
                sets.append(_mixed(whole))
            else:
                sets.append(np.empty(0, np.uint64))
    return sets
