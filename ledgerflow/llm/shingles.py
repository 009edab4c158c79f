"""Hashes of words and word n-grams, computed for many texts at once."""

from __future__ import annotations

import numpy as np

from ledgerflow.udf import ship_by_value

_BASE = 0xD6E8FEB86659FD93
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def _powers(count: int, base: int = _BASE) -> np.ndarray:
    return np.multiply.accumulate(np.full(count, base, np.uint64))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words start (one more at the end).

    Words are what ASCII white space separates, in lower case.
    """
    data = [t.lower().encode() for t in texts]
    raw = np.frombuffer(b" ".join([b"", *data, b""]), np.uint8)
    blank = _SPACE[raw]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    begins = np.concatenate([[1], 2 + np.cumsum([len(d) + 1 for d in data]) - 1]).astype(int)
    bounds = np.searchsorted(starts, begins)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(firsts[-1] + lengths[-1]) - np.repeat(firsts, lengths)
    value = (raw[~blank].astype(np.uint64) + np.uint64(1)) * _powers(int(lengths.max()))[place]
    return mixed(np.add.reduceat(value, firsts)), bounds


def shingle_sets(texts: list[str], words: int = 5) -> list[np.ndarray]:
    """Each text's sorted set of hashed word n-grams.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    hashes, bounds = word_hashes(texts)
    powers, n = _powers(words, 0xA0761D6478BD642F), max(0, len(hashes) - words + 1)
    grams = np.zeros(n, np.uint64)
    for i in range(words):
        grams += hashes[i:i + n] * powers[i]
    grams, out = mixed(grams), []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= words:
            out.append(np.unique(grams[start:end - words + 1]))
        else:
            own = hashes[start:end] * powers[:end - start]
            out.append(mixed(own.sum(keepdims=True, dtype=np.uint64)) if end > start else own)
    return out


ship_by_value(__name__)
