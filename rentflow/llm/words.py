"""Words of many texts as 64-bit numbers, computed side by side from their bytes."""

from __future__ import annotations

import numpy as np

_MIX = np.random.default_rng(20220801).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_UNDO = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}
_characters: list[np.ndarray] = []

#: Bytes of words that white space separates, and of words made of digits, letters and anything beyond ASCII.
SPACED = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
ALPHANUMERIC = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)])


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_numbers(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``begin`` up to ``end`` of each span; no span begins at 0."""
    return _span_sums(_MIX[data], begin, end)


def character_span_numbers(points: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the code points from ``begin`` up to ``end`` of each span; no span begins at 0."""
    if not _characters:
        _characters.append(mix(np.arange(1, 0x10001, dtype=np.uint64)))
    sums = _characters[0][points & 0xFFFF]
    sums += (points >> 16) * np.uint64(_BASE)
    return _span_sums(sums, begin, end)


def _span_sums(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span from one number for each of its places; ``sums`` is overwritten."""
    size = len(sums)
    sums *= _power(_BASE, size)
    np.cumsum(sums, out=sums)
    return mix((sums[end - 1] - sums[begin - 1]) * _power(_UNDO, size)[begin] + (end - begin).astype(np.uint64))


def word_numbers(texts: list[str], kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number, first and last byte (exclusive, in its text) of every word, A-Z lower-cased."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = _LOWER[np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)]
    inside = kind[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    hashes = span_numbers(data, begin, end)
    starts = 1 + np.concatenate(([0], np.cumsum([len(e) + 1 for e in encoded[:-1]], dtype=np.int64))) if texts else np.zeros(0, np.int64)
    text = np.searchsorted(starts, begin, "right") - 1
    return hashes, text, begin - starts[text], end - starts[text]
