"""One-permutation MinHash signatures of lines over character shingles, computed on whole arrays."""

from __future__ import annotations

import numpy as np

_EMPTY = np.uint32(0xFFFFFFFF)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all others."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting is several times faster here than the hash table of `np.unique`."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def line_shingles(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of all lines of the texts, the first shingle of each line, and each line's length.

    A line shorter than `width` has one shingle, the whole line; an empty line has one as well, so that every
    line owns at least one position.
    """
    joined = "\n".join(texts) + "\n"
    chars = code_points(joined)
    ends = np.flatnonzero(chars == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    lengths = ends - starts
    rolled = np.zeros(len(chars), dtype=np.uint64)
    padded = np.concatenate((chars, np.zeros(width, dtype=np.uint32)))
    for j in range(width):
        rolled *= np.uint64(0x9E3779B97F4A7C15)
        rolled += padded[j : j + len(chars)]
    counts = np.maximum(lengths - width + 1, 1)
    firsts = np.concatenate(([0], np.cumsum(counts)[:-1]))
    positions = np.arange(counts.sum()) + np.repeat(starts - firsts, counts)
    hashes = rolled[positions]
    for i in np.flatnonzero(lengths < width):
        value = np.uint64(lengths[i] + 1)
        for c in chars[starts[i] : ends[i]]:
            value = np.uint64((int(value) * 0x9E3779B97F4A7C15 + int(c)) & 0xFFFFFFFFFFFFFFFF)
        hashes[firsts[i]] = value
    return mix(hashes), firsts, lengths


def signatures(hashes: np.ndarray, firsts: np.ndarray, bins: int) -> np.ndarray:
    """A row of `bins` minima for each line: each shingle falls into one bin, and a bin keeps its least value.

    An empty bin copies the bin that the first hit of a fixed random sequence of bins names, so that two lines
    agree in any bin with a probability of their Jaccard similarity.
    """
    n = len(firsts)
    lines = np.repeat(np.arange(n), np.diff(np.append(firsts, len(hashes))))
    slots = lines * bins + ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    out = np.full(n * bins, _EMPTY, dtype=np.uint32)
    np.minimum.at(out, slots, (hashes & np.uint64(0xFFFFFFFE)).astype(np.uint32))
    filled = out.copy()
    empty = np.flatnonzero(out == _EMPTY)
    attempt = 0
    while len(empty):
        attempt += 1
        source = mix((empty % bins + attempt * 1_000_003).astype(np.uint64)) % np.uint64(bins)
        values = out[empty // bins * bins + source.astype(np.int64)]
        filled[empty] = values
        empty = empty[values == _EMPTY]
    return filled.reshape(n, bins)


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of `rows` bins; the band's number is part of it."""
    n, bins = signature.shape
    bands = signature.reshape(n, bins // rows, rows)
    keys = np.broadcast_to(np.arange(1, bins // rows + 1, dtype=np.uint64), bands.shape[:2]).copy()
    for r in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, r])
    return keys.view(np.int64)
