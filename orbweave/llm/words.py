"""Words of many texts at once: positions and 64-bit hashes from whole byte arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orbweave.llm.minhash import distinct, mix

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Byte classes: which UTF-8 bytes belong to a word. Bytes of non-ASCII characters always do.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
LETTERS = np.zeros(256, dtype=bool)
LETTERS[128:] = LETTERS[97:123] = LETTERS[65:91] = LETTERS[48:58] = True


@dataclass
class Words:
    """Words of a batch in order: `text` is the number of the text that each belongs to.

    `beginnings` has, for each length asked for, the words longer than that and the hashes of their first bytes.
    """

    hashes: np.ndarray
    text: np.ndarray
    counts: np.ndarray
    beginnings: list[tuple[np.ndarray, np.ndarray]]


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    return np.concatenate(([np.uint64(1)], np.cumprod(np.full(size, base, dtype=np.uint64))))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes one after another, and where each text starts; null is empty."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    content = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return content, offsets - offsets[0]


def lower_ascii(content: np.ndarray) -> np.ndarray:
    return np.where((content >= 65) & (content <= 90), content + np.uint8(32), content)


def hash_words(column: pa.Array, members: np.ndarray = NOT_SPACE, beginnings: tuple[int, ...] = ()) -> Words:
    """Hashes of the lower-cased (A-Z) words of each text; equal words have equal hashes in every batch."""
    content, offsets = text_bytes(column)
    size = len(content)
    inside = members[content]
    first = np.zeros(size + 1, dtype=bool)
    first[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:size]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:size]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    room = 1 << max(16, int(size).bit_length())
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((lower_ascii(content) + np.uint64(1)) * _powers(_BASE, room)[:size], out=sums[1:])
    back = _powers(_INVERSE, room)[starts]
    begun = []
    for length in beginnings:
        longer = np.flatnonzero(stops - starts > length)
        begun.append((longer, mix((sums[starts[longer] + length] - sums[starts[longer]]) * back[longer] + np.uint64(length))))
    text = np.searchsorted(offsets, starts, side="right") - 1
    return Words(mix((sums[stops] - sums[starts]) * back), text, np.bincount(text, minlength=len(column)), begun)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words inside one text, and the number of the text of each run.

    A text with fewer words, but at least one, has one run: all its words.
    """
    n = len(words.hashes)
    runs = np.full(max(n - width + 1, 0), np.uint64(width))
    for j in range(width):
        runs = runs * np.uint64(_BASE) + words.hashes[j : j + len(runs)]
    whole = words.text[: len(runs)] == words.text[width - 1 :] if len(runs) else np.zeros(0, dtype=bool)
    hashes, text = mix(runs[whole]), words.text[: len(runs)][whole]
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    if len(short):
        firsts = np.cumsum(words.counts) - words.counts
        extra = []
        for t in short:
            value = int(words.counts[t])
            for h in words.hashes[firsts[t] : firsts[t] + words.counts[t]]:
                value = (value * _BASE + int(h)) & 0xFFFFFFFFFFFFFFFF
            extra.append(value)
        hashes = np.concatenate((hashes, mix(np.array(extra, dtype=np.uint64))))
        text = np.concatenate((text, short))
        order = np.argsort(text, kind="stable")
        hashes, text = hashes[order], text[order]
    return hashes, text


def distinct_by_text(hashes: np.ndarray, text: np.ndarray, texts: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text."""
    bounds = np.searchsorted(text, np.arange(texts + 1))
    return [distinct(hashes[a:b]) for a, b in zip(bounds, bounds[1:])]
