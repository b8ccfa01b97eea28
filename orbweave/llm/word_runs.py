"""Stretches of words that repeat with a fixed period, such as looped menus or stuck generators.

Places are compared by their longest common extension. Suffixes are sorted only at sampled places, chosen so that any two
places reach samples after the same few words; a sparse table of minima then tells how far these two agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orbweave.llm.frames import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Sampled places modulo STEP. Every difference modulo STEP is that of two of them.
COVER, STEP = np.array([0, 1, 3, 8, 12, 18]), 31
_FIRST = np.zeros(STEP, dtype=np.int64)
_FIRST[(COVER[None, :] - COVER[:, None]) % STEP] = COVER[:, None]
#: Places of the grid that are looked at together.
GRID_PLACES = 1 << 16


class Extensions:
    """How many words agree from two places of a text on. Words are numbers from 0; equal words have equal numbers."""

    def __init__(self, words: np.ndarray):
        self._size = len(words)
        # what follows the text equals no word and nothing else behind it
        self._words = np.concatenate((words, -1 - np.arange(2 * STEP))).astype(np.int32)

    def _near(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The words that agree, STEP at most."""
        steps = np.arange(STEP)
        differ = self._words[i[:, None] + steps] != self._words[j[:, None] + steps]
        return np.where(differ.any(axis=1), differ.argmax(axis=1), STEP)

    @cached_property
    def _samples(self) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each sampled place, and minima over 1, 2, 4, ... neighbours of the blocks of STEP words they share."""
        size = self._size
        places = np.flatnonzero(np.isin(np.arange(size + 1) % STEP, COVER))
        number = np.zeros(size + 1, dtype=np.int64)
        number[places] = np.arange(len(places))
        blocks = np.ascontiguousarray(self._words[places[:, None] + np.arange(STEP)])
        rank = np.unique(blocks.view(f"V{blocks.itemsize * STEP}").ravel(), return_inverse=True)[1].ravel()
        ranks, reach = [rank], STEP
        while rank.max() + 1 < len(places):
            after = places + reach
            following = np.where(after <= size, rank[number[np.minimum(after, size)]] + 1, 0)
            rank = np.unique(rank * (len(places) + 1) + following, return_inverse=True)[1].ravel()
            ranks.append(rank)
            reach *= 2
        order = places[np.argsort(rank)]
        left, right = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(left), dtype=np.int32)
        for level in range(len(ranks) - 1, -1, -1):
            equal = ranks[level][number[left]] == ranks[level][number[right]]
            shared += equal << level
            left += equal * (STEP << level)
            right += equal * (STEP << level)
        table = [shared]
        while 2 << len(table) - 1 <= len(shared):
            half = 1 << len(table) - 1
            least = table[-1].copy()
            least[:-half] = np.minimum(least[:-half], least[half:])
            table.append(least)
        by_place = np.zeros(size + 1, dtype=np.int64)
        by_place[places] = rank
        return by_place, np.array(table)

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of words that agree from i and from j on, for each pair of different places."""
        found = self._near(i, j)
        far = np.flatnonzero(found == STEP)
        if len(far):
            rank, least = self._samples
            i, j = i[far], j[far]
            skipped = (_FIRST[(j - i) % STEP] - i) % STEP
            i, j = i + skipped, j + skipped
            low, high = np.minimum(rank[i], rank[j]), np.maximum(rank[i], rank[j])
            level = np.frexp(high - low)[1] - 1
            agreed = STEP * np.minimum(least[level, low], least[level, high - (1 << level)]).astype(np.int64)
            found[far] = skipped + agreed + self._near(i + agreed, j + agreed)
        return found


def _grid(size: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to look at: any stretch with `repeats` periods has a place of its period's grid in it.

    The period p is tried at every (repeats - 1) * p words only, so all periods together take size * log(size) places.
    """
    periods = np.arange(1, size // repeats + 1)
    counts = (size - periods - 1) // ((repeats - 1) * periods) + 1
    ends = np.cumsum(counts)
    first = 0
    while first < len(periods):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - counts[first] + GRID_PLACES, side="right")))
        count = counts[first:last]
        period = np.repeat(periods[first:last], count)
        yield (np.arange(len(period)) - np.repeat(np.cumsum(count) - count, count)) * (repeats - 1) * period, period
        first = last


def find_runs(words: np.ndarray, repeats: int = 4, least: int = 6) -> np.ndarray:
    """All runs (start, length, period) of numbered words, by start and period.

    A run is a stretch with smallest period p, at least `least` words and `repeats` periods long, that can't be extended.
    """
    size, found = len(words), [np.zeros((0, 3), dtype=np.int64)]
    ahead, behind = Extensions(words), Extensions(words[::-1])
    for place, period in _grid(size, repeats) if size >= least else ():
        same = words[place] == words[place + period]
        place, period = place[same], period[same]
        before = behind.lengths(size - place, size - place - period)
        length = before + ahead.lengths(place, place + period) + period
        long = length >= np.maximum(least, repeats * period)
        # periods ascend, so the first row of a stretch has its smallest period
        rows = np.concatenate((found[-1], np.stack((place - before, length, period), axis=1)[long]))
        found.append(rows[np.sort(np.unique(rows[:, :2], axis=0, return_index=True)[1])])
    runs = found[-1]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _numbers(words: list[str]) -> np.ndarray:
    known: dict[str, int] = {}
    return np.array([known.setdefault(word, len(known)) for word in words], dtype=np.int64)


def collapse_runs(docs: DataFrame, repeats: int = 4, least: int = 6) -> DataFrame:
    """One row for each document: doc_id, n_words, runs (start, length and period, in words) and text without repeats.

    Words are runs of characters other than ASCII white space; case counts. The text keeps the first period of each run and
    every word outside, joined by single spaces. A null text counts as empty: no runs and an empty text. Repeated rows and
    ids are handled one by one, and other columns are left out. Each text is handled whole by one task, without a shuffle.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, bounds, places, texts = [], [0], [], []
            for text in batch.column("text").to_pylist():
                words = WORD.findall(text or "")
                runs = find_runs(_numbers(words), repeats, least)
                if len(runs):
                    edges = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                sizes.append(len(words))
                bounds.append(bounds[-1] + len(runs))
                places.append(runs)
                texts.append(" ".join(kept if len(runs) else words))
            names = ["start", "length", "period"]
            columns = [pa.array(column) for column in np.concatenate(places).T]
            runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(columns, names))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), runs, pa.array(texts, pa.string())], ["doc_id", "n_words", "runs", "text"]
            )

    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.select("doc_id", "text").mapInArrow(collapse, schema)
