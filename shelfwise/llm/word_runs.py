"""Periodic runs in texts: stretches in which the same words come round again and again.

All basic blocks of a text, those whose length is a power of two, are named by
repeated doubling.  A run of period q holds a block of about half of q words twice,
q words apart.  So each block asks for its occurrences in the windows behind it.
They are answered by a wavelet tree over the suffix array, in which the occurrences
of a block stand side by side.  Within a window no wider than the block they form an
arithmetic progression, whose members are the candidate periods.  How far a
candidate holds to both sides follows from the names of the blocks.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shelfwise.llm.common import map_batches
from shelfwise.llm.words import pieces, raw_bytes

#: Words of the shortest block that is looked up.
SHORTEST = 4


class WaveletTree:
    """Ranks and order statistics of the values in any stretch of a permutation."""

    def __init__(self, values: np.ndarray) -> None:
        self.ones: list[tuple[int, np.ndarray]] = []
        for bit in reversed(range(max(1, len(values).bit_length()))):
            high = values >> bit & 1
            self.ones.append((bit, np.append(0, np.cumsum(high))))
            values = np.concatenate([values[high == 0], values[high == 1]])

    def below(self, first: np.ndarray, end: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values of each stretch are less than its bound."""
        found = np.zeros(len(first), np.int64)
        for bit, ones in self.ones:
            zeros, high = len(ones) - 1 - ones[-1], bound >> bit & 1 == 1
            a, b = ones[first], ones[end]
            found += np.where(high, (end - b) - (first - a), 0)
            first, end = np.where(high, zeros + a, first - a), np.where(high, zeros + b, end - b)
        return found

    def ranked(self, first: np.ndarray, end: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of each stretch that has ``rank`` smaller ones."""
        value = np.zeros(len(first), np.int64)
        for bit, ones in self.ones:
            zeros, a, b = len(ones) - 1 - ones[-1], ones[first], ones[end]
            low = (end - b) - (first - a)
            high = rank >= low
            value += high.astype(np.int64) << bit
            rank = np.where(high, rank - low, rank)
            first, end = np.where(high, zeros + a, first - a), np.where(high, zeros + b, end - b)
        return value


def block_names(words: np.ndarray, texts: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4 ... words: a number for each position, equal where equal blocks of one text start.

    A block that occurs once has a negative number of its own.  The last list holds such blocks only.
    """
    n, width = len(words), 1
    alone = -1 - np.arange(n + 1)
    names = [np.append(words, alone[-1])]
    again = np.ones(n, bool)
    while again.any():
        start = np.flatnonzero(again[: max(0, n - width)] & again[width:])
        key = names[-1][start] * (int(names[-1].max()) + 1) + names[-1][start + width]
        if width == 1:
            key += texts[start] * (int(words.max()) + 1) ** 2
        _, name, uses = np.unique(key, return_inverse=True, return_counts=True)
        start, name = start[uses[name] > 1], name[uses[name] > 1]
        names.append(alone.copy())
        names[-1][start] = name
        again = np.zeros(n, bool)
        again[start] = True
        width *= 2
    return names


def matching(names: list[np.ndarray], one: np.ndarray, other: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``one`` and ``other`` on are equal: forwards with step 1, backwards from the word before with -1."""
    length, last = np.zeros(len(one), np.int64), len(names[0]) - 1
    for level in reversed(range(len(names))):
        a, b = one + step * length, other + step * length
        if step < 0:
            a, b = a - (1 << level), b - (1 << level)
        inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) <= last)
        a, b = np.where(inside, a, last), np.where(inside, b, last)
        length += (inside & (names[level][a] == names[level][b])).astype(np.int64) << level
    return length


def candidates(names: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Positions of blocks, and distances at which each occurs again, that hold every run."""
    first_level = SHORTEST.bit_length() - 1
    places = np.flatnonzero(names[first_level][:-1] >= 0) if len(names) > first_level else np.empty(0, np.int64)
    if not len(places):
        return places, places
    suffixes = np.lexsort([names[level][places] for level in reversed(range(first_level, len(names)))])
    tree, found = WaveletTree(suffixes), []
    for level in range(first_level, len(names) - 1):
        width = 1 << level
        name = names[level][places[suffixes]]
        edges = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
        group = np.empty(len(places), np.int64)
        group[suffixes] = np.repeat(np.arange(len(edges)), np.diff(np.append(edges, len(name))))
        asks = np.flatnonzero((names[level][places] >= 0) & (places % (width // 2) == 0))
        first, end = edges[group[asks]], np.append(edges, len(name))[group[asks] + 1]
        nearest = 1 if width == SHORTEST else 3 * width // 2 - 1
        for near in range(nearest, 3 * width - 1, width):
            far = min(near + width, 3 * width - 1)
            before = tree.below(first, end, np.searchsorted(places, places[asks] + near))
            times = tree.below(first, end, np.searchsorted(places, places[asks] + far)) - before
            hit = np.flatnonzero(times)
            start, times, before = places[asks[hit]], times[hit], before[hit]
            nearest_one = places[tree.ranked(first[hit], end[hit], before)]
            last_one = places[tree.ranked(first[hit], end[hit], before + times - 1)]
            step = (last_one - nearest_one) // np.maximum(1, times - 1)
            # where one short period reaches over all of them, the distances are only its multiples
            reach = matching(names, start, start + step, 1) + start + step
            other = (times < 3) | (reach < last_one + width)
            start, times, step, nearest_one = start[other], times[other], step[other], nearest_one[other]
            member = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            found.append((np.repeat(start, times), np.repeat(nearest_one - start, times) + member * np.repeat(step, times)))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def find_runs(words: np.ndarray, texts: np.ndarray, least: int) -> np.ndarray:
    """Rows ``start, end, period`` of all runs in the numbered ``words``, sorted; ``texts`` has each word's text.

    Words of different texts must be kept apart by a number that occurs once.
    """
    names = block_names(words, texts)
    start, period = candidates(names)
    left = start - matching(names, start, start + period, -1)
    right = start + period + matching(names, start, start + period, 1)
    long = right - left >= np.maximum(least, 2 * period)
    runs = np.unique(np.stack([left[long], right[long], period[long]], axis=1), axis=0)
    shortest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    return runs[shortest]


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``doc_id``, ``runs`` and the ``collapsed`` text for each row of ``docs``.

    Words are split at ASCII white space.  A run is a longest stretch of at least
    ``least`` words, and of at least two periods, in which words one period apart are
    equal; ``runs`` lists ``start``, ``length`` and smallest ``period`` of each, in
    words, by start and period.  ``collapsed`` has the words that are left if every
    run keeps its first period only, joined by single spaces.  A NULL or empty text
    has no runs and an empty collapsed text.  Rows are independent, so repeated and
    missing ids do no harm; other columns are left out.
    """
    run_type = T.ArrayType(T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")]))
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("runs", run_type), T.StructField("collapsed", T.StringType())])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = raw_bytes(batch.column("text"))
        counts: list[int] = []
        runs: list[np.ndarray] = []
        texts: list[bytes] = []
        for first, end in pieces(offsets):
            split = [data[a:b].tobytes().split() for a, b in zip(offsets[first:end], offsets[first + 1 : end + 1], strict=True)]
            ends = np.cumsum([len(words) + 1 for words in split])  # each text is followed by a number of its own
            numbered: defaultdict[bytes | int, int] = defaultdict(count().__next__)
            flat = [word for i, words in enumerate(split) for word in (*words, i)]
            numbers = np.fromiter(map(numbered.__getitem__, flat), np.int64, len(flat))
            found = find_runs(numbers, np.repeat(np.arange(len(split)), np.diff(ends, prepend=0)), least)
            change = np.bincount(found[:, 0] + found[:, 2], minlength=len(flat) + 1) - np.bincount(found[:, 1], minlength=len(flat) + 1)
            stays = np.cumsum(change) == 0
            of = np.searchsorted(ends, found[:, 0], "right")
            bounds = np.searchsorted(of, np.arange(len(split) + 1))
            for i, words in enumerate(split):
                begin, own = int(ends[i]) - len(words) - 1, found[bounds[i] : bounds[i + 1]]
                if len(own):
                    words = [words[j] for j in np.flatnonzero(stays[begin : begin + len(words)])]
                    own = np.stack([own[:, 0] - begin, own[:, 1] - own[:, 0], own[:, 2]], axis=1)
                    own = own[np.lexsort([own[:, 2], own[:, 0]])]
                counts.append(len(own))
                runs.append(own)
                texts.append(b" ".join(words))
        flat_runs = np.concatenate([np.empty((0, 3), np.int64), *runs])
        structs = pa.StructArray.from_arrays([pa.array(flat_runs[:, i]) for i in range(3)], fields=[pa.field(name, pa.int64(), False) for name in ("start", "length", "period")])
        listed = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), structs)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), listed, pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return map_batches(docs.select("doc_id", "text"), work, schema)
