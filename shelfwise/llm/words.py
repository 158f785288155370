"""Words of many texts as arrays of 64-bit hashes, computed on raw UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Odd multipliers of the hash mixers.
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
STEP = np.uint64(0x9E3779B97F4A7C15)
#: For each byte: does it end a word, and what is it after A-Z became a-z.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """Every 64-bit value scrambled so that each input bit moves about half of the output bits."""
    values = (values ^ (values >> np.uint64(30))) * MIX_1
    values = (values ^ (values >> np.uint64(27))) * MIX_2
    return values ^ (values >> np.uint64(31))


#: A random 64-bit value for each byte.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * STEP)
#: Grows as longer words appear: the multiplier of each place in a word.
_places = [np.ones(1, np.uint64)]


def place_values(length: int) -> np.ndarray:
    if len(_places[0]) < length:
        _places[0] = mixed(np.arange(1, 2 * length + 1, dtype=np.uint64) * MIX_2) | np.uint64(1)
    return _places[0]


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offset at which each text starts, plus the last end."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and data.size else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of texts, and for each text the number of words before it, plus the total.

    Words are split at ASCII white space, and only A-Z are lower-cased.  Equal
    words have equal hashes everywhere.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    letters = np.flatnonzero(inside)
    starts = np.flatnonzero(begins)
    first = np.searchsorted(letters, starts)  # of each word among the letters
    lengths = np.diff(np.append(first, len(letters)))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    values = BYTE_VALUES[LOWERED[data[letters]]] * place_values(int(lengths.max(initial=1)))[place]
    hashes = mixed(np.add.reduceat(values, first) + lengths.astype(np.uint64)) if len(first) else np.empty(0, np.uint64)
    return hashes, np.searchsorted(starts, offsets)


def pieces(offsets: np.ndarray, most: int = 1 << 19) -> list[tuple[int, int]]:
    """Consecutive texts, as (first, end), in groups of about ``most`` bytes; a longer text stands alone."""
    groups, first = [], 0
    while first < len(offsets) - 1:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        groups.append((first, end))
        first = end
    return groups
