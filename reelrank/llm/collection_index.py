"""Suffix order of many short strings, built column by column.

All strings are read from their ends at once: each round puts one more symbol
of every string in front of its last suffix and inserts the new suffixes into
the Burrows-Wheeler transform (BWT) of the collection. Where they belong
follows from the transform alone, and so do the lengths of the prefixes that
neighbours have in common.

Byte strings are read in symbols of eight bytes, once for each of the eight
ways to align them. That takes an eighth of the rounds, and suffixes are still
compared from every byte.
"""

from __future__ import annotations

import numpy as np

SYMBOL = 8


def _range_minima(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The minimum of ``values[start:end]`` for each pair (ranges are not empty)."""
    order = np.argsort(starts)
    bounds = np.stack([starts[order], ends[order]], axis=1).ravel()
    result = np.empty(len(starts), values.dtype)
    result[order] = np.minimum.reduceat(np.append(values, values[-1:]), bounds)[::2]
    return result


class _Order:
    """Where each suffix goes when its preceding symbol is put in front."""

    def __init__(self, bwt: np.ndarray, strings: int):
        self.sorted = np.argsort(bwt, kind="stable")
        self.place = np.empty(len(bwt), np.int64)
        self.place[self.sorted] = np.arange(len(bwt))
        self.closed = len(bwt) - np.count_nonzero(bwt)  # whole strings have no such symbol
        self.shift = strings - self.closed


def common_prefixes(text: np.ndarray, lengths: np.ndarray, most: int) -> np.ndarray:
    """For each symbol, the longest prefix that the suffix from there shares with another suffix.

    ``text`` has the symbols, numbers from 1, of all strings; none is empty.
    Shared lengths are cut at ``most`` (254 or less).
    """
    count = len(lengths)
    last = np.cumsum(lengths) - 1

    # The empty suffixes come first. 0 in the BWT: no symbol yet, or none at all.
    bwt, shared = np.zeros(count, text.dtype), np.zeros(count, np.uint8)
    at = np.arange(count)
    for column in range(lengths.max()):
        open_ = np.flatnonzero(lengths > column)
        own = at[open_]
        bwt[own] = text[last[open_] - column]
        order = _Order(bwt, count)
        place = order.place[own]

        new = np.zeros(len(own), np.uint8)
        before = order.sorted[np.maximum(place - 1, 0)]
        same = (place > order.closed) & (bwt[before] == bwt[own])
        if same.any():
            new[same] = np.minimum(
                _range_minima(shared, before[same] + 1, own[same] + 1), most - 1) + 1
        following = np.zeros(len(own), np.uint8)
        after = order.sorted[np.minimum(place + 1, len(bwt) - 1)]
        same = (place + 1 < len(bwt)) & (bwt[after] == bwt[own])
        if same.any():
            following[same] = np.minimum(
                _range_minima(shared, own[same] + 1, after[same] + 1), most - 1) + 1

        target = place + order.shift
        old = np.ones(len(bwt) + len(own), bool)
        old[target] = False
        grown, shared_grown = np.zeros(len(old), text.dtype), np.zeros(len(old) + 1, np.uint8)
        grown[old] = bwt
        shared_grown[:-1][old] = shared
        shared_grown[target + 1] = following
        shared_grown[target] = new
        bwt, shared = grown, shared_grown[:-1]
        at[open_] = target

    # Walk the finished transform from the ends to tell which suffix is which.
    order, around = _Order(bwt, count), np.maximum(shared, np.append(shared[1:], 0))
    result = np.zeros(len(text), np.uint8)
    at = np.arange(count)
    for column in range(lengths.max()):
        open_ = np.flatnonzero(lengths > column)
        at[open_] = order.place[at[open_]] + order.shift
        result[last[open_] - column] = around[at[open_]]
    return result


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each byte of each string, whether ``length`` bytes from there occur elsewhere as well.

    ``length`` is a multiple of eight, and no string is shorter.
    """
    sizes = np.array([len(s) for s in strings])
    data = b"".join(strings)
    _, symbols = np.unique(np.ndarray((len(data) - SYMBOL + 1,), "<u8", data, strides=(1,)),
                           return_inverse=True)
    symbols += 1
    # Few enough different symbols fit 16 bits, which numpy sorts several times faster.
    symbols = symbols.astype(np.uint16 if symbols.max() < 2 ** 16 else np.uint32)

    # Each string ends at its last byte, the one before it, and so on.
    ends = (np.cumsum(sizes)[:, None] - np.arange(SYMBOL)).ravel()
    counts = ((sizes[:, None] - np.arange(SYMBOL)) // SYMBOL).ravel()
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(ends - SYMBOL * counts, counts) + SYMBOL * within
    wanted = length // SYMBOL
    result = np.zeros(len(data), bool)
    result[at] = common_prefixes(symbols[at], counts, wanted) >= wanted
    return np.split(result, np.cumsum(sizes)[:-1])
