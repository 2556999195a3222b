"""Suffix arrays by induced sorting, in whole-bucket steps of NumPy."""

from __future__ import annotations

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of the bytes ``data``, ordered by at least their first ``depth`` bytes.

    A suffix is small when it precedes the next one. The leftmost small suffix
    of each run is sorted first, by naming the substrings between these
    positions and then pairs of names until they cover ``depth`` bytes. The
    order of all others follows from theirs in two passes over the buckets of
    equal first bytes.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    text = np.append(data.astype(np.int16) + 1, np.int16(0))
    step = np.sign(np.diff(text))
    change = np.where(step != 0, np.arange(len(step)), len(step))
    small = np.append(step[np.minimum.accumulate(change[::-1])[::-1]] > 0, True)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    by_byte = leftmost[np.argsort(text[leftmost], kind="stable")]
    roughly = _induce(text, small, by_byte)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    ordered = roughly[is_leftmost[roughly]]
    names = _names(text, leftmost, ordered)
    reach = 1
    while reach * 2 < depth + 2 and names.max() + 1 < len(names):
        following = np.append(names[reach:], np.zeros(min(reach, len(names)), np.int64) - 1)[:len(names)]
        names = np.unique(names * (len(names) + 1) + following + 1, return_inverse=True)[1]
        reach *= 2
    return _induce(text, small, leftmost[np.argsort(names, kind="stable")])[1:]


def _names(text: np.ndarray, leftmost: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Numbers in text order for the substrings from each position of ``leftmost`` to the next, equal for equal ones."""
    ends = np.append(leftmost[1:], len(text) - 1)
    powers = np.cumprod(np.full(len(text), MULTIPLIER))
    sums = np.append(np.uint64(0), np.cumsum((text.astype(np.uint64) + np.uint64(7)) * powers))
    digest = (sums[ends + 1] - sums[leftmost]) * np.cumprod(np.full(len(text), INVERSE))[leftmost]
    at = np.searchsorted(leftmost, ordered)
    length = (ends - leftmost)[at]
    differs = (digest[at][1:] != digest[at][:-1]) | (length[1:] != length[:-1])
    names = np.empty(len(leftmost), np.int64)
    names[at] = np.append(0, np.cumsum(differs))
    return names


def _induce(text: np.ndarray, small: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes, given that of the leftmost small ones."""
    counts = np.bincount(text, minlength=257)
    ends = np.cumsum(counts)
    heads = ends - counts
    order = np.full(len(text), -1, np.int64)
    order[0] = len(text) - 1
    first = text[leftmost]
    bounds = np.searchsorted(first, np.arange(258))
    present = np.flatnonzero(counts)

    def place(sources: np.ndarray, kind: bool, free: np.ndarray, way: int) -> None:
        """Put the predecessors of ``sources`` that are of this kind next in their buckets."""
        before = sources[sources > 0] - 1
        before = before[small[before] == kind]
        letters = text[before]
        turn = np.argsort(letters, kind="stable")
        letters, before = letters[turn], before[turn]
        within = np.arange(len(letters)) - np.searchsorted(letters, letters)
        order[free[letters] + way * within] = before
        free += way * np.bincount(letters, minlength=257)

    filled = heads.copy()
    for c in present:
        done = heads[c] if c else filled[c]
        while done < filled[c]:
            queue, done = order[done:filled[c]], filled[c]
            place(queue, False, filled, 1)
        place(leftmost[bounds[c]:bounds[c + 1]], False, filled, 1)
    free = ends - 1
    for c in present[::-1]:
        done = ends[c] - 1
        while done > free[c]:
            queue, done = order[free[c] + 1:done + 1][::-1], free[c]
            place(queue, True, free, -1)
        place(order[heads[c]:filled[c]][::-1], True, free, -1)
    order[0] = len(text) - 1
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix start in text order: the bytes it shares with the suffix before it in ``order``, counted up to ``depth``.

    ``depth`` is at least 8, and all of ``order`` have as many bytes left.
    """
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    packed = np.zeros(len(words), np.uint64)
    for i in range(8):
        packed = packed << np.uint64(8) | words[:, i]
    sizes = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    out = np.zeros(len(data), np.int64)
    left, right = order[:-1], order[1:]
    for offset in [*range(0, depth - 7, 8), depth - 8]:
        differs = packed[left + offset] ^ packed[right + offset]
        ends = differs != 0
        out[right[ends]] = offset + 8 - np.searchsorted(sizes, differs[ends], side="right")
        left, right = left[~ends], right[~ends]
    out[right] = depth
    return out
