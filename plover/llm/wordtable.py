"""Per-word results that are computed once and looked up afterwards.

Natural text repeats its words, so work that depends on one word alone (its
hash, token ids or language scores) is done when the word first appears in a
Python worker. A table restarts between texts once it holds ``limit`` words:
memory stays bounded and no result changes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


class WordTable(dict):
    """Maps a word to ``compute(word)``, filled on first use."""

    def __init__(self, compute: Callable[[str], object], limit: int = 250_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, word: str):
        value = self[word] = self.compute(word)
        return value

    def restart_if_full(self) -> None:
        """Call between texts, never while results of one text are being gathered."""
        if len(self) > self.limit:
            self.clear()


class VectorTable(WordTable):
    """Maps a word to the row of ``rows`` that holds its vector."""

    def __init__(self, compute: Callable[[str], np.ndarray], width: int, limit: int = 250_000):
        super().__init__(compute, limit)
        self.rows = np.zeros((1024, width), np.float32)

    def __missing__(self, word: str) -> int:
        at = len(self)
        if at == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[at] = self.compute(word)
        self[word] = at
        return at

    def lookup(self, words: list[str]) -> np.ndarray:
        """The vectors of ``words``, one row each."""
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.rows[at]


_KEPT: dict[object, object] = {}


def kept(key: object, make: Callable[[], object]) -> object:
    """The worker's object for ``key``, made once and reused by its later tasks.

    ``key`` identifies the job run; only the latest object stays in memory.
    """
    if key not in _KEPT:
        while _KEPT:
            _KEPT.pop(next(iter(_KEPT)))
        _KEPT[key] = make()
    return _KEPT[key]


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that a batch of long texts yields results piece by piece."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
