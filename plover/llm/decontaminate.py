"""Benchmark passages in training documents, found despite small edits.

A passage of m characters that survives with at most e edits keeps one of any
e + 1 pieces of it unchanged. So every benchmark item is cut into e + 1
pieces, an Aho-Corasick scan finds the pieces in each document, and Myers'
bit-parallel edit distance decides at each hit. Letters by which a word goes on
past the passage count as edits. Texts are compared in lower case with single
spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import plover
from plover.llm.wordtable import small_batches
from plover.session import ship_code


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def pieces(length: int, errors: int) -> list[tuple[int, int]]:
    """Start and end of ``errors + 1`` nearly equal pieces of a text of ``length``."""
    cuts = [length * i // (errors + 1) for i in range(errors + 2)]
    return list(zip(cuts, cuts[1:]))


def overhang(text: str, start: int, end: int, most: int) -> int:
    """Letters by which words of ``text`` go on before ``start`` and after ``end``, counted up to ``most`` on each side."""
    left, right = start, end
    while left and start - left < most and text[left - 1].isalnum() and text[left].isalnum():
        left -= 1
    while right < len(text) and right - end < most and text[right - 1].isalnum() and text[right].isalnum():
        right += 1
    return start - left + right - end


class Pattern:
    """One passage, prepared for searching within an edit budget."""

    def __init__(self, text: str, errors: int):
        self.text, self.errors = text, errors
        self.masks: dict[str, int] = {}
        for i, c in enumerate(text):
            self.masks[c] = self.masks.get(c, 0) | 1 << i

    def search(self, text: str) -> tuple[int, int] | None:
        """Smallest edit distance to a substring of ``text`` and where it first ends, if within the budget.

        The columns of the edit matrix are two bit vectors of vertical steps
        (up and down); one pass over ``text`` updates them.
        """
        m = len(self.text)
        full, top = (1 << m) - 1, 1 << (m - 1)
        up, down, distance = full, 0, m
        best = (m, 0)
        for end, c in enumerate(text, 1):
            same = self.masks.get(c, 0) | down
            level = ((same & up) + up ^ up | same) & full
            right_down = up & level
            right_up = down | full & ~(up | level)
            if right_up & top:
                distance += 1
            elif right_down & top:
                distance -= 1
            right_up = right_up << 1 & full
            down = right_up & level
            up = right_down << 1 & full | full & ~(right_up | level)
            if distance < best[0]:
                best = (distance, end)
                if not distance:
                    break
        return best if best[0] <= self.errors else None


class PassageFinder:
    """All passages of one block of benchmark items, searched at once."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.patterns: list[tuple[int, Pattern, Pattern]] = []
        self.automaton = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for item_id, raw in items:
            text = normalise(raw)
            if not text:
                continue
            errors = int(len(text) * error_rate)
            for start, end in pieces(len(text), errors):
                places.setdefault(text[start:end], []).append((len(self.patterns), start))
            self.patterns.append((item_id, Pattern(text, errors), Pattern(text[::-1], errors)))
        for piece, at in places.items():
            self.automaton.add_word(piece, (len(piece), at))
        if places:
            self.automaton.make_automaton()

    def find(self, raw: str | None) -> list[tuple[int, int, str]]:
        """(item_id, edit distance, passage as found) for each item in the text: its closest occurrence."""
        if not self.patterns or not raw:
            return []
        text = normalise(raw)
        tried: set[tuple[int, int]] = set()
        found: dict[int, tuple[int, int, str]] = {}
        for last, (length, places) in self.automaton.iter(text):
            for which, offset in places:
                item_id, pattern, backwards = self.patterns[which]
                start = last + 1 - length - offset
                slack = pattern.errors
                if found.get(which, (1,))[0] == 0 or (which, start) in tried:
                    continue
                tried.add((which, start))
                begin = max(0, start - slack)
                window = text[begin:start + len(pattern.text) + slack]
                hit = pattern.search(window)
                if hit and hit[0] < found.get(which, (slack + 1,))[0]:
                    distance, end = hit
                    first = end - backwards.search(window[:end][::-1])[1]
                    distance += overhang(text, begin + first, begin + end, slack + 1)
                    if distance < found.get(which, (slack + 1,))[0]:
                        found[which] = (distance, item_id, window[first:end])
        return sorted((item_id, distance, passage) for distance, item_id, passage in found.values())


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", error_rate: float = 0.05,
                  block_chars: int = 4_000_000) -> DataFrame:
    """One row per document and benchmark item found in it: ``key, item_id, distance, passage``.

    ``docs`` needs ``key`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``. An item counts as found when some part of the document is
    within ``error_rate`` edits per character of it, rounded down; the closest
    occurrence is reported. Items too short for an edit must therefore stand in
    the document unchanged and as whole words. Null and empty texts hold nothing.
    Repeated rows are reported once each.

    The benchmark is broadcast in blocks of at most about ``block_chars``
    characters, each searched in one pass over all documents.
    """
    ship_code(docs.sparkSession, plover)
    schema = docs.limit(0).select(F.col(key), F.lit(0).cast("long").alias("item_id"), F.lit(0).alias("distance"),
                                  F.lit("").alias("passage")).schema
    parts = [_search_block(docs.select(key, "text"), items, schema, error_rate) for items in _blocks(benchmark, block_chars)]
    return reduce(DataFrame.unionAll, parts)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05,
                      block_chars: int = 4_000_000) -> DataFrame:
    """The rows of ``docs`` in which ``find_passages`` finds nothing, with all their columns and no shuffle."""
    ship_code(docs.sparkSession, plover)
    for items in _blocks(benchmark, block_chars):
        docs = _clean_rows(docs, items, error_rate)
    return docs


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in lists of about ``block_chars`` characters; at least one list."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)).alias("n")).first().n
    blocks = max(1, -(-int(total) // block_chars))
    for block in range(blocks):
        yield [(r.item_id, r.text) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]


def _clean_rows(docs: DataFrame, items: list[tuple[int, str]], error_rate: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(shared.value, error_rate)
        for batch in small_batches(batches):
            yield batch.filter(pa.array([not finder.find(text) for text in batch.column(at).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def _search_block(docs: DataFrame, items: list[tuple[int, str]], schema, error_rate: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PassageFinder(shared.value, error_rate)
        for batch in small_batches(batches):
            rows = [(i, *hit) for i, text in enumerate(batch.column(1).to_pylist()) for hit in finder.find(text)]
            at = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.int32()), pa.array([r[3] for r in rows], pa.string())],
                names=schema.names)

    return docs.mapInArrow(search, schema)
