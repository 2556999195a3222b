"""Long byte strings that repeat anywhere in a corpus, found exactly.

Every window of ``LENGTH`` bytes is anchored at the smallest hash of the short
byte groups in it, so equal windows have equal anchors, wherever they are.
Neighbouring windows with one anchor form a segment.

1. Anchors are dealt by hash, each with a hash of its segment. Those that occur
   once cannot repeat and go. Of equal segments all but the earliest are
   repeats already, and if an anchor has no others, there is nothing to compare.
2. Each task cuts the other segments out of their texts. Those of an anchor
   with many different segments are compared window by window, by a 128-bit
   hash, so a passage in many different surroundings is dealt over all shards.
3. What is left is dealt by anchor or window hash. Each shard sorts the
   suffixes of its segments by induced sorting; windows that share ``LENGTH``
   bytes with their neighbour in that order are equal, and all but the first
   in the corpus are repeats.
4. Each document removes the bytes that its repeated windows cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import plover
from plover.llm.suffixes import common_prefixes, suffix_array
from plover.llm.wordtable import small_batches
from plover.session import ship_code

LENGTH = 100
GROUP = 32
#: Longest piece of a text that is anchored at once; pieces overlap by a window.
PIECE = 1 << 22
#: Stands for a null ``doc_id``, before all others.
NO_ID = -1 << 63
#: Different segments with one anchor from which their windows are dealt one by one.
COMMON = 1000
#: Marks the start of a segment with a common anchor; texts are shorter than this.
MARK = np.uint32(1 << 31)
#: Segments and windows that a task compares before it sends them on.
HELD = 100_000
#: Bytes of a window's hash. Segments are longer.
HASH = 16


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each ``GROUP`` bytes, doubling the covered length."""
    out = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    covered = 1
    while covered < GROUP:
        out = (out[:-covered] ^ out[:-covered] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + out[covered:]
        covered *= 2
    return (out ^ out >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)


def segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window start, number of windows and a hash of all bytes of each segment of a text."""
    found = []
    for begin in range(0, max(1, len(data) - LENGTH + 1), PIECE):
        piece = data[begin:begin + PIECE + LENGTH - 1]
        if len(piece) < LENGTH:
            continue
        hashes = _hashes(piece)
        low = np.uint64((1 << 23) - 1)
        least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
        width = LENGTH - GROUP + 1
        covered = 1
        while covered * 2 <= width:
            least = np.minimum(least[:-covered], least[covered:])
            covered *= 2
        least = np.minimum(least[:len(piece) - LENGTH + 1], least[width - covered:])
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        anchors = hashes[(least[starts] & low).astype(np.int64)]
        counts = np.diff(np.append(starts, len(least)))
        last = counts + LENGTH - 1 - GROUP
        names = last.astype(np.uint64)
        # A segment has at most ``width`` windows, so these groups cover it.
        for offset in range(0, LENGTH + width - 1, GROUP):
            names = (names ^ names >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + hashes[starts + np.minimum(offset, last)]
        found.append((anchors, starts + begin, counts, names))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(map(np.concatenate, zip(*found)))


def _pack(numbers: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of each number, all first bytes first, so that small numbers compress well."""
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _unpack(data: bytes, size: int) -> np.ndarray:
    out = np.zeros((len(data) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return out.view("<i8")[:, 0]


#: Bytes sent of each anchor (its bucket tells more of it), segment hash, start, owner, document and text hash.
SIZES = {"anchors": 5, "names": 8, "starts": 4, "owners": 2, "docs": 8, "digests": 8}


def _anchors(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            parts = [segments(np.frombuffer((t or "").encode("utf-8"), np.uint8)) for t in batch.column(2).to_pylist()]
            anchors, starts, _, names = map(np.concatenate, zip(*parts))
            owners = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
            bucket = ((anchors >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            found, cuts = np.unique(bucket[order], return_index=True)
            ids = batch.column(0).fill_null(NO_ID).to_numpy(), batch.column(1).to_numpy()
            columns = {name: [] for name in SIZES}
            for at in np.split(order, cuts[1:]) if len(found) else []:
                used, owner = np.unique(owners[at], return_inverse=True)
                for (name, size), numbers in zip(SIZES.items(), (anchors[at], names[at], starts[at], owner, ids[0][used], ids[1][used])):
                    columns[name].append(_pack(numbers, size))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *[pa.array(c, pa.binary()) for c in columns.values()]],
                                             names=["bucket", *columns])
    return run


def _repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the segments whose anchor occurs at least twice in the corpus.

    A segment that equals an earlier one is a repeat: its start goes to
    ``again``. The earliest of each kind goes to ``start`` if its anchor has
    other kinds too, with ``MARK`` if there are many.
    """
    parts = []
    for batch in batches:
        for bucket, *packed in zip(*(c.to_pylist() for c in batch.columns)):
            anchors, names, starts, owners, docs, digests = map(_unpack, packed, SIZES.values())
            parts.append((anchors | bucket << 40, names, docs[owners], digests[owners], starts))
    if not parts:
        return
    columns = [np.concatenate(c) for c in zip(*parts)]
    del parts
    order = np.lexsort(columns[::-1])
    anchors, names, docs, digests, starts = columns = [c[order] for c in columns]
    changes = [np.append(True, c[1:] != c[:-1]) for c in columns]
    new_anchor = changes[0]
    new_kind = new_anchor | changes[1]
    kinds = np.bincount(np.cumsum(new_anchor) - 1, new_kind)[np.cumsum(new_anchor) - 1]
    heads = np.flatnonzero(new_kind)[np.cumsum(new_kind) - 1]
    # Rows that repeat both id and text have their segments in the same places.
    again = np.logical_or.reduce([c != c[heads] for c in (docs, digests, starts)]) & np.logical_or.reduce(changes)
    sent = np.flatnonzero(again | new_kind & (kinds > 1))
    sent = sent[np.lexsort((digests[sent], docs[sent]))]
    marked = starts.astype("<u4") | np.where(kinds >= COMMON, MARK, np.uint32(0))
    for i in range(0, len(sent), 100_000):
        some = sent[i:i + 100_000]
        first = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4), len(some), [None, pa.py_buffer(marked[some].tobytes())]).cast(pa.binary())
        repeat = pa.array(again[some])
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[some]), pa.array(digests[some]), pc.if_else(repeat, pa.scalar(None, pa.binary()), first),
             pc.if_else(repeat, pa.array(starts[some].astype(np.int32)), pa.scalar(None, pa.int32()))],
            names=["doc", "digest", "start", "again"])


class Earliest:
    """The earliest place of each segment or window seen, and the byte runs of all later ones."""

    def __init__(self):
        self.places: dict[bytes, tuple[int, int, int, int]] = {}
        self.whole: dict[bytes, tuple[int, int, int]] = {}
        self.runs: list[list[int]] = []

    def _repeat(self, doc: int, digest: int, begin: int, end: int) -> None:
        last = self.runs[-1] if self.runs else None
        if last and last[0] == doc and last[1] == digest and last[2] <= begin <= last[3]:
            last[3] = max(last[3], end)
        else:
            self.runs.append([doc, digest, begin, end])

    def add(self, key: int, data: bytes, size: int, place: tuple[int, int, int]) -> None:
        """Take in ``size`` bytes at ``place`` (document, digest, start) that ``data`` stands for."""
        kept = self.places.get(data)
        if kept is None or place < kept[:3]:
            self.places[data] = (*place, key)
            place = kept and kept[:3]
        elif place == kept[:3]:
            return
        if place:
            self._repeat(*place, place[2] + size)

    def add_windows(self, data: bytes, place: tuple[int, int, int]) -> None:
        """Take in each window of a segment, unless an earlier segment is equal."""
        kept = self.whole.get(data)
        if kept is not None and kept <= place:
            if kept < place:
                self._repeat(*place, place[2] + len(data))
            return
        self.whole[data] = place
        doc, digest, start = place
        for i in range(len(data) - LENGTH + 1):
            name = hashlib.blake2b(data[i:i + LENGTH], digest_size=HASH).digest()
            self.add(int.from_bytes(name[:8], "little", signed=True), name, LENGTH, (doc, digest, start + i))

    def rows(self) -> pa.RecordBatch:
        """The earliest places with their bytes, and the later runs without, dealt by document."""
        rows = [(key, doc, digest, start, None, data) for data, (doc, digest, start, key) in self.places.items()]
        rows += [(doc ^ begin, doc, digest, begin, end, None) for doc, digest, begin, end in self.runs]
        columns = zip(*rows) if rows else [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i == 5 else pa.int64()) for i, c in enumerate(columns)],
                                          names=["key", "doc", "digest", "start", "end", "bytes"])


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut out the segments to compare, and join those known as repeats into runs.

    The columns are document, text hash, text, packed starts to compare and,
    if there are any, starts of repeats.
    """
    held = Earliest()
    for batch in small_batches(batches, 64):
        for doc, digest, text, found, *again in zip(*(c.to_pylist() for c in batch.columns)):
            data = text.encode("utf-8")
            anchors, starts, counts, _ = segments(np.frombuffer(data, np.uint8))
            for repeats in again:
                known = np.isin(starts, repeats)
                begins, ends = starts[known], (starts + counts + LENGTH - 1)[known]
                apart = np.flatnonzero(begins[1:] > ends[:-1]) + 1
                if len(begins):
                    held.runs += [[doc, digest, *run] for run in zip(begins[np.append(0, apart)].tolist(), ends[np.append(apart - 1, -1)].tolist())]
            found = np.frombuffer(b"".join(found), "<u4")
            wanted = np.isin(starts, found & ~MARK)
            common = np.isin(starts[wanted], found[found >= MARK] & ~MARK)
            for anchor, start, count, many in zip(anchors[wanted].view(np.int64).tolist(), starts[wanted].tolist(),
                                                  counts[wanted].tolist(), common.tolist()):
                segment = data[start:start + count + LENGTH - 1]
                if many:
                    held.add_windows(segment, (doc, digest, start))
                else:
                    held.add(anchor, segment, len(segment), (doc, digest, start))
                if len(held.places) + len(held.whole) + len(held.runs) >= HELD:
                    yield held.rows()
                    held = Earliest()
    yield held.rows()


def repeated_windows(docs: np.ndarray, digests: np.ndarray, starts: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment number, begin and end of the byte runs covered by windows that also start earlier in some segment."""
    order = np.lexsort((starts, digests, docs))
    seen: dict[bytes, tuple] = {}
    first, again = [], []
    for i, *place in zip(order.tolist(), docs[order].tolist(), digests[order].tolist(), starts[order].tolist()):
        earliest = seen.setdefault(texts[i], place)
        if earliest is place:
            first.append(i)
        elif earliest != place:
            again.append(i)
    first, again = np.array(first, np.int64), np.array(again, np.int64)
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts[i] for i in first), np.uint8)
    ends = np.cumsum(sizes[first])
    begins = ends - sizes[first]
    place = np.arange(len(data))
    segment = np.repeat(np.arange(len(first)), sizes[first])
    valid = place + LENGTH <= ends[segment]
    suffixes = suffix_array(data, LENGTH)
    suffixes = suffixes[valid[suffixes]]
    same = common_prefixes(data, suffixes, LENGTH)[suffixes] == LENGTH
    heads = np.flatnonzero(~same)
    earliest = np.minimum.reduceat(suffixes, heads)
    repeat = np.zeros(len(data) + 1, bool)
    repeat[suffixes] = suffixes != np.repeat(earliest, np.diff(np.append(heads, len(suffixes))))
    edge = np.append(-1, segment)
    opens = np.flatnonzero(repeat[:-1] & ~(np.append(False, repeat[:-2]) & (edge[1:] == edge[:-1])))
    closes = np.flatnonzero(repeat[:-1] & ~repeat[1:])
    of = segment[opens]
    return (np.concatenate([first[of], again]),
            np.concatenate([opens - begins[of] + starts[first[of]], starts[again]]),
            np.concatenate([closes - begins[of] + starts[first[of]] + LENGTH, starts[again] + sizes[again]]))


def repeated_hashes(docs: np.ndarray, digests: np.ndarray, starts: np.ndarray, hashes: list[bytes]) -> np.ndarray:
    """Numbers of the windows whose hash also stands at an earlier place."""
    low, high = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2).T
    order = np.lexsort((starts, digests, docs, high, low))
    equal = lambda *columns: np.logical_and.reduce([c[order][1:] == c[order][:-1] for c in columns])
    return order[1:][equal(low, high) & ~equal(docs, digests, starts)]


def _spans(docs: np.ndarray, digests: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(docs), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[i:i + 100_000]) for c in (docs, digests, begin, end)],
                                         names=["doc", "digest", "begin", "end"])


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [], []
    for batch in batches:
        size = pc.binary_length(batch.column(5))
        runs = batch.filter(pc.is_null(size))
        yield from _spans(*(runs.column(i).to_numpy() for i in (1, 2, 3, 4)))
        for table, of_kind in zip(kinds, (pc.equal(size, HASH), pc.greater(size, HASH))):
            rows = batch.filter(of_kind)
            if rows.num_rows:
                table.append(([rows.column(i).to_numpy() for i in (1, 2, 3)], rows.column(5).to_pylist()))
    for table, hashed in zip(kinds, (True, False)):
        if table:
            docs, digests, starts = map(np.concatenate, zip(*(places for places, _ in table)))
            data = [d for _, some in table for d in some]
            if hashed:
                at = repeated_hashes(docs, digests, starts, data)
                begin, end = starts[at], starts[at] + LENGTH
            else:
                at, begin, end = repeated_windows(docs, digests, starts, data)
            yield from _spans(docs[at], digests[at], begin, end)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = []
        for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            data, merged = (text or "").encode("utf-8"), []
            for s in sorted((s["begin"], s["end"]) for s in spans or []):
                if merged and s[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s[1])
                else:
                    merged.append([*s])
            cuts = [0, *(x for s in merged for x in s), len(data)]
            rows.append((doc_id, len(data), sum(b - a for a, b in merged), len(merged),
                         b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if i == 4 else pa.int64()) for i, c in enumerate(zip(*rows))],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier in the corpus.

    ``docs`` has ``doc_id`` and ``text``; earlier means a smaller ``doc_id``
    (null first) or an earlier place in the same document. Returns ``doc_id,
    n_bytes, n_removed, n_spans, kept`` (the remaining bytes), one row per row
    of ``docs``. Null and empty texts, and those under 100 bytes, lose nothing.
    Rows that repeat both id and text count as one document; other rows with
    one id are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    ship_code(spark, plover)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    doc_id = F.col("doc_id").cast("long")
    packed = (docs.where(F.octet_length("text") >= LENGTH).select(doc_id.alias("doc"), F.xxhash64("text").alias("digest"), "text")
                  .mapInArrow(_anchors(parts), ", ".join(["bucket int", *[f"{name} binary" for name in SIZES]])))
    shared = (packed.repartitionById(parts, "bucket").mapInArrow(_repeated_anchors, "doc long, digest long, start binary, again int")
                    .groupBy("doc", "digest").agg(F.collect_list("start").alias("found"), F.collect_list("again").alias("again")))
    # Both joins read these same columns, so Spark shuffles the texts once.
    keyed = docs.select(F.coalesce(doc_id, F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("digest"), "text")
    spans = (keyed.join(shared, ["doc", "digest"]).select("doc", "digest", "text", "found", "again")
                  .mapInArrow(_cut_segments, "key long, doc long, digest long, start long, end long, bytes binary")
                  .repartition(parts, "key").mapInArrow(_shard, "doc long, digest long, begin long, end long")
                  .groupBy("doc", "digest").agg(F.collect_set(F.struct("begin", "end")).alias("spans")))
    return (keyed.join(spans, ["doc", "digest"], "left").select("doc", "text", "spans")
                 .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
                 .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))
