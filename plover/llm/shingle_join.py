"""Near-duplicate documents: an exact join on the Jaccard similarity of word 5-grams.

A document's set holds the 64-bit hashes of its distinct 5-word shingles.

1. Equal sets are one class; only one of them goes on.
2. Two sets that overlap by 80 % share many of their smallest hashes. Each set
   sends that part of itself out, dealt by hash, and learns which of these
   hashes others have too. Most documents share too few and are done.
3. The rest are compared only if they share one of their rarest hashes. This
   splits them into groups that no link crosses.
4. In each group the sets, rarest hashes first, form a prefix tree. A
   depth-first walk carries the overlaps with all other sets, so sets with a
   common beginning share that work, and leaves a branch when the remaining
   length cannot make up the overlap that is missing.

Steps 2 and 3 drop only pairs that cannot reach the similarity, so no link is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import plover
from plover.llm.components import connected_components
from plover.llm.wordtable import WordTable, kept, small_batches
from plover.session import scratch_dir, ship_code
from plover.sources.tables import write_parquet

WORDS = 5
PERCENT = 80
#: Sets of a group that one task compares with as many others.
BLOCK = 1500
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class Shingler:
    """Turns a text into its sorted array of shingle hashes."""

    def __init__(self):
        self.words = WordTable(xxhash.xxh3_64_intdigest)

    def __call__(self, text: str | None) -> np.ndarray:
        self.words.restart_if_full()
        words = (text or "").encode("utf-8").lower().split()
        if len(words) < WORDS:
            return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)] if words else [], np.uint64)
        hashes = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        size = len(words) - WORDS + 1
        out = np.zeros(size, np.uint64)
        for i in range(WORDS):
            out += hashes[i:size + i] * MULTIPLIERS[i]
            out ^= out >> np.uint64(29)
            out *= MULTIPLIERS[WORDS - 1 - i]
        return np.unique(out)


def least_overlap(n):
    """Fewest hashes that a set of ``n`` shares with any set it links to."""
    return -(-n * PERCENT // 100)


def shared_part(n):
    """Among the smallest hashes sent out, how many must be common to a linked pair, by a set's own size."""
    return 1 + n // 10


def sent_part(n):
    """Smallest hashes that a set of ``n`` sends out."""
    return np.minimum(n, n - least_overlap(n) + shared_part(n))


def set_key(shingles: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).astype(np.int64))


SET_SCHEMA = "doc_id long, n_shingles long, set_key long, bucket int, hashes binary, owners binary, owner_keys binary, owner_sizes binary"


def _write_sets(docs: DataFrame, path: str, buckets: int) -> DataFrame:
    """One row per document, and rows of hashes of many sets dealt to buckets."""
    key = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = kept(key, Shingler)
        seen: set[int] = set()
        names = [c.split()[0] for c in SET_SCHEMA.split(", ")]
        for batch in small_batches(batches, 512):
            sizes, keys, parts, owner_keys, owner_sizes = [], [], [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingler(text)
                sizes.append(len(shingles))
                keys.append(set_key(shingles))
                if len(shingles) and keys[-1] not in seen:
                    seen.add(keys[-1])
                    parts.append(shingles[:sent_part(len(shingles))])
                    owner_keys.append(keys[-1])
                    owner_sizes.append(len(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.nulls(len(keys), pa.int32()),
                 *[pa.nulls(len(keys), pa.binary())] * 4], names=names)
            if parts:
                hashes = np.concatenate(parts)
                owners = np.repeat(np.arange(len(parts), dtype=np.uint16), [len(p) for p in parts])
                bucket = (hashes % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                found, starts = np.unique(bucket[order], return_index=True)
                hashes, owners = np.split(hashes[order], starts[1:]), np.split(owners[order], starts[1:])
                n = len(found)
                used = [np.unique(o, return_inverse=True) for o in owners]
                binary = lambda arrays, kind: pa.array([np.asarray(a).astype(kind).tobytes() for a in arrays], pa.binary())
                all_keys, all_sizes = np.array(owner_keys, np.int64), np.array(owner_sizes, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*[pa.nulls(n, pa.int64())] * 3, pa.array(found, pa.int32()), binary(hashes, "<u8"),
                     binary([i for _, i in used], "<u2"), binary([all_keys[u] for u, _ in used], "<i8"),
                     binary([all_sizes[u] for u, _ in used], "<i4")], names=names)

    return write_parquet(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SET_SCHEMA), path)


def _shared_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of whole buckets that at least two sets sent: hash, set, its size, and number of sets."""
    hashes, keys, sizes = [], [], []
    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
            owners = np.frombuffer(row[1], "<u2")
            hashes.append(np.frombuffer(row[0], "<u8"))
            keys.append(np.frombuffer(row[2], "<i8")[owners])
            sizes.append(np.frombuffer(row[3], "<i4")[owners])
    if not hashes:
        return
    hashes, keys, sizes = map(np.concatenate, (hashes, keys, sizes))
    order = np.argsort(hashes)
    run = hashes[order]
    same = run[1:] == run[:-1]
    order = order[np.r_[same, False] | np.r_[False, same]]
    order = order[np.lexsort((keys[order], hashes[order]))]
    hashes, keys, sizes = hashes[order], keys[order], sizes[order]
    first = np.r_[True, (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1])][:len(hashes)]
    hashes, keys, sizes = hashes[first], keys[first], sizes[first]
    _, group, count = np.unique(hashes, return_inverse=True, return_counts=True)
    count = count[group]
    many = count > 1
    columns = [hashes[many].view(np.int64), keys[many], sizes[many].astype(np.int64), count[many]]
    for start in range(0, int(many.sum()), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[start:start + 100_000]) for c in columns],
                                         names=["hash", "set_key", "n", "sets"])


def _groups(shared: DataFrame) -> DataFrame:
    """Sets that may have a partner and the group they are compared in: ``set_key``, ``component``."""
    required = F.lit(1) + F.floor(F.ceil(F.col("n") * PERCENT / 100) / 10)
    rarest = F.slice(F.array_sort("found"), F.lit(1), (F.size("found") - F.col("required") + 1).cast("int"))
    listed = (shared.groupBy("set_key", "n").agg(F.collect_list(F.struct("sets", "hash")).alias("found"))
                    .withColumn("required", required).where(F.size("found") >= F.col("required"))
                    .select("set_key", F.explode(rarest).alias("x")).select("set_key", F.col("x.hash").alias("hash")))
    listed = write_parquet(listed, f"{scratch_dir(shared.sparkSession, 'shingles')}/rarest")
    first = listed.groupBy("hash").agg(F.min("set_key").alias("first"))
    return connected_components(listed.join(first, "hash").select("set_key", "first")).withColumnRenamed("node", "set_key")


def link_sets(sets: list[np.ndarray], split: int = 0) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs of similarity 0.8 or more do.

    ``sets`` are sorted arrays without repeats. With ``split``, only the first
    ``split`` sets are compared with the later ones.
    """
    sizes = np.array([len(s) for s in sets])
    _, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    ranked = rank[inverse]
    owner = np.repeat(np.arange(len(sets)), sizes)
    candidates = owner >= split
    by_rank = np.lexsort((owner[candidates], ranked[candidates]))
    holders = owner[candidates][by_rank]
    bounds = np.searchsorted(ranked[candidates][by_rank], np.arange(len(counts) + 1))
    paths = [np.sort(p) for p in np.split(ranked, np.cumsum(sizes)[:-1])]
    walk = sorted(range(split or len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())

    def overlaps_of(path: np.ndarray) -> np.ndarray:
        starts, lengths = bounds[path], bounds[path + 1] - bounds[path]
        at = np.repeat(starts - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
        return np.bincount(holders[at], minlength=len(sets))

    def common(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        return int(differ[0]) if len(differ) else n

    label = np.arange(len(sets))
    links = []
    stack = [(0, np.zeros(len(sets), np.int64))]
    for place, i in enumerate(walk):
        path = paths[i]
        branch = common(path, paths[walk[place + 1]]) if place + 1 < len(walk) else 0
        required = -(-PERCENT * (len(path) + sizes) // (100 + PERCENT))
        depth, overlap = stack[-1]
        for stop in sorted({branch, len(path) - least_overlap(len(path)) + 1, len(path)}):
            if stop > depth:
                overlap, depth = overlap + overlaps_of(path[depth:stop]), stop
                if stop == branch:
                    stack.append((depth, overlap))
            possible = overlap + np.minimum(len(path) - depth, sizes - overlap) >= required
            possible[i] = False
            if depth > branch and not possible.any():
                break
        else:
            partners = np.flatnonzero(possible & (overlap >= required))
            for other in np.unique(label[partners]):
                if other != label[i]:
                    links.append((i, int(partners[label[partners] == other][0])))
                    label[label == other] = label[i]
        while stack[-1][0] > branch:
            stack.pop()
    return links


def _compare(table: pa.Table) -> pa.Table:
    """Links within one block of a group, or between two blocks."""
    order = np.argsort(table["block"].to_numpy(), kind="stable")
    block = table["block"].to_numpy()[order]
    keys = table["set_key"].to_numpy()[order]
    held = table["shingles"].to_pylist()
    sets = [np.frombuffer(held[i], "<u8") for i in order]
    split = int((block == block[0]).sum()) if table["first"][0].as_py() != table["second"][0].as_py() else 0
    links = link_sets(sets, split) if split < len(sets) else []
    return pa.table({"a": pa.array([keys[i] for i, _ in links], pa.int64()), "b": pa.array([keys[j] for _, j in links], pa.int64())})


def _links(docs: DataFrame, groups: DataFrame, chosen: DataFrame) -> DataFrame:
    """Compare the sets of each group, read again from one document per set."""
    key = uuid.uuid4().hex

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = kept(key, Shingler)
        for batch in small_batches(batches):
            sets = [shingler(t) for t in batch.column(3).to_pylist()]
            same = pa.array([set_key(s) == k for s, k in zip(sets, batch.column(0).to_pylist())])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["set_key", "component", "blocks", "shingles"]).filter(same)

    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    wanted = groups.join(sizes, "component").join(chosen, "set_key").select("doc_id", "set_key", "component", "blocks")
    sets = (docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
                .select("set_key", "component", "blocks", "text")
                .mapInArrow(shingle, "set_key long, component long, blocks int, shingles binary"))
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    dealt = (sets.withColumn("block", block)
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                 .select("component", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                         "block", "set_key", "shingles"))
    return dealt.groupBy("component", "first", "second").applyInArrow(_compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, n_shingles, component_id``.

    Texts are lower-cased (A to Z) and split at ASCII white space. Two
    documents link when their shingle sets have a Jaccard similarity of at
    least 0.8; ``component_id`` is the smallest ``doc_id`` reachable by links,
    itself included. A text of fewer than five words is one shingle. Null and
    empty texts have no shingles and link with nothing. Rows that repeat a
    ``doc_id`` are judged by their own texts.
    """
    spark = docs.sparkSession
    ship_code(spark, plover)
    folder = scratch_dir(spark, "shingles")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = _write_sets(docs, f"{folder}/sets", 4 * parts)
    members = stored.where("set_key IS NOT NULL").select("doc_id", "n_shingles", "set_key")
    shared = (stored.where("bucket IS NOT NULL").select("bucket", "hashes", "owners", "owner_keys", "owner_sizes")
                    .repartition(parts, "bucket").drop("bucket")
                    .mapInArrow(_shared_hashes, "hash long, set_key long, n long, sets long"))
    groups = write_parquet(_groups(shared), f"{folder}/groups")
    chosen = members.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    links = write_parquet(_links(docs, groups, chosen), f"{folder}/links")
    linked = connected_components(links).withColumnRenamed("node", "set_key")
    classes = chosen.join(linked, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(smallest, "component").select("set_key", "component_id")
    empty: Column = F.col("n_shingles") == 0
    return (members.join(named, "set_key", "left")
                   .select("doc_id", "n_shingles", F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
