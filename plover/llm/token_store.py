"""Token ids on disk: byte planes compressed apart, with an index.

The store is a Parquet table of chunks. A chunk holds whole documents in
ascending ``doc_id`` order; its ids are cut into blocks of ``BLOCK`` ids, and
each block is transposed into four byte planes (all lowest bytes, then all
second bytes, ...), each compressed with zstandard. High bytes of token ids are
nearly constant, so their planes almost vanish. The chunk's index gives the id
and length of each document in it. Spark commits the files, so a lost executor
leaves no half-written chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import plover
from plover.llm.bpe import chunks, read_tokenizer
from plover.llm.wordtable import WordTable, kept, small_batches
from plover.session import ship_code

BLOCK = 1 << 16
#: New pieces in one call of the tokenizer; larger calls take longer per piece.
TOGETHER = 300
SCHEMA = ("part int, chunk int, n_ids long, docs array<struct<doc_id:bigint,n_ids:bigint>>, "
          "blocks array<struct<n_ids:int,planes:array<binary>>>")
ARROW_SCHEMA = pa.schema([
    ("part", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()),
    ("docs", pa.list_(pa.struct([("doc_id", pa.int64()), ("n_ids", pa.int64())]))),
    ("blocks", pa.list_(pa.struct([("n_ids", pa.int32()), ("planes", pa.list_(pa.binary()))])))])


def pack(ids: np.ndarray) -> list[bytes]:
    """The four compressed byte planes of 32-bit ids."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    compressor = zstandard.ZstdCompressor(level=3)
    return [compressor.compress(plane.tobytes()) for plane in planes]


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids that ``pack`` was given."""
    reader = zstandard.ZstdDecompressor()
    return np.stack([np.frombuffer(reader.decompress(p), np.uint8) for p in planes], axis=1).reshape(-1).view("<u4")


class TokenTable(WordTable):
    """Token ids of text pieces without white space, as little-endian 32-bit integers.

    White space never joins two tokens, so a piece has the same ids wherever it
    stands; each is tokenized once per worker.
    """

    def __init__(self, source: str, limit: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        super().__init__(lambda piece: self.encode([piece])[0], limit)

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece from one tokenizer call on all of them, cut where the next piece starts."""
        coded = self.tokenizer.encode(" ".join(pieces), add_special_tokens=False)
        ids = np.array(coded.ids, "<u4")
        starts = np.fromiter((start for start, _ in coded.offsets), np.int64, len(ids))
        piece_ends = np.cumsum([len(piece) + 1 for piece in pieces])
        cuts = [0, *np.searchsorted(starts, piece_ends).tolist()]
        return [ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]

    def ids_of(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts; null and empty texts have none. Their new pieces are tokenized together."""
        self.restart_if_full()
        cut = [chunks(text) for text in texts]
        known = [list(map(self.get, pieces)) for pieces in cut]
        short = [i for i, ids in enumerate(known) if None in ids]
        new = list(dict.fromkeys(piece for i in short for piece, ids in zip(cut[i], known[i]) if ids is None))
        for start in range(0, len(new), TOGETHER):
            some = new[start:start + TOGETHER]
            self.update(zip(some, self.encode(some)))
        for i in short:
            known[i] = map(self.__getitem__, cut[i])
        return list(map(b"".join, known))


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Tokenize ``doc_id, text`` and write a token store to the new folder ``path``.

    Each document's ids end with ``end_id``; null and empty texts have only
    that. Rows are in ascending order of ``doc_id`` (null first), repeated ids
    by a hash of their text.
    """
    spark = docs.sparkSession
    ship_code(spark, plover)
    shared = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer_path))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = kept(path, lambda: TokenTable(shared.value))
        part, chunk = TaskContext.get().partitionId(), 0
        held: list[bytes] = []
        index: list[dict] = []
        end = np.array([end_id], "<u4").tobytes()

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            blocks = [{"n_ids": len(b), "planes": pack(b)} for b in (ids[i:i + BLOCK] for i in range(0, len(ids), BLOCK))]
            row = {"part": part, "chunk": chunk, "n_ids": len(ids), "docs": index, "blocks": blocks}
            return pa.RecordBatch.from_pylist([row], ARROW_SCHEMA)

        size = 0
        for batch in small_batches(batches):
            doc_ids, texts = (c.to_pylist() for c in batch.columns)
            for doc_id, ids in zip(doc_ids, tokens.ids_of(texts)):
                ids += end
                held.append(ids)
                index.append({"doc_id": doc_id, "n_ids": len(ids) // 4})
                size += len(ids) // 4
                if size >= BLOCK:
                    yield close()
                    held, index, size, chunk = [], [], 0, chunk + 1
        if index:
            yield close()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select("doc_id", "text").repartitionByRange(parts, *order).sortWithinPartitions(*order)
         .mapInArrow(write, SCHEMA).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` is binary, little-endian unsigned 32-bit integers. Only the small
    chunk index is summed to place the chunks.
    """
    ship_code(spark, plover)
    store = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = store.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (store.select("part", "chunk", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("chunk_start"))
                   .join(parts, "part").select("part", "chunk", (F.col("part_start") + F.col("chunk_start")).alias("start")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            row = batch.to_pylist()[0]
            ids = np.concatenate([unpack(b["planes"]) for b in row["blocks"]])
            lengths = np.array([d["n_ids"] for d in row["docs"]], np.int64)
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array([d["doc_id"] for d in row["docs"]], pa.int64()), pa.array(row["start"] + ends - lengths, pa.int64()),
                 pa.array([ids[e - n:e].tobytes() for e, n in zip(ends, lengths)], pa.binary())], names=["doc_id", "start", "ids"])

    return (store.select("part", "chunk", "docs", "blocks").join(starts, ["part", "chunk"])
                 .mapInArrow(read, "doc_id long, start long, ids binary"))
