"""SentencePiece encoding and decoding by a table of distinct words.

SentencePiece marks spaces with ``▁`` and merges within the whole text. When no
piece of the vocabulary has a mark after another character, no merge crosses
the start of a marked word. Each distinct marked word is then segmented once
per Python worker, and a text's ids are those of its words in their order.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

import plover
from plover.llm.wordtable import kept, small_batches
from plover.session import ship_code

MARK = "▁"
#: A space that starts a new marked word: further spaces in a row belong to that word.
WORD_START = re.compile(r"(?<=[^ ]) ")
#: Characters of words that a table holds before it starts anew.
TABLE_CHARACTERS = 10_000_000
#: Characters of texts whose new words are segmented in one call.
CHARACTERS_TOGETHER = 1_000_000
#: Is changed by any normalisation of the text that would act across words or drop characters.
PROBE = "  a   é é ½　Å\tb \n "


def read_model(spark: SparkSession, path: str) -> bytes:
    """The model file's bytes, from any storage that Spark reads."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def marked_words(text: str) -> list[str]:
    """The marked words of ``text``, each without its first mark; ``""`` is a mark alone."""
    text = text.replace(MARK, " ")
    return WORD_START.split(text) if "  " in text or text.startswith(" ") else text.split(" ")


class PieceTable:
    """Token ids (little-endian 32-bit integers) and decoded text of each marked word seen."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        crossing = next((p for p in pieces if MARK in p.lstrip(MARK)), None)
        if crossing or self.processor.decode(self.processor.encode(PROBE)) != PROBE:
            raise ValueError(f"the model's pieces cross words ({crossing!r})" if crossing else "the model changes texts before encoding")
        self.mark = self.processor.piece_to_id(MARK)
        self.restart()

    def restart(self) -> None:
        self.ids: dict[str, bytes] = {}
        self.texts: dict[str, str] = {}
        self.characters = 0

    def learn(self, words: list[str]) -> None:
        """Segment words that are not in the table."""
        new = [word for word in dict.fromkeys(words) if word not in self.ids]
        coded = [ids or [self.mark] for ids in self.processor.encode(new, num_threads=1)] if new else []
        packed = np.fromiter(chain.from_iterable(coded), "<u4").tobytes()
        ends = accumulate((4 * len(ids) for ids in coded), initial=0)
        self.ids.update((word, packed[a:b]) for word, (a, b) in zip(new, pairwise(ends)))
        self.texts.update(zip(new, self.processor.decode(coded, num_threads=1) if new else []))
        self.characters += sum(map(len, new))

    def round_trips(self, texts: list[str | None]) -> Iterator[tuple[bytes, str]]:
        """Ids of whole texts and the texts that they decode to; both are empty for null and empty texts.

        New words of several texts are segmented together, as each call of the model takes a while.
        """
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text or "")
            if size >= CHARACTERS_TOGETHER:
                yield from self._look_up(held)
                held, size = [], 0
        yield from self._look_up(held)

    def _look_up(self, texts: list[str | None]) -> Iterator[tuple[bytes, str]]:
        if self.characters > TABLE_CHARACTERS:
            self.restart()
        cut = [marked_words(text) if text else [] for text in texts]
        found = [list(map(self.ids.get, words)) for words in cut]
        self.learn([word for words, known in zip(cut, found) if None in known for word, ids in zip(words, known) if ids is None])
        for words, known in zip(cut, found):
            if None in known:
                known = map(self.ids.__getitem__, words)
            yield b"".join(known), " ".join(map(self.texts.__getitem__, words))


def encode(docs: DataFrame, model_path: str, text_col: str = "text", out: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the ids of ``text_col`` as ``array<int>`` and the text they decode to.

    No begin or end ids are added. Null and empty texts have no ids and an
    empty decoded text. Every row is kept, repeated ones too, with its other
    columns; existing columns named ``out`` or ``decoded`` are replaced.
    """
    spark = docs.sparkSession
    ship_code(spark, plover)
    shared = spark.sparkContext.broadcast(read_model(spark, model_path))
    key = uuid.uuid4().hex
    docs = docs.drop(out, decoded)
    text_at = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType())), T.StructField(decoded, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept((key, "pieces"), lambda: PieceTable(shared.value))
        for batch in small_batches(batches):
            ids, texts = zip(*table.round_trips(batch.column(text_at).to_pylist()))
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(texts, pa.string())], names=schema.names)

    return docs.mapInArrow(run, schema)
