"""Byte-pair encoding as a deterministic automaton over tokens.

Every merge rule adds a small gadget to an automaton whose arcs are labelled
with tokens: it adds an arc for the merged token and forbids its two parts in
a row. After all merges, a word has exactly one accepted path, and the arc
labels on it are the tokens that merging by rank would give. Copying the arcs
of every state for each of the tens of thousands of gadgets would not fit in
memory, so the gadgets are kept as compact tables, and an arc is resolved from
them when it is first needed, then remembered.

Reads tokenizer files of the ``tokenizers`` JSON format with a byte-level BPE
model and a word-end suffix.
"""

from __future__ import annotations

import json
import re
import unicodedata
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, pre_tokenizers

import plover
from plover.llm.wordtable import WordTable, kept, small_batches
from plover.session import ship_code

ARC_LIMIT = 300_000
#: First character after the Latin letters that all Unicode versions agree on.
LATIN_END = "\u0250"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """The tokenizer file's text, from any storage that Spark reads."""
    if "://" not in path:
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


class TokenAutomaton:
    """Encodes texts and decodes ids as the tokenizer file says."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        self._check(spec)
        self.suffix = model["end_of_word_suffix"]
        vocab: dict[str, int] = model["vocab"]
        self.labels = {i: token for token, i in vocab.items()}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.labels |= {i: token for token, i in self.added.items()}
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(pattern)
        self.normalise_any = Tokenizer.from_str(source).normalizer.normalize_str
        self.split_any = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self._add_gadgets(vocab, [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]])
        self._add_spelling(vocab)
        self.arcs: dict[int, bool] = {}
        self.words = WordTable(self.encode_word, limit=150_000)

    @staticmethod
    def _check(spec: dict) -> None:
        steps = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or spec["model"]["type"] != "BPE" or not spec["model"].get("end_of_word_suffix") \
                or spec.get("decoder") or spec.get("post_processor"):
            raise ValueError("the tokenizer file is not a lower-casing byte-level BPE with word ends")

    def _add_gadgets(self, vocab: dict[str, int], merges: list[tuple[str, str]]) -> None:
        """``born``: rank of the merge that made a token; ``parts``: its two parts; ``joined``: rank by pair."""
        self.born = [-1] * (max(vocab.values()) + 1)
        self.parts: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            made, pair = vocab[left + right], (vocab[left], vocab[right])
            if made in self.parts:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.born[made], self.parts[made], self.joined[pair] = rank, pair, rank

    def _add_spelling(self, vocab: dict[str, int]) -> None:
        """A tree over the bytes of all tokens.

        Each node maps a byte to ``[token, word-end token, next node]``; -1: none ends there.
        """
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        self.tree: dict[int, list] = {}
        for token, i in vocab.items():
            ends = token.endswith(self.suffix)
            node, arc = self.tree, None
            for letter in token.removesuffix(self.suffix):
                arc = node.setdefault(byte_of[letter], [-1, -1, {}])
                node = arc[2]
            arc[1 if ends else 0] = i

    def has_arc(self, left: int, right: int) -> bool:
        """Whether token ``right`` may follow token ``left``.

        Going back in time through the gadgets: the younger token is replaced
        by its part next to the border, and the pair at the border must not
        have been joined by an earlier merge. Of three equal tokens in a row
        the first two are joined, hence the extra step for the right side.
        """
        until = len(self.born) + 1
        while True:
            if self.joined.get((left, right), until) < until:
                return False
            age_left, age_right = self.born[left], self.born[right]
            if age_left < 0 and age_right < 0:
                return True
            if age_left == age_right:
                until, left, right = age_left, self.parts[left][1], self.parts[right][0]
            elif age_left > age_right:
                until, left = age_left, self.parts[left][1]
            else:
                until, right = age_right + 1, self.parts[right][0]

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one pre-split word: the labels on its only accepted path."""
        letters, arcs = word.encode("utf-8"), self.arcs
        n = len(letters)
        last, start = [-1] * (n + 1), [0] * (n + 1)
        for i in range(n):
            before = last[i]
            if before < 0 and i:
                continue
            node, j = self.tree, i
            for letter in letters[i:]:
                arc = node.get(letter)
                if arc is None:
                    break
                j += 1
                token, end, node = arc
                if j == n:
                    token = end
                if token >= 0 and last[j] < 0:
                    if i:
                        key = before << 20 | token
                        known = arcs.get(key)
                        if known is None:
                            known = arcs[key] = self.has_arc(before, token)
                        if not known:
                            continue
                    last[j], start[j] = token, i
        out = []
        at = n
        while at:
            out.append(last[at])
            at = start[at]
        return out[::-1]

    def pre_split(self, part: str) -> list[str]:
        """Lower-cased words of a text piece.

        Latin letters are split here; for all others the tokenizer library
        decides what is a letter, as its Unicode tables differ from Python's.
        """
        if max(part) < LATIN_END:
            return self.split.findall(unicodedata.normalize("NFC", part).lower())
        return [word for word, _ in self.split_any(self.normalise_any(part))]

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of a text piece without white space, as little-endian 32-bit integers."""
        ids: list[int] = []
        for part in self.split_added.split(chunk) if self.split_added else [chunk]:
            if part in self.added:
                ids.append(self.added[part])
            elif part:
                for word in self.pre_split(part):
                    ids += self.words[word]
        self.words.restart_if_full()
        if len(self.arcs) > ARC_LIMIT:
            self.arcs.clear()
        return np.array(ids, "<u4").tobytes()

    def decode(self, ids: list[int]) -> str:
        """The arc labels of ``ids`` in a row; unknown ids are left out."""
        try:
            return " ".join(map(self.labels.__getitem__, ids))
        except KeyError:
            return " ".join(self.labels[i] for i in ids if i in self.labels)


#: Separators that Python's ``str.split`` takes for white space and Unicode does not.
CONTROL_SEPARATORS = "\x1c\x1d\x1e\x1f"
WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def chunks(text: str | None) -> list[str]:
    """The pieces of ``text`` between Unicode white space."""
    if not text:
        return []
    if any(c in text for c in CONTROL_SEPARATORS):
        return [c for c in WHITE_SPACE.split(text) if c]
    return text.split()


def encode(docs: DataFrame, tokenizer_path: str, text_col: str = "text", out: str = "ids",
           decoded: str | None = None) -> DataFrame:
    """Add the token ids of ``text_col`` as ``array<int>``; null and empty texts have none.

    With ``decoded``, a column of that name gets the text that the ids decode
    to, in the same pass: one automaton per worker serves both. Other columns
    are kept; existing columns named ``out`` or ``decoded`` are replaced.
    """
    spark = docs.sparkSession
    ship_code(spark, plover)
    shared = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer_path))
    key = uuid.uuid4().hex
    made = [T.StructField(out, T.ArrayType(T.IntegerType()))]
    if decoded:
        made.append(T.StructField(decoded, T.StringType()))
    docs = docs.drop(*(field.name for field in made))
    text_at = docs.columns.index(text_col)
    schema = T.StructType([*docs.schema.fields, *made])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def start() -> tuple[TokenAutomaton, WordTable]:
            automaton = TokenAutomaton(shared.value)
            return automaton, WordTable(automaton.encode_chunk)

        automaton, pieces = kept((key, "encode"), start)
        for batch in small_batches(batches):
            rows, texts = [], []
            for text in batch.column(text_at).to_pylist():
                ids = b"".join(map(pieces.__getitem__, chunks(text)))
                rows.append(ids)
                if decoded:
                    texts.append(automaton.decode(np.frombuffer(ids, "<u4").tolist()))
                pieces.restart_if_full()
            ends = np.cumsum([0, *map(len, rows)]) // 4
            ids = pa.array(np.frombuffer(b"".join(rows), "<i4"))
            columns = [*batch.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)]
            if decoded:
                columns.append(pa.array(texts, pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, tokenizer_path: str, ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """Add the text of the tokens in ``ids_col``; null ids give an empty text.

    Other columns are kept; an existing column ``out`` is replaced.
    """
    spark = docs.sparkSession
    ship_code(spark, plover)
    shared = spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer_path))
    key = uuid.uuid4().hex
    docs = docs.drop(out)
    names = [*docs.columns, out]
    schema = T.StructType([*docs.schema.fields, T.StructField(out, T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = kept((key, "decode"), lambda: TokenAutomaton(shared.value))
        for batch in small_batches(batches):
            lists = batch.column(names.index(ids_col)).fill_null([])
            ids, ends = lists.flatten().to_numpy(zero_copy_only=False).tolist(), np.cumsum([0, *pc.list_value_length(lists).to_pylist()])
            texts = [automaton.decode(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=names)

    return docs.mapInArrow(run, schema)
