"""Language identification: known words first, character n-grams otherwise.

A word seen in training scores each language by its log relative frequency
there. An unseen word backs off to character n-grams, from ``MAX_N`` down to
single characters, and uses the longest length at which any of its n-grams is
known. A text's score per language is the mean over its words.
"""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import plover
from plover.llm.wordtable import VectorTable, kept, small_batches
from plover.session import ship_code

MAX_N = 5
WORDS = regex.compile(r"\p{L}+")
UNDETERMINED = "und"


@dataclass(frozen=True)
class Frequencies:
    """Log10 relative frequency of each key (row) in each language (column).

    ``missing`` is the value of a key that a language lacks.
    """

    rows: dict[str, int]
    values: np.ndarray
    missing: np.ndarray

    @classmethod
    def from_counts(cls, counts: list[Counter]) -> Frequencies:
        totals = np.array([sum(c.values()) + 1 for c in counts], np.float64)
        missing = np.log10(0.5 / totals).astype(np.float32)
        rows = {key: i for i, key in enumerate(dict.fromkeys(k for c in counts for k in c))}
        values = np.tile(missing, (len(rows), 1))
        for i, seen in enumerate(counts):
            at = np.fromiter(map(rows.__getitem__, seen), np.int64, len(seen))
            values[at, i] = np.log10(np.fromiter(seen.values(), np.float64, len(seen)) / totals[i])
        return cls(rows, values, missing)


@dataclass(frozen=True)
class LanguageModel:
    """Word frequencies, and n-gram frequencies for n = 1 to ``MAX_N``."""

    languages: tuple[str, ...]
    words: Frequencies
    grams: tuple[Frequencies, ...]

    def word_scores(self, word: str) -> np.ndarray:
        at = self.words.rows.get(word)
        if at is not None:
            return self.words.values[at]
        marked = f" {word} "
        for n in range(min(MAX_N, len(marked)), 0, -1):
            table = self.grams[n - 1]
            found = [table.rows[g] for i in range(len(marked) - n + 1) if (g := marked[i:i + n]) in table.rows]
            if found:
                return table.values[found].mean(axis=0)
        return self.words.missing

    def chunk_scores(self, chunk: str) -> np.ndarray:
        """Summed word scores of a text piece without white space, then its number of words."""
        out = np.zeros(len(self.languages) + 1, np.float32)
        for word in WORDS.findall(chunk):
            out[:-1] += self.word_scores(word)
            out[-1] += 1
        return out


def _count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, Counter] = {}
    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"]):
            counts.setdefault(lang, Counter()).update(WORDS.findall(text.lower()))
    for lang, words in counts.items():
        yield pd.DataFrame({"lang": lang, "word": list(words.keys()), "n": list(words.values())})


def fit_language_model(labelled: DataFrame, max_documents_per_language: int = 800,
                       min_count: int = 2) -> LanguageModel:
    """Learn a model from the columns ``text``, ``lang`` and ``doc_id``.

    Rows with a null text or language are not used. At most about
    ``max_documents_per_language`` documents of each language are read,
    chosen by a hash of ``doc_id``; this bound keeps the model small enough to
    broadcast. Words met fewer than ``min_count`` times feed only the n-grams.
    An empty table gives a model without languages.
    """
    ship_code(labelled.sparkSession, plover)
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    share = {r.lang: min(1.0, max_documents_per_language / r["count"])
             for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(share))
    if not languages:
        nothing = Frequencies.from_counts([])
        return LanguageModel((), nothing, (nothing,) * MAX_N)
    draw = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1_000_000)) / 1_000_000
    limit = F.create_map(*[x for lang, p in share.items() for x in (F.lit(lang), F.lit(p))])
    counted = (rows.where(draw < limit[F.col("lang")])
                   .mapInPandas(_count_words, "lang string, word string, n long")
                   .groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow())
    counts = [[Counter() for _ in languages] for _ in range(MAX_N + 1)]
    at = {lang: i for i, lang in enumerate(languages)}
    for lang, word, n in zip(*(counted[c].to_pylist() for c in ("lang", "word", "n"))):
        i = at[lang]
        if n >= min_count:
            counts[0][i][word] = n
        marked = f" {word} "
        for size in range(1, MAX_N + 1):
            seen = counts[size][i]
            for j in range(len(marked) - size + 1):
                gram = marked[j:j + size]
                seen[gram] = seen.get(gram, 0) + n
    words, *grams = map(Frequencies.from_counts, counts)
    return LanguageModel(languages, words, tuple(grams))


def _posterior(mean: np.ndarray, words: float) -> tuple[int, float]:
    """Best language and its share, reading the mean scores as evidence of a few words."""
    scaled = (mean - mean.max()) * math.log(10) * min(words, 3.0)
    best = int(np.argmax(mean))
    return best, float(1.0 / np.exp(scaled).sum())


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                      out: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language and its score (0 to 1) to every row of ``docs``.

    A null text, a text without letters, and any text under a model without
    languages get ``und`` and score 0. Ties go to the first language by name.
    Existing columns named ``out`` or ``score`` are replaced.
    """
    spark = docs.sparkSession
    ship_code(spark, plover)
    columns = [c for c in docs.columns if c not in (out, score)]
    docs = docs.select(*[F.col(f"`{c}`") for c in columns])
    shared = spark.sparkContext.broadcast(model)
    key = uuid.uuid4().hex
    schema = docs.limit(0).select("*", F.lit("").alias(out), F.lit(0.0).alias(score)).schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        table = kept(key, lambda: VectorTable(model.chunk_scores, len(model.languages) + 1))
        for batch in small_batches(batches):
            names, scores = [], []
            for text in batch.column(columns.index(text_col)).to_pylist():
                total = table.lookup((text or "").lower().split()).sum(axis=0, dtype=np.float64)
                if model.languages and total[-1]:
                    best, share = _posterior(total[:-1] / total[-1], total[-1])
                    names.append(model.languages[best])
                    scores.append(share)
                else:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                table.restart_if_full()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*columns, out, score])

    return docs.mapInArrow(predict, schema)
