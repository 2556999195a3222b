"""From raw documents to training tokens, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps,
which are stored as Parquet before the next stage reads them. ``root`` is the
folder with the corpus tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm import bpe, decontaminate, language, pii, shingle_join
from plover.llm.jobs import tokenizer_path
from plover.session import scratch_dir
from plover.sources.tables import read_table, write_parquet


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language cannot be told (no text or no letters); fill in missing languages."""
    named = language.identify_language(docs, language.fit_language_model(docs))
    return (named.where(F.col("lang_pred") != language.UNDETERMINED)
                 .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest ``doc_id``."""
    classes = shingle_join.near_duplicate_classes(docs)
    kept = classes.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return (docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
                .dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind and update ``n_chars``."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document and the text they decode to."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), tokenizer_path(), decoded="decoded").drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table; the result of each is stored in a new shared folder."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, root), f"{folder}/{name}")
    return docs
