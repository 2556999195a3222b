"""The corpus operators bound to the tables of a corpus folder.

Each function takes ``(spark, root)``, reads whole tables below ``root`` and
returns one DataFrame.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm import (bpe, decontaminate, language, manifest, negatives, pieces, pii, repeats, shingle_join, token_store, toxicity, urls,
                        vector_search)
from plover.session import scratch_dir
from plover.sources.tables import read_table


#: The tokenizer file that the token jobs use, in the folder named by ``TOKENIZER_DIR``.
TOKENIZER_FILE = "word_bpe_49k.json"
#: The SentencePiece model in the same folder.
PIECE_FILE = "piece_bpe_32k.model"


def tokenizer_path(folder: str | None = None, file: str = TOKENIZER_FILE) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


#: What to do with URLs of a host and its subdomains whose path begins as given.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def id_remainder(n: int, key: str = "doc_id"):
    """CRC-32 of the id's decimal text modulo ``n``: a stable split of the documents."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % n


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of training.

    ``doc_id``, ``held_out``, ``lang_pred`` (``und`` without letters), ``score``.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(id_remainder(3) == 1, F.lit(False))
    model = language.fit_language_model(docs.where(~held_out))
    return (language.identify_language(docs.select("doc_id", "text"), model)
                    .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, and the passage as it stands there.

    One row per document and item: ``doc_id``, ``item_id``, ``distance`` in
    edits, ``passage``. Documents without a hit have no row.
    """
    return decontaminate.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document.

    ``doc_id``; numbers of e-mail addresses, IPv4 addresses, card and
    international phone numbers; ``base_sha256``, a digest of where these
    stand; ``spans``, the places of all personal data as ``kind:start:end``.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs).select("doc_id", "base_spans", "spans")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(pii.spans_text(F.col("base_spans")), 256).alias("base_sha256"),
                        pii.spans_text(F.col("spans")).alias("spans"))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again.

    ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by spaces),
    ``decoded_sha256``.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = bpe.encode(docs, tokenizer_path(), decoded="decoded")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, root: str, end_id: int = 2) -> DataFrame:
    """Token ids of every document, written to a token store and read back.

    ``doc_id``, ``start`` (ids before the document), ``n_tokens`` with the end
    id, ``ids_crc32`` of the ids as little-endian 32-bit integers.
    """
    path = scratch_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, root, "documents"), tokenizer_path(), path, end_id)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document: ``doc_id``, ``n_shingles``, ``component_id``."""
    return shingle_join.near_duplicate_classes(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out of training.

    ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted``.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(id_remainder(5) == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products for every hundredth vector: ``query_id, rank, vec_id, score``."""
    vectors = read_table(spark, root, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each page by its URL: ``page_id, host, path, rule, verdict``, and the models' ``score``."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without 100-byte strings that stand earlier in the corpus.

    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``.
    """
    return repeats.remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Hash tree over all documents by language, with a tampering test on a third of them.

    ``doc_id``, ``leaf``, ``subroot`` of the language, ``root``,
    ``proof_sha256`` of the siblings up to the root, ``folded_root`` from the
    tested text (lower-cased where the id's CRC-32 is divisible by 3),
    ``verified``: whether that is the root.
    """
    docs = read_table(spark, root, "documents")
    head = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tested = F.when(id_remainder(3) == 0, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    leaves = docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("key"), manifest.record_hash(*head, F.col("text")).alias("leaf"),
                         manifest.record_hash(*head, tested).alias("tested"))
    sealed = manifest.seal(leaves)
    return (sealed.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", manifest.proof_hash(F.col("path")).alias("proof_sha256"),
                          manifest.folded(F.col("tested"), F.col("path")).alias("folded_root"))
                  .withColumn("verified", F.col("folded_root") == F.col("root")))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded by the SentencePiece model and decoded again.

    ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas),
    ``decoded_sha256``.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = pieces.encode(docs, tokenizer_path(file=PIECE_FILE))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector: close to it as its positives are, under another label.

    Labels of every seventh vector are first shifted by one class.
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    rows = read_table(spark, root, "embeddings").select(
        "vec_id", "embedding", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"))
    return negatives.mine(rows, rows.where("vec_id % 100 = 0"))
