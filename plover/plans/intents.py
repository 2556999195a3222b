"""Intent jobs over the ``embeddings`` and ``intent_examples`` tables.

Each row is a sentence embedding (64 floats) with an intent label. Intents
are matched by cosine similarity to per-label centroids, or by a softmax
classifier trained on the frozen embeddings. Example questions train a text
classifier that answers from stored replies.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.parsing import normalize_label
from plover.operators import embeddings as E
from plover.operators import metrics as M
from plover.operators.models import sized_for_training
from plover.operators.ranking import broadcast_if_small
from plover.operators.sampling import stratified_split
from plover.operators.text import TOKEN_PATTERN
from plover.plans.reports import class_number, prediction_columns, store_predictions
from plover.session import scratch_dir
from plover.sources.json import read_json_upload
from plover.sources.tables import read_table, write_parquet

SEED = 42


def usable(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "embeddings").where(F.col("label").isNotNull() & F.col("embedding").isNotNull())


def intent_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Normalised centroid of each label's normalised embeddings."""
    return E.intent_centroids(read_table(spark, root, "embeddings"))


# Normalised vectors in DuckDB, one element per row with its position.
_NORMED_SQL = """
n AS (SELECT vec_id, label, embedding,
             greatest(sqrt(list_sum(list_transform(embedding, lambda x: CAST(x AS DOUBLE) * x))), 1e-12) AS nrm
      FROM embeddings WHERE embedding IS NOT NULL),
e AS (SELECT vec_id, label, CAST(unnest(embedding) AS DOUBLE) / nrm AS v,
             unnest(range(1, len(embedding) + 1)) AS pos FROM n)
"""

INTENT_CENTROIDS_SQL = f"""
WITH {_NORMED_SQL},
m AS (SELECT label, pos, avg(v) AS v FROM e WHERE label IS NOT NULL GROUP BY label, pos),
s AS (SELECT label, greatest(sqrt(sum(v * v)), 1e-12) AS nrm FROM m GROUP BY label),
c AS (SELECT label, count(*) AS n FROM embeddings WHERE label IS NOT NULL AND embedding IS NOT NULL GROUP BY label)
SELECT m.label, list(m.v / s.nrm ORDER BY m.pos) AS centroid, CAST(c.n AS BIGINT) AS n
FROM m JOIN s USING (label) JOIN c USING (label) GROUP BY m.label, c.n
"""


def intent_ranking(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five nearest intents of every embedding, with softmax probabilities."""
    emb = read_table(spark, root, "embeddings")
    return E.rank_intents(emb, E.intent_centroids(emb), k)


# Scores of every embedding against every centroid, with softmax and rank.
_SCORES_SQL = f"""
{_NORMED_SQL},
m AS (SELECT label, pos, avg(v) AS v FROM e WHERE label IS NOT NULL GROUP BY label, pos),
s AS (SELECT label, greatest(sqrt(sum(v * v)), 1e-12) AS nrm FROM m GROUP BY label),
c AS (SELECT m.label, m.pos, m.v / s.nrm AS v FROM m JOIN s USING (label)),
sc AS (SELECT e.vec_id, c.label, sum(e.v * c.v) AS score FROM e JOIN c USING (pos) GROUP BY e.vec_id, c.label),
mx AS (SELECT *, max(score) OVER (PARTITION BY vec_id) AS top FROM sc),
p AS (SELECT vec_id, label, score, exp(score - top) / sum(exp(score - top)) OVER (PARTITION BY vec_id) AS prob,
             row_number() OVER (PARTITION BY vec_id ORDER BY score DESC, label) AS rank FROM mx)
"""

INTENT_RANKING_SQL = f"""
WITH {_SCORES_SQL}
SELECT vec_id, CAST(rank AS INTEGER) AS rank, label, score, prob FROM p WHERE rank <= 5
"""


def nearest_predictions(spark: SparkSession, root: str) -> DataFrame:
    emb = usable(spark, root)
    top = E.rank_intents(emb, E.intent_centroids(emb), 1).select("vec_id", F.col("label").alias("predicted"))
    return emb.select("vec_id", F.col("label").alias("actual")).join(top, "vec_id")


def embedding_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Nearest-centroid predictions against true labels, zero cells included."""
    return M.confusion_matrix(nearest_predictions(spark, root), "actual", "predicted")


def embedding_class_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1, support, with accuracy, macro and weighted rows."""
    return M.classification_report(embedding_confusion_matrix(spark, root))


def linear_head(spark: SparkSession, root: str, out_dir: str | None = None, seed: int = SEED,
                test_size: float = 0.2, max_iter: int = 200) -> DataFrame:
    """Softmax classifier on frozen embeddings with a stratified holdout.

    Writes the per-iteration training loss, the classification report, the
    confusion matrix and the fitted head below ``out_dir``; returns one row
    per test embedding with its prediction and probability.
    """
    out = out_dir or scratch_dir(spark, "linear-head")
    data = stratified_split(usable(spark, root), "vec_id", "label", test_size, seed)
    data = write_parquet(data.select("vec_id", "label", array_to_vector("embedding").alias("features"), "split"),
                         os.path.join(out, "split"))
    labels = [r[0] for r in data.select("label").distinct().orderBy("label").collect()]
    domain = F.array(*[F.lit(v) for v in labels])
    data = data.withColumn("_y", (F.array_position(domain, F.col("label")) - 1).cast("double"))
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    lr = LogisticRegression(family="multinomial", featuresCol="features", labelCol="_y", maxIter=max_iter,
                            regParam=0.0, tol=1e-8)
    train_x, _ = sized_for_training(train)
    model = lr.fit(train_x)
    train_x.unpersist()
    model.write().overwrite().save(os.path.join(out, "head"))
    history = model.summary.objectiveHistory
    write_parquet(spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, loss double"),
                  os.path.join(out, "loss_history"))
    scored = model.transform(test)
    probs = vector_to_array("probability")
    preds = scored.select("vec_id", F.col("label").alias("actual"),
                          F.element_at(domain, F.col("prediction").cast("int") + 1).alias("predicted"),
                          F.element_at(probs, F.col("prediction").cast("int") + 1).alias("prob"))
    preds = write_parquet(preds, os.path.join(out, "predictions"))
    confusion = M.confusion_matrix(preds, "actual", "predicted")
    write_parquet(confusion, os.path.join(out, "confusion_matrix"))
    write_parquet(M.classification_report(confusion), os.path.join(out, "classification_report"))
    return preds


def ingest_examples(spark: SparkSession, paths: str | list[str], out_dir: str | None = None) -> DataFrame:
    """Labelled example questions from JSON uploads, written row by row or column by column.

    Rows without text or intent are left out; intents lose outer white space
    and capitals. The clean table is written to ``out_dir`` and returned.
    """
    rows = read_json_upload(spark, paths, required=["text", "intent"], optional=["example_id", "answer"])
    clean = rows.where(F.col("text").isNotNull() & F.col("intent").isNotNull()).select(
        "form", F.col("example_id").cast("long").alias("example_id"), "text", normalize_label("intent").alias("intent"), "answer")
    return write_parquet(clean, out_dir or scratch_dir(spark, "intent-examples"))


def answer_book(examples: DataFrame) -> DataFrame:
    """The stored answer of each intent: the non-null one with the smallest example id, else an empty text."""
    return examples.groupBy("intent").agg(F.coalesce(F.min_by("answer", F.when(F.col("answer").isNotNull(), F.col("example_id"))), F.lit("")).alias("answer"))


def intent_reply_job(spark: SparkSession, root: str, out_dir: str | None = None, seed: int = SEED, test_size: float = 0.2) -> DataFrame:
    """Learn intents from example questions and answer held-out questions from the answer book.

    Writes the ``answer_book``, ``predictions``, ``confusion_matrix``,
    ``classification_report`` and the fitted ``model`` (text to intent) below
    ``out_dir``. Returns ``example_id, actual, predicted, prob, answer``.
    """
    out = out_dir or scratch_dir(spark, "intent-reply")
    examples = read_table(spark, root, "intent_examples").where(F.col("text").isNotNull() & F.col("intent").isNotNull())
    examples = examples.withColumn("intent", normalize_label("intent"))
    book = write_parquet(answer_book(examples), os.path.join(out, "answer_book"))
    split = stratified_split(examples.select("example_id", "text", "intent"), "example_id", "intent", test_size, seed)
    split = write_parquet(split, os.path.join(out, "split"))
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    labels = [r.intent for r in train.select("intent").distinct().orderBy("intent").collect()]
    # Hashed words need no vocabulary on the driver, whatever the number of examples.
    train_x, n = sized_for_training(train.withColumn("class", class_number(labels, "intent")))
    words = RegexTokenizer(inputCol="text", outputCol="words", gaps=False, pattern=TOKEN_PATTERN)
    model = Pipeline(stages=[words, HashingTF(inputCol="words", outputCol="counts", numFeatures=1 << 14), IDF(inputCol="counts", outputCol="features"),
                             LogisticRegression(family="multinomial", labelCol="class", maxIter=100, regParam=1.0 / max(1, n), standardization=False)]).fit(train_x)
    train_x.unpersist()
    model.write().overwrite().save(os.path.join(out, "model"))
    scored = model.transform(test).select("example_id", F.col("intent").alias("actual"), *prediction_columns(labels))
    return store_predictions(scored.join(broadcast_if_small(book.withColumnRenamed("intent", "predicted")), "predicted")
                                   .select("example_id", "actual", "predicted", "prob", "answer"), out)


EMBEDDING_CONFUSION_MATRIX_SQL = f"""
WITH {_SCORES_SQL},
pr AS (SELECT vec_id, label AS predicted FROM p WHERE rank = 1),
ap AS (SELECT emb.label AS actual, pr.predicted FROM embeddings emb JOIN pr USING (vec_id) WHERE emb.label IS NOT NULL),
l AS (SELECT actual AS v FROM ap UNION SELECT predicted FROM ap),
g AS (SELECT a.v AS actual, b.v AS predicted FROM l a, l b)
SELECT g.actual, g.predicted, CAST(count(ap.actual) AS BIGINT) AS count
FROM g LEFT JOIN ap ON ap.actual = g.actual AND ap.predicted = g.predicted
GROUP BY g.actual, g.predicted
"""
