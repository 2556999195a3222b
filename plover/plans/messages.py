"""Spam filtering jobs over the ``messages`` table.

Labels are normalised (outer white space removed, lower-cased); rows with a
null label are left out of training and evaluation.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.functions.parsing import normalize_label
from plover.operators import metrics as M
from plover.operators import text as X
from plover.operators.models import sized_for_training
from plover.operators.ranking import table_fingerprint
from plover.operators.sampling import stratified_split
from plover.session import scratch_dir
from plover.sources.tables import read_table, write_parquet

SEED = 42
CLASSES = ["ham", "spam"]


def labelled_messages(spark: SparkSession, root: str) -> DataFrame:
    msgs = read_table(spark, root, "messages")
    return msgs.withColumn("label", normalize_label("label")).where(F.col("label").isNotNull())


def tfidf_vectors(spark: SparkSession, root: str, min_df: int = 3) -> DataFrame:
    """TF-IDF weights of every message over terms in at least ``min_df`` messages."""
    msgs = read_table(spark, root, "messages")
    counts = X.term_counts(msgs, "msg_id", "text")
    vocab = X.fit_idf(counts, "msg_id", msgs.select(F.count(F.lit(1))).scalar(), min_df)
    return X.tfidf_weights(counts, vocab, "msg_id")


# Tokens in DuckDB: lower-cased, maximal runs of 2+ letters, digits or underscores.
_TFIDF_BODY = r"""
t AS (SELECT msg_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM m),
c AS (SELECT msg_id, term, count(*) AS tf FROM t GROUP BY ALL),
d AS (SELECT term, count(*) AS df FROM c GROUP BY term HAVING count(*) >= 3),
w AS (SELECT c.msg_id, c.term, c.tf, c.tf * (ln((1 + (SELECT count(*) FROM m)) / (1 + d.df)) + 1) AS raw
      FROM c JOIN d USING (term))
"""

TFIDF_VECTORS_SQL = f"""
WITH m AS (SELECT * FROM messages), {_TFIDF_BODY}
SELECT msg_id, term, CAST(tf AS BIGINT) AS tf, raw / sqrt(sum(raw * raw) OVER (PARTITION BY msg_id)) AS weight FROM w
"""


def nb_class_probabilities(spark: SparkSession, root: str, min_df: int = 3) -> DataFrame:
    """Naive Bayes class probabilities and predicted label of every labelled message."""
    msgs = labelled_messages(spark, root)
    counts = X.term_counts(msgs, "msg_id", "text")
    vocab = X.fit_idf(counts, "msg_id", msgs.select(F.count(F.lit(1))).scalar(), min_df)
    weights = X.tfidf_weights(counts, vocab, "msg_id")
    probs = X.naive_bayes_scores(weights, msgs, "msg_id", "label", CLASSES)
    return probs.select("msg_id", F.col("p_spam").alias("prob_spam"), F.col("p_ham").alias("prob_ham"),
                        F.when(F.col("p_spam") > F.col("p_ham"), "spam").otherwise("ham").alias("predicted"))


NB_CLASS_PROBABILITIES_SQL = f"""
WITH m AS (SELECT msg_id, text, lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')) AS label
           FROM messages WHERE label IS NOT NULL), {_TFIDF_BODY},
x AS (SELECT msg_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY msg_id)) AS weight FROM w),
v AS (SELECT count(DISTINCT term) AS n FROM x),
cls AS (SELECT label, count(*) AS n FROM m GROUP BY label),
wc AS (SELECT m.label, x.term, sum(x.weight) AS w FROM x JOIN m USING (msg_id) GROUP BY ALL),
tot AS (SELECT label, sum(w) AS total FROM wc GROUP BY label),
terms AS (SELECT DISTINCT term FROM x),
grid AS (SELECT cls.label, terms.term FROM cls, terms),
theta AS (SELECT g.label, g.term,
                 ln((coalesce(wc.w, 0) + 1) / (tot.total + (SELECT n FROM v))) AS lt
          FROM grid g LEFT JOIN wc USING (label, term) JOIN tot USING (label)),
s AS (SELECT m.msg_id, cls.label,
             ln(cls.n / (SELECT count(*) FROM m)) + coalesce(sum(x.weight * theta.lt), 0) AS score
      FROM m CROSS JOIN cls
      LEFT JOIN x ON x.msg_id = m.msg_id
      LEFT JOIN theta ON theta.label = cls.label AND theta.term = x.term
      GROUP BY m.msg_id, cls.label, cls.n),
p AS (SELECT msg_id,
             max(CASE WHEN label = 'spam' THEN score END) AS ss,
             max(CASE WHEN label = 'ham' THEN score END) AS sh FROM s GROUP BY msg_id)
SELECT msg_id, exp(ss - greatest(ss, sh)) / (exp(ss - greatest(ss, sh)) + exp(sh - greatest(ss, sh))) AS prob_spam,
       exp(sh - greatest(ss, sh)) / (exp(ss - greatest(ss, sh)) + exp(sh - greatest(ss, sh))) AS prob_ham,
       CASE WHEN ss > sh THEN 'spam' ELSE 'ham' END AS predicted
FROM p
"""


def stratified_holdout_split(spark: SparkSession, root: str, test_size: float = 0.2,
                             seed: int = SEED) -> DataFrame:
    """Seeded stratified train/test split with exact per-class test quotas."""
    msgs = labelled_messages(spark, root).select("msg_id", "label")
    return stratified_split(msgs, "msg_id", "label", test_size, seed).select("msg_id", "label", "split")


def _logistic(n_rows: int, max_iter: int, features: str = "features", label: str = "y") -> LogisticRegression:
    """L2 logistic regression with C = 1 on the sum of log-losses.

    Minimising Σ log-loss + ½‖w‖² equals minimising the mean log-loss plus
    (1/(2n))‖w‖², which is MLlib's objective with regParam = 1/n, without
    internal standardisation; the intercept is not penalised.
    """
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=1.0 / max(1, n_rows),
                              elasticNetParam=0.0, standardization=False, fitIntercept=True,
                              maxIter=max_iter, tol=1e-10)


def heaviest(weights: np.ndarray, terms: list[str], k: int) -> list[int]:
    """Positions of the ``k`` smallest weights; equal ones in the order of their terms."""
    limit = np.partition(weights, min(k, len(weights)) - 1)[min(k, len(weights)) - 1]
    return sorted(np.flatnonzero(weights <= limit).tolist(), key=lambda i: (weights[i], terms[i]))[:k]


def top_term_weights(spark: SparkSession, root: str, k: int = 20, min_df: int = 3) -> DataFrame:
    """The ``k`` terms pushing most towards spam and towards ham."""
    msgs = labelled_messages(spark, root).withColumn("y", (F.col("label") == "spam").cast("double"))
    features = X.fit_tfidf_model(msgs, "text", min_df=min_df)
    data, n_rows = sized_for_training(features.transform(msgs).select("features", "y"))
    model = _logistic(n_rows, 2000).fit(data)
    data.unpersist()
    terms = X.vocabulary(features)
    w = model.coefficients.toArray()
    rows = []
    for side, ordered in (("spam", heaviest(-w, terms, k)), ("ham", heaviest(w, terms, k))):
        rows += [(side, r + 1, terms[i], float(w[i])) for r, i in enumerate(ordered)]
    schema = "side string, rank int, term string, weight double"
    return spark.createDataFrame(rows, schema)


def _scored(model: PipelineModel, df: DataFrame) -> DataFrame:
    """msg_id, predicted label and class-probability map from a fitted pipeline."""
    out = model.transform(df)
    probs = vector_to_array("probability")
    pmap = F.map_from_arrays(F.array(*[F.lit(c) for c in CLASSES]), probs)
    return out.select("*", pmap.alias("probabilities"),
                      F.element_at(F.array(*[F.lit(c) for c in CLASSES]),
                                   (F.col("prediction") + 1).cast("int")).alias("predicted"))


def train_spam_models(spark: SparkSession, root: str, out_dir: str, seed: int = SEED,
                      test_size: float = 0.2) -> DataFrame:
    """Fit TF-IDF + logistic regression and naive Bayes on a stratified split.

    Features: English stop words removed, unigrams and bigrams, fitted on
    training rows. Writes the leaderboard and the best pipeline (with its
    vocabulary) below ``out_dir``; returns the leaderboard.
    """
    msgs = labelled_messages(spark, root)
    split = stratified_split(msgs, "msg_id", "label", test_size, seed)
    split = split.withColumn("y", (F.array_position(F.array(*[F.lit(c) for c in CLASSES]), F.col("label")) - 1)
                             .cast("double"))
    split = write_parquet(split, os.path.join(out_dir, "split"))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    features = X.fit_tfidf_model(train, "text", stop_words=X.english_stop_words(), bigrams=True)
    train_x, n_train = sized_for_training(features.transform(train).select("features", "y"))
    models = {"logistic": _logistic(n_train, 500).setProbabilityCol("probability"),
              "naive_bayes": NaiveBayes(featuresCol="features", labelCol="y", smoothing=1.0, modelType="multinomial")}
    board = []
    fitted = {}
    for name, est in models.items():
        clf = est.fit(train_x)
        pipe = PipelineModel(list(features.stages) + [clf])
        fitted[name] = pipe
        scored = _scored(pipe, test)
        summary = M.weighted_summary(M.confusion_matrix(scored, "label", "predicted", CLASSES)).collect()[0]
        board.append((name, summary.accuracy, summary.precision, summary.recall, summary.f1, summary.n))
    train_x.unpersist()
    best = sorted(board, key=lambda r: (-r[4], r[0]))[0][0]
    fitted[best].write().overwrite().save(os.path.join(out_dir, "best_model"))
    rows = [(n, a, p, r, f, int(c), n == best) for n, a, p, r, f, c in board]
    schema = ("model string, accuracy double, precision double, recall double, f1 double, "
              "n_test bigint, best boolean")
    return write_parquet(spark.createDataFrame(rows, schema), os.path.join(out_dir, "leaderboard"))


def model_store(spark: SparkSession, root: str) -> str:
    """Where the spam models trained on these messages are kept for this session."""
    base = os.path.dirname(scratch_dir(spark, "spam-store"))
    return os.path.join(base, table_fingerprint(read_table(spark, root, "messages")))


def spam_text_classifier(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Leaderboard of the spam classifiers; the best one is persisted.

    Without ``out_dir`` the models are stored per messages table (by
    content), where the scoring stream finds the best one.
    """
    return train_spam_models(spark, root, out_dir or model_store(spark, root))


def stored_best_model(spark: SparkSession, root: str) -> str:
    """Path of the best spam pipeline for these messages, training it if not stored yet."""
    store = model_store(spark, root)
    path = os.path.join(store, "best_model")
    try:
        spark.read.parquet(os.path.join(store, "leaderboard")).count()
    except AnalysisException:
        train_spam_models(spark, root, store)
    return path


def load_spam_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_messages(model: PipelineModel, msgs: DataFrame) -> DataFrame:
    """msg_id, predicted class and class probabilities for any messages (batch or stream)."""
    return _scored(model, msgs).select("msg_id", "predicted", "probabilities")


SCORE_SCHEMA = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("predicted", T.StringType()),
                             T.StructField("probabilities", T.MapType(T.StringType(), T.DoubleType()))])
