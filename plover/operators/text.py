"""Text features: tokens, TF-IDF weights and multinomial naive Bayes.

Tokens are maximal runs of two or more word characters (Unicode letters,
digits, underscore) of the lower-cased text. TF-IDF uses the smoothed idf
``ln((1 + n) / (1 + df)) + 1`` and L2-normalised rows.

Two equivalent forms are provided: a long form (one row per document and
term, exact and SQL-checkable) and an MLlib pipeline form (sparse vectors,
savable with the fitted classifier, usable on a stream).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (IDF, CountVectorizer, ElementwiseProduct, NGram, Normalizer, RegexTokenizer,
                                SQLTransformer, StopWordsRemover)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.operators.ranking import broadcast_if_small

TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def english_stop_words() -> list[str]:
    """Spark's built-in English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokens(text: str | Column, stop_words: list[str] | None = None, bigrams: bool = False) -> Column:
    """Token array of the text; stop words removed before bigrams are formed."""
    col = F.col(text) if isinstance(text, str) else text
    toks = F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)
    if stop_words:
        stop = F.array(*[F.lit(w) for w in sorted(set(stop_words))])
        toks = F.filter(toks, lambda t: ~F.array_contains(stop, t))
    if bigrams:
        pairs = F.zip_with(F.slice(toks, 1, F.greatest(F.size(toks) - 1, F.lit(0))),
                           F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))),
                           lambda a, b: F.concat(a, F.lit(" "), b))
        toks = F.concat(toks, F.when(F.size(toks) > 1, pairs).otherwise(F.array().cast("array<string>")))
    return toks


def term_counts(docs: DataFrame, id_col: str, text_col: str, stop_words: list[str] | None = None,
                bigrams: bool = False) -> DataFrame:
    """(id, term, tf): occurrences of each term in each document."""
    exploded = docs.select(id_col, F.explode(tokens(text_col, stop_words, bigrams)).alias("term"))
    return exploded.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def fit_idf(counts: DataFrame, id_col: str, n_docs: Column | int, min_df: int = 1) -> DataFrame:
    """Vocabulary (term, df, idf) of terms in at least ``min_df`` documents."""
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_df)
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    return df.withColumn("idf", F.log((1 + n) / (1 + F.col("df"))) + 1)


def tfidf_weights(counts: DataFrame, vocab: DataFrame, id_col: str) -> DataFrame:
    """(id, term, tf, weight): tf·idf over the vocabulary, L2-normalised per document."""
    joined = counts.join(broadcast_if_small(vocab.select("term", "idf")), "term")
    raw = joined.withColumn("_raw", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", F.col("tf").cast("long"), (F.col("_raw") / norm).alias("weight"))


def naive_bayes_scores(weights: DataFrame, labels: DataFrame, id_col: str, label_col: str,
                       classes: list[str], alpha: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes on TF-IDF weights, trained and scored on the same rows.

    θ_c(t) = (W_c(t) + alpha) / (Σ_t W_c(t) + alpha·V) with W_c(t) the weight
    sum of term t over class c; the prior is the class share (no
    smoothing). Returns one row per document of ``labels`` with a
    ``p_<class>`` probability column per class (softmax of the log scores).
    """
    vocab_size = weights.select(F.count_distinct("term")).scalar()
    labelled = weights.join(labels.select(id_col, label_col), id_col)
    per_term = labelled.groupBy("term").pivot(label_col, classes).agg(F.sum("weight")).fillna(0.0)
    totals = per_term.agg(*[F.sum(F.col(f"`{c}`")).alias(c) for c in classes])
    n_rows = labels.select(F.count(F.lit(1))).scalar()
    priors = labels.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"))
    prior = {c: priors.where(F.col(label_col) == c).select(F.log(F.sum("_n") / n_rows)).scalar() for c in classes}
    log_theta = per_term.select("term", *[
        (F.log(F.col(f"`{c}`") + alpha) - F.log(totals.select(F.col(c)).scalar() + alpha * vocab_size)).alias(f"_lt_{c}")
        for c in classes])
    doc_sums = (weights.join(broadcast_if_small(log_theta), "term")
                       .groupBy(id_col)
                       .agg(*[F.sum(F.col("weight") * F.col(f"_lt_{c}")).alias(f"_s_{c}") for c in classes]))
    scored = labels.select(id_col).join(doc_sums, id_col, "left")
    scores = {c: prior[c] + F.coalesce(F.col(f"_s_{c}"), F.lit(0.0)) for c in classes}
    top = F.greatest(*scores.values())
    expd = {c: F.exp(s - top) for c, s in scores.items()}
    denom = sum(expd.values(), F.lit(0.0))
    return scored.select(id_col, *[(expd[c] / denom).alias(f"p_{c}") for c in classes])


def tfidf_pipeline_stages(text_col: str, stop_words: list[str] | None, bigrams: bool, min_df: int):
    """Unfitted MLlib stages producing raw term counts from text."""
    stages = [RegexTokenizer(inputCol=text_col, outputCol="_tok", pattern=TOKEN_PATTERN, gaps=False,
                             toLowercase=True, minTokenLength=2)]
    current = "_tok"
    if stop_words:
        stages.append(StopWordsRemover(inputCol=current, outputCol="_tok_sw", stopWords=stop_words,
                                       caseSensitive=False))
        current = "_tok_sw"
    if bigrams:
        stages.append(NGram(n=2, inputCol=current, outputCol="_bi"))
        stages.append(SQLTransformer(statement=f"SELECT *, concat({current}, _bi) AS _terms FROM __THIS__"))
        current = "_terms"
    counter = CountVectorizer(inputCol=current, outputCol="_tf", minDF=float(min_df), vocabSize=(1 << 31) - 1)
    return stages, counter


def fit_tfidf_model(train: DataFrame, text_col: str, features_col: str = "features",
                    stop_words: list[str] | None = None, bigrams: bool = False, min_df: int = 1) -> PipelineModel:
    """Fit the TF-IDF feature pipeline on training rows.

    Counts come from ``CountVectorizer``; MLlib's ``IDF`` gives
    ``ln((n + 1)/(df + 1))``, so the fitted vector plus one scales the counts
    (``ElementwiseProduct``) before L2 normalisation — the same weights as
    the long form, as sparse vectors.
    """
    stages, counter = tfidf_pipeline_stages(text_col, stop_words, bigrams, min_df)
    prefix = PipelineModel(stages).transform(train) if stages else train
    cv_model = counter.fit(prefix)
    counted = cv_model.transform(prefix)
    idf_model = IDF(inputCol="_tf", outputCol="_idf_unused", minDocFreq=0).fit(counted)
    scale = Vectors.dense([v + 1.0 for v in idf_model.idf.toArray()])
    return PipelineModel(stages + [cv_model,
                                   ElementwiseProduct(scalingVec=scale, inputCol="_tf", outputCol="_raw"),
                                   Normalizer(p=2.0, inputCol="_raw", outputCol=features_col)])


def vocabulary(model: PipelineModel) -> list[str]:
    """Term of each feature index of a fitted TF-IDF pipeline."""
    for stage in model.stages:
        if hasattr(stage, "vocabulary"):
            return list(stage.vocabulary)
    raise ValueError("pipeline has no fitted CountVectorizer")
