"""URL verdicts from rules, and from character language models where no rule fits.

Two variable-order Markov models, one of accepted and one of rejected URLs,
give each character a smoothed probability after the characters before it. The
mean difference of the log probabilities, against a threshold between the two
classes' own means, decides. Everything is column expressions, joins and
aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.session import scratch_dir
from plover.sources.tables import write_parquet

ORDER = 5
#: Weight of the shorter context's probability, in observations.
BACKOFF = 5.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty for null and for text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"\A[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as ``struct<rule, verdict>``, else null; of equally long ones the first.

    A rule is ``host/path``; it fits its host and all subdomains where the path begins with the rule's.
    """
    choice = None
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, _, tail = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + tail)
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        choice = F.when(fits, value) if choice is None else choice.when(fits, value)
    return choice


def _grams(text: Column) -> Column:
    """Every character with the ``ORDER - 1`` before it; the start is padded."""
    padded = F.concat(F.lit("\n" * (ORDER - 1)), text)
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substr(padded, i, F.lit(ORDER)))


def _log_ratios(grams: DataFrame) -> DataFrame:
    """``gram, ratio``: log probability of its last character among accepted less among rejected URLs.

    ``grams`` has ``gram`` and its number of occurrences in each class,
    ``allow`` and ``block``. From the shortest context to the longest, the
    estimate is mixed with the one before.
    """
    classes = ("allow", "block")
    total = grams.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in classes],
                      F.countDistinct(F.right("gram", F.lit(1))).alias("letters")).first()
    table = grams.select("gram", *[F.lit(1.0 / max(1, total.letters)).alias(f"p_{c}") for c in classes])
    for n in range(1, ORDER + 1):
        ending, context = F.right("gram", F.lit(n)), F.substr("gram", F.lit(ORDER - n + 1), F.lit(n - 1))
        seen = grams.groupBy(ending.alias("ending")).agg(*[F.sum(c).alias(f"n_{c}") for c in classes])
        if n == 1:
            seen = seen.select("*", *[F.lit(total[c]).alias(f"of_{c}") for c in classes])
        else:
            before = grams.groupBy(context.alias("context")).agg(*[F.sum(c).alias(f"of_{c}") for c in classes])
            seen = seen.join(before, F.substr("ending", F.lit(1), F.lit(n - 1)) == F.col("context")).drop("context")
        mixed = [((F.col(f"n_{c}") + BACKOFF * F.col(f"p_{c}")) / (F.col(f"of_{c}") + BACKOFF)).alias(f"p_{c}") for c in classes]
        table = table.join(seen, ending == F.col("ending")).select("gram", *mixed)
    return table.select("gram", (F.ln("p_allow") - F.ln("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict, score`` to every row of ``pages``.

    ``verdict`` is ``allow`` or ``block``: the longest fitting rule's, or the
    models' where ``rule`` is null. The models learn from the URLs that rules
    decide. ``score`` is the mean log ratio less the threshold, null where a
    rule decides. Null URLs, URLs without host and path, and any URL when one
    class has no examples are allowed. Existing columns of these names are replaced.
    """
    folder = scratch_dir(pages.sparkSession, "urls")
    host, path = host_and_path(F.col(f"`{url_col}`"))
    judged = (pages.drop("host", "path", "rule", "verdict", "score").withColumn("host", host).withColumn("path", path)
                   .withColumn("_match", matching_rule(F.col("host"), F.col("path"), rules)))
    texts = write_parquet(judged.groupBy(F.concat("host", "path").alias("text"), F.col("_match.verdict").alias("verdict"))
                                .agg(F.count(F.lit(1)).alias("n")).where("text <> ''"), f"{folder}/texts")
    letters = texts.select("text", "verdict", F.explode(_grams(F.col("text"))).alias("gram"))
    counted = write_parquet(letters.groupBy("gram").agg(*[F.count(F.when(F.col("verdict") == c, 1)).alias(c) for c in ("allow", "block")]),
                            f"{folder}/grams")
    ratios = write_parquet(_log_ratios(counted), f"{folder}/ratios")
    means = write_parquet(letters.join(ratios, "gram").groupBy("text", "verdict").agg(F.avg("ratio").alias("mean")), f"{folder}/means")
    by_class = {r.verdict: r.m for r in means.where("verdict IS NOT NULL").groupBy("verdict").agg(F.avg("mean").alias("m")).collect()}
    threshold = sum(by_class.values()) / 2 if len(by_class) == 2 else float("-inf")
    scores = means.where("verdict IS NULL").select(F.col("text").alias("_text"), (F.col("mean") - threshold).alias("score"))
    text = F.when(F.col("_match").isNull(), F.concat("host", "path"))
    return (judged.withColumn("_key", text).join(scores, F.col("_key") == F.col("_text"), "left")
                  .withColumn("rule", F.col("_match.rule"))
                  .withColumn("verdict", F.coalesce(F.col("_match.verdict"), F.when(F.col("score") < 0, "block").otherwise("allow")))
                  .drop("_match", "_key", "_text"))
