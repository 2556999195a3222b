"""A hash tree over a table's rows, to prove that a row belongs to a data set and is unchanged.

The leaves of each group form a tree in which every run of ``fan_out``
neighbours is hashed to their parent; the groups' top hashes form one more tree
of the same kind. Each level is one self-join: a node's hash is sent to the
computed indices of its siblings, and the first node of every run, which then
knows the whole run, emits the parent. A row's proof is the siblings on its way
to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.ranking import broadcast_if_small, with_row_number
from plover.session import scratch_dir
from plover.sources.tables import write_parquet

NO_PATH = "CAST(array() AS array<struct<before:binary,after:binary>>)"


def record_hash(*fields: Column) -> Column:
    """SHA-256 in hex of a row's fields: ``-`` for null, else byte count, ``:`` and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _joined(nodes: Column) -> Column:
    return F.aggregate(nodes, F.lit(b""), lambda all_, node: F.concat(all_, node["hash"]))


def _link(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Add the hashes of the siblings ``before`` and ``after`` each node of ``tree, at, n, hash``; ``n`` is its level's size."""
    slot = F.col("at") % fan_out
    sent = (nodes.where("n > 1").withColumn("shift", F.explode(F.sequence(F.lit(1), F.lit(fan_out - 1))))
                 .select("tree", (F.col("at") - slot + (slot + F.col("shift")) % fan_out).alias("at"), F.struct("at", "hash").alias("sibling")))
    siblings = sent.groupBy("tree", "at").agg(F.array_sort(F.collect_list("sibling")).alias("siblings"))
    known = F.coalesce("siblings", F.array().cast("array<struct<at:bigint,hash:binary>>"))
    return (nodes.join(siblings, ["tree", "at"], "left")
                 .withColumn("before", _joined(F.filter(known, lambda s: s["at"] < F.col("at"))))
                 .withColumn("after", _joined(F.filter(known, lambda s: s["at"] > F.col("at")))).drop("siblings"))


def _climb(spark: SparkSession, nodes: DataFrame, fan_out: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The linked nodes of every level, lowest first, and the top node of every tree."""
    levels: list[DataFrame] = []
    left = nodes.agg(F.max("n")).first()[0] or 0
    while True:
        linked = write_parquet(_link(nodes, fan_out), f"{folder}/{len(levels)}")
        levels.append(linked)
        if left <= 1:
            break
        left = -(-left // fan_out)
        nodes = linked.where(f"n > 1 AND at % {fan_out} = 0").select(
            "tree", (F.col("at") / fan_out).cast("long").alias("at"), F.ceil(F.col("n") / fan_out).alias("n"),
            F.unhex(F.sha2(F.concat(_text(F.col("hash")), _text(F.col("after"))), 256)).alias("hash"))
    tops = levels[0].where("n = 1").select("tree", "hash")
    for level in levels[1:]:
        tops = tops.union(level.where("n = 1").select("tree", "hash"))
    return levels, tops


def _paths(levels: list[DataFrame], fan_out: int) -> DataFrame:
    """The lowest level with ``path``: the siblings of each node and of all nodes above it in its tree."""
    above = None
    for level in reversed(levels):
        own = F.when(F.col("n") > 1, F.array(F.struct("before", "after"))).otherwise(F.expr(NO_PATH))
        level = level.withColumn("path", own).drop("before", "after", "hash", "n")
        if above is not None:
            level = (level.withColumn("parent", (F.col("at") / fan_out).cast("long"))
                          .join(above.select("tree", F.col("at").alias("parent"), F.col("path").alias("further")), ["tree", "parent"], "left")
                          .withColumn("path", F.concat("path", F.coalesce("further", F.expr(NO_PATH)))).drop("parent", "further"))
        above = level
    return above


def seal(leaves: DataFrame, fan_out: int = 8) -> DataFrame:
    """Build the hash trees over ``leaves`` and add each row's ``subroot``, ``root`` and ``path``.

    ``leaves`` has ``part`` (the group, any text or null), ``key`` (an integer
    that orders a group) and ``leaf`` (SHA-256 in hex); other columns are kept.
    Null keys and groups come first, equal keys are ordered by their leaf, and
    repeated rows are leaves of their own. An empty table gives an empty result.
    ``path`` lists, from the leaf up to the root, the digests ``before`` and
    ``after`` each node in its run; ``proof_hash`` and ``folded`` read it.
    """
    spark = leaves.sparkSession
    folder = scratch_dir(spark, "manifest")
    rows = leaves.select("part", "key", "leaf", F.struct(*leaves.columns).alias("row"))
    rows = with_row_number(rows, [F.col("part").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("leaf")], "place")
    # A group's first place names its tree; these names are in the order of the groups.
    trees = broadcast_if_small(rows.groupBy(F.col("part").alias("_part")).agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("n")))
    nodes = rows.join(trees, F.col("part").eqNullSafe(F.col("_part"))).select(
        "tree", (F.col("place") - F.col("tree")).alias("at"), "n", F.unhex("leaf").alias("hash"), "row")
    levels, subroots = _climb(spark, nodes, fan_out, f"{folder}/groups")
    ranked = with_row_number(subroots.withColumnRenamed("tree", "group"), [F.col("group")], "at").withColumn("subroot", F.col("hash"))
    upper, root = _climb(spark, ranked.select(F.lit(0).cast("long").alias("tree"), "at", F.lit(ranked.count()).cast("long").alias("n"), "hash", "group", "subroot"),
                         fan_out, f"{folder}/top")
    tops = _paths(upper, fan_out).select(F.col("group").alias("tree"), "subroot", F.col("path").alias("rest"))
    return (_paths(levels, fan_out).join(broadcast_if_small(tops, 100_000), "tree").join(F.broadcast(root.select(F.col("hash").alias("root"))))
            .select("row.*", _text(F.col("subroot")).alias("subroot"), _text(F.col("root")).alias("root"), F.concat("path", "rest").alias("path")))


def proof_hash(path: Column) -> Column:
    """SHA-256 in hex of all sibling digests of a path, in order."""
    return F.sha2(F.aggregate(path, F.lit(""), lambda text, run: F.concat(text, _text(run["before"]), _text(run["after"]))), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the siblings of a path give; it equals the sealed root only for the sealed leaf."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(_text(run["before"]), node, _text(run["after"])), 256))
