"""Hash trees against a plain version that follows every row by hand. All texts are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from plover.llm import jobs, manifest


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves: list[str], fan_out: int) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Top hash, and for each leaf its siblings before and after, level by level."""
    places, paths, level = list(range(len(leaves))), [[] for _ in leaves], leaves
    while len(level) > 1:
        for i, at in enumerate(places):
            first = at // fan_out * fan_out
            paths[i].append((level[first:at], level[at + 1:first + fan_out]))
            places[i] = at // fan_out
        level = [digest(*level[i:i + fan_out]) for i in range(0, len(level), fan_out)]
    return level[0], paths


def check(spark, rows: list[tuple[str | None, int | None, str]], fan_out: int) -> None:
    table = spark.createDataFrame([(part, key, digest(text), "kept", 1) for part, key, text in rows],
                                  "part string, key long, leaf string, tree string, n int")
    sealed = manifest.seal(table, fan_out).withColumn("proof", manifest.proof_hash(F.col("path"))).withColumn(
        "again", manifest.folded(F.col("leaf"), F.col("path"))).withColumn("other", manifest.folded(F.sha2(F.lit("forged"), 256), F.col("path")))
    got = sealed.collect()
    order = sorted(((part is not None, (part or "").encode(), key is not None, key or 0, digest(text)) for part, key, text in rows))
    groups: dict[tuple, list[str]] = {}
    for row in order:
        groups.setdefault(row[:2], []).append(row[4])
    trees = [plain_tree(leaves, fan_out) for leaves in groups.values()]
    root, upper = plain_tree([top for top, _ in trees], fan_out)
    want = [(leaf, top, digest(*[h for before, after in path + above for h in before + after]))
            for leaves, (top, paths), above in zip(groups.values(), trees, upper) for leaf, path in zip(leaves, paths)]
    assert sorted((r.leaf, r.subroot, r.proof) for r in got) == sorted(want)
    assert all(r.root == r.again == root != r.other and r.tree == "kept" and r.n == 1 for r in got)


def test_trees_of_every_shape(spark):
    rows = [("a", i, f"a{i}") for i in range(75)] + [("b", 1, "alone"), ("ä", 2, "x"), ("ä", 1, "y"), ("", 5, "z")]
    rows += [(None, None, "p"), (None, None, "q"), (None, 3, "same"), (None, 3, "same"), (None, 3, "tie")]
    check(spark, rows, 8)
    check(spark, rows, 2)
    check(spark, [("only", 1, "row")], 8)
    assert manifest.seal(spark.createDataFrame([], "part string, key long, leaf string")).isEmpty()


def test_record_hash(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string").select(manifest.record_hash(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == digest("2:12-2:é")


def test_only_changed_documents_fail(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = jobs.dataset_manifest(spark, odd)
    assert got.count() == docs.count()
    changed = docs.where("crc32(cast(doc_id AS string)) % 3 = 0 AND text RLIKE '[A-Z]'")
    assert got.where("NOT verified").count() == changed.count() > 0
    assert got.where("verified AND folded_root <> root").isEmpty()
