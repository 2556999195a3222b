"""Vector search against brute force, URL parts and rules against a plain version."""

from __future__ import annotations

import numpy as np

from plover.llm import urls, vector_search
from plover.llm.jobs import URL_RULES


def test_nearest_is_exact(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(600, 9)), 2)
    vectors[100:300] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [rows[0]] * 15 + [(None, vectors[0].tolist()), (700, None), (701, [float("nan")] * 9), (702, [None] * 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in vector_search.nearest(table, table.where("vec_id % 100 = 0"), block=3).collect())
    whole = np.floor(vectors * 1024).astype(np.int64)
    want = []
    for q in range(0, 600, 100):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:10]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)]
    assert got == want
    assert vector_search.nearest(table, table.limit(0)).isEmpty()
    assert vector_search.nearest(table.limit(0), table).isEmpty()


def test_cells_leave_exact_vectors_unread(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4000, 16))
    vectors[1000:2500] = vectors[7]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    stored = vector_search.store_cells(vector_search.whole_vectors(table), 10, str(tmp_path / "vectors"))
    assert stored.count() == 4000 - 1501 + 11
    asked = vector_search.whole_vectors(table.where("vec_id % 400 = 0")).withColumnRenamed("vec_id", "query").selectExpr(
        "query", "query AS vec_id", "vector")
    able = vector_search.candidates(stored, asked, 10, 4, str(tmp_path / "bounds"))
    assert able.groupBy("query").count().where("count < 10 OR count > 60").isEmpty()


def test_bounds_hold_for_every_vector_of_a_cell():
    rng = np.random.default_rng(3)
    vectors, queries = rng.integers(-9000, 9000, (300, 7)), rng.integers(-3000, 3000, (20, 7)).astype(float)
    width = np.abs(vectors).max(axis=1) // 127 + 1
    cells = np.floor(vectors / width[:, None])
    assert cells.min() >= -128 and cells.max() <= 127
    lower, upper = vector_search.score_bounds(queries, cells, width)
    exact = queries @ vectors.T
    assert (lower <= exact).all() and (exact <= upper).all()


def test_url_rules_and_models(spark):
    cases = {
        "http://WWW.Example.com/en/A?x": ("www.example.com", "/en/A", "www.example.com/en/", "allow"),
        "https://m.example.com/en/1#top": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://a.com/": ("a.com", "/", "com/", "allow"),
        "http://xnet/es/": ("xnet", "/es/", None, None),
        "http://x.net/es/": ("x.net", "/es/", "net/es/", "block"),
        "http://a.com?q": ("a.com", "", None, None),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url) for i, url in enumerate([*cases, *[f"http://good{i}.com/news" for i in range(40)], *[f"http://casino{i}.net/es/" for i in range(40)],
                                              "http://casino99.org/es/", "http://good99.org/news"])]
    got = {r.url: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), URL_RULES).collect()}
    for url, (host, path, rule, verdict) in cases.items():
        r = got[url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ({verdict} if verdict else {"allow", "block"})
    assert got["http://casino99.org/es/"].verdict == "block" and got["http://good99.org/news"].verdict == "allow"
    alone = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    assert urls.judge_urls(alone, URL_RULES).first().verdict == "allow"
