"""The vector and url operators against brute force.  All rows are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from staylens.llm.url_filter import bloom_cascade, judge_urls, member
from staylens.llm.vector_dedup import near_vectors
from staylens.llm.vector_search import top_inner_products


def test_top_products_like_brute_force(spark):
    rng = np.random.default_rng(1)
    v = rng.integers(-5, 6, (3000, 6))
    v[100:160] = v[0]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, v array<long>")
    found = top_inner_products(table, table.where("vec_id % 100 = 0"), k=7).toPandas()
    for query, own in found.groupby("query_id"):
        scores = v @ v[query]
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:7]
        own = own.sort_values("rank")
        assert own.vec_id.tolist() == best and own.score.tolist() == scores[best].tolist()
    assert found.query_id.nunique() == 30
    assert top_inner_products(table.limit(0), table).count() == 0
    assert top_inner_products(table.limit(3), table.limit(3)).count() == 6


def test_near_vectors_like_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(300, 16))
    v = np.concatenate([base, base[:90] + rng.normal(size=(90, 16)) * 0.25, np.repeat(base[:1], 40, 0)]).astype(np.float32)
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), recall=0.9999).toPandas().set_index("vec_id")
    unit = v.astype(float) / np.linalg.norm(v.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = np.arange(len(v))
    for _ in range(20):
        root = np.array([root[row].min() for row in near])
    assert (found.n_links[: len(v)].sort_index() == near.sum(1) - 1).mean() > 0.99
    assert (found.component_id.loc[range(len(v))] == root).mean() > 0.99
    assert found.loc[[900, 901, 902, 903, 904], "kept"].all() and found.n_links.loc[900:].sum() == 0


def test_cascade_is_exact_on_its_universe(spark):
    listed = spark.range(0, 3000, 3).select(F.col("id").cast("string").alias("key"))
    every = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    levels = bloom_cascade(listed, every.union(every))
    wrong = every.where(member(levels, F.col("key")) != (F.col("key").cast("int") % 3 == 0))
    assert len(levels) > 2 and wrong.count() == 0
    assert bloom_cascade(listed.limit(0), every) == []


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("a.com/x/", "block"), ("w.a.com/x/", "allow"), (None, "block")], "rule string, verdict string")
    urls = ["http://W.a.com/x/1?q", "https://v.a.com/x/1#t", "http://ba.com/x/", "http://a.com", "a.com/x/", None, "http://a.org/x/", "http://a.com/X/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).orderBy("page_id").collect()]
    assert found == [
        ("w.a.com", "/x/1", "w.a.com/x/", "allow"), ("v.a.com", "/x/1", "a.com/x/", "block"), ("ba.com", "/x/", "com/", "allow"),
        ("a.com", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.org", "/x/", None, "allow"), ("a.com", "/X/", "com/", "allow"),
    ]
    assert judge_urls(pages, rules.limit(0)).where("rule is not null").count() == 0
