"""The jobs over training data and the pipeline's stages against plain Python, on small tables made up for the tests."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staylens.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def saved(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_url_rules(spark, tmp_path):
    cases = {
        "http://www.Example.com/en/a?x": ("www.example.com", "/en/a", "www.example.com/en/", "allow"), "https://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
        "http://a.example.com/en/x#y": ("a.example.com", "/en/x", "example.com/en/", "block"), "http://example.com/english": ("example.com", "/english", "com/", "allow"),
        "x://a.net/es/1": ("a.net", "/es/1", "net/es/", "block"), "x://net/fr/": ("net", "/fr/", "net/fr/", "block"), "x://a.planet/fr/": ("a.planet", "/fr/", None, "allow"),
        "a.com/": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    root = saved(spark.createDataFrame(list(enumerate(cases)), "page_id long, url string"), tmp_path, "pages")
    found = jobs.judged_urls_job(spark, root).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == list(cases.values())


def test_top_vectors_round_down_to_whole_numbers(spark, tmp_path):
    rng = np.random.default_rng(8)
    v = rng.normal(size=(230, 4)).astype(np.float32)
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(300, None), (400, [float("inf")] * 4), (500, [1.0, None, 1.0, 1.0])]
    found = jobs.top_vectors_job(spark, saved(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), tmp_path, "embeddings")).collect()
    whole = np.floor(1024 * v.astype(float)).astype(int)
    expected = set()
    for q in (0, 100, 200):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:10]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == expected


def test_source_mix_near_its_targets(spark, tmp_path):
    texts = [(i, " ".join(["word"] * (1 + i % 7)), ["b", "a", None][i % 3]) for i in range(900)] + [(900, None, "a"), (901, "", None)]
    found = jobs.source_mix_job(spark, saved(spark.createDataFrame(texts, "doc_id long, text string, source string"), tmp_path, "documents")).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t, _ in texts}
    assert {r.doc_id: r["size"] for r in found} == sizes and all(0 <= r.taken <= 2 * r["size"] for r in found)
    own = {s: sum(sizes[i] for i, _, source in texts if source == s) for s in ("a", "b", None)}
    # "a" would take more than twice its size, so "b" and the null source share the rest by weight: 2 to 1.
    rest = 1.5 * sum(own.values()) - 2 * own["a"]
    targets = {"a": 2 * own["a"], "b": rest * 2 / 3, None: rest / 3}
    for s in own:
        rows = [r for r in found if r.source == s]
        assert {(r.source_size, round(r.target, 6)) for r in rows} == {(own[s], round(targets[s], 6))}
        assert abs(sum(r.taken for r in rows) - targets[s]) <= 7


CLASHING = ("size", "sources", "pattern", "key", "more", "step1", "copies", "copy", "rest", "whole", "number", "row", "document", "component_id", "order")


@pytest.mark.parametrize("stage", [corpus_pipeline.distinct, corpus_pipeline.mixed])
def test_stages_keep_all_columns_as_they_are(spark, stage):
    rng = np.random.default_rng(9)
    texts = [" ".join(map(str, rng.integers(0, 999, 40))) for _ in range(60)]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(0, texts[0], "s"), (None, texts[1], None), (70, None, None), (71, "", "s"), (72, "long " * 200_000, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.select("*", *[F.concat(F.lit(c), F.coalesce("doc_id", F.lit(-1))).alias(c) for c in CLASHING])
    found = stage(spark, docs, "")
    assert found.schema.simpleString() == docs.schema.simpleString()
    kept = found.collect()
    assert {tuple(r) for r in kept} <= {tuple(r) for r in docs.collect()} and len(kept) >= 60
    assert stage(spark, docs.limit(0), "").count() == 0
