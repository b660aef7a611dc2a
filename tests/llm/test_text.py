"""The text operators against brute force, round trips and held-out accuracy.  All texts are made up for the tests."""

import os
import random
import re
import zlib
from html import unescape

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import licences, mixing, packing, shingle_join
from staylens.llm.folds import held_out
from staylens.llm.language import fit_languages, identify_languages, keep_recognised, predicted
from staylens.llm.main_text import extract_main_text, fit_weights, main_text
from staylens.llm.quality import fit_quality, keep_good, score_quality
from staylens.llm.shingle_join import near_copies
from staylens.llm.storage import tokenizer_path

SYLLABLES = {"xx": "ba ke ti lo mu".split(), "yy": "zorn schi älp gru ick".split(), "zz": "ñal que ión ruz esp".split()}


def words(rng, n, lang="xx"):
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)]


def shingle_set(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_groups(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {(i, len(s), find(i)) for i, s in sets.items()}


def test_near_copies_like_brute_force(spark):
    rng, rows = random.Random(4), []
    shared = words(rng, 60)
    for base in range(12):
        text = words(rng, rng.choice([3, 8, 40, 200])) + (shared if base % 2 else [])
        for _ in range(8 if base else 70):  # one crowd of copies, each with a few words changed
            copy = list(text)
            for _ in range(rng.randint(0, 1 + len(copy) // 40)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            rows.append((len(rows), " ".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "One TWO"), (1004, "one two"), (1005, "same " * 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("set_key", F.lit("clash"))
    assert {tuple(r) for r in near_copies(docs).collect()} == brute_groups(rows)
    assert {tuple(r) for r in near_copies(docs, hot_rows=5).collect()} == brute_groups(rows)
    assert near_copies(docs.limit(0)).count() == 0


def test_common_passage_is_no_index_entry(spark):
    rng = random.Random(8)
    passage = words(rng, 50)
    rows = [(i, passage + words(rng, 50)) for i in range(2000)]
    rows += [(2000 + i, rows[i][1][:-1] + ["changed"]) for i in range(20)]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in rows], "doc_id long, text string").repartition(8)
    profiles = docs.mapInPandas(shingle_join._profiles(5), "doc_id long, set_key long, slot int, n long, bits binary")
    often = shingle_join.often_shared(profiles.where("slot >= 0").select("slot", "bits"))
    entries = docs.mapInPandas(shingle_join._index_entries(5, often, 80, 1000), "sig long, part int, set_key long, n long")
    assert entries.groupBy("sig").count().agg(F.max("count")).first()[0] <= 20
    assert {(r.doc_id, r.component_id) for r in near_copies(docs).collect()} == {(i, i % 2000) for i, _ in rows}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, rng.randint(3, 60), lang)), lang) for i, lang in enumerate(["xx", "yy", "zz"] * 80)]
    rows += [(900, None, "xx"), (901, "", None), (902, "12 #!", "yy"), (903, rows[0][1] * 3000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where(~held_out()))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    hidden = [(i, lang) for i, _, lang in rows[:240] if zlib.crc32(str(i).encode()) % 4 == 2]
    assert hidden and sum(found[i].lang_pred == lang for i, lang in hidden) >= 0.95 * len(hidden)
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "xx"]
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = keep_recognised(docs, model)
    assert kept.schema == docs.schema and {900, 901, 902}.isdisjoint({r.doc_id for r in kept.collect()})
    assert {r.lang_pred for r in identify_languages(docs, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_quality_of_held_out_texts(spark):
    rng, rows = random.Random(2), []
    for i in range(400):
        w = words(rng, rng.randint(20, 80))
        rows.append((i, " ".join(w) + "." if i % 3 else " | ".join(x.upper() + "!!" for x in w), int(i % 3 > 0)))
    rows += [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    machine = fit_quality(docs.select("doc_id", "text").where(~held_out()), docs.select("doc_id", "quality"))
    found = {r.doc_id: r for r in score_quality(docs, machine).collect()}
    hidden = [(i, q) for i, _, q in rows[:400] if zlib.crc32(str(i).encode()) % 4 == 2]
    assert sum(found[i].predicted == q for i, q in hidden) >= 0.95 * len(hidden)
    assert len(found) == 402 and all(0 <= r.score <= 1 for r in found.values())
    assert keep_good(docs, machine).schema == docs.schema


def test_quality_told_by_metadata(spark):
    rng = random.Random(12)
    sites = ["a.example", "b.example", None]
    rows = [(i, " ".join(words(rng, 30)), sites[i % 3], int(i % 3 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `values` string, quality int")
    machine = fit_quality(docs.where(~held_out()), docs.select("doc_id", "quality"), metadata=["values"])
    right = score_quality(docs, machine).join(docs, "doc_id").where(held_out()).select(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] >= 0.95
    kept = keep_good(docs, machine)
    assert kept.schema == docs.schema and {r["values"] for r in kept.collect()} == {"a.example"}
    assert score_quality(docs.limit(0), machine).count() == 0


def test_factor_identity():
    from staylens.llm.quality import RANK, STATISTICS, STEPS, WORDS, FactorisationMachine

    rng, size = np.random.default_rng(0), WORDS + STEPS * STATISTICS
    machine = FactorisationMachine(0.3, rng.normal(size=size), rng.normal(size=(size, RANK)) / 3)
    slots, steps = np.array([3, 9, 40]), WORDS + STEPS * np.arange(STATISTICS)
    feature, x = np.append(slots, steps), np.append(np.full(3, 3**-0.5), np.ones(STATISTICS))
    v = machine.factors[feature] * x[:, None]
    pairs = sum(v[i] @ v[j] for i in range(len(v)) for j in range(i))
    total = 0.3 + machine.weights[feature] @ x + pairs
    assert machine.scores([slots], steps[None])[0] == pytest.approx(1 / (1 + np.exp(-total)))


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    rows = [(i, " ".join(words(rng, rng.choice([0, 1, 30, 200, 900])))) for i in range(150)]
    rows += [(900, None), (901, "  two  spaces \n \n and a\tbreak "), (902, "a <|endoftext|>  b"), (903, "word " * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = packing.pack_documents(docs, tokenizer_path()).toPandas()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for doc, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        own = found[found.doc_id == doc].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length[1:] == 1024).all() and (len(ids) > 1024) == (len(own) > 1)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own.itertuples())
    placed = found.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (ends - placed.length == placed.offset).all() and ends.max() <= 1024
    assert found.sequence_id.nunique() <= -(-found.length.sum() // 1024) + 2
    assert packing.pack_documents(docs.limit(0), tokenizer_path()).count() == 0


def test_weighted_targets_share_the_excess():
    targets = mixing.weighted_targets({"b": 100, "a": 10, None: 100}, (5, 2, 1), 1.5)
    assert targets == {"a": 20.0, "b": pytest.approx(295 * 2 / 3), None: pytest.approx(295 / 3)}
    assert mixing.weighted_targets({}, (1,), 1.5) == {}


def test_flow_reroutes_overlapping_sources():
    # The first pattern fits both quotas; it must leave the second quota to the pattern that fits nothing else.
    assert mixing.routed([10, 10], [[0, 1], [1]], [10, 10], 2) == [10, 10]
    assert mixing.routed([10, 10], [[0], [0, 1]], [25, 5], 2) == [15, 15] or sum(mixing.routed([10, 10], [[0], [0, 1]], [25, 5], 2)) == 30


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 40), [["a"], ["b"], ["a", "b"], [None]][min(i % 6, 3)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    targets = {"a": 9000.0, "b": 15000.0, None: 30001.0}
    found = mixing.mix_sources(docs, targets).collect()
    taken = sum(r["size"] * r.copies for r in found)
    assert len(found) == 3000 and {r.copies for r in found} <= {0, 1, 2} and abs(taken - 54001) <= 4 * 40
    assert {r.doc_id: r.copies for r in found} == {r.doc_id: r.copies for r in mixing.mix_sources(docs, targets).collect()}


def test_main_text_leaves_out_the_rest(spark):
    page = (
        '<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><nav><a href="/">Home</a></nav>'
        '<div class="ad">Buy now, really cheap today</div><article><h1>A &amp; B</h1><p>First   part\n goes <b>here</b>.<br>'
        "<p>Second &eacute;.</p><div class='comments'><p>Nice one</p></div></article><form>Your name</form><footer>All of it</footer>"
    )
    rows = [(i, f"http://x/{i}", page) for i in range(30)] + [(98, None, None), (99, "u", ""), (100, "u", "<p>plain words only")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in extract_main_text(pages, fit_weights(pages)).collect()}
    assert found[3].text == "A & B\nFirst part goes here.\nSecond é." and found[3].n_chars == len(found[3].text)
    assert (found[98].text, found[99].text, found[100].text) == ("", "", "plain words only")


def test_main_text_inside_wrappers():
    article = "<p>" + "Plain words of the article. " * 9 + "</p>"
    aside = '<nav>Home</nav><div class="sidebar">Other pages</div>'
    for mark in ("article", "div"):
        for wrapper in ('div class="content-sidebar-wrap"', 'div class="site has-sidebar"', 'div class="container no-sidebar"', 'div class="search"', "form", "aside"):
            name = wrapper.split()[0]
            text = main_text(f"<body><{wrapper}>{aside}<{mark}>{article}</{mark}></{name}><footer>All of it</footer></body>", {})
            assert text == " ".join(["Plain words of the article."] * 9), (mark, wrapper)
    talk = '<div class="comments"><p>' + "Nice one. " * 99 + "</p></div>"
    assert "Nice" not in main_text(f"<main>{article}{talk}</main>", {}) + main_text(f"<main>{article}</main>{talk}", {})
    assert main_text("<article><p>Short.</p></article><footer>A footer with more words.</footer>", {("text", "p"): 9.0}) == "Short."


def test_whole_articles_with_links_lists_and_tables(spark, data_dir):
    words = " ".join(["plain"] * 30)
    article = (
        f'<h2><a href="/x">A linked heading</a></h2><p>{words} with <a href="/y">a link</a> in <em>the</em> sentence {words}.</p><h3>Prices</h3>'
        "<table><tr><th>Night</th><td>5</td></tr></table><div class='ad'>Buy now</div><p>One more.</p><ul><li>first</li><li>see <a href='/z'>here</a></li></ul><p>End.</p>"
    )
    lines = ["A linked heading", f"{words} with a link in the sentence {words}.", "Prices", "Night", "5", "One more.", "first", "see here", "End."]
    menu = '<ul><li><a href="/">Home</a></li><li><a href="/more">More stories</a></li></ul>'
    linked = [(i, f"<body>{menu}<article>{article}</article><div>Other news</div><div><p>{menu}</p></div></body>") for i in range(40)]
    samples = [spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet"), spark.createDataFrame(linked, "page_id long, html string")]
    for weights in [*map(fit_weights, samples), {}]:
        for mark in ("article", "main", "div"):
            page = f"<body>{menu}<{mark}>{article}</{mark}>{menu}<footer>All of it</footer></body>"
            assert main_text(page, weights).split("\n") == lines, mark
        assert main_text(linked[0][1], weights).split("\n") == lines


def test_marked_articles_of_the_pages_table(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    for r in extract_main_text(pages, fit_weights(pages)).join(pages.select("page_id", "html"), "page_id").collect():
        inner = re.search("<article>(.*)</article>", r.html, re.S)
        blocks = re.split("</?(?:p|h1)>", re.sub("</?b>", "", inner[1]).replace("<br>", " ")) if inner else []
        assert r.text.split() == unescape(" ".join(blocks)).split()


def test_licence_notices(spark):
    lines = ["Foo bar.", "Released under the MIT License.", "You need a driving licence to rent a car."]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, None), (3, ""), (4, "Licensed under the Apache License, Version 2.0.")], "doc_id long, text string")
    found = {(r.doc_id, r.paragraph): (r.family, r.confirmed) for r in licences.find_licences(docs, licences.fit_licences()).collect()}
    assert found == {(1, 1): ("mit", True), (1, 2): ("unknown", False), (4, 0): ("apache", True)}


def test_licence_notices_that_do_not_mention_rights(spark):
    notices = {
        "Released under GPLv3.": "gpl",
        "This text is available under CC BY-SA 4.0.": "cc-by",
        "Dedicated under CC0 1.0.": "public-domain",
        "Distributed under the GNU GPL, version 2 or later.": "gpl",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that ...": "bsd",
    }
    docs = spark.createDataFrame([(1, "\n".join(["He was released under the bridge.", *notices]))], "doc_id long, text string")
    found = licences.find_licences(docs, licences.fit_licences()).collect()
    assert {r.paragraph: r.family for r in found} == dict(enumerate(notices.values(), 1))


def test_licence_notices_have_a_telling_word():
    model = licences.fit_licences()
    telling, place = set(licences.telling_words(model)), {s: i for i, s in enumerate(model.vocabulary)}
    others = sorted({w for s in model.vocabulary for w in s.split()} - telling)
    pattern, rng = licences._any_word(sorted(telling)), random.Random(6)
    for text in [" ".join(others)] + [" ".join(rng.choices(others, k=rng.randint(1, 40))) for _ in range(2000)]:
        score = model.bias + model.weights[[place[s] for s in licences.sequences(text) if s in place]].sum(0)
        assert score.argmax() == len(model.families) - 1 and not re.search(pattern, text)
    assert all(re.search(pattern, w.replace("#", "3.0")) for w in telling)


def test_pipeline_keeps_the_columns(spark, data_dir):
    import corpus_pipeline

    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
    assert docs.count() > 0


def test_one_row_of_each_group_of_copies_stays(spark):
    import corpus_pipeline

    rng = random.Random(7)
    a, b, c, d = (" ".join(words(rng, 40)) for _ in range(4))
    rows = [(1, a, "x"), (2, b, "x"), (2, b, "x"), (2, b, "x"), (3, a, "x"), (3, c, "x"), (None, d, "x"), (None, d, "y"), (None, c, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = [tuple(r) for r in corpus_pipeline.distinct(spark, docs, "").collect()]
    assert sorted((t, i) for i, t, _ in found if i) == sorted([(a, 1), (b, 2), (c, 3)])
    assert [(i, t) for i, t, _ in found if not i] == [(None, d)]
    again = corpus_pipeline.distinct(spark, spark.createDataFrame(rows[::-1], docs.schema), "").collect()
    assert sorted(found, key=str) == sorted(map(tuple, again), key=str)


def test_languages_do_not_depend_on_neighbours(spark):
    rng = random.Random(8)
    rows = [(" ".join(words(rng, 30, lang)), lang) for lang in ["xx", "yy", "zz"] * 20]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    alone = predicted(model, ["ba"])[1][0]
    assert all(predicted(model, ["ba", text])[1][0] == alone for text, _ in rows)


def test_url_filter_stays_small_over_many_keys(spark):
    from staylens.llm.url_filter import bloom_cascade

    listed = spark.createDataFrame([(f"{i}.com/",) for i in range(5)], "key string")
    levels = bloom_cascade(listed, spark.range(200_000).select(F.concat("id", F.lit(".com/")).alias("key")))
    assert sum(len(level.words) for level in levels) < 30
