"""Words in reviews and listings: hand-labelled opinions, odd letters and repeated reviews.  All sentences are made up for the tests."""

import time

import pytest
from pyspark.sql import functions as F

from staylens.functions.sentiment import opinions
from staylens.plans import words as W

# Sentences with the feeling a reader would give them: 1 good, -1 bad.  None of them served to choose the opinion words.
LABELLED = [
    ("We had a great time and the bed was very comfortable.", 1), ("The flat was not clean at all.", -1),
    ("Never had such a good host, he even met us at the station!", 1), ("The shower was broken and nobody answered our calls.", -1),
    ("I would not recommend this place to anyone.", -1), ("Everything as described, wonderful view over the river.", 1),
    ("There was mold in the bathroom.", -1), ("It wasn't noisy, although the bar is next door.", 1),
    ("Small but lovely studio, perfect for two.", 1), ("Street noise kept us awake, the walls are thin and the room was cold.", -1),
    ("Die Wohnung war sauber und ruhig.", 1), ("Leider war das Zimmer nicht sauber.", -1), ("Sehr laut und das Bett war unbequem.", -1),
    ("Tolle Lage, gerne wieder, wir waren rundum zufrieden und es war gemütlich.", 1), ("Appartement très propre et hôte charmant.", 1),
    ("Ce n'est pas propre, nous avons été déçus.", -1), ("Le quartier est bruyant la nuit.", -1), ("Séjour parfait, je recommande !", 1),
    ("El piso estaba sucio y olía mal.", -1), ("Muy buena ubicación y todo limpio.", 1), ("No es cómodo para cuatro personas.", -1),
    ("Casa pulita e host gentile.", 1), ("La camera non era pulita.", -1), ("Posizione ottima, torneremo!", 1),
    ("Apartamento limpo e muito confortável.", 1), ("O quarto não era limpo.", -1), ("Péssimo atendimento.", -1),
    ("Worst stay of our trip.", -1), ("The host isn’t friendly.", -1), ("Cozy, spotless, and close to everything.", 1),
]


@pytest.fixture(scope="module")
def scores(spark):
    rows = [(i, 1, text) for i, (text, _) in enumerate(LABELLED)] + [(0, 1, LABELLED[0][0]), (100, 1, ""), (101, 1, "Arrived on Monday."), (102, 1, None)]
    return {r.id: r.score for r in W.review_scores(spark.createDataFrame(rows, "id long, listing_id long, comments string")).collect()}


def test_hand_labelled_sentences(scores):
    right = [(scores[i] or 0) * side > 0 for i, (_, side) in enumerate(LABELLED)]
    assert sum(right) >= 0.9 * len(right), [text for ok, (text, _) in zip(right, LABELLED) if not ok]
    assert scores[100] is None and scores[101] is None and 102 not in scores


def test_words_learn_from_their_company(spark):
    texts = ["great stay, fluffig towels"] * 60 + ["dirty floor, krumm shelves"] * 60 + ["great stay, plain table", "dirty floor, plain table"] * 60
    rows = [(i, i % 3, t) for i, t in enumerate([*texts, "fluffig", "krumm", "plain"])]
    found = {r.id: r.score for r in W.review_scores(spark.createDataFrame(rows, "id long, listing_id long, comments string")).collect()}
    assert found[240] > 0.5 and found[241] < -0.5 and found[242] is None


def test_denials_reach_three_words_of_their_clause(spark):
    expected = {
        "Yes ma'am, it’s NOT a very clean flat": "yes|am|it's|not|not a|not very|not clean|flat", "not never good x y z w": "not|not never|not good|not x|not y|z|w",
        "no, a not. b": "no|a|not|b", "not'but clean a'b'c": "not|clean|a'b|c", "buts mas'x però peròx": "buts|x|peròx", "!! but": "", "": "",
    }
    rows = spark.createDataFrame([(t,) for t in [*expected, None]], "text string")
    found = {r.text: r.words for r in rows.select("text", opinions(F.col("text")).alias("words")).collect()}
    assert found == {t: words.split("|") if words else [] for t, words in expected.items()} | {None: None}


def test_a_long_clause_takes_time_in_line_with_its_length(spark):
    text = spark.createDataFrame([("not a word " * 10_000,)], "text string")
    start = time.monotonic()
    [row] = text.select(opinions(F.col("text")).alias("words")).collect()
    assert time.monotonic() - start < 40  # seconds; about one is usual, and minutes if each word looked through the clause again
    assert row.words == ["not", "not a", "not word"] + ["not not", "not a", "not word"] * 9_999


def test_sentiment_per_listing_and_host(spark):
    listings = spark.createDataFrame([(1, "2019-01-01", 7), (1, "2019-02-01", 8), (2, "2019-01-01", 8), (3, "2019-01-01", 8)], "id long, last_scraped string, host_id long")
    reviews = [(1, 1, "Great!"), (1, 1, "Great!"), (2, 1, "Terrible."), (3, 2, "Lovely and clean."), (4, 9, "Bad."), (5, 2, None), (6, 2, "On time.")]
    found = W.review_sentiment(listings, spark.createDataFrame(reviews, "id long, listing_id long, comments string"))
    assert {tuple(r) for r in found.collect()} == {
        ("listing", 1, 2, 1, 1, 0.0), ("listing", 2, 2, 1, 0, 1.0), ("listing", 9, 1, 0, 1, -1.0), ("host", 8, 4, 2, 1, 1 / 3),
    }


def test_keywords_with_odd_letters(spark):
    reviews = [(1, 1, "ПОГОДА ok_ok"), (1, 1, "ПОГОДА ok_ok"), (2, 1, "погода, 東京 x2"), (3, 2, "Ünder ok"), (4, 2, None), (5, 3, "123 !?"), (6, None, "ok")]
    found = W.listing_review_keywords(spark.createDataFrame(reviews, "id long, listing_id long, comments string")).where("listing_id is not null")
    assert [(r.listing_id, r["rank"], r.word, r.n_reviews, r.n_all) for r in found.orderBy("listing_id", "rank").collect()] == [
        (1, 1, "погода", 2, 2), (1, 2, "x", 1, 1), (1, 3, "東京", 1, 1), (2, 1, "ünder", 1, 1), (2, 2, "ok", 1, 3),
    ]
