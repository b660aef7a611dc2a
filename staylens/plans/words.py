"""Questions about the words of reviews and listings: what guests say, how they feel, and which listings match a phrase."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.sentiment import DENIED, known_opinion, opinions
from staylens.functions.words import words
from staylens.operators.ranking import asc, desc, top_k_per_group
from staylens.operators.rows import once_per_key, union_by_name
from staylens.plans.rentals import latest_listing_snapshot
from staylens.session import fresh_location, read_table, written

# --- what guests say ------------------------------------------------------------


def listing_review_keywords(reviews: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` words of each listing's reviews that set them apart from reviews in general.

    A word counts once per review.  Its score is its reviews at the listing times the logarithm of how much more frequent it
    is there than in all reviews.  Counts are partial aggregates, so the busiest listing is spread over tasks.
    """
    used = once_per_key(reviews.where("comments is not null").select("id", "listing_id", "comments"), "id")
    said = used.select("listing_id", F.explode(F.array_distinct(words(F.col("comments")))).alias("word"))
    counts = said.groupBy("listing_id", "word").agg(F.count(F.lit(1)).alias("n_reviews"))
    sizes = used.groupBy("listing_id").agg(F.count(F.lit(1)).alias("size"))
    everywhere = counts.groupBy("word").agg(F.sum("n_reviews").alias("n_all"))
    total = sizes.agg(F.sum("size").alias("total"))  # one row
    rows = counts.join(everywhere, "word").join(sizes, "listing_id").join(F.broadcast(total))
    ratio = (F.col("n_reviews") / F.col("size")) / (F.col("n_all") / F.col("total"))
    scored = rows.withColumn("score", F.round(F.col("n_reviews") * F.ln(ratio), 6)).where("score > 0")
    best = top_k_per_group(scored, ["listing_id"], [desc("score"), asc("word")], k)
    return best.select("listing_id", "rank", "word", "n_reviews", "n_all", "score")


# --- how guests feel ------------------------------------------------------------

LEARNED_WORDS = 20_000  # at most; the most frequent ones
SURE = 4.0  # standard errors that a learned word's leaning must exceed


def known_score(words: Column) -> Column:
    """The sum of the known opinions in an array of words."""
    return F.aggregate(words, F.lit(0.0), lambda total, word: total + F.coalesce(known_opinion(word), F.lit(0.0)))


def learned_opinions(marked: DataFrame) -> DataFrame:
    """``word, leaning`` from -1 to 1 for further words, from the company they keep in ``marked(words, side)``.

    A word leans to one side if it is surely more frequent in reviews that the known words call good (``side`` 1) than in
    bad ones (-1), or the reverse.
    """
    judged = marked.where("side <> 0")
    sides = judged.agg(F.count_if(F.col("side") > 0).alias("all_good"), F.count_if(F.col("side") < 0).alias("all_bad"))  # one row
    company = judged.select("side", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(
        (F.count_if(F.col("side") > 0) + 0.5).alias("good"), (F.count_if(F.col("side") < 0) + 0.5).alias("bad")
    )
    company = company.where(known_opinion(F.col("word")).isNull()).join(F.broadcast(sides))
    odds = F.ln(F.col("good") / (F.col("all_good") + 1)) - F.ln(F.col("bad") / (F.col("all_bad") + 1))
    pooled = (F.col("good") + F.col("bad")) / (F.col("all_good") + F.col("all_bad") + 2)
    error = F.sqrt(pooled * (1 - pooled) * (1 / (F.col("all_good") + 1) + 1 / (F.col("all_bad") + 1)))
    sure = F.abs(F.col("good") / (F.col("all_good") + 1) - F.col("bad") / (F.col("all_bad") + 1)) > SURE * error
    plain = F.regexp_replace("word", f"^{DENIED}", "")
    frequent = company.where(sure).orderBy(F.desc(F.col("good") + F.col("bad")), plain, F.length("word")).limit(LEARNED_WORDS)
    return frequent.select("word", F.tanh(odds / 2).alias("leaning"))


def review_scores(reviews: DataFrame) -> DataFrame:
    """``id``, ``listing_id`` and ``score`` of every review with a comment: from -1, bad, to 1, good; null without an opinion.

    The score is the mean leaning of a review's opinion words, known or learned from all reviews.  The words are written
    once, since finding them takes longer than all that follows.
    """
    used = once_per_key(reviews.where("comments is not null").select("id", "listing_id", "comments"), "id")
    marked = used.select("id", "listing_id", opinions(F.col("comments")).alias("words"))
    marked = written(marked.withColumn("side", F.sign(known_score(F.col("words")))), "review_words")
    learned = learned_opinions(marked)
    found = marked.select("id", "listing_id", F.explode_outer("words").alias("word")).join(F.broadcast(learned), "word", "left")
    leaning = F.coalesce(known_opinion(F.col("word")), "leaning")
    return found.groupBy("id", "listing_id").agg(F.avg(leaning).alias("score"))


def review_sentiment(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """How guests feel about each listing and each host.

    One row per ``scope`` (``listing`` or ``host``) and ``id``: ``n_reviews`` with a comment, ``n_good`` and ``n_bad`` of
    them, and ``sentiment``, the mean score of those with an opinion.  Listings that ``listings`` lacks have no host.
    """
    scores = review_scores(reviews).groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(F.col("score") > 0).alias("n_good"), F.count_if(F.col("score") < 0).alias("n_bad"),
        F.sum("score").alias("total"), F.count("score").alias("n_scored"),
    ).checkpoint()
    hosts = latest_listing_snapshot(listings.select("id", "last_scraped", "host_id")).where("host_id is not null")
    hosted = scores.join(hosts.select(F.col("id").alias("listing_id"), "host_id"), "listing_id")
    sums = [F.sum(c).alias(c) for c in ("n_reviews", "n_good", "n_bad", "total", "n_scored")]
    per_host = hosted.groupBy(F.col("host_id").alias("id")).agg(F.lit("host").alias("scope"), *sums)
    per_listing = scores.withColumnRenamed("listing_id", "id").withColumn("scope", F.lit("listing"))
    both = union_by_name([per_listing, per_host])
    return both.select("scope", "id", "n_reviews", "n_good", "n_bad", F.try_divide("total", "n_scored").alias("sentiment"))


# --- finding listings by words -----------------------------------------------------

PHRASES = ("quiet garden", "Great for families!", "walkable to cafes", "très agréable")


def write_word_index(listings: DataFrame, location: str) -> None:
    """Index the words of all current listings' names and descriptions below ``location``.

    ``postings`` holds ``word, id, times, length`` (the listing's words in all), sorted by word, so a search reads only the
    row groups of its words.  ``totals`` holds one row: the listings with words, and their words.
    """
    current = latest_listing_snapshot(listings.select("id", "last_scraped", "name", "description"))
    texts = current.select("id", words(F.concat_ws("\n", "name", "description")).alias("words")).where(F.size("words") > 0)
    found = texts.select("id", F.size("words").alias("length"), F.explode("words").alias("word"))
    postings = found.groupBy("word", "id").agg(F.count(F.lit(1)).alias("times"), F.first("length").alias("length"))
    postings.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{location}/postings")
    written = listings.sparkSession.read.parquet(f"{location}/postings")
    lengths = written.groupBy("id").agg(F.first("length").alias("length"))
    lengths.agg(F.count(F.lit(1)).alias("n_listings"), F.sum("length").alias("n_words")).write.parquet(f"{location}/totals")


def search_listings(spark: SparkSession, location: str, phrases: Sequence[str] = PHRASES, k: int = 10) -> DataFrame:
    """The ``k`` listings of the index at ``location`` that match each phrase best: ``phrase, rank, id, score``.

    A word weighs more the fewer listings have it, and adds less the more often a listing repeats it and the longer the
    listing is (BM25 with k1 = 1.2 and b = 0.75).
    """
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    asked = asked.select("phrase", F.explode(F.array_distinct(words(F.col("phrase")))).alias("word"))
    # The phrases' words are literals, so the filter reaches the sorted files.
    postings = spark.read.parquet(f"{location}/postings").where(F.col("word").isin([r["word"] for r in asked.collect()]))
    frequency = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    totals = F.broadcast(spark.read.parquet(f"{location}/totals"))
    rows = postings.join(frequency, "word").join(F.broadcast(asked), "word").join(totals)
    rarity = F.ln(1 + (F.col("n_listings") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = F.col("length") / (F.col("n_words") / F.col("n_listings"))
    gain = rarity * 2.2 * F.col("times") / (F.col("times") + 0.3 + 0.9 * length)
    scores = rows.groupBy("phrase", "id").agg(F.round(F.sum(gain), 6).alias("score"))
    return top_k_per_group(scores, ["phrase"], [desc("score"), asc("id")], k).select("phrase", "rank", "id", "score")


def listing_review_keywords_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_review_keywords(read_table(spark, root, "reviews"))


def review_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return review_sentiment(read_table(spark, root, "listings"), read_table(spark, root, "reviews"))


def listing_search_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the word index of the listings and answer the usual phrases from it."""
    location = fresh_location(spark, "word_index")
    write_word_index(read_table(spark, root, "listings"), location)
    return search_listings(spark, location)
