"""Recommendations from what guests have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.ranking import asc, desc, top_k, top_k_per_group
from staylens.session import read_table, written

BLOCK = 1_000  # a guest's stays are paired in blocks of about this many
BUSIEST = 63  # guests with more stays than a block whose pairs are never formed; each has a bit of a long


def _shared(a: str, b: str) -> Column:
    """How many of the busiest guests two sets of them have in common."""
    return F.bit_count(F.col(a).bitwiseAND(F.col(b)))


def _best_by_busiest(company: DataFrame, k: int) -> DataFrame:
    """For each listing of ``company(id, busiest)``, the ``k`` others that share the most of the busiest guests: ``a, b, busy``.

    Listings with the same set of these guests have the same answer, so sets are compared instead of listings.  The ``k`` + 1
    best listings of a set, which may include the asking one, lie in its ``k`` + 1 best sets and are the smallest ids there.
    """
    tasks = company.sparkSession.sparkContext.defaultParallelism
    sets = company.groupBy("busiest").agg(F.min("id").alias("first"))
    others = F.broadcast(sets.select(F.col("busiest").alias("other"), "first"))
    pairs = sets.select("busiest").repartition(tasks, "busiest").join(others, _shared("busiest", "other") > 0)
    pairs = pairs.withColumn("busy", _shared("busiest", "other"))
    near = top_k_per_group(pairs, ["busiest"], [desc("busy"), asc("first")], k + 1).select("busiest", "other", "busy")
    smallest = top_k_per_group(company, ["busiest"], [asc("id")], k + 1).select(F.col("busiest").alias("other"), F.col("id").alias("b"))
    best = top_k_per_group(near.join(smallest, "other"), ["busiest"], [desc("busy"), asc("b")], k + 1).select("busiest", "b", "busy")
    return company.join(best, "busiest").where("id <> b").select(F.col("id").alias("a"), "b", "busy")


def shared_guests(stays: DataFrame, k: int) -> DataFrame:
    """``a, b, n_guests`` for pairs of listings, ``a < b``, among them the ``k`` best of every listing.

    ``stays`` has different rows of ``reviewer_id`` and ``listing_id``.  All pairs of a guest's listings are formed, except for
    the busiest guests, who would give nearly every pair.  Which of them stayed at a listing is a set of bits instead, and is
    added to the count of each pair.  A pair that only they share matters if it is among the best by them alone.
    """
    many = stays.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    busiest = written(top_k(many.where(F.col("n") > BLOCK), [desc("n"), asc("reviewer_id")], BUSIEST, "bit").select("reviewer_id", "bit"), "busiest_guests")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    company = stays.join(F.broadcast(busiest), "reviewer_id").groupBy(F.col("listing_id").alias("id")).agg(F.bit_or(bit).alias("busiest"))
    company = written(company, "busiest_guests_of_listings")

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    others = many.join(F.broadcast(busiest), "reviewer_id", "left_anti").select("reviewer_id", blocks.alias("blocks"))
    sets = company.select(F.col("id").alias("listing_id"), "busiest")
    others = written(stays.join(others, "reviewer_id").join(sets, "listing_id", "left").fillna(0, ["busiest"]), "shared_stays")
    one = others.select("reviewer_id", F.col("listing_id").alias("a"), F.col("busiest").alias("of_a"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    block = F.pmod(F.xxhash64("listing_id"), F.col("blocks")).cast("int").alias("block")
    other = others.select("reviewer_id", F.col("listing_id").alias("b"), F.col("busiest").alias("of_b"), block)
    pairs = one.join(other, ["reviewer_id", "block"]).where("a < b").select("a", "b", F.lit(1).alias("n"), _shared("of_a", "of_b").alias("busy"))
    best = _best_by_busiest(company, k).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.lit(0).alias("n"), "busy")
    return pairs.unionByName(best).groupBy("a", "b").agg((F.sum("n") + F.max("busy")).alias("n_guests"))


def guests_also_stayed(listings: DataFrame, reviews: DataFrame, k: int = 5) -> DataFrame:
    """For each listing, the ``k`` others that share the most guests with it.

    Guests of a single listing share nothing and drop out first.  The stays of a guest with very many are paired block by
    block, each in a task of its own, and pairs are counted before they are shuffled.
    """
    known = listings.select(F.col("id").alias("listing_id")).distinct()
    stays = reviews.where("reviewer_id is not null").select("reviewer_id", "listing_id").distinct().join(known, "listing_id", "left_semi")
    shared = shared_guests(written(stays, "stays"), k)
    sides = [F.struct(F.col(x).alias("id"), F.col(y).alias("other_id"), "n_guests") for x, y in ("ab", "ba")]
    both = shared.select(F.inline(F.array(*sides)))
    return top_k_per_group(both, ["id"], [desc("n_guests"), asc("other_id")], k).select("id", "rank", "other_id", "n_guests")


def guests_also_stayed_job(spark: SparkSession, root: str) -> DataFrame:
    return guests_also_stayed(read_table(spark, root, "listings"), read_table(spark, root, "reviews"))
