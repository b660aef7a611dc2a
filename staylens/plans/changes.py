"""Questions about change over time and about complete loads: versions of listings, monthly demand, missing reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.operators.aggregates import latest_per_group
from staylens.plans.rentals import latest_listing_snapshot
from staylens.session import read_table, written


def listing_history(listings: DataFrame) -> DataFrame:
    """Every scraped version of each listing, when it was current, and how its price and review figure moved.

    A price of NaN is missing.  Changes compare with the version directly before; older ones never fill in.  A listing's
    versions are one window group: they grow with the number of scrapes, not with the data.
    """
    price = F.nanvl("price", F.lit(None).cast("double")).alias("price")
    versions = latest_per_group(
        listings.select("id", "last_scraped", price, "number_of_reviews"),
        by=["id", "last_scraped"], order=["price", "number_of_reviews"], keep=["price", "number_of_reviews"],
    )
    scrapes = Window.partitionBy("id").orderBy("last_scraped")
    before = F.lag("price").over(scrapes)
    return versions.select(
        "id",
        F.row_number().over(scrapes).alias("version"),
        F.col("last_scraped").alias("valid_from"),
        F.lead("last_scraped").over(scrapes).alias("valid_until"),
        "price",
        before.alias("previous_price"),
        F.try_divide(100 * (F.col("price") - before), before).alias("price_change_pct"),
        "number_of_reviews",
        (F.col("number_of_reviews") - F.lag("number_of_reviews").over(scrapes)).alias("reviews_gained"),
    )


def monthly_reviews_by_city(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews and reviewers per city and month, with a running twelve-month total and the same month a year earlier.

    Months without reviews between a city's first and last are filled in, so the twelve rows up to a month are its last
    twelve months.  Reviewers are counted before cities are joined to anything, in partial aggregates.
    """
    places = latest_listing_snapshot(listings.select("id", "last_scraped", "smart_location")).where("smart_location is not null")
    places = places.select(F.col("id").alias("listing_id"), F.col("smart_location").alias("city"))
    used = reviews.where("date is not null").select("id", "listing_id", "date", "reviewer_id").dropDuplicates(["id"])
    months = used.join(places, "listing_id").groupBy("city", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("reviewer_id").alias("n_reviewers")
    )
    span = F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))
    calendar = months.groupBy("city").agg(span.alias("months")).select("city", F.explode("months").alias("month"))
    filled = calendar.join(months, ["city", "month"], "left").fillna(0, ["n_reviews", "n_reviewers"])
    order = Window.partitionBy("city").orderBy("month")
    return filled.select(
        "city", "month", "n_reviews", "n_reviewers",
        F.sum("n_reviews").over(order.rowsBetween(-11, Window.currentRow)).alias("reviews_12m"),
        F.lag("n_reviews", 12).over(order).alias("year_ago"),
    )


def reconcile_review_counts(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each listing's own review figure against the distinct reviews loaded for it up to its scrape; undated ones count.

    Reviews are joined to the scrape dates row by row, and AQE splits the busiest listing; only counts are grouped.
    """
    current = latest_listing_snapshot(listings.select("id", "last_scraped", "number_of_reviews"))
    dates = current.select(F.col("id").alias("listing_id"), "last_scraped")
    loaded = reviews.select("id", "listing_id", "date").dropDuplicates(["id"]).join(dates, "listing_id")
    loaded = loaded.where("date is null or date <= last_scraped").groupBy("listing_id").agg(F.count(F.lit(1)).alias("loaded"))
    found = current.join(loaded, F.col("id") == F.col("listing_id"), "left")
    found = found.select("id", "last_scraped", F.col("number_of_reviews").alias("expected"), F.coalesce("loaded", F.lit(0)).alias("loaded"))
    missing = F.col("expected") - F.col("loaded")
    status = F.when(missing.isNull(), "unknown").when(missing > 0, "short").when(missing < 0, "over").otherwise("complete")
    return found.select("*", missing.alias("missing"), status.alias("status"))


def reviewer_stays_by_city(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """The number of different places each reviewer stayed in; 0 when none of their listings is known.

    Repeats are removed before the join, so neither a busy listing nor a busy reviewer meets more than its distinct pairs.
    """
    places = listings.where("smart_location is not null").select(F.col("id").alias("listing_id"), "smart_location").distinct()
    stays = reviews.where("reviewer_id is not null").select("reviewer_id", "listing_id").distinct()
    cities = stays.join(places, "listing_id", "left").select("reviewer_id", "smart_location").distinct()
    return cities.groupBy("reviewer_id").agg(F.count("smart_location").alias("n_cities"))


def listing_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the history as a table and return it."""
    return written(listing_history(read_table(spark, root, "listings")), "listing_history")


def monthly_reviews_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_reviews_by_city(read_table(spark, root, "listings"), read_table(spark, root, "reviews"))


def reconcile_review_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_review_counts(read_table(spark, root, "listings"), read_table(spark, root, "reviews"))


def reviewer_stays_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    return reviewer_stays_by_city(read_table(spark, root, "listings"), read_table(spark, root, "reviews"))
