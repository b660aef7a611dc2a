"""Jobs that lay tables out for fast reads, and the queries that read them.

The ``*_indexed`` questions are the latest-review and frequent-traveller
questions over listings bucketed by ``id`` and reviews bucketed by
``listing_id`` with the same bucket count: the join between them then reads
both sides where they lie, with no exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import rentals as R
from staylens.session import fresh_location, read_table
from staylens.sources.sinks import read_partitioned, write_bucketed, write_partitioned, write_range_sorted


def laid_out_by_join_key(spark: SparkSession, listings: DataFrame, reviews: DataFrame, buckets: int | None = None):
    """Listings bucketed by ``id`` and reviews by ``listing_id``, alike, as catalog tables."""
    lb = write_bucketed(spark, listings, "id", fresh_location(spark, "listings_by_id"), buckets)
    rb = write_bucketed(spark, reviews, "listing_id", fresh_location(spark, "reviews_by_listing"), buckets)
    return lb, rb


def bucket_reviews_by_listing_job(spark: SparkSession, root: str) -> DataFrame:
    reviews = read_table(spark, root, "reviews")
    return write_bucketed(spark, reviews, "listing_id", fresh_location(spark, "reviews_by_listing")).select(*reviews.columns)


def latest_review_per_listing_indexed_job(spark: SparkSession, root: str) -> DataFrame:
    lb, rb = laid_out_by_join_key(spark, read_table(spark, root, "listings"), read_table(spark, root, "reviews"))
    return R.latest_review_per_listing(lb, rb, check_broadcast=False)


def frequent_traveller_indexed_job(spark: SparkSession, root: str) -> DataFrame:
    lb, rb = laid_out_by_join_key(spark, read_table(spark, root, "listings"), read_table(spark, root, "reviews"))
    return R.frequent_traveller(lb, rb, bucketed=True)


def range_sort_listings_by_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    listings = read_table(spark, root, "listings")
    path = fresh_location(spark, "listings_by_reviews")
    write_range_sorted(listings, "number_of_reviews", path)
    return spark.read.parquet(path)


def partition_listings_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    listings = read_table(spark, root, "listings")
    path = fresh_location(spark, "listings_by_city")
    write_partitioned(listings, "city", path)
    return read_partitioned(spark, path, listings.schema, "city")


def latest_listing_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every listing, written as a table."""
    snapshot = R.latest_listing_snapshot(read_table(spark, root, "listings"))
    path = fresh_location(spark, "listing_snapshot")
    snapshot.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def require_phone_verification_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply the phone-verification update and write the whole table to a new location."""
    updated = R.require_phone_verification(read_table(spark, root, "listings"))
    path = fresh_location(spark, "listings_updated")
    updated.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
