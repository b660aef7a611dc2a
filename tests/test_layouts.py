"""Layouts keep every row, and the bucketed join reads both sides without an exchange."""

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_dataframes
from staylens.plans import layouts, rentals
from staylens.sources.sinks import append_table, read_partitioned, write_partitioned, write_range_sorted


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = f"{data_dir}/odd"
    return spark.read.parquet(f"{root}/listings.parquet"), spark.read.parquet(f"{root}/reviews.parquet")


def _same_multiset(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bucketed_join_needs_no_exchange(spark, tables):
    listings, reviews = tables
    lb, rb = layouts.laid_out_by_join_key(spark, listings, reviews, buckets=4)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lb.join(rb, lb.id == rb.listing_id)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    _same_multiset(rb.select(*reviews.columns), reviews)
    assert_same_dataframes(rentals.latest_review_per_listing(lb, rb), rentals.latest_review_per_listing(listings, reviews))
    assert_same_dataframes(rentals.frequent_traveller(lb, rb, bucketed=True), rentals.frequent_traveller(listings, reviews))


def test_partition_by_city_keeps_variants_and_prunes(spark, tables):
    listings = tables[0].unionByName(tables[0].limit(3).withColumn("city", F.lit("")))
    path = tempfile.mkdtemp(prefix="by-city-") + "/t"
    write_partitioned(listings, "city", path)
    back = read_partitioned(spark, path, listings.schema, "city")
    _same_multiset(back, listings)
    assert back.where("city = ''").count() == 3
    portland = back.where(F.col("city") == "Portland")
    _same_multiset(portland, listings.where(F.col("city") == "Portland"))
    assert "PartitionFilters: [isnotnull(city" in portland._jdf.queryExecution().executedPlan().toString()


def test_range_sort_keeps_rows(spark, tables):
    listings, _ = tables
    path = tempfile.mkdtemp(prefix="by-reviews-") + "/t"
    write_range_sorted(listings, "number_of_reviews", path)
    _same_multiset(spark.read.parquet(path), listings)


def test_phone_update_is_idempotent_and_changes_only_its_column(spark, tables):
    listings, _ = tables
    once = rentals.require_phone_verification(listings)
    _same_multiset(rentals.require_phone_verification(once), once)
    others = [c for c in listings.columns if c != "require_guest_phone_verification"]
    _same_multiset(once.select(*others), listings.select(*others))


def test_nested_then_unwound_equals_pairs(spark, tables):
    listings, reviews = tables
    nested = rentals.listings_with_review_arrays(listings, reviews)
    assert nested.where(F.col("reviews").isNull()).count() == 0
    unwound = nested.select("id", "last_scraped", F.explode("reviews").alias("r")).select(
        "id", "last_scraped", F.col("r.id").alias("review_id"), "r.date", "r.reviewer_id", "r.reviewer_name"
    )
    pairs = rentals.listing_review_pairs(listings, reviews).select("id", "last_scraped", "review_id", "date", "reviewer_id", "reviewer_name")
    _same_multiset(unwound, pairs)


def test_append_keeps_stored_types_and_adds_columns(spark):
    path = tempfile.mkdtemp(prefix="append-") + "/t"
    append_table(spark, spark.createDataFrame([(1, 2.5)], "id bigint, price double"), path)
    out = append_table(spark, spark.createDataFrame([(2, 3, "x")], "id int, price int, extra string"), path)
    assert dict(out.dtypes) == {"id": "bigint", "price": "double", "extra": "string"}
    assert sorted((r.id, r.price, r.extra) for r in out.collect()) == [(1, 2.5, None), (2, 3.0, "x")]
