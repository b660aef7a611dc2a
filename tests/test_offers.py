"""Clean rows and price estimates on made-up listings."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from compare import assert_same_dataframes
from staylens.plans.offers import AMOUNTS, SPELT, clean_listings, price_estimates


def test_cleaning_odd_values(spark):
    rows = [
        (1, " 　Portland ", "OR 97209", 5.0), (2, "PORTLAND", "97209-1234", -1.0), (3, "PORTLAND\n", "972091", float("nan")),
        (4, "Portland", "x12345y67890", 0.0), (5, "\t ", "", None), (6, "New  York", None, 1.0), (7, "new york", "1234 56789", 1.0), (8, "École", "a", 1.0),
        (9, "Ecole", "a", 1.0),
    ]
    listings = spark.createDataFrame(rows, "id long, city string, zipcode string, price double")
    listings = listings.select("*", F.lit("2019-01-01").cast("date").alias("last_scraped"), F.lit(1).alias("host_id"), F.lit(2).alias("bedrooms"),
                               *[F.lit(None).cast("string").alias(c) for c in SPELT[1:]], *[F.col("price").alias(c) for c in AMOUNTS[1:]])
    clean = clean_listings(listings)
    found = {r.id: (r.city, r.zipcode, r.price) for r in clean.collect()}
    assert found == {
        1: ("PORTLAND", "97209", 5.0), 2: ("PORTLAND", "97209", None), 3: ("PORTLAND", None, None), 4: ("PORTLAND", "12345", 0.0), 5: (None, None, None),
        6: ("New  York", None, 1.0), 7: ("new york", "56789", 1.0), 8: ("École", None, 1.0), 9: ("Ecole", None, 1.0),
    }
    assert_same_dataframes(clean_listings(clean), clean)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_estimates_beat_the_median_and_ignore_the_own_price(spark, data_dir, scale):
    listings = spark.read.parquet(f"{data_dir}/{scale}/listings.parquet")
    found = {r.id: r for r in price_estimates(listings).collect()}
    assert len(found) == listings.select("id").distinct().count()
    priced = [r for r in found.values() if r.price is not None]
    median = statistics.median(r.price for r in priced)
    assert all(r.expected_price > 0 for r in found.values())
    assert statistics.mean(abs(math.log(r.price / r.expected_price)) for r in priced) < statistics.mean(abs(math.log(r.price / median)) for r in priced)
    changed = priced[0].id
    again = price_estimates(listings.withColumn("price", F.when(F.col("id") == changed, 1e9).otherwise(F.col("price")))).where(F.col("id") == changed).first()
    assert again.price == 1e9 and again.expected_price == found[changed].expected_price and again.off_pct > 1e6


def test_estimates_of_few_listings(spark, data_dir):
    listings = spark.read.parquet(f"{data_dir}/sf0.01/listings.parquet").where("price > 0").dropDuplicates(["id"]).limit(2).withColumn("price", F.lit(50.0))
    alone = price_estimates(listings.limit(1)).first()
    assert alone.expected_price is None and alone.off_pct is None
    assert {round(r.expected_price, 6) for r in price_estimates(listings).collect()} == {50.0} and price_estimates(listings.limit(0)).count() == 0
