"""Listings as offers: one clean row each, and what their price should be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans.rentals import latest_listing_snapshot
from staylens.session import read_table, written

SPELT = ("city", "state", "neighbourhood_cleansed", "property_type", "room_type", "cancellation_policy")
AMOUNTS = ("price", "minimum_nights_avg_ntm", "host_response_rate")
WHITE_SPACE = r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]"


def trimmed(name: str) -> Column:
    """A text column without white space of any kind at its ends; null when nothing is left."""
    text = F.regexp_replace(name, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")
    return F.nullif(text, F.lit(""))


def clean_listings(listings: DataFrame) -> DataFrame:
    """The current row of every listing, with one spelling per value, plain zip codes and usable numbers.

    Of spellings that differ in case only, the most frequent one in its column wins, then the smallest.  They are counted
    for all columns at once; the winners' table has a row per distinct value, not per listing.
    """
    names = ["id", "last_scraped", "host_id", *SPELT, "zipcode", "bedrooms", *AMOUNTS]
    current = latest_listing_snapshot(listings.select(names))
    zipcode = F.nullif(F.regexp_extract("zipcode", "(?<![0-9])([0-9]{5})(?![0-9])", 1), F.lit(""))
    amounts = {c: F.when((F.col(c) >= 0) & ~F.isnan(c), F.col(c)) for c in AMOUNTS}
    rows = current.withColumns({c: trimmed(c) for c in SPELT} | amounts | {"zipcode": zipcode})

    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in SPELT])
    counts = rows.select(F.inline(pairs)).where("value is not null").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    winners = counts.groupBy("column", F.lower("value").alias("key")).agg(F.min(F.struct(-F.col("n"), "value"))["value"].alias("spelling"))
    for c in SPELT:
        own = winners.where(F.col("column") == c).select(F.col("key").alias(f"_{c}"), F.col("spelling").alias(f"_spelling_{c}"))
        rows = rows.join(own, F.lower(c) == F.col(f"_{c}"), "left").withColumn(c, F.col(f"_spelling_{c}")).drop(f"_{c}", f"_spelling_{c}")
    cells = ["id", "last_scraped", "host_id", "city", "state", "neighbourhood_cleansed", "zipcode", "property_type", "room_type", "cancellation_policy"]
    return rows.select(*cells, "bedrooms", *AMOUNTS)


# Groups of comparable listings, from wide to narrow; each adds its features to those before it.
COMPARABLE = (("bedrooms",), ("room_type",), ("accommodates",), ("city",), ("bathrooms", "property_type"), ("neighbourhood_cleansed",))
PRIOR = 30  # how many listings the wider group's estimate counts for in a narrower one


def price_estimates(listings: DataFrame) -> DataFrame:
    """The nightly price to expect for every current listing, from what others like it ask.

    The estimate is a mean of logarithms.  It starts from all other listings and moves on through ever narrower groups, as
    far as each has others to go by; missing features are a value of their own.  A listing's own price is taken out of every
    sum, exactly, as the sums are decimals.
    """
    features = [c for group in COMPARABLE for c in group]
    current = latest_listing_snapshot(listings.select("id", "last_scraped", "price", *features))
    price = F.when((F.col("price") > 0) & ~F.isnan("price") & (F.col("price") < float("inf")), F.col("price"))
    texts = {f.name: F.lower(trimmed(f.name)) for f in current.schema.fields if f.dataType.simpleString() == "string"}
    rows = current.withColumns(texts | {"price": price}).withColumn("own", F.ln("price").cast("decimal(20,12)"))
    rows = rows.withColumn("estimate", F.lit(None).cast("double"))
    for depth in range(len(COMPARABLE) + 1):
        keys = [c for group in COMPARABLE[:depth] for c in group]
        sums = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in keys]).agg(F.sum("own").alias("_sum"), F.count("own").alias("_n"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
        rows = rows.join(sums, same) if keys else rows.join(F.broadcast(sums))  # without keys, one row
        n = F.col("_n") - F.col("own").isNotNull().cast("int")
        total = (F.coalesce("_sum", F.lit(0)) - F.coalesce("own", F.lit(0))).cast("double")
        blended = (total + PRIOR * F.col("estimate")) / (n + PRIOR) if keys else F.try_divide(total, n)
        rows = rows.withColumn("estimate", blended).select(*rows.columns[: len(current.columns) + 2])
    found = rows.select("id", "price", F.exp("estimate").alias("expected_price"))
    return found.withColumn("off_pct", 100 * (F.col("price") - F.col("expected_price")) / F.col("expected_price"))


def clean_listings_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean listings as a table and return it."""
    return written(clean_listings(read_table(spark, root, "listings")), "clean_listings")


def price_estimates_job(spark: SparkSession, root: str) -> DataFrame:
    return price_estimates(read_table(spark, root, "listings"))
