"""Nested documents per host, for a document store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.aggregates import latest_per_group
from staylens.plans.rentals import latest_listing_snapshot
from staylens.session import fresh_location, read_table

PLACE = ("city", "neighbourhood_cleansed", "latitude", "longitude")
HOST = ("host_name", "host_since", "host_response_rate")


def number(name: str) -> Column:
    """A column of doubles with NaN as null."""
    return F.nanvl(name, F.lit(None).cast("double")).alias(name)


def host_documents(listings: DataFrame) -> DataFrame:
    """One row per host: the host's newest details and all current listings, each with its location.

    The listings of a host are one array, as a document store wants them; partial lists are built before the shuffle.
    """
    names = ["id", "last_scraped", "host_id", *HOST, "name", "property_type", "price", *PLACE]
    current = latest_listing_snapshot(listings.select(names)).where("host_id is not null")
    doubles = {f.name for f in current.schema.fields if f.dataType.simpleString() == "double"}
    current = current.select([number(c) if c in doubles else F.col(c) for c in names])
    element = F.struct("id", "name", "property_type", "price", F.struct(*PLACE).alias("location"))
    elements = F.array_sort(F.collect_list(element))  # by id, which no two share
    hosts = latest_per_group(current, ["host_id"], ["last_scraped", "id"], HOST, extra=[F.count(F.lit(1)).alias("n_listings"), elements.alias("listings")])
    return hosts.select("host_id", *HOST, "n_listings", "listings")


def host_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON document per host, a line each with all its fields, and return the same rows."""
    documents = host_documents(read_table(spark, root, "listings")).checkpoint()
    path = fresh_location(spark, "host_documents")
    documents.write.option("ignoreNullFields", "false").json(path)
    return documents
