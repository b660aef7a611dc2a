"""The rental questions over ``listings`` and ``reviews``.

Each question is a function of DataFrames with the suite's literals as
default arguments; ``<name>_job(spark, root)`` runs it over the Parquet
tables in ``root``.  Filters are plain comparisons on typed columns, so they
reach the Parquet scan; joins pair rows directly (no nested arrays) and
aggregates are declarative, so hot keys are combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from staylens.functions.cells import concat_location
from staylens.operators import filters as P
from staylens.operators.aggregates import latest_per_group, share_percent
from staylens.operators.joins import BROADCAST_ROWS, broadcast_if_bounded, lookup_join, lookup_nested, pick, unwind
from staylens.operators.ranking import asc, desc, most_frequent_key, ordinal, top_k, top_k_per_group
from staylens.operators.rows import union_by_name, update_where
from staylens.session import read_table, written

# (nightly price limit, average minimum nights) pairs of the budget-stay report.
BUDGET_PAIRS = ((20.0, 1.0), (100.0, 7.0), (700.0, 31.0))
# Words in calendar_updated that mark a listing as recently updated.
RECENT_WORDS = ("today", "yesterday", "days")
# The tables a suite run opens by name, plus two names that never exist.
SUITE_TABLE_NAMES = ("listings", "reviews", "import_files", "catalogue_pages", "timing_samples", "", "invalidName")


# --- opening tables -------------------------------------------------------


def open_table(spark: SparkSession, name: str | None, root: str | None = None) -> DataFrame | None:
    """The table called ``name``, or None when there is none.

    With ``root`` the table is ``<root>/<name>.parquet``; without it, the
    session catalog is asked.  The empty name is never a table; a null name is
    an error.
    """
    if name is None:
        raise ValueError("a table name must not be null")
    if not name or any(c in name for c in "/*?[]{}\\"):  # separators and wildcards name no single table
        return None
    if root is None:
        return spark.table(name) if spark.catalog.tableExists(name) else None
    try:
        return read_table(spark, root, name)
    except AnalysisException:
        return None


def table_row_count(spark: SparkSession, root: str | None, names: Sequence[str | None] = SUITE_TABLE_NAMES) -> DataFrame:
    """Whether each named table exists, and its row count (0 when absent); see :func:`open_table`."""
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("present", T.BooleanType()), T.StructField("n", T.LongType())]
    )
    parts = []
    for name in names:
        table = open_table(spark, name, root)
        if table is None:
            parts.append(spark.createDataFrame([(name, False, 0)], schema))
        else:
            parts.append(table.agg(F.lit(name).alias("table_name"), F.lit(True).alias("present"), F.count(F.lit(1)).alias("n")))
    return union_by_name(parts)


def table_row_count_job(spark: SparkSession, root: str) -> DataFrame:
    return table_row_count(spark, root)


# --- listings filters and counts ------------------------------------------


def budget_stays(listings: DataFrame, pairs=BUDGET_PAIRS) -> DataFrame:
    """Listings at or under each price limit with exactly the given average minimum stay."""
    spark = listings.sparkSession
    params = spark.createDataFrame([(float(p), float(m)) for p, m in pairs], "price_limit double, min_nights double")
    rows = pick(listings, ["id", "price", "neighbourhood_cleansed", "accommodates", "smart_location", "minimum_nights_avg_ntm"])
    rows = rows.withColumn("accommodates", F.col("accommodates").cast("int"))
    # The parameter table is as small as the parameter list: broadcast it.
    matched = rows.join(F.broadcast(params), F.col("minimum_nights_avg_ntm") == F.col("min_nights")).where(
        P.at_most(F.col("price"), F.col("price_limit"))
    )
    order = [asc(c) for c in ("price", "id", "neighbourhood_cleansed", "smart_location", "accommodates")]
    out = ordinal(matched, order, by=["price_limit", "min_nights"])
    return out.select(
        "price_limit", "min_nights", "seq", "id", "price", "neighbourhood_cleansed", "accommodates", "smart_location", "minimum_nights_avg_ntm"
    )


def zipcode_value(zipcode) -> F.Column:
    """The zipcode as a number when, trimmed, it is an optional sign and digits only."""
    z = F.trim(zipcode)
    return F.when(z.rlike(r"^[+-]?[0-9]+\z"), z.try_cast(T.DecimalType(38, 0)))


def count_by_zip_range(listings: DataFrame, start: int = 97201, end: int = 97210, min_bedrooms: int = 2) -> DataFrame:
    z = zipcode_value(F.col("zipcode"))
    rows = listings.where((F.col("bedrooms") > min_bedrooms) & z.between(start, end))
    return rows.agg(F.count(F.lit(1)).alias("n"))


def count_by_city(listings: DataFrame, city: str = "Portland", min_bedrooms: int = 2) -> DataFrame:
    rows = listings.where((F.col("city") == city) & (F.col("bedrooms") > min_bedrooms))
    return rows.agg(F.count(F.lit(1)).alias("n"))


def bedroom_counts_by_city(listings: DataFrame, min_bedrooms: int = 2) -> DataFrame:
    return listings.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("bedrooms") > min_bedrooms).alias("n")
    )


def _top_reviewed_order():
    return [desc("number_of_reviews"), asc("id"), asc("property_type"), asc("city"), asc("state")]


def top_reviewed(listings: DataFrame, k: int = 5) -> DataFrame:
    rows = listings.where(P.valid_number(F.col("number_of_reviews"))).select(
        "id", "number_of_reviews", "property_type", "city", "state"
    )
    out = top_k(rows, _top_reviewed_order(), k)
    return out.select(F.col("rank").cast("int"), "id", "number_of_reviews", "property_type", "city", "state")


def top_reviewed_per_city(listings: DataFrame, k: int = 5) -> DataFrame:
    rows = listings.where(P.valid_number(F.col("number_of_reviews")) & F.col("city").isNotNull()).select(
        "city", "id", "number_of_reviews", "property_type", "state"
    )
    order = [desc("number_of_reviews"), asc("id"), asc("property_type"), asc("state")]
    out = top_k_per_group(rows, ["city"], order, k)
    return out.select("city", F.col("rank").cast("int"), "id", "number_of_reviews", "property_type", "state")


def recent_houses(listings: DataFrame) -> DataFrame:
    """Houses whose calendar was updated today, yesterday or some days ago."""
    return listings.where(
        (F.col("property_type") == "House") & P.contains_any(F.col("calendar_updated"), RECENT_WORDS, ignore_case=True)
    )


def _strict_counts():
    n_total = F.count(F.lit(1))
    n_strict = F.count_if(F.col("cancellation_policy").contains("strict"))
    return [n_strict.alias("n_strict"), n_total.alias("n_total"), share_percent(n_strict, n_total).alias("pct_strict")]


def strict_cancellation_share(listings: DataFrame) -> DataFrame:
    """Percentage of recently updated houses with a (lower-case) strict policy, in one pass."""
    return recent_houses(listings).agg(*_strict_counts())


def strict_share_by_city(listings: DataFrame) -> DataFrame:
    return recent_houses(listings).groupBy("city").agg(*_strict_counts())


def _response_rows(listings: DataFrame, min_price: float) -> DataFrame:
    return listings.where(P.greater(F.col("price"), min_price) & P.valid_number(F.col("host_response_rate")))


def avg_response_rate(listings: DataFrame, min_price: float = 1000.0) -> DataFrame:
    return _response_rows(listings, min_price).agg(F.avg("host_response_rate").alias("avg_response_rate"))


def avg_response_rate_by_property_type(listings: DataFrame, min_price: float = 1000.0) -> DataFrame:
    return _response_rows(listings, min_price).groupBy("property_type").agg(
        F.avg("host_response_rate").alias("avg_response_rate"), F.count(F.lit(1)).alias("n")
    )


# --- the phone-verification update ----------------------------------------


def large_portland(city: str = "Portland", min_bedrooms: int = 2, min_bathrooms: float = 2.0):
    return (F.col("city") == city) & (F.col("bedrooms") > min_bedrooms) & P.greater(F.col("bathrooms"), min_bathrooms)


def require_phone_verification(listings: DataFrame) -> DataFrame:
    """Set require_guest_phone_verification on large Portland listings; a null predicate changes nothing."""
    return update_where(listings, large_portland(), "require_guest_phone_verification", True)


def require_phone_verification_summary(listings: DataFrame) -> DataFrame:
    match = F.coalesce(large_portland(), F.lit(False))
    before = F.coalesce(F.col("require_guest_phone_verification"), F.lit(False))
    return listings.agg(
        F.count_if(match).alias("matched"),
        F.count_if(match & ~before).alias("changed"),
        F.count_if(match | before).alias("true_after"),
    )


# --- listings and their reviews ------------------------------------------

REVIEW_FIELDS = ("review_id", "date", "reviewer_id", "reviewer_name")


def _reviews_renamed(reviews: DataFrame) -> DataFrame:
    return reviews.withColumnRenamed("id", "review_id")


def listing_review_pairs(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    left = listings.select("id", "last_scraped", "city", "neighbourhood_cleansed")
    right = _reviews_renamed(reviews).select("listing_id", *REVIEW_FIELDS)
    pairs = lookup_join(left, right, "id", "listing_id")
    return pairs.select("id", "last_scraped", "city", "neighbourhood_cleansed", *REVIEW_FIELDS)


def listings_with_review_arrays(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    left = listings.select("id", "last_scraped", "host_name", "city")
    return lookup_nested(left, reviews, "id", "listing_id", "reviews", ["id", "date", "reviewer_id", "reviewer_name", "comments"])


def listing_amenities(listings: DataFrame) -> DataFrame:
    rows = listings.select("id", "last_scraped", "amenities")
    return unwind(rows, "amenities", "amenity", position="pos").select("id", "last_scraped", "pos", "amenity")


def latest_review_per_listing(
    listings: DataFrame,
    reviews: DataFrame,
    city: str = "Portland",
    property_type: str = "House",
    min_bedrooms: int = 3,
    check_broadcast: bool = True,
) -> DataFrame:
    """The newest review of each large house in the city, with its host name.

    Over tables bucketed alike by the join key, pass ``check_broadcast=False``:
    the join then reads both sides where they lie, and the size check would
    only add a job.
    """
    houses = listings.where(
        (F.col("city") == city) & (F.col("property_type") == property_type) & (F.col("bedrooms") > min_bedrooms)
    ).select("id", "host_name")
    right = _reviews_renamed(reviews).select("listing_id", "review_id", "date", "reviewer_id", "reviewer_name", "comments")
    # The filtered houses are usually few: broadcast them (after a size check) so reviews stream unshuffled.
    pairs = lookup_join(broadcast_if_bounded(houses) if check_broadcast else houses, right, "id", "listing_id")
    return latest_per_group(
        pairs,
        by=["id"],
        order=["date", "review_id", "reviewer_id", "host_name"],
        keep=["host_name", "review_id", "date", "reviewer_id", "reviewer_name", "comments"],
    )


def latest_review_all_listings(reviews: DataFrame) -> DataFrame:
    rows = _reviews_renamed(reviews)
    return latest_per_group(
        rows,
        by=["listing_id"],
        order=["date", "review_id", "reviewer_id"],
        keep=["review_id", "date", "reviewer_id", "reviewer_name"],
        extra=[F.count(F.lit(1)).alias("n_reviews")],
    )


def latest_listing_snapshot(listings: DataFrame) -> DataFrame:
    """Each listing's most recently scraped row."""
    others = [c for c in listings.columns if c != "id"]
    out = latest_per_group(listings, by=["id"], order=["last_scraped"], keep=others)
    return out.select(*listings.columns)


def reviews_per_listing(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    counts = reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n_reviews"), F.min("date").alias("first_date"))
    known = listings.select(F.col("id").alias("_known")).distinct()
    out = counts.join(known, counts.listing_id == known._known, "left")
    return out.select("listing_id", "n_reviews", "first_date", F.col("_known").isNotNull().alias("in_listings"))


def listings_per_host(listings: DataFrame) -> DataFrame:
    return (
        listings.where(F.col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_listings"), F.min("host_name").alias("host_name"))
    )


def repeated_review_ids(reviews: DataFrame) -> DataFrame:
    counts = reviews.groupBy(F.col("id").alias("review_id")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_file").alias("n_files")
    )
    return counts.where(F.col("n_rows") > 1)


def rows_per_source_file(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    def per_file(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("source_file").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids")
        )

    both = union_by_name([per_file(listings, "listings"), per_file(reviews, "reviews")])
    return both.select("table_name", "source_file", "n_rows", "n_ids")


# --- reviewers ------------------------------------------------------------


def reviews_per_reviewer(reviews: DataFrame) -> DataFrame:
    return (
        reviews.where(F.col("reviewer_id").isNotNull())
        .groupBy("reviewer_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.min("reviewer_name").alias("reviewer_name"))
    )


def top_reviewers(reviews: DataFrame, k: int = 10) -> DataFrame:
    out = top_k(reviews_per_reviewer(reviews), [desc("n_reviews"), asc("reviewer_id")], k)
    return out.select(F.col("rank").cast("int"), "reviewer_id", "n_reviews", "reviewer_name")


def _stays(listings: DataFrame, reviews: DataFrame, broadcast_reviews: bool = False, absent: bool = False) -> DataFrame:
    """Reviews paired with the listing rows they review, with the stay's location.

    With ``absent``, reviews of absent listings stay too, and ``_lid`` is null for them.
    """
    places = listings.select(
        F.col("id").alias("_lid"), concat_location(F.col("neighbourhood_cleansed"), F.col("smart_location")).alias("location")
    )
    carried = [c for c in ("headline_name",) if c in reviews.columns]
    right = _reviews_renamed(reviews).select("reviewer_id", "listing_id", "review_id", "reviewer_name", "date", *carried)
    if broadcast_reviews:
        right = F.broadcast(right)
    if absent:
        return right.join(places, F.col("listing_id") == F.col("_lid"), "left")
    return lookup_join(right, places, "listing_id", "_lid").drop("_lid")


def _stay_order():
    return [asc("date"), asc("listing_id"), asc("review_id"), asc("reviewer_name"), asc("location")]


def frequent_traveller(listings: DataFrame, reviews: DataFrame, bucketed: bool = False) -> DataFrame:
    """The reviewer with the most reviews (lowest id on ties) and every stay of theirs, oldest first.

    Over tables bucketed alike by the join key, pass ``bucketed=True``: the
    join then merges both sides where they lie.
    """
    best = most_frequent_key(reviews, "reviewer_id").collect()
    # The winner is one row.  Its id becomes a literal filter, which reaches the Parquet scan, and its
    # review count bounds the rows to join: broadcast them when few, so listings stream unshuffled.
    if best:
        n = best[0]["n"]
        theirs = reviews.where(F.col("reviewer_id") == F.lit(best[0]["reviewer_id"]))
    else:
        n = 0
        theirs = reviews.where(F.lit(False))
    # The headline and the stays read one copy of the winner's rows.  Over bucketed tables it is taken after the join, which
    # reads both sides where they lie.
    if bucketed:
        theirs = written(_stays(listings, theirs.hint("merge"), absent=True), "traveller")
    else:
        theirs = written(theirs.select("reviewer_id", "listing_id", "id", "reviewer_name", "date"), "traveller")
    headline = theirs.groupBy("reviewer_id").agg(F.min("reviewer_name").alias("headline_name"))
    theirs = theirs.join(F.broadcast(headline), "reviewer_id")  # the headline has one row
    stays = theirs.where("_lid is not null") if bucketed else _stays(listings, theirs, broadcast_reviews=n <= BROADCAST_ROWS)
    out = ordinal(stays, _stay_order(), name="seq")
    return out.select("seq", "reviewer_id", "headline_name", "reviewer_name", "date", "location")


def reviewer_histories(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every reviewer's stays, numbered oldest first.

    Stays are numbered within each month, after the reviewer's stays of
    earlier months: even the busiest reviewer is spread over many tasks.
    The joined rows are written once, for the months' counts and the numbering.
    """
    month = F.trunc("date", "month").alias("_month")
    stays = written(_stays(listings, reviews.where(F.col("reviewer_id").isNotNull())).select("*", month), "stays")
    counts = stays.groupBy("reviewer_id", "_month").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("reviewer_id").orderBy(asc("_month")).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(
        F.col("reviewer_id").alias("_reviewer"), F.col("_month").alias("_upto"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    within = F.row_number().over(Window.partitionBy("reviewer_id", "_month").orderBy(*_stay_order()))
    out = stays.withColumn("_within", within).join(
        before, (F.col("reviewer_id") == F.col("_reviewer")) & F.col("_month").eqNullSafe(F.col("_upto"))
    )
    seq = (F.col("_before") + F.col("_within")).alias("seq")
    return out.select("reviewer_id", seq, "listing_id", "review_id", "reviewer_name", "date", "location")


def frequent_traveller_report(traveller: DataFrame) -> DataFrame:
    """The report lines: a headline, then one ``[seq]<tab><date> - <location>`` line per stay."""
    headline = traveller.where(F.col("seq") == 1).select(
        F.lit(0).cast("long").alias("line_no"),
        F.concat(F.coalesce(F.col("headline_name"), F.lit("")), F.lit(" is the most frequent traveller!")).alias("line"),
    )
    date_text = F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit(""))
    stays = traveller.select(
        F.col("seq").cast("long").alias("line_no"),
        F.concat(F.lit("["), F.col("seq").cast("string"), F.lit("]\t"), date_text, F.lit(" - "), F.coalesce(F.col("location"), F.lit(""))).alias(
            "line"
        ),
    )
    return headline.unionByName(stays)


def approx_distinct_reviewers_per_city(listings: DataFrame, reviews: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct reviewers per city from HyperLogLog sketches.

    Reviews are first reduced to one sketch per listing (a partial aggregate,
    so the busiest listing costs one sketch per task), sketches are joined to
    the listing's cities and unioned per city.
    """
    sketches = (
        reviews.where(F.col("reviewer_id").isNotNull())
        .groupBy("listing_id")
        .agg(F.hll_sketch_agg("reviewer_id", lg_config_k).alias("_sketch"))
    )
    cities = listings.where(F.col("city").isNotNull()).select(F.col("id").alias("_lid"), "city").distinct()
    joined = sketches.join(cities, sketches.listing_id == cities._lid)
    merged = joined.groupBy("city").agg(F.hll_union_agg("_sketch").alias("_sketch"))
    return merged.select("city", F.hll_sketch_estimate("_sketch").cast("double").alias("approx_reviewers"))


def approx_top_reviewers(reviews: DataFrame, k: int = 10, max_items_tracked: int = 10000) -> DataFrame:
    """The k most active reviewers from one frequent-items sketch (bounded memory per task)."""
    sketch = reviews.where(F.col("reviewer_id").isNotNull()).agg(
        F.expr(f"approx_top_k(reviewer_id, {int(k)}, {int(max_items_tracked)})").alias("_top")
    )
    ranked = sketch.select(
        F.posexplode(F.expr("array_sort(_top, (a, b) -> case when a.count > b.count then -1 when a.count < b.count then 1 "
                            "when a.item < b.item then -1 when a.item > b.item then 1 else 0 end)")).alias("_pos", "_e")
    )
    return ranked.select(
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_e.item").cast("long").alias("reviewer_id"),
        F.col("_e.count").cast("double").alias("approx_reviews"),
    )


# --- jobs over a folder of tables ----------------------------------------


def _listings(spark, root):
    return read_table(spark, root, "listings")


def _reviews(spark, root):
    return read_table(spark, root, "reviews")


def budget_stays_job(spark, root):
    return budget_stays(_listings(spark, root))


def count_by_zip_range_job(spark, root):
    return count_by_zip_range(_listings(spark, root))


def count_by_city_job(spark, root):
    return count_by_city(_listings(spark, root))


def bedroom_counts_by_city_job(spark, root):
    return bedroom_counts_by_city(_listings(spark, root))


def top_reviewed_job(spark, root):
    return top_reviewed(_listings(spark, root))


def top_reviewed_per_city_job(spark, root):
    return top_reviewed_per_city(_listings(spark, root))


def strict_cancellation_share_job(spark, root):
    return strict_cancellation_share(_listings(spark, root))


def strict_share_by_city_job(spark, root):
    return strict_share_by_city(_listings(spark, root))


def avg_response_rate_job(spark, root):
    return avg_response_rate(_listings(spark, root))


def avg_response_rate_by_property_type_job(spark, root):
    return avg_response_rate_by_property_type(_listings(spark, root))


def require_phone_verification_summary_job(spark, root):
    return require_phone_verification_summary(_listings(spark, root))


def listing_review_pairs_job(spark, root):
    return listing_review_pairs(_listings(spark, root), _reviews(spark, root))


def listings_with_review_arrays_job(spark, root):
    return listings_with_review_arrays(_listings(spark, root), _reviews(spark, root))


def listing_amenities_job(spark, root):
    return listing_amenities(_listings(spark, root))


def latest_review_per_listing_job(spark, root):
    return latest_review_per_listing(_listings(spark, root), _reviews(spark, root))


def latest_review_all_listings_job(spark, root):
    return latest_review_all_listings(_reviews(spark, root))


def reviews_per_listing_job(spark, root):
    return reviews_per_listing(_listings(spark, root), _reviews(spark, root))


def listings_per_host_job(spark, root):
    return listings_per_host(_listings(spark, root))


def repeated_review_ids_job(spark, root):
    return repeated_review_ids(_reviews(spark, root))


def rows_per_source_file_job(spark, root):
    return rows_per_source_file(_listings(spark, root), _reviews(spark, root))


def reviews_per_reviewer_job(spark, root):
    return reviews_per_reviewer(_reviews(spark, root))


def top_reviewers_job(spark, root):
    return top_reviewers(_reviews(spark, root))


def frequent_traveller_job(spark, root):
    return frequent_traveller(_listings(spark, root), _reviews(spark, root))


def reviewer_histories_job(spark, root):
    return reviewer_histories(_listings(spark, root), _reviews(spark, root))


def approx_distinct_reviewers_per_city_job(spark, root):
    return approx_distinct_reviewers_per_city(_listings(spark, root), _reviews(spark, root))


def approx_top_reviewers_job(spark, root):
    return approx_top_reviewers(_reviews(spark, root))
