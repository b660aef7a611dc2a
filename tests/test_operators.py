"""Operators on small inputs built here: ordinals under skew, cell typing, approximations and table lookup."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.cells import typed_cell
from staylens.operators.aggregates import trimmed_mean
from staylens.operators.joins import rows_of_keys
from staylens.operators.ranking import asc, ordinal
from staylens.plans import rentals


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"g{rnd.randrange(40)}")
        rows.append((group, rnd.randrange(50), None if i % 11 == 0 else rnd.randrange(5), i))
    return spark.createDataFrame(rows, "g string, a int, b int, uid int").repartition(8)


@pytest.fixture
def many_partitions(spark):
    """Keep every shuffle partition, so numbering has to cross partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_ordinal_per_group_matches_row_number(spark, skewed, many_partitions):
    got = ordinal(skewed, [asc("a"), asc("b"), asc("uid")], by=["g"], name="seq")
    w = Window.partitionBy("g").orderBy(asc("a"), asc("b"), asc("uid"))
    want = skewed.withColumn("seq", F.row_number().over(w))
    assert sorted(map(tuple, got.select("g", "uid", "seq").collect()), key=repr) == sorted(
        map(tuple, want.select("g", "uid", "seq").collect()), key=repr
    )


def test_global_ordinal_matches_row_number(spark, skewed, many_partitions):
    got = ordinal(skewed, [asc("a"), asc("uid")], name="seq")
    want = skewed.withColumn("seq", F.row_number().over(Window.orderBy(asc("a"), asc("uid"))))
    assert sorted(map(tuple, got.select("uid", "seq").collect())) == sorted(map(tuple, want.select("uid", "seq").collect()))


CELLS = [
    ("", "double", None), (" ", "double", None), ("3", "double", 3.0), ("+3", "double", 3.0), (" 3 ", "double", 3.0),
    ("$85.00", "double", 85.0), ("$1,200.00", "double", 1200.0), ("1e3", "double", 1000.0), ("02134", "double", 2134.0),
    ("NaN", "double", None), ("95%", "double", None), ("97201-1234", "double", None), ("12d", "double", None),
    ("$", "double", None), ("$$5", "double", None), ("$abc", "double", None), ("inf", "double", None),
    ("3000000000", "bigint", 3000000000), ("3000000000", "int", None), ("2.5", "int", None), ("2.0", "int", 2),
    ("1e3", "bigint", 1000), ("9223372036854775808", "bigint", None),
    ("t", "boolean", True), ("false", "boolean", False), ("yes", "boolean", None),
    ("2019-07-14", "date", "2019-07-14"), ("2019-02-30", "date", None), ("14/07/2019", "date", None),
]


KINDS = {"double": T.DoubleType(), "bigint": T.LongType(), "int": T.IntegerType(), "boolean": T.BooleanType(), "date": T.DateType()}


def test_cell_rules(spark):
    df = spark.createDataFrame([(i, c, k) for i, (c, k, _) in enumerate(CELLS)], "i int, cell string, kind string")
    cell = F.nullif(F.col("cell"), F.lit(""))
    value = None
    for kind, data_type in KINDS.items():
        typed = typed_cell(cell, data_type).cast("string")
        value = F.when(F.col("kind") == kind, typed) if value is None else value.when(F.col("kind") == kind, typed)
    got = {r.i: r.v for r in df.select("i", value.alias("v")).collect()}
    for i, (raw, kind, want) in enumerate(CELLS):
        want_text = None if want is None else ({True: "true", False: "false"}.get(want) if isinstance(want, bool) else str(want))
        assert got[i] == want_text, (raw, kind, got[i], want_text)


@pytest.mark.parametrize(
    "samples,want",
    [
        ([23927, 23363, 23485, 23310, 23049, 24797, 22951, 23798, 23421, 22961], 23414.25),
        ([415, 285, 280, 272, 272, 271, 278, 278, 283, 273], 277.625),
        ([1, 3], 2.0),
        ([1, 1, 4, 9], 2.5),
    ],
)
def test_trimmed_mean(spark, samples, want):
    df = spark.createDataFrame([(float(s),) for s in samples], "ms double")
    assert df.agg(trimmed_mean(F.col("ms")).alias("t")).first().t == pytest.approx(want)


def test_table_lookup_by_name(spark, data_dir):
    rows = {r.table_name: (r.present, r.n) for r in rentals.table_row_count(spark, f"{data_dir}/odd").collect()}
    assert rows[""] == (False, 0) and rows["invalidName"] == (False, 0)
    assert rows["listings"][0] and rows["listings"][1] == spark.read.parquet(f"{data_dir}/odd/listings.parquet").count()
    with pytest.raises(ValueError):
        rentals.table_row_count(spark, f"{data_dir}/odd", ["listings", None])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approximate_questions_within_bounds(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    listings, reviews = spark.read.parquet(f"{root}/listings.parquet"), spark.read.parquet(f"{root}/reviews.parquet")
    exact = (
        reviews.where(F.col("reviewer_id").isNotNull())
        .join(listings.where(F.col("city").isNotNull()), reviews.listing_id == listings.id)
        .groupBy("city")
        .agg(F.count_distinct("reviewer_id").alias("n"))
    )
    approx = {r.city: r.approx_reviewers for r in rentals.approx_distinct_reviewers_per_city(listings, reviews).collect()}
    exact = {r.city: r.n for r in exact.collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)

    counts = {r.reviewer_id: r.n_reviews for r in rentals.reviews_per_reviewer(reviews).collect()}
    n = sum(counts.values())
    c10 = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    top = rentals.approx_top_reviewers(reviews).collect()
    assert [r.rank for r in top] == list(range(1, min(10, len(counts)) + 1))
    assert len({r.reviewer_id for r in top}) == len(top)
    assert all(abs(r.approx_reviews - counts[r.reviewer_id]) <= 0.001 * n for r in top)
    assert all(counts[r.reviewer_id] >= c10 - 0.002 * n for r in top)
    returned = {r.reviewer_id for r in top}
    assert all(r in returned for r, c in counts.items() if c > c10 + 0.002 * n)


def test_catalog_lookup(spark):
    spark.range(3).createOrReplaceTempView("three_rows")
    rows = {r.table_name: (r.present, r.n) for r in rentals.table_row_count(spark, None, ["three_rows", "", "invalidName"]).collect()}
    assert rows == {"three_rows": (True, 3), "": (False, 0), "invalidName": (False, 0)}


@pytest.mark.parametrize(
    "value,text",
    [(40.50632911392405, "40.50633"), (100.0, "100"), (0.0, "0"), (51.841389, "51.84139"), (1.2e-05, "1.2e-05"), (None, "NaN")],
)
def test_report_number_format(spark, value, text):
    from staylens.plans.reports import significant

    df = spark.createDataFrame([(value,)], "p double")
    assert df.select(significant(F.col("p")).alias("t")).first().t == text


def test_report_lines_without_recent_houses(spark):
    from staylens.plans.reports import summary_report_lines

    # Made-up listings for the test: nothing is a recently updated house.
    listings = spark.createDataFrame(
        [("Portland", 3, "97201", "Apartment", "today", "strict")],
        "city string, bedrooms int, zipcode string, property_type string, calendar_updated string, cancellation_policy string",
    )
    lines = {(r.query, r.line_no): r.line for r in summary_report_lines(listings).collect()}
    assert lines[("Query 1", 1)] == "There are 1 listings with over 2 bedrooms in zipcode range from 97201 - 972010."
    assert lines[("Query 1", 2)] == "There are 1 listings with over 2 bedrooms in the city of Portland."
    assert lines[("Query 3", 1)] == "The percentage of listings with a strict cancellation policy is NaN%"


def test_rows_of_a_bounded_key_set(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k int, v string")
    keys = spark.createDataFrame([(2,), (2,), (None,)], "k int")
    assert sorted(r.v for r in rows_of_keys(df, keys, "k").collect()) == ["b", "c"]


def test_wide_timing_matrix(spark):
    from staylens.plans.timing import timing_matrix_wide

    # Made-up benchmark rows for the test.
    report = spark.createDataFrame(
        [(1, "Query 1", 10.0, "east"), (2, "Query 1", 20.0, "east"), (1, "Query 1", 5.0, "west")],
        "session_id bigint, query string, benchmark_milliseconds double, cloud_platform string",
    )
    wide = timing_matrix_wide(report, ["east", "west"]).first()
    assert (wide.query, wide.east, wide.west) == ("Query 1", 15.0, 5.0)


def test_checked_broadcast_only_under_its_bound(spark):
    from staylens.operators.joins import broadcast_if_bounded

    small = spark.range(3).withColumnRenamed("id", "k")
    big = spark.range(100).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(broadcast_if_bounded(small, max_rows=3), "k")._jdf.queryExecution().executedPlan().toString()
        plain = big.join(broadcast_if_bounded(small, max_rows=2), "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in plain
