"""Physical plans: built-in expressions only, pushed-down filters, pruned columns, top-k operators."""

import pytest

from staylens.plans import catalogue, rentals, timing

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    return {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ("listings", "reviews", "timing_samples", "catalogue_pages")}


def questions(t):
    L, V = t["listings"], t["reviews"]
    return {
        "count_by_city": rentals.count_by_city(L),
        "count_by_zip_range": rentals.count_by_zip_range(L),
        "top_reviewed": rentals.top_reviewed(L),
        "top_reviewed_per_city": rentals.top_reviewed_per_city(L),
        "strict_cancellation_share": rentals.strict_cancellation_share(L),
        "avg_response_rate": rentals.avg_response_rate(L),
        "latest_review_per_listing": rentals.latest_review_per_listing(L, V),
        "latest_review_all_listings": rentals.latest_review_all_listings(V),
        "listing_review_pairs": rentals.listing_review_pairs(L, V),
        "reviews_per_reviewer": rentals.reviews_per_reviewer(V),
        "approx_distinct_reviewers_per_city": rentals.approx_distinct_reviewers_per_city(L, V),
        "timing_report": timing.timing_report(t["timing_samples"]),
        "catalogue_download_links": catalogue.catalogue_download_links(t["catalogue_pages"]),
    }


def test_no_python_in_the_questions(tables):
    for name, df in questions(tables).items():
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), name


def test_top_k_plans(tables):
    assert "TakeOrderedAndProject" in plan_of(rentals.top_reviewed(tables["listings"]))
    assert "WindowGroupLimit" in plan_of(rentals.top_reviewed_per_city(tables["listings"]))


def test_filters_and_columns_reach_the_scan(tables):
    plan = plan_of(rentals.count_by_city(tables["listings"]))
    assert "EqualTo(city,Portland)" in plan and "GreaterThan(bedrooms,2)" in plan
    assert "ReadSchema: struct<city:string,bedrooms:int>" in plan
    plan = plan_of(rentals.avg_response_rate(tables["listings"]))
    assert "GreaterThan(price,1000.0)" in plan


def test_latest_per_group_is_aggregated_before_the_shuffle(tables):
    plan = plan_of(rentals.latest_review_all_listings(tables["reviews"]))
    assert "partial_max_by" in plan and "partial_count" in plan
