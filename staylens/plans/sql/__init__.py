"""Reference SQL for the named questions, one ``<question>.sql`` file each.

Each statement states, in DuckDB's dialect over views named like the tables,
what its question returns; the test suite compares the Spark jobs with it.
Questions that must return exactly what another one does share its SQL.
"""

from __future__ import annotations

from importlib import resources

# Questions whose rows equal those of another question.
SAME_AS = {
    "latest_review_per_listing_indexed": "latest_review_per_listing",
    "frequent_traveller_indexed": "frequent_traveller",
    "stream_latest_review_per_listing": "latest_review_all_listings",
    "stream_reviewer_counts": "reviews_per_reviewer",
    "stream_timing_mean": "timing_mean",
}


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{SAME_AS.get(name, name)}.sql").read_text()


def available() -> list[str]:
    files = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(files + list(SAME_AS))
