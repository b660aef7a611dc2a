"""staylens: Spark analytics for short-term rental listings and their reviews.

The library ingests landing folders of CSV and JSON files into typed tables,
answers the rental questions (most reviewed listings, strict cancellation
share, latest review per listing, the most frequent traveller, ...), applies
bulk conditional updates, lays tables out for shuffle-free joins, summarises
benchmark timing samples and extracts download links from catalogue pages.

Every job is a function from DataFrames (or a folder of Parquet tables) to a
DataFrame built from Spark's own expressions, so Catalyst plans and
distributes all of the work.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
