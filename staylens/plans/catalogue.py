"""Download links from fetches of the data catalogue page.

Pages are parsed where they lie: each page row is cut into sections and
rows with array expressions and exploded, so the work spreads over the
pages' partitions and no page text leaves its task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import links as L
from staylens.session import fresh_location, read_table


def catalogue_links(pages: DataFrame) -> DataFrame:
    """The listings and reviews links of every city section, with their storage paths and fetch times."""
    secs = pages.select("page_id", "fetched_at", F.posexplode(L.sections(F.col("html"))).alias("_pos", "_section"))
    rows = L.archived_rows(F.col("_section"))
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.get(rows, pos - 1).alias("_row")) for pos, kind in L.ROW_KINDS])
    picked = secs.select(
        "page_id",
        "fetched_at",
        (F.col("_pos") + 1).cast("int").alias("section_no"),
        L.section_city(F.col("_section")).alias("city"),
        F.explode(kinds).alias("_k"),
    ).where(F.col("_k._row").isNotNull())
    url = L.first_link(F.col("_k._row"))
    return picked.select(
        "page_id", "fetched_at", "section_no", "city", F.col("_k.kind").alias("kind"), url.alias("url"), L.storage_path(url).alias("path")
    )


def catalogue_download_links(pages: DataFrame) -> DataFrame:
    return catalogue_links(pages).drop("fetched_at")


def catalogue_sections_with_links(pages: DataFrame) -> DataFrame:
    secs = L.sections(F.col("html"))
    with_rows = F.filter(secs, lambda s: F.size(L.archived_rows(s)) > 0)
    return pages.select(
        "page_id",
        F.col("html").contains(L.CONTAINER).alias("has_container"),
        F.size(secs).cast("long").alias("n_sections"),
        F.size(with_rows).cast("long").alias("n_with_links"),
    )


def download_plan(pages: DataFrame) -> DataFrame:
    """Each distinct file to fetch, where to store it and when it was first seen."""
    return catalogue_links(pages).groupBy("url").agg(
        F.min("kind").alias("kind"),
        F.min("path").alias("path"),
        F.min("fetched_at").cast("timestamp").alias("first_seen"),
        F.count_distinct("page_id").alias("n_pages"),
    )


def write_link_list(links: DataFrame, path: str) -> None:
    """The link list for the download step."""
    links.write.mode("overwrite").parquet(path)


def _pages(spark, root):
    return read_table(spark, root, "catalogue_pages")


def catalogue_download_links_job(spark, root):
    """Extract the links and write the list for the download step; returns the written list."""
    links = catalogue_download_links(_pages(spark, root))
    path = fresh_location(spark, "download_links")
    write_link_list(links, path)
    return spark.read.parquet(path)


def catalogue_sections_with_links_job(spark, root):
    return catalogue_sections_with_links(_pages(spark, root))


def download_plan_job(spark, root):
    return download_plan(_pages(spark, root))
