"""Merging imported reviews into the stored ones, review by review."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.joins import broadcast_if_bounded
from staylens.session import written
from staylens.sources import landing as L
from staylens.sources.versions import read_version, write_version

COLUMNS = L.REVIEWS_TABLE_SCHEMA.fieldNames()
# Where a merged row comes from; rows that no import has touched have nulls, which rank lowest.
ORIGIN = ("file_time", "file_path", "record_no")


@dataclass
class MergeResult:
    reviews: DataFrame
    """The merged reviews, one row per review id."""
    quarantine: DataFrame
    """Every record so far that lacks its id or its listing's."""


def newest_rows(rows: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per key: the one of the latest origin; of equal origins, the greatest by its columns."""
    order = [c for c in (*ORIGIN, *COLUMNS) if c not in keys]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_best"))
    return best.select(*[c if c in keys else F.col(f"_best.{c}").alias(c) for c in rows.columns])


def imported_reviews(files: DataFrame) -> DataFrame:
    """The records of all review files as rows of the reviews table, with their origin."""
    raw = L.raw_cells(files, "reviews", [c for c, _ in L.REVIEW_COLUMNS])
    rows = L.typed(raw, L.REVIEW_COLUMNS).withColumnRenamed("source_path", "file_path")
    times = L.importable(files, "reviews").select(F.col("path").alias("file_path"), F.col("modification_time").alias("file_time"))
    return rows.join(times, "file_path").withColumn("source_file", F.col("file_path")).select(*COLUMNS, *ORIGIN)


def merge_reviews(spark: SparkSession, files: DataFrame, location: str, seed: DataFrame) -> MergeResult:
    """Merge the review files into the table at ``location``; its first run starts from the reviews ``seed``.

    A record replaces the stored review of its id as a whole, unless that came from a later file, so neither repeating
    files nor the order of runs matters.  Records without an id or a listing go to a quarantine table instead.  Stored
    reviews that no record names are copied as they are: where the records are few, they are not shuffled.
    """
    records = written(imported_reviews(files), "review_records")
    complete = F.col("id").isNotNull() & F.col("listing_id").isNotNull()
    stored = read_version(spark, f"{location}/reviews")
    if stored is None:
        nothing = [F.lit(None).cast(records.schema[c].dataType).alias(c) for c in ORIGIN]
        merged = newest_rows(seed.select(*COLUMNS, *nothing).unionByName(records.where(complete)))
    else:
        fresh = newest_rows(records.where(complete))
        ids = broadcast_if_bounded(fresh.select("id"))
        touched = newest_rows(stored.join(ids, "id", "left_semi").unionByName(fresh))
        merged = stored.join(ids, "id", "left_anti").unionByName(touched)
    held, incomplete = read_version(spark, f"{location}/quarantine"), records.where(~complete)
    quarantine = newest_rows(incomplete if held is None else held.unionByName(incomplete), ("file_path", "record_no"))
    # The quarantine goes first: a run that dies in between is made up for by the next one.
    quarantine = write_version(quarantine, f"{location}/quarantine")
    return MergeResult(write_version(merged, f"{location}/reviews").select(*COLUMNS), quarantine.select(*COLUMNS, *ORIGIN[::2]))
