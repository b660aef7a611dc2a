"""Import jobs over a table of landing files (shaped like Spark's ``binaryFile`` source)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources import landing as L
from staylens.sources.merge import merge_reviews
from staylens.sources.sinks import append_table
from staylens.session import fresh_location, read_table, written


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "import_files")


def import_listings_folder_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Import the listings folders into ``table``, or else a new listings table; returns the typed records."""
    return L.import_folder(spark, _files(spark, root), "listings", table or fresh_location(spark, "listings")).records


def import_reviews_folder_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Import the reviews folders into ``table``, or else a new reviews table; returns the typed records."""
    return L.import_folder(spark, _files(spark, root), "reviews", table or fresh_location(spark, "reviews")).records


def merge_imported_reviews_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Bring the reviews up to date from the landing files; a later run with the same ``location`` continues its table."""
    return merge_reviews(spark, _files(spark, root), location or fresh_location(spark, "merged"), read_table(spark, root, "reviews")).reviews


def append_imported_listings(spark: SparkSession, listings: DataFrame, files: DataFrame, table: str) -> DataFrame:
    """Append the stored listings and then the imported listing files to ``table``; returns its listings columns."""
    append_table(spark, listings, table)
    L.import_folder(spark, files, "listings", table)
    return spark.read.schema(listings.schema).parquet(table)


def append_imported_listings_job(spark: SparkSession, root: str) -> DataFrame:
    return append_imported_listings(spark, read_table(spark, root, "listings"), _files(spark, root), fresh_location(spark, "listings"))


def load_json_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the numbered JSON record files and append them to new listings and reviews tables."""
    records = written(L.load_json_records(_files(spark, root)), "json_records")
    for entity in L.ENTITIES:
        mine = records.where(F.col("entity") == entity).withColumnRenamed("path", "source_path")
        raw = L.json_columns(mine, L.cell_columns(entity), L.OTHER_CELLS)
        append_table(spark, L.table_rows(raw, entity), fresh_location(spark, entity))
    return records.drop("fields")


def import_json_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Report every JSON file's shape and store the object files as one document row each."""
    docs = written(L.import_json_documents(_files(spark, root)), "json_files")
    objects = docs.where(F.col("kind") == "object").select("path", "n_fields", F.try_parse_json("document").alias("parsed"), "document")
    objects.write.mode("overwrite").parquet(fresh_location(spark, "json_documents"))
    return docs.drop("document")


def import_file_report_job(spark: SparkSession, root: str) -> DataFrame:
    return L.import_file_report(_files(spark, root))


def import_folder_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return L.import_folder_totals(_files(spark, root))


def csv_file_headers_job(spark: SparkSession, root: str) -> DataFrame:
    return L.csv_file_headers(_files(spark, root))


def infer_cell_types_job(spark: SparkSession, root: str) -> DataFrame:
    return L.infer_cell_types(_files(spark, root))


def rejected_numeric_cells_job(spark: SparkSession, root: str) -> DataFrame:
    """Find the rejected cells and write them to a quarantine table; returns the written rows."""
    rejected = L.rejected_numeric_cells(_files(spark, root))
    path = fresh_location(spark, "rejected_cells")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rejected_review_cells_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine review cells (ids, reviewer ids, dates) that are not empty yet fail to type."""
    rejected = L.rejected_numeric_cells(_files(spark, root), "reviews", dates=True)
    path = fresh_location(spark, "rejected_review_cells")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
