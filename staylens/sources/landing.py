"""Importing landing folders of listing and review files.

The input is a file listing shaped like Spark's ``binaryFile`` source
(``path``, ``content``, ...), e.g. ``spark.read.format("binaryFile")
.option("recursiveFileLookup", "true").load(landing_root)``.

* A file is imported when it sits directly in a folder ending ``/listings``
  or ``/reviews`` and is named ``*.csv`` or ``*.json`` (case-sensitive).
  Anything else (``.CSV``, ``.csv.gz``, files in subfolders) is skipped and
  reported.
* CSV: the first record is the header (a byte-order mark is dropped); cells
  align by name, so files may order, omit or add columns freely.  Quoted cells
  keep commas, line breaks and doubled quotes.  Records are split and aligned
  by a small per-file helper (a file is one task, as with Spark's multi-line
  CSV reader); everything after that is Spark expressions.
* JSON: an array of records, or ``{column: {index: value}}`` with one record
  per index in numeric index order.  Values keep their text as written.
* Cells are typed by :mod:`staylens.functions.cells`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.cells import empty_to_null, typed_cell, typed_columns
from staylens.operators.rows import union_by_name
from staylens.session import written
from staylens.sources.csv_split import aligned_csv, csv_shapes, split_csv
from staylens.sources.json_split import json_shapes, split_json

ENTITIES = ("listings", "reviews")
SUPPORTED = {".csv": "csv", ".json": "json"}

# Columns the listing import types and reports, with their types.
LISTING_COLUMNS = (
    ("id", T.LongType()),
    ("host_name", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zipcode", T.StringType()),
    ("neighbourhood_cleansed", T.StringType()),
    ("smart_location", T.StringType()),
    ("property_type", T.StringType()),
    ("accommodates", T.IntegerType()),
    ("bedrooms", T.IntegerType()),
    ("bathrooms", T.DoubleType()),
    ("price", T.DoubleType()),
    ("minimum_nights_avg_ntm", T.DoubleType()),
    ("number_of_reviews", T.LongType()),
    ("host_response_rate", T.DoubleType()),
    ("calendar_updated", T.StringType()),
    ("cancellation_policy", T.StringType()),
    ("require_guest_phone_verification", T.BooleanType()),
)
# Columns the review import types and reports, with their types.
REVIEW_COLUMNS = (
    ("listing_id", T.LongType()),
    ("id", T.LongType()),
    ("date", T.DateType()),
    ("reviewer_id", T.LongType()),
    ("reviewer_name", T.StringType()),
    ("comments", T.StringType()),
)
DECLARED = {"listings": LISTING_COLUMNS, "reviews": REVIEW_COLUMNS}

_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def struct_of(ddl: str) -> T.StructType:
    """A StructType from ``name type, ...`` with simple types (no session needed)."""
    fields = [part.strip().split(" ", 1) for part in ddl.split(", ")]
    return T.StructType([T.StructField(n, _SIMPLE_TYPES[t]) for n, t in fields])


# The stored listings table.
LISTINGS_TABLE_SCHEMA = struct_of(
    "id bigint, listing_url string, scrape_id bigint, last_scraped date, name string, description string, "
    "host_id bigint, host_name string, host_since date, host_response_rate double, street string, "
    "neighbourhood_cleansed string, city string, state string, zipcode string, smart_location string, "
    "country_code string, latitude double, longitude double, property_type string, room_type string, "
    "accommodates int, bathrooms double, bedrooms int, beds int, amenities array<string>, price double, "
    "minimum_nights_avg_ntm double, number_of_reviews bigint, calendar_updated string, cancellation_policy string, "
    "require_guest_phone_verification boolean, source_file string"
)
# The stored reviews table.
REVIEWS_TABLE_SCHEMA = struct_of(
    "listing_id bigint, id bigint, date date, reviewer_id bigint, reviewer_name string, comments string, source_file string"
)
TABLE_SCHEMAS = {"listings": LISTINGS_TABLE_SCHEMA, "reviews": REVIEWS_TABLE_SCHEMA}


# --- file classification --------------------------------------------------


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``name``, ``folder``, ``extension``, ``kind``, ``entity`` and ``direct`` to a file listing."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    extension = F.nullif(F.regexp_extract(name, r"(\.[A-Za-z]+)$", 1), F.lit(""))
    kind = F.lit("unsupported")
    for ext, label in SUPPORTED.items():
        kind = F.when(extension == ext, label).otherwise(kind)
    entity = F.nullif(F.regexp_extract(folder, r"/(listings|reviews)$", 1), F.lit(""))
    return files.select(
        "*",
        name.alias("name"),
        folder.alias("folder"),
        extension.alias("extension"),
        kind.alias("kind"),
        entity.alias("entity"),
        entity.isNotNull().alias("direct"),
    )


def importable(files: DataFrame, entity: str, kind: str | None = None) -> DataFrame:
    """The files an import of ``entity`` reads (optionally only CSV or only JSON)."""
    c = classify_files(files)
    keep = (F.col("entity") == entity) & (F.col("kind") != "unsupported")
    if kind:
        keep = keep & (F.col("kind") == kind)
    return c.where(keep)


# --- CSV ------------------------------------------------------------------


def csv_records(files: DataFrame) -> DataFrame:
    """``source_path, record_no, cells`` for CSV files; record 0 of each file is its header."""
    return files.select("path", "content").mapInPandas(split_csv, "source_path string, record_no long, cells array<string>")


def csv_file_headers(files: DataFrame) -> DataFrame:
    """Each CSV file's header, record count and a group number per distinct column list."""
    csvs = classify_files(files).where(F.col("extension") == ".csv").select("path", "content")
    per_file = written(csvs.mapInPandas(csv_shapes, "path string, has_bom boolean, columns array<string>, n_records long"), "csv_headers")
    # Only the distinct column lists are numbered, by their smallest path.
    lists = per_file.groupBy("columns").agg(F.min("path").alias("_first"))
    group = F.row_number().over(Window.orderBy("_first")).cast("long")
    numbered = lists.select(F.col("columns").alias("_columns"), group.alias("header_group"))
    found = per_file.join(numbered, F.col("columns").eqNullSafe(F.col("_columns")))
    return found.select("path", "has_bom", "columns", "n_records", "header_group")


# --- JSON -----------------------------------------------------------------

def json_records(files: DataFrame) -> DataFrame:
    """``source_path, record_no, fields`` (a map of raw cells) for JSON record files."""
    return files.select("path", "content").mapInPandas(split_json, "source_path string, record_no long, fields map<string,string>")


def json_cell(name: str) -> Column:
    return F.col("fields").getItem(name)


def import_json_documents(files: DataFrame) -> DataFrame:
    """Every ``.json`` file (any folder) as one document: its shape, its field or element count, and its compact text."""
    jsons = classify_files(files).where(F.col("extension") == ".json").select("path", "content")
    return jsons.mapInPandas(json_shapes, "path string, kind string, n_fields long, n_elements long, document string")


RECORD_FILE_NAME = r"^[0-9]+(listings|reviews)\.json$"


def load_json_records(files: DataFrame) -> DataFrame:
    """One row per record of ``<n>listings.json`` and ``<n>reviews.json`` files, every record kept."""
    named = classify_files(files).where(F.col("name").rlike(RECORD_FILE_NAME))
    records = json_records(named.select("path", "content"))
    entity = F.regexp_extract(F.col("source_path"), r"[0-9]+(listings|reviews)\.json$", 1)
    n_fields = F.size(F.map_filter("fields", lambda k, v: v.isNotNull())).cast("long")
    specs = [(c, empty_to_null(json_cell(c)), T.LongType()) for c in ("id", "listing_id")]
    out = typed_columns(records.withColumn("entity", entity).withColumn("n_fields", n_fields), specs,
                        keep=["source_path", "entity", "record_no", "n_fields", "fields"])
    return out.select(F.col("source_path").alias("path"), "entity", "record_no", "id", "listing_id", "n_fields", "fields")


# --- typed import -----------------------------------------------------------


OTHER_CELLS = "other_cells"  # column of the stored tables for what their other columns do not hold


def json_columns(records: DataFrame, columns: Sequence[str], others: str | None = None) -> DataFrame:
    """``source_path, record_no`` and the raw text of ``columns``; ``others`` names a map of the remaining cells."""
    cells = [json_cell(c).alias(c) for c in columns]
    if others:
        rest = F.map_filter("fields", lambda name, cell: ~name.isin(*columns) & (cell != ""))
        cells.append(rest.alias(others))
    return records.select("source_path", "record_no", *cells)


def raw_cells(files: DataFrame, entity: str, columns: Sequence[str], others: str | None = None) -> DataFrame:
    """``source_path, record_no`` and the raw text of ``columns`` for every record an import reads.

    With ``others``, a map of that name holds all other cells that are not empty, by their exact column names.
    """
    fields = [T.StructField("source_path", T.StringType()), T.StructField("record_no", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in columns]
    if others:
        fields.append(T.StructField(others, T.MapType(T.StringType(), T.StringType())))
    csv_files = importable(files, entity, "csv").select("path", "content")
    csv_part = csv_files.mapInPandas(aligned_csv(columns, others), T.StructType(fields))
    json_part = json_records(importable(files, entity, "json").select("path", "content"))
    return union_by_name([csv_part, json_columns(json_part, columns, others)])


def typed(raw: DataFrame, types: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    specs = [(c, empty_to_null(F.col(f"`{c}`")), t) for c, t in types]
    return typed_columns(raw, specs, keep=["source_path", "record_no"])


def import_records(files: DataFrame, entity: str) -> DataFrame:
    """The typed records an import of ``entity`` reads: ``source_path, record_no`` and the declared columns."""
    declared = DECLARED[entity]
    return typed(raw_cells(files, entity, [c for c, _ in declared]), declared)


def rejected_numeric_cells(files: DataFrame, entity: str = "listings", dates: bool = False) -> DataFrame:
    """Cells that are not empty yet fail to type into their numeric or boolean column (and date ones, if asked)."""
    skipped = (T.StringType,) if dates else (T.StringType, T.DateType)
    checked = [(c, t) for c, t in DECLARED[entity] if not isinstance(t, skipped)]
    raw = raw_cells(files, entity, [c for c, _ in checked])
    specs = [(f"_typed_{c}", empty_to_null(F.col(f"`{c}`")), t) for c, t in checked]
    both = typed_columns(raw, specs, keep=["source_path", "record_no", *[c for c, _ in checked]])
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"), F.col(f"_typed_{c}").isNull().alias("bad"))
            for c, _ in checked
        ]
    )
    exploded = both.select("source_path", "record_no", F.explode(cells).alias("_c"))
    return exploded.where(F.col("_c.raw").isNotNull() & (F.col("_c.raw") != "") & F.col("_c.bad")).select(
        "source_path", "record_no", "_c.column_name", "_c.raw"
    )


def cell_profile(cell: Column, prefix: str = "") -> list[Column]:
    """Aggregates deciding a column's type: counted cells, and those that are not whole numbers or not numbers.

    A cell does not count when it is empty after trimming spaces or is NaN.
    """
    trimmed = F.trim(cell)
    counted = (trimmed != "") & (F.lower(trimmed) != "nan")
    whole = typed_cell(cell, T.LongType()).isNotNull()
    number = typed_cell(cell, T.DoubleType()).isNotNull()
    return [
        F.count_if(counted).alias(f"{prefix}n_cells"),
        F.count_if(counted & ~whole).alias(f"{prefix}_not_whole"),
        F.count_if(counted & ~number).alias(f"{prefix}_not_number"),
    ]


def inferred_kind(n_cells: Column, not_whole: Column, not_number: Column) -> Column:
    """'bigint' when every counted cell is a whole number, 'double' when every one is a number, else 'string'."""
    return F.when(n_cells == 0, "string").when(not_whole == 0, "bigint").when(not_number == 0, "double").otherwise("string")


def infer_cell_types(files: DataFrame, entity: str = "listings") -> DataFrame:
    """One type per CSV header name from all of its cells: 'bigint', 'double' or 'string'."""
    cells = csv_records(importable(files, entity, "csv")).select("source_path", "record_no", F.posexplode("cells").alias("at", "cell"))
    # Cells are judged by their place in their file, so only the sums carry a header.
    name, cell = F.when(F.col("record_no") == 0, F.col("cell")), F.when(F.col("record_no") > 0, F.col("cell"))
    places = cells.groupBy("source_path", "at").agg(F.max(name).alias("column_name"), *cell_profile(cell)).where("column_name is not null")
    sums = [F.sum(c).alias(c) for c in ("n_cells", "_not_whole", "_not_number")]
    out = places.groupBy("column_name").agg(F.count_distinct("source_path").alias("n_files"), *sums)
    kind = inferred_kind(F.col("n_cells"), F.col("_not_whole"), F.col("_not_number"))
    return out.select("column_name", kind.alias("inferred_type"), "n_cells", "n_files")


# --- reporting ---------------------------------------------------------------


def import_file_report(files: DataFrame) -> DataFrame:
    """Every landing file: extension, kind, whether it is imported, its rows and status, and its folder's total."""
    c = classify_files(files).select("path", "folder", "extension", "kind", "direct", "entity")
    counts = None
    for entity in ENTITIES:
        part = raw_cells(files, entity, []).groupBy("source_path").agg(F.count(F.lit(1)).alias("_n"))
        counts = part if counts is None else counts.unionByName(part)
    imported = F.col("direct") & (F.col("kind") != "unsupported")
    out = c.join(counts, c.path == counts.source_path, "left")
    rows = F.when(imported, F.coalesce(F.col("_n"), F.lit(0))).cast("long")
    out = out.select("path", "folder", "extension", "kind", "direct", rows.alias("rows"))
    status = F.when(~imported, "skipped").when(F.col("rows") > 0, "imported").otherwise("failed")
    totals = out.groupBy("folder").agg(F.sum(F.coalesce("rows", F.lit(0))).cast("long").alias("_total"))
    totals = totals.withColumnRenamed("folder", "_folder")
    out = out.join(totals, F.col("folder").eqNullSafe(F.col("_folder")))
    folder_rows = F.when(F.col("direct"), F.col("_total"))
    return out.select("path", "extension", "kind", "direct", "rows", status.alias("status"), folder_rows.alias("folder_rows"))


def import_folder_totals(files: DataFrame) -> DataFrame:
    """Per landing folder of listings or reviews: files by status, rows imported, and whether the import accepts it.

    A folder that imports no rows fails the folder import (``ok`` is false).
    """
    report = import_file_report(files)
    folders = classify_files(files).where(F.col("entity").isNotNull()).select("path", "folder", "entity")
    joined = report.join(folders, "path")
    return joined.groupBy("folder", "entity").agg(
        F.count_if(F.col("status") == "imported").alias("n_imported"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_if(F.col("status") == "skipped").alias("n_skipped"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
    ).withColumn("ok", F.col("rows") > 0)


# --- writing -------------------------------------------------------------------

def cell_columns(entity: str) -> list[str]:
    """The stored table's columns that hold one cell each."""
    return [f.name for f in TABLE_SCHEMAS[entity].fields if f.name != "source_file" and not isinstance(f.dataType, T.ArrayType)]


def table_rows(raw: DataFrame, entity: str) -> DataFrame:
    """Raw records shaped like the stored table: its columns typed, ``source_file`` the file path.

    ``other_cells`` keeps the text of all other file columns, so the table's columns do not depend on the files.
    """
    schema, single = TABLE_SCHEMAS[entity], cell_columns(entity)
    specs = [(c, empty_to_null(F.col(c)), schema[c].dataType) for c in single]
    rows = typed_columns(raw, specs, keep=["source_path", OTHER_CELLS]).withColumnRenamed("source_path", "source_file")
    absent = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in rows.columns}
    return rows.withColumns(absent).select(*schema.fieldNames(), OTHER_CELLS)


def check_folders(files: DataFrame, raw: DataFrame, entity: str) -> None:
    """Fail when no ``entity`` folder exists or one of them imports no rows; the message names up to 20 of these."""
    folders = classify_files(files).where(F.col("entity") == entity).select("folder").distinct()
    if folders.isEmpty():
        raise FileNotFoundError(f"no {entity} folder to import")
    filled = raw.select(F.regexp_extract("source_path", r"^(.*)/[^/]*$", 1).alias("folder")).distinct()
    empty = folders.join(filled, "folder", "left_anti").orderBy("folder").limit(20).collect()
    if empty:
        raise ValueError(f"{entity} folders imported no rows: {[r.folder for r in empty]}")


@dataclass
class ImportResult:
    records: DataFrame
    """The typed records: ``source_path, record_no`` and the declared columns."""
    table: str
    """Where the rows were appended."""


def import_folder(spark: SparkSession, files: DataFrame, entity: str, table: str) -> ImportResult:
    """Import every ``entity`` landing folder and append its rows to the table at ``table``.

    Files are parsed once; the raw cells are written to the shared folder, and
    the folder check, the append and the returned records each read their
    columns of that copy.  Re-running appends the same rows again.
    """
    from staylens.sources.sinks import append_table

    raw = written(raw_cells(files, entity, cell_columns(entity), OTHER_CELLS), "raw_cells")
    check_folders(files, raw, entity)
    append_table(spark, table_rows(raw, entity), table)
    return ImportResult(records=typed(raw, DECLARED[entity]), table=table)
