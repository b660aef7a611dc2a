"""Writing tables: appends that keep stored types, and layouts for fast reads.

* :func:`append_table` appends rows to a Parquet table, creating it on first
  write.  Columns align by name; columns the table already has keep their
  stored types, new columns are added (read back with ``mergeSchema``).
* :func:`write_bucketed` lays a table out by its join key (bucketed and
  sorted), so a join of two tables bucketed alike needs no exchange.
* :func:`write_range_sorted` range-partitions and sorts by a ranking column,
  so threshold filters and top-k reads skip whole files and row groups.
* :func:`write_partitioned` writes one folder per value of a column, so
  equality filters on it read only their folder.
* :func:`write_report_lines` writes text lines per platform and query.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


SCHEMAS = "_schemas"  # beside a table's files; Spark's readers skip names that start with an underscore


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The columns of the table at ``path``, None when there is no table.

    Appends keep them as text beside the files.  Only a table without that text has its files' footers read.
    """
    try:
        kept = [T.StructType.fromJson(json.loads(r["value"])) for r in spark.read.text(f"{path}/{SCHEMAS}").collect()]
    except AnalysisException:
        kept = []
    if kept:
        return T.StructType(list({f.name: f for schema in sorted(kept, key=len) for f in schema.fields}.values()))
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except AnalysisException:
        return None


def append_table(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append ``rows`` to the Parquet table at ``path`` and return the whole table.

    Columns the table already has are cast to their stored types; a value that
    does not fit becomes null, as an untypable cell does on import.
    """
    stored = stored_schema(spark, path)
    types = {f.name: f.dataType for f in stored.fields} if stored else {}
    rows = rows.select(
        *[F.col(f"`{c}`").try_cast(types[c]).alias(c) if c in types and rows.schema[c].dataType != types[c] else F.col(f"`{c}`") for c in rows.columns]
    )
    added = [T.StructField(f.name, f.dataType) for f in rows.schema.fields if f.name not in types]
    schema = T.StructType([*(stored.fields if stored else []), *added])
    rows.write.mode("append").parquet(path)
    if added:
        spark.createDataFrame([(schema.json(),)], "value string").write.mode("append").text(f"{path}/{SCHEMAS}")
    return spark.read.schema(schema).parquet(path)


def row_hash(df: DataFrame) -> Column:
    """A hash of the whole row, which deals rows with equal keys evenly."""
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def write_bucketed(
    spark: SparkSession,
    df: DataFrame,
    key: str,
    path: str,
    buckets: int | None = None,
    name: str | None = None,
    files_per_bucket: int = 4,
) -> DataFrame:
    """Write ``df`` bucketed and sorted by ``key`` as a catalog table stored at ``path``; return the table.

    Tables that should join without an exchange need the same bucket count.
    Rows are range-partitioned on the bucket and a hash of the whole row into
    ``files_per_bucket`` times as many tasks as buckets, so a bucket that holds
    a third of all rows is written by a third of the tasks.  The hash is
    deterministic, so a retried task writes the same rows.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = name or f"bucketed_{uuid.uuid4().hex}"
    bucket = F.pmod(F.hash(F.col(key)), F.lit(buckets))
    spread = df.repartitionByRange(buckets * files_per_bucket, bucket, row_hash(df))
    (
        spread.write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(name)
    )
    return spark.table(name)


def write_range_sorted(df: DataFrame, column: str, path: str, descending: bool = True, partitions: int | None = None) -> None:
    """Range-partition and sort by ``column`` so each file holds one slice of its values.

    Rows with equal values are cut by a hash of the whole row, so a frequent value spreads over many files.
    """
    order = F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_first()
    ranged = df.repartitionByRange(partitions, order, row_hash(df)) if partitions else df.repartitionByRange(order, row_hash(df))
    ranged.sortWithinPartitions(order).write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, column: str, path: str) -> None:
    """One folder per value of ``column``.

    Rows are range-partitioned by the column and a hash of the whole row: a
    frequent value spreads over many tasks, and a rare one gets few files.
    Null and empty text share a folder; ``<column>_is_empty`` tells them apart.
    """
    spread = df.repartitionByRange(column, row_hash(df)).sortWithinPartitions(column)
    marked = spread.withColumn(f"{column}_is_empty", F.col(column).cast("string").eqNullSafe(F.lit("")))
    marked.write.mode("overwrite").partitionBy(column).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, column: str) -> DataFrame:
    """Read a table partitioned by ``column`` back with its declared types (no partition value inference)."""
    flag = T.StructField(f"{column}_is_empty", T.BooleanType())
    stored = spark.read.schema(T.StructType([*schema.fields, flag])).parquet(path)
    if isinstance(schema[column].dataType, T.StringType):
        # Only the folder without a value is looked at row by row, so filters still skip all other folders.
        blank = stored.where(F.col(column).isNull()).withColumn(column, F.when(F.col(flag.name), F.lit("")))
        stored = stored.where(F.col(column).isNotNull()).unionByName(blank)
    return stored.select(*schema.fieldNames())


def write_report_lines(lines: DataFrame, path: str, partition_by: Sequence[str] = ("platform", "query")) -> None:
    """Write ``line`` text, ordered by ``line_no``, into one folder per platform and query."""
    ordered = lines.repartitionByRange(*partition_by, "line_no").sortWithinPartitions(*partition_by, "line_no")
    ordered.select(*partition_by, "line").write.mode("overwrite").partitionBy(*partition_by).text(path)
