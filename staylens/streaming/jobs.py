"""Structured Streaming versions of the per-key questions and of the listing import.

Each job reads its table as a file stream, keeps its aggregate in Spark's
state store (sharded by key across the shuffle partitions) and writes every
micro-batch's changed rows with ``foreachBatch`` into its own folder,
``batch_id=<n>``, overwriting that folder.  A batch replayed after a restart
rewrites the same folder, so nothing is lost or counted twice; the
checkpoint keeps offsets and state.  The current result is the newest row of
each key across the batch folders; each run ends by writing it as a snapshot,
so later reads skip the batches a snapshot covers.  A job that is given the
``location`` of an earlier run resumes it; otherwise it starts a new one.

No watermark is set: the questions keep every key and accept rows however
late they arrive, so state grows with the number of keys (listings,
reviewers, sample ids), not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from staylens.session import fresh_location, read_table, written
from staylens.operators.rows import union_by_name
from staylens.sources import landing as L
from staylens.sources.versions import folder_numbers

BATCH = "batch_id"


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int = 10_000) -> DataFrame:
    """The table ``<root>/<name>.parquet`` (a file or a folder of files) read as a stream."""
    schema = read_table(spark, root, name).schema
    pattern = f"{root.rstrip('/')}/{{{name}.parquet}}"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``<path>/batch_id=<n>``, replacing it on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    return write


def run_until_caught_up(stream: DataFrame, mode: str, sink: Callable[[DataFrame, int], None], checkpoint: str) -> int | None:
    """Process everything available now, then stop; resumes from ``checkpoint`` on the next call.

    Returns the id of the last batch written in this run, or None if nothing new arrived.
    """
    written: list[int] = []

    def tracked(batch: DataFrame, batch_id: int) -> None:
        sink(batch, batch_id)
        written.append(batch_id)

    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(tracked)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return max(written) if written else None


SNAPSHOT = "upto"


def _latest_snapshot(spark: SparkSession, snapshots: str) -> int | None:
    """The batch id covered by the newest finished snapshot."""
    return max(folder_numbers(spark, snapshots, SNAPSHOT), default=None)


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], schema, snapshots: str | None = None) -> DataFrame:
    """The newest row of every key: the newest snapshot (if any) plus the batch folders written after it.

    Batch folders are partitions of ``path``, so those a snapshot covers are
    pruned and never read.
    """
    covered = _latest_snapshot(spark, snapshots) if snapshots else None
    parts = []
    try:
        log = spark.read.parquet(path)
        parts.append(log if covered is None else log.where(F.col(BATCH) > covered))
    except AnalysisException:
        pass
    if covered is not None:
        snap = spark.read.parquet(f"{snapshots}/{SNAPSHOT}={covered}")
        parts.append(snap.withColumn(BATCH, F.lit(covered)))
    if not parts:
        return spark.createDataFrame([], schema)
    log = union_by_name(parts)
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, location: str, keys: Sequence[str], schema, last_batch: int | None) -> None:
    """Write the current rows as a snapshot covering every batch up to ``last_batch``.

    Later reads start from the snapshot, so their cost follows the number of
    keys, not the length of the stream's history.  Snapshots are new folders;
    nothing is removed.
    """
    snapshots = f"{location}/snapshots"
    if last_batch is None or last_batch == _latest_snapshot(spark, snapshots):
        return
    rows = current_rows(spark, f"{location}/result", keys, schema, snapshots)
    rows.write.mode("overwrite").parquet(f"{snapshots}/{SNAPSHOT}={last_batch}")


def all_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every row written by every batch (for append-only results)."""
    try:
        return spark.read.parquet(path).drop(BATCH)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# --- per-key aggregates ---------------------------------------------------------


def reviewer_counts(reviews: DataFrame) -> DataFrame:
    return (
        reviews.where(F.col("reviewer_id").isNotNull())
        .groupBy("reviewer_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.min("reviewer_name").alias("reviewer_name"))
    )


def latest_reviews(reviews: DataFrame) -> DataFrame:
    chosen = F.max_by(F.struct(F.col("id").alias("review_id"), "date", "reviewer_id", "reviewer_name"), F.struct("date", "id", "reviewer_id"))
    out = reviews.groupBy("listing_id").agg(chosen.alias("_r"), F.count(F.lit(1)).alias("n_reviews"))
    return out.select("listing_id", "_r.review_id", "_r.date", "_r.reviewer_id", "_r.reviewer_name", "n_reviews")


def timing_means(samples: DataFrame) -> DataFrame:
    distinct = samples.dropDuplicates(["sample_id"]).where(F.col("milliseconds").isNotNull())
    return distinct.groupBy("query", "phase", "platform").agg(
        F.avg("milliseconds").alias("mean_ms"), F.count(F.lit(1)).alias("n_samples")
    )


def keep_current(
    spark: SparkSession, stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], keys: Sequence[str], location: str
) -> DataFrame:
    """Run ``aggregate`` over ``stream`` in update mode, keeping results under ``location``; returns the current result."""
    agg = aggregate(stream)
    last = run_until_caught_up(agg, "update", batch_writer(f"{location}/result"), f"{location}/checkpoint")
    compact(spark, location, keys, agg.schema, last)
    return current_rows(spark, f"{location}/result", keys, agg.schema, f"{location}/snapshots")


def stream_reviewer_counts_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return keep_current(spark, table_stream(spark, root, "reviews"), reviewer_counts, ["reviewer_id"], location or fresh_location(spark, "reviewer_counts"))


def stream_latest_review_per_listing_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return keep_current(spark, table_stream(spark, root, "reviews"), latest_reviews, ["listing_id"], location or fresh_location(spark, "latest_reviews"))


def stream_timing_mean_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return keep_current(
        spark, table_stream(spark, root, "timing_samples"), timing_means, ["query", "phase", "platform"], location or fresh_location(spark, "timing_means")
    )


# --- the listing import as a stream -----------------------------------------------


def import_listing_files(spark: SparkSession, files: DataFrame, location: str) -> DataFrame:
    """Import listing files as they land; returns every imported record so far.

    Each micro-batch's files are parsed once, their typed
    records go to ``<location>/records``, their listings-table rows to
    ``<location>/listings`` and their per-file counts to ``<location>/file_counts``,
    each in the batch's own folder.
    """
    records_path, table_path, counts_path = f"{location}/records", f"{location}/listings", f"{location}/file_counts"

    def import_batch(batch: DataFrame, batch_id: int) -> None:
        raw = L.raw_cells(batch, "listings", L.cell_columns("listings"), L.OTHER_CELLS)
        raw = written(raw, "raw_cells")
        L.typed(raw, L.DECLARED["listings"]).write.mode("overwrite").parquet(f"{records_path}/{BATCH}={batch_id}")
        L.table_rows(raw, "listings").write.mode("overwrite").parquet(f"{table_path}/{BATCH}={batch_id}")
        counts = raw.groupBy("source_path").agg(F.count(F.lit(1)).alias("rows"))
        counts.write.mode("overwrite").parquet(f"{counts_path}/{BATCH}={batch_id}")

    run_until_caught_up(files, "append", import_batch, f"{location}/checkpoint")
    schema = L.typed(L.raw_cells(files.sparkSession.createDataFrame([], "path string, content binary"), "listings",
                                 [c for c, _ in L.DECLARED["listings"]]), L.DECLARED["listings"]).schema
    return all_rows(spark, records_path, schema)


def stream_import_listing_files_job(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    return import_listing_files(spark, table_stream(spark, root, "import_files"), location or fresh_location(spark, "listing_import"))
