"""Benchmark timing statistics over ``timing_samples``.

A sample is one timed repetition of a suite query on one platform.  Samples
logged twice share a ``sample_id`` and count once; failed runs (null
milliseconds) do not count.  The report table has one time per session,
query label and platform: the trimmed mean for the latest-review query (whose
first repetition warms the cluster), the plain mean otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.aggregates import trimmed_mean
from staylens.session import fresh_location, read_table

# Query labels whose reported time is the trimmed mean of their repetitions.
TRIMMED_LABELS = ("Query 6", "Query 6 Index")
# Queries timed once without and once with indexes.
INDEXED_QUERIES = ("Query 6", "Query 7")
INDEX_SUFFIX = " Index"


def samples(timing_samples: DataFrame) -> DataFrame:
    """Distinct, successful samples."""
    return timing_samples.where(F.col("milliseconds").isNotNull()).dropDuplicates(["sample_id"])


def timing_mean(timing_samples: DataFrame) -> DataFrame:
    return samples(timing_samples).groupBy("query", "phase", "platform").agg(
        F.avg("milliseconds").alias("mean_ms"), F.count(F.lit(1)).alias("n_samples")
    )


def timing_trimmed_mean(timing_samples: DataFrame) -> DataFrame:
    return samples(timing_samples).groupBy("session_id", "query", "phase", "platform").agg(
        trimmed_mean(F.col("milliseconds")).alias("trimmed_ms"), F.count(F.lit(1)).alias("n_samples")
    )


def timing_report(timing_samples: DataFrame) -> DataFrame:
    """One benchmark time per (session, query label, platform)."""
    label = F.when(F.col("phase") == "indexed", F.concat(F.col("query"), F.lit(INDEX_SUFFIX))).otherwise(F.col("query"))
    rows = samples(timing_samples).withColumn("query", label)
    out = rows.groupBy("session_id", "query", F.col("platform").alias("cloud_platform")).agg(
        trimmed_mean(F.col("milliseconds")).alias("_trimmed"), F.avg("milliseconds").alias("_mean")
    )
    ms = F.when(F.col("query").isin(*TRIMMED_LABELS), F.col("_trimmed")).otherwise(F.col("_mean"))
    return out.select("session_id", "query", ms.alias("benchmark_milliseconds"), "cloud_platform")


def fastest_platform_per_query(report: DataFrame) -> DataFrame:
    best = F.min_by(F.struct("benchmark_milliseconds", "cloud_platform"), F.struct("benchmark_milliseconds", "cloud_platform"))
    out = report.groupBy("session_id", "query").agg(best.alias("_best"), F.count_distinct("cloud_platform").alias("n_platforms"))
    return out.select(
        "session_id",
        "query",
        F.col("_best.cloud_platform").alias("fastest_platform"),
        F.col("_best.benchmark_milliseconds").alias("best_ms"),
        "n_platforms",
    )


def index_speedup(report: DataFrame) -> DataFrame:
    """How many times faster each indexed query ran, per session and platform."""
    base = F.regexp_replace(F.col("query"), f"{INDEX_SUFFIX}$", "")
    rows = report.withColumn("_base", base).where(F.col("_base").isin(*INDEXED_QUERIES))
    out = rows.groupBy("session_id", "cloud_platform", F.col("_base").alias("query")).agg(
        F.max(F.when(F.col("query") == F.col("_base"), F.col("benchmark_milliseconds"))).alias("no_index_ms"),
        F.max(F.when(F.col("query") == F.concat(F.col("_base"), F.lit(INDEX_SUFFIX)), F.col("benchmark_milliseconds"))).alias("indexed_ms"),
    )
    out = out.where(F.col("no_index_ms").isNotNull() & F.col("indexed_ms").isNotNull())
    return out.withColumn("speedup", F.try_divide(F.col("no_index_ms"), F.col("indexed_ms")))


def timing_matrix(report: DataFrame) -> DataFrame:
    """The numbers behind the timing bar chart: the mean reported time of each query label on each platform."""
    return report.groupBy("query", "cloud_platform").agg(
        F.avg("benchmark_milliseconds").alias("mean_ms"), F.count(F.lit(1)).alias("n_sessions")
    )


def timing_matrix_wide(report: DataFrame, platforms=None) -> DataFrame:
    """The chart's table: one row per query label, one column per platform."""
    return report.groupBy("query").pivot("cloud_platform", platforms).agg(F.avg("benchmark_milliseconds"))


def write_timing_report(report: DataFrame, path: str) -> None:
    """Write each session's rows as CSV with a header, replacing only that session's previous output."""
    (
        report.repartition("session_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("session_id")
        .csv(path, header=True)
    )


def _timing(spark, root):
    return read_table(spark, root, "timing_samples")


def timing_mean_job(spark, root):
    return timing_mean(_timing(spark, root))


def timing_trimmed_mean_job(spark, root):
    return timing_trimmed_mean(_timing(spark, root))


def timing_report_job(spark, root):
    """Compute the report and write it per session, returning the rows as written."""
    report = timing_report(_timing(spark, root))
    path = fresh_location(spark, "timing_report")
    write_timing_report(report, path)
    written = spark.read.csv(path, header=True, schema="query string, benchmark_milliseconds double, cloud_platform string, session_id bigint")
    return written.select("session_id", "query", "benchmark_milliseconds", "cloud_platform")


def fastest_platform_per_query_job(spark, root):
    return fastest_platform_per_query(timing_report(_timing(spark, root)))


def timing_matrix_job(spark, root):
    return timing_matrix(timing_report(_timing(spark, root)))


def index_speedup_job(spark, root):
    return index_speedup(timing_report(_timing(spark, root)))
