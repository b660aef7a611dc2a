"""Tables that are replaced as a whole, version by version.

Each version is a folder of its own below the table's location, ``version=<n>``, and counts once Spark has finished writing
it.  A run that dies leaves the version before it in force, and readers keep the one they opened.  Nothing is removed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

VERSION = "version"


def folder_numbers(spark: SparkSession, location: str, label: str, finished: bool = True) -> list[int]:
    """The numbers ``n`` of the folders ``<label>=<n>`` in ``location``, by default of those written to the end.

    Only names are listed, not the files inside.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{location.rstrip('/')}/{label}=*{'/_SUCCESS' if finished else ''}")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [int(m.group(1)) for f in found if (m := re.search(rf"/{label}=(\d+)(?:/_SUCCESS)?$", f.getPath().toString()))]


def read_version(spark: SparkSession, location: str) -> DataFrame | None:
    """The newest finished version of the table at ``location``, None when there is none."""
    versions = folder_numbers(spark, location, VERSION)
    return spark.read.parquet(f"{location.rstrip('/')}/{VERSION}={max(versions)}") if versions else None


def write_version(rows: DataFrame, location: str) -> DataFrame:
    """Write ``rows`` as the next version of the table at ``location`` and return it.

    Two runs that write at once take the same number, and the later one fails.
    """
    spark = rows.sparkSession
    path = f"{location.rstrip('/')}/{VERSION}={max(folder_numbers(spark, location, VERSION, finished=False), default=0) + 1}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
