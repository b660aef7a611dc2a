"""Intermediate tables in the cluster's shared folder, and uniform column access."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from staylens.session import fresh_location


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table below ``spark.checkpoint.dir`` and read it back.

    The table cuts the lineage: later steps reread it, also after executors are lost.
    """
    path = fresh_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_of(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A small DataFrame of parameters or summaries held by the driver."""
    return spark.createDataFrame(list(rows), schema)


def tokenizer_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file ``name`` in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
