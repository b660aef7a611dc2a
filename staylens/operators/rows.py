"""Row-set operators: aligned unions and bulk conditional updates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import broadcast_if_bounded


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames whose columns differ in order or presence; missing columns are null, duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def update_where(df: DataFrame, predicate: Column, column: str, value) -> DataFrame:
    """Set ``column`` to ``value`` on every row where ``predicate`` holds.

    A null predicate leaves the row unchanged, and no other column changes,
    so applying the same update twice gives the same rows.  Write the result
    to a new location: Parquet tables are not updated in place.
    """
    new = value if isinstance(value, Column) else F.lit(value)
    return df.withColumn(column, F.when(predicate, new).otherwise(F.col(column)))


def once_per_key(df: DataFrame, key: str) -> DataFrame:
    """``df`` without the copies of rows that repeat ``key``; rows with equal keys must be equal.

    Only rows whose key repeats are shuffled, as long as those keys are few, so long texts stay where they are.
    """
    repeated = broadcast_if_bounded(df.groupBy(key).count().where("count > 1").select(key))
    return df.join(repeated, key, "left_anti").unionByName(df.join(repeated, key, "left_semi").dropDuplicates([key]))
