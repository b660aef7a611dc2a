"""Equi-joins between listings-like and reviews-like tables.

``lookup_join`` pairs rows directly; it is the one to build on.  ``lookup_nested``
attaches a whole array of matches to each left row and exists for callers
that want the nested shape; its largest array is as large as the busiest key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """One row per matching pair; a null key matches nothing.

    Catalyst and AQE choose the strategy: a broadcast hash join when one side
    is measured small, otherwise a sort-merge join whose skewed partitions
    AQE splits.
    """
    return left.join(right, left[left_key] == right[right_key], "inner")


def lookup_nested(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    name: str,
    element: Sequence[str],
) -> DataFrame:
    """Every left row with the array of its right matches, empty when none.

    Elements are ``struct(element...)`` sorted ascending by their fields in
    order.  The right side is grouped first (with a partial, map-side
    ``collect_list``), so the join carries one row per key.
    """
    key = "_lookup_key"
    arrays = (
        right.where(F.col(right_key).isNotNull())
        .groupBy(F.col(right_key).alias(key))
        .agg(F.sort_array(F.collect_list(F.struct(*element))).alias(name))
    )
    joined = left.join(arrays, left[left_key] == arrays[key], "left")
    empty = F.array().cast(arrays.schema[name].dataType)
    return joined.select(*[left[c] for c in left.columns], F.coalesce(arrays[name], empty).alias(name))


def unwind(df: DataFrame, array: str, name: str, position: str | None = None) -> DataFrame:
    """One row per array element; rows with an empty or null array disappear."""
    keep = [F.col(c) for c in df.columns if c != array]
    if position is None:
        return df.select(*keep, F.explode(array).alias(name))
    exploded = df.select(*keep, F.posexplode(array).alias("_pos", name))
    return exploded.withColumn(position, (F.col("_pos") + 1).cast("int")).drop("_pos")


# Largest side, in rows, that a checked broadcast will ship to every executor.
BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows of ``df`` before the join is
    planned, so a selective side is broadcast and the other side is streamed
    without a shuffle; a large side falls back to the planner's shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def rows_of_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``keys`` (a small, bounded key set)."""
    return df.join(F.broadcast(keys.select(key).distinct()), key, "left_semi")


def pick(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Keep the listed columns; an absent column name becomes a typed null."""
    out = []
    for c in columns:
        if isinstance(c, str) and c not in df.columns:
            out.append(F.lit(None).cast("string").alias(c))
        else:
            out.append(F.col(c) if isinstance(c, str) else c)
    return df.select(*out)
