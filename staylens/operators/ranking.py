"""Ordering, ordinals and top-k.

``ordinal`` numbers rows 1, 2, ... in a total order, optionally restarting per
group, without pulling a group into one task: a range-partitioned sort spreads
even a group that holds a third of all rows over many tasks, and each row's
number is its position inside its sorted partition plus the rows of its group
in earlier partitions.  The sorted rows are checkpointed together with their
partition and position, so the bookkeeping and the numbering read the same
materialized positions (two separate shuffles could split partitions
differently).  The bookkeeping has at most one row per (partition, group), so
the only extra exchange is one balanced join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import shared_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_first()


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def ordinal(df: DataFrame, order: Sequence[Column], by: Sequence[str] = (), name: str = "seq") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` within its ``by`` group."""
    by = list(by)
    ordered = df.orderBy(*[asc(c) for c in by], *order)
    pid = F.spark_partition_id()
    shared_dir(df.sparkSession)
    rows = ordered.select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _POSITION_BITS)).alias("_pos"),
    ).checkpoint()
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        rows.groupBy("_pid", *by)
        .agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .drop("_n")
    )
    if not by:
        # One row per partition: small by construction, so broadcast it.
        blocks = F.broadcast(blocks)
    b = blocks.alias("_b")
    r = rows.alias("_r")
    cond = [F.col("_r._pid") == F.col("_b._pid")] + [F.col(f"_r.{c}").eqNullSafe(F.col(f"_b.{c}")) for c in by]
    seq = (F.col("_b._before") + F.col("_r._pos") - F.col("_b._start") + 1).alias(name)
    return r.join(b, cond).select(*[F.col(f"_r.`{c}`") for c in df.columns], seq)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k.

    ``row_number() <= k`` over the whole order plans as TakeOrderedAndProject
    feeding the numbering: every task keeps its own k best rows, only those
    reach the final merge, and no exchange is needed.
    """
    numbered = df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    return numbered.where(F.col(name) <= k)


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group.

    ``row_number() <= k`` plans a WindowGroupLimit before the shuffle, so a
    hot group sends at most k rows per task across the network.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def most_frequent_key(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """The non-null ``key`` with the most rows (lowest key on ties) and its row count: at most one row.

    The count is a partial aggregate, and the top-1 keeps one candidate per task.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(desc(name), asc(key)).limit(1)
