"""Aggregates used by the rental and timing queries.

All of them are declarative Spark aggregates, so each plans as a partial
aggregate before the shuffle and a final one after it: a key holding a third
of all rows still sends only one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_group(df: DataFrame, by: Sequence[str], order: Sequence[str], keep: Sequence[str], extra=()) -> DataFrame:
    """For each ``by`` group, the row that is greatest in ``order`` (nulls lowest).

    ``max_by`` over a struct of the ordering columns picks the row even when
    every ordering value is null, and compares later columns on ties.
    """
    chosen = F.max_by(F.struct(*keep), F.struct(*order)).alias("_row")
    out = df.groupBy(*by).agg(chosen, *extra)
    return out.select(*by, *[F.col(f"_row.{c}").alias(c) for c in keep], *[c for c in out.columns if c not in (*by, "_row")])


def share_percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double; null when ``whole`` is 0."""
    return F.try_divide(part.cast("double") * 100, whole.cast("double"))


def trimmed_mean(value: Column) -> Column:
    """Mean after dropping one smallest and one largest value, when there are more than two."""
    n = F.count(value)
    total = F.sum(value)
    return F.when(n > 2, (total - F.min(value) - F.max(value)) / (n - 2)).otherwise(total / n)
