"""Predicates with the rental queries' semantics.

A numeric comparison never holds for a null or a NaN (Spark orders NaN above
every number, so ``NaN > 1000`` would otherwise be true).  Plain comparisons
stay first in each conjunction, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F


def _not_nan(value: Column) -> Column:
    return ~F.isnan(value)


def greater(value: Column, bound) -> Column:
    return (value > bound) & _not_nan(value)


def at_least(value: Column, bound) -> Column:
    return (value >= bound) & _not_nan(value)


def at_most(value: Column, bound) -> Column:
    return (value <= bound) & _not_nan(value)


def valid_number(value: Column) -> Column:
    """A present, non-negative number."""
    return at_least(value, 0)


def contains_any(text: Column, words, ignore_case: bool = False) -> Column:
    """The text contains one of ``words`` anywhere (a regex alternation)."""
    pattern = "|".join(words)
    return text.rlike(("(?i)" if ignore_case else "") + f"({pattern})")
