"""Words of free text in any script."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """The longest runs of Unicode letters in ``text``, each in lower case; null for a null text."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"(\p{L}+)"), 1), F.lower)
