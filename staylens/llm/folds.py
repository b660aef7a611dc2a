"""Deterministic split of documents into a training and a held-out part."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """True for the documents whose id, as text, has a CRC-32 of ``part`` modulo ``parts``; false for null ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))
