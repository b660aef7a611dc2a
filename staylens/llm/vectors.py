"""Usable vectors: not null and with finite numbers only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(df: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(vec_id, embedding)`` of the rows whose vector is not null, not empty and holds finite numbers only."""
    v = F.col(embedding)
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return df.where(v.isNotNull() & (F.size(v) > 0) & ~odd & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec_id"), v.alias("embedding")
    )


def stacked(arrays) -> np.ndarray:
    """Equally long arrays as the rows of one matrix of doubles."""
    return np.stack([np.asarray(a, dtype=np.float64) for a in arrays])
