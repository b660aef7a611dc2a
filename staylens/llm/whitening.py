"""Whitening of embeddings: projections on the principal components, each scaled to unit variance.

The tasks sum moments of the distinct vectors, so the driver only meets a matrix as large as the vectors are long.  Its
eigenpairs come from :mod:`staylens.llm.contour`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.contour import largest
from staylens.llm.storage import stored

COMPONENTS = 16


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The equally long vectors in the last column of a batch as rows."""
    return batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of every dimension."""
    for batch in batches:
        if batch.num_rows:
            total = _matrix(batch).sum(axis=0)
            yield pa.RecordBatch.from_pydict({"at": pa.array(range(len(total)), pa.int32()), "total": total})


def _second_moments(n: int, totals: np.ndarray, projection: np.ndarray | None = None):
    """A task's sums of products of the centred vectors' dimensions, or of their projections'."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if batch.num_rows:
                centred = (n * _matrix(batch) - totals) / n
                centred = centred if projection is None else centred @ projection
                found = centred.T @ centred + (0 if found is None else found)
        if found is not None:
            a, b = np.triu_indices(len(found))
            yield pa.RecordBatch.from_pydict({"a": a.astype(np.int32), "b": b.astype(np.int32), "product": found[a, b]})

    return run


def _covariance(vectors: DataFrame, n: int, totals: np.ndarray, projection: np.ndarray | None = None) -> np.ndarray:
    """The covariance of ``vectors``, divisor ``n``, or of their projections."""
    size = len(totals) if projection is None else projection.shape[1]
    parts = vectors.mapInArrow(_second_moments(n, totals, projection), "a int, b int, product double")
    found = np.zeros((size, size))
    for a, b, product in parts.groupBy("a", "b").agg(F.sum("product")).collect():
        found[a, b] = found[b, a] = product / n
    return found


def _projected(n: int, totals: np.ndarray, projection: np.ndarray):
    limit = float(2**63 - 1024)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = n * _matrix(batch) - totals
                too_large = np.square(apart.astype(float)).sum(axis=1) > limit
                whitened = (apart / n @ projection).ravel()
                offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * projection.shape[1]
                deviation = pa.array(np.square(apart).sum(axis=1), mask=too_large)
                values = pa.ListArray.from_arrays(pa.array(offsets), pa.array(whitened))
                yield pa.RecordBatch.from_arrays([batch.column(0), deviation, values], ["vec_id", "deviation", "whitened"])

    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten ``vectors(vec_id, v)``, where ``v`` holds whole numbers, by the covariance of the distinct ``v``.

    Returns one row per vector and component, numbered from 1 by falling eigenvalue: ``vec_id``, ``component``, ``n``
    (distinct vectors), ``deviation`` (the squared distance of n times the vector from the sum of all distinct ones, exact;
    null beyond the range of a long), ``whitened``, ``explained`` (the eigenvalue's share of all variance) and
    ``identity_error`` (the largest departure of the whitened vectors' measured covariance from the identity).

    Components without variance have no rows, so equal vectors, a single one and an empty table give none.  Null vectors
    and those that hold a null are left out, and so are those whose length is not the most frequent one.  Repeated rows
    come back each time but count once in the covariance.  Further columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("v").cast("array<bigint>").alias("v"))
    rows = stored(rows.where((F.size("v") > 0) & ~F.exists("v", lambda x: x.isNull())), "vectors")
    lengths = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = lengths["length"] if lengths else 0
    rows = rows.where(F.size("v") == length)
    distinct = stored(rows.select("v").distinct(), "distinct_vectors")
    n = distinct.count()
    sums = distinct.mapInArrow(_totals, "at int, total long").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    totals = np.array([r["total"] for r in sums], dtype=np.int64)
    covariance = _covariance(distinct, n, totals)
    values, directions = largest(covariance, components)
    projection = directions / np.sqrt(values)
    error = float(np.abs(_covariance(distinct, n, totals, projection) - np.eye(len(values))).max(initial=0))
    kind = rows.schema["vec_id"].dataType.simpleString()
    found = rows.mapInArrow(_projected(n, totals, projection), f"vec_id {kind}, deviation long, whitened array<double>")
    shares = F.array(*map(F.lit, (values / np.trace(covariance)).tolist())) if len(values) else F.array().cast("array<double>")
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(error).alias("identity_error"),
    )
