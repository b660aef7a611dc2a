"""Near copies among embeddings: random-hyperplane hashing, exact cosines, connected components.

Each of several tables hashes a vector to the signs of its products with random hyperplanes.  Vectors that share a
bucket are compared by exact cosine in blocks.  A pair counts in the first table where it meets, so no list of pairs is
kept to tell repeats apart: a block returns each vector's number of links and the lowest vector that it hangs on.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import stored
from staylens.llm.vectors import finite_vectors, stacked
from staylens.operators.components import connected_components

BUCKET = 512  # vectors that a bucket holds on average
BLOCK = 2048  # vectors of a full bucket that are compared at a time
RECALL = 0.99  # chance to meet a pair that is just similar enough


def hashing_size(n: int, cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """Bits per table and number of tables for ``n`` vectors."""
    bits = max(1, ceil(log2(max(n, 1) / BUCKET))) if n > BUCKET else 1
    meet = (1 - acos(cosine) / pi) ** bits
    return bits, max(1, ceil(log(1 - recall) / log(1 - meet)))


def _codes(bits: int, tables: int):
    """Each vector's bucket in every table."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        for frame in batches:
            for size, own in frame.groupby(frame["embedding"].map(len)):
                if size not in planes:
                    planes[size] = np.random.default_rng(size).normal(size=(size, bits * tables))
                signs = (stacked(own["embedding"]) @ planes[size] > 0).reshape(len(own), tables, bits)
                codes = (signs * (1 << np.arange(bits))).sum(2) + (int(size) << bits)
                yield own.assign(codes=list(codes.astype(np.int64)))

    return run


def _compared(cosine: float):
    """Links inside one bucket, or between two blocks of a full one."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("node", ignore_index=True)
        table, low, high = (int(frame[c].iloc[0]) for c in ("table", "low", "high"))
        v = stacked(frame["embedding"])
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        codes, weight, block = np.stack(frame["codes"])[:, :table], frame["weight"].to_numpy(), frame["block"].to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links, ones, others = np.zeros(len(v), dtype=np.int64), [], []
        for at in range(0, len(left), 256):
            rows = left[at : at + 256]
            a, b = np.nonzero(v[rows] @ v[right].T >= cosine)
            a, b = rows[a], right[b]
            keep = a < b if low == high else np.ones(len(a), dtype=bool)
            a, b = a[keep], b[keep]
            for part in range(0, len(a), 1 << 16):
                x, y = a[part : part + (1 << 16)], b[part : part + (1 << 16)]
                new = ~(codes[x] == codes[y]).any(1)
                x, y = x[new], y[new]
                np.add.at(links, x, weight[y])
                np.add.at(links, y, weight[x])
                ones.append(x)
                others.append(y)
        root = np.arange(len(v))
        if ones:
            a, b = np.concatenate(ones), np.concatenate(others)
            while True:
                before = root.copy()
                np.minimum.at(root, a, root[b])
                np.minimum.at(root, b, root[a])
                root = root[root]
                if (root == before).all():
                    break
        node, hit = frame["node"].to_numpy(), links > 0
        return pd.DataFrame({"node": node[hit], "links": links[hit], "root": node[root][hit]})

    return run


def near_vectors(table: DataFrame, cosine: float = 0.9, recall: float = RECALL) -> DataFrame:
    """Link the vectors of ``table(vec_id, embedding)`` with a cosine of ``cosine`` or more and group them.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    ``vec_id`` reachable) and ``kept`` (whether the vector is that one).  Null and zero vectors, and those with null or
    non-finite numbers, link with nothing; vectors of different lengths never link.  Further columns are ignored.

    Every reported link is verified; a pair that is just similar enough is met with a chance of ``recall``, closer pairs
    more surely.  Equal vectors are compared once, as one weighted vector.  Buckets beyond ``BLOCK`` vectors are split
    into blocks that meet each other in separate tasks.
    """
    every = table.select(F.col("vec_id").cast("long").alias("vec_id"))
    usable = finite_vectors(table).where(F.exists("embedding", lambda x: x != 0))
    keyed = stored(usable.withColumns({"k1": F.xxhash64("embedding"), "k2": F.xxhash64(F.lit(1), "embedding")}), "vectors")
    grouped = keyed.groupBy("k1", "k2").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("weight"))
    nodes = stored(grouped, "nodes")
    bits, tables = hashing_size(nodes.count(), cosine, recall)

    vectors = keyed.join(nodes.select("weight", F.col("node").alias("vec_id")), "vec_id").select(F.col("vec_id").alias("node"), "weight", "embedding")
    kind = vectors.schema["embedding"].dataType.simpleString()
    coded = stored(vectors.mapInPandas(_codes(bits, tables), f"node long, weight long, embedding {kind}, codes array<long>"), "codes")
    entries = coded.select("*", F.posexplode("codes").alias("table", "code"))
    full = entries.groupBy("table", "code").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    dealt = entries.join(full, ["table", "code"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    met = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("blocks", "with")
    found = stored(met.groupBy("table", "code", "low", "high").applyInPandas(_compared(cosine), "node long, links long, root long"), "links")

    comps = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(counts, "node", "left").join(comps, "node", "left")
    known = stored(known.select("k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")), "groups")
    placed = keyed.select("vec_id", "k1", "k2").join(known, ["k1", "k2"]).select("vec_id", "n_links", "component_id")
    usable_ids = placed.select("vec_id", F.lit(True).alias("kept"))
    rest = every.join(usable_ids.select("vec_id"), "vec_id", "left_anti").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return placed.unionByName(rest).withColumn("kept", F.col("vec_id") == F.col("component_id"))
