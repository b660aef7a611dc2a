"""Exact top-k search by inner product over M-trees.

One extra coordinate gives every candidate the same length; the largest inner product then belongs to the smallest
Euclidean distance, which is a metric.  Candidates are dealt to the regions of sampled pivots, and each region's parts
become M-trees: pages of entries under routing vectors that store a covering radius and every entry's distance to its
parent.  A query visits pages best-first.  Stored distances and the triangle inequality rule out entries, pages and
whole regions before their distances are computed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.storage import stored
from staylens.llm.vectors import stacked

PAGE = 64  # entries of a page
PIVOTS = 128  # regions at most
PART = 2048  # candidates of one tree
QUERY_BLOCK = 4096  # queries that search a tree in one task
SLACK = 1e-6  # relative allowance for rounding in distances


@dataclass
class Node:
    """A page: a routing vector, its covering radius, and its entries with their distances to it."""

    center: np.ndarray
    radius: float
    entries: np.ndarray  # candidate rows of a leaf
    to_parent: np.ndarray  # of the entries of a leaf, or of the children's centers
    children: list["Node"] = field(default_factory=list)


def build_tree(points: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> Node:
    """Load an M-tree with ``points[rows]``."""
    center = points[rows].mean(0)
    away = np.linalg.norm(points[rows] - center, axis=1)
    radius = float(away.max())
    if len(rows) <= PAGE:
        return Node(center, radius, rows, away)
    pivots = points[rng.choice(rows, min(PAGE, -(-len(rows) * 2 // PAGE)), replace=False)]
    near = (points[rows] ** 2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points[rows] @ pivots.T
    side = near.argmin(1)
    if np.bincount(side).max() == len(rows):  # equal points: any split will do
        side = np.arange(len(rows)) * len(pivots) // len(rows)
    children = [build_tree(points, rows[side == s], rng) for s in np.unique(side)]
    return Node(center, radius, rows[:0], np.array([np.linalg.norm(c.center - center) for c in children]), children)


def search_tree(root: Node, ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, length2: float, k: int, floor: float) -> list[tuple[float, int]]:
    """The ``k`` best ``(score, -id)`` of a tree for ``query``, best first, leaving out scores below ``floor``."""
    q2 = float(query @ query)
    point = np.append(query, 0.0)
    allowance = SLACK * (q2 + length2) + 1e-9

    def bound(distance):
        """The best score at ``distance`` or farther."""
        return (q2 + length2 - np.maximum(distance, 0) ** 2) / 2 + allowance

    best: list[tuple[float, int]] = []
    away = float(np.linalg.norm(point - root.center))
    heap, order = [(-float(bound(away - root.radius)), 0, away, root)], 1
    while heap:
        negative, _, away, node = heapq.heappop(heap)
        if -negative < floor:
            break
        if node.children:
            for child, apart in zip(node.children, node.to_parent):
                if bound(abs(away - apart) - child.radius) >= floor:
                    own = float(np.linalg.norm(point - child.center))
                    high = float(bound(own - child.radius))
                    if high >= floor:
                        heapq.heappush(heap, (-high, order, own, child))
                        order += 1
            continue
        rows = node.entries[bound(np.abs(away - node.to_parent)) >= floor]
        scores = vectors[rows] @ query
        hit = (scores >= floor) & (ids[rows] != query_id)
        best = heapq.nlargest(k, [*best, *zip(scores[hit].tolist(), (-ids[rows][hit]).tolist())])
        if len(best) == k:
            floor = max(floor, best[-1][0])
    return best


def _extended(vectors: np.ndarray, length2: float) -> np.ndarray:
    return np.column_stack([vectors, np.sqrt(np.maximum(length2 - (vectors**2).sum(1), 0))])


def _region(points: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    apart = (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T
    near = apart.argmin(1)
    return near, np.linalg.norm(points - pivots[near], axis=1)


def _assigned(pivots: np.ndarray, length2: float):
    """The nearest pivot of every candidate, and the distance to it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            if len(frame):
                region, away = _region(_extended(stacked(frame["v"]), length2), pivots)
                yield frame.assign(region=region.astype(np.int32), away=away)

    return run


def _routed(pivots: np.ndarray, pivot_ids: np.ndarray, pivot_vectors: np.ndarray, regions: dict[int, float], length2: float, k: int):
    """The regions that can hold one of a query's ``k`` best, and a score that these reach."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = []
            for query_id, v in zip(frame["vec_id"], frame["v"]):
                query = np.asarray(v, dtype=np.float64)
                scores = np.sort((pivot_vectors @ query)[pivot_ids != query_id])
                floor = float(scores[-k]) if len(scores) >= k else -np.inf
                q2 = float(query @ query)
                away = np.linalg.norm(pivots - np.append(query, 0.0), axis=1)
                for region, radius in regions.items():
                    if (q2 + length2 - max(away[region] - radius, 0) ** 2) / 2 + SLACK * (q2 + length2) + 1e-9 >= floor:
                        rows.append((query_id, v, region, floor))
            yield pd.DataFrame(rows, columns=["vec_id", "v", "region", "floor"])

    return run


def _searched(length2: float, k: int):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        asks = frame["floor"].notna()
        queries, held = frame[asks], frame[~asks].sort_values("vec_id")
        out = []
        if len(queries) and len(held):
            ids, vectors = held["vec_id"].to_numpy(), stacked(held["v"])
            tree = build_tree(_extended(vectors, length2), np.arange(len(ids)), np.random.default_rng(3))
            for query_id, v, floor in zip(queries["vec_id"], queries["v"], queries["floor"]):
                for score, other in search_tree(tree, ids, vectors, query_id, np.asarray(v, dtype=np.float64), length2, k, floor):
                    out.append((query_id, -other, int(score)))
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    return run


def top_inner_products(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` candidates with the largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold ``vec_id`` (unique) and ``v``, an array of whole numbers; scores are exact while they stay below
    2**53.  All arrays have one length.  A query is no candidate of its own.  Ties go to the smaller ``vec_id``; with
    fewer candidates all are returned.  Empty tables give no rows; further columns are ignored.
    """
    held = stored(candidates.select("vec_id", "v"), "candidates")
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    n, longest = held.agg(F.count(F.lit(1)), F.max(squares)).first()
    schema = "query_id long, vec_id long, score long"
    if not n:
        return held.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    length2 = float(longest)
    sample = held.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(PIVOTS, -(-n // PART) + k)).toPandas()
    pivot_vectors = stacked(sample["v"])
    pivots = _extended(pivot_vectors, length2)
    dealt = stored(held.mapInPandas(_assigned(pivots, length2), "vec_id long, v array<long>, region int, away double"), "regions")
    sizes = dealt.groupBy("region").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).toPandas()
    regions = dict(zip(sizes["region"].tolist(), sizes["radius"].tolist()))
    parts = F.create_map(*[F.lit(int(x)) for r, m in zip(sizes["region"], sizes["n"]) for x in (r, -(-m // PART))])

    asks = queries.select("vec_id", "v")
    route = _routed(pivots, sample["vec_id"].to_numpy(), pivot_vectors, regions, length2, k)
    routed = stored(asks.mapInPandas(route, "vec_id long, v array<long>, region int, floor double"), "queries")
    blocks = -(-asks.count() // QUERY_BLOCK)
    block, part = F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1)), F.sequence(F.lit(0), parts[F.col("region")] - 1)
    own = dealt.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts[F.col("region")]).cast("int"))
    own = own.select("vec_id", "v", "region", "part", F.explode(block).alias("block"), F.lit(None).cast("double").alias("floor"))
    theirs = routed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))).cast("int"))
    theirs = theirs.select("vec_id", "v", "region", F.explode(part).alias("part"), "block", "floor")
    found = own.union(theirs.select(own.columns)).groupBy("region", "part", "block").applyInPandas(_searched(length2, k), schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
