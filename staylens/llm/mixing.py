"""Mixing document sources to target weights, where a document may belong to several sources.

Documents with the same set of sources form one pattern.  A minimum-cost flow routes the patterns' tokens to the
sources' targets: every further pass over a pattern costs more than the last, so nothing is repeated while unused text
can fill a target.  A seeded order then picks the documents of each pattern's last, partial pass.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.llm.storage import stored, table_of

WORD = r"[^\x20\x09-\x0D]+"
MOST_PASSES = 2
_BITS = 10  # hash bits that one step of the selection looks at


def weighted_targets(sizes: Mapping[str | None, int], weights: Sequence[float], share: float, most: float = MOST_PASSES) -> dict[str | None, float]:
    """Split ``share`` times all tokens over the sources by weight, no source above ``most`` times its own size.

    The sources take the ``weights`` in turn, by code point with null last.  What a full source cannot take is shared
    again among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, targets = share * sum(sizes.values()), set(names), dict.fromkeys(names, 0.0)
    while open_:
        total = sum(weight[s] for s in names if s in open_)
        full = [s for s in names if s in open_ and left * weight[s] / total > most * sizes[s]]
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else left * weight[s] / total
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= set(full)
    return targets


def routed(capacity: Sequence[int], member: Sequence[Sequence[int]], quota: Sequence[int], passes: int) -> list[int]:
    """Tokens that each pattern gives in a minimum-cost flow of the largest size.

    Pattern ``p`` has ``capacity[p]`` tokens a pass and may fill the quotas ``member[p]``.  Later passes cost more, and
    an augmenting path costs what its first edge does, so filling up pass by pass is optimal.
    """
    left, flow, used = list(quota), [dict.fromkeys(m, 0) for m in member], [0] * len(capacity)
    inside = [[p for p, m in enumerate(member) if s in m] for s in range(len(quota))]
    for level in range(1, passes + 1):
        for p in range(len(capacity)):
            while used[p] < capacity[p] * level:
                before: dict[tuple[str, int], tuple[str, int] | None] = {("p", p): None}
                queue, goal = deque(before), None
                while queue and goal is None:
                    kind, i = node = queue.popleft()
                    steps = [("s", s) for s in member[i]] if kind == "p" else [("p", q) for q in inside[i] if flow[q][i] > 0]
                    for step in steps:
                        if step not in before:
                            before[step] = node
                            queue.append(step)
                            if step[0] == "s" and left[step[1]] > 0:
                                goal = step
                                break
                if goal is None:
                    break
                path = [goal]
                while before[path[-1]] is not None:
                    path.append(before[path[-1]])
                path.reverse()
                back = [flow[path[i + 1][1]][path[i][1]] for i in range(1, len(path) - 1, 2)]
                amount = min([capacity[p] * level - used[p], left[goal[1]], *back])
                for (kind, i), (_, j) in zip(path, path[1:]):
                    if kind == "p":
                        flow[i][j] += amount
                    else:
                        flow[j][i] -= amount
                used[p] += amount
                left[goal[1]] -= amount
    return used


def _cut(rows: DataFrame, step: int) -> DataFrame:
    """Per pattern, the hash step at which its partial pass ends, and what is left to take there."""
    bucket = rows.groupBy("pattern", "rest", F.col(f"step{step}").alias("cut")).agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("pattern").orderBy("cut"))
    found = bucket.withColumn("upto", upto).where("upto > rest").groupBy("pattern").agg(F.min_by(F.struct("cut", (F.col("rest") - F.col("upto") + F.col("size")).alias("rest")), "cut").alias("c"))
    return found.select("pattern", F.col("c.cut").alias(f"cut{step}"), F.col("c.rest").alias("rest"))


def mix_sources(docs: DataFrame, targets: Mapping[str | None, float], passes: int = MOST_PASSES, seed: int = 17) -> DataFrame:
    """Choose how often each document is used so that every source comes near its target.

    ``docs`` has ``doc_id``, ``size`` (its tokens, 0 or more) and ``sources`` (array of source names, null allowed);
    other columns are kept.  Adds ``copies``: 0 to ``passes``.  A source's tokens miss the target by less than one
    document per pattern, unless its documents cannot reach it.  Documents of size 0 and those without a source with a
    target get 0 copies.  The same documents and seed give the same choice; repeated rows are documents of their own.

    The driver holds one row per pattern of sources named in ``targets``, never one per document.
    """
    names = list(targets)
    place = {s: i for i, s in enumerate(names)}
    rows = docs.withColumn("pattern", F.array_sort(F.array_distinct("sources")))
    totals = rows.groupBy("pattern").agg(F.sum("size").alias("size")).where("size > 0 and pattern is not null").collect()
    capacity = [int(r["size"]) for r in totals]
    member = [[place[s] for s in r["pattern"] if s in place] for r in totals]
    used = routed(capacity, member, [round(targets[s]) for s in names], passes)
    plan = [(r["pattern"], i, u // c, u % c) for i, (r, c, u) in enumerate(zip(totals, capacity, used))]
    known = table_of(docs.sparkSession, plan, "pattern array<string>, number int, whole int, rest long")
    key = F.xxhash64(F.lit(seed), "doc_id")
    steps = {f"step{i}": F.shiftrightunsigned(key, 64 - _BITS * i).bitwiseAND(F.lit(2**_BITS - 1)) for i in (1, 2)}
    joined = rows.join(F.broadcast(known), rows["pattern"].eqNullSafe(known["pattern"]), "left").drop("pattern")
    dealt = stored(joined.withColumns(steps).withColumn("key", key).withColumnRenamed("number", "pattern"), "patterns")

    partial = dealt.where("rest > 0")
    one = _cut(partial, 1)
    at_one = partial.drop("rest").join(F.broadcast(one), "pattern").where("step1 = cut1")
    two = _cut(at_one, 2)
    cuts = stored(one.drop("rest").join(two.withColumnRenamed("rest", "left"), "pattern"), "cuts")
    marked = dealt.join(F.broadcast(cuts), "pattern", "left")
    before = (F.col("step1") < F.col("cut1")) | ((F.col("step1") == F.col("cut1")) & (F.col("step2") < F.col("cut2")))
    at = F.coalesce((F.col("step1") == F.col("cut1")) & (F.col("step2") == F.col("cut2")), F.lit(False))
    order = Window.partitionBy("pattern").orderBy("key", "doc_id", "size")
    upto = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    last = marked.where(at).withColumn("more", upto - F.col("size") / 2 <= F.col("left"))
    both = marked.where(~at).withColumn("more", F.coalesce(before, F.lit(False))).unionByName(last)
    copies = F.when(F.col("size") > 0, F.coalesce("whole", F.lit(0)) + F.col("more").cast("int")).otherwise(0)
    return both.withColumn("copies", copies).select(*[f"`{c}`" for c in docs.columns], "copies")


def text_size(text: str = "text"):
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
