"""Exact Jaccard self-join of documents on their word shingles, with connected groups of near copies.

Candidates come from prefixes of each document's shingles in one global order, rare shingles first.  A document whose
partner must share all but ``e`` of its shingles is indexed by its first ``e + 1`` rare shingles alone.  When these run
out, the prefix is extended into the frequent shingles, and pairs of frequent shingles of one class are indexed: ``c``
shingles of a class guarantee a shared pair unless ``c - 1`` of them are missing.  Common passages so never become
posting lists of their own.  Every candidate link is then verified on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.hashing import WordHasher, mixed, shingle_sets
from staylens.llm.storage import stored
from staylens.operators.components import connected_components

SLOTS = 1 << 20  # counters of the frequency table
PART = 1 << 14  # counters that travel as one row
GROUPS = 64  # groups of tasks whose counters are summed before the totals
HOT_ROWS = 1_000_000  # index entries of one signature that stay in one task
CROWD = 48  # sets under one leader beyond which they are compared in blocks
BLOCK = 1024  # sets of a crowd that are compared at a time
EMIT = 1 << 17  # rows per batch handed back to Spark


def _bands(percent: int) -> np.ndarray:
    """Starts of set-size bands such that linked sets lie in one band or in neighbouring ones."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def _profiles(width: int):
    """Per document its set's size, key and outline; per task the number of different sets with a shingle in each slot."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, seen, counts = WordHasher(), set(), np.zeros(SLOTS, dtype=np.uint32)
        for frame in batches:
            sizes, keys, outlines = [], [], []
            for tokens in shingle_sets(hasher, frame["text"], width):
                key = set_key(tokens)
                if key not in seen:
                    seen.add(key)
                    np.add.at(counts, (tokens & np.uint64(SLOTS - 1)).astype(np.int64), 1)
                sizes.append(len(tokens))
                keys.append(key)
                outlines.append(outline(tokens))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "set_key": keys, "slot": -1, "n": sizes, "bits": outlines})
        for slot in range(0, SLOTS, PART):
            yield pd.DataFrame({"doc_id": [None], "set_key": 0, "slot": slot, "n": 0, "bits": [counts[slot : slot + PART].tobytes()]})

    return run


def outline(tokens: np.ndarray) -> bytes:
    """A bit for every shingle, in about as many places as there are shingles."""
    size = 1 << max(len(tokens) - 1, 63).bit_length()
    found = np.zeros(size, dtype=bool)
    found[(tokens & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(found).tobytes()


def set_key(tokens: np.ndarray) -> int:
    """A 64-bit key of a set of shingle hashes; two different sets share one with a chance of 2**-64."""
    return int(np.add.reduce(tokens, dtype=np.uint64).view(np.int64)) ^ len(tokens)


def _summed(kind: type):
    """Sums of the counters of a task, which come as numbers of ``kind``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for frame in batches:
            for slot, part in zip(frame["slot"], frame["bits"]):
                totals[slot] = totals.get(slot, 0) + np.frombuffer(part, kind).astype(np.int64)
        yield pd.DataFrame({"slot": list(totals), "bits": [t.tobytes() for t in totals.values()]})

    return run


def often_shared(parts: DataFrame) -> np.ndarray:
    """Estimated sets per shingle slot beyond the even background of rare shingles: ``SLOTS`` numbers."""
    counts, columns = np.zeros(SLOTS, dtype=np.int64), "slot int, bits binary"
    dealt = parts.withColumn("group", F.spark_partition_id() % GROUPS).repartition("slot", "group")
    sums = dealt.mapInPandas(_summed(np.uint32), columns).repartition("slot")
    for slot, total in sums.mapInPandas(_summed(np.int64), columns).collect():
        counts[slot : slot + PART] = np.frombuffer(total, np.int64)
    usual = float(np.median(counts))
    return np.where(counts > usual + 6 * np.sqrt(usual) + 6, counts - int(usual), 0).astype(np.int32)


def signatures(tokens: np.ndarray, often: np.ndarray, bands: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of one set of sorted shingle hashes, and the estimated documents sharing each."""
    n = len(tokens)
    missing = n - (n * percent + 99) // 100
    freq = often[(tokens & np.uint64(SLOTS - 1)).astype(np.int64)]
    rare = tokens[freq == 0][: missing + 1]
    need = missing + 1 - len(rare)
    if need <= 0:
        return rare, np.zeros(len(rare), dtype=np.int64)
    common = np.flatnonzero(freq)
    common = common[np.argsort(freq[common], kind="stable")]
    found, counts = [rare], [np.zeros(len(rare), dtype=np.int64)]
    own = int(np.searchsorted(bands, n, side="right")) - 1
    for band in (own, own + 1):
        classes = max(1, int(bands[band]) * percent // 100 // 10)
        kind = (mixed(tokens[common]) % np.uint64(classes)).astype(np.int64)
        gain = np.ones(len(common), dtype=np.int64)
        gain[np.unique(kind, return_index=True)[1]] = 0
        stop = int(np.searchsorted(np.cumsum(gain), need)) + 1
        order = np.argsort(kind[:stop], kind="stable")
        rows, kind = common[:stop][order], kind[:stop][order]
        for lag in range(1, len(rows)):
            same = np.flatnonzero(kind[lag:] == kind[:-lag])
            if not len(same):
                break
            first, second = rows[same], rows[same + lag]
            found.append(mixed(tokens[first] * np.uint64(3) + mixed(tokens[second] + np.uint64(band))))
            counts.append(np.minimum(freq[first], freq[second]))
    return np.concatenate(found), np.concatenate(counts)


def _index_entries(width: int, often: np.ndarray, percent: int, hot_rows: int):
    """Per distinct shingle set of a task: its signatures, each with the part of the index that holds it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, bands, seen = WordHasher(), _bands(percent), set()
        sigs, keys, parts, sizes, held = [], [], [], [], 0

        def batch() -> pd.DataFrame:
            columns = {"sig": sigs, "part": parts, "set_key": keys, "n": sizes}
            return pd.DataFrame({name: np.concatenate(arrays) for name, arrays in columns.items()})

        for frame in batches:
            for tokens in shingle_sets(hasher, frame["text"], width):
                key = set_key(tokens)
                if len(tokens) * (100 - percent) < percent or key in seen:  # so small a set links to equal sets only
                    continue
                seen.add(key)
                sig, count = signatures(tokens, often, bands, percent)
                salts = count // hot_rows + 1
                sigs.append(sig.view(np.int64))
                keys.append(np.full(len(sig), key))
                parts.append(np.where(salts > 1, 1 + np.abs(key) % salts, 0).astype(np.int32))
                sizes.append(np.full(len(sig), len(tokens)))
                held += len(sig)
                if held >= EMIT:
                    yield batch()
                    sigs, keys, parts, sizes, held = [], [], [], [], 0
        if held:
            yield batch()

    return run


def _shared_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of entries sorted by signature, keep those that several sets share; spread signatures stay for the next step."""
    held = None
    for frame in batches:
        rows = frame if held is None else pd.concat([held, frame], ignore_index=True)
        sig, key, part = rows["sig"].to_numpy(), rows["set_key"].to_numpy(), rows["part"].to_numpy()
        if not len(sig):
            continue
        new = np.concatenate([[True], (sig[1:] != sig[:-1]) | (key[1:] != key[:-1])])
        start = np.concatenate([[True], sig[1:] != sig[:-1]])
        run = np.cumsum(start) - 1
        several = (np.bincount(run, weights=new) > 1)[run] | (part > 0)
        last = run == run[-1]
        out = rows[new & several & ~last]
        if len(out):
            yield out[["sig", "set_key", "n"]]
        tail = rows[last & new]
        if len(tail) > 1:  # the open run is shared already: pass on all but one row that keeps it open
            yield tail.iloc[:-1][["sig", "set_key", "n"]]
            tail = tail.iloc[-1:].assign(part=1)
        held = tail
    if held is not None and len(held) and held["part"].iloc[0] > 0:
        yield held[["sig", "set_key", "n"]]


def _sets(width: int):
    """The shingle set of every document, once a task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, seen = WordHasher(), set()
        for frame in batches:
            found = {set_key(tokens): tokens.tobytes() for tokens in shingle_sets(hasher, frame["text"], width)}
            new = [key for key in found if key not in seen]
            seen.update(new)
            yield pd.DataFrame({"set_key": np.array(new, dtype=np.int64), "tokens": [found[key] for key in new]})

    return run


def _overlap_at_most(x: bytes, y: bytes, nx: int, ny: int) -> int:
    """No more shingles than this are shared, as every bit that only one outline has stands for one that is not."""
    a, b = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
    a = np.bitwise_or.reduce(a.reshape(-1, min(len(a), len(b))))
    b = np.bitwise_or.reduce(b.reshape(-1, len(a)))
    return min(nx - int(np.bitwise_count(a & ~b).sum()), ny - int(np.bitwise_count(b & ~a).sum()))


def _possible(percent: int):
    """Keep the pairs that can be linked by their outlines."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            columns = (frame[c] for c in ("xa", "xb", "na", "nb"))
            keep = np.array([100 * (m := _overlap_at_most(x, y, nx, ny)) >= percent * (nx + ny - m) for x, y, nx, ny in zip(*columns)], dtype=bool)
            yield frame.loc[keep, ["a", "b"]]

    return run


def _linked(percent: int):
    """Keep the pairs whose sets overlap enough."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            keep = np.zeros(len(frame), dtype=bool)
            for i, (a, b) in enumerate(zip(frame["ta"], frame["tb"])):
                x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                if min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)):
                    both = np.sort(np.concatenate([x, y]), kind="stable")
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep[i] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield frame.loc[keep, ["a", "b"]]

    return run


def _compared(percent: int, places: int = 4096):
    """Links between different components among the sets of a crowd, or between two blocks of it: at most one a set."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("set_key", ignore_index=True)
        sets = [np.frombuffer(t, np.uint64) for t in frame["tokens"]]
        size, comp = np.array([len(t) for t in sets]), frame["comp"].to_numpy().copy()
        bits = np.zeros((len(sets), places), dtype=np.float32)
        for row, tokens in zip(bits, sets):
            row[(tokens % np.uint64(places)).astype(np.int64)] = 1
        filled = bits.sum(1)
        left = np.flatnonzero(frame["block"] == frame["low"].iloc[0])
        right = np.flatnonzero(frame["block"] == frame["high"].iloc[0])
        found = []
        for at in range(0, len(left), 128):
            rows = left[at : at + 128]
            both = bits[rows] @ bits[right].T
            most = np.minimum(size[rows, None] - filled[rows, None] + both, size[right] - filled[right] + both)
            apart = comp[rows, None] != comp[right]
            for i, j in zip(*np.nonzero(apart & (100 * most >= percent * (size[rows, None] + size[right] - most)))):
                a, b = rows[i], right[j]
                if comp[a] != comp[b]:
                    shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    if 100 * shared >= percent * (size[a] + size[b] - shared):
                        found.append((frame["set_key"][a], frame["set_key"][b]))
                        comp[comp == comp[b]] = comp[a]
        return pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    return run


class _Verifier:
    """Checks candidate pairs of shingle sets: by outlines first, then by the whole sets of those that remain."""

    def __init__(self, texts: DataFrame, profile: DataFrame, nodes: DataFrame, width: int, percent: int) -> None:
        self.texts, self.profile, self.nodes, self.width, self.percent = texts, profile, nodes, width, percent

    def _documents(self, pairs: DataFrame) -> DataFrame:
        """The first document of every set in ``pairs``."""
        keys = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        return self.nodes.join(keys, "set_key").select(F.col("first_id").alias("doc_id"))

    def _sets(self, pairs: DataFrame) -> DataFrame:
        wanted = stored(self._documents(pairs), "members")
        sets = self.texts.join(wanted, "doc_id", "left_semi").mapInPandas(_sets(self.width), "set_key long, tokens binary")
        return stored(sets.dropDuplicates(["set_key"]), "sets")

    def crowd_links(self, crowds: DataFrame) -> DataFrame:
        """Links that join the components of each crowd of ``crowds(leader, set_key, comp, blocks)``; no pair is stored."""
        members = crowds.join(self._sets(crowds.select(F.col("set_key").alias("a"), F.col("leader").alias("b"))), "set_key")
        dealt = members.withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
        met = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        met = met.withColumns({"low": F.least("block", "with"), "high": F.greatest("block", "with")}).drop("blocks", "with")
        return stored(met.groupBy("leader", "low", "high").applyInPandas(_compared(self.percent), "a long, b long"), "links")

    def links(self, pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "pairs")
        outlines = self.profile.join(self._documents(pairs), "doc_id").select("set_key", "bits", "n").dropDuplicates(["set_key"])
        near = pairs.join(outlines.toDF("a", "xa", "na"), "a").join(outlines.toDF("b", "xb", "nb"), "b")
        near = stored(near.mapInPandas(_possible(self.percent), "a long, b long"), "pairs")
        sets = self._sets(near)
        both = near.join(sets.toDF("a", "ta"), "a").join(sets.toDF("b", "tb"), "b")
        return stored(both.mapInPandas(_linked(self.percent), "a long, b long"), "links")


def _with_component(rows: DataFrame, comps: DataFrame) -> DataFrame:
    found = rows.join(comps.toDF("set_key", "comp"), "set_key", "left")
    return found.withColumn("comp", F.coalesce("comp", "set_key"))


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.  Returns ``doc_id``, ``n_shingles``
    (size of the set) and ``component_id``: the smallest ``doc_id`` reachable over links, itself included.  One row
    comes back per input row, so repeated rows stay repeated.  Null, empty and blank texts have no shingles and link
    with nothing; a text of fewer than ``width`` words has its whole sequence as its only shingle; a null ``doc_id``
    keeps a null component.  An empty table gives an empty result.

    Equal sets are one node throughout.  Within a posting list every set is first compared with one leader only, the set
    with the most shingles in common with others, which joins large groups of near copies in linear work.  Crowds of sets under one leader that then still lie in different
    components are compared block by block inside tasks, and all other sets that share a list, but no component, pair by
    pair; so no link between components is missed.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profiles = stored(texts.mapInPandas(_profiles(width), "doc_id long, set_key long, slot int, n long, bits binary"), "profiles")
    profile = profiles.where("slot < 0").drop("slot")
    nodes = stored(profile.where("n > 0 and doc_id is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "nodes")
    known = texts.where("doc_id is not null")
    check = _Verifier(known, profile, nodes, width, percent)

    often = often_shared(profiles.where("slot >= 0").select("slot", "bits"))
    entries = known.mapInPandas(_index_entries(width, often, percent, hot_rows), "sig long, part int, set_key long, n long")
    dealt = entries.repartition("sig", "part").sortWithinPartitions("sig", "set_key")
    shared = stored(dealt.mapInPandas(_shared_entries, "sig long, set_key long, n long"), "entries")

    typical = shared.groupBy("set_key").agg(F.count(F.lit(1)).alias("common"))
    banded = shared.join(typical, "set_key").withColumn("band", F.floor(F.log("n") / log(100 / percent)))
    leaders = banded.groupBy("sig", "band").agg(F.max(F.struct("common", "set_key")).alias("top"))
    led = banded.join(leaders, ["sig", "band"]).groupBy("set_key").agg(F.max("top")["set_key"].alias("leader"))
    led = stored(led, "leaders")
    links = check.links(led.where("leader <> set_key").toDF("a", "b"))
    comps = connected_components(links)

    crowds = _with_component(led, comps)
    mixed_up = crowds.groupBy("leader").agg(F.count(F.lit(1)).alias("n"), F.min("comp").alias("low"), F.max("comp").alias("high"))
    mixed_up = mixed_up.where((F.col("n") > CROWD) & (F.col("low") < F.col("high"))).select("leader", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    # Written first, the short list of leaders is broadcast; a long one leaves Spark free to split a hot leader.
    crowds = stored(crowds.join(stored(mixed_up, "crowded"), "leader"), "crowds")
    links = links.union(check.crowd_links(crowds))
    comps = connected_components(links)

    placed = _with_component(shared, comps)
    split = placed.groupBy("sig").agg(F.min("comp").alias("low"), F.max("comp").alias("high")).where("low < high").select("sig")
    rest = placed.join(stored(split, "split"), "sig").join(crowds.select("set_key", "leader"), "set_key", "left")
    rest = stored(rest.select("sig", "set_key", "comp", "n", "leader").distinct(), "undecided")
    left, right = rest.toDF("sig", "a", "ca", "na", "la"), rest.toDF("sig", "b", "cb", "nb", "lb")
    alike = (F.col("na") * 100 >= F.col("nb") * percent) & (F.col("nb") * 100 >= F.col("na") * percent)
    open_ = (F.col("ca") < F.col("cb")) & alike & ~F.coalesce(F.col("la") == F.col("lb"), F.lit(False))
    across = left.join(right, "sig").where(open_).select("a", "b").distinct()
    comps = connected_components(links.union(check.links(across)))

    groups = _with_component(nodes, comps)
    lowest = groups.groupBy("comp").agg(F.min("first_id").alias("component_id"))
    named = stored(groups.join(lowest, "comp").select("set_key", "component_id"), "groups")
    found = profile.join(named, "set_key", "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
