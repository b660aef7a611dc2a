"""Alignment of two tokenizers over the same texts, and how often each pair of their tokens meets.

Both tokenizers cut a text's bytes, each its own way.  The offsets where tokens of both end cut the text into groups; they
are found by a galloping intersection, in which the shorter list of ends drives an exponential and then a binary search
into the longer one.  The places found also tell, by their differences, which tokens overlap.

A pair's count spans the corpus.  Documents are kept in blocks of a bounded number of links, so that a block needs each of
its pairs' counts only once.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import stored

BLOCK_LINKS = 1 << 21  # a block is closed once its documents have this many links
CHUNK_BYTES = 1 << 21  # texts are aligned together until they have this many bytes
CACHED_UNITS = 500_000  # encoded units that a worker remembers

_SHIFT = 32  # a pair of ids as one number: the first id above this bit, the second below it


def gallop(values: np.ndarray, ends: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """For each value, the first place in the ascending ``ends`` that is not below it.

    All searches leave their guesses together in growing steps until they enclose their place, then halve the range.
    No value may exceed the last end.
    """
    low, high, step = guess.copy(), guess.copy(), 1
    early, late = np.flatnonzero(ends[low] >= values), np.flatnonzero(ends[high] < values)
    while len(early) or len(late):
        low[early] = np.maximum(low[early] - step, 0)
        high[late] = np.minimum(high[late] + step, len(ends) - 1)
        early = early[(low[early] > 0) & (ends[low[early]] >= values[early])]
        late = late[ends[high[late]] < values[late]]
        step *= 2
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        below = ends[middle] < values[left]
        low[left] = np.where(below, middle + 1, low[left])
        high[left] = np.where(below, high[left], middle)
        left = left[low[left] < high[left]]
    return low


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, marks: tuple[np.ndarray, np.ndarray, np.ndarray]):
    """Where two lists of token ends agree, and all pairs of tokens that overlap.

    Returns four arrays of places: those of the common ends in ``a_ends`` and in ``b_ends``, then those of the
    overlapping tokens in both.  ``marks`` holds some known common ends with their places in both lists, the last included.
    """
    offsets, in_a, in_b = marks
    if len(b_ends) < len(a_ends):
        common_b, common_a, links_b, links_a = overlaps(b_ends, a_ends, (offsets, in_b, in_a))
        return common_a, common_b, links_a, links_b
    guess = np.interp(a_ends, np.concatenate([[0], offsets]), np.concatenate([[0], in_b])).astype(np.int64)
    last = gallop(a_ends, b_ends, guess)
    agree = b_ends[last] == a_ends
    first = np.concatenate([[0], (last + agree)[:-1]])
    each = last - first + 1
    links_a = np.repeat(np.arange(len(a_ends)), each)
    links_b = np.arange(len(links_a)) + np.repeat(first - np.cumsum(each) + each, each)
    return np.flatnonzero(agree), last[agree], links_a, links_b


class _Units(dict):
    """Encoded units of text, as unsigned 32-bit ids."""

    def __init__(self, encode) -> None:
        super().__init__()
        self._encode = encode

    def __missing__(self, unit: str) -> bytes:
        found = self[unit] = array("I", self._encode(unit)).tobytes()
        return found

    def ids(self, units: list[str]) -> np.ndarray:
        if len(self) > CACHED_UNITS:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, units)), dtype="<u4")


class Aligner:
    """Aligns texts by a byte-level tokenizer, given by its ranks, and a sentence-piece model that puts a space first.

    Neither joins a letter or sign to a space after it, so both encode a text unit by unit, a space with what follows it,
    and remember the units.  A model with pieces across such a place gets whole texts.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str, pieces: bytes) -> None:
        import sentencepiece
        import tiktoken

        first = tiktoken.Encoding("first", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [second.id_to_piece(i) for i in range(second.get_piece_size())]
        spelt = [bytes([int(x[1:-1], 16)]) if second.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]

        def second_ids(unit: str) -> list[int]:
            # The model puts no space before an empty text, but one that ends a text is a unit.
            ids = second.encode(unit[1:]) if unit != " " else [second.piece_to_id("▁")]
            return ids if b"".join([spelt[i] for i in ids]) == unit.encode() else []

        self._first, self._second = _Units(first), _Units(second_ids)
        self._sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64), np.array([len(x) for x in spelt])
        for data, token in ranks.items():
            self._sizes[0][token] = len(data)
        numbers = [str(i) for i in range(max(map(len, self._sizes)))]
        self._ended = {mark: np.array([n + mark for n in numbers], dtype=object) for mark in ",|;"}
        self._whole = any(re.search("[^▁]▁", name) for name in names)

    def _encoded(self, text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
        """The ids of both tokenizers and the text's bytes; no ids where those of either do not spell the text."""
        text = " " + text if text else ""
        units = [text] if self._whole else re.split(r"(?<=\S)(?= )", text)
        size = len(text.encode())
        a, b = (self._first.ids(units), self._second.ids(units)) if text else (np.empty(0, np.uint32),) * 2
        if self._sizes[0][a].sum() != size or self._sizes[1][b].sum() != size:
            return a[:0], b[:0], 0
        return a, b, size

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray]]:
        """Per text the tokens of both kinds, the groups, their digest, and the pair of ids of every link."""
        encoded = [self._encoded(text) for text in texts]
        n_a, n_b, sizes = (np.array(x, dtype=np.int64) for x in zip(*[(len(a), len(b), size) for a, b, size in encoded]))
        a, b = (np.concatenate(x) for x in list(zip(*encoded))[:2])
        if not len(a):
            yield from [(0, 0, 0, "", np.empty(0, dtype=np.int64))] * len(texts)
            return
        stop_a, stop_b, some = np.cumsum(n_a), np.cumsum(n_b), n_a > 0
        marks = np.cumsum(sizes)[some], stop_a[some] - 1, stop_b[some] - 1
        common_a, common_b, links_a, links_b = overlaps(np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b]), marks)
        written = self._written(a, b, common_a, common_b)
        pairs = a[links_a].astype(np.int64) << _SHIFT | b[links_b]
        groups, links = np.searchsorted(common_a, stop_a), np.searchsorted(links_a, stop_a)
        at, group, link = 0, 0, 0
        for i, stop in enumerate((stop_a + stop_b).tolist()):
            digest = hashlib.sha256("".join(written[at:stop].tolist())[:-1].encode()).hexdigest() if stop > at else ""
            yield int(n_a[i]), int(n_b[i]), int(groups[i] - group), digest, pairs[link : links[i]]
            at, group, link = stop, groups[i], links[i]

    def _written(self, a: np.ndarray, b: np.ndarray, common_a: np.ndarray, common_b: np.ndarray) -> np.ndarray:
        """The ids of all groups in order, as text: a group's first ids end in ``|``, its second ones in ``;``."""
        group_a = np.searchsorted(common_a, np.arange(len(a)))
        group_b = np.searchsorted(common_b, np.arange(len(b)))
        place_a = np.arange(len(a)) + np.concatenate([[0], common_b + 1])[group_a]
        place_b = np.arange(len(b)) + (common_a + 1)[group_b]
        written = np.empty(len(a) + len(b), dtype=object)
        written[place_a], written[place_b] = self._ended[","][a], self._ended[","][b]
        written[place_a[common_a]], written[place_b[common_b]] = self._ended["|"][a[common_a]], self._ended[";"][b[common_b]]
        return written


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: per line a token's bytes in base 64 and its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}


_DIGEST = "n_a long, n_b long, n_groups long, n_links long"


def _chunks(texts: pd.Series) -> Iterator[slice]:
    """Slices of texts that together have a bounded size, or hold one text."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if held + size > CHUNK_BYTES and i > start:
            yield slice(start, i)
            start, held = i, 0
        held += size
    if start < len(texts):
        yield slice(start, len(texts))


def _aligned_documents(ranks: dict[bytes, int], pattern: str, pieces: bytes, block_links: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(ranks, pattern, pieces)
        block, held = TaskContext.get().partitionId() << 32, 0
        columns = ["block", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "counts"]
        for frame in batches:
            for part in _chunks(frame["text"]):
                rows = []
                for n_a, n_b, n_groups, digest, links in aligner.align(frame["text"][part].tolist()):
                    pairs, counts = np.unique(links, return_counts=True)
                    rows.append((block, n_a, n_b, n_groups, len(links), digest, pairs.tobytes(), counts.astype("<i8").tobytes()))
                    held += len(links)
                    if held >= block_links:
                        block, held = block + 1, 0
                yield pd.DataFrame(rows, columns=columns).assign(doc_id=frame["doc_id"][part].to_numpy())

    return run


def _pairs_of_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links of every pair, summed over the rows of a block that come together."""
    for frame in batches:
        for block, rows in frame.groupby("block"):
            pairs = np.frombuffer(b"".join(rows["pairs"]), dtype="<i8")
            counts = np.frombuffer(b"".join(rows["counts"]), dtype="<i8")
            found, place = np.unique(pairs, return_inverse=True)
            yield pd.DataFrame({"block": block, "pair": found, "n": np.bincount(place, counts, len(found)).astype(np.int64)})


def _with_counts(documents: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """The documents of a block with the sums over their links."""
    pairs = pairs.sort_values("pair")
    known, total, best = pairs["pair"].to_numpy(), pairs["total"].to_numpy(), pairs["best"].to_numpy()
    n_best, sums = [], []
    for own, counts in zip(documents["pairs"], documents["counts"]):
        at = np.searchsorted(known, np.frombuffer(own, dtype="<i8"))
        counts = np.frombuffer(counts, dtype="<i8")
        n_best.append(int(counts[best[at]].sum()) if len(at) else 0)
        sums.append(int(counts @ total[at]) if len(at) else 0)
    return documents.drop(columns=["block", "pairs", "counts"]).assign(n_best=n_best, count_sum=sums)


def align_tokenizers(docs: DataFrame, rank_file: str, pattern: str, piece_model: str, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Align the tokens of two tokenizers over every whole text of ``docs(doc_id, text)``.

    The first tokenizer is a rank file with its split ``pattern`` and encodes a space and the text; the second is a
    sentence-piece model that adds this space itself.  Special tokens count as plain text.  Returns per document
    ``doc_id``, the tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` (pairs of tokens whose bytes overlap),
    ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``, ``n_best`` (links whose pair is the most frequent of
    its second token in the corpus, ties included) and ``count_sum`` (the corpus counts of all its links).  Texts that are
    null or empty, or whose tokens do not spell them, have zeros and an empty digest.  Repeated rows count each time, an
    empty table gives no rows, and further columns are ignored.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    run = _aligned_documents(read_ranks(rank_file), pattern, Path(piece_model).read_bytes(), block_links)
    schema = f"block long, doc_id {kind}, {_DIGEST}, groups_sha256 string, pairs binary, counts binary"
    documents = stored(rows.mapInPandas(run, schema), "aligned")
    partial = documents.select("block", "pairs", "counts").mapInPandas(_pairs_of_blocks, "block long, pair long, n long")
    partial = stored(partial, "block_pairs")
    totals = partial.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("second", F.col("pair").bitwiseAND((1 << _SHIFT) - 1))
    highest = totals.groupBy("second").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "second").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    pairs = partial.select("block", "pair").distinct().join(totals, "pair").select("block", "pair", "total", "best")
    result = f"doc_id {kind}, {_DIGEST}, groups_sha256 string, n_best long, count_sum long"
    return documents.groupBy("block").cogroup(pairs.groupBy("block")).applyInPandas(_with_counts, result)
