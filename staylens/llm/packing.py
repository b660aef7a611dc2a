"""Best-fit packing of tokenized documents into sequences of a fixed length.

Pieces are sorted by length over the cluster, longest first, and numbered.  Packing goes in bulk-synchronous rounds,
one per length: a round sweeps the gaps from the smallest that fits upwards, deals them to all pieces of that length in
the order of their ranks, and leaves updated gaps for the next round; pieces without a gap open new sequences.  Pieces
of one length are interchangeable, and so are gaps of one size, so a round works on runs of ranks.  The plan therefore
has a size set by the sequence length, not by the data; every task then finds the runs of its own pieces by successor
search.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import stored
from staylens.operators.ranking import ordinal

LIMIT = 1024
END_ID = 2
CACHED_WORDS = 400_000  # encoded words that a worker remembers
_INNER_SPACE = re.compile(r"\s \s")


#: How byte-level tokenizers cut text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_merger(tokenizer_json: str):
    """A faster encoder for short pieces, or none if the tokenizer is not a byte-level one that merges in id order."""
    import tiktoken

    spec = json.loads(tokenizer_json)
    vocab, merges = spec["model"].get("vocab", {}), spec["model"].get("merges", [])
    pairs = ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
    made = [vocab.get(p, -1) for p in pairs]
    cut = spec.get("pre_tokenizer") or {}
    plain = cut.get("type") == "ByteLevel" and not cut.get("add_prefix_space") and cut.get("use_regex", True) and not spec.get("normalizer")
    if not plain or made != sorted(made):
        return None
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves; the rest follow 255
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(byte[c] for c in token): vocab[token] for token in [*byte, *pairs]}
    return tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class Encoder(dict):
    """Encodes texts word by word, remembering words.

    The tokenizer never joins bytes across a single space that a word follows, so a text's ids are those of its words,
    each with the space before it.  Texts with a space inside a run of white space, or with a special token, are
    encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(special)) if special else None
        self._merged = _byte_merger(tokenizer_json)

    def __missing__(self, word: str) -> bytes:
        text = " " + word
        ids = self[word] = array("I", self._merged(text)).tobytes() if self._merged else self._whole(text)
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        if _INNER_SPACE.search(text) or self._special and self._special.search(text):
            return self._whole(text)
        if len(self) > CACHED_WORDS:
            self.clear()
        first, *rest = text.split(" ")
        return self._whole(first) + b"".join(map(self.__getitem__, rest))


def _pieces(tokenizer_json: str, limit: int, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(tokenizer_json)
        for frame in batches:
            rows = []
            for doc, text in zip(frame["doc_id"], frame["text"]):
                ids = encoder.ids(text or "") + end
                n, start = len(ids) // 4, 0
                for piece in range(-(-n // limit)):
                    stop = start + (n % limit or limit if piece == 0 else limit)
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[start * 4 : stop * 4])))
                    start = stop
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def tokenized_pieces(docs: DataFrame, tokenizer: str, limit: int = LIMIT, end_id: int = END_ID) -> DataFrame:
    """The token pieces of every whole text; ``tokenizer`` is a tokenizer file, read by the driver and sent to the tasks."""
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInPandas(_pieces(Path(tokenizer).read_text(encoding="utf-8"), limit, end_id), schema)


def packing_plan(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int]]:
    """Best fit for ``counts`` pieces of each length: runs ``(first, sequence, each, offset, length)``.

    A run starts at the piece with number ``first``, longest pieces first; from ``sequence`` on, each sequence takes
    ``each`` pieces of ``length`` from ``offset`` on.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free length: runs of (first sequence, how many)
    runs, at, opened = [], 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]

        def deal(sequence: int, many: int, free: int) -> None:
            """Fill ``many`` gaps of ``free`` with as many pieces as fit, by rank."""
            nonlocal left, at
            each = free // length
            full = min(many, left // each)
            for first, n, take in ((sequence, full, each), (sequence + full, int(full < many and left % each > 0), left - full * each)):
                if n and take:
                    runs.append((at, first, take, limit - free, length))
                    at += n * take
                    left -= n * take
                    gaps[free - take * length].append((first, n))
                    sequence, many = first + n, many - n
            if many:
                gaps[free].append((sequence, many))

        for free in range(length, limit):
            for sequence, many in gaps.pop(free, []):
                if left:
                    deal(sequence, many, free)
                else:
                    gaps[free].append((sequence, many))
            if not left:
                break
        if left:
            new = -(-left // (limit // length))
            deal(opened, new, limit)
            opened += new
    return runs


def _placed(runs: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            if not len(frame):
                continue
            number = frame.pop("seq").to_numpy() - 1
            first, sequence, each, offset, length = runs[np.searchsorted(runs[:, 0], number, side="right") - 1].T
            nth = number - first
            yield frame.assign(sequence_id=sequence + nth // each, offset=offset + nth % each * length)

    return run


def pack_documents(docs: DataFrame, tokenizer: str, limit: int = LIMIT, end_id: int = END_ID) -> DataFrame:
    """Pack every document into sequences of at most ``limit`` tokens.

    A document is its token ids and ``end_id``.  Only a longer one is cut: into pieces of ``limit`` tokens after a first
    piece that holds the remainder.  Returns per piece ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  A null text counts as empty and packs its ``end_id`` alone.  Repeated rows are
    packed once each; an empty table gives no rows; further columns are ignored.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer, limit, end_id), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = np.array(packing_plan(counts, limit), dtype=np.int64).reshape(-1, 5)
    order = [F.col("length").desc(), F.col("doc_id").asc_nulls_first(), F.col("piece"), F.col("ids_crc32")]
    numbered = ordinal(pieces, order)
    kind = pieces.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInPandas(_placed(runs), schema)
