"""Token ids of documents in seekable files of independent zstandard frames.

A file holds documents one after the other, each in frames of its own, so a reader decompresses only the documents it
asks for.  Two skippable frames follow: an index of the documents, and the seek table of the public seekable format with
the sizes and the checksum of every frame.  Any zstandard tool can therefore decompress a file as a whole; that gives the
ids of its documents as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.word_encoder import WordEncoder
from staylens.operators.ranking import asc

END_ID = 2
FRAME_TOKENS = 1 << 20  # a longer document takes several frames
FILE_TOKENS = 1 << 23  # a file is closed once it holds this many tokens

INDEX_MAGIC, SEEK_TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
SEEK_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
INDEX_HEAD = np.dtype([("part", "<u4"), ("number", "<u4")])  # the file's place among the files of a table
INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("tokens", "<u8")])
_FOOTER = np.dtype([("frames", "<u4"), ("descriptor", "u1"), ("magic", "<u4")])


def _checksum(data: bytes) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _skippable(magic: int, data: bytes) -> bytes:
    return np.array([magic, len(data)], dtype="<u4").tobytes() + data


class TokenFileWriter:
    """Collects the documents of one file."""

    def __init__(self) -> None:
        import zstandard

        self._compress = zstandard.ZstdCompressor(write_checksum=True).compress
        self._frames: list[bytes] = []
        self._table: list[tuple[int, int, int]] = []
        self._index: list[tuple[int, int, int]] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document: its ids as little-endian unsigned 32-bit integers."""
        for at in range(0, len(ids), FRAME_TOKENS * 4):
            part = ids[at : at + FRAME_TOKENS * 4]
            self._frames.append(self._compress(part))
            self._table.append((len(self._frames[-1]), len(part), _checksum(part)))
        self._index.append((doc_id or 0, doc_id is not None, len(ids) // 4))
        self.tokens += len(ids) // 4

    def content(self, part: int = 0, number: int = 0) -> bytes:
        """The finished file, which is file ``number`` of ``part``."""
        index = np.array([(part, number)], INDEX_HEAD).tobytes() + np.array(self._index, INDEX_ENTRY).tobytes()
        index = _skippable(INDEX_MAGIC, index)
        table = np.array([*self._table, (len(index), 0, _checksum(b""))], SEEK_ENTRY)
        footer = np.array([(len(table), HAS_CHECKSUMS, SEEKABLE_MAGIC)], _FOOTER)
        return b"".join([*self._frames, index, _skippable(SEEK_TABLE_MAGIC, table.tobytes() + footer.tobytes())])


class TokenFile:
    """Random access to the documents of one file, through any binary file object that can seek."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        end = file.seek(-_FOOTER.itemsize, io.SEEK_END)
        (footer,) = np.frombuffer(file.read(), _FOOTER)
        if footer["magic"] != SEEKABLE_MAGIC or footer["descriptor"] != HAS_CHECKSUMS:
            raise ValueError("not a seekable file with checksums")
        frames = int(footer["frames"])
        file.seek(end - frames * SEEK_ENTRY.itemsize)
        self._table = np.frombuffer(file.read(frames * SEEK_ENTRY.itemsize), SEEK_ENTRY)
        self._starts = np.concatenate([[0], np.cumsum(self._table["packed"], dtype=np.int64)])
        file.seek(int(self._starts[-2]) + 8)
        index = file.read(int(self._table["packed"][-1]) - 8)
        (head,) = np.frombuffer(index[: INDEX_HEAD.itemsize], INDEX_HEAD)
        self.part, self.number = int(head["part"]), int(head["number"])
        self.documents = np.frombuffer(index[INDEX_HEAD.itemsize :], INDEX_ENTRY)
        counts = -(-self.documents["tokens"].astype(np.int64) // FRAME_TOKENS)
        self._first = np.concatenate([[0], np.cumsum(counts)])

    def ids(self, place: int) -> bytes:
        """The ids of the document at ``place`` in the file; only its own frames are read, and their checksums verified."""
        import zstandard

        parts, decompress = [], zstandard.ZstdDecompressor().decompress
        for frame in range(self._first[place], self._first[place + 1]):
            self._file.seek(int(self._starts[frame]))
            data = decompress(self._file.read(int(self._table["packed"][frame])))
            if _checksum(data) != self._table["checksum"][frame]:
                raise ValueError(f"frame {frame} is damaged")
            parts.append(data)
        return b"".join(parts)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> None:
    """Encode every whole text of ``docs(doc_id, text)`` and write the ids to new files in ``folder``, by ascending doc_id.

    ``tokenizer`` is a tokenizer file, read by the driver and sent to the tasks.  Every document ends with ``end_id``; a
    null text holds nothing else.  Null ids come first; rows with equal ids stand in the order of a hash of their texts,
    so a frequent id is spread over tasks.  An empty table writes no token file; further columns are ignored.
    """
    spec, end = Path(tokenizer).read_text(encoding="utf-8"), np.array([end_id], dtype="<u4").tobytes()

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, number = WordEncoder(spec), TaskContext.get().partitionId(), 0
        writer = TokenFileWriter()
        for frame in batches:
            for doc_id, known, text in zip(frame["doc_id"], frame["known"], frame["text"]):
                writer.add(doc_id if known else None, encoder.ids(text or "") + end)
                if writer.tokens >= FILE_TOKENS:
                    yield pd.DataFrame({"content": [writer.content(part, number)[:-1]]})
                    writer, number = TokenFileWriter(), number + 1
        if writer.tokens:
            yield pd.DataFrame({"content": [writer.content(part, number)[:-1]]})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = [asc("doc_id"), F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("known"), "text")
    # The text sink writes each row's bytes as they are and ends the row with one byte of our choice: the file's last one.
    last = (SEEKABLE_MAGIC >> 24).to_bytes(1, "little").decode("latin-1")
    content = rows.mapInPandas(files, "content binary").select(F.col("content").cast("string"))
    content.write.options(encoding="ISO-8859-1", lineSep=last, maxRecordsPerFile=1, compression="none").text(folder)


def read_token_files(spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """The documents in the files of ``folder``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids of all documents before it, and ``ids`` holds little-endian unsigned 32-bit integers.
    With ``doc_ids``, a list that every task gets, only those documents are decompressed and returned.
    """
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), dtype=np.int64)

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for content in frame["content"]:
                file = TokenFile(io.BytesIO(content))
                yield pd.DataFrame({"part": [file.part], "number": [file.number], "tokens": [int(file.documents["tokens"].sum())]})

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for content in frame["content"]:
                file = TokenFile(io.BytesIO(content))
                has_id, tokens = file.documents["has_id"] == 1, file.documents["tokens"].astype(np.int64)
                inside = np.cumsum(tokens) - tokens
                places = np.arange(len(tokens)) if wanted is None else np.flatnonzero(has_id & np.isin(file.documents["doc_id"], wanted))
                for some in np.split(places, np.flatnonzero(np.diff(inside[places] // FRAME_TOKENS)) + 1):
                    found = pd.DataFrame({"part": file.part, "number": file.number, "inside": inside[some], "n_tokens": tokens[some]})
                    found["doc_id"] = pd.array(file.documents["doc_id"][some], dtype="Int64")
                    found.loc[~has_id[some], "doc_id"] = pd.NA
                    found["ids"] = [file.ids(place) for place in some]
                    yield found

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    before = files.mapInPandas(sizes, "part long, number long, tokens long")
    before = before.select("part", "number", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    rows = files.mapInPandas(documents, "part long, number long, inside long, n_tokens long, doc_id long, ids binary")
    start = (F.col("before") + F.col("inside")).alias("start")
    # One small row per file of millions of tokens, so the ids stay where they are.
    return rows.join(F.broadcast(before), ["part", "number"]).select("doc_id", start, "n_tokens", "ids")
