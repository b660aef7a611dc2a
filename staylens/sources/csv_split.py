"""Splitting CSV file bytes into records, one file at a time.

These run inside Spark tasks (``mapInPandas``) and only cut text into
records: RFC 4180 quoting, embedded line breaks, doubled quotes and a leading
byte-order mark.  Typing happens afterwards in Spark.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark import cloudpickle

# Ship these helpers to Python workers by value, so tasks need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_RECORDS = 2048  # records per Arrow batch handed back to Spark
UTF8_BOM = b"\xef\xbb\xbf"


def _records(content) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    text = bytes(content).decode("utf-8-sig", errors="replace")
    return (r for r in csv.reader(io.StringIO(text, newline="")) if r)


def csv_shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per file: its header, its number of records and whether it starts with a UTF-8 byte-order mark."""
    for frame in batches:
        rows = []
        for path, content in zip(frame["path"], frame["content"]):
            records = _records(content)
            rows.append((path, bytes(content[:3]) == UTF8_BOM, next(records, []), sum(1 for _ in records)))
        yield pd.DataFrame(rows, columns=["path", "has_bom", "columns", "n_records"])


def split_csv(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Split each file's bytes into the ``cells`` of its records, numbered from 1; record 0 is the header."""
    for frame in batches:
        for path, content in zip(frame["path"], frame["content"]):
            records, done = _records(content), 0
            while block := list(islice(records, BATCH_RECORDS)):
                yield pd.DataFrame({"source_path": path, "record_no": range(done, done + len(block)), "cells": block})
                done += len(block)


def aligned_csv(columns: Sequence[str], others: str | None = None) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A splitter that returns the cells of ``columns``, found once per file in its header.

    Cells that a file or record lacks are null, and of columns with one name the first counts.  With ``others``, a map
    of that name holds every other cell that is not empty, under its exact header name.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for path, content in zip(frame["path"], frame["content"]):
                records = _records(content)
                places: dict[str, int] = {}
                for place, name in enumerate(next(records, [])):
                    places.setdefault(name, place)
                wanted = [(name, places.pop(name, sys.maxsize)) for name in columns]
                done = 0
                while block := list(islice(records, BATCH_RECORDS)):
                    out = {"source_path": [path] * len(block), "record_no": range(done + 1, done + len(block) + 1)}
                    for name, at in wanted:
                        out[name] = [r[at] if at < len(r) else None for r in block]
                    if others:
                        out[others] = [{name: r[at] for name, at in places.items() if at < len(r) and r[at]} for r in block]
                    done += len(block)
                    yield pd.DataFrame(out)

    return split
