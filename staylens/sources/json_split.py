"""Splitting JSON file bytes into records, one file at a time.

These run inside Spark tasks (``mapInPandas``) and only cut documents into cells.  A cell keeps the text of its value, so a
number comes out as the file writes it.  Of repeated keys, the last one counts.  Typing happens afterwards in Spark.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle

# Ship these helpers to Python workers by value, so tasks need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_RECORDS = 2048  # records per Arrow batch handed back to Spark


class Number(str):
    """A number as the file writes it."""


def parsed(content: bytes):
    """The document in ``content`` with numbers as text, or None if it is no JSON."""
    text = bytes(content).decode("utf-8-sig", errors="replace")
    try:
        return json.loads(text, parse_int=Number, parse_float=Number, parse_constant=Number)
    except (ValueError, RecursionError):
        return None


def json_text(value) -> str:
    """A parsed value as compact JSON, its numbers unchanged."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json_text(k)}:{json_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    return str(value) if isinstance(value, Number) else json.dumps(value, ensure_ascii=False)


def cell_text(value) -> str | None:
    """A value as the text of a cell: strings without quotes, null as a missing cell."""
    return value if value is None or isinstance(value, str) else json_text(value)


def json_file_records(document) -> Iterator[tuple[int, dict[str, str | None]]]:
    """The numbered records of an array of objects, or of columns ``{column: {index: value}}`` by ascending index."""
    if isinstance(document, list):
        for no, record in enumerate(document, start=1):
            if isinstance(record, dict):
                yield no, {name: cell_text(value) for name, value in record.items()}
    elif isinstance(document, dict) and all(isinstance(column, dict) for column in document.values()):
        indexes = {index for column in document.values() for index in column}
        order = sorted(indexes, key=lambda i: (not i.isdecimal(), int(i) if i.isdecimal() else 0, i))
        for no, index in enumerate(order, start=1):
            yield no, {name: cell_text(column[index]) for name, column in document.items() if index in column}


def split_json(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut each file into records of ``fields``, a map of cells; files without records give none."""
    for frame in batches:
        for path, content in zip(frame["path"], frame["content"]):
            records = json_file_records(parsed(content))
            while block := list(islice(records, BATCH_RECORDS)):
                nos, fields = zip(*block)
                yield pd.DataFrame({"source_path": path, "record_no": nos, "fields": fields})


def json_shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each file as one document: what it is, how many fields or elements it has, and its compact text."""
    for frame in batches:
        rows = []
        for path, content in zip(frame["path"], frame["content"]):
            document = parsed(content)
            kind = {dict: "object", list: "array"}.get(type(document), "invalid")
            fields, elements = (len(document) if kind == k else None for k in ("object", "array"))
            rows.append((path, kind, fields, elements, None if kind == "invalid" else json_text(document)))
        found = pd.DataFrame(rows, columns=["path", "kind", "n_fields", "n_elements", "document"])
        yield found.astype({"n_fields": "Int64", "n_elements": "Int64"})
