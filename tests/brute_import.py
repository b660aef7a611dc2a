"""A plain-Python importer with the same cell rules, to check the Spark import against."""

from __future__ import annotations

import csv
import datetime
import decimal
import io
import json
import re

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
LIMITS = {"bigint": 2**63, "int": 2**31}


def number_text(cell):
    s = cell[1:] if cell.startswith("$") else cell
    s = s.strip(" ").replace(",", "")
    return s if NUMBER.fullmatch(s) else None


def typed(cell, kind):
    if cell is None or cell == "":
        return None
    if kind == "string":
        return cell
    if kind in LIMITS:
        s = number_text(cell)
        if s is None:
            return None
        d = decimal.Decimal(s)
        if not -LIMITS[kind] <= d < LIMITS[kind] or d != d.to_integral_value():
            return None
        return int(d)
    if kind == "double":
        s = number_text(cell)
        value = float(s) if s is not None else None
        return None if value is None or value in (float("inf"), float("-inf")) else value
    if kind == "boolean":
        return {"t": True, "true": True, "f": False, "false": False}.get(cell)
    if kind == "date":
        if not DATE.fullmatch(cell):
            return None
        try:
            return datetime.date.fromisoformat(cell)
        except ValueError:
            return None
    raise ValueError(kind)


def _json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"))


def records(path, content):
    """(record_no, {column: raw text}) for one importable file."""
    text = bytes(content).decode("utf-8-sig")
    if path.endswith(".csv"):
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        if not rows:
            return []
        header = rows[0]
        out = []
        for no, r in enumerate(rows[1:], start=1):
            cells = {}
            for i, name in enumerate(header):
                if name not in cells:
                    cells[name] = r[i] if i < len(r) else None
            out.append((no, cells))
        return out
    try:
        doc = json.loads(text)
    except ValueError:
        return []
    if isinstance(doc, list):
        return [(i + 1, {k: _json_text(v) for k, v in rec.items()}) for i, rec in enumerate(doc) if isinstance(rec, dict)]
    if isinstance(doc, dict) and doc and all(isinstance(v, dict) for v in doc.values()):
        indexes = sorted({i for col in doc.values() for i in col}, key=lambda i: (int(i) if i.lstrip("-").isdigit() else float("inf"), i))
        return [(n + 1, {c: _json_text(vals.get(i)) for c, vals in doc.items() if i in vals}) for n, i in enumerate(indexes)]
    return []


def importable(path, entity):
    folder, _, name = path.rpartition("/")
    return folder.endswith("/" + entity) and (name.endswith(".csv") or name.endswith(".json"))


def import_rows(files, entity, columns):
    """Expected typed rows: (source_path, record_no, typed columns...)."""
    out = []
    for path, content in files:
        if not importable(path, entity):
            continue
        for no, cells in records(path, content):
            out.append((path, no, *[typed(cells.get(c), k) for c, k in columns]))
    return out
