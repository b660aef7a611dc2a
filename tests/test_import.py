"""The landing-file import against a plain-Python importer, on the sample tables and on odd files built here."""

import json

import pytest

from brute_import import import_rows, importable, records, typed
from compare import norm
from staylens.sources import landing as L

LISTING_KINDS = [(c, t.simpleString()) for c, t in L.LISTING_COLUMNS]
REVIEW_KINDS = [(c, t.simpleString()) for c, t in L.REVIEW_COLUMNS]

# Made-up landing files for the test: reordered and missing columns, a BOM, CRLF line ends,
# quoted commas, line breaks and doubled quotes, messy numbers, and files the import must skip.
HEADER_A = "id,city,price,bedrooms,host_name,require_guest_phone_verification,zipcode,number_of_reviews\n"
CSV_A = (
    HEADER_A
    + '1,Portland,"$1,200.00",3,"Smith, ""Jo""",t,97201,12\n'
    + '2,portland,  85 ,2.5,"line\nbreak",f,97201-1234,1e3\n'
    + "3,Portland ,NaN,,  ,x,, \n"
    + "4,,$$5,+4,N/A,true,OR 97209,3000000000\n"
)
CSV_B = "﻿host_name,id,accommodates,price\r\nAnn,10,2,$abc\r\n\r\nBo,11,3,95%\r\n"
JSON_ARRAY = json.dumps([{"id": 20, "city": "Salem", "price": 99.5, "bedrooms": 3}, {"id": 21, "city": None, "price": "1,5"}])
JSON_COLUMNS = json.dumps({"id": {"1": 31, "0": 30, "10": 32}, "price": {"0": "$5", "10": 7}})
FILES = [
    ("file:/landing/b1/listings/a.csv", CSV_A),
    ("file:/landing/b1/listings/b.csv", CSV_B),
    ("file:/landing/b1/listings/7listings.json", JSON_ARRAY),
    ("file:/landing/b1/listings/cols.json", JSON_COLUMNS),
    ("file:/landing/b1/listings/header_only.csv", HEADER_A),
    ("file:/landing/b1/listings/empty.csv", ""),
    ("file:/landing/b1/listings/c.CSV", CSV_A),
    ("file:/landing/b1/listings/d.csv.gz", "not really gzip"),
    ("file:/landing/b1/listings/notes.txt", "hello"),
    ("file:/landing/b1/listings/archive/old.csv", CSV_A),
    ("file:/landing/b1/listings/_manifest.json", '{"files": 3}'),
    ("file:/landing/b1/reviews/r.csv", "listing_id,id,date,reviewer_id,reviewer_name,comments\n1,100,2019-02-30,5,Al,ok\n1,101,,5,Al,\"a,b\"\n"),
]


@pytest.fixture(scope="module")
def odd_files(spark):
    rows = [(p, bytearray(c.encode("utf-8"))) for p, c in FILES]
    return spark.createDataFrame(rows, "path string, content binary")


def _rows(df, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def _expected(files, entity, kinds):
    return sorted((tuple(norm(v) for v in r) for r in import_rows(files, entity, kinds)), key=repr)


@pytest.mark.parametrize("entity,kinds", [("listings", LISTING_KINDS), ("reviews", REVIEW_KINDS)])
def test_odd_files_import_like_plain_python(spark, odd_files, entity, kinds):
    got = L.import_records(odd_files, entity)
    cols = ["source_path", "record_no"] + [c for c, _ in kinds]
    expected = _expected([(p, c.encode()) for p, c in FILES], entity, kinds)
    assert _rows(got, cols) == expected


def test_odd_cells(spark, odd_files):
    got = {(r.source_path.rsplit("/", 1)[1], r.record_no): r for r in L.import_records(odd_files, "listings").collect()}
    a1, a2, a3, a4 = (got[("a.csv", n)] for n in (1, 2, 3, 4))
    assert a1.price == 1200.0 and a1.host_name == 'Smith, "Jo"' and a1.require_guest_phone_verification is True
    assert a2.price == 85.0 and a2.bedrooms is None and a2.host_name == "line\nbreak" and a2.number_of_reviews == 1000
    assert a3.city == "Portland " and a3.price is None and a3.host_name == "  " and a3.require_guest_phone_verification is None
    assert a4.price is None and a4.bedrooms == 4 and a4.number_of_reviews == 3000000000 and a4.city is None
    assert got[("b.csv", 2)].host_name == "Bo" and got[("b.csv", 1)].accommodates == 2
    assert [got[("cols.json", n)].id for n in (1, 2, 3)] == [30, 31, 32]
    assert got[("7listings.json", 1)].price == 99.5 and got[("7listings.json", 2)].price == 15.0


def test_file_report_flags_skipped_and_failed(spark, odd_files):
    report = {r.path.rsplit("/", 1)[1]: r for r in L.import_file_report(odd_files).collect()}
    assert report["a.csv"].status == "imported" and report["a.csv"].rows == 4
    assert report["header_only.csv"].status == "failed" and report["header_only.csv"].rows == 0
    assert report["empty.csv"].status == "failed"
    assert report["_manifest.json"].status == "failed" and report["_manifest.json"].rows == 0
    for skipped in ("c.CSV", "d.csv.gz", "notes.txt", "old.csv"):
        assert report[skipped].status == "skipped" and report[skipped].rows is None
    assert report["d.csv.gz"].extension == ".gz" and report["c.CSV"].kind == "unsupported"
    assert report["old.csv"].direct is False and report["old.csv"].folder_rows is None
    assert report["notes.txt"].folder_rows == 4 + 2 + 2 + 3


def test_rejected_cells_are_the_non_empty_nulls(spark, odd_files):
    got = {(r.source_path.rsplit("/", 1)[1], r.record_no, r.column_name): r.raw for r in L.rejected_numeric_cells(odd_files).collect()}
    assert got[("a.csv", 2, "bedrooms")] == "2.5"
    assert got[("a.csv", 3, "price")] == "NaN"
    assert got[("a.csv", 3, "require_guest_phone_verification")] == "x"
    assert got[("a.csv", 3, "number_of_reviews")] == " "
    assert got[("a.csv", 4, "price")] == "$$5"
    assert got[("b.csv", 1, "price")] == "$abc"
    assert ("a.csv", 3, "bedrooms") not in got


def test_headers_and_types(spark, odd_files):
    heads = {r.path.rsplit("/", 1)[1]: r for r in L.csv_file_headers(odd_files).collect()}
    assert heads["b.csv"].has_bom and heads["b.csv"].columns[0] == "host_name" and heads["b.csv"].n_records == 2
    assert heads["empty.csv"].columns == [] and heads["empty.csv"].n_records == 0
    assert heads["a.csv"].header_group == heads["header_only.csv"].header_group
    types = {r.column_name: r for r in L.infer_cell_types(odd_files).collect()}
    assert types["id"].inferred_type == "bigint" and types["id"].n_files == 3
    assert types["price"].inferred_type == "string"
    assert types["accommodates"].inferred_type == "bigint" and types["accommodates"].n_cells == 2


def test_json_documents_and_record_files(spark, odd_files):
    docs = {r.path.rsplit("/", 1)[1]: r for r in L.import_json_documents(odd_files).collect()}
    assert (docs["7listings.json"].kind, docs["7listings.json"].n_elements) == ("array", 2)
    assert (docs["_manifest.json"].kind, docs["_manifest.json"].n_fields) == ("object", 1)
    recs = L.load_json_records(odd_files).collect()
    assert [(r.entity, r.record_no, r.id) for r in recs] == [("listings", 1, 20), ("listings", 2, 21)]
    assert [r.n_fields for r in recs] == [4, 2]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("entity,kinds", [("listings", LISTING_KINDS), ("reviews", REVIEW_KINDS)])
def test_sample_tables_import_like_plain_python(spark, data_dir, scale, entity, kinds):
    files = spark.read.parquet(f"{data_dir}/{scale}/import_files.parquet")
    pairs = [(r.path, bytes(r.content)) for r in files.select("path", "content").collect()]
    cols = ["source_path", "record_no"] + [c for c, _ in kinds]
    assert _rows(L.import_records(files, entity), cols) == _expected(pairs, entity, kinds)


def test_brute_rules_agree_on_fixture_cells():
    assert typed("$1,200.00", "double") == 1200.0
    assert typed("02134", "double") == 2134.0
    assert typed("12d", "double") is None and typed("95%", "double") is None
    assert records("x/listings/a.csv", b"") == []


def _listing(spark, rows):
    return spark.createDataFrame([(p, bytearray(c.encode("utf-8"))) for p, c in rows], "path string, content binary")


def test_folder_import_fails_on_missing_or_empty_folders(spark, tmp_path):
    no_folder = _listing(spark, [("file:/landing/b2/reviews/r.csv", "listing_id,id\n1,2\n")])
    with pytest.raises(FileNotFoundError):
        L.import_folder(spark, no_folder, "listings", str(tmp_path / "t1"))
    empty = _listing(spark, [("file:/landing/b2/listings/h.csv", HEADER_A), ("file:/landing/b3/listings/a.csv", CSV_A)])
    with pytest.raises(ValueError, match="b2/listings"):
        L.import_folder(spark, empty, "listings", str(tmp_path / "t2"))


def test_reimport_appends_the_same_rows_again(spark, odd_files, tmp_path):
    table = str(tmp_path / "listings")
    first = L.import_folder(spark, odd_files, "listings", table).records.count()
    L.import_folder(spark, odd_files, "listings", table)
    stored = spark.read.option("mergeSchema", "true").parquet(table)
    assert stored.count() == 2 * first
    assert dict(stored.dtypes)["price"] == "double" and dict(stored.dtypes)["source_file"] == "string"


def test_rejected_review_cells_include_dates(spark, odd_files):
    got = {(r.record_no, r.column_name): r.raw for r in L.rejected_numeric_cells(odd_files, "reviews", dates=True).collect()}
    assert got == {(1, "date"): "2019-02-30"}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("entity,kinds", [("listings", LISTING_KINDS), ("reviews", REVIEW_KINDS)])
def test_rejected_cells_like_plain_python(spark, data_dir, scale, entity, kinds):
    files = spark.read.parquet(f"{data_dir}/{scale}/import_files.parquet")
    pairs = [(r.path, bytes(r.content)) for r in files.select("path", "content").collect()]
    want = set()
    for path, content in pairs:
        if not importable(path, entity):
            continue
        for no, cells in records(path, content):
            for column, kind in kinds:
                raw = cells.get(column)
                if kind != "string" and raw not in (None, "") and typed(raw, kind) is None:
                    want.add((path, no, column, raw))
    got = {tuple(r) for r in L.rejected_numeric_cells(files, entity, dates=True).collect()}
    assert got == want


def test_folder_totals(spark, odd_files):
    rows = {r.folder.rsplit("/", 2)[-2] + "/" + r.entity: r for r in L.import_folder_totals(odd_files).collect()}
    listings = rows["b1/listings"]
    # archive/old.csv sits in a subfolder, so it belongs to no listings folder.
    assert (listings.n_imported, listings.n_failed, listings.n_skipped, listings.rows, listings.ok) == (4, 3, 3, 11, True)
    reviews = rows["b1/reviews"]
    assert (reviews.n_imported, reviews.rows, reviews.ok) == (1, 2, True)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_csv_split_agrees_with_duckdb_reader(spark, data_dir, scale, tmp_path):
    import duckdb

    files = spark.read.parquet(f"{data_dir}/{scale}/import_files.parquet")
    csvs = [r for r in files.select("path", "content").collect() if r.path.endswith(".csv") and r.content]
    parsed = L.csv_records(files.where(files.path.endswith(".csv")))
    got = {}
    for r in parsed.where("record_no > 0").collect():
        got.setdefault(r.source_path, []).append((r.record_no, [c if c != "" else None for c in r.cells]))
    con = duckdb.connect()
    for i, r in enumerate(csvs):
        local = tmp_path / f"f{i}.csv"
        local.write_bytes(bytes(r.content))
        dq = chr(34)
        options = f"header=true, all_varchar=true, quote='{dq}', escape='{dq}', delim=',', strict_mode=false, null_padding=true, parallel=false"
        rows = con.execute(f"SELECT * FROM read_csv('{local}', {options})").fetchall()
        mine = [cells for _, cells in sorted(got.get(r.path, []))]
        assert len(mine) == len(rows), r.path
        for a, b in zip(mine, rows):
            assert a[: len(b)] == [None if v in ("",) else v for v in b][: len(a)], r.path


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_csv_headers_like_plain_python(spark, data_dir, scale):
    import csv
    import io

    files = spark.read.parquet(f"{data_dir}/{scale}/import_files.parquet")
    heads = {}
    for r in files.collect():
        if r.path.endswith(".csv"):
            recs = [x for x in csv.reader(io.StringIO(bytes(r.content).decode("utf-8-sig"), newline="")) if x]
            heads[r.path] = (bytes(r.content[:3]) == b"\xef\xbb\xbf", recs[0] if recs else [], max(len(recs) - 1, 0))
    first = {}
    for path in sorted(heads):
        first.setdefault(tuple(heads[path][1]), path)
    order = sorted(first.values())
    want = {p: (*v, order.index(first[tuple(v[1])]) + 1) for p, v in heads.items()}
    got = {r.path: (r.has_bom, r.columns, r.n_records, r.header_group) for r in L.csv_file_headers(files).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_inferred_types_like_plain_python(spark, data_dir, scale):
    import csv
    import io

    files = spark.read.parquet(f"{data_dir}/{scale}/import_files.parquet")
    stats, n_files = {}, {}
    for r in files.collect():
        if not (importable(r.path, "listings") and r.path.endswith(".csv")):
            continue
        recs = [x for x in csv.reader(io.StringIO(bytes(r.content).decode("utf-8-sig"), newline="")) if x]
        if not recs:
            continue
        header = recs[0]
        for name in set(header):
            n_files[name] = n_files.get(name, 0) + 1
            stats.setdefault(name, [0, 0, 0])
        for rec in recs[1:]:
            for name, cell in zip(header, rec):
                if cell.strip(" ") == "" or cell.strip(" ").lower() == "nan":
                    continue
                s = stats[name]
                s[0] += 1
                s[1] += typed(cell, "bigint") is None
                s[2] += typed(cell, "double") is None
    def kind(n, not_whole, not_number):
        return "string" if n == 0 else "bigint" if not_whole == 0 else "double" if not_number == 0 else "string"
    want = {c: (kind(*s), s[0], n_files[c]) for c, s in stats.items()}
    got = {r.column_name: (r.inferred_type, r.n_cells, r.n_files) for r in L.infer_cell_types(files).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_json_reports_like_plain_python(spark, data_dir, scale):
    import re

    files = spark.read.parquet(f"{data_dir}/{scale}/import_files.parquet")
    pairs = [(r.path, bytes(r.content)) for r in files.select("path", "content").collect()]
    shapes, recs = {}, set()
    for path, content in pairs:
        if not path.endswith(".json"):
            continue
        try:
            doc = json.loads(content.decode("utf-8-sig"))
        except ValueError:
            doc = None
        if isinstance(doc, dict):
            shapes[path] = ("object", len(doc), None)
        elif isinstance(doc, list):
            shapes[path] = ("array", None, len(doc))
        else:
            shapes[path] = ("invalid", None, None)
        m = re.search(r"/[0-9]+(listings|reviews)\.json$", path)
        if m:
            for no, cells in records(path, content):
                n = sum(v is not None for v in cells.values())
                recs.add((path, m.group(1), no, typed(cells.get("id"), "bigint"), typed(cells.get("listing_id"), "bigint"), n))
    got = {r.path: (r.kind, r.n_fields, r.n_elements) for r in L.import_json_documents(files).collect()}
    assert got == shapes
    got = {(r.path, r.entity, r.record_no, r.id, r.listing_id, r.n_fields) for r in L.load_json_records(files).collect()}
    assert got == recs


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_file_report_like_plain_python(spark, data_dir, scale):
    import re

    files = spark.read.parquet(f"{data_dir}/{scale}/import_files.parquet")
    pairs = [(r.path, bytes(r.content)) for r in files.select("path", "content").collect()]
    per_file = {}
    for path, content in pairs:
        folder, _, name = path.rpartition("/")
        m = re.search(r"(\.[A-Za-z]+)$", name)
        ext = m.group(1) if m else None
        kind = {".csv": "csv", ".json": "json"}.get(ext, "unsupported")
        direct = folder.endswith("/listings") or folder.endswith("/reviews")
        rows = len(records(path, content)) if direct and kind != "unsupported" else None
        status = "skipped" if rows is None else "imported" if rows > 0 else "failed"
        per_file[path] = [folder, ext, kind, direct, rows, status]
    totals = {}
    for folder, *_, rows, _status in per_file.values():
        totals[folder] = totals.get(folder, 0) + (rows or 0)
    want = {p: (e, k, d, r, s, totals[f] if d else None) for p, (f, e, k, d, r, s) in per_file.items()}
    got = {r.path: (r.extension, r.kind, r.direct, r.rows, r.status, r.folder_rows) for r in L.import_file_report(files).collect()}
    assert got == want


def test_appended_listings_like_plain_python(spark, data_dir, tmp_path):
    from collections import Counter

    from staylens.plans.imports import append_imported_listings

    root = f"{data_dir}/sf0.01"
    listings = spark.read.parquet(f"{root}/listings.parquet")
    files = spark.read.parquet(f"{root}/import_files.parquet")
    got = append_imported_listings(spark, listings, files, str(tmp_path / "listings"))
    kinds = {f.name: f.dataType.simpleString() for f in listings.schema.fields}
    want = [tuple(norm(v) for v in r) for r in listings.collect()]
    for path, content in [(r.path, bytes(r.content)) for r in files.select("path", "content").collect()]:
        if not importable(path, "listings"):
            continue
        for _, cells in records(path, content):
            row = []
            for column, kind in kinds.items():
                if column == "source_file":
                    row.append(path)
                elif kind.startswith("array"):
                    row.append(None)
                else:
                    row.append(norm(typed(cells.get(column), kind)))
            want.append(tuple(row))
    assert got.columns == listings.columns
    assert Counter(tuple(norm(v) for v in r) for r in got.collect()) == Counter(want)
