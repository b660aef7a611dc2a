"""JSON landing files whose numbers, keys and nesting an import must keep.  All files are made up for the tests."""

import pytest

from staylens.plans import imports
from staylens.sources import landing as L

LISTINGS = "file:/landing/b/listings/"
FILES = {
    LISTINGS + "1listings.json": '[{"id": 1, "zipcode": 97209.10, "price": 2.50}, 7, {"id": 1.0, "price": "x2.50", "id": 2}, {"id": 3e0, "bedrooms": 1.50}]',
    LISTINGS + "cols.json": '{"id": {"10": 12, "9": 11, "x": 13}, "amenities": {"9": ["a", 1.0, {"b": null}]}, "zipcode": {"9": " "}}',
    LISTINGS + "repeated.json": '﻿{"a": 1, "a": 2}',
    LISTINGS + "mixed.json": '{"id": {"0": 5}, "note": "no column"}',
    LISTINGS + "cut.json": '[{"id": 1}',
    LISTINGS + "nan.json": '[{"id": 8, "price": NaN}]',
    LISTINGS + "deep.json": "[" * 100_000,
    LISTINGS + "word.json": '"text"',
    LISTINGS + "none.json": "",
}


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame([(p, bytearray(c.encode())) for p, c in FILES.items()], "path string, content binary")


def test_records_keep_the_text_of_their_values(files):
    found = {(r.source_path.rsplit("/", 1)[1], r.record_no): r.fields for r in L.json_records(files).collect()}
    assert found == {
        ("1listings.json", 1): {"id": "1", "zipcode": "97209.10", "price": "2.50"},
        ("1listings.json", 3): {"id": "2", "price": "x2.50"},
        ("1listings.json", 4): {"id": "3e0", "bedrooms": "1.50"},
        ("cols.json", 1): {"id": "11", "amenities": '["a",1.0,{"b":null}]', "zipcode": " "},
        ("cols.json", 2): {"id": "12"},
        ("cols.json", 3): {"id": "13"},
        ("nan.json", 1): {"id": "8", "price": "NaN"},
    }


def test_typed_and_rejected_cells(files):
    typed = {(r.source_path.rsplit("/", 1)[1], r.record_no): r for r in L.import_records(files, "listings").collect()}
    assert typed["1listings.json", 1].zipcode == "97209.10" and typed["1listings.json", 1].price == 2.5
    assert typed["1listings.json", 4].id == 3 and typed["nan.json", 1].price is None
    rejected = {(r.source_path.rsplit("/", 1)[1], r.record_no, r.column_name, r.raw) for r in L.rejected_numeric_cells(files).collect()}
    assert rejected == {("1listings.json", 3, "price", "x2.50"), ("1listings.json", 4, "bedrooms", "1.50"), ("nan.json", 1, "price", "NaN")}


def test_document_shapes(files):
    found = {r.path.removeprefix(LISTINGS): (r.kind, r.n_fields, r.n_elements) for r in L.import_json_documents(files).collect()}
    assert found == {
        "1listings.json": ("array", None, 4), "cols.json": ("object", 3, None), "repeated.json": ("object", 1, None),
        "mixed.json": ("object", 2, None), "nan.json": ("array", None, 1),
    } | {name: ("invalid", None, None) for name in ("cut.json", "deep.json", "word.json", "none.json")}


def test_jobs_store_documents_and_records(spark, files, tmp_path, monkeypatch):
    files.write.parquet(f"{tmp_path}/import_files.parquet")
    monkeypatch.setattr(imports, "fresh_location", lambda _, label: f"{tmp_path}/{label}")
    assert imports.import_json_documents_job(spark, str(tmp_path)).count() == len(FILES)
    stored = {r.path.removeprefix(LISTINGS): r.document for r in spark.read.parquet(f"{tmp_path}/json_documents").collect()}
    assert stored["repeated.json"] == '{"a":2}' and set(stored) == {"repeated.json", "cols.json", "mixed.json"}
    assert imports.load_json_records_job(spark, str(tmp_path)).count() == 3
    listings = spark.read.parquet(f"{tmp_path}/listings")
    assert sorted(r.id for r in listings.collect()) == [1, 2, 3] and spark.read.parquet(f"{tmp_path}/reviews").count() == 0
