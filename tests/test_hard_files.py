"""Landing files that are valid but awkward, hot keys in written layouts, and table names.  All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from staylens.functions.cells import typed_cell
from staylens.plans.rentals import open_table, zipcode_value
from staylens.sources import landing as L
from staylens.sources.sinks import write_bucketed, write_partitioned, write_range_sorted


def landed(spark, *files):
    rows = [(f"file:/landing/b/listings/{name}", bytearray(data), len(data)) for name, data in files]
    return spark.createDataFrame(rows, "path string, content binary, length long")


def test_a_very_long_cell_and_headers_that_differ_in_case(spark, tmp_path):
    long = "x" * 200_000
    files = landed(spark, ("a.csv", f"id,name,price,Price,beds2,Beds2\n1,{long},5,6,7,8\n".encode()))
    L.import_folder(spark, files, "listings", str(tmp_path / "t"))
    row = spark.read.parquet(str(tmp_path / "t")).first().asDict()
    assert len(row["name"]) == 200_000 and row["price"] == 5.0
    assert row["other_cells"] == {"Price": "6", "beds2": "7", "Beds2": "8"}


def test_cells_without_a_column_of_their_own_are_kept(spark, tmp_path):
    csv = b"pool,id,pool,amenities,source_file\nyes,1,no,\"{TV,Wifi}\",x\n,2\n"
    files = landed(spark, ("a.csv", csv), ("b.json", b'[{"id": 3, "Pool": "big", "spa": null, "bar": ""}]'))
    L.import_folder(spark, files, "listings", str(tmp_path / "t"))
    rows = {r.id: r for r in spark.read.parquet(str(tmp_path / "t")).collect()}
    assert {i: r.other_cells for i, r in rows.items()} == {
        1: {"pool": "yes", "amenities": "{TV,Wifi}", "source_file": "x"}, 2: {}, 3: {"Pool": "big"}
    }
    assert rows[1].source_file.endswith("a.csv") and rows[1].amenities is None


def test_json_with_bad_bytes_and_repeated_keys(spark):
    bad = b'[{"id": 1, "name": "caf\xe9"}]\n'
    twice = b'{"id": {"0": 2}, "price": {"0": 3}, "price": {"0": 4}}'
    rows = L.import_records(landed(spark, ("a.json", bad), ("b.json", twice)), "listings").orderBy("id").collect()
    assert [(r.id, r.price) for r in rows] == [(1, None), (2, 4.0)]


@pytest.mark.parametrize("text, kind", [('{"a": 1}\n', "object"), ("\n\t [1, 2] \r\n", "array"), ("nope\n", "invalid")])
def test_white_space_around_a_json_document(spark, text, kind):
    assert L.import_json_documents(landed(spark, ("a.json", text.encode()))).first().kind == kind


def test_a_line_break_after_a_number_or_date_makes_it_text(spark):
    cell = spark.createDataFrame([("12\n", "2019-01-01\n", "97205\n")], "n string, d string, z string")
    kinds = {f.name: f.dataType for f in spark.createDataFrame([], "n int, x double, d date").schema}
    row = cell.select(typed_cell(F.col("n"), kinds["n"]), typed_cell(F.col("n"), kinds["x"]), typed_cell(F.col("d"), kinds["d"]), zipcode_value(F.col("z"))).first()
    assert list(row) == [None] * 4


def test_hot_values_span_many_files_in_order(spark, tmp_path):
    df = spark.range(20_000).select(F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(7).alias("k"), "id")
    write_range_sorted(df, "k", str(tmp_path / "r"), partitions=6)
    back = spark.read.parquet(str(tmp_path / "r")).groupBy(F.input_file_name().alias("f")).agg(F.count("*").alias("n"), F.min("k").alias("low"), F.max("k").alias("high"))
    files = sorted(back.collect(), key=lambda r: r.f)
    assert len(files) == 6 and max(r.n for r in files) < 6_000 and sum(r.n for r in files) == 20_000
    assert all(a.low >= b.high for a, b in zip(files, files[1:]))
    table = write_bucketed(spark, df, "k", str(tmp_path / "b"), buckets=10)
    sizes = [r["count"] for r in table.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 2_000
    write_partitioned(df.select((F.col("k") % 5).alias("k"), "id"), "k", str(tmp_path / "p"))
    assert spark.read.parquet(str(tmp_path / "p")).count() == 20_000


def test_wildcards_name_no_table(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "rooms.parquet"))
    assert open_table(spark, "rooms", str(tmp_path)).count() == 2
    assert open_table(spark, "room?", str(tmp_path)) is None and open_table(spark, "*", str(tmp_path)) is None
