"""Merging review files into stored reviews, against a plain merge, over one run and over several."""

import datetime

import pytest

from brute_import import import_rows
from staylens.plans.imports import merge_imported_reviews_job
from staylens.sources import landing as L
from staylens.sources.merge import COLUMNS, merge_reviews
from staylens.sources.versions import read_version, write_version

KINDS = [(c, t.simpleString()) for c, t in L.REVIEW_COLUMNS]


def plain_merge(reviews, files):
    """``{id: row}`` of the merged reviews, and the number of records set aside."""
    merged, order, aside = {r["id"]: tuple(r[c] for c in COLUMNS) for r in reviews}, {}, 0
    for f in files:
        for path, no, *cells in import_rows([(f["path"], f["content"])], "reviews", KINDS):
            row = dict(zip([c for c, _ in KINDS], cells)) | {"source_file": path}
            if row["id"] is None or row["listing_id"] is None:
                aside += 1
            elif order.get(row["id"]) is None or order[row["id"]] < (f["modification_time"], path.encode(), no):
                order[row["id"]] = (f["modification_time"], path.encode(), no)
                merged[row["id"]] = tuple(row[c] for c in COLUMNS)
    return merged, aside


def rows(df):
    found = [tuple(r[c] for c in COLUMNS) for r in df.collect()]
    assert len({r[1] for r in found}) == len(found)
    return {r[1]: r for r in found}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_sample_tables_merge_like_plain_python(spark, data_dir, scale, tmp_path):
    root = f"{data_dir}/{scale}"
    files = spark.read.parquet(f"{root}/import_files.parquet")
    expected, aside = plain_merge(spark.read.parquet(f"{root}/reviews.parquet").collect(), files.collect())
    assert rows(merge_imported_reviews_job(spark, root, str(tmp_path))) == expected
    assert rows(merge_imported_reviews_job(spark, root, str(tmp_path))) == expected  # the second run continues the table
    assert read_version(spark, f"{tmp_path}/quarantine").count() == aside


HEAD = "listing_id,id,date,reviewer_id,reviewer_name,comments\n"
# Made-up review files: later files replace reviews, also by empty cells; some records lack an id or a listing.
FILES = [
    (1, "a.csv", "1,10,2019-01-01,5,Al,first\n1,11,2019-01-02,6,Bo,gone\n,12,2019-01-02,6,Bo,no listing\n1,20,,,,twice\n1,20,,,,twice b\n"),
    (2, "b.csv", '1,11,,,,\n2,13,2019-03-01,7,Cy,"two\nlines"\n3,,2019-01-01,1,X,no id\n'),
    (2, "c.csv", "4,13,2019-04-01,8,Di,same time but a later path\n"),
    (3, "B.csv", "1,1,2020-01-01,9,Ed,known before\n"),
]


def test_runs_in_any_order_equal_one_run(spark, tmp_path):
    listed = [
        (f"file:/landing/x/reviews/{name}", datetime.datetime(2020, 1, day), len(text), bytearray((HEAD + text).encode())) for day, name, text in FILES
    ]
    files = spark.createDataFrame(listed, "path string, modification_time timestamp, length long, content binary")
    stored = [(1, 1, None, 3, "Old", "old", "s"), (1, 2, None, 3, "Kept ", None, "s"), (1, 2, None, 3, "Kept ", None, "s")]
    seed = spark.createDataFrame(stored, L.REVIEWS_TABLE_SCHEMA)
    expected, aside = plain_merge(seed.collect(), files.collect())
    assert expected[11][2:6] == (None,) * 4 and expected[13][0] == 4 and expected[20][5] == "twice b" and expected[1][4] == "Ed"
    assert rows(merge_reviews(spark, files, f"{tmp_path}/once", seed).reviews) == expected
    for label, order in (("forward", [0, 1, 2, 3, 3]), ("back", [3, 2, 1, 0])):
        for i in order:
            result = merge_reviews(spark, files.where(files.path == listed[i][0]), f"{tmp_path}/{label}", seed)
        assert rows(result.reviews) == expected and result.quarantine.count() == aside == 2


def test_unfinished_versions_do_not_count(spark, tmp_path):
    assert read_version(spark, f"{tmp_path}/t") is None
    write_version(spark.range(3), f"{tmp_path}/t")
    (tmp_path / "t" / "version=2").mkdir()  # as a run leaves it that died while writing
    assert read_version(spark, f"{tmp_path}/t").count() == 3
    write_version(spark.range(5), f"{tmp_path}/t")
    assert read_version(spark, f"{tmp_path}/t").count() == 5 and (tmp_path / "t" / "version=3").exists()
