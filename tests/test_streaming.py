"""Streaming jobs end equal to their batch questions, also when stopped and restarted between files."""

import shutil
import tempfile
from pathlib import Path

import pytest

from compare import assert_same_dataframes, norm
from staylens.plans import rentals as R
from staylens.plans import timing as T
from staylens.sources import landing as L
from staylens.streaming import jobs as S


def _sorted(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def split_tables(spark, data_dir):
    """The sf0.01 reviews and timing samples written as several files each, to arrive one by one."""
    src = Path(tempfile.mkdtemp(prefix="stream-src-"))
    for name, parts in (("reviews", 4), ("timing_samples", 3)):
        df = spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
        df.repartition(parts).write.parquet(str(src / "all" / f"{name}.parquet"))
    return src


def _arrive(src: Path, name: str, label: str, upto: int) -> str:
    """A landing folder holding the first ``upto`` files of a split table."""
    landing = src / f"landing-{label}"
    target = landing / f"{name}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    files = sorted((src / "all" / f"{name}.parquet").glob("part-*.parquet"))
    for f in files[:upto]:
        if not (target / f.name).exists():
            shutil.copy(f, target / f.name)
    return str(landing)


@pytest.mark.parametrize(
    "name,aggregate,keys,batch",
    [
        ("reviews", S.reviewer_counts, ["reviewer_id"], R.reviews_per_reviewer),
        ("reviews", S.latest_reviews, ["listing_id"], R.latest_review_all_listings),
        ("timing_samples", S.timing_means, ["query", "phase", "platform"], T.timing_mean),
    ],
)
def test_restarted_stream_equals_batch(spark, split_tables, name, aggregate, keys, batch):
    location = tempfile.mkdtemp(prefix="stream-state-")
    for upto in (1, 2, 2, 10):
        # Files arrive between runs; each run resumes from the checkpoint.
        root = _arrive(split_tables, name, aggregate.__name__, upto)
        result = S.keep_current(spark, S.table_stream(spark, root, name), aggregate, keys, location)
    expected = batch(spark.read.parquet(str(split_tables / "all" / f"{name}.parquet")))
    assert_same_dataframes(result, expected)
    # Reading the whole change log, without the snapshots, gives the same rows.
    assert list(Path(location, "snapshots").glob("upto=*"))
    assert_same_dataframes(S.current_rows(spark, f"{location}/result", keys, result.schema), expected)


def test_stream_import_equals_batch_import(spark, data_dir):
    root = f"{data_dir}/odd"
    location = tempfile.mkdtemp(prefix="stream-import-")
    first = S.import_listing_files(spark, S.table_stream(spark, root, "import_files"), location)
    again = S.import_listing_files(spark, S.table_stream(spark, root, "import_files"), location)
    expected = L.import_records(spark.read.parquet(f"{root}/import_files.parquet"), "listings")
    assert _sorted(first) == _sorted(expected) == _sorted(again)


def test_stream_import_resumes_as_files_land(spark, data_dir):
    src = Path(tempfile.mkdtemp(prefix="landing-src-"))
    files = spark.read.parquet(f"{data_dir}/sf0.01/import_files.parquet")
    files.repartition(3, "path").write.parquet(str(src / "all" / "import_files.parquet"))
    location = tempfile.mkdtemp(prefix="stream-import-state-")
    for upto in (1, 2, 3, 3):
        # Landing files arrive between runs; each run resumes from the checkpoint.
        root = _arrive(src, "import_files", "import", upto)
        result = S.import_listing_files(spark, S.table_stream(spark, root, "import_files"), location)
    expected = L.import_records(files, "listings")
    assert _sorted(result) == _sorted(expected)
