"""Tests for the on-disk size of tables."""

from pathlib import Path
from urllib.parse import urlsplit

from tracklake.sources.folders import generate_unique_name
from tracklake.sources.scratch import ScratchSpace
from tracklake.sources.store import TableSpec, TableStore


def _table_size_bytes(df):
    return sum(Path(urlsplit(file).path).stat().st_size for file in df.inputFiles())


def test_scratch_and_store_tables_compress_better_than_default_codec(spark, tmp_path):
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "'file:///Music/' || id AS location"
    )
    df.write.parquet(f"{tmp_path}/plain")
    baseline_bytes = _table_size_bytes(spark.read.parquet(f"{tmp_path}/plain"))
    specs = [TableSpec("places", "location string")]
    store = TableStore(spark, f"s_{generate_unique_name()}", specs, f"{tmp_path}/store")
    store.load({"places": df})
    with ScratchSpace(spark) as scratch:
        assert (
            max(
                _table_size_bytes(scratch.save(df)),
                _table_size_bytes(store.read("places")),
            )
            < 0.7 * baseline_bytes
        )
