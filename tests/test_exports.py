import hashlib
import plistlib
import random
from types import SimpleNamespace

import pytest
from tests.support import at, create_df
from tracklake.queries.exports import XML_TRACK_RECORDS_SQL, xml_track_records
from tracklake.sources import files


@pytest.mark.parametrize(
    ("root", "expected"),
    {
        "file:/out": [True, False, False, True],
        "hdfs://cluster/out": [True, False, False, False],
        "s3a://bucket/out": [True, True, False, True],
    }.items(),
)
def test_file_name_validation_depends_on_filesystem(spark, monkeypatch, root, expected):
    monkeypatch.setattr(files, "Folder", lambda _, path: SimpleNamespace(uri=path))
    names = [("L", name) for name in ("x" * 255, "é" * 128, "x" * 1020, "a: b")]
    names_df = create_df(spark, "library_id string, file_name string", names)
    assert [
        is_valid
        for (is_valid,) in names_df.select(
            files.is_valid_file_name(spark, root)
        ).collect()
    ] == expected


def test_literal_compilation_treats_non_empty_string_as_true(spark, messy, messy_dir):
    raw_values = {
        (r["library_id"], r["track_id"]): r["compilation"]
        for r in messy["staged_tracks"]
    }
    records_df = xml_track_records(spark, messy_dir, literal_compilation=True)
    flags = records_df.filter("tag_name = 'Compilation'").collect()
    assert {
        (raw_values[row.library_id, row.track_id], row.tag_value) for row in flags
    } == {
        (None, "false"),
        ("", "false"),
        ("false", "true"),
        ("true", "true"),
    }


def test_failed_write_keeps_existing_file_and_removes_temp_file(tmp_path):
    def generate_failing_chunks():
        yield b"half of the new text"
        raise ConnectionError

    (tmp_path / "Mix.m3u8").write_text("old")
    store, folder = files.open_store(f"file:{tmp_path}")
    with pytest.raises(ConnectionError):
        files._write_file(
            store, folder, "Mix.m3u8", generate_failing_chunks(), only_changed=False
        )
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "Mix.m3u8": "old"
    }
