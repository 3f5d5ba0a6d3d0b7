import os
import tracemalloc
from datetime import datetime

import pytest

from tests import brute_force
from tests.support import assert_same_rows, at, read_table_rows
from tracklake.plans.inspect_files import unnest_inbox
from tracklake.queries.staging import library_file_intake


def _plist_xml(tracks, header=""):
    return (
        '<?xml version="1.0" encoding="UTF-8"?>\r\n'
        '<!DOCTYPE plist PUBLIC "-//Example//DTD PLIST 1.0//EN" "http://dtd.example/none.dtd">'
        f"<plist><dict><key>Tracks</key><dict>{tracks}</dict>{header}</dict></plist>"
    )


def _track_xml(body, key="1"):
    return f"<key>{key}</key><dict>{body}</dict>"


NAME_XML = "<key>Name</key><string>x</string>"

# Synthetic test files, intentionally malformed.
UNREADABLE_FILES = {
    "empty": "",
    "not_xml": "upload failed",
    "cut_off": _plist_xml(_track_xml(NAME_XML) + _track_xml(NAME_XML, "2"))[:-30],
    "illegal_character": _plist_xml(_track_xml("<key>Name</key><string>\x01</string>")),
    "no_tracks": "<plist><dict/></plist>",
    "no_dictionary": "<plist><array/></plist>",
    "tracks_in_a_list": "<plist><dict><key>Tracks</key><array/></dict></plist>",
    "track_is_text": _plist_xml("<key>1</key><string>x</string>"),
    "nested_value": _plist_xml(_track_xml("<key>Art</key><data>AA==</data>")),
    "two_spellings": _plist_xml(
        _track_xml(NAME_XML + NAME_XML.replace("Name", "name"))
    ),
    "same_key_twice": _plist_xml(_track_xml(NAME_XML + NAME_XML)),
    "key_without_value": _plist_xml(_track_xml("<key>Name</key>")),
    "bad_number": _plist_xml(_track_xml("<key>Year</key><integer>n/a</integer>")),
    "bad_date": _plist_xml(_track_xml("<key>Date Added</key><date>soon</date>")),
    "own_entities": '<!DOCTYPE plist [<!ENTITY a "b">]><plist><dict/></plist>',
    "unknown_encoding": '<?xml version="1.0" encoding="nope"?><plist/>',
}


def test_converts_values_to_strings_and_reports_malformed_files(spark, tmp_path):
    all_types_xml = (
        "<key>Name</key><string> a &amp; b&#38;\r\nc </string><key>Empty</key><string/>"
        "<key>Year</key><integer>007</integer><key>BPM</key><real>92.5</real>"
        "<key>Loved</key><true/><key>Podcast</key><false/>"
        "<key>Date Added</key><date>2019-03-10T02:30:00Z</date>"
    )
    files = UNREADABLE_FILES | {
        "dated": _plist_xml(
            _track_xml(NAME_XML) + _track_xml(all_types_xml),
            "<key>Date</key><date>2019-05-01T00:00:00Z</date>",
        ),
        "My Library": _plist_xml(_track_xml(NAME_XML, "5")),
        "no_music": _plist_xml(""),
    }
    library_dir = tmp_path / "inbox" / "library_id=007"
    library_dir.mkdir(parents=True)
    for name, text in files.items():
        (library_dir / f"{name}.xml").write_bytes(text.encode())
        os.utime(library_dir / f"{name}.xml", (86_400, 86_400))
    (library_dir / ".still_uploading.xml").touch()
    (library_dir / "notes.txt").touch()

    tags_df = unnest_inbox(spark, str(tmp_path / "inbox"), str(tmp_path / "report"))
    expected_values = {
        "Name": " a & b&\nc ",
        "Empty": "",
        "Year": "7",
        "BPM": "92.5",
        "Loved": "true",
        "Podcast": "false",
        "Date Added": "2019-03-10 02:30:00",
    }
    assert_same_rows(
        tags_df.drop("file_id").collect(),
        [("5", "Name", "007", at("1970-01-02"), "x")]
        + [
            ("1", name, "007", at("2019-05-01"), value)
            for name, value in expected_values.items()
        ],
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert (
        report_df.select("file_id").distinct().count()
        == report_df.count()
        == len(UNREADABLE_FILES)
    )


@pytest.mark.parametrize("folder", ["messy_dir", "data_dir"])
def test_intake_compares_each_file_with_running_watermark(
    spark, as_on_a_cluster, request, folder
):
    folder = request.getfixturevalue(folder)
    files = read_table_rows(folder, "library_files")
    watermarks = {
        row["library_id"]: row["snapshot_at"]
        for row in read_table_rows(folder, "staged_tracks")
    }
    expected = {
        f["file_id"]: (f["library_id"], None, "unreadable", None, None) for f in files
    }
    for library_id, snapshot_at, file_id, rows in brute_force.snapshots_from_files(
        files
    ):
        watermark = watermarks.get(library_id, datetime.min)
        status = (
            "new"
            if snapshot_at > watermark
            else "repeat" if snapshot_at == watermark else "late"
        )
        music_count = sum(map(brute_force.is_music, rows))
        expected[file_id] = (library_id, snapshot_at, status, len(rows), music_count)
        watermarks[library_id] = max(watermark, snapshot_at)
    assert_same_rows(
        library_file_intake(spark, folder).collect(),
        [(file_id, *values) for file_id, values in expected.items()],
    )
