import plistlib

import pytest

from tests.messy_data import library_xml, track_row
from tests.support import at
from tests.warehouses import write_dumps
from tracklake.cli import main
from tracklake.sources.folders import generate_unique_name


@pytest.fixture
def run(spark, tmp_path):
    def run_cli(*args, **options):
        options |= {
            "schema": f"test_{generate_unique_name()}",
            "location": tmp_path / "warehouse",
        }
        flags = [f"--{key.replace('_', '-')}={value}" for key, value in options.items()]
        return main([*args, *flags])

    return run_cli


def test_ingests_library_files_and_exports_playlists(spark, tmp_path, run):
    library_dir = tmp_path / "inbox" / "library_id=me"
    library_dir.mkdir(parents=True)
    for day in (1, 2):
        tags = {
            "play_date_utc": f"2019-01-0{day} 08:00:00",
            "location": "file:///a.mp3",
        }
        xml_text = library_xml([track_row("A", **tags)], at(f"2019-01-0{day} 12:00:00"))
        (library_dir / f"day {day}.xml").write_text(xml_text)
    (tmp_path / "all.sql").write_text(
        "SELECT library_id, itunes_id, 1 AS row_number FROM track"
    )

    out = tmp_path / "out"
    assert run("save-view", view="mine", sql_file=tmp_path / "all.sql") == 0
    assert run("save-view", view="mine", sql_file=library_dir / "day 1.xml") == 1
    inbox = tmp_path / "inbox"
    assert (
        run("refresh", inbox=inbox, order="by-time", out=out, playlist="My=Mix=mine")
        == 0
    )
    spark.catalog.dropTempView("mine")
    assert run("export", view="mine", name="By name", out=out) == 0
    assert run("export", view="jan_2019", name="Winter", out=out) == 0
    assert (
        run("export", view="all", sql_file=tmp_path / "all.sql", format="XML", out=out)
        == 0
    )
    assert run("audit", out=tmp_path / "audit") == 0
    assert (
        run(
            "repair",
            to_schema=f"test_{generate_unique_name()}",
            to_location=tmp_path / "sound",
        )
        == 0
    )

    files = {path.name: path.read_bytes() for path in (out / "library_id=me").iterdir()}
    assert len(files) == 11
    assert files["My=Mix.m3u8"] == files["By name.m3u8"] == files["January 2019.m3u8"]
    assert files["January 2019.m3u8"] == b"#EXTM3U\n#EXTINF:1,Song - Ana\n/a.mp3\n"
    assert files["Winter.m3u8"] == files["January 2019.m3u8"]
    assert files["February 2019.m3u8"] == b"#EXTM3U\n"
    assert plistlib.loads(files["Top 2019.xml"])["Tracks"]["1"]["Persistent ID"] == "A"


def test_xml_export_preserves_files_for_unchanged_and_dropped_views(
    spark, tmp_path, run
):
    inbox = tmp_path / "inbox"
    out = tmp_path / "out"
    sql_file = tmp_path / "all.sql"
    (inbox / "library_id=me").mkdir(parents=True)
    (inbox / "library_id=me" / "a.xml").write_text(library_xml([track_row("A")]))
    sql_file.write_text("SELECT library_id, itunes_id, 1 AS row_number FROM track")
    playlist_path = out / "library_id=me" / "Mix.xml"
    xml_options = {"format": "XML", "music_folder": "file:///m/"}

    assert run("save-view", view="mine", sql_file=sql_file) == 0
    assert (
        run(
            "refresh",
            "--only-saved",
            inbox=inbox,
            out=out,
            playlist="Mix=mine",
            **xml_options,
        )
        == 0
    )
    inode = playlist_path.stat().st_ino
    parsed = plistlib.loads(playlist_path.read_bytes())
    assert (parsed["Music Folder"], parsed["Tracks"]["1"]["Persistent ID"]) == (
        "file:///m/",
        "A",
    )
    assert (
        run("export", "--only-changed", view="mine", name="Mix", out=out, **xml_options)
        == 0
    )
    assert [run("drop-view", view="mine") for _ in range(2)] == [0, 1]
    assert (
        run(
            "refresh",
            "--only-saved",
            inbox=inbox,
            out=out,
            playlist="Mix=mine",
            **xml_options,
        )
        == 0
    )

    manifest_df = spark.read.parquet(str(out / "reports" / "manifest")).orderBy(
        "export_id"
    )
    outcomes = manifest_df.select("status", "rewritten").collect()
    assert outcomes == [("written", True), ("written", False), ("unknown_view", None)]
    assert playlist_path.stat().st_ino == inode


def test_merges_play_history_from_dumps_and_file_notifications(spark, tmp_path, run):
    inbox, out = tmp_path / "inbox", tmp_path / "out"
    (inbox / "library_id=laptop").mkdir(parents=True)
    for file_id, day in enumerate((2, 1)):
        row = track_row(
            "A", play_date_utc=f"2019-04-0{day} 08:00:00", location="file:///a.mp3"
        )
        filename = f"{file_id}_{10**15}_{10**15}.xml"
        (inbox / "library_id=laptop" / filename).write_text(
            library_xml([row], at(f"2019-04-0{day}"))
        )
    write_dumps(tmp_path, "desktop")

    assert run("migrate", dumps=write_dumps(tmp_path, "laptop")) == 0
    assert run("announce", inbox=inbox) == 0
    assert run("watch", "--notices", "--only-changed", inbox=inbox, out=out) == 0
    assert run("backfill", inbox=inbox) == 0
    assert run("compact", max_small_files=1) == 0
    merged_schema = f"test_{generate_unique_name()}"
    assert (
        run("merge-copies", to_schema=merged_schema, to_location=tmp_path / "merged")
        == 0
    )

    assert [path.parent.name for path in out.glob("*/Top 500.m3u8")] == [
        "library_id=laptop"
    ]
    plays = (
        spark.table(f"{merged_schema}.play")
        .selectExpr("library_id", "day(played_at)")
        .collect()
    )
    assert sorted(plays) == [("desktop", 1), ("desktop", 2), ("desktop", 10)]
