"""Queries that render playlists and write them as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.functions.playlist_xml import (
    DEFAULT_XML_OPTIONS,
    RECORD_KEYS,
    XmlOptions,
)
from tracklake.operators import documents
from tracklake.operators.importing.snapshots import SnapshotBatch, ImportOrder
from tracklake.plans.exports import Export, export_requests, export_view
from tracklake.plans.imports import import_batch, import_rows
from tracklake.plans.refresh import PlaylistList, refresh_playlists, run_cycle
from tracklake.plans.user_playlists import export_definitions
from tracklake.queries.charts import (
    MONTHLY_CHART_SQL,
    YEARLY_CHART_SQL,
    chart_sql,
    monthly_chart,
    yearly_chart,
)
from tracklake.queries.export_sql import (
    RECORD_SQL,
    playlist_request_ctes_sql,
    m3u_sql,
    xml_sql,
)
from tracklake.queries.import_sql import imported_sql
from tracklake.queries.playlists import middle_played_sql, most_played_sql
from tracklake.queries.workspace import RULES, working_copy
from tracklake.sources.scratch import ScratchSpace, new_scratch_folder
from tracklake.sources.tables import read_table, read_tables


def _export_requested(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    options: XmlOptions = DEFAULT_XML_OPTIONS,
    only_format: str | None = None,
    keep_in: ScratchSpace | None = None,
) -> Export:
    tables = read_tables(spark, data_dir)
    return export_requests(
        tables["export_requests"],
        tables["playlist_rows"],
        tables.staged_tracks,
        _folder(spark, out_dir),
        options,
        only_format,
        keep_in,
    )


def _folder(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_scratch_folder(spark, "playlists").uri


def export_playlists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every requested playlist as an M3U or XML file, and return the manifest."""
    return _export_requested(spark, data_dir, out_dir).manifest.select(
        "request_id", "library_id", "file_format", "status", "file_name", "entries"
    )


_M3U_REQUESTS = "(FROM export_requests WHERE coalesce(file_format, 'M3U') = 'M3U')"
_XML_REQUESTS = "(FROM export_requests WHERE file_format = 'XML')"


def _manifest_sql(staging_table: str) -> str:
    """Build the export manifest SQL, with a ``content`` column representing each file's contents."""
    return rf"""
    WITH rendered AS (
        SELECT request_id, '.m3u8' AS ending, entries, document AS content
        FROM ({m3u_sql(_M3U_REQUESTS, "playlist_rows", staging_table)}) WHERE document IS NOT NULL
        UNION ALL
        SELECT request_id, '.xml', entries, records::VARCHAR
        FROM ({xml_sql(_XML_REQUESTS, "playlist_rows", staging_table)}) WHERE renders),
    on_a_local_disk AS (
        SELECT request_id, ending, entries, content,
               replace(replace(replace(playlist_name, '%', '%25'), '/', '%2F'), '\', '%5C')
                   || ending AS file_name
        FROM export_requests JOIN rendered USING (request_id)
        WHERE strlen(file_name) <= 255 AND NOT contains(file_name, chr(0)))
    SELECT request_id, library_id, coalesce(file_format, 'M3U') AS file_format,
           CASE WHEN file_format NOT IN ('M3U', 'XML') THEN 'unsupported_format'
                WHEN ending IS NULL THEN 'failed'
                WHEN request_id < max(request_id) OVER (
                    PARTITION BY library_id, playlist_name, ending) THEN 'superseded'
                ELSE 'written' END AS status,
           file_name, entries, content
    FROM export_requests LEFT JOIN on_a_local_disk USING (request_id)"""


EXPORT_PLAYLISTS_SQL = (
    f"SELECT * EXCLUDE (content) FROM ({_manifest_sql('staged_tracks')})"
)


def export_changed_playlists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all requested playlists before and after an import, and return the second manifest.

    Only the M3U and XML files that the import has changed are ``rewritten``.
    """
    tables = read_tables(spark, data_dir)
    export_dir = _folder(spark, out_dir)
    export_inputs = (tables["export_requests"], tables["playlist_rows"])
    export_requests(*export_inputs, tables.staged_tracks, export_dir)
    warehouse = working_copy(spark, data_dir)
    import_rows(warehouse, tables["snapshot_tracks"], ImportOrder.NEWEST, RULES)
    export = export_requests(
        *export_inputs, warehouse.tables().staged_tracks, export_dir, only_changed=True
    )
    return export.manifest.select(
        "request_id",
        "library_id",
        "file_format",
        "status",
        "file_name",
        "entries",
        "rewritten",
    )


EXPORT_CHANGED_PLAYLISTS_SQL = f"""
WITH {imported_sql()}
SELECT later.* EXCLUDE (content),
       if(later.status = 'written', later.content IS DISTINCT FROM earlier.content, NULL)
           AS rewritten
FROM ({_manifest_sql("staging")}) later
LEFT JOIN (FROM ({_manifest_sql("staged_tracks")}) WHERE status = 'written') earlier
    USING (library_id, file_name)
"""


def export_m3u(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the playlists requested as M3U, and return the rendered documents."""
    export = _export_requested(
        spark, data_dir, out_dir, only_format="M3U", keep_in=ScratchSpace(spark)
    )
    return export.documents().select(
        "request_id", "library_id", "playlist_name", "entries", "document"
    )


EXPORT_M3U_SQL = f"""
SELECT request_id, library_id, playlist_name, entries, document
FROM ({m3u_sql(_M3U_REQUESTS, "playlist_rows")})
"""


def export_xml(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: XmlOptions = DEFAULT_XML_OPTIONS,
) -> DataFrame:
    """Write the playlists requested as XML, and return the rendered documents."""
    export = _export_requested(
        spark, data_dir, out_dir, options, "XML", ScratchSpace(spark)
    )
    return export.documents().select(
        "request_id", "library_id", "playlist_name", "entries", "track_ids", "document"
    )


EXPORT_XML_WITHOUT_DOCUMENT_SQL = f"""
SELECT request_id, library_id, playlist_name, entries, track_ids
FROM ({xml_sql(_XML_REQUESTS, "playlist_rows")})
"""


def export_default_playlist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each library's 2019 chart and export it as the M3U playlist ``Top 2019``."""
    yearly_chart(spark, data_dir, 2019)
    tables = read_tables(spark, data_dir)
    export_dir = _folder(spark, out_dir)
    export = export_view(
        tables, "year_2019", "Top 2019", export_dir, keep_in=ScratchSpace(spark)
    )
    return export.documents().select(
        "library_id", "playlist_name", "charted", "entries", "document"
    )


EXPORT_DEFAULT_PLAYLIST_SQL = f"""
WITH {playlist_request_ctes_sql("track", {"Top 2019": YEARLY_CHART_SQL})}
SELECT library_id, playlist_name, charted, entries, document
FROM ({m3u_sql("requests", "listings")})
"""


def export_monthly_chart_xml(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each library's monthly chart and export it as the XML playlist ``January 2019``."""
    monthly_chart(spark, data_dir, 2019, 1)
    tables = read_tables(spark, data_dir)
    export_dir = _folder(spark, out_dir)
    export = export_view(
        tables,
        "jan_2019",
        "January 2019",
        export_dir,
        "XML",
        keep_in=ScratchSpace(spark),
    )
    return export.documents().select(
        "library_id", "playlist_name", "charted", "entries", "track_ids", "document"
    )


EXPORT_MONTHLY_CHART_XML_WITHOUT_DOCUMENT_SQL = f"""
WITH {playlist_request_ctes_sql("track", {"January 2019": MONTHLY_CHART_SQL})}
SELECT library_id, playlist_name, charted, entries, track_ids
FROM ({xml_sql("requests", "listings")})
"""


def export_user_playlists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each valid user-defined view as one M3U file per library, and return the manifest."""
    tables = read_tables(spark, data_dir)
    export = export_definitions(
        tables, tables["view_definitions"], _folder(spark, out_dir)
    )
    return export.manifest.select(
        "library_id", "view_name", "status", "file_name", "charted", "entries"
    )


def scheduled_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run one cycle: import the latest snapshots, then export the seven scheduled playlists."""
    batch = SnapshotBatch.of_rows(read_table(spark, data_dir, "snapshot_tracks"))
    warehouse = working_copy(spark, data_dir)
    export_dir = _folder(spark, out_dir)
    _, export = run_cycle(
        warehouse, batch, export_dir, RULES, keep_in=ScratchSpace(spark)
    )
    return export.documents().select(
        "library_id", "playlist_name", "charted", "entries", "document"
    )


_SCHEDULED_PLAYLISTS_SQL = {
    "Top 500": most_played_sql("tracks"),
    "Middle 500": middle_played_sql("tracks"),
    "Top 2019": chart_sql("linked_plays WHERE year = 2019"),
    "January 2019": chart_sql("linked_plays WHERE year = 2019 AND month = 1"),
    "February 2019": chart_sql("linked_plays WHERE year = 2019 AND month = 2"),
    "March 2019": chart_sql("linked_plays WHERE year = 2019 AND month = 3"),
    "April 2019": chart_sql("linked_plays WHERE year = 2019 AND month = 4"),
}

SCHEDULED_REFRESH_SQL = f"""
WITH {imported_sql()}, {playlist_request_ctes_sql("tracks", _SCHEDULED_PLAYLISTS_SQL)}
SELECT library_id, playlist_name, charted, entries, document
FROM ({m3u_sql("requests", "listings", "staging")})
"""


def refresh_changed_playlists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a full export, an import and an incremental refresh, and return the refresh manifest.

    The refresh reads only the libraries changed by the import, and only files whose ``digest``
    differs are ``rewritten``.
    """
    warehouse = working_copy(spark, data_dir)
    export_dir = _folder(spark, out_dir)
    refresh_playlists(warehouse, export_dir)
    batch = SnapshotBatch.of_rows(read_table(spark, data_dir, "snapshot_tracks"))
    import_run = import_batch(warehouse, batch, ImportOrder.NEWEST, RULES)
    changed_libraries = import_run.changed_libraries(batch.snapshots)
    export = refresh_playlists(
        warehouse, export_dir, PlaylistList(only_changed=True), changed_libraries
    )
    return export.manifest.select(
        "library_id", "playlist_name", "status", "entries", "digest", "rewritten"
    )


REFRESH_CHANGED_PLAYLISTS_SQL = f"""
SELECT library_id, playlist_name, if(later.document IS NULL, 'failed', 'written') AS status,
       later.entries, sha256(later.document) AS digest,
       later.document <> coalesce(earlier.document, '') AS rewritten
FROM (WITH {imported_sql()}, {playlist_request_ctes_sql("imported", _SCHEDULED_PLAYLISTS_SQL)}
      {m3u_sql("requests", "listings", "staging")}) later
LEFT JOIN (WITH snapshot_tracks AS (FROM main.snapshot_tracks LIMIT 0)
           FROM ({SCHEDULED_REFRESH_SQL})) earlier USING (library_id, playlist_name)
"""


def skipped_playlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist entries that an M3U export skips, with the reason for each."""
    tables = read_tables(spark, data_dir)
    return documents.unplayable_entries(tables["playlist_rows"], tables.staged_tracks)


SKIPPED_PLAYLIST_ENTRIES_SQL = """
SELECT p.*, if(s.track_id IS NULL, 'not_staged', 'no_location') AS reason, s.name, s.artist
FROM playlist_rows p
LEFT JOIN staged_tracks s ON s.library_id = p.library_id AND s.persistent_id = p.itunes_id
WHERE s.location IS NULL
"""


def xml_track_records(
    spark: SparkSession, data_dir: str, literal_compilation: bool = False
) -> DataFrame:
    """Return the ordered, sanitized XML field values for each track referenced by a playlist."""
    tables = read_tables(spark, data_dir)
    playlists = tables["playlist_rows"]
    return documents.track_records(playlists, tables.staged_tracks, literal_compilation)


XML_TRACK_RECORDS_SQL = f"""
SELECT library_id, track_id, position::INT AS position, tag_name,
       if(tag_name = 'Compilation', 'boolean', 'string') AS tag_type, tag_value
FROM (SELECT library_id, track_id, unnest(range(1, {len(RECORD_KEYS) + 1})) AS position,
             unnest({list(RECORD_KEYS)}) AS tag_name,
             unnest({RECORD_SQL}) AS tag_value
      FROM staged_tracks s
      SEMI JOIN playlist_rows p ON p.library_id = s.library_id AND p.itunes_id = s.persistent_id)
WHERE tag_value IS NOT NULL
"""
