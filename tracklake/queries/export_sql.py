"""Export logic as DuckDB SQL fragments, shared by the export queries' ``*_SQL`` constants."""

from __future__ import annotations

from tracklake.functions.playlist_xml import FREE_TEXT_KEYS, RECORD_KEYS
from tracklake.queries.staging import integer_sql

ILLEGAL_XML_CHARS_SQL = r"'[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]'"
_ENTRY_ORDER_SQL = "ORDER BY row_number NULLS LAST, itunes_id, track_id"

# DuckDB's url_decode fails on invalid UTF-8, so split each location into tokens (complete UTF-8
# sequences, truncated sequences, other escapes and plain text) and decode them individually.
_CONTINUATION_BYTE = "%[89AB][0-9A-F]"
_THREE_BYTE_PREFIX = (
    f"(?:%E0%[AB][0-9A-F]|%ED%[89][0-9A-F]|%E[1-9ABCEF]{_CONTINUATION_BYTE})"
)
_FOUR_BYTE_PREFIX = f"(?:%F0%[9AB][0-9A-F]|%F4%8[0-9A-F]|%F[123]{_CONTINUATION_BYTE})"
_UTF8_CHARACTER = (
    f"%[0-7][0-9A-F]|%(?:C[2-9A-F]|D[0-9A-F]){_CONTINUATION_BYTE}|{_THREE_BYTE_PREFIX}{_CONTINUATION_BYTE}"
    f"|{_FOUR_BYTE_PREFIX}{_CONTINUATION_BYTE}{_CONTINUATION_BYTE}"
)
_TOKEN = f"(?is){_UTF8_CHARACTER}|{_THREE_BYTE_PREFIX}|{_FOUR_BYTE_PREFIX}(?:{_CONTINUATION_BYTE})?|%[0-9A-F]{{2}}|%|[^%]+"
_PATH_SQL = f"""replace(array_to_string([
    CASE WHEN regexp_full_match(token, '(?i){_UTF8_CHARACTER}') THEN url_decode(token)
         WHEN regexp_matches(token, '^%.') THEN chr(65533) ELSE token END
    FOR token IN regexp_extract_all(location, '{_TOKEN}')], ''), 'file://', '')"""


def m3u_sql(requests: str, playlists: str, staging_table: str = "staged_tracks") -> str:
    """Build SQL that adds ``charted``, ``entries`` and ``document`` to each row of ``requests``."""
    return rf"""
    SELECT r.*, coalesce(listed, 0) AS charted, if(broken, NULL, coalesce(n, 0)) AS entries,
           if(broken, NULL, '#EXTM3U' || chr(10) || coalesce(body, '')) AS document
    FROM {requests} r
    LEFT JOIN (SELECT library_id, view_name, count(*) AS listed FROM {playlists} GROUP BY ALL)
        USING (library_id, view_name)
    LEFT JOIN (
        SELECT library_id, view_name, count(*) AS n, bool_or(lines IS NULL) AS broken,
               string_agg(lines, '' {_ENTRY_ORDER_SQL}) AS body
        FROM {playlists}
        JOIN (SELECT library_id, persistent_id AS itunes_id, track_id,
                     '#EXTINF:'
                     || round_even({integer_sql("total_time", "BIGINT")} / 1000, 0)::BIGINT
                     || ',' || regexp_replace(name || ' - ' || artist, '[\r\n]', ' ', 'g')
                     || chr(10)
                     || regexp_replace({_PATH_SQL}, '[\r\n]', ' ', 'g') || chr(10) AS lines
              FROM {staging_table} WHERE location IS NOT NULL) USING (library_id, itunes_id)
        GROUP BY library_id, view_name) USING (library_id, view_name)"""


def _record_value_sql(key: str) -> str:
    if key == "Kind":
        return "'MPEG audio file'"
    if key == "Compilation":
        return "if(compilation = 'true', 'true', 'false')"
    column = f'"{key.lower().replace(" ", "_")}"'
    return (
        f"regexp_replace({column}, {ILLEGAL_XML_CHARS_SQL}, '?', 'g')"
        if key in FREE_TEXT_KEYS
        else column
    )


RECORD_SQL = rf"""[regexp_replace(text, '\r\n?', chr(10), 'g')
    FOR text IN [{", ".join(map(_record_value_sql, RECORD_KEYS))}]]"""


def xml_sql(requests: str, playlists: str, staging_table: str = "staged_tracks") -> str:
    """Build SQL that adds ``charted``, ``entries``, ``track_ids``, ``records`` and ``renders``."""
    unsanitized_columns = ", ".join(
        key.lower().replace(" ", "_")
        for key in RECORD_KEYS
        if key not in (*FREE_TEXT_KEYS, "Kind", "Compilation")
    )
    return f"""
    SELECT r.*, coalesce(listed, 0) AS charted, coalesce(n, 0) AS entries,
           coalesce(ids, '') AS track_ids, coalesce(listing, []) AS records,
           NOT (coalesce(broken, false) OR regexp_matches(playlist_name, {ILLEGAL_XML_CHARS_SQL})) AS renders
    FROM {requests} r
    LEFT JOIN (SELECT library_id, view_name, count(*) AS listed FROM {playlists} GROUP BY ALL)
        USING (library_id, view_name)
    LEFT JOIN (
        SELECT library_id, view_name, count(*) AS n,
               string_agg(track_id, ',' {_ENTRY_ORDER_SQL}) AS ids,
               list({RECORD_SQL} {_ENTRY_ORDER_SQL}) AS listing,
               bool_or({integer_sql("track_id", "BIGINT")} IS NULL
                       OR regexp_matches(concat({unsanitized_columns}), {ILLEGAL_XML_CHARS_SQL})) AS broken
        FROM (FROM {playlists}
              JOIN (SELECT *, persistent_id AS itunes_id FROM {staging_table})
                  USING (library_id, itunes_id)
              QUALIFY row_number() OVER (PARTITION BY library_id, view_name, track_id
                                         {_ENTRY_ORDER_SQL}) = 1)
        GROUP BY library_id, view_name) USING (library_id, view_name)"""


def playlist_request_ctes_sql(
    tracks_table: str, playlist_queries: dict[str, str]
) -> str:
    """Build the ``requests`` and ``listings`` CTEs from a mapping of playlist name to query."""
    listings_sql = " UNION ALL ".join(
        f"SELECT library_id, '{name}' AS view_name, itunes_id, row_number FROM ({sql})"
        for name, sql in playlist_queries.items()
    )
    return f"""
    listings AS ({listings_sql}),
    requests AS (
        SELECT *, view_name AS playlist_name
        FROM (SELECT DISTINCT library_id, unnest({list(playlist_queries)}) AS view_name FROM {tracks_table}))"""
