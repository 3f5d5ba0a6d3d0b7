"""Match one snapshot's rows to a library's stored tracks.

A track has two identifiers, and either may change between snapshots: its external ``itunes_id``,
and its natural key of name, album, artist and number. Joining on one *or* the other would compare
every track of a library with every row. Instead, tracks and rows are joined by id, and a single
aggregation then resolves each natural key, so the cost stays linear even for a song with a million
duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct, when, xxhash64

from tracklake.functions.times import format_timestamp
from tracklake.model import Tables
from tracklake.operators.joins import lookup
from tracklake.operators.links import EXTERNAL_ID_KEY, enriched_tracks
from tracklake.sources.scratch import ScratchSpace

# Columns that an incoming row overwrites on its matched track, even with nulls or lower counts.
TRACK_VALUES = (
    "track_name",
    "artist_name",
    "album_name",
    "track_number",
    "length",
    "play_count",
    "last_played",
    "date_added",
    "bpm",
    "loved",
    "itunes_id",
)
NATURAL_KEY = ("track_name", "album_name", "artist_name", "track_number")

_MATCH_KEY = ["key_hash", "library_id", "natural_key"]
_MATCH_PRIORITY_SQL = "struct(-cast(sent.play_count AS bigint), sent.itunes_id)"


def conflict_key(literal: bool) -> tuple[str, ...]:
    """Return the columns on which two ids must match to be in conflict."""
    return NATURAL_KEY[:-1] if literal else NATURAL_KEY


def select_stored_tracks(stored: Tables) -> DataFrame:
    return enriched_tracks(stored).select("library_id", "track_id", *TRACK_VALUES)


def reassign_tracks(
    tracks: DataFrame, rows: DataFrame, literal: bool = False
) -> DataFrame:
    """Return each track's ``itunes_id`` and natural key after applying one snapshot per library.

    A track matches the row with its id, falling back to the best unmatched row with its natural
    key. For a key with no track, the best row matching its album's year is inserted under its own
    ``track_id``; with ``literal``, only if no track has the same track, album and artist names.

    Rows must be distinct. ``clash`` flags a key that several tracks would share. The result for
    that library is incomplete and must be discarded.
    """
    pairs = _pair_by_id(tracks, rows)
    resolved = _resolve_by_natural_key(pairs).filter(
        "holders > 0 OR best_fitting IS NOT NULL"
    )
    if literal:
        names_sql = f"struct({', '.join(f'natural_key.{name}' for name in NATURAL_KEY[:-1])}) AS names"
        used_names = pairs.filter("held IS NOT NULL").selectExpr(
            "library_id", names_sql, "true AS in_use"
        )
        resolved = (
            resolved.selectExpr("*", names_sql)
            .transform(lookup, used_names.distinct(), ["library_id", "names"], "left")
            .filter("holders > 0 OR in_use IS NULL")
        )
    return resolved.selectExpr(
        "library_id",
        """CASE WHEN holders = 0 THEN best_fitting.itunes_id
                WHEN unmatched = 0 THEN holder.itunes_id
                ELSE coalesce(best.itunes_id, holder.itunes_id) END AS itunes_id""",
        *(f"natural_key.{name}" for name in NATURAL_KEY),
        "coalesce(holder.track_id, best_fitting.track_id) AS track_id",
        "holders > 1 AS clash",
    )


def match_outcomes(
    tracks: DataFrame, rows: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each distinct row's import ``outcome`` and the ``stored_id`` of any track it updates."""
    pairs = scratch.save(
        _pair_by_id(
            tracks.select(*EXTERNAL_ID_KEY, *NATURAL_KEY, "track_id"),
            rows.select(*EXTERNAL_ID_KEY, *NATURAL_KEY, "play_count", "fits_album"),
        ).selectExpr(
            *_MATCH_KEY,
            "itunes_id",
            "if(held IS NULL, NULL, struct(held.track_id)) AS held",
            "if(sent IS NULL, NULL, struct(itunes_id, sent.play_count, sent.fits_album)) AS sent",
        )
    )
    id_matches = (
        pairs.filter("held IS NOT NULL AND sent IS NOT NULL")
        .groupBy("library_id", "itunes_id")
        .agg(expr("'by_id' AS outcome"), expr("min(held.track_id) AS stored_id"))
    )
    outcome = expr(
        """CASE WHEN unmatched_id IS NOT NULL AND itunes_id = best.itunes_id THEN 'by_key'
                WHEN NOT sent.fits_album THEN 'year_mismatch'
                WHEN holders = 0 AND itunes_id = best_fitting.itunes_id THEN 'insert'
                ELSE 'duplicate' END"""
    )
    unmatched_rows = pairs.filter("held IS NULL")
    same_key_pairs = lookup(
        pairs, scratch.save(unmatched_rows.select("key_hash").distinct()), "key_hash"
    )
    remaining_outcomes = (
        lookup(unmatched_rows, _resolve_by_natural_key(same_key_pairs), _MATCH_KEY)
        .withColumn("outcome", outcome)
        .withColumn("stored_id", expr("if(outcome = 'by_key', unmatched_id, NULL)"))
    )
    return id_matches.union(remaining_outcomes.select(*id_matches.columns).distinct())


def overwritten_values(tracks: DataFrame, rows: DataFrame) -> DataFrame:
    """Return one row per stored value that an import changes, with old and new values as strings."""
    pairs = _pair_by_id(
        tracks, rows.selectExpr("library_id", *TRACK_VALUES, "true AS fits_album")
    )
    key_matches = (
        pairs.filter("sent IS NULL")
        .transform(
            lookup, _resolve_by_natural_key(pairs.filter("held IS NULL")), _MATCH_KEY
        )
        .selectExpr("library_id", "held", "best AS sent")
    )
    id_matches = pairs.filter("held IS NOT NULL AND sent IS NOT NULL").select(
        *key_matches.columns
    )

    def format_value(side: str, name: str) -> Column:
        is_timestamp = name in ("last_played", "date_added")
        return (
            format_timestamp(f"{side}.{name}")
            if is_timestamp
            else expr(f"string({side}.{name})")
        )

    changes = [
        when(
            expr(f"NOT held.{name} <=> sent.{name}"),
            struct(
                expr(f"'{name}' AS column_name"),
                format_value("held", name).alias("old_value"),
                format_value("sent", name).alias("new_value"),
            ),
        )
        for name in TRACK_VALUES
    ]
    return (
        id_matches.union(key_matches)
        .select("held.track_id", "library_id", inline(array(*changes)))
        .filter("column_name IS NOT NULL")
        .select("track_id", "column_name", "library_id", "old_value", "new_value")
        .distinct()
    )


def _pair_by_id(tracks: DataFrame, rows: DataFrame) -> DataFrame:
    """Full outer join tracks (``held``) to rows (``sent``) by id, adding the resulting natural key.

    A track with a dangling reference has no natural key until a row repairs it, so it gets a unique
    placeholder key.
    """
    stored_tracks = tracks.selectExpr(
        *EXTERNAL_ID_KEY, "struct(* EXCEPT (library_id)) AS held"
    )
    incoming_rows = rows.selectExpr(
        *EXTERNAL_ID_KEY, "struct(* EXCEPT (library_id)) AS sent"
    )
    key_fields = [
        f"coalesce(sent.{name}, held.{name}) AS {name}" for name in NATURAL_KEY
    ]
    is_orphan_sql = (
        "sent IS NULL AND (held.artist_name IS NULL OR held.album_name IS NULL)"
    )
    key_sql = f"struct({', '.join(key_fields)}, if({is_orphan_sql}, held.track_id, NULL) AS only_for)"
    # The hash only gives Spark a numeric sort prefix to compare before the full keys.
    return (
        stored_tracks.join(incoming_rows, EXTERNAL_ID_KEY, "full")
        .withColumn("natural_key", expr(key_sql))
        .withColumn("key_hash", xxhash64("library_id", "natural_key"))
    )


def _resolve_by_natural_key(pairs: DataFrame) -> DataFrame:
    """Aggregate each natural key's tracks and select its best rows among those not matched by id."""
    aggregations = {
        "holders": "count(held)",
        "holder": "first(held) IGNORE NULLS",
        "unmatched": "count_if(sent IS NULL)",
        "unmatched_id": "min(held.track_id) FILTER (WHERE sent IS NULL)",
        "best": f"min_by(sent, {_MATCH_PRIORITY_SQL}) FILTER (WHERE held IS NULL)",
        "best_fitting": (
            f"min_by(sent, {_MATCH_PRIORITY_SQL}) FILTER (WHERE held IS NULL AND sent.fits_album)"
        ),
    }
    return pairs.groupBy(*_MATCH_KEY).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )
