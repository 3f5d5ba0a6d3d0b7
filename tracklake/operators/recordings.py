"""Entity resolution for recordings that are tagged differently across libraries.

Two tracks are the same recording if, after normalisation with ``match_key``, they have

* the same artist and title, and a similar length, on any album; or
* the same album, track number and exact length, with an exact match on either artist or title and
  a fuzzy match on the other, which catches misspellings.

Matching is transitive: two tracks that match a third are also the same recording.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lit,
    regexp_replace,
    when,
)

from tracklake.functions.names import match_key
from tracklake.model import Tables
from tracklake.operators.graphs import fingerprint, linked_groups
from tracklake.operators.joins import lookup
from tracklake.operators.links import TRACK_JOIN_KEY, enriched_tracks
from tracklake.operators.ranking import first_rows
from tracklake.sources.scratch import ScratchSpace, materialize

_MAX_EDIT_DISTANCE = 3

_RECORDING_KEY = ["artist", "title", "length"]
_MATCH_COLUMNS = [*_RECORDING_KEY, "album", "track_number"]
_CAN_MATCH = "(artist <> '' AND title <> '' AND length IS NOT NULL) IS TRUE"


def match_recordings(tables: Tables, tolerance_ms: int = 2000) -> DataFrame:
    """Assign each track a ``recording_id``, the lowest ``track_id`` of its recording.

    ``recording_artist`` and ``recording_title`` hold the most common spelling, and ``libraries``
    counts the libraries containing the recording. Lengths at most ``tolerance_ms`` apart always
    count as similar, and lengths twice as far apart never do.
    """
    track_cols = [*TRACK_JOIN_KEY, "itunes_id", "artist_name", "track_name"]
    with ScratchSpace(tables.track.sparkSession) as scratch:
        normalised = Tables.of(
            artist=tables.artist.withColumn("artist", match_key("artist_name")),
            album=tables.album.withColumn("album", match_key("album_name")),
            track=tables.track.withColumn("title", match_key("track_name")),
        )
        normalised = scratch.save(
            enriched_tracks(normalised).select(*track_cols, *_MATCH_COLUMNS)
        )
        clustered = _with_roots(normalised, tolerance_ms, scratch)
        matched = materialize(clustered.selectExpr(*track_cols, "root AS recording_id"))

    spelling_counts = matched.groupBy(
        "recording_id", "artist_name", "track_name"
    ).count()
    canonical_names = first_rows(
        spelling_counts,
        ["recording_id"],
        [isnull("artist_name"), desc("count"), *track_cols[-2:]],
    ).selectExpr(
        "recording_id",
        "artist_name AS recording_artist",
        "track_name AS recording_title",
    )
    library_counts = matched.groupBy("recording_id").agg(
        expr("count(DISTINCT library_id) AS libraries")
    )
    return lookup(
        matched, canonical_names.join(library_counts, "recording_id"), "recording_id"
    ).select(
        *track_cols, "recording_id", "recording_artist", "recording_title", "libraries"
    )


def _with_roots(
    tracks: DataFrame, tolerance_ms: int, scratch: ScratchSpace
) -> DataFrame:
    """Add ``root``, the lowest ``track_id`` of the recording, to each track with a non-null id.

    Tracks that agree on all match columns are deduplicated and matched once, under their lowest id.
    Duplicate track ids are also included in matching, because a shared id links its rows.
    """
    matchable = tracks.filter(_CAN_MATCH)
    unmatchable = tracks.filter(f"NOT ({_CAN_MATCH})")
    agg_exprs = expr("min(track_id) AS track_id"), expr("count(*) AS copies")
    distinct_tracks = scratch.save(matchable.groupBy(*_MATCH_COLUMNS).agg(*agg_exprs))
    duplicate_ids = scratch.save(tracks.groupBy("track_id").count().filter("count > 1"))
    keys = (
        _length_keys(distinct_tracks, tolerance_ms)
        .union(
            _length_keys(
                matchable.join(duplicate_ids, "track_id", "left_semi"), tolerance_ms
            )
        )
        .union(_fuzzy_name_keys(distinct_tracks, "title", same="artist"))
        .union(_fuzzy_name_keys(distinct_tracks, "artist", same="title"))
    )
    roots = scratch.save(linked_groups(scratch.save(keys), "track_id", scratch))
    key_roots = (
        distinct_tracks.groupBy(*_RECORDING_KEY)
        .agg(agg_exprs[0])
        .join(roots, "track_id")
        .drop("track_id")
    )
    return (
        lookup(matchable, key_roots, _RECORDING_KEY)
        .unionByName(unmatchable.join(roots, "track_id", "left"))
        .filter("track_id IS NOT NULL")
        .withColumn("root", coalesce("root", "track_id"))
    )


def _length_keys(tracks: DataFrame, tolerance_ms: int) -> DataFrame:
    """Generate keys linking tracks with the same artist and title and a similar length."""
    # Bucket twice, offset by half a bucket, so lengths within the tolerance share at least one.
    scaled_length = col("length") / (2 * tolerance_ms)
    keys = [
        fingerprint(lit(offset), "artist", "title", floor(scaled_length + offset))
        for offset in (0.0, 0.5)
    ]
    return tracks.select("track_id", explode(array(*keys)).alias("key"))


def _fuzzy_name_keys(tracks: DataFrame, name_col: str, same: str) -> DataFrame:
    """Generate keys linking each block's most common ``name_col`` value to its fuzzy matches.

    Tracks are blocked on the column ``same``, album, track number and length. Names do not match if
    their digits differ or if more than a third of their characters differ.
    """
    blocking_cols = [same, "album", "track_number", "length"]
    candidates = tracks.filter(
        "album <> '' AND length > 0 AND track_number IS NOT NULL"
    ).select(
        "track_id",
        name_col,
        "copies",
        fingerprint(lit(name_col), *blocking_cols).alias("key"),
    )
    candidates = candidates.select("track_id", name_col, "copies", "key.*")
    key = ["high", "low"]
    canonical = first_rows(candidates, key, [desc("copies"), name_col])
    max_distance = f"least(greatest(length({name_col}), length(usual)) div 3, {_MAX_EDIT_DISTANCE})"
    is_match = expr(
        f"levenshtein({name_col}, usual, {_MAX_EDIT_DISTANCE}) BETWEEN 0 AND {max_distance}"
    ) & (regexp_replace(name_col, r"\D+", "") == regexp_replace("usual", r"\D+", ""))
    return (
        lookup(
            candidates,
            canonical.selectExpr(*key, f"{name_col} AS usual", "track_id AS usual_id"),
            key,
        )
        .filter(when(col(name_col) != col("usual"), is_match))
        .selectExpr(
            "explode(array(track_id, usual_id)) AS track_id", "struct(high, low) AS key"
        )
    )
