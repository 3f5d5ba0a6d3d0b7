"""Merge duplicate libraries and combine their play histories.

Libraries connected by shared external ids are duplicates and merge into the lowest ``library_id``.
Their tracks count as the same song if they are connected by shared external ids or natural keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tracklake.model import TABLES_BY_ID_COLUMN, Tables
from tracklake.operators.graphs import linked_groups
from tracklake.operators.ids import assign_ids
from tracklake.operators.importing.matching import NATURAL_KEY
from tracklake.operators.joins import lookup
from tracklake.operators.links import (
    ALBUM_JOIN_KEY,
    ARTIST_JOIN_KEY,
    TRACK_JOIN_KEY,
    enriched_tracks,
)
from tracklake.operators.ranking import first_rows
from tracklake.session import run_in_parallel
from tracklake.sources.scratch import ScratchSpace

MERGED_LIBRARY_ID = "merged_library_id"


@dataclass(frozen=True)
class MergedLibraries:
    """Result of a merge: the merged ``tables``, and the orphaned plays in ``strays``.

    ``heirs`` maps each original track to its ``merged_library_id`` and to the ``kept_id`` of the
    surviving track for its song.
    """

    tables: Tables
    heirs: DataFrame
    strays: DataFrame


def linked_libraries(tracks: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each library that shares an external id with another to its ``merged_library_id``."""
    components = linked_groups(
        tracks.selectExpr("library_id", "itunes_id key"), "library_id", scratch
    )
    duplicates = components.filter("library_id <> root")
    library_map = duplicates.selectExpr(
        "explode(array(library_id, root)) library_id", f"root AS {MERGED_LIBRARY_ID}"
    )
    return library_map.distinct()


def merge_libraries(
    stored: Tables, library_map: DataFrame, scratch: ScratchSpace
) -> MergedLibraries:
    """Merge the ``linked_libraries``, reassigning each song's plays to its most-played track.

    Artists are deduplicated by name, albums by name and artist, and plays by song and timestamp,
    keeping the lowest id. Dangling foreign keys remain dangling.
    """
    source = Tables(lambda name: lookup(stored[name], library_map, "library_id"))

    def build_catalogue_maps() -> tuple[DataFrame, DataFrame]:
        artist_map = _build_id_map(
            stored, source, "artist", source.artist, ARTIST_JOIN_KEY, [], scratch
        )
        albums_with_artist = source.album.join(
            artist_map.withColumnRenamed("kept_id", "credit"), ARTIST_JOIN_KEY
        )
        album_map = _build_id_map(
            stored,
            source,
            "album",
            albums_with_artist,
            ALBUM_JOIN_KEY,
            ["credit"],
            scratch,
        )
        return artist_map, album_map

    described = lookup(
        enriched_tracks(stored.within(library_map)), library_map, "library_id"
    )
    track_map, (artist_map, album_map) = run_in_parallel(
        scratch.spark,
        partial(_map_to_surviving_tracks, described, scratch),
        build_catalogue_maps,
    )
    survivors = {
        "artist": _filter_survivors(source.artist, artist_map, ARTIST_JOIN_KEY),
        "album": _remap_foreign_key(
            _filter_survivors(source.album, album_map, ALBUM_JOIN_KEY),
            artist_map,
            ARTIST_JOIN_KEY,
        ),
        "track": (
            _filter_survivors(source.track, track_map, TRACK_JOIN_KEY)
            .transform(_remap_foreign_key, album_map, ALBUM_JOIN_KEY)
            .transform(_remap_foreign_key, artist_map, ARTIST_JOIN_KEY)
        ),
        "play": first_rows(
            _remap_foreign_key(source.play, track_map, TRACK_JOIN_KEY),
            ["track_id", "played_at"],
            ["play_id"],
        ),
    }
    tables = Tables(
        lambda name: survivors[name]
        .withColumn("library_id", col(MERGED_LIBRARY_ID))
        .drop(MERGED_LIBRARY_ID)
    )
    return MergedLibraries(
        tables, track_map, source.play.join(track_map, TRACK_JOIN_KEY, "left_anti")
    )


def _map_to_surviving_tracks(described: DataFrame, scratch: ScratchSpace) -> DataFrame:
    track_cols = (
        *TRACK_JOIN_KEY,
        MERGED_LIBRARY_ID,
        "itunes_id",
        "play_count",
        *NATURAL_KEY,
    )
    tracks = scratch.save(described.select(*track_cols))
    natural_key_sql = (
        f"array({', '.join(f'string({column})' for column in NATURAL_KEY)})"
    )
    match_keys_sql = f"array(array(itunes_id), if(artist_name IS NULL OR album_name IS NULL, NULL, {natural_key_sql}))"
    track_keys = tracks.selectExpr(
        MERGED_LIBRARY_ID, "track_id", f"explode({match_keys_sql}) AS key"
    )
    components = tracks.join(
        linked_groups(track_keys, "track_id", scratch, [MERGED_LIBRARY_ID]),
        ["track_id", MERGED_LIBRARY_ID],
    )
    survivors = first_rows(
        components, ["root"], [desc("play_count"), "itunes_id", "track_id"]
    )
    track_map = lookup(
        components, survivors.selectExpr("root", "track_id AS kept_id"), "root"
    )
    return scratch.save(track_map.select(*TRACK_JOIN_KEY, MERGED_LIBRARY_ID, "kept_id"))


def _build_id_map(
    stored: Tables,
    source: Tables,
    table: str,
    rows: DataFrame,
    link: list[str],
    extra_key_cols: list[str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Map each value of the join key ``link`` to a ``kept_id``, including those missing from ``rows``.

    A dangling foreign key gets an unused id, because its original id could match a row from another
    library in the merge.
    """
    id_col = f"{table}_id"
    dedup_key = [f"{table}_name", MERGED_LIBRARY_ID, *extra_key_cols]
    min_ids = rows.groupBy(*dedup_key).agg(F.min(id_col).alias("kept_id"))
    id_map = scratch.save(lookup(rows, min_ids, dedup_key).select(*link, "kept_id"))
    referenced_keys = (
        source.album.select(*link).union(source.track.select(*link)).distinct()
    )
    used_ids = [
        stored[name].selectExpr(f"{id_col} AS kept_id")
        for name in TABLES_BY_ID_COLUMN[id_col]
    ]
    dangling = assign_ids(
        referenced_keys.join(id_map, link, "left_anti"), "kept_id", used_ids, scratch
    )
    return id_map.unionByName(dangling)


def _filter_survivors(
    rows: DataFrame, translation: DataFrame, link: list[str]
) -> DataFrame:
    return rows.join(translation.filter(f"{link[0]} = kept_id"), link, "left_semi")


def _remap_foreign_key(
    rows: DataFrame, translation: DataFrame, link: list[str]
) -> DataFrame:
    joined = lookup(rows, translation.select(*link, "kept_id"), link)
    return joined.withColumn(link[0], col("kept_id")).drop("kept_id")
