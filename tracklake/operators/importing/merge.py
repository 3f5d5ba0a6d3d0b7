"""Merge any number of imported snapshots into the warehouse tables in one pass.

An *observation* is a track as stored or as it appears in one snapshot. The observations of a
conflict-free id form one track, starting with the first that is stored or matches its album's year.
Those of a conflicting id belong to the track assigned by conflict resolution. A track takes the
values of its latest observation, and each observation may contribute a play.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    first,
    lag,
    lead,
    lit,
    month,
    struct,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from tracklake.functions.periods import PLAY_PERIOD, prune_to_months
from tracklake.model import SCHEMAS, TRACK_METADATA_DDL, Tables
from tracklake.operators.importing import catalogue
from tracklake.operators.importing.contests import ID_HASH, ConflictResolution
from tracklake.operators.importing.snapshots import SNAPSHOT_KEY, TURN_KEY
from tracklake.operators.joins import lookup
from tracklake.operators.links import EXTERNAL_ID_KEY, TRACK_JOIN_KEY
from tracklake.operators.skew import by_library_size
from tracklake.session import shuffle_partitions
from tracklake.sources.scratch import ScratchSpace

_PLAY = (*TRACK_JOIN_KEY, "played_at")
_SIGHTING = (
    f"{SCHEMAS['track']}, {TRACK_METADATA_DDL}, "
    "turn bigint, snapshot_at timestamp_ntz, file_id bigint, track_key string, "
    "fits_album boolean, is_stored boolean"
)
_SIGHTINGS_PER_TASK = 250_000


@dataclass(frozen=True)
class Changes:
    """The new ``artists``, ``albums`` and ``plays`` of ``libraries``, and all their ``tracks``.

    The plays have no ids yet. ``year_mismatches`` are the rows rejected because their year differs
    from their album's.
    """

    libraries: DataFrame
    artists: DataFrame
    albums: DataFrame
    tracks: DataFrame
    plays: DataFrame
    year_mismatches: DataFrame

    def applied_to(self, stored: Tables) -> Tables:
        """Return the four tables of ``libraries`` with the changes applied, without writing them."""
        existing = stored.within(self.libraries)

        def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
            return table.union(rows.to(table.schema))

        return Tables.of(
            artist=append_rows(existing.artist, self.artists),
            album=append_rows(existing.album, self.albums),
            track=self.tracks.to(existing.track.schema),
            play=append_rows(existing.play, self.plays),
        )


def merge_snapshots(
    stored: Tables,
    resolution: ConflictResolution,
    scratch: ScratchSpace,
    literal: bool = False,
) -> Changes:
    """Compute the changes that the imported snapshots make to the ``stored`` tables."""
    albums = scratch.save(
        catalogue.imported_albums(resolution.albums, resolution.imported())
    )
    change_rows = _conflict_free_changes(resolution, albums)
    if resolution.contests:
        change_rows = change_rows.unionByName(
            _conflict_changes(resolution, albums), allowMissingColumns=True
        )
    change_rows = scratch.save(change_rows)
    # In literal mode another track's play can suppress this one's, so it is not marked as recorded.
    tracks = change_rows.filter("is_last AND track_id IS NOT NULL").withColumn(
        "recorded_play", when(lit(not literal), col("last_played"))
    )
    year_mismatches = change_rows.filter("track_id IS NULL").selectExpr(
        *SNAPSHOT_KEY,
        "track_key",
        "'year_mismatch' AS rule",
        "itunes_id AS persistent_id",
    )
    # Materialise the few plays of a typical import separately so that Spark knows their size.
    observed_plays = last_plays(change_rows.filter("shows_play"))
    observed_plays = scratch.save(
        observed_plays.select(*_PLAY, "snapshot_at", "is_stored")
    )
    return Changes(
        libraries=resolution.latest().select("library_id"),
        artists=catalogue.new_artists(albums),
        albums=catalogue.new_albums(albums),
        tracks=tracks,
        plays=_new_plays(observed_plays, stored.play, literal),
        year_mismatches=year_mismatches.distinct(),
    )


def last_plays(tracks: DataFrame) -> DataFrame:
    """Return one play per played track, using its ``last_played`` timestamp as ``played_at``."""
    return tracks.filter("last_played IS NOT NULL").withColumnRenamed(
        "last_played", "played_at"
    )


def unrecorded_plays(
    seen: DataFrame,
    stored_plays: DataFrame,
    same: Sequence[str] = _PLAY,
    doubtful: str = "true",
) -> DataFrame:
    """Return the plays in ``seen`` that match no stored play on the join keys ``same``.

    Only plays that satisfy the ``doubtful`` predicate are looked up. The much larger history is
    pruned to their months and used as the probe side, avoiding a shuffle if they can be broadcast.
    """
    lookup_keys = seen.filter(doubtful).select(*same)
    if PLAY_PERIOD in stored_plays.columns:
        months = (
            lookup_keys.select(year("played_at"), month("played_at"))
            .distinct()
            .collect()
        )
        if not months:
            return seen
        stored_plays = prune_to_months(stored_plays, months)
    recorded = lookup(
        stored_plays.select(*same), lookup_keys.distinct(), same, "left_semi"
    )
    return lookup(seen, recorded.distinct(), same, "left_anti")


def _conflict_free_changes(
    resolution: ConflictResolution, albums: DataFrame
) -> DataFrame:
    """Return the change rows for conflict-free ids.

    A library that fits in one task is shuffled only once, for both the album and id windows.
    """
    imported = resolution.imported()
    conflicts = resolution.contests
    all_rows = resolution.held.select("library_id").union(
        resolution.sent.select("library_id")
    )
    row_count = all_rows.count()
    partition_columns = ["id_hash", *EXTERNAL_ID_KEY]

    def merge_in_task(
        stored_tracks: DataFrame, incoming_rows: DataFrame, library_albums: DataFrame
    ) -> DataFrame:
        stored_tracks = _stored_observations(stored_tracks, imported)
        incoming_rows = _incoming_observations(incoming_rows, imported)
        rows = stored_tracks.unionByName(incoming_rows, allowMissingColumns=True)
        if conflicts:
            exclusion_markers = conflicts.claims.selectExpr(
                *EXTERNAL_ID_KEY, "-1L AS turn"
            )
            rows = rows.unionByName(exclusion_markers, allowMissingColumns=True)
        num_partitions = max(
            shuffle_partitions(rows.sparkSession), row_count // _SIGHTINGS_PER_TASK
        )
        rows = _repartition_with_albums(
            rows, library_albums, num_partitions
        ).selectExpr(*stored_tracks.columns, ID_HASH)
        first_turn = first("turn").over(
            Window.partitionBy(*partition_columns).orderBy("turn")
        )
        rows = (
            rows.withColumn("vetoed", first_turn < 0).filter("NOT vetoed")
            if conflicts
            else rows
        )
        return _detect_changes(
            rows.drop("vetoed"), partition_columns, col("fits_album")
        ).drop("id_hash")

    def merge_with_joins(
        stored_tracks: DataFrame, incoming_rows: DataFrame, library_albums: DataFrame
    ) -> DataFrame:
        observations = _observations(
            stored_tracks, incoming_rows, imported, library_albums
        ).selectExpr("*", ID_HASH)
        if conflicts:
            observations = observations.join(conflicts.ids, "id_hash", "left_anti")
        # Including the hash in the partition columns lets the window reuse the join's shuffle.
        return _detect_changes(observations, partition_columns, col("fits_album")).drop(
            "id_hash"
        )

    tables = [resolution.held, resolution.sent, albums]
    return by_library_size(
        tables, all_rows, small=merge_in_task, large=merge_with_joins
    )


def _repartition_with_albums(
    rows: DataFrame, albums: DataFrame, num_partitions: int
) -> DataFrame:
    """Repartition ``rows`` by library, enriching snapshot rows as ``catalogue.with_album`` does."""
    album_rows = albums.selectExpr(
        *catalogue.ALBUM_KEY, "struct(album_id, artist_id, release_year) AS album"
    )
    album_window = Window.partitionBy(
        xxhash64(*catalogue.ALBUM_KEY), *catalogue.ALBUM_KEY
    )
    return (
        rows.unionByName(album_rows, allowMissingColumns=True)
        .repartition(num_partitions, "library_id")
        .withColumn("album", first("album", True).over(album_window))
        .filter("turn <= 0 OR turn > 0 AND album IS NOT NULL")
        .withColumns(
            {
                "album_id": expr("if(turn > 0, album.album_id, album_id)"),
                "artist_id": expr("if(turn > 0, album.artist_id, artist_id)"),
                "fits_album": expr(
                    "if(turn > 0, year <=> album.release_year, fits_album)"
                ),
            }
        )
    )


def _conflict_changes(resolution: ConflictResolution, albums: DataFrame) -> DataFrame:
    """Return change rows for conflicting ids, keeping unmatched rows only on a year mismatch."""
    stored_tracks = resolution.contests.claims.filter("turn = 0")
    rows = resolution.contests.owned_rows().drop("album_id", "artist_id")
    observations = _observations(stored_tracks, rows, resolution.imported(), albums)
    matched_changes = _detect_changes(
        observations.filter("track_id IS NOT NULL"), ["track_id"], lit(True)
    )
    year_mismatches = observations.filter("track_id IS NULL AND NOT fits_album")
    return matched_changes.unionByName(year_mismatches, allowMissingColumns=True)


def _observations(
    stored_tracks: DataFrame, rows: DataFrame, imported: DataFrame, albums: DataFrame
) -> DataFrame:
    """Return the stored and incoming observations of libraries with an imported snapshot."""
    stored = _stored_observations(stored_tracks, imported)
    incoming = catalogue.with_album(_incoming_observations(rows, imported), albums)
    return stored.union(incoming.to(StructType.fromDDL(_SIGHTING)))


def _stored_observations(stored_tracks: DataFrame, imported: DataFrame) -> DataFrame:
    """Return stored tracks as observations dated at their library's first imported snapshot."""
    first_imports = imported.filter("turn = first_turn").selectExpr(
        "library_id",
        "snapshot_at",
        "0L AS turn",
        "true AS fits_album",
        "true AS is_stored",
    )
    observations = lookup(
        stored_tracks.drop("snapshot_at", "turn"), first_imports, "library_id"
    )
    return observations.to(StructType.fromDDL(_SIGHTING))


def _incoming_observations(rows: DataFrame, imported: DataFrame) -> DataFrame:
    incoming_rows = lookup(rows, imported, TURN_KEY, "left_semi")
    return incoming_rows.withColumn("first_seen_at", col("snapshot_at"))


def _detect_changes(
    observations: DataFrame, track: list[str], can_create_track: Column
) -> DataFrame:
    """Partition observations by the ``track`` columns and keep those that affect the import.

    An observation is kept if it has no ``track_id`` yet, reports a play that the previous one did
    not (``shows_play``), or is the latest in its partition (``is_last``).
    """
    track_window = Window.partitionBy(*track).orderBy("turn")
    cumulative_window = track_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    inherited_columns = ("track_id", "first_seen_at", "recorded_play", "is_stored")
    return (
        observations.withColumns(
            {
                "founder": first(
                    when(can_create_track, struct(*inherited_columns)), True
                ).over(cumulative_window),
                "previous_play": lag("last_played").over(track_window),
                "previous_at": lag("snapshot_at").over(track_window),
                "next_at": lead("snapshot_at").over(track_window),
            }
        )
        .selectExpr(f"* EXCEPT (founder, {', '.join(inherited_columns)})", "founder.*")
        .selectExpr(
            "* EXCEPT (previous_play, previous_at, next_at)",
            "next_at IS NULL AS is_last",
            # An observation overwritten within the same snapshot contributes no play.
            """track_id IS NOT NULL AND NOT next_at <=> snapshot_at
               AND NOT last_played <=> recorded_play
               AND (NOT last_played <=> previous_play
                    OR snapshot_at <=> previous_at OR snapshot_at <=> first_seen_at)
               AS shows_play""",
        )
        .filter("track_id IS NULL OR shows_play OR is_last")
    )


def _new_plays(
    observed_plays: DataFrame, stored_plays: DataFrame, literal: bool
) -> DataFrame:
    """Return the plays to insert, with ``seen_at`` set to the first snapshot containing each.

    With ``literal``, a play is a duplicate if any track in the library has one at that timestamp.
    Otherwise it is deduplicated only against the track's own plays, and a new track has none.
    """
    timestamp_key = ["played_at", "library_id"]
    join_keys, lookup_filter = (
        (timestamp_key, "true") if literal else (_PLAY, "is_stored")
    )
    plays = (
        unrecorded_plays(observed_plays, stored_plays, join_keys, lookup_filter)
        .groupBy(*_PLAY)
        .agg(expr("min(snapshot_at) AS seen_at"))
    )
    if not literal:
        return plays
    first_seen = plays.groupBy(*timestamp_key).agg(expr("min(seen_at) AS seen_at"))
    return lookup(plays, first_seen, [*timestamp_key, "seen_at"], "left_semi")
