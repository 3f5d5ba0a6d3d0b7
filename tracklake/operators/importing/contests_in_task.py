"""Replay a library's conflicting ids in a single task, for libraries with few enough events.

An archive holds thousands of snapshots per library, each with only a few relevant rows, so a Spark
job per snapshot would be mostly overhead. The rules match ``matching.reassign_tracks``. Importing
is idempotent, so each turn processes only the songs whose claims have changed.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OUTCOME_SCHEMA = pa.schema(
    {
        "library_id": pa.string(),
        "shard": pa.int32(),
        "turn": pa.int64(),
        "last_turn": pa.int64(),
        "status": pa.string(),
        "itunes_id": pa.string(),
        "track_id": pa.int64(),
    }
)
_ROWS_PER_BATCH = 10_000


class _Event(NamedTuple):
    library_id: str
    shard: int | None
    turn: int
    last_turn: int
    kind: str
    snapshot_at: datetime
    itunes_id: str
    artist_name: str
    album_name: str
    track_name: str
    track_number: int
    year: int
    rank: int
    track_id: int

    @property
    def album(self) -> tuple:
        return self.artist_name, self.album_name

    @property
    def song(self) -> tuple:
        return self.artist_name, self.album_name, self.track_name

    @property
    def key(self) -> tuple:
        return self.artist_name, self.album_name, self.track_name, self.track_number


def replay_in_tasks(events: DataFrame, literal: bool) -> DataFrame:
    """Replay events per ``library_id`` and ``shard``, returning status and assignment rows.

    Status rows have the ``turn`` and ``status`` (``imported`` or ``key_clash``) of each pending
    snapshot that is not stale. Assignment rows map an ``itunes_id`` to its ``track_id`` from
    ``turn`` to ``last_turn``. A vetoed snapshot is reported only if it has a key collision.
    """

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _Event(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        outcomes = (
            (*shard_key, *outcome)
            for shard_key, shard_events in groupby(
                rows, key=lambda event: (event.library_id, event.shard)
            )
            for outcome in _LibraryState(literal).replay(shard_events)
        )
        for outcome_batch in batched(outcomes, _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*outcome_batch)), _OUTCOME_SCHEMA)

    return (
        events.select(*_Event._fields)
        .repartition("library_id", "shard")
        .sortWithinPartitions("library_id", "shard", "turn", "kind")
        .mapInArrow(replay_partition, from_arrow_schema(_OUTCOME_SCHEMA))
    )


class _LibraryState:
    """Replay state: the tracks as of the last import, and the rows of the current snapshot."""

    def __init__(self, literal: bool) -> None:
        self.literal = literal
        self.tracks: dict[int, _Event] = {}
        self.tracks_of_id: dict[str, set[int]] = defaultdict(set)
        self.tracks_of_song: dict[tuple, set[int]] = defaultdict(set)
        self.years: dict[tuple, int] = {}

        self.rows: dict[str, _Event] = {}
        self.ids_of_song: dict[tuple, set[str]] = defaultdict(set)
        self.new_years: dict[tuple, int] = {}

        self.changed_songs: set[tuple] = set()

    def replay(self, events: Iterable[_Event]) -> Iterator[tuple]:
        """Yield outcomes. Events must be sorted by turn, with each turn's snapshot event last."""
        events_by_last_turn = defaultdict(list)
        high_water_mark = None
        colliding_pair = ()
        for event in events:
            if event.turn == 0:
                self._hold(event.track_id, event)
                self.changed_songs.add(event.song)
            elif event.kind in ("album", "claim"):
                self._begin(event)
                events_by_last_turn[event.last_turn].append(event)
            else:
                if high_water_mark is None or event.snapshot_at > high_water_mark:
                    # Collisions tend to persist across snapshots, so check the previous pair first.
                    colliding_pair = self._clash(colliding_pair) or self._clash(
                        self._changed_tracks()
                    )
                    if colliding_pair:
                        yield event.turn, event.turn, "key_clash", None, None
                    elif event.kind != "vetoed":
                        yield from self._import(event.turn)
                        high_water_mark = event.snapshot_at
                for expired_event in events_by_last_turn.pop(event.turn, ()):
                    self._end(expired_event)

    def _begin(self, event: _Event) -> None:
        if event.kind == "claim":
            self.rows[event.itunes_id] = event
            self.ids_of_song[event.song].add(event.itunes_id)
            self._note_change(event)
        elif event.album not in self.years:
            self.new_years[event.album] = event.year

    def _end(self, event: _Event) -> None:
        if event.kind == "claim":
            self.rows.pop(event.itunes_id, None)
            self.ids_of_song[event.song].discard(event.itunes_id)
            self._note_change(event)
        else:
            self.new_years.pop(event.album, None)

    def _note_change(self, claim: _Event) -> None:
        track_ids = self.tracks_of_id[claim.itunes_id]
        self.changed_songs.update(
            [claim.song], (self.tracks[track_id].song for track_id in track_ids)
        )

    def _hold(self, track_id: int, row: _Event) -> None:
        if previous_row := self.tracks.get(track_id):
            self.tracks_of_id[previous_row.itunes_id].remove(track_id)
            self.tracks_of_song[previous_row.song].remove(track_id)
        self.tracks[track_id] = row
        self.tracks_of_id[row.itunes_id].add(track_id)
        self.tracks_of_song[row.song].add(track_id)

    def _import(self, turn: int) -> Iterator[tuple]:
        yield turn, turn, "imported", None, None
        self.years.update(self.new_years)
        for track_id, row in self._reassigned().items():
            if row is not self.tracks.get(track_id):
                self._hold(track_id, row)
                yield turn, row.last_turn, None, row.itunes_id, track_id
        self.new_years.clear()
        self.changed_songs.clear()

    def _changed_tracks(self) -> list[int]:
        return [
            track_id
            for song in self.changed_songs
            for track_id in self.tracks_of_song[song]
        ]

    def _clash(self, track_ids: Iterable[int]) -> tuple[int, ...]:
        """Return the ids of two tracks that would share a natural key, or an empty tuple."""
        track_id_by_key = {}
        for track_id in track_ids:
            track = self.tracks[track_id]
            updated = self.rows.get(track.itunes_id, track)
            if (
                None not in updated.album
                and track_id_by_key.setdefault(updated.key, track_id) != track_id
            ):
                return track_id_by_key[updated.key], track_id
        return ()

    def _reassigned(self) -> dict[int, _Event]:
        """Return the latest row for each track of the changed songs, including new tracks."""
        ids = (
            itunes_id
            for song in self.changed_songs
            for itunes_id in self.ids_of_song[song]
        )
        unmatched_rows = sorted(
            (
                self.rows[itunes_id]
                for itunes_id in ids
                if not self.tracks_of_id[itunes_id]
            ),
            key=lambda row: (row.rank, row.itunes_id),
        )
        best_row_by_key = {row.key: row for row in reversed(unmatched_rows)}
        updated_tracks = {}
        for track_id in self._changed_tracks():
            track = self.tracks[track_id]
            updated_tracks[track_id] = self.rows.get(
                track.itunes_id
            ) or best_row_by_key.get(track.key, track)
        used_keys = {track.key for track in updated_tracks.values()}
        blocked_songs = (
            {track.song for track in updated_tracks.values()} if self.literal else set()
        )
        for row in unmatched_rows:
            matches_album_year = row.year == self.years[row.album]
            if (
                matches_album_year
                and row.key not in used_keys
                and row.song not in blocked_songs
            ):
                used_keys.add(row.key)
                updated_tracks[row.track_id] = row
        return updated_tracks
