"""Resolve conflicting external ids, the only import step that processes snapshots sequentially.

An external id that never shares a natural key with another cannot take over a track or cause a key
collision, so its whole history can be merged in one pass. Only the few *conflicting* ids need their
library's snapshots replayed in order. If a row count shows that they fit in one task, that task
replays them, regardless of the number of snapshots. Otherwise, rows that cannot affect the result
or are unchanged since the previous snapshot are dropped. A library that is still too large is split
into conflict groups. A task streams a group's snapshots and keeps only its ids and keys in memory.
Replay falls back to joins only if that state alone exceeds a task, justifying a job per snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when, xxhash64

from tracklake.model import Tables
from tracklake.operators.importing.catalogue import (
    ALBUM_KEY,
    imported_albums,
    shown_albums,
    with_album,
)
from tracklake.operators.importing.contests_in_shards import (
    replay_in_shards,
    with_conflict_groups,
)
from tracklake.operators.importing.contests_in_task import replay_in_tasks
from tracklake.operators.importing.events import (
    build_conflict_events,
    merge_unchanged_events,
    drop_unmatchable_ids,
)
from tracklake.operators.importing.matching import (
    NATURAL_KEY,
    conflict_key,
    reassign_tracks,
)
from tracklake.operators.importing.snapshots import (
    TURN_KEY,
    PendingImport,
    import_marks,
)
from tracklake.operators.joins import lookup
from tracklake.operators.links import ALBUM_JOIN_KEY, EXTERNAL_ID_KEY, with_names
from tracklake.operators.skew import by_library_size
from tracklake.session import run_in_parallel
from tracklake.sources.scratch import ScratchSpace

# Ids and keys are compared by hash here. A hash collision only marks an extra id as conflicting.
ID_HASH = "xxhash64(itunes_id, library_id) AS id_hash"

_NAMES = ("album_name", "artist_name")

# Bucket the range join of rows to owners by era, to avoid comparing every pair of an id's turns.
_TURNS_PER_ERA = 256


@dataclass(frozen=True)
class IdConflicts:
    """The conflicting ``ids`` and their ``claims``: valid rows, plus stored tracks as turn 0.

    ``owners`` maps each id to the ``track_id`` it is assigned to from ``turn`` to ``last_turn``.
    """

    ids: DataFrame
    claims: DataFrame
    owners: DataFrame

    def owned_rows(self) -> DataFrame:
        """Return the claims from all snapshots, each with its assigned ``track_id``, if any."""
        buckets_sql = (
            f"sequence(turn div {_TURNS_PER_ERA}, last_turn div {_TURNS_PER_ERA})"
        )
        owners = self.owners.selectExpr(
            "struct(*) AS owner", f"explode({buckets_sql}) AS era"
        )
        join_condition = expr(
            f"""itunes_id = owner.itunes_id AND library_id = owner.library_id
                AND turn div {_TURNS_PER_ERA} = era
                AND turn BETWEEN owner.turn AND owner.last_turn"""
        )
        rows = self.claims.filter("turn > 0").join(owners, join_condition, "left")
        return rows.withColumn("track_id", col("owner.track_id")).drop("owner", "era")


@dataclass(frozen=True)
class ConflictResolution:
    """The import status of each snapshot, with any resolved id conflicts in ``contests``.

    ``queue`` has every snapshot's final ``status``, and ``albums`` are their ``shown_albums``.
    ``held`` contains the stored tracks of libraries with a candidate snapshot. ``sent`` contains
    the valid incoming rows, each with the ``track_id`` it would get if inserted as a new track.
    """

    queue: DataFrame
    albums: DataFrame
    held: DataFrame
    sent: DataFrame
    contests: IdConflicts | None

    def imported(self) -> DataFrame:
        return self.queue.filter("status = 'imported'")

    def latest(self) -> DataFrame:
        """Return the latest imported snapshot of each library that has one."""
        return self.queue.filter("turn = last_turn")


def resolve_conflicts(
    stored: Tables,
    pending_import: PendingImport,
    scratch: ScratchSpace,
    literal: bool = False,
) -> ConflictResolution:
    """Decide which snapshots to import, and assign conflicting ids to tracks for each turn."""
    tracks = stored.within(pending_import.candidates()).track

    def find_conflicts() -> tuple[DataFrame, DataFrame | None]:
        stored_tracks = scratch.save(tracks)
        stored_hashes = _holders(stored_tracks, literal, names_in=stored)
        ids = _conflicting_ids(
            scratch.save(stored_hashes), _holders(pending_import.rows, literal), scratch
        )
        return stored_tracks, None if ids.isEmpty() else ids

    valid_rows, albums, (stored_tracks, conflicting_ids), new_id_sql = run_in_parallel(
        scratch.spark,
        pending_import.valid_rows,
        partial(shown_albums, stored, pending_import, scratch),
        find_conflicts,
        partial(pending_import.new_id_sql, "track_id"),
    )
    incoming_rows = valid_rows.selectExpr(
        "* EXCEPT (serial)", f"{new_id_sql} AS track_id"
    )
    queue = pending_import.queue()
    if conflicting_ids is None:
        return ConflictResolution(
            scratch.save(_finalise_queue(_with_conflict_free_verdicts(queue))),
            albums,
            stored_tracks,
            incoming_rows,
            None,
        )

    initial_tracks = stored_tracks.selectExpr("*", "0L AS turn")
    all_rows = initial_tracks.unionByName(
        incoming_rows, allowMissingColumns=True
    ).selectExpr("*", ID_HASH)
    conflicting_rows = scratch.save(
        all_rows.join(conflicting_ids, "id_hash", "left_semi")
    )
    stored_claims = with_names(
        conflicting_rows.filter("turn = 0").drop(*_NAMES), stored
    ).drop("release_year")
    claims = scratch.save(
        stored_claims.unionByName(conflicting_rows.filter("turn > 0"))
    )
    pending_snapshots = queue.filter("status IS NULL")
    referenced_albums = albums.join(
        claims.select(*ALBUM_KEY).distinct(), ALBUM_KEY, "left_semi"
    )
    referenced_albums = scratch.save(
        lookup(referenced_albums, pending_snapshots, TURN_KEY, "left_semi")
    )
    outcomes = scratch.save(
        _replay(pending_snapshots, claims, referenced_albums, literal, scratch)
    )
    statuses = outcomes.filter("status IS NOT NULL").selectExpr(
        *TURN_KEY, "status AS verdict"
    )
    queue = scratch.save(_finalise_queue(queue.join(statuses, TURN_KEY, "left")))
    owners = outcomes.filter("status IS NULL").drop("status")
    return ConflictResolution(
        queue,
        albums,
        stored_tracks,
        incoming_rows,
        IdConflicts(conflicting_ids, claims, owners),
    )


def _replay(
    pending_snapshots: DataFrame,
    claims: DataFrame,
    albums: DataFrame,
    literal: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute the ``replay_in_tasks`` result with the cheapest strategy for each library's size."""

    def run_in_tasks(events: DataFrame, *_: DataFrame) -> DataFrame:
        return replay_in_tasks(events, literal).drop("shard")

    def run_in_shards(events: DataFrame, *_: DataFrame) -> DataFrame:
        return replay_in_shards(events, literal, scratch)

    def run_with_joins(_: DataFrame, *tables: DataFrame) -> DataFrame:
        return _replay_in_joins(*tables, literal, scratch)

    def split_and_replay(events: DataFrame, *tables: DataFrame) -> DataFrame:
        events = scratch.save(with_conflict_groups(events, literal, scratch))
        claims = events.filter("kind = 'claim'")
        distinct_keys = claims.select(
            "contest", *EXTERNAL_ID_KEY, *NATURAL_KEY
        ).distinct()
        return by_library_size(
            [events, *tables],
            distinct_keys,
            run_in_shards,
            run_with_joins,
            within=["contest"],
        )

    def compact_and_replay(events: DataFrame, *tables: DataFrame) -> DataFrame:
        compacted = scratch.save(
            merge_unchanged_events(scratch.save(drop_unmatchable_ids(events)))
        )
        return by_library_size(
            [compacted, *tables], compacted, small=run_in_tasks, large=split_and_replay
        )

    events = build_conflict_events(pending_snapshots, claims, albums)
    tables = [events, pending_snapshots, claims, albums]
    return by_library_size(tables, events, small=run_in_tasks, large=compact_and_replay)


def _holders(
    rows: DataFrame, literal: bool, names_in: Tables | None = None
) -> DataFrame:
    """Return each row's ``library_id``, ``id_hash`` and ``key_hash``.

    For stored tracks, album and artist names are joined from the ``names_in`` tables. Only the
    join keys and hashes are carried into that join.
    """
    track_columns_sql = ", ".join(
        name for name in conflict_key(literal) if name not in _NAMES
    )
    hashed = rows.selectExpr(
        "*", ID_HASH, f"xxhash64(library_id, {track_columns_sql}) AS song_hash"
    )
    if names_in:
        hashed = with_names(
            hashed.select(*ALBUM_JOIN_KEY, "id_hash", "song_hash"), names_in
        )
    key_hash = xxhash64("song_hash", *_NAMES)
    return hashed.select("library_id", "id_hash", key_hash.alias("key_hash"))


def _conflicting_ids(
    stored_hashes: DataFrame, incoming_hashes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return ``library_id`` and ``id_hash`` for ids that ever share a key or are stored twice."""
    all_hashes = stored_hashes.union(incoming_hashes)
    is_shared = expr("min(id_hash) < max(id_hash) AS is_shared")
    shared_keys = scratch.save(
        all_hashes.groupBy("key_hash").agg(is_shared).filter("is_shared")
    )
    id_columns = ["library_id", "id_hash"]
    duplicate_ids = (
        stored_hashes.groupBy(*id_columns)
        .count()
        .filter("count > 1")
        .select(*id_columns)
    )
    shared_key_ids = lookup(all_hashes, shared_keys, "key_hash", "left_semi").select(
        *id_columns
    )
    return scratch.save(shared_key_ids.union(duplicate_ids).distinct())


def _replay_in_joins(
    pending_snapshots: DataFrame,
    claims: DataFrame,
    albums: DataFrame,
    literal: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute the ``replay_in_tasks`` result with joins, when a conflict group exceeds one task."""
    pending_snapshots = scratch.save(pending_snapshots.select(*TURN_KEY, "snapshot_at"))
    claims = scratch.save(claims)
    albums = scratch.save(albums)
    tracks = claims.filter("turn = 0").select(
        *EXTERNAL_ID_KEY, *NATURAL_KEY, "track_id"
    )
    statuses = pending_snapshots.selectExpr("*", "'' AS status").limit(0)
    owners = scratch.series()
    for turn in range(
        1, pending_snapshots.selectExpr("coalesce(max(turn), 1)").first()[0] + 1
    ):
        imported = statuses.filter("status = 'imported'").drop("status")
        eligible_snapshots = (
            pending_snapshots.filter(f"turn = {turn}")
            .join(import_marks(imported), "library_id", "left")
            .filter("mark IS NULL OR snapshot_at > mark")
            .drop("mark")
        )
        rows = (
            claims.filter(f"turn = {turn}")
            .groupBy(*EXTERNAL_ID_KEY, *NATURAL_KEY, "year", "play_count")
            .agg(expr("min(track_id) AS track_id"))
        )
        rows = with_album(
            rows, imported_albums(albums, imported.unionByName(eligible_snapshots))
        )
        reassigned = reassign_tracks(
            tracks, lookup(rows, eligible_snapshots, "library_id", "left_semi"), literal
        )
        reassigned = owners.save(reassigned.selectExpr("*", f"{turn}L AS turn"))

        rejected_libraries = (
            reassigned.filter("clash")
            .selectExpr("library_id", "'key_clash' AS status")
            .distinct()
        )
        turn_statuses = eligible_snapshots.join(
            rejected_libraries, "library_id", "left"
        ).fillna({"status": "imported"})
        next_tracks = lookup(
            tracks, rejected_libraries, "library_id", "left_semi"
        ).unionByName(
            lookup(reassigned, rejected_libraries, "library_id", "left_anti").select(
                *tracks.columns
            )
        )
        statuses, tracks = run_in_parallel(
            scratch.spark,
            partial(scratch.save, statuses.unionByName(turn_statuses)),
            partial(scratch.save, next_tracks),
        )
    assignments = owners.whole().selectExpr(
        *EXTERNAL_ID_KEY, "turn", "turn AS last_turn", "track_id"
    )
    return assignments.unionByName(
        statuses.drop("snapshot_at"), allowMissingColumns=True
    )


def _with_conflict_free_verdicts(queue: DataFrame) -> DataFrame:
    """Add ``verdict`` when no ids conflict: a pending snapshot is imported unless it is stale."""
    high_water_mark = F.max(expr("if(status IS NULL, snapshot_at, NULL)")).over(
        _preceding_turns_window()
    )
    is_newest = isnull(high_water_mark) | (col("snapshot_at") > high_water_mark)
    return queue.withColumn("verdict", when(isnull("status") & is_newest, "imported"))


def _preceding_turns_window() -> WindowSpec:
    turn_window = Window.partitionBy("library_id").orderBy("turn")
    return turn_window.rowsBetween(Window.unboundedPreceding, -1)


def _finalise_queue(queue: DataFrame) -> DataFrame:
    """Set the final ``status``, and add each library's imported ``first_turn`` and ``last_turn``.

    A snapshot superseded by an earlier turn is marked stale even if it is also invalid, just as it
    would be in a later run.
    """
    library_window = Window.partitionBy("library_id")
    imported_at = expr("if(verdict = 'imported', snapshot_at, NULL)")
    imported_turn = expr("if(verdict = 'imported', turn, NULL)")
    status = expr("if(snapshot_at <= mark, 'not_pending', coalesce(status, verdict))")
    return (
        queue.withColumns(
            {
                "mark": F.max(imported_at).over(_preceding_turns_window()),
                "first_turn": F.min(imported_turn).over(library_window),
                "last_turn": F.max(imported_turn).over(library_window),
            }
        )
        .withColumn("status", status)
        .drop("verdict", "mark")
    )
