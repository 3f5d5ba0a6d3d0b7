"""Insert-only maintenance of artists and albums. Names are matched exactly, and ids never change."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracklake.model import Tables
from tracklake.operators.importing.snapshots import TURN_KEY, PendingImport
from tracklake.operators.joins import lookup
from tracklake.operators.links import ARTIST_JOIN_KEY
from tracklake.operators.ranking import first_rows
from tracklake.session import run_in_parallel
from tracklake.sources.scratch import ScratchSpace

ARTIST_KEY = ["artist_name", "library_id"]
ALBUM_KEY = ["album_name", *ARTIST_KEY]


def shown_artists(
    stored: Tables, admission: PendingImport, only_valid: bool = False
) -> DataFrame:
    """Resolve each artist in the pending import to an existing or new ``artist_id``.

    If a name is stored more than once, the lowest id is used.
    """
    new_id_sql = admission.new_id_sql("artist_id")
    incoming = admission.valid_rows() if only_valid else admission.rows
    existing = stored.artist.groupBy(*ARTIST_KEY).agg(
        expr("min(artist_id) AS stored_id")
    )
    return (
        incoming.groupBy(*ARTIST_KEY)
        .agg(expr("min(serial) AS serial"))
        .join(existing, ARTIST_KEY, "left")
        .selectExpr(
            *ARTIST_KEY,
            f"coalesce(stored_id, {new_id_sql}) AS artist_id",
            "stored_id IS NULL AS is_new_artist",
        )
    )


def shown_albums(
    stored: Tables, admission: PendingImport, scratch: ScratchSpace
) -> DataFrame:
    """Build a candidate row per album and ``turn``, as if that turn were the first to import it.

    An existing album keeps its ids and release year, even if the year is null. A new album takes
    the maximum year of its rows.
    """
    artists, new_id_sql = run_in_parallel(
        scratch.spark,
        partial(shown_artists, stored, admission),
        partial(admission.new_id_sql, "album_id"),
    )
    incoming = admission.rows.groupBy(*ALBUM_KEY, "turn").agg(
        expr("max(year) AS year"), expr("min(serial) AS serial")
    )
    existing = (
        stored.album.join(stored.artist, ARTIST_JOIN_KEY)
        .groupBy(*ALBUM_KEY)
        .agg(
            expr("min(album_id) AS stored_id"),
            expr("min_by(artist_id, album_id) AS stored_artist_id"),
            expr("min_by(release_year, album_id) AS stored_year"),
        )
    )
    return scratch.save(
        lookup(
            incoming.join(existing, ALBUM_KEY, "left"), artists, ARTIST_KEY
        ).selectExpr(
            *ALBUM_KEY,
            "turn",
            f"coalesce(stored_id, {new_id_sql}) AS album_id",
            "coalesce(stored_artist_id, artist_id) AS artist_id",
            "if(stored_id IS NULL, year, stored_year) AS release_year",
            "stored_id IS NULL AS is_new_album",
            "is_new_artist",
        )
    )


def imported_albums(candidates: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each album's candidate row from the earliest of ``snapshots`` that contains it."""
    imported = lookup(candidates, snapshots, TURN_KEY, "left_semi")
    return first_rows(imported, ALBUM_KEY, ["turn"]).drop("turn")


def new_artists(resolved: DataFrame) -> DataFrame:
    """Return the rows to insert into the ``artist`` table, given resolved artists or imported albums."""
    return resolved.filter("is_new_artist").select("artist_id", *ARTIST_KEY).distinct()


def new_albums(albums: DataFrame) -> DataFrame:
    """Return the imported albums to insert into the ``album`` table."""
    return albums.filter("is_new_album")


def with_album(rows: DataFrame, albums: DataFrame) -> DataFrame:
    """Add the album's ids and ``fits_album``. Only rows matching its year may create a track."""
    return lookup(rows, albums, ALBUM_KEY).selectExpr(
        *rows.columns, "album_id", "artist_id", "year <=> release_year AS fits_album"
    )
