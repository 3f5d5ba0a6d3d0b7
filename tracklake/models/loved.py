"""Predict which tracks users mark as loved from their listening behaviour."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, get

from tracklake.model import Tables
from tracklake.models.logistic import fit_probability
from tracklake.operators.joins import lookup
from tracklake.operators.links import ARTIST_JOIN_KEY, with_play_totals
from tracklake.session import run_in_parallel
from tracklake.sources.scratch import checkpoint

# Play counts are not comparable across libraries, so the features include library-level baselines.
_FEATURES = {
    "counter": "counter",
    "history": "history",
    "library_counter": "library_counter",
    "library_history": "library_history",
    "artist_counter": "artist_counter",
    "standing": "(counter - library_counter) / (library_spread + 0.1)",
    "far_ahead": "pow(greatest(counter - library_counter, 0), 2)",
    "days_idle": "ln(1 + greatest(datediff(library_last_played, last_played), 0))",
    "days_held": "ln(1 + greatest(datediff(library_last_played, date_added), 0))",
}


def loved_probabilities(tables: Tables, num_folds: int = 3) -> DataFrame:
    """Return each track's out-of-fold ``probability`` of being loved.

    Tracks are hashed by id into ``num_folds`` folds, and each fold is scored by a model trained on
    the others. To avoid target leakage, no feature uses any track's ``loved`` flag.
    """
    tracks = checkpoint(
        _with_features(tables).selectExpr(
            "library_id",
            "itunes_id",
            "loved",
            f"int(pmod(xxhash64(track_id), {num_folds})) AS fold",
            *(f"double({sql}) AS {name}" for name, sql in _FEATURES.items()),
        )
    )
    fit_jobs = [
        partial(
            fit_probability, tracks.filter(f"fold <> {fold}"), list(_FEATURES), "loved"
        )
        for fold in range(num_folds)
    ]
    fold_predictions = array(*run_in_parallel(tracks.sparkSession, *fit_jobs))
    return tracks.select(
        "library_id",
        "itunes_id",
        "loved",
        get(fold_predictions, "fold").alias("probability"),
    )


def _with_features(tables: Tables) -> DataFrame:
    tracks = with_play_totals(tables.track, tables.play).selectExpr(
        "*", "log1p(greatest(play_count, 0)) AS counter", "log1p(plays) AS history"
    )
    library_stats = tracks.groupBy("library_id").agg(
        expr("avg(counter) AS library_counter"),
        expr("stddev_pop(counter) AS library_spread"),
        expr("avg(history) AS library_history"),
        expr("max(last_played) AS library_last_played"),
    )
    artist_stats = tracks.groupBy(*ARTIST_JOIN_KEY).agg(
        expr("avg(counter) AS artist_counter")
    )
    return lookup(
        lookup(tracks, artist_stats, ARTIST_JOIN_KEY), library_stats, "library_id"
    )
