"""Predict from play history which tracks will be replayed in the coming month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tracklake.functions.times import month_index
from tracklake.model import Tables
from tracklake.models.logistic import fit_probability
from tracklake.operators.charts import monthly_play_counts
from tracklake.operators.joins import lookup
from tracklake.operators.links import TRACK_JOIN_KEY
from tracklake.sources.scratch import checkpoint

_FEATURES = {
    "all_plays": "ln(earlier_plays)",
    "quarter_plays": "log1p(last_quarter)",
    "month_plays": "log1p(last_month)",
    "idleness": "ln(months_idle)",
    "age": "ln(months_known)",
    "library_pace": "ln((library_last_month + 1) / library_tracks)",
    "expected_plays": "ln((library_last_quarter + 1) * earlier_plays / library_plays)",
}


def replay_probabilities(
    tables: Tables, year: int, month: int, training_months: int = 2
) -> DataFrame:
    """Return the ``probability`` that each previously played track is replayed in the given month.

    The model is trained on outcomes from the preceding ``training_months``. To avoid data leakage,
    it uses only plays before the target month and no track columns that reflect later activity.
    ``replayed`` is the actual outcome, included for evaluation.
    """
    target_month = year * 12 + month
    examples = checkpoint(
        _build_examples(tables, target_month - training_months, target_month)
    )
    probability = fit_probability(
        examples.filter(f"asked_for < {target_month}"), list(_FEATURES), "replayed"
    )
    return examples.filter(f"asked_for = {target_month}").select(
        "library_id",
        "itunes_id",
        "earlier_plays",
        "replayed",
        probability.alias("probability"),
    )


def _build_examples(tables: Tables, first_month: int, last_month: int) -> DataFrame:
    """Build one example per prediction month (``asked_for``) and track played before that month."""
    track_stats = checkpoint(
        monthly_play_counts(tables.play)
        .join(tables.track.select(*TRACK_JOIN_KEY, "itunes_id"), TRACK_JOIN_KEY)
        .withColumn(
            "asked_for", expr(f"explode(sequence({first_month}, {last_month}))")
        )
        .withColumn("ago", col("asked_for") - month_index())
        .filter("ago >= 0")
        .groupBy(*TRACK_JOIN_KEY, "itunes_id", "asked_for")
        .agg(
            expr("any(ago = 0) AS replayed"),
            expr("sum(if(ago > 0, count, 0)) AS earlier_plays"),
            expr("sum(if(ago BETWEEN 1 AND 3, count, 0)) AS last_quarter"),
            expr("sum(if(ago = 1, count, 0)) AS last_month"),
            expr("min(nullif(ago, 0)) AS months_idle"),
            expr("max(ago) AS months_known"),
        )
        .filter("earlier_plays > 0")
    )
    library_stats = track_stats.groupBy("library_id", "asked_for").agg(
        expr("count(*) AS library_tracks"),
        expr("sum(earlier_plays) AS library_plays"),
        expr("sum(last_quarter) AS library_last_quarter"),
        expr("sum(last_month) AS library_last_month"),
    )
    return lookup(track_stats, library_stats, ["library_id", "asked_for"]).selectExpr(
        "library_id",
        "itunes_id",
        "asked_for",
        "earlier_plays",
        "replayed",
        *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
    )
