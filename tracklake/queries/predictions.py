"""Queries that fit a model to the stored tables and return its predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tracklake.models.loved import loved_probabilities
from tracklake.models.recommend import recommend_unheard
from tracklake.models.replays import replay_probabilities
from tracklake.models.tastes import cluster_tastes
from tracklake.sources.tables import read_table, read_tables


def recommend_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed artists per library, training on all libraries' plays before 2019."""
    return recommend_unheard(
        read_tables(spark, data_dir), learn_before=datetime(2019, 1, 1)
    )


def predict_loved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each track is loved, without using its own label."""
    return loved_probabilities(read_tables(spark, data_dir))


def predict_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each track is played in March 2019, using earlier plays."""
    return replay_probabilities(read_tables(spark, data_dir), 2019, 3)


def taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group libraries into six clusters by genre distribution."""
    return cluster_tastes(read_table(spark, data_dir, "staged_tracks"))
