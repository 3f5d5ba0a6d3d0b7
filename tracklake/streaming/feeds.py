"""Streaming feeds that emit each play once, when it first appears in a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from tracklake.functions.tags import tag_value
from tracklake.functions.times import epoch_micros
from tracklake.operators.staging import music_rows
from tracklake.streaming.runner import start

_FEED_SCHEMA = "library_id string, itunes_id string, played_at timestamp_ntz"
_PLAY_KEY = ["library_id", "itunes_id", "played_at"]


def deduplicate_plays(
    snapshot_rows: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Return plays deduplicated by library, persistent id and last-played timestamp.

    Without ``watermark_delay``, late plays are never dropped and state grows without bound. With a
    delay such as ``"7 days"``, plays that far behind the latest are evicted from state. The watermark
    uses the play's event time because snapshots keep repeating old plays: an evicted play is then
    dropped as late instead of being emitted again. Plays dated after their snapshot are also
    dropped, so clock skew cannot advance the watermark.
    """
    plays = (
        music_rows(snapshot_rows)
        .withColumns(
            {"itunes_id": col("persistent_id"), "played_at": tag_value("play_date_utc")}
        )
        .dropna(subset=_PLAY_KEY)
    )
    if watermark_delay is None:
        return plays.select(*_PLAY_KEY).dropDuplicates()
    return (
        plays.filter("played_at <= snapshot_at")
        .select(
            *_PLAY_KEY, timestamp_micros(epoch_micros("played_at")).alias("instant")
        )
        .withWatermark("instant", watermark_delay)
        .dropDuplicates()
        .drop("instant")
    )


def start_play_feed(
    snapshot_rows: DataFrame,
    feed_dir: str,
    watermark_delay: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append new plays to the feed in ``feed_dir``, resuming from its checkpoint."""
    plays = deduplicate_plays(snapshot_rows, watermark_delay)
    writer = plays.writeStream.format("parquet").option("path", f"{feed_dir}/plays")
    return start(writer, f"{feed_dir}/checkpoint", interval)


def read_play_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spark.read.schema(_FEED_SCHEMA).parquet(f"{feed_dir}/plays")
