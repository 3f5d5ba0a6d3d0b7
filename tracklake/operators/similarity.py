"""Find libraries with similar song sets without an all-pairs comparison.

Libraries with identical songs are deduplicated first. MinHash LSH banding then generates candidate
pairs, and exact similarity is computed only for those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from tracklake.model import Tables
from tracklake.operators.joins import lookup
from tracklake.operators.links import tracks_with_artist
from tracklake.session import run_in_parallel
from tracklake.sources.scratch import ScratchSpace, checkpoint

_SONG_KEY = ["artist_name", "track_name"]
_PAIR_COLUMNS = ["library_id", "other_library_id", "songs", "other_songs"]


def alike_libraries(
    tables: Tables,
    min_similarity: float = 0.5,
    bands: int = 80,
    hashes_per_band: int = 4,
    libraries_per_block: int = 1000,
) -> DataFrame:
    """Return similar library pairs with their exact ``shared_songs`` and Jaccard ``similarity``.

    A pair with similarity ``s`` is missed with probability ``(1 - s ** hashes_per_band) ** bands``:
    by default 0.6% at 0.5, and less than 1e-18 at 0.8.
    """
    with ScratchSpace(tables.track.sparkSession) as scratch:
        songs = scratch.save(
            tracks_with_artist(tables).select("library_id", *_SONG_KEY).distinct()
        )
        song_hashes = songs.select("library_id", xxhash64(*_SONG_KEY).alias("song"))
        libraries, buckets = run_in_parallel(
            scratch.spark,
            lambda: scratch.save(_with_canonical_library(song_hashes)),
            lambda: scratch.save(_band_buckets(song_hashes, bands, hashes_per_band)),
        )
        canonical = libraries.filter("library_id = original")
        candidates = _candidate_pairs(
            buckets.join(canonical, "library_id"), min_similarity, libraries_per_block
        )
        similar_pairs = (
            candidates.join(songs, "library_id")
            .join(
                songs.toDF("other_library_id", *_SONG_KEY),
                ["other_library_id", *_SONG_KEY],
                "left_semi",
            )
            .groupBy(*_PAIR_COLUMNS)
            .agg(expr("count(*) AS shared_songs"))
            .withColumn(
                "similarity",
                expr("shared_songs / (songs + other_songs - shared_songs)"),
            )
            .filter(f"similarity >= {min_similarity}D")
        )
        return checkpoint(_expand_to_duplicates(similar_pairs, libraries))


def _with_canonical_library(song_hashes: DataFrame) -> DataFrame:
    """Return each library's ``songs`` count and the lowest library id with an identical song set."""
    fingerprints = song_hashes.groupBy("library_id").agg(
        expr("count(*) AS songs"),
        expr("struct(bit_xor(song), bit_xor(xxhash64(song))) AS fingerprint"),
    )
    dedup_key = ["songs", "fingerprint"]
    canonical = fingerprints.groupBy(*dedup_key).agg(
        expr("min(library_id) AS original")
    )
    return lookup(fingerprints, canonical, dedup_key).drop("fingerprint")


def _band_buckets(
    song_hashes: DataFrame, bands: int, hashes_per_band: int
) -> DataFrame:
    """Compute an LSH ``bucket`` per library and band. Even huge libraries aggregate map-side."""
    min_hashes = ", ".join(
        f"min(xxhash64(song, band, {index}))" for index in range(hashes_per_band)
    )
    return (
        song_hashes.selectExpr("*", f"explode(sequence(1, {bands})) AS band")
        .groupBy("library_id", "band")
        .agg(expr(f"xxhash64({min_hashes}) AS bucket"))
        .drop("band")
    )


def _candidate_pairs(
    buckets: DataFrame, min_similarity: float, libraries_per_block: int
) -> DataFrame:
    """Pair libraries that share a bucket and are close enough in size, salting oversized buckets."""
    shared_buckets = (
        buckets.groupBy("bucket")
        .count()
        .filter("count > 1")
        .selectExpr("bucket", f"count div {libraries_per_block} + 1 AS blocks")
    )
    members = lookup(buckets, shared_buckets, "bucket")
    replicated = members.selectExpr(
        "bucket",
        "explode(sequence(0L, blocks - 1)) AS block",
        "library_id AS other_library_id",
        "songs AS other_songs",
    )
    return (
        members.withColumn("block", expr("pmod(xxhash64(library_id), blocks)"))
        .join(replicated, ["bucket", "block"])
        .filter("library_id < other_library_id")
        .filter(
            f"least(songs, other_songs) / greatest(songs, other_songs) >= {min_similarity}D"
        )
        .select(*_PAIR_COLUMNS)
        .distinct()
    )


def _expand_to_duplicates(similar_pairs: DataFrame, libraries: DataFrame) -> DataFrame:
    """Expand canonical pairs to all their duplicates, and pair identical libraries with each other."""
    metric_cols = ["shared_songs", "similarity"]
    self_pairs = libraries.filter("library_id = original").selectExpr(
        "original", "original", "songs", "1D"
    )
    return (
        similar_pairs.selectExpr(
            "library_id AS first", "other_library_id AS second", *metric_cols
        )
        .union(self_pairs)
        .join(libraries.selectExpr("original AS first", "library_id AS one"), "first")
        .join(
            libraries.selectExpr("original AS second", "library_id AS other"), "second"
        )
        .filter("first <> second OR one < other")
        .selectExpr(
            "least(one, other) AS library_id",
            "greatest(one, other) AS other_library_id",
            *metric_cols,
        )
    )
