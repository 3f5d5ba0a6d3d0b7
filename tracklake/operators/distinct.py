"""Deduplicate wide rows efficiently when duplicates are rare."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from tracklake.sources.scratch import materialize

# Each hash is 8 bytes.
MAX_BROADCAST_HASHES = 2_000_000


def distinct_rows(rows: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
    """Return ``rows.distinct()``, shuffling only the rows with duplicate values in ``hash_cols``.

    Falls back to a full shuffle if broadcast joins are disabled or there are too many duplicate
    hashes to broadcast.
    """
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return rows.distinct()
    row_hash = xxhash64(*hash_cols)
    duplicate_hashes = materialize(
        rows.groupBy(row_hash.alias("_hash")).count().filter("count > 1")
    )
    num_hashes = duplicate_hashes.count()
    if not num_hashes:
        return rows
    if num_hashes > MAX_BROADCAST_HASHES:
        return rows.distinct()
    duplicate_hashes = broadcast(duplicate_hashes.select("_hash"))
    join_condition = row_hash == col("_hash")
    candidates = rows.join(duplicate_hashes, join_condition, "left_semi")
    return rows.join(duplicate_hashes, join_condition, "left_anti").union(
        candidates.distinct()
    )
