"""Helpers for temporary columns that do not collide with the caller's columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not already exist in ``df``."""
    existing = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing:
        name += "_"
    return name


def document_key() -> Column:
    """Return the join key used to match results back to their documents.

    Unlike ``doc_id``, it is never null and distinguishes texts that share an id. Unlike a hash of
    the text alone, it avoids skew by spreading large groups of duplicates across partitions.
    """
    # Match the type read back from Parquet so that joins avoid a cast and an extra shuffle.
    return struct(xxhash64("doc_id"), xxhash64("text")).cast(
        "struct<id: long, text: long>"
    )
