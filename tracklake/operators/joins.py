"""Joins on potentially skewed keys, such as ``library_id``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with few rows per key, tolerating skewed keys.

    Spark broadcasts ``table`` if it is small enough, and otherwise splits skewed partitions across
    tasks. It skips that split when an aggregation before or after the join shares the join's
    partitioning, as happens when joining aggregates back to their source rows. An extra hash join
    key gives the join its own partitioning. The hash would not compress, so it appears only in the
    join condition and is never shuffled. ``how`` must be an inner join or any left join type.
    """
    left_keys = [f"`{key}`" for key in ([on] if isinstance(on, str) else on)]
    right_keys = [f"_key_{index}" for index in range(len(left_keys))]
    non_key_columns = f"* EXCEPT ({', '.join(left_keys)})"
    right_df = table.selectExpr(
        *(f"{key} AS {alias}" for key, alias in zip(left_keys, right_keys)),
        non_key_columns,
    )
    key_conditions = [
        col(key) == col(alias) for key, alias in zip(left_keys, right_keys)
    ]
    hash_condition = xxhash64(*left_keys) == xxhash64(*right_keys)
    return (
        rows.selectExpr(*left_keys, non_key_columns)
        .join(right_df, [hash_condition, *key_conditions], how)
        .drop(*right_keys)
    )
