"""Detect and handle data skew, where a group is too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tracklake.operators.joins import lookup
from tracklake.session import shuffle_partitions
from tracklake.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.tracklake.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

_COUNTERS_PER_TASK = 16


def salt(df: DataFrame) -> Column:
    """Return a deterministic salt that spreads a group's distinct rows over all shuffle partitions."""
    return pmod(xxhash64(*df.columns), lit(shuffle_partitions(df.sparkSession)))


def has_hot_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a shuffle by ``keys`` would overload a task. Triggers a job, but only a scan.

    Rows are counted in a fixed number of hash buckets. A hot key pushes its bucket's count far
    above the average.
    """
    num_buckets = _COUNTERS_PER_TASK * shuffle_partitions(df.sparkSession)
    counts = df.groupBy(pmod(xxhash64(*keys), lit(num_buckets))).count()
    (excess_rows,) = counts.selectExpr(
        f"coalesce(max(count) - sum(count) div {num_buckets}, 0)"
    ).first()
    return excess_rows > max_group_rows(df.sparkSession)


def by_library_size(
    tables: Sequence[DataFrame],
    sized_by: DataFrame,
    small: Callable[..., DataFrame],
    large: Callable[..., DataFrame],
    within: Sequence[str] = (),
) -> DataFrame:
    """Split ``tables`` by library size, transform each subset separately and union the results.

    ``small`` receives the libraries whose row count in ``sized_by`` fits in one task, so it can
    partition by library. ``large`` receives the rest, if any. If ``within`` columns are given, the
    size limit applies to each group within a library rather than to the whole library.
    """
    limit = max_group_rows(sized_by.sparkSession)
    oversized = (
        sized_by.groupBy("library_id", *within).count().filter(f"count > {limit}")
    )
    if oversized.isEmpty():
        return small(*tables)
    oversized = materialize(oversized)

    def filter_tables(how: str) -> list[DataFrame]:
        return [lookup(table, oversized, "library_id", how) for table in tables]

    return small(*filter_tables("left_anti")).unionByName(
        large(*filter_tables("left_semi"))
    )


def max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))
