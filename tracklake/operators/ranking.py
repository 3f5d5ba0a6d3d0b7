"""Skew-tolerant ranking and running aggregates within groups.

A plain window sends each group to a single task. These operators give the same results without
that bottleneck.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tracklake.operators.joins import lookup
from tracklake.operators.skew import has_hot_group, salt
from tracklake.session import shuffle_partitions
from tracklake.sources.scratch import ScratchSpace, checkpoint

# Slices are hash-partitioned across tasks, so an even distribution needs several per task.
_SLICES_PER_TASK = 8

Order = Sequence[Column | str]


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int,
    output_col: str = "row_number",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``output_col``.

    Spark's window group limit optimisation keeps at most ``limit`` rows per group in each input
    partition before the shuffle, so even a skewed group shuffles few rows. If ``limit`` exceeds the
    threshold for that optimisation, a salted pass pre-filters the rows instead.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(output_col, row_number).filter(
            f"{output_col} <= {limit}"
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, *keys, salt(df)).drop(output_col)
    return limit_per_group(df, *keys).withColumn(
        output_col, expr(f"cast({output_col} AS bigint)")
    )


def first_rows(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_rows(df, keys, order, 1, "_place").drop("_place")


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str,
    agg_func: Callable[[Column | str], Column],
    value: Column,
    hot: bool | None = None,
) -> DataFrame:
    """Aggregate ``value`` over the preceding rows of each group into ``output_col``.

    The result is null for a group's first row. ``agg_func`` must be able to merge its own partial
    results, as ``sum``, ``min`` and ``max`` do.

    If a group is too large for one task, the rows are range-partitioned into evenly sized slices.
    Each slice is aggregated independently, seeded with one extra row holding the aggregate of the
    preceding slices. Pass ``hot`` to skip skew detection when the answer is already known from a
    cheaper table.
    """
    if not (has_hot_group(df, keys) if hot is None else hot):
        return df.withColumn(
            output_col, agg_func(value).over(_preceding_rows_window(keys, order))
        )

    num_slices = _SLICES_PER_TASK * shuffle_partitions(df.sparkSession)
    # Range bounds are sampled, so checkpoint to fix the slices before anything depends on them.
    sliced = checkpoint(
        df.repartitionByRange(num_slices, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                "_slice": spark_partition_id(),
                "_step": monotonically_increasing_id(),
                "_value": value,
            }
        )
    )
    seed_rows = (
        sliced.groupBy(*keys, "_slice")
        .agg(agg_func("_value").alias("_value"))
        .withColumn(
            "_value", agg_func("_value").over(_preceding_rows_window(keys, ["_slice"]))
        )
        .withColumn("_step", lit(-1))
    )
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            output_col,
            agg_func("_value").over(
                _preceding_rows_window([*keys, "_slice"], ["_step"])
            ),
        )
        .filter("_step >= 0")
        .drop("_slice", "_step", "_value")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str = "row_number",
    hot: bool | None = None,
) -> DataFrame:
    """Assign 1-based row numbers within each group, including skewed groups."""
    counted = running_aggregate(df, keys, order, output_col, F.sum, lit(1), hot)
    return counted.withColumn(output_col, expr(f"coalesce({output_col}, 0) + 1"))


def number_all_rows(
    df: DataFrame, order: Order, output_col: str = "row_number"
) -> DataFrame:
    """Assign global 1-based row numbers to a table of any size."""
    return number_rows(
        df.withColumn("_table", lit(0)), ["_table"], order, output_col
    ).drop("_table")


def rank_index(
    df: DataFrame, keys: Sequence[str], column: str, scratch: ScratchSpace
) -> DataFrame:
    """Build the bitmap index that ``as_ranks`` uses to dense-rank an integer ``column`` per group.

    Each row covers 64 consecutive integers, with a bit set for each value present and a count of
    the distinct values below that range. The index never has more rows than there are values, and
    has far fewer when the values are clustered.
    """
    bitmap_agg = expr(f"bit_or(shiftleft(1L, int({column} & 63))) AS _bits")
    words = df.dropna(subset=[*keys, column]).withColumn("_word", shiftright(column, 6))
    words = scratch.save(words.groupBy("_word", *keys).agg(bitmap_agg))
    return scratch.save(
        running_aggregate(words, keys, ["_word"], "_lower", F.sum, bit_count("_bits"))
    )


def as_ranks(
    df: DataFrame, keys: Sequence[str], column: str, index: DataFrame
) -> DataFrame:
    """Replace each value of ``column`` with its 1-based dense rank from a ``rank_index``."""
    words = df.withColumn("_word", shiftright(column, 6))
    rank = expr(
        f"coalesce(_lower, 0) + bit_count(shiftleft(_bits, 63 - int({column} & 63)))"
    )
    indexed = lookup(words, index, ["_word", *keys], "left")
    return indexed.withColumn(column, rank).select(*df.columns)


def _preceding_rows_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
