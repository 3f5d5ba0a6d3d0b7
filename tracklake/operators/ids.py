"""Assign 64-bit surrogate ids to new rows without a shuffle.

Ids are not hashes, because 64-bit hashes would collide across the billions of rows in a large play
table. Instead, each row gets a unique ``serial``, which is added to the first free id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from tracklake.model import TABLES_BY_ID_COLUMN, Tables
from tracklake.sources.scratch import ScratchSpace

_MAX_ID = 2**63 - 1
_PIVOT = 2**62

# The two bit fields of monotonically_increasing_id().
_PARTITION_ID_SQL = "shiftright(serial, 33)"
_ROW_IN_PARTITION_SQL = f"(serial & {2**33 - 1})"


class NumberedRows(NamedTuple):
    """``rows`` with a unique ``serial`` in the range ``[0, span)``."""

    rows: DataFrame
    span: int


class FreeIdRange(NamedTuple):
    """A range of unused ``column`` values, from ``first`` to ``last`` inclusive."""

    column: str
    first: int
    last: int

    def sql_for(self, numbered: NumberedRows) -> str:
        """Return a SQL expression that maps each row's ``serial`` to an id in this range."""
        if self.first + numbered.span - 1 > self.last:
            raise OverflowError(
                f"too few free values of {self.column} after {self.first - 1}"
            )
        return f"{self.first}L + serial"


# Reserves ids in a column for numbered rows and returns the SQL that maps a serial to its id.
ReserveIds = Callable[[str, NumberedRows], str]


def save_numbered(rows: DataFrame, scratch: ScratchSpace) -> NumberedRows:
    """Add a unique ``serial`` to ``rows``, persisting them so it is stable across task retries."""
    saved, row_count = scratch.save_counted(
        rows.withColumn("serial", monotonically_increasing_id())
    )
    if row_count is not None:
        return NumberedRows(
            saved.withColumn("serial", expr(_ROW_IN_PARTITION_SQL)), row_count
        )
    num_partitions, max_partition_rows = saved.selectExpr(
        f"coalesce(max({_PARTITION_ID_SQL}) + 1, 0)",
        f"coalesce(max({_ROW_IN_PARTITION_SQL}) + 1, 0)",
    ).first()
    # Interleave serials across partitions, so gaps come only from uneven partition sizes.
    serial = expr(f"{_ROW_IN_PARTITION_SQL} * {num_partitions} + {_PARTITION_ID_SQL}")
    return NumberedRows(
        saved.withColumn("serial", serial), num_partitions * max_partition_rows
    )


def find_free_ids(column: str, stored: Sequence[DataFrame]) -> FreeIdRange:
    """Find a range of ids that no table in ``stored`` uses in ``column``.

    ``stored`` must include tables that use the id as a foreign key, or a new id could match a
    dangling reference. The range is the gap around 2**62, so it starts after the maximum id unless
    that id is at least 2**62.
    """
    if not stored:
        return FreeIdRange(column, 1, _MAX_ID)
    used_ids = reduce(DataFrame.union, (table.select(column) for table in stored))
    bounds = used_ids.selectExpr(
        f"greatest(max({column}) FILTER (WHERE {column} < {_PIVOT}), 0) + 1",
        f"coalesce(min({column}) FILTER (WHERE {column} >= {_PIVOT}) - 1, {_MAX_ID})",
    )
    return FreeIdRange(column, *bounds.first())


def dry_run_id_allocator(stored: Tables) -> ReserveIds:
    """Return an allocator that finds free ids in ``stored`` without recording a reservation."""

    def reserve_ids(column: str, numbered: NumberedRows) -> str:
        return find_free_ids(
            column, [stored[name] for name in TABLES_BY_ID_COLUMN[column]]
        ).sql_for(numbered)

    return reserve_ids


def with_ids(
    rows: DataFrame, column: str, reserve_ids: ReserveIds, scratch: ScratchSpace
) -> DataFrame:
    numbered = save_numbered(rows, scratch)
    return numbered.rows.selectExpr(
        "* EXCEPT (serial)", f"{reserve_ids(column, numbered)} AS {column}"
    )


def assign_ids(
    rows: DataFrame, column: str, stored: Sequence[DataFrame], scratch: ScratchSpace
) -> DataFrame:
    """Add ``column`` with unique ids that no table in ``stored`` uses or references."""
    id_range = find_free_ids(column, stored)
    return with_ids(
        rows, column, lambda _, numbered: id_range.sql_for(numbered), scratch
    )
