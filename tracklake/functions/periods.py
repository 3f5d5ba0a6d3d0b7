"""Time-based partitioning of the stored play history."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

PLAY_PERIOD = "play_period"

# Partition by month, e.g. 201901. Small, single-bucket warehouses partition by year, e.g. 201900.
PLAY_PERIOD_SQL = "year(played_at) * 100 + if({buckets} > 1, month(played_at), 0)"


def prune_to_months(plays: DataFrame, months: Iterable[tuple[int, int]]) -> DataFrame:
    """Prune partitions that cover none of ``months``, given as ``(year, month)`` pairs."""
    if PLAY_PERIOD not in plays.columns:
        return plays
    periods = {
        100 * year + month_part for year, month in months for month_part in (0, month)
    }
    return plays.filter(col(PLAY_PERIOD).isin(sorted(periods)))
