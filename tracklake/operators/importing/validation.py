"""Validate incoming rows against the warehouse constraints."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tracklake.functions.times import timestamp_literal
from tracklake.model import EARLIEST_RELEASE_YEAR, LATEST_RELEASE_YEAR, MAX_ID_LENGTH
from tracklake.operators.joins import lookup
from tracklake.sources.scratch import ScratchSpace

# Row-level rules for typed rows: rule name -> SQL predicate that is true on a violation.
_ROW_RULES = {
    "missing_value": (
        "track_name IS NULL OR itunes_id IS NULL "
        "OR length IS NULL AND find_in_set('total_time', malformed) = 0"
    ),
    "malformed_value": "malformed <> ''",
    "long_id": f"char_length(itunes_id) > {MAX_ID_LENGTH}",
    "negative_count": "play_count < 0",
    "future_date": "date_added > clock",
}


def constraint_violations(
    rows: DataFrame,
    snapshot_key: Sequence[str],
    row_key: str,
    scratch: ScratchSpace,
    clock: datetime | None = None,
) -> DataFrame:
    """Return one row per distinct typed row and violated ``rule``.

    ``snapshot_key`` lists the columns that identify a snapshot. ``row_key`` names the column that
    identifies a row; only duplicate rows share its value.
    """
    rule_exprs = ", ".join(
        f"if({predicate}, '{rule}', NULL)" for rule, predicate in _ROW_RULES.items()
    )
    row_violations = (
        rows.withColumn("clock", timestamp_literal(clock))
        .selectExpr("*", f"explode(array({rule_exprs})) AS rule")
        .filter("rule IS NOT NULL")
    )

    def format_violations(invalid_rows: DataFrame, rule_expr: str) -> DataFrame:
        columns = (
            *snapshot_key,
            row_key,
            f"{rule_expr} AS rule",
            "itunes_id AS persistent_id",
        )
        return invalid_rows.selectExpr(*columns)

    return (
        format_violations(row_violations, "rule")
        .union(
            format_violations(
                rows_with_duplicate_ids(rows, snapshot_key, row_key, scratch),
                "'shared_id'",
            )
        )
        .union(
            format_violations(
                _rows_with_invalid_year(rows, snapshot_key), "'year_range'"
            )
        )
        .distinct()
    )


def rows_with_duplicate_ids(
    rows: DataFrame, snapshot_key: Sequence[str], row_key: str, scratch: ScratchSpace
) -> DataFrame:
    """Return rows whose ``itunes_id`` appears with more than one ``row_key`` in their snapshot."""
    rows_with_id = rows.filter("itunes_id IS NOT NULL")
    duplicate_ids = scratch.save(
        rows_with_id.groupBy("itunes_id", *snapshot_key)
        .agg(expr(f"min(xxhash64({row_key})) <> max(xxhash64({row_key})) AS is_shared"))
        .filter("is_shared")
    )
    return lookup(
        rows_with_id, duplicate_ids, ["itunes_id", *snapshot_key], "left_semi"
    )


def _rows_with_invalid_year(rows: DataFrame, snapshot_key: Sequence[str]) -> DataFrame:
    """Return rows whose year is out of range and is their album's maximum, the only one stored."""
    album_key = [*snapshot_key, "artist_name", "album_name"]
    out_of_range = f"year NOT BETWEEN {EARLIEST_RELEASE_YEAR} AND {LATEST_RELEASE_YEAR}"
    invalid_years = (
        rows.groupBy(*album_key).agg(expr("max(year) AS year")).filter(out_of_range)
    )
    return lookup(
        rows.filter(out_of_range), invalid_years, [*album_key, "year"], "left_semi"
    )
