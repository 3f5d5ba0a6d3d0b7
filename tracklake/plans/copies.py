"""Copy stored tables into a new warehouse, merging duplicate libraries of the same collection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tracklake.model import NORMALISED_TABLES, Tables
from tracklake.operators.copies import (
    MERGED_LIBRARY_ID,
    merge_libraries,
    linked_libraries,
)
from tracklake.operators.joins import lookup
from tracklake.sources.folders import generate_unique_name
from tracklake.sources.scratch import leaving_nothing, write_and_read
from tracklake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class MergeResult:
    """The merged libraries' track mapping (``heirs``) and plays with no matching song (``strays``)."""

    heirs: DataFrame
    strays: DataFrame


def merge_copies_into(
    target: Warehouse, stored: Tables, extra_tables: Sequence[str] = ()
) -> MergeResult:
    """Load all libraries from ``stored`` into the new warehouse ``target``, merging duplicates.

    Reports are written under the target's ``_mergers`` folder. Unmatched plays are saved there in
    full and excluded from the play history, where they could wrongly join to a track from another
    library in the same merge. ``extra_tables`` are copied for the libraries that keep their id.
    ``stored`` is not modified.
    """
    spark = target.spark
    report_dir = f"{target.location}/_mergers/{generate_unique_name()}"
    with leaving_nothing(spark) as scratch:
        libraries = scratch.save(linked_libraries(stored.track, scratch))
        merged = merge_libraries(stored, libraries, scratch)
        result = MergeResult(
            write_and_read(merged.heirs, f"{report_dir}/heirs", spark),
            write_and_read(merged.strays, f"{report_dir}/strays", spark),
        )

        def exclude_libraries(excluded: DataFrame, name: str) -> DataFrame:
            return lookup(stored[name], excluded, "library_id", "left_anti")

        duplicates = libraries.filter(f"library_id <> {MERGED_LIBRARY_ID}")
        target.load(
            {
                n: exclude_libraries(libraries, n).unionByName(merged.tables[n])
                for n in NORMALISED_TABLES
            }
            | {name: exclude_libraries(duplicates, name) for name in extra_tables}
        )
    return result
