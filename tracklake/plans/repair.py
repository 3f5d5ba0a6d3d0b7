"""Copy stored tables into a new warehouse, repairing constraint violations."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tracklake.model import Tables
from tracklake.operators.quality import all_violations
from tracklake.operators.repair import assign_repair_actions
from tracklake.session import run_in_parallel
from tracklake.sources.folders import generate_unique_name
from tracklake.sources.scratch import ScratchSpace, write_and_read
from tracklake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPAIRABLE_TABLES = ("album", "track", "play")


@dataclass(frozen=True)
class RepairResult:
    """The ``actions`` taken, the full rows in ``quarantine``, and any remaining violations.

    ``breaches`` can only contain duplicate ids or names, where no rule decides which row to keep.
    """

    actions: DataFrame
    quarantine: Tables
    breaches: DataFrame


def repair_into(
    target: Warehouse,
    source: Tables,
    clock: datetime | None = None,
    passthrough_tables: Sequence[str] = (),
) -> RepairResult:
    """Load the valid rows of ``source`` into the new warehouse ``target``, preserving their ids.

    Rejected and merged rows are quarantined under the target's ``_repairs`` folder, along with the
    reports. ``artist`` and ``passthrough_tables`` are copied unchanged. ``source`` is never
    modified, and an interrupted repair is safe to rerun.
    """
    spark = target.spark
    folder = f"{target.location}/_repairs/{generate_unique_name()}"

    def save_output(name: str, df: DataFrame) -> DataFrame:
        return write_and_read(df, f"{folder}/{name}", spark)

    with ScratchSpace(spark) as scratch:
        classified = assign_repair_actions(source, scratch, clock)
        valid = {
            name: classified[name].filter("action IS NULL OR action = 'moved'")
            for name in _REPAIRABLE_TABLES
        }
        valid["play"] = valid["play"].withColumn(
            "track_id", coalesce("kept_id", "track_id")
        )
        actions, *quarantine = run_in_parallel(
            spark,
            partial(save_output, "actions", _action_report(classified)),
            *(
                partial(save_output, name, classified[name].filter("action <> 'moved'"))
                for name in _REPAIRABLE_TABLES
            ),
        )
        target.load(
            valid | {name: source[name] for name in ("artist", *passthrough_tables)}
        )

    audit = all_violations(target.tables(), clock).filter(
        "table_name <> 'staged_tracks'"
    )
    violations = save_output("breaches", audit)
    if not violations.isEmpty():
        log.warning(
            "the repaired tables still break constraints; see %s/breaches", folder
        )
    return RepairResult(
        actions, Tables.of(**dict(zip(_REPAIRABLE_TABLES, quarantine))), violations
    )


def _action_report(classified: Tables) -> DataFrame:
    def select_actions(name: str) -> DataFrame:
        columns = (f"'{name}' AS table_name", f"{name}_id AS row_id", "library_id")
        return (
            classified[name]
            .filter("action IS NOT NULL")
            .selectExpr(*columns, "action", "kept_id")
        )

    return reduce(DataFrame.union, map(select_actions, _REPAIRABLE_TABLES))
