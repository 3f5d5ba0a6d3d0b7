"""Fault injection: interrupt an import to verify crash recovery on real data."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from tracklake.sources.warehouse import Warehouse


class _SimulatedCrash(Exception):
    pass


class _CrashingWarehouse(Warehouse):
    def __init__(self, warehouse: Warehouse, written: Collection[str]) -> None:
        self._written = written
        super().__init__(warehouse.spark, warehouse.schema, warehouse.location)

    def publish(
        self, name: str, commit: str, partitions: Sequence[int], below: int | None
    ) -> None:
        if name not in self._written:
            raise _SimulatedCrash(name)
        super().publish(name, commit, partitions, below)


def crash_between_writes(
    warehouse: Warehouse, job: Callable[[Warehouse], object], written: Collection[str]
) -> None:
    """Run ``job`` and simulate a crash when it tries to publish a table not in ``written``."""
    try:
        job(_CrashingWarehouse(warehouse, written))
    except _SimulatedCrash:
        return
    raise RuntimeError("the job ended before it could be stopped")
