"""Helpers for starting streaming queries and updating tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tracklake.plans.compaction import DEFAULT_MAX_SMALL_FILES, compact
from tracklake.sources.scratch import ScratchSpace
from tracklake.sources.store import TableStore, TableWrite

# Number of micro-batches between small-file compactions. Set to 0 to disable compaction.
COMPACT_EVERY_SETTING = "spark.tracklake.compactEvery"


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Trigger every ``interval``, such as ``"2 hours"``; if unset, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_foreach_batch(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    batch_handler: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch and a commit label that is stable across retries.

    The checkpoint is kept inside the store so that batch ids and commits stay in sync. As the store's
    only writer, the stream must also compact it, or each micro-batch would open ever more files.
    """
    compact_every = int(
        store.spark.conf.get(COMPACT_EVERY_SETTING, str(DEFAULT_MAX_SMALL_FILES))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.finish_interrupted()
        batch_handler(batch_df, f"{name}_{batch_id:010d}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact(store, max_small_files=compact_every)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(writer, f"{store.location}/_checkpoints/{name}", interval)


def start_incremental_writes(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    build_writes: Callable[[DataFrame, ScratchSpace], Sequence[TableWrite]],
    interval: str | None,
) -> StreamingQuery:
    """Commit the writes returned by ``build_writes`` exactly once per micro-batch.

    Every action recomputes the batch, so ``build_writes`` should materialise a stateful batch first.
    """

    def commit_batch(batch_df: DataFrame, label: str) -> None:
        if store.is_committed(label):
            # An already committed batch must still be executed for Spark to persist its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with ScratchSpace(store.spark) as scratch:
            store.commit(label, *build_writes(batch_df, scratch))

    return start_foreach_batch(stream_df, store, name, commit_batch, interval)
