"""Split a table of benchmark items or search queries into blocks that each fit in memory."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tracklake.llm.texts import clean_text
from tracklake.sources.files import open_store
from tracklake.sources.scratch import materialize


@dataclass(frozen=True)
class StoredBlocks:
    """Blocks stored as Parquet files in shared storage, which tasks read one at a time."""

    uris: tuple[str, ...]

    def __iter__(self) -> Iterator[pa.Table]:
        for filesystem, path in map(open_store, self.uris):
            with filesystem.open_input_file(path) as file:
                yield parquet.ParquetFile(file).read(use_threads=False)


def distribute_blocks(items: DataFrame, block_bytes: int) -> Iterable[pa.Table]:
    """Return distinct ``item_id`` and ``text`` rows in blocks of about ``block_bytes`` for tasks.

    If the items fit in a single block, they are collected and serialized with the tasks. Larger
    inputs are written to shared storage and never collected to the driver.
    """
    distinct_df, num_blocks = _deduplicate_and_count_blocks(items, block_bytes)
    if num_blocks == 1:
        return [distinct_df.toArrow()]
    return StoredBlocks(
        tuple(
            map(unquote, materialize(distinct_df.repartition(num_blocks)).inputFiles())
        )
    )


def fetch_blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Collect distinct items to the driver, one block of about ``block_bytes`` at a time.

    Yields at least one block. All rows with the same ``item_id`` are in the same block.
    """
    distinct_df, num_blocks = _deduplicate_and_count_blocks(items, block_bytes)
    for block_id in range(num_blocks):
        yield distinct_df.filter(
            pmod(xxhash64("item_id"), lit(num_blocks)) == block_id
        ).toArrow()


def _deduplicate_and_count_blocks(
    items: DataFrame, block_bytes: int
) -> tuple[DataFrame, int]:
    distinct_df = items.select("item_id", clean_text().alias("text")).distinct()
    (total_bytes,) = distinct_df.selectExpr(
        "sum(octet_length(concat_ws(' ', item_id, text)))"
    ).first()
    return distinct_df, max(math.ceil((total_bytes or 0) / block_bytes), 1)
