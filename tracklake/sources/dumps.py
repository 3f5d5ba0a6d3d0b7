"""Read table dumps of single-library databases from ``<root>/library_id=<id>/<table>.csv``.

Dumps use PostgreSQL's ``COPY ... CSV HEADER`` format: an unquoted empty field is null, a quoted one
is an empty string, and quotes are escaped by doubling. Columns may be in any order, and extra
columns are ignored. Executors list the files and stream them through Arrow's CSV reader, which
preserves string values byte for byte.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import csv
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    isnotnull,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructType

from tracklake.model import NORMALISED_TABLES, SCHEMAS
from tracklake.session import shuffle_partitions
from tracklake.sources.files import coalesce_batches, list_library_files, open_store
from tracklake.sources.folders import Folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 32 << 20


def list_dumps(spark: SparkSession, root: str) -> DataFrame:
    """List the dump files with their ``library_id``, ``table_name``, ``folder`` and ``size``."""
    files_df = list_library_files(spark, root, [".csv"])
    dumps_df = files_df.withColumn(
        "table_name", expr("left(file_name, length(file_name) - 4)")
    )
    return dumps_df.filter(col("table_name").isin(*NORMALISED_TABLES))


def read_dumps(
    dumps_df: DataFrame, root: str, table: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read ``table`` from the files listed in ``dumps_df``. An unreadable dump fails the job.

    Only string columns can contain line breaks, so a table without any, such as ``play``, is read
    in parallel in splits of ``split_bytes``.
    """
    spark = dumps_df.sparkSession
    root, schema = Folder(spark, root).uri, StructType.fromDDL(SCHEMAS[table])
    columns = [name for name in schema.names if name != "library_id"]
    is_splittable = all(schema[name].dataType != StringType() for name in columns)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_store(root)
        for split in (split for batch in batches for split in batch.to_pylist()):
            path = f"{base}/{split['folder']}/{table}.csv"
            library_id = split["library_id"]
            with filesystem.open_input_file(path) as file:
                source = (
                    _read_split(file, split["start"], split_bytes)
                    if is_splittable
                    else file
                )
                try:
                    for rows in _read_csv_as_strings(source, columns):
                        yield rows.append_column(
                            "library_id", pa.repeat(library_id, len(rows))
                        )
                except (pa.ArrowInvalid, pa.ArrowKeyError) as error:
                    raise ValueError(f"cannot read {path}: {error}") from error

    offsets = (
        f"sequence(0, greatest(size - 1, 0), {split_bytes})"
        if is_splittable
        else "array(0)"
    )
    raw_schema = ", ".join(f"{name} string" for name in [*columns, "library_id"])
    return (
        dumps_df.filter(col("table_name") == table)
        .selectExpr("library_id", "folder", f"explode({offsets}) AS start")
        .repartition(shuffle_partitions(spark), "folder", "start")
        .mapInArrow(lambda batches: coalesce_batches(read_splits(batches)), raw_schema)
        .select(
            *(
                _cast_or_raise(field.name, field.dataType.simpleString())
                for field in schema
            )
        )
    )


def _cast_or_raise(name: str, dtype: str) -> Column:
    value = col(name).try_cast(dtype)
    message = format_string(
        f"library %s has a {name} that is no {dtype}: %s", "library_id", name
    )
    return when(isnotnull(name), coalesce(value, raise_error(message))).alias(name)


def _read_csv_as_strings(
    source: pa.NativeFile, columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    return csv.open_csv(
        source,
        csv.ReadOptions(
            use_threads=False, block_size=min(source.size() + 1, SPLIT_BYTES)
        ),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            column_types=dict.fromkeys(columns, pa.string()),
            include_columns=columns,
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )


def _read_split(file: pa.NativeFile, start: int, size: int) -> pa.BufferReader:
    """Read the header and every line whose preceding line feed is in ``[start, start + size)``."""
    reader = io.BufferedReader(file)
    header = reader.readline()
    reader.seek(start)
    size -= len(reader.readline())
    return pa.BufferReader(
        header + (reader.read(size) + reader.readline() if size >= 0 else b"")
    )
