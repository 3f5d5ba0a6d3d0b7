"""Helpers for building small test tables and comparing results."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklake.model import SCHEMAS

_DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def at(text):
    return datetime.fromisoformat(text)


def arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples; ``schema`` is a table name or DDL string."""
    schema = SCHEMAS.get(schema, schema)
    columns = StructType.fromDDL(schema).names
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return spark.createDataFrame(arrow_table(schema, records), schema)


def append_rows(folder, table_name, rows):
    """Append rows to a table in ``folder`` as a new Parquet part file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(arrow_table(SCHEMAS[table_name], rows), part_path)


def write_tables(folder, **tables):
    """Write all tables to ``folder`` and return its path. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        append_rows(folder, table_name, tables.get(table_name, []))
    return str(folder)


def read_table_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to nine decimal places."""
    return Counter(
        tuple(f"{value:.9f}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra, such as {extra[:3]}\n{len(missing)} missing, such as {missing[:3]}"


def run_sql(folder, sql):
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
        )
    return connection.execute(sql)


def assert_matches_sql(actual_df, folder, sql):
    """Assert that the DataFrame's columns, types and rows match the DuckDB result for ``sql``."""
    expected = run_sql(folder, sql)
    expected_dtypes = [
        (name, _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()))
        for name, dtype, *_ in expected.description
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(actual_df.collect(), expected.fetchall())
