"""Read plain Parquet tables with explicit schemas, and write tables partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake.model import SCHEMAS, Tables


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(lambda name: read_table(spark, data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the table as a stream, which also picks up files that are added later."""
    # The streaming file source rejects a path to a single file; a glob matches a file or a folder.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )


def write_by_month(df: DataFrame, path: str) -> DataFrame:
    """Write a new table partitioned by ``year`` and ``month``, and read it back."""
    df.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
