"""Intermediate results in the cluster's shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tracklake.session import is_local
from tracklake.sources.folders import Folder, ManagedFolder, generate_unique_name

# zstd compresses names, paths and playlist text much better than Spark's default, Snappy.
PARQUET_CODEC = "zstd"

_ENCLOSING_JOB: ContextVar[ScratchSpace | None] = ContextVar(
    "enclosing_job", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tracklake-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    return ManagedFolder(spark, get_checkpoint_dir(spark), f"tracklake_{purpose}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to avoid recomputing a result that is returned or read twice."""
    if _ENCLOSING_JOB.get():
        return materialize(rows)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a typically small DataFrame for use in a plan returned to the caller.

    This gives Spark accurate size statistics for join planning, so it does not shuffle the other
    side only to find that this one can be broadcast. As with a checkpoint, the files are retained.
    """
    return (_ENCLOSING_JOB.get() or ScratchSpace(rows.sparkSession)).save(rows)


@contextmanager
def leaving_nothing(
    spark: SparkSession, one_task_bytes: int = 0
) -> Iterator[ScratchSpace]:
    """Yield a job-scoped scratch space that also stores the job's checkpoints.

    It is deleted on exit, so use it only for jobs that do not return a lazy DataFrame.
    """
    with ScratchSpace(spark, one_task_bytes) as scratch:
        token = _ENCLOSING_JOB.set(scratch)
        try:
            yield scratch
        finally:
            _ENCLOSING_JOB.reset(token)


class ScratchSpace:
    """A per-job folder of intermediate Parquet tables.

    Unlike a checkpoint, a Parquet table has accurate size statistics and supports column pruning,
    which keeps iterative plans cheap. As a context manager, it deletes the folder on exit.

    A table of at most ``one_task_bytes`` is read back as a single partition, so grouping it needs
    no shuffle. This suits jobs that never fan out the rows of such a table. If it is found to be
    empty, it is returned as an empty relation so that Spark can optimize away joins with it.
    """

    def __init__(self, spark: SparkSession, one_task_bytes: int = 0) -> None:
        self.spark = spark
        self._one_task_bytes = one_task_bytes
        self._folder = new_scratch_folder(spark, "scratch")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove()

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and return a DataFrame backed by the written files."""
        return self.save_counted(rows)[0]

    def save_counted(self, rows: DataFrame) -> tuple[DataFrame, int | None]:
        """Like ``save``, but also return the row count if the output is a single small file."""
        path = f"{self._folder.uri}/{generate_unique_name()}"
        saved_df = write_and_read(rows, path, self.spark)
        max_bytes = self._one_task_bytes
        if (
            not max_bytes
            or (folder := Folder(self.spark, path)).size_in_bytes() > max_bytes
        ):
            return saved_df, None
        row_count = folder.rows_of_only_file()
        return saved_df.limit(0) if row_count == 0 else saved_df.coalesce(1), row_count

    def series(self) -> TableSeries:
        return TableSeries(self.spark, f"{self._folder.uri}/{generate_unique_name()}")


class TableSeries:
    """Tables with the same schema, written one per iteration and read back as their union."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def save(self, rows: DataFrame) -> DataFrame:
        return write_and_read(
            rows, f"{self._path}/{generate_unique_name()}", self._spark
        )

    def whole(self) -> DataFrame:
        return self._spark.read.parquet(self._path, recursiveFileLookup=True)


def write_and_read(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    """Write ``rows`` as a new Parquet table and read it back in the ``spark`` session."""
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)
