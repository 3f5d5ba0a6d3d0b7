"""Helpers for creating a Spark session and running independent jobs concurrently."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    # Unattended jobs should not expose the Spark UI unless it is explicitly enabled.
    "spark.ui.enabled": "false",
    # An import runs more distinct stages than fit in Spark's default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a column expression's call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Above this threshold, an IN filter on libraries is pushed down to Parquet as min/max only.
    "spark.sql.parquet.pushdown.inFilterThreshold": "256",
    # The play feeds keep a state row per play, far more than fits on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Spark kills an executor when a task runs out of memory, which ends the application in local mode.
# Fail only the task there, so that an OOM in one playlist view cannot stop the others.
LOCAL_SETTINGS = {"spark.executor.killOnFatalError.depth": "0"}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    if _is_local_master(_resolve_master(config)):
        config = LOCAL_SETTINGS | config
    return SparkSession.builder.appName("tracklake").config(map=config).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return _is_local_master(spark.sparkContext.master)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` before expensive per-row work if ``df`` has too few partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run Spark actions concurrently and return their results in submission order.

    Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        # Wrap each job separately so it gets its own copy of the local properties. Spark stores the
        # SQL execution ID there, so jobs sharing a copy would clear each other's ID.
        wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
    return [future.result() for future in futures]


class JobTimeoutError(Exception):
    """Raised when Spark jobs are cancelled for exceeding their ``time_limit``."""


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel the block's Spark jobs after ``seconds``, without affecting other threads' jobs."""
    if not seconds:
        yield
        return
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # Keep cancelling: a query runs many jobs, and the timeout may expire between two of them.
        while not finished.wait(1 if timed_out.is_set() else seconds):
            timed_out.set()
            sc.cancelJobsWithTag(tag)

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise JobTimeoutError(
                f"it ran for more than {seconds:g} seconds"
            ) from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(tag)


def _resolve_master(settings: Mapping[str, str]) -> str:
    """Return the effective master URL.

    Starts the JVM, since a master set by ``spark-submit`` or Spark defaults is only visible there.
    """
    SparkContext._ensure_initialized(conf=SparkConf().setAll(list(settings.items())))
    return settings.get("spark.master") or SparkConf().get("spark.master", "local")


def _is_local_master(master: str) -> bool:
    return master.split("[")[0] == "local"
