"""Classify Spark exceptions as query errors or cluster failures."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (PySparkException, Py4JJavaError)

# SQLSTATE classes for errors caused by a statement or its data: unsupported feature, cardinality,
# data, constraint, syntax or access rule, program limit, and errors raised by the query itself.
_QUERY_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "23", "42", "54", "P0")

# Class name prefixes of storage, network, shuffle and memory exceptions.
_INFRASTRUCTURE_EXCEPTIONS = (
    "java.io.",
    "java.net.",
    "java.nio.channels.",
    "java.nio.file.",
    "java.lang.InterruptedException",
    "java.lang.OutOfMemoryError",
    "java.util.concurrent.TimeoutException",
    "org.apache.hadoop.",
    "org.apache.parquet.",
    "org.apache.spark.memory.",
    "org.apache.spark.rpc.",
    "org.apache.spark.shuffle.",
)

# Message fragments for jobs that Spark aborts because of lost executors or oversized task results.
_JOB_ABORT_MARKERS = ("ExecutorLostFailure", "spark.driver.maxResultSize")


def is_cluster_failure(error: Exception) -> bool:
    """Return whether the same query could plausibly succeed on a healthy cluster.

    The outermost classifiable cause takes precedence, so a malformed URL is not treated as a
    network failure.
    """
    causes = _java_causes(error)
    for cause in causes:
        if _has_query_error_sqlstate(cause):
            return False
        class_name = cause.getClass().getName()
        if class_name.startswith(_INFRASTRUCTURE_EXCEPTIONS):
            return True
        if class_name == "org.apache.spark.SparkException":
            condition = cause.getCondition() or ""
            # A job aborted because of lost executors has no error condition and no cause.
            if condition.startswith(("SPARK_JOB_CANCELLED", "FAILED_READ_FILE")) or (
                not condition and cause is causes[-1]
            ):
                return True
    return False


def is_query_error(error: Exception) -> bool:
    """Return whether Spark attributes the error to the statement or its data.

    Some errors are neither query errors nor cluster failures.
    """
    return any(
        map(_has_query_error_sqlstate, _java_causes(error))
    ) and not is_cluster_failure(error)


def is_exhaustion(error: Exception) -> bool:
    """Return whether memory may have run out, which a heavy query can cause on any cluster."""
    class_names = (cause.getClass().getName() for cause in _java_causes(error))
    if any(name.endswith("OutOfMemoryError") for name in class_names):
        return True
    return any(marker in root_cause_message(error) for marker in _JOB_ABORT_MARKERS)


def root_cause_message(error: Exception) -> str:
    """Return the first line of the root cause's message."""
    causes = _java_causes(error)
    message = (
        (causes[-1].getMessage() or causes[-1].toString()) if causes else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__


def _has_query_error_sqlstate(cause: JavaObject) -> bool:
    return "getSqlState" in dir(cause) and (cause.getSqlState() or "").startswith(
        _QUERY_ERROR_SQLSTATE_CLASSES
    )


def _java_causes(error: Exception) -> list[JavaObject]:
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    causes = []
    while cause is not None:
        causes.append(cause)
        cause = cause.getCause()
    return causes
