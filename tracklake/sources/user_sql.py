"""Validate and plan user SQL in an isolated session that exposes only the four warehouse tables.

The session disables ``${...}`` variable substitution, so a query cannot read the job's environment
or configuration. Running SQL directly on files is also disabled.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tracklake.failures import SPARK_ERRORS, root_cause_message
from tracklake.model import NORMALISED_TABLES, Tables
from tracklake.sources.folders import generate_unique_name

_SANDBOX_SETTINGS = {
    "spark.sql.variable.substitute": "false",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.debug.maxToStringFields": str(2**31 - 1),
}

# The option that lets XML functions open a file.
_FILE_OPTION = "(rowvalidationxsdpath,"

# Plan node prefix of the xpath functions, whose parser fetches any file or URL in a DOCTYPE.
_XPATH = "XPath"

# Plan nodes that produce rows without reading external data, and nodes that run external code.
_PLACEHOLDER_NODE = "LogicalRDD"
_SELF_CONTAINED_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}
_EXTERNAL_CODE_NODES = {"CallMethodViaReflection", "TryReflect", "ScriptTransformation"}
_PLAN_NODE = re.compile(r'"class":"([\w.]+)\.([\w$]+)","num-children":(\d+)')

# A column unique to each table, used to identify that table's scans.
_TABLE_BY_COLUMN = {
    "artist_name": "artist",
    "album_name": "album",
    "bpm": "track",
    "play_id": "play",
}


class QueryRejectedError(ValueError):
    """Raised when user SQL is not a single query over the four warehouse tables."""


class UserQuery:
    """User SQL validated as a single query that reads only the four ``tables``.

    Validation uses empty placeholder views with the same schemas and no backing files. Any other
    data source in the plan is therefore disallowed, and any error at this stage comes from the SQL.
    """

    def __init__(self, sql_text: str, tables: Tables) -> None:
        self._sql_text = sql_text
        self._spark = tables.track.sparkSession
        self._sandbox = _sandbox(self._spark)
        empty_rdd = self._spark.sparkContext.emptyRDD()
        for name in NORMALISED_TABLES:
            self._sandbox.createDataFrame(
                empty_rdd, tables[name].schema
            ).createTempView(name)
        try:
            self._trial = self._checked_plan()
        except SPARK_ERRORS as error:
            raise QueryRejectedError(root_cause_message(error)) from error

    def over(self, tables: Tables) -> DataFrame:
        """Return the query over ``tables`` as a lazy DataFrame in the caller's session."""
        for name in NORMALISED_TABLES:
            _rebind_to_session(tables[name], self._sandbox).createOrReplaceTempView(
                name
            )
        return _rebind_to_session(self._plan(), self._spark)

    def tables_across_libraries(self) -> set[str]:
        """Return the tables in which other libraries' rows may affect a library's query result.

        This probes predicate pushdown: Spark pushes a filter on the result's ``library_id`` down to
        a scan only if doing so cannot change the result. The probe filter is true for every real
        id, so it prunes no part of the plan. If the probe fails, all tables are returned.
        """
        sentinel = secrets.randbits(62) + 2**62
        optimizer = self._sandbox._jsparkSession.sessionState().optimizer()
        try:
            probe_df = self._trial.filter(
                xxhash64(col("library_id").cast("string")) != sentinel
            )
            # Subqueries are rewritten as joins last, so pushing filters into them takes a second pass.
            plan = optimizer.execute(probe_df._jdf.queryExecution().optimizedPlan())
        except SPARK_ERRORS:
            return set(NORMALISED_TABLES)
        probe_re = re.compile(
            rf"NOT \(xxhash64\(library_id#\d+, 42\) = {sentinel}\)", re.IGNORECASE
        )
        return {
            table
            for table, filters in _iter_scans(plan)
            if not any(map(probe_re.fullmatch, filters))
        }

    def _checked_plan(self) -> DataFrame:
        # Spark accepts only a single query as a view body, so no other statement can be executed.
        try:
            self._sandbox.sql(
                f"CREATE TEMPORARY VIEW trial_{generate_unique_name()} AS\n{self._sql_text}"
            )
        except AnalysisException as error:
            if error.getCondition() != "COLUMN_ALREADY_EXISTS":
                raise
        df = self._plan()
        plan = df._jdf.queryExecution().analyzed()
        if _FILE_OPTION in plan.toString().lower():
            raise QueryRejectedError("a playlist may not open files")
        for package, node, num_children in _PLAN_NODE.findall(plan.toJSON()):
            if node in _EXTERNAL_CODE_NODES:
                raise QueryRejectedError(
                    "a playlist may not call Java methods or scripts"
                )
            if node.startswith(_XPATH):
                raise QueryRejectedError(
                    "a playlist may not call xpath functions, which can open files"
                )
            is_source = num_children == "0" and "expressions" not in package
            if is_source and node not in {_PLACEHOLDER_NODE, *_SELF_CONTAINED_NODES}:
                raise QueryRejectedError(
                    f"a playlist may read only {', '.join(NORMALISED_TABLES)}"
                )
        return df

    def _plan(self) -> DataFrame:
        """Plan the query with unique column names, as views require. The first duplicate keeps its name."""
        df = self._sandbox.sql(self._sql_text)
        names = [column.lower() for column in df.columns]
        unique_names = (
            name if names.index(name) == i else f"{name} {i}"
            for i, name in enumerate(names)
        )
        return df.toDF(*unique_names)


def _sandbox(spark: SparkSession) -> SparkSession:
    """Create a restricted session with the SQL configuration of ``spark`` but not its temp views."""
    sandbox = spark.newSession()
    for key, value in spark.conf.getAll.items() - sandbox.conf.getAll.items():
        if spark.conf.isModifiable(key):
            sandbox.conf.set(key, value)
    for key, value in _SANDBOX_SETTINGS.items():
        sandbox.conf.set(key, value)
    return sandbox


def _rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return a DataFrame with the same plan as ``df``, bound to ``session``."""
    view_name = f"carried_{generate_unique_name()}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _iter_scans(
    plan: JavaObject, filters: tuple[str, ...] = ()
) -> Iterator[tuple[str, tuple[str, ...]]]:
    """Yield each scan's table name and the predicates of the filter directly above it."""
    if plan.nodeName() == _PLACEHOLDER_NODE:
        (column,) = _TABLE_BY_COLUMN.keys() & set(plan.schema().fieldNames())
        yield _TABLE_BY_COLUMN[column], filters
    node_filters = (
        tuple(_split_conjuncts(plan.condition())) if plan.nodeName() == "Filter" else ()
    )
    for child in _seq_to_list(plan.children()):
        yield from _iter_scans(child, node_filters)
    for subquery in _seq_to_list(plan.subqueries()):
        yield from _iter_scans(subquery)


def _split_conjuncts(condition: JavaObject) -> Iterator[str]:
    if condition.nodeName() == "And":
        for operand in _seq_to_list(condition.children()):
            yield from _split_conjuncts(operand)
    else:
        yield condition.toString()


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]
