"""Audit filter overlap: removal counts under any filter order, and each filter's Shapley value.

A *state* is a bitmask of the filters applied so far. A filter order is a path through the lattice
of states, and the rows removed by a step depend only on its *edge*: the source state and the filter.
Documents are therefore counted once, grouped by the set of filters they fail, and all other metrics
are derived from the edges. The number of orders through an edge is the number of paths into its
source times the number out of its target. Weighting a filter's edges this way gives its Shapley value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import permutations
from math import factorial
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    char_length,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from tracklake.llm.columns import unused_column_name
from tracklake.llm.texts import clean_text
from tracklake.operators.joins import lookup
from tracklake.sources.scratch import materialize

# Limit the size of the lattice and the table of filter orders, since both are sent to every task.
MAX_FILTERS = 10
MAX_LISTED_ORDERS = factorial(7)


@dataclass(frozen=True)
class FilterAudit:
    """The lattice of ``filters``, with one row in ``edges`` per ``part``, ``state`` and ``filter``.

    Each edge has the number of ``orders`` through it and these document counts: ``kept`` (remaining
    after it), ``removed`` (dropped by it), ``redundant`` (failing its filter but already removed),
    ``unique_fails`` (failing only its filter), and the removals in each ``losses`` category.
    """

    filters: tuple[str, ...]
    losses: tuple[str, ...]
    edges: DataFrame

    def shapley(self) -> DataFrame:
        """Return total (``shapley``) and mean (``share``) removals over all orders, per part and filter.

        The shares within a part sum to the number of documents removed by any filter.
        """
        weighted_sum = "sum(orders * removed)"
        return self.edges.groupBy("part", "filter").agg(
            expr(f"{weighted_sum} AS shapley"),
            expr(f"{weighted_sum} / sum(orders) AS share"),
        )

    def steps(
        self, separator: str = " > ", orders: Sequence[Sequence[str]] = ()
    ) -> DataFrame:
        """Return the edge counts and ``shapley`` for each ``step`` of each ``filter_order``.

        Lists all permutations unless ``orders`` is given. Explicit orders may omit filters.
        """
        if (len(orders) or factorial(len(self.filters))) > MAX_LISTED_ORDERS:
            raise ValueError(
                f"over {MAX_LISTED_ORDERS} orders cannot be listed; name fewer"
            )
        bits = self._bits()
        if not all(0 < len(order) == len(bits.keys() & order) for order in orders):
            raise ValueError(
                f"an order names some of {self.filters}, each at most once"
            )
        step_rows = [
            {
                "filter_order": separator.join(order),
                "step": i + 1,
                "state": sum(bits[applied] for applied in order[:i]),
                "filter": name,
            }
            for order in dict.fromkeys(map(tuple, orders or permutations(self.filters)))
            for i, name in enumerate(order)
        ]
        order_steps = self.edges.sparkSession.createDataFrame(
            pa.Table.from_pylist(step_rows)
        )
        metric_cols = (
            "kept",
            "removed",
            "redundant",
            "unique_fails",
            *self.losses,
            "shapley",
        )
        return (
            self.edges.join(self.shapley(), ["part", "filter"])
            .join(broadcast(order_steps), ["state", "filter"])
            .select(
                "part", "filter_order", col("step").cast("int"), *metric_cols, "filter"
            )
        )

    def cheapest_order(
        self, costs: Mapping[str, float]
    ) -> tuple[float, tuple[str, ...]]:
        """Return the minimum cost of applying all filters to all parts, and the order achieving it.

        ``costs`` gives each filter's cost per input document. The best order is the shortest path
        through the lattice, so only one count per edge is collected. Ties are broken by filter name.
        """
        totals = self.edges.groupBy("state", "filter").agg(expr("sum(kept + removed)"))
        input_counts = {(state, name): count for state, name, count in totals.collect()}
        bits, best_paths = self._bits(), [(0, ())]

        def extend_path(source: int, name: str) -> tuple[float, tuple[str, ...]]:
            cost, order = best_paths[source]
            return cost + costs[name] * input_counts.get((source, name), 0), (
                *order,
                name,
            )

        for state in range(1, 1 << len(bits)):
            candidates = (
                extend_path(state ^ bit, name)
                for name, bit in bits.items()
                if state & bit
            )
            best_paths.append(min(candidates))
        return best_paths[-1]

    def _bits(self) -> dict[str, int]:
        return {name: 1 << i for i, name in enumerate(self.filters)}


def audit_filters(
    docs: DataFrame,
    fail_conditions: Mapping[str, Column],
    part: Column | None = None,
    losses: Mapping[str, Column] | None = None,
) -> FilterAudit:
    """Audit filters in one pass, given the condition under which each one removes a row.

    Rows are grouped by ``part`` cast to string, with null treated as an empty string. ``losses``
    defines row categories whose removals are counted separately. Null conditions are treated as
    false. Every row is counted, including duplicates, and only columns referenced by the conditions
    matter. Empty input yields no parts. Only a few counts per part and task are shuffled, regardless
    of part size.
    """
    if not 0 < len(fail_conditions) <= MAX_FILTERS:
        raise ValueError(f"an audit takes from 1 to {MAX_FILTERS} filters")
    losses = losses or {}
    bits = (
        when(fails, 1 << i).otherwise(0)
        for i, fails in enumerate(fail_conditions.values())
    )
    histogram = docs.groupBy(
        coalesce(lit(part).cast("string"), lit("")).alias("part"),
        reduce(add, bits).alias("failed"),
    ).agg(
        F.count("*").alias("size"),
        *(count_if(condition).alias(name) for name, condition in losses.items()),
    )

    fails = expr("(failed & bit) <> 0")
    passed_prior = expr("(failed & state) = 0")

    def sum_if(name: str, condition: Column, value_col: str = "size") -> Column:
        return F.sum(when(condition, col(value_col)).otherwise(0)).alias(name)

    edges = (
        _explode_lattice_edges(histogram, list(fail_conditions))
        .groupBy("part", "state", "filter", "orders")
        .agg(
            sum_if("kept", passed_prior & ~fails),
            sum_if("removed", passed_prior & fails),
            sum_if("redundant", ~passed_prior & fails),
            sum_if("unique_fails", expr("failed = bit")),
            *(sum_if(name, passed_prior & fails, name) for name in losses),
        )
    )
    return FilterAudit(tuple(fail_conditions), tuple(losses), materialize(edges))


def count_lattice_paths(n_filters: int) -> tuple[list[int], list[int]]:
    """Count the paths from the empty state to each state, and from each state to the full state."""
    full_state = (1 << n_filters) - 1
    bits = [1 << i for i in range(n_filters)]
    paths_to = [1] * (full_state + 1)
    paths_from = [1] * (full_state + 1)
    for state in range(1, full_state + 1):
        paths_to[state] = sum(paths_to[state ^ bit] for bit in bits if state & bit)
    for state in reversed(range(full_state)):
        paths_from[state] = sum(
            paths_from[state | bit] for bit in bits if not state & bit
        )
    return paths_to, paths_from


def compute_text_metrics(
    docs: DataFrame, symbol_pattern: str = "[#$%&*|]"
) -> DataFrame:
    """Replace ``text`` with metrics for heuristic filters, overwriting columns of the same name.

    Adds ``n_words`` and ``n_distinct_words`` (split on ASCII whitespace), ``n_characters``,
    ``n_capitals`` (A-Z), ``has_symbol`` (matches ``symbol_pattern``) and ``is_copy`` (duplicates the
    text of a lower ``doc_id``). Null text is treated as empty. Each text is read once, in full,
    regardless of length. Rows sharing an id are not duplicates of each other, and rows with a null
    id are excluded from duplicate detection.
    """
    words_col, hash_col, min_id_col = (
        unused_column_name(docs, name) for name in ("words", "digest", "first")
    )
    cleaned = docs.withColumn("text", clean_text())
    tokenized = cleaned.withColumn(
        words_col, regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    counts = {
        "n_words": size(words_col),
        "n_distinct_words": size(array_distinct(words_col)),
        "n_characters": char_length("text"),
        "n_capitals": regexp_count("text", lit("[A-Z]")),
    }
    metrics = materialize(
        tokenized.withColumns(
            {name: count.cast("bigint") for name, count in counts.items()}
        )
        .withColumn("has_symbol", col("text").rlike(symbol_pattern))
        .withColumn(hash_col, unhex(sha2("text", 256)))
        .drop("text", words_col)
    )
    originals = materialize(
        metrics.groupBy(hash_col)
        .agg(F.min("doc_id").alias(min_id_col), F.max("doc_id").alias("last"))
        .filter(col(min_id_col) < col("last"))
        .drop("last")
    )
    is_duplicate = (col(min_id_col) < col("doc_id")).eqNullSafe(True)
    # Pack the caller's columns into a struct to avoid name collisions in the join.
    joined = lookup(
        metrics.select(struct("*").alias("row"), hash_col), originals, hash_col, "left"
    )
    return (
        joined.select("row.*", min_id_col)
        .withColumn("is_copy", is_duplicate)
        .drop(hash_col, min_id_col)
    )


def _explode_lattice_edges(df: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Explode each row into one per edge, adding ``state``, ``filter``, ``bit`` and ``orders``."""
    paths_to, paths_from = (
        lit(paths).cast("array<bigint>") for paths in count_lattice_paths(len(filters))
    )
    state, bit = col("state"), col("bit")
    return (
        df.select("*", posexplode(lit(filters)).alias("number", "filter"))
        .selectExpr("*", "shiftleft(1, number) AS bit")
        .selectExpr("*", f"explode(sequence(0, {(1 << len(filters)) - 1})) AS state")
        .filter("(state & bit) = 0")
        .withColumn("orders", paths_to[state] * paths_from[state + bit])
    )
