import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_matches_sql, assert_same_rows, create_df
from tracklake.llm import queries
from tracklake.llm.filter_audit import (
    audit_filters,
    count_lattice_paths,
    compute_text_metrics,
)


@pytest.mark.parametrize("filters", [1, 5, 10])
def test_lattice_path_counts_match_permutations_before_and_after_each_state(filters):
    for state, path_counts in enumerate(zip(*count_lattice_paths(filters))):
        n_applied = state.bit_count()
        assert path_counts == (
            math.factorial(n_applied),
            math.factorial(filters - n_applied),
        )


def test_audit_matches_brute_force_over_all_filter_orders(spark, as_on_a_cluster):
    rng = random.Random(0)
    filter_names = ["part", "state", "failed", "bit"]
    rows = [
        {
            name: rng.choice([True, False, False, None])
            for name in [*filter_names, "good"]
        }
        | {"shelf": rng.choice([1, 1, 1, 2, None])}
        for _ in range(300)
    ]
    expected, shapley = [], Counter()
    for group_key, group_label in ((1, "1"), (2, "2"), (None, "")):
        group_rows = [row for row in rows if row["shelf"] == group_key]
        for order in permutations(filter_names):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                removed = [row for row in remaining if row[name]]
                remaining = [row for row in remaining if not row[name]]
                failing = [row for row in group_rows if row[name]]
                n_exclusive = sum(
                    sum(bool(row[other]) for other in filter_names) == 1
                    for row in failing
                )
                n_good_removed = sum(bool(row["good"]) for row in removed)
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    n_exclusive,
                    n_good_removed,
                )
                expected.append((group_label, " > ".join(order), step, *counts, name))
                shapley[group_label, name] += len(removed)

    schema = (
        ", ".join(f"{name} boolean" for name in [*filter_names, "good"]) + ", shelf int"
    )
    docs = with_conflicting_columns(create_df(spark, schema, rows))
    failure_conditions = {name: col(name) for name in filter_names}
    audit = audit_filters(docs, failure_conditions, col("shelf"), {"good": col("good")})
    assert_same_rows(
        audit.steps().collect(),
        [(*row, shapley[row[0], name], name) for *row, name in expected],
    )
    removed_by_any = sum(any(row[name] for name in filter_names) for row in rows)
    assert sum(row.share for row in audit.shapley().collect()) == pytest.approx(
        removed_by_any
    )


def test_computes_shapley_values_without_enumerating_orders(spark):
    failure_conditions = {f"over {limit}": col("id") > limit for limit in range(9)}
    audit = audit_filters(spark.range(10), failure_conditions)
    shapley_values = {
        row["filter"]: row.share
        for row in audit.shapley().filter("part = ''").collect()
    }
    expected = {
        f"over {limit}": sum(1 / n for n in range(limit + 1, 10)) for limit in range(9)
    }
    assert shapley_values == pytest.approx(expected)
    with pytest.raises(ValueError, match="cannot be listed"):
        audit.steps()


def test_steps_supports_explicit_orders_with_many_filters(spark):
    audit = audit_filters(
        spark.range(10), {str(limit): col("id") > limit for limit in range(9)}
    )
    steps_df = audit.steps("", ["736", "0", "736"]).select(
        "filter_order", "step", "kept", "removed"
    )
    expected = [("736", 1, 8, 2), ("736", 2, 4, 4), ("736", 3, 4, 0), ("0", 1, 1, 9)]
    assert_same_rows(steps_df.collect(), expected)
    for order in ("77", "7x", ""):
        with pytest.raises(ValueError, match="at most once"):
            audit.steps(orders=[order])


def test_cheapest_order_matches_brute_force(spark):
    divisors = {"e": 2, "d": 3, "c": 4, "b": 6, "a": 7}
    failure_conditions = {
        name: col("id") % divisor == 0 for name, divisor in divisors.items()
    }
    audit = audit_filters(spark.range(200), failure_conditions, col("id") % 5)

    def evaluate_order(order, costs):
        remaining, total = range(200), 0
        for name in order:
            remaining, total = [
                n for n in remaining if n % divisors[name]
            ], total + costs[name] * len(remaining)
        return total, order

    for per_row_costs in ([1, 1, 1, 1, 1], [9, 5, 2, 1, 3], [0, 0, 0, 0, 0]):
        costs = dict(zip(divisors, per_row_costs))
        assert audit.cheapest_order(costs) == min(
            evaluate_order(o, costs) for o in permutations(divisors)
        )
    assert audit_filters(spark.range(0), failure_conditions).cheapest_order(
        divisors
    ) == (0, tuple("abcde"))


def test_compute_text_metrics_handles_edge_cases(spark):
    rows = compute_text_metrics(make_edge_case_documents(spark)).collect()
    assert all(
        row[name] == "mine"
        for row in rows
        for name in set(CONFLICTING_COLUMN_NAMES) - {"n_words"}
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    assert [row.doc_id for row in rows if row.is_copy] == [1]
    (long_doc,), words = [
        row for row in rows if row.doc_id == 6
    ], VERY_LONG_TEXT.split()
    assert (long_doc.n_words, long_doc.n_distinct_words) == (
        len(words),
        len(set(words)),
    )


def test_filter_interactions_matches_sql_at_filter_boundaries(spark, tmp_path):
    def generate_text(n_distinct, n_words):
        return "\x0b".join(f"w{min(i, n_distinct - 1)}" for i in range(n_words))

    texts = [
        *EDGE_CASE_TEXTS[:-1],
        generate_text(49, 49),
        generate_text(50, 50),
        generate_text(65, 100),
        generate_text(64, 100),
    ]
    texts += [
        "A" + "🎶" * 19,
        "A" + "É" * 18,
        "a b " * 60,
        f"{generate_prose(1)} |",
        generate_prose(2),
        generate_prose(2),
    ]
    docs = [
        (-i, text, None, [None, "", "s"][i % 3]) for i, text in enumerate(texts * 2)
    ]
    labels = [(-i, [1, 0, None][i % 3], i % 2) for i in range(-3, 25)]
    corpus_dir = write_corpus(tmp_path, documents=docs, labels=labels)
    result_df = queries.filter_interactions(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, queries.FILTER_INTERACTIONS_SQL)


def test_filter_interactions_matches_sql_and_scans_text_once(
    spark, data_dir, written_plans
):
    result_df = queries.filter_interactions(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries.FILTER_INTERACTIONS_SQL)
    assert "".join(written_plans).count("text:string") == 1
    assert not re.search("Python|Cartesian|NestedLoop", "".join(written_plans))
