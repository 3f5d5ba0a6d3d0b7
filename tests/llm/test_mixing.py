import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, create_df, read_table_rows
from tracklake.llm.mixing import assign_cyclic_weights, plan_mix
from tracklake.llm.queries import source_mix

WEIGHTS_SCHEMA = "source string, weight double"


def _expected_targets(sizes, budget=1):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, cycle((5, 2, 1)))), {}
    while weights:
        remaining = Fraction(budget) * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped = {
            name: 3 * sizes[name] for name in weights if shares[name] > 3 * sizes[name]
        }
        targets |= capped or shares
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def test_thresholds_match_hash_order_and_samples_are_nested_across_budgets(
    spark, as_on_a_cluster
):
    rng = random.Random(0)
    doc_counts = {"hot": 300, "B": 4, "a": 40, "～": 25, "🎶": 60, "": 12, None: 30}
    texts = [
        ("word\x0b" * rng.randint(0, 40), None, source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ] + [(None, None, "mute")]
    docs_df = documents(spark, texts)
    budgets = (0.25, 1, 2, 4)
    mix = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), budgets, bucket_bits=4
    )
    sampling_hashes = {row.doc_id: row.lot for row in mix.sizes.collect()}

    sizes = Counter()
    groups = defaultdict(list)
    copies = defaultdict(list)
    for text, _, source in texts:
        sizes[source] += len((text or "").split())
    for row in sorted(
        mix.ledger().collect(),
        key=lambda row: (row.budget, sampling_hashes[row.doc_id]),
    ):
        groups[row.budget, row.source].append(row)
        copies[row.doc_id].append(row.copies)

    assert len(groups) == len(budgets) * len(sizes)
    for (budget, source), rows in groups.items():
        target = _expected_targets(sizes, budget)[source]
        assert all(row.target == pytest.approx(float(target)) for row in rows)
        assert {row.source_size for row in rows} == {sizes[source]}
        copies_in_hash_order = [row.copies for row in rows]
        assert copies_in_hash_order == sorted(copies_in_hash_order, reverse=True)
        cumulative_sizes = accumulate([row.size for row in rows] * 3, initial=0)
        min_error = min(abs(word_count - target) for word_count in cumulative_sizes)
        assert abs(sum(row.taken for row in rows) - target) <= min_error + 1
    assert all(
        counts == sorted(counts) and counts[-1] <= 3 for counts in copies.values()
    )

    sampled_rows = mix.draw(docs_df, budget=2).select("doc_id", "epoch").collect()
    assert_same_rows(
        sampled_rows,
        [
            (doc_id, n + 1)
            for doc_id, counts in copies.items()
            for n in range(counts[2])
        ],
    )


def test_sources_with_zero_or_missing_weight_are_not_sampled(spark):
    docs_df = documents(spark, [("a b", None, source) for source in "xyz"])
    allocation_df = plan_mix(
        docs_df, create_df(spark, WEIGHTS_SCHEMA, [("x", 1.0), ("y", 0.0), ("w", 9.0)])
    ).ledger()
    assert_same_rows(
        allocation_df.select("source", "taken").collect(),
        [("x", 6), ("y", 0), ("z", 0)],
    )


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df, (1,)), budgets=[2])
    sizes = [*enumerate([0, 0, 0, 3, 1, 1, 300_000]), (50, 60), (50, 60), (None, 60)]
    allocation_rows = mix.ledger().select("doc_id", "size", "taken").collect()
    assert_same_rows(
        allocation_rows, [(doc_id, size, 2 * size) for doc_id, size in sizes]
    )

    sampled_rows = mix.draw(docs_df, budget=2).drop("text").collect()
    assert Counter(row.epoch for row in sampled_rows) == {1: len(sizes), 2: len(sizes)}
    assert all(
        row[name] == "mine"
        for row in sampled_rows
        for name in set(CONFLICTING_COLUMN_NAMES) - {"epoch"}
    )


def test_source_mix_meets_targets_regardless_of_partitioning(
    spark, data_dir, configure
):
    rows = source_mix(spark, data_dir).collect()
    configure({"spark.sql.shuffle.partitions": 3})
    assert_same_rows(source_mix(spark, data_dir).collect(), rows)

    sources = {
        doc["doc_id"]: doc["source"] for doc in read_table_rows(data_dir, "documents")
    }
    targets = _expected_targets({sources[row.doc_id]: row.source_size for row in rows})
    for source, target in targets.items():
        source_rows = [row for row in rows if sources[row.doc_id] == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
