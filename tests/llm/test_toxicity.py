"""The insults and group names here are made up for the test."""

import math
import re
import zlib
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LABELS_SCHEMA,
    VERY_LONG_TEXT,
    documents,
    generate_prose,
    run_on_edge_cases,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, create_df, read_table_rows
from tracklake.llm.queries import quality_scores, toxicity_scores
from tracklake.llm.toxicity import (
    fit_factorisation_machine,
    fit_toxicity,
    hashed_terms,
    score_toxicity,
)

INSULTS = "You Blargh, you utter zonk!"


def _make_example_text(key):
    return generate_prose(key, 40) + f" {INSULTS}" * (key % 5 == 0)


@pytest.fixture(scope="module")
def model(spark):
    docs = with_conflicting_columns(
        documents(spark, map(_make_example_text, range(200)))
    )
    return fit_toxicity(
        docs,
        create_df(spark, LABELS_SCHEMA, [(k, int(k % 5 == 0)) for k in range(200)]),
    )


def test_log_odds_match_explicit_pairwise_sum(model):
    rng = np.random.default_rng(0)
    model = replace(model, factors=rng.normal(size=model.factors.shape))
    features = model.features(*hashed_terms(pa.array([_make_example_text(500)])))
    terms = list(zip(features.columns, features.values))
    linear = sum(model.weights[term] * value for term, value in terms)
    interactions = sum(
        model.factors[i] @ model.factors[j] * x * y
        for (i, x), (j, y) in combinations(terms, 2)
    )
    assert len(terms) > 10
    assert model.log_odds(features)[0] == pytest.approx(
        model.bias + linear + interactions
    )


def test_scores_match_brute_force_over_all_terms(spark, model):
    rng = np.random.default_rng(0)
    param_shapes = {name: getattr(model, name).shape for name in ("weights", "factors")}
    model = replace(
        model, **{key: rng.normal(0, 0.3, shape) for key, shape in param_shapes.items()}
    )
    selected_terms = model.terms.tolist()

    def brute_force_score(text):
        words = re.findall("[a-z]+", text.lower())
        counts = Counter(
            term for word in words for term in hashed_terms(pa.array([word]))[0]
        )
        entries = []
        for term, count in counts.items():
            index = len(selected_terms) + term % (1 << 15)
            value = len(counts) ** -0.5
            if term in selected_terms:
                index = selected_terms.index(term)
                log_ratio = math.log2(
                    1 + count / (1 + 8 * model.rates[index] * counts.total())
                )
                value = max(value, model.scales[index] * log_ratio)
            entries.append((model.weights[index] * value, model.factors[index] * value))
        interactions = sum(
            left @ right for (_, left), (_, right) in combinations(entries, 2)
        )
        return 1 / (
            1
            + math.exp(
                -model.bias[0] - sum(weight for weight, _ in entries) - interactions
            )
        )

    texts = [*map(_make_example_text, range(500, 520)), "Entirely unheard-of words", ""]
    rows = (
        score_toxicity(documents(spark, texts).coalesce(2), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(brute_force_score, texts)), abs=1e-8
    )


def test_learns_interactions_that_a_linear_model_cannot():
    """Each insult is toxic only when paired with its target group, so no single word predicts the label."""
    keys = np.arange(800)
    insult_ids, group_ids = keys % 2, keys // 2 % 2
    texts = [
        f"{generate_prose(key, 8)} {['blargh', 'zonk'][insult_id]} {['wumps', 'flerds'][group_id]}"
        for key, insult_id, group_id in zip(keys.tolist(), insult_ids, group_ids)
    ]
    labels = (insult_ids == group_ids).astype(int)

    def held_out_accuracy(rank):
        classifier = fit_factorisation_machine(
            *hashed_terms(pa.array(texts[:600])), labels[:600], rank, 1000
        )
        return np.mean(
            (classifier.score(pa.array(texts[600:]))[0] > 0.5) == labels[600:]
        )

    assert held_out_accuracy(rank=8) > 0.95
    assert held_out_accuracy(rank=0) < 0.7


def test_detects_insult_at_end_of_very_long_text(model):
    (scores,) = model.score(
        pa.array(["Hello", f"{VERY_LONG_TEXT} {INSULTS.upper()}", VERY_LONG_TEXT])
    )
    assert scores[1] > 0.7 and scores[2] < 0.3


def test_ambiguous_word_is_toxic_only_above_background_rate():
    texts = [
        generate_prose(key, 30) + " zonk" * (1 + key % 3) * (key % 5 == 0)
        for key in range(300)
    ]
    texts += [f"{generate_prose(key, 3000)} zonk" for key in range(300, 306)]
    labels = np.array([key % 5 == 0 and key < 300 for key in range(306)], int)
    classifier = fit_factorisation_machine(
        *hashed_terms(pa.array(texts)), labels, 8, 1000
    )
    long_text = generate_prose("new", 30_000)
    (scores,) = classifier.score(
        pa.array([f"{generate_prose(400, 30)} zonk zonk", f"{long_text} zonk"])
    )
    assert scores[0] > 0.7 and scores[1] < 0.3


def test_term_counts_are_aggregated_across_chunks():
    _, counts, offsets = hashed_terms(pa.array(["one two two " * 250_000]))
    assert sorted(counts) == [250_000, 500_000] and offsets.tolist() == [0, 2]


def test_score_toxicity_handles_edge_cases(spark, model):
    rows = run_on_edge_cases(spark, lambda docs: score_toxicity(docs, model), ["score"])
    assert len({rows[key].score for key in range(6)}) == 1
    assert all(0 <= row.score < 0.3 for row in rows.values())


def test_scores_are_neutral_without_training_examples(spark):
    docs = documents(spark, [generate_prose(1), None])
    model = fit_toxicity(docs, create_df(spark, LABELS_SCHEMA, []))
    assert [row.score for row in score_toxicity(docs, model).collect()] == [0.5, 0.5]


@pytest.mark.parametrize("query", [toxicity_scores, quality_scores])
def test_scores_ignore_language_source_and_held_out_labels(
    spark, tmp_path_factory, query
):
    def compute_scores(flipped):
        docs = [
            (key, _make_example_text(key), str(flipped), str(key * flipped))
            for key in range(90)
        ]
        flip_mask = [flipped and zlib.crc32(b"%d" % key) % 3 == 1 for key in range(90)]
        labels = [
            (key, *[int((key % 5 == 0) ^ flip_mask[key])] * 2) for key in range(90)
        ]
        folder = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        return query(spark, folder).collect()

    assert_same_rows(compute_scores(flipped=True), compute_scores(flipped=False))


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, large_data_dir):
    rows = {row.doc_id: row for row in toxicity_scores(spark, large_data_dir).collect()}
    toxic, predicted = np.array(
        [
            (label["toxic"], rows[label["doc_id"]].predicted)
            for label in read_table_rows(large_data_dir, "labels")
            if rows[label["doc_id"]].held_out
        ]
    ).T
    assert predicted[toxic == 1].mean() > 0.85 and predicted[toxic == 0].mean() < 0.01
