import math
import re
import tracemalloc
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    generate_prose,
    run_on_edge_cases,
    with_conflicting_columns,
)
from tests.support import create_df, read_table_rows
from tracklake.llm import crf, quality, ragged
from tracklake.llm.crf import LinearChainCRF, fit_crf
from tracklake.llm.quality import fit_quality, score_quality
from tracklake.llm.queries import quality_scores
from tracklake.llm.training import labelled_sample


def generate_low_quality_text(seed, words=30, lines=3):
    text = generate_prose(seed, words, lines=lines)
    return [
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        "\n".join([f"{text.split()[1]} " * words] * lines),
    ][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    good_texts = [
        generate_prose(seed, 10 + seed % 40, lines=1 + seed % 5) for seed in range(120)
    ]
    bad_texts = [
        f"{generate_prose(seed, 8)}\n" * (seed % 2) + generate_low_quality_text(seed)
        for seed in range(60)
    ]
    labels = [(doc_id, int(doc_id < len(good_texts))) for doc_id in range(180)]
    docs_df = with_conflicting_columns(documents(spark, good_texts + bad_texts))
    return fit_quality(docs_df, create_df(spark, LABELS_SCHEMA, labels))


@pytest.mark.parametrize("block", [1, 4, 100])
def test_forward_backward_matches_brute_force(monkeypatch, block):
    monkeypatch.setattr(crf, "_LINKS_AT_ONCE", block)
    rng = np.random.default_rng(1)
    crf_model = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    offsets = ragged.lengths_to_offsets([1, 7, 2, 10, 4])
    features = rng.normal(size=(offsets[-1], 3))

    marginals, transitions = [], np.zeros((2, 2))
    for start, end in pairwise(offsets):
        paths = np.array(list(product((0, 1), repeat=end - start)))
        transition_scores = crf_model.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        path_probs = np.exp(
            paths @ features[start:end] @ crf_model.weights + transition_scores
        )
        path_probs /= path_probs.sum()
        marginals += list(path_probs @ paths)
        np.add.at(transitions, (paths[:, :-1], paths[:, 1:]), path_probs[:, None])

    actual = crf_model.forward_backward(features, offsets)
    assert np.allclose(actual[0], marginals) and np.allclose(actual[1], transitions)
    assert np.allclose(crf_model.marginals(features, offsets), marginals)


def test_crf_infers_label_from_neighbours_when_features_are_zero():
    labels = np.repeat(np.arange(200) % 2, 6)
    features = np.where(np.arange(len(labels)) % 2, 2.0 * labels - 1, 0)[:, None]
    crf_model = fit_crf(features, labels, np.arange(0, len(labels) + 1, 12))
    sequences = np.array([[1.0], [0], [1], [-1], [0], [-1]])
    good_context_prob, bad_context_prob = crf_model.marginals(
        sequences, np.array([0, 3, 6])
    )[[1, 4]]
    assert good_context_prob > 0.9 and bad_context_prob < 0.1


def test_lines_are_scored_individually_and_weighted_by_length(model):
    lines = [
        generate_prose(900, 40),
        generate_prose(901, 40),
        *generate_low_quality_text(903, 20, 4).split("\n"),
        generate_prose(902, 200),
    ]
    (score,), (line_scores,) = model.score(pa.array(["\n".join(lines)]))
    assert [round(line_score) for line_score in line_scores.as_py()] == [
        1,
        1,
        0,
        0,
        0,
        0,
        1,
    ]
    lengths = [len("".join(line.split())) for line in lines]
    assert score == pytest.approx(
        np.average(line_scores.as_py(), weights=lengths), abs=1e-5
    )


def test_score_covers_full_text_and_is_independent_of_batching(model):
    texts = [
        generate_prose(1, 30, lines=200)
        + "\n"
        + generate_low_quality_text(0, 30, 2000),
        generate_prose(2),
        generate_low_quality_text(1),
    ]
    batch_scores = model.score(pa.array(texts))[0]
    assert batch_scores[0] < 0.2
    assert batch_scores == pytest.approx(
        [model.score(pa.array([text]))[0][0] for text in texts]
    )


def _reference_line_features(line, lines):
    """Compute the features of an ASCII line without vectorisation."""
    char_classes = ["[a-z]", "[A-Z]", "[0-9]", r"\s", "[.?]", "!", "[-,;:'\"()]"]
    counts = [len(re.findall(char_class, f"{line}\n")) for char_class in char_classes]
    counts.append(len(line) + 1 - sum(counts))
    words = re.findall("[a-z]+", line.lower())
    length = len("".join(line.split()))
    normalised_lines = [re.sub("[^a-z]", " ", text.lower()) for text in (line, *lines)]
    word_count = max(len(words), 1)
    return [
        *(math.sqrt(count / (len(line) + 1)) for count in counts),
        math.log1p(length),
        line[:1].isupper(),
        line.endswith((".", "?")),
        not words,
        math.log1p(sum(map(len, words)) / word_count),
        sum(len(word) <= 3 for word in words) / word_count,
        sum(word == next_word for word, next_word in pairwise(words)) / word_count,
        (len(words) - len(set(words))) / word_count,
        length > 0 and normalised_lines.count(normalised_lines[0]) > 2,
    ]


def test_document_scores_match_brute_force(spark, model):
    def brute_force_score(text):
        lines = text.split("\n")
        scaled_features = [
            (np.array(_reference_line_features(line, lines)) - model.centre)
            / model.spread
            for line in lines
        ]
        padded = [0 * scaled_features[0], *scaled_features, 0 * scaled_features[0]]
        features = [
            [*padded[n + 1], *padded[n], *padded[n + 2], n == 0, n == len(lines) - 1, 1]
            for n in range(len(lines))
        ]
        paths = np.array(list(product((0, 1), repeat=len(lines))))
        transition_scores = model.field.transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        path_weights = np.exp(
            paths @ np.clip(features @ model.field.weights, -25, 25) + transition_scores
        )
        lengths = [len("".join(line.split())) for line in lines]
        return np.average(path_weights @ paths / path_weights.sum(), weights=lengths)

    texts = [
        f"{generate_prose(n, 5 + n, lines=1 + n % 3)}\n\n{generate_low_quality_text(n, 9, 1 + n % 4)}"
        for n in range(24)
    ]
    rows = (
        score_quality(documents(spark, texts).coalesce(2), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        list(map(brute_force_score, texts)), abs=1e-5
    )


def test_chunking_does_not_change_scores(model, monkeypatch):
    text = pa.array(
        [
            "\n".join(
                f"{generate_prose(n % 50, 9)}\n\n{generate_low_quality_text(n, 5, 2)}"
                for n in range(200)
            )
        ]
    )
    expected = model.score(text)[1].flatten().to_numpy()
    monkeypatch.setattr(quality, "_PIECE_BYTES", 70)
    monkeypatch.setattr(crf, "_LINKS_AT_ONCE", 7)
    assert model.score(text)[1].flatten().to_numpy() == pytest.approx(
        expected, abs=2e-6
    )


def test_peak_memory_per_line_is_bounded(model, monkeypatch):
    monkeypatch.setattr(quality, "_PIECE_BYTES", 10_000)
    text = pa.array(["a\n" * 500_000])
    tracemalloc.start()
    try:
        assert len(model.score(text)[1].flatten()) == 500_001
        assert tracemalloc.get_traced_memory()[1] < 40 * 500_000
    finally:
        tracemalloc.stop()


def test_oversized_examples_do_not_exhaust_sample_budget(spark):
    docs_df = documents(spark, ["x" * 10] * 200 + ["x" * 2900] * 3 + ["x" * 900])
    labels_df = create_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(204)])
    assert (
        len(labelled_sample(docs_df, labels_df, lambda examples: examples, 1000, 3000))
        == 201
    )


def test_handles_edge_case_rows(spark, model):
    added_columns = ["score", "line_scores"]
    rows = run_on_edge_cases(spark, lambda df: score_quality(df, model), added_columns)
    assert [rows[doc_id].score for doc_id in range(3)] == [0, 0, 0]
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert (
        len(rows[6].line_scores) == 25_000
        and rows[6].score > 0.9
        and rows[None].score > 0.9
    )


def test_scores_are_neutral_without_training_examples(spark):
    docs_df = documents(spark, [generate_prose(1), generate_low_quality_text(1)])
    model = fit_quality(docs_df, create_df(spark, LABELS_SCHEMA, [(0, None), (7, 1)]))
    assert [row.score for row in score_quality(docs_df, model).collect()] == [0.5, 0.5]


def test_sample_is_bounded_deterministic_and_excludes_invalid_labels(spark):
    docs_df = documents(spark, ["x" * 10] * 40 + [None, "x" * 5000])
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 1) for doc_id in range(2, 99)] + [(0, 2), (1, None), (2, 0)],
    )

    def get_sampling_keys(df, *limits):
        return labelled_sample(df, labels_df, lambda examples: examples, *limits)[
            "turn"
        ].to_pylist()

    assert len(get_sampling_keys(docs_df, 100, 1000)) == 38
    assert len(get_sampling_keys(docs_df, 100, 95)) in (9, 10)
    assert get_sampling_keys(docs_df, 7, 10_000) == get_sampling_keys(
        docs_df.repartition(5), 7, 10_000
    )
    assert len(get_sampling_keys(docs_df.union(docs_df), 7, 10_000)) == 6


def test_held_out_documents_are_classified_accurately(spark, data_dir):
    rows = {row.doc_id: row for row in quality_scores(spark, data_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in rows.items()
    )
    for expected_label in (0, 1):
        is_correct = [
            rows[label["doc_id"]].predicted == expected_label
            for label in read_table_rows(data_dir, "labels")
            if rows[label["doc_id"]].held_out and label["quality"] == expected_label
        ]
        assert np.mean(is_correct) > 0.9
