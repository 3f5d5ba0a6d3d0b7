import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_prose,
    run_on_edge_cases,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import read_table_rows
from tracklake.llm.language import (
    fit_language_thresholds,
    fit_languages,
    identify_languages,
    letter_vectors,
    text_profiles,
)
from tracklake.llm.queries import document_languages

EXAMPLES = [
    (generate_prose(seed, 50, language), language)
    for seed in range(30)
    for language in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    unusable_examples = [
        ("123", "digits"),
        (None, "silence"),
        (generate_prose(0), None),
    ]
    return fit_languages(
        with_conflicting_columns(documents(spark, EXAMPLES + unusable_examples))
    )


def _reference_profile(text, dimensions):
    def encode_letter(letter):
        code_point = np.array([0 if letter == " " else ord(letter)])
        return 1 - 2 * letter_vectors(code_point, dimensions)[0].astype(int)

    normalized = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
    profile = np.zeros(dimensions)
    for (a, b, c), count in Counter(
        zip(normalized, normalized[1:], normalized[2:])
    ).items():
        profile += (
            count.bit_length()
            * np.roll(encode_letter(a), 2)
            * np.roll(encode_letter(b), 1)
            * encode_letter(c)
        )
    return profile


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    texts = ["Abc, abc;  ABC d!", "", "ж", "7 up 7", generate_prose(1, 900, "south")]
    for text, profile in zip(texts, text_profiles(pa.array(texts), 100)):
        expected = _reference_profile(text, 100)
        assert np.allclose(profile * np.linalg.norm(expected), expected)


def test_identifies_unseen_texts_and_scores_unknown_script_below_chance_threshold(
    model,
):
    assert model.languages == tuple(sorted(SYLLABLES))
    texts = [generate_prose(99, 8, language) for language in SYLLABLES]
    mostly_east = generate_prose(1, 20, "north") + generate_prose(1, 3000, "east")
    predictions, scores = model.identify(
        pa.array([*texts, mostly_east, "καλημέρα κόσμε"])
    )
    assert predictions[:-1] == [*SYLLABLES, "east"]
    assert scores[:-1].min() > model.chance_score > scores[-1]


def test_predictions_match_brute_force_cosine_similarity(spark):
    def normalize(vector):
        return vector / np.linalg.norm(vector)

    prototypes = {
        lang: normalize(
            sum(
                normalize(_reference_profile(text, 256))
                for text, label in EXAMPLES
                if label == lang
            )
        )
        for lang in SYLLABLES
    }
    texts = [
        generate_prose(n, 9, "north") + generate_prose(n, n, [*SYLLABLES][n % 3])
        for n in range(20)
    ]
    model = fit_languages(documents(spark, EXAMPLES), 256)
    for row in identify_languages(documents(spark, texts), model).collect():
        similarities = {
            lang: normalize(_reference_profile(row.text, 256)) @ prototype
            for lang, prototype in prototypes.items()
        }
        assert (
            row.score
            == pytest.approx(similarities[row.lang_pred])
            == max(similarities.values())
        )


def test_identify_languages_handles_edge_cases(spark, model):
    added_cols = ["lang_pred", "score"]
    rows = run_on_edge_cases(
        spark, lambda docs: identify_languages(docs, model), added_cols
    )
    assert [(rows[doc_id].lang_pred, rows[doc_id].score) for doc_id in range(5)] == [
        ("und", 0)
    ] * 5
    assert rows[5].lang_pred in SYLLABLES and 0 <= rows[5].score <= 1
    assert rows[6].lang_pred == rows[None].lang_pred == "north"


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_model = fit_languages(
        documents(spark, [("same words", "b"), ("same words", "a")])
    )
    assert tied_model.identify(pa.array(["same words"]))[0] == ["a"]
    assert fit_languages(documents(spark, [])).identify(pa.array(["words"]))[0] == [
        "und"
    ]


def test_sampling_is_independent_of_partitioning_and_max_languages_is_enforced(spark):
    docs = documents(spark, EXAMPLES)
    model_a, model_b = (
        fit_languages(docs.repartition(n), documents_per_language=9) for n in (1, 7)
    )
    assert np.array_equal(model_a.prototypes, model_b.prototypes)
    with pytest.raises(ValueError, match="more than 2"):
        fit_languages(docs, max_languages=2)


def test_held_out_languages_are_excluded_from_training(spark, tmp_path):
    docs = [
        (doc_id, text, "secret" if zlib.crc32(b"%d" % doc_id) % 4 == 2 else language)
        for doc_id, (text, language) in enumerate(EXAMPLES)
    ]
    rows = document_languages(spark, write_corpus(tmp_path, documents=docs)).collect()
    assert all(row.lang_pred == EXAMPLES[row.doc_id][1] for row in rows)
    assert all(row.held_out == (docs[row.doc_id][2] == "secret") for row in rows)


def test_held_out_accuracy_exceeds_98_percent(spark, data_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(data_dir, "documents")
    }
    rows = document_languages(spark, data_dir).filter("held_out").collect()
    assert np.mean([row.lang_pred == true_labels[row.doc_id] for row in rows]) > 0.98


def test_prototypes_and_thresholds_are_fitted_on_all_examples(spark):
    texts = [generate_prose(seed, 4 + seed % 9, "north") for seed in range(7000)]
    docs = documents(spark, [(text, "north") for text in texts])
    model = fit_languages(docs, 512)
    profile_sum = text_profiles(pa.array(texts), 512).sum(0)
    assert np.allclose(
        model.prototypes[0], profile_sum / np.linalg.norm(profile_sum), atol=1e-7
    )

    language_filter = fit_language_thresholds(docs, model, share=1)
    _, size_buckets, similarities = language_filter.measure(pa.array(texts))
    thresholds = np.full(language_filter.bars.shape[1], model.chance_score)
    for bucket in set(size_buckets):
        thresholds[bucket] = max(
            np.median(similarities[size_buckets == bucket]), model.chance_score
        )
    assert thresholds.max() > model.chance_score
    assert language_filter.bars[0] == pytest.approx(
        np.maximum.accumulate(thresholds), abs=1e-9
    )
