"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a latent factor vector, and every pair of terms in a text adds the
dot product of their vectors (Rendle, "Factorization Machines", 2010). This captures interactions,
such as an insult and a group name that are toxic together but not individually.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracklake.llm import ragged
from tracklake.llm.texts import (
    MEGABYTE,
    SpanHasher,
    to_code_points,
    wrap_texts,
    split_long_text,
    map_characters,
    small_letter,
    with_text_results,
)
from tracklake.llm.training import minimise_with_adam, labelled_sample, sigmoid

_TERM_BITS = 31
_STEM_LETTERS = 5

# G-test critical value at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83

# Fraction of terms dropped during training, because new texts contain unseen toxic words.
_DROPOUT = 1 / 3

# A term's count is halved when its expected count in a non-toxic text of equal length is this value.
_HALVING_PROBABILITY = 1 / 8


@dataclass(frozen=True)
class Features:
    """A sparse feature matrix in CSR format, with one row per text delimited by ``offsets``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def only(self, mask: np.ndarray) -> Features:
        offsets = ragged.lengths_to_offsets(mask)[self.offsets]
        return Features(self.columns[mask], self.values[mask], offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with a weight and factor vector per significant term and hash bucket.

    ``terms`` holds the significant terms, ``scales`` their feature scales and ``rates`` their
    relative frequencies in non-toxic texts. All other terms are hashed into shared buckets.
    """

    terms: np.ndarray
    scales: np.ndarray
    rates: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        return [sigmoid(self.log_odds(self.features(*hashed_terms(texts)))[0]).round(9)]

    def features(
        self, terms: np.ndarray, counts: np.ndarray, offsets: np.ndarray
    ) -> Features:
        """Build sparse features from term counts.

        Non-significant terms are L2-normalised so that noise does not accumulate in long texts. A
        significant term's value grows with its count, discounted by its expected count in a
        non-toxic text of equal length. Length therefore cannot dilute a term unique to toxic texts.
        """
        columns = np.searchsorted(self.terms, terms)
        is_significant = np.append(self.terms, -1)[columns] == terms
        text_idx = ragged.owners(offsets)
        values = 1 / np.sqrt(np.diff(offsets)[text_idx])
        term_idx = columns[is_significant]
        expected_counts = (
            self.rates[term_idx]
            * ragged.segment_sums(counts, offsets)[text_idx[is_significant]]
        )
        log_counts = np.log2(
            1 + counts[is_significant] / (1 + expected_counts / _HALVING_PROBABILITY)
        )
        values[is_significant] = np.maximum(
            self.scales[term_idx] * log_counts, values[is_significant]
        )
        buckets = len(self.terms) + terms % (len(self.weights) - len(self.terms))
        return Features(np.where(is_significant, columns, buckets), values, offsets)

    def log_odds(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log odds and the weighted sum of its factor vectors.

        Pairwise interactions use (square of sum - sum of squares) / 2 to avoid enumerating pairs.
        """
        vectors = self.factors[features.columns] * features.values[:, None]
        factor_sums = ragged.segment_sums(vectors, features.offsets)
        term_scores = (
            self.weights[features.columns] * features.values
            - np.einsum("ij,ij->i", vectors, vectors) / 2
        )
        return (
            self.bias
            + ragged.segment_sums(term_scores, features.offsets)
            + (factor_sums**2).sum(1) / 2,
            factor_sums,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rank: int = 8,
    num_buckets: int = 1 << 15,
    max_documents: int = 20_000,
    max_bytes: int = 32 * MEGABYTE,
) -> ToxicityModel:
    """Fit a toxicity model to ``labels``, which has ``doc_id`` and ``label`` (1 for toxic).

    Training uses a sample of at most ``max_documents`` documents and ``max_bytes`` of text. Terms
    significantly associated with toxicity get their own weight and vector of length ``rank``; the
    rest share ``num_buckets`` hash buckets. Null and conflicting labels are ignored. With no
    training examples, every text scores 0.5.
    """

    def extract_term_lists(texts: pa.Array) -> list[pa.Array]:
        terms, counts, offsets = hashed_terms(texts)
        return [ragged.to_lists(terms, offsets), ragged.to_lists(counts, offsets)]

    def featurise(examples: DataFrame) -> DataFrame:
        return with_text_results(
            examples, extract_term_lists, "terms array<int>, counts array<int>"
        )

    sample = labelled_sample(docs, labels, featurise, max_documents, max_bytes)
    terms, offsets = ragged.from_lists(sample["terms"])
    counts, _ = ragged.from_lists(sample["counts"])
    return fit_factorisation_machine(
        terms, counts, offsets, sample["label"].to_numpy(), rank, num_buckets
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the predicted probability that the text is toxic.

    Texts that are null, empty or have no letters get the model's base rate. Texts are never
    truncated, and duplicate rows are scored independently. An existing ``score`` column is
    replaced; other columns are preserved.
    """
    return with_text_results(docs, model.score, "score double")


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct term hashes, their counts, and per-text offsets into both.

    Terms are lowercased words and their prefixes. The prefixes act as a language-independent
    stemmer, so rare forms of a word share a feature with its other forms.
    """
    chunk_counts = [
        np.unique(_encode_term_occurrences(chunk), return_counts=True)
        for chunk in split_long_text(texts, " ")
    ]
    keys, counts = map(np.concatenate, zip(*chunk_counts))
    if len(chunk_counts) > 1:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, counts)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _TERM_BITS)
    return (
        (keys & (1 << _TERM_BITS) - 1).astype(np.int32),
        counts.astype(np.int32),
        offsets,
    )


def _encode_term_occurrences(texts: pa.Array) -> np.ndarray:
    """Pack each term occurrence into an integer: text index in the high bits, hash in the low."""
    code_points, offsets = to_code_points(wrap_texts(texts, "", " "))
    letters = map_characters(code_points, small_letter)
    starts, ends = ragged.nonzero_runs(letters)
    text_idx = ragged.owners(np.searchsorted(starts, offsets))
    needs_stem = ends - starts > _STEM_LETTERS
    hashes = SpanHasher(letters)(
        np.append(starts, starts[needs_stem]),
        np.append(ends, starts[needs_stem] + _STEM_LETTERS),
    )
    terms = (hashes >> 64 - _TERM_BITS).astype(np.int64)
    return (np.append(text_idx, text_idx[needs_stem]) << _TERM_BITS) | terms


def fit_factorisation_machine(
    terms: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    rank: int,
    num_buckets: int,
) -> ToxicityModel:
    """Minimise the logistic loss with an L2 penalty inversely proportional to the sample size.

    To offset class imbalance, toxic examples are weighted by the square root of the smoothed
    negative-to-positive ratio.
    """
    in_toxic_text = np.repeat(labels == 1, np.diff(offsets))
    significant_terms, scales, rates = _select_significant_terms(
        terms, counts, in_toxic_text
    )
    num_features = len(significant_terms) + num_buckets
    rng = np.random.default_rng(0)
    factors = rng.normal(0, 0.01 if len(labels) else 0, (num_features, rank))
    model = ToxicityModel(
        significant_terms, scales, rates, np.zeros(1), np.zeros(num_features), factors
    )
    penalty = np.where(
        np.arange(num_features) < len(significant_terms), 0.03, 1.0
    ) / max(len(labels), 1)
    sample_weights = np.where(
        labels, np.sqrt(((1 - labels).sum() + 1) / (labels.sum() + 1)), 1.0
    )

    def compute_gradients(batch: np.ndarray) -> list[np.ndarray]:
        indices, batch_offsets = ragged.gather_indices(offsets, batch)
        features = model.features(terms[indices], counts[indices], batch_offsets)
        features = features.only(rng.random(len(features.columns)) > _DROPOUT)
        log_odds, factor_sums = model.log_odds(features)
        errors = (
            (sigmoid(log_odds) - labels[batch]) * sample_weights[batch] / len(batch)
        )
        text_idx = ragged.owners(features.offsets)
        term_grads = errors[text_idx] * features.values

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(features.columns, values, num_features)

        factor_grads = (1 / len(labels) - sum_by_feature(term_grads * features.values))[
            :, None
        ] * factors
        for factor in range(rank):
            factor_grads[:, factor] += sum_by_feature(
                term_grads * factor_sums[text_idx, factor]
            )
        return [
            errors.sum(),
            sum_by_feature(term_grads) + penalty * model.weights,
            factor_grads,
        ]

    parameters = [model.bias, model.weights, factors]
    minimise_with_adam(
        parameters, compute_gradients, len(labels), steps=400, batch_size=128, rate=0.15
    )
    return model


def _select_significant_terms(
    terms: np.ndarray, counts: np.ndarray, in_toxic_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted significant terms, their scales and their rates in non-toxic texts.

    A term is significant if a G-test shows it is over-represented in toxic texts. Its scale grows
    from 0 to 1 with the G statistic and with the fraction of texts containing it that are toxic.
    """
    unique_terms, doc_freq = np.unique(terms, return_counts=True)
    term_idx = np.searchsorted(unique_terms, terms)
    toxic_doc_freq = np.bincount(term_idx[in_toxic_text], minlength=len(unique_terms))
    non_toxic_counts = np.bincount(term_idx, counts * ~in_toxic_text)
    base_rate = (in_toxic_text.sum() + 1) / (len(terms) + 2)
    g_statistic = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / (doc_freq * expected_rate))
        for observed, expected_rate in (
            (toxic_doc_freq, base_rate),
            (doc_freq - toxic_doc_freq, 1 - base_rate),
        )
    )
    excess_rate = np.maximum(toxic_doc_freq / doc_freq - base_rate, 0) / (1 - base_rate)
    scales = excess_rate * np.sqrt(
        1 - _SIGNIFICANCE_THRESHOLD / np.maximum(g_statistic, _SIGNIFICANCE_THRESHOLD)
    )
    selected = (scales > 0) & (doc_freq > 1)
    return (
        unique_terms[selected],
        scales[selected],
        non_toxic_counts[selected] / max(non_toxic_counts.sum(), 1),
    )
