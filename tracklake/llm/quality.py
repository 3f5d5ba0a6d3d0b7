"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Each line is represented by its own shape features and those of its two neighbours. The
forward-backward algorithm gives each line's probability of being good, and the document score is
the length-weighted mean of those probabilities.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tracklake.llm import ragged
from tracklake.llm.crf import LinearChainCRF, fit_crf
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
from tracklake.llm.training import labelled_sample

_KINDS = (
    _SMALL,
    _CAPITAL,
    _DIGIT,
    _SPACE,
    _STOP,
    _EXCLAMATION,
    _PUNCTUATION,
    _SYMBOL,
) = range(8)
_SHAPE_SIZE = len(_KINDS) + 9
_SHORT_WORD = 3

# Keep chunks small: one may be all line feeds, and feature extraction uses hundreds of bytes a line.
_PIECE_BYTES = MEGABYTE // 4

# Confidence a prediction from a line's own features must exceed to override the document label.
_OVERRULE = 0.9


@dataclass(frozen=True)
class LineFeatures:
    """Per-line shape features and lengths, grouped into documents by ``offsets``."""

    shapes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, with the mean (``centre``) and scale (``spread``) that standardise its features."""

    field: LinearChainCRF
    centre: np.ndarray
    spread: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return document scores and per-line scores.

        Only each line's score and length are retained, so this scales to millions of lines per text.
        """
        offsets = _line_offsets(texts)
        scores = np.zeros(offsets[-1] + 2)
        lengths = np.zeros(offsets[-1], np.int32)
        is_doc_start = np.zeros(offsets[-1] + 1, bool)
        end = 0
        is_doc_start[offsets] = True
        *shape_weights, first_weight, last_weight, bias = self.field.weights
        for chunk in extract_line_features(texts):
            start, end = end, end + len(chunk.lengths)
            is_first = is_doc_start[start:end]
            is_last = is_doc_start[start + 1 : end + 1]
            shapes = (chunk.shapes - self.centre) / self.spread
            current_term, next_term, previous_term = (
                np.reshape(shape_weights, (3, -1)) @ shapes.T
            )
            scores[start + 1 : end + 1] += (
                current_term + first_weight * is_first + last_weight * is_last + bias
            )
            scores[start + 2 : end + 2] += next_term * ~is_last
            scores[start:end] += previous_term * ~is_first
            lengths[start:end] = chunk.lengths
        line_probs = self.field.smooth(scores[1:-1], offsets)
        doc_scores = _weighted_means(line_probs, lengths, offsets).round(9)
        return doc_scores, ragged.to_lists(line_probs.round(6, out=line_probs), offsets)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 32 * MEGABYTE,
) -> QualityModel:
    """Fit the CRF on ``labels``, which has columns ``doc_id`` and ``label`` (1 for a good document).

    The training sample is capped at ``max_documents`` documents and ``max_bytes`` of text, counting
    at least 64 bytes per line. Null and conflicting labels are ignored. With no training examples,
    every line gets a probability of 0.5.
    """
    schema = "shapes array<float>, lengths array<bigint>"
    sample = labelled_sample(
        docs,
        labels,
        lambda df: with_text_results(
            df, _line_features_to_arrow, schema, slice_bytes=_PIECE_BYTES
        ),
        max_documents,
        max_bytes,
        size=r"greatest(octet_length(text), 64L * regexp_count(text, '\n'))",
    )
    shapes = ragged.from_lists(sample["shapes"])[0].reshape(-1, _SHAPE_SIZE)
    scaling_sample = shapes if len(shapes) else np.zeros((1, _SHAPE_SIZE), np.float32)
    mean = scaling_sample.mean(0)
    scale = scaling_sample.std(0) + 0.05
    lines = LineFeatures((shapes - mean) / scale, *ragged.from_lists(sample["lengths"]))
    line_labels = _infer_line_labels(lines, sample["label"].to_numpy())
    crf = fit_crf(
        _add_context_features(lines.shapes, lines.offsets), line_labels, lines.offsets
    )
    return QualityModel(crf, mean, scale)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``line_scores`` (each line's probability of being good).

    Lines are split on line feeds and weighted by their non-whitespace character count, so null,
    empty or blank text scores 0. Texts are never truncated, and every row is scored independently,
    including duplicates. Existing columns with either name are replaced; all others are preserved.
    """
    schema = "score double, line_scores array<double>"
    return with_text_results(docs, model.score, schema, slice_bytes=_PIECE_BYTES)


def extract_line_features(texts: pa.Array) -> Iterator[LineFeatures]:
    """Yield line features, processing long texts in chunks. No feature depends on a word list."""
    chunks = list(split_long_text(texts, "\n", _PIECE_BYTES))
    # The first pass finds duplicate lines. Features are recomputed only for multi-chunk texts.
    featurise_chunk = lru_cache(maxsize=1)(
        lambda index: _compute_local_features(chunks[index])
    )
    hashes = np.concatenate([featurise_chunk(index)[1] for index in range(len(chunks))])
    hashes.sort()
    for lines, chunk_hashes in map(featurise_chunk, range(len(chunks))):
        counts = np.searchsorted(hashes, chunk_hashes, "right") - np.searchsorted(
            hashes, chunk_hashes
        )
        shapes = np.column_stack([lines.shapes, (counts > 1) & (lines.lengths > 0)])
        yield LineFeatures(shapes, lines.lengths, lines.offsets)


def _line_offsets(texts: pa.Array) -> np.ndarray:
    return ragged.lengths_to_offsets(pc.count_substring(texts, "\n").to_numpy() + 1)


def _weighted_means(
    values: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return ragged.segment_sums(values * weights, offsets) / np.maximum(
        ragged.segment_sums(weights, offsets), 1
    )


def _compute_local_features(texts: pa.Array) -> tuple[LineFeatures, np.ndarray]:
    """Compute each line's own features, plus a hash for detecting duplicates within its document."""
    code_points, text_offsets = to_code_points(wrap_texts(texts, "", "\n"))
    line_bounds = np.append(0, np.flatnonzero(code_points == ord("\n")) + 1)
    offsets = np.searchsorted(line_bounds, text_offsets)

    char_classes = map_characters(code_points, _classify_character)
    bin_ids = ragged.owners(line_bounds) * len(_KINDS) + char_classes
    counts = np.bincount(bin_ids, minlength=offsets[-1] * len(_KINDS)).reshape(
        -1, len(_KINDS)
    )
    lengths = np.diff(line_bounds) - counts[:, _SPACE]
    last_indices = line_bounds[1:] - 2
    last_indices = np.maximum(
        last_indices - (code_points[last_indices] == ord("\r")), line_bounds[:-1]
    )

    letters = map_characters(code_points, small_letter)
    hasher = SpanHasher(letters)
    line_hashes = hasher(line_bounds[:-1], line_bounds[1:]) + ragged.owners(
        offsets
    ).astype(np.uint64)
    shapes = np.column_stack(
        [
            np.sqrt(counts / np.diff(line_bounds)[:, None]),
            np.log1p(lengths),
            char_classes[line_bounds[:-1]] == _CAPITAL,
            char_classes[last_indices] == _STOP,
            *_compute_word_features(letters, hasher, line_bounds),
        ]
    )
    return LineFeatures(shapes.astype(np.float32), lengths, offsets), line_hashes


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _SMALL
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _SPACE
    if character in ".?。？।":
        return _STOP
    if character in "!！":
        return _EXCLAMATION
    is_punctuation = character in ",;:'\"()、，" or category in ("Pd", "Pi", "Pf")
    return _PUNCTUATION if is_punctuation else _SYMBOL


def _compute_word_features(
    letters: np.ndarray, hasher: SpanHasher, line_bounds: np.ndarray
) -> list[np.ndarray]:
    """Compute word-level features for each line.

    These are a no-words flag, the log-scaled mean word length, and the fractions of words that are
    short, repeat the previous word, or repeat any earlier word in the line.
    """
    starts, ends = ragged.nonzero_runs(letters)
    offsets = np.searchsorted(starts, line_bounds)
    word_keys = (ragged.owners(offsets) << 32) | (hasher(starts, ends) >> 32).astype(
        np.int64
    )
    word_counts = np.maximum(np.diff(offsets), 1)
    return [
        np.diff(offsets) == 0,
        np.log1p(ragged.segment_sums(ends - starts, offsets) / word_counts),
        ragged.segment_sums(ends - starts <= _SHORT_WORD, offsets) / word_counts,
        ragged.segment_sums(~ragged.run_starts(word_keys), offsets) / word_counts,
        ragged.segment_sums(~ragged.run_starts(np.sort(word_keys)), offsets)
        / word_counts,
    ]


def _line_features_to_arrow(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    chunks = list(extract_line_features(texts))
    offsets = _line_offsets(texts)
    shapes = np.concatenate([chunk.shapes for chunk in chunks]).ravel()
    lengths = np.concatenate([chunk.lengths for chunk in chunks])
    return ragged.to_lists(shapes, offsets * _SHAPE_SIZE), ragged.to_lists(
        lengths, offsets
    )


def _add_context_features(shapes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features, first/last-line flags and a bias term."""
    is_first = (ragged.places(offsets) == 0)[:, None]
    is_last = np.roll(is_first, -1, axis=0)
    previous_shapes = np.roll(shapes, 1, axis=0) * ~is_first
    next_shapes = np.roll(shapes, -1, axis=0) * ~is_last
    return np.hstack(
        [
            shapes,
            previous_shapes,
            next_shapes,
            is_first,
            is_last,
            np.ones_like(is_first),
        ]
    )


def _infer_line_labels(lines: LineFeatures, doc_labels: np.ndarray) -> np.ndarray:
    """Propagate document labels to lines, flipping those a per-line model confidently contradicts.

    Labels are flipped only if such lines make up less than half of the document by length, such as
    a good heading on a bad page. Without these exceptions the CRF would never see a label
    transition and would learn to give every line in a document the same label.
    """
    doc_indices = ragged.owners(lines.offsets)
    inherited_labels = doc_labels[doc_indices]
    singleton_offsets = np.arange(len(inherited_labels) + 1)
    features = np.hstack(
        [lines.shapes, np.ones((len(inherited_labels), 1), np.float32)]
    )
    line_probs = fit_crf(features, inherited_labels, singleton_offsets).marginals(
        features, singleton_offsets
    )
    contradicts_label = np.abs(line_probs - inherited_labels) > _OVERRULE
    is_minority = _weighted_means(contradicts_label, lines.lengths, lines.offsets) < 0.5
    return inherited_labels ^ (contradicts_label & is_minority[doc_indices])
