"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. A trigram vector is the element-wise product of
its letter vectors, each rotated by its position (binding). A text's profile is the sum of its
trigram vectors (bundling), and a language's prototype is the sum of its text profiles. The
predicted language is the one whose prototype has the highest cosine similarity to the profile
(Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing", 2016).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, floor, pmod, posexplode, xxhash64

from tracklake.llm import ragged
from tracklake.llm.columns import unused_column_name
from tracklake.llm.texts import (
    MEGABYTE,
    clean_text,
    to_code_points,
    wrap_texts,
    split_long_text,
    map_characters,
    mix64,
    small_letter,
    text_slices,
    with_text_results,
)
from tracklake.sources.scratch import ScratchSpace

UNDETERMINED = "und"

_NGRAM_SIZE = 3
_LETTER_BITS = 21

# These limits bound the size of each slice's dense count and trigram vector matrices.
_SLICE_OPTIONS = {"slice_bytes": MEGABYTE // 2, "slice_rows": 256}
_NGRAM_BATCH_SIZE = 512

# A text's size class is the bit length of its number of distinct trigrams.
_SIZE_CLASSES = 32

# Similarities are rounded to nine decimals, so a bin holds at most 100,000 distinct values.
_BINS_PER_UNIT = 10_000


@dataclass(frozen=True)
class LanguageModel:
    """One unit-length prototype vector per language, sorted by language name."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Cosine similarity that unrelated vectors rarely reach (three standard deviations)."""
        return 3 / self.prototypes.shape[1] ** 0.5

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        profiles = text_profiles(texts, self.prototypes.shape[1])
        scores = (profiles @ self.prototypes.T).round(9)
        predictions = [
            self.languages[best_index] if has_letters else UNDETERMINED
            for best_index, has_letters in zip(scores.argmax(1), profiles.any(1))
        ]
        return predictions, scores.max(1).clip(0, 1)


@dataclass(frozen=True)
class LanguageThresholds:
    """Cosine similarity thresholds (``bars``) that a text must exceed, by language and size class."""

    model: LanguageModel
    bars: np.ndarray

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest language index, size class and cosine similarity."""
        trigrams, counts = _count_trigrams(texts)
        prototypes = self.model.prototypes
        scores = (
            _profiles_from_counts(trigrams, counts, prototypes.shape[1]) @ prototypes.T
        ).round(9)
        return (
            scores.argmax(1),
            np.frexp(np.count_nonzero(counts, axis=1))[1],
            scores.max(1),
        )

    def admits(self, texts: pa.Array) -> list[np.ndarray]:
        language_indices, size_classes, scores = self.measure(texts)
        return [scores > self.bars[language_indices, size_classes]]


def fit_languages(
    examples: DataFrame,
    dimensions: int = 2048,
    documents_per_language: int | None = None,
    max_languages: int = 2000,
) -> LanguageModel:
    """Fit a prototype for each ``lang`` in ``examples``, aggregating on the executors.

    All examples are used unless ``documents_per_language`` is set, which takes a hash-based sample
    of about that size. Rows with a null ``lang`` or no letters are ignored. To bound the model
    size, raises ``ValueError`` if there are more than ``max_languages`` distinct labels.
    """
    profile_sums = (
        _select_labelled_examples(examples, documents_per_language, max_languages)
        .mapInArrow(
            lambda batches: _sum_profiles_by_language(batches, dimensions),
            "lang string, bundle array<bigint>",
        )
        .select("lang", posexplode("bundle").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    prototypes = _normalize_rows(
        profile_sums["value"].to_numpy().reshape(-1, dimensions)
    )
    return LanguageModel(tuple(profile_sums["lang"].unique().to_pylist()), prototypes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine similarity to its prototype, clipped at 0.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties are broken by language name. Texts are never truncated, and rows are scored
    independently, including duplicates. Existing ``lang_pred`` and ``score`` columns are replaced;
    other columns are preserved.
    """
    return with_text_results(
        docs, model.identify, "lang_pred string, score double", **_SLICE_OPTIONS
    )


def fit_language_thresholds(
    examples: DataFrame, model: LanguageModel, share: float = 0.5
) -> LanguageThresholds:
    """Set each threshold to ``share`` times the median similarity for its language and size class.

    Similarity grows with the number of distinct trigrams, so no single threshold suits all texts.
    A size class without examples inherits the threshold of a smaller one, and no threshold is below
    the chance score. Medians are exact and computed over all rows with a non-null ``lang``.
    """
    thresholds = np.full((len(model.languages), _SIZE_CLASSES), model.chance_score)
    if model.languages:
        texts = examples.filter(col("lang").isNotNull()).select("text")
        schema = "language int, size int, cosine double"
        scores_df = with_text_results(
            texts,
            LanguageThresholds(model, thresholds).measure,
            schema,
            **_SLICE_OPTIONS,
        )
        with ScratchSpace(examples.sparkSession) as scratch:
            medians = _median_cosines(scratch.save(scores_df.drop("text"))).collect()
        for language_index, size_class, median in medians:
            thresholds[language_index, size_class] = max(
                share * median, model.chance_score
            )
    return LanguageThresholds(model, np.maximum.accumulate(thresholds, axis=1))


def drop_unknown_languages(
    docs: DataFrame, thresholds: LanguageThresholds
) -> DataFrame:
    """Keep the rows whose text scores above its language threshold, preserving all columns.

    Null texts and texts without letters are always dropped. If the model has no languages, nothing
    else is. Texts are never truncated, and rows are scored independently, including duplicates.
    """
    if not thresholds.model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    passes_col = unused_column_name(docs, "passes")
    flagged_df = with_text_results(
        docs, thresholds.admits, f"{passes_col} boolean", **_SLICE_OPTIONS
    )
    return flagged_df.filter(passes_col).drop(passes_col)


def text_profiles(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return one unit-length row vector per text, or a zero vector if the text has no letters.

    Each trigram is weighted by the bit length of its count, so one repeated word cannot dominate.
    The sums are integers, so they do not depend on which texts share a slice.
    """
    return _profiles_from_counts(*_count_trigrams(texts), dimensions)


def _median_cosines(scores_df: DataFrame) -> DataFrame:
    """Compute the exact median cosine similarity per ``language`` and ``size``.

    Uses two histograms so that no task holds a whole group: the first locates the bins containing
    the middle rows, and the second finds their values.
    """
    group_cols = ["language", "size"]
    group_window = Window.partitionBy(*group_cols)
    contains_median = "earlier <= total div 2 AND earlier + count > (total - 1) div 2"
    binned_df = scores_df.withColumn("bin", floor(col("cosine") * _BINS_PER_UNIT))
    median_bins = (
        binned_df.groupBy(*group_cols, "bin")
        .count()
        .withColumn("total", F.sum("count").over(group_window))
        .withColumn(
            "earlier", F.sum("count").over(group_window.orderBy("bin")) - col("count")
        )
        .filter(contains_median)
        .drop("count")
    )
    bin_running_count = F.sum("count").over(
        Window.partitionBy(*group_cols, "bin").orderBy("cosine")
    )
    return (
        binned_df.join(broadcast(median_bins), [*group_cols, "bin"])
        .groupBy(*median_bins.columns, "cosine")
        .count()
        .withColumn("earlier", col("earlier") + bin_running_count - col("count"))
        .filter(contains_median)
        .groupBy(*group_cols)
        .agg(avg("cosine"))
    )


def _select_labelled_examples(
    examples: DataFrame, documents_per_language: int | None, max_languages: int
) -> DataFrame:
    labelled_df = examples.filter(col("lang").isNotNull())
    language_counts = (
        labelled_df.groupBy("lang").count().limit(max_languages + 1).toArrow()
    )
    if len(language_counts) > max_languages:
        raise ValueError(f"the examples have more than {max_languages} languages")
    if documents_per_language is None:
        return labelled_df.select("lang", clean_text().alias("text"))
    return (
        labelled_df.select(
            "lang", clean_text().alias("text"), xxhash64("doc_id").alias("turn")
        )
        .join(broadcast(examples.sparkSession.createDataFrame(language_counts)), "lang")
        .filter(pmod(xxhash64("turn", "text"), col("count")) < documents_per_language)
        .select("lang", "text")
    )


def _profiles_from_counts(
    trigrams: np.ndarray, counts: np.ndarray, dimensions: int
) -> np.ndarray:
    negative_weight = np.zeros((len(counts), dimensions), np.float32)
    total_weight = np.zeros((len(counts), 1))
    vectors = _encode_trigrams(trigrams, dimensions)
    for start in range(0, len(trigrams), _NGRAM_BATCH_SIZE):
        batch = slice(start, start + _NGRAM_BATCH_SIZE)
        weights = np.frexp(counts[:, batch].astype(np.float32))[1].astype(np.float32)
        bits = np.unpackbits(vectors[batch], axis=1, count=dimensions)
        negative_weight += weights @ bits.astype(np.float32)
        total_weight += weights.sum(1, keepdims=True)
    return _normalize_rows(total_weight - 2 * negative_weight)


def letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Hash code points from any script to pseudorandom bit vectors, where a set bit means -1."""
    hashes = mix64((letters[:, None] << 32) + np.arange(-(-dimensions // 64)))
    return np.unpackbits(hashes.view(np.uint8), axis=1, count=dimensions)


def _count_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams and a count matrix with one row per text."""
    chunk_trigrams = []
    chunk_counts = []
    previous_letter = 0
    for chunk in split_long_text(texts, " "):
        trigrams, text_indices = _extract_trigrams(chunk)
        if len(trigrams):
            first_letter, last_letter = (trigrams[[0, -1]] >> _LETTER_BITS) % (
                1 << _LETTER_BITS
            )
            if previous_letter:
                boundary_trigram = previous_letter << 2 * _LETTER_BITS | first_letter
                trigrams = np.append(trigrams, boundary_trigram)
                text_indices = np.append(text_indices, 0)
            previous_letter = last_letter
        encoded = pa.array(trigrams).dictionary_encode()
        chunk_trigrams.append(encoded.dictionary.to_numpy())
        shape = len(chunk), len(chunk_trigrams[-1])
        flat_indices = text_indices * shape[1] + encoded.indices.to_numpy()
        chunk_counts.append(
            np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(shape)
        )
    if len(chunk_trigrams) == 1:
        return chunk_trigrams[0], chunk_counts[0]
    distinct_trigrams, column_indices = np.unique(
        np.concatenate(chunk_trigrams), return_inverse=True
    )
    return (
        distinct_trigrams,
        np.bincount(column_indices, np.hstack(chunk_counts)[0])[None],
    )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram packed into an integer, and the index of its text.

    Each run of non-letters collapses to a single separator, encoded as 0.
    """
    code_points, offsets = to_code_points(wrap_texts(texts, " ", " "))
    letters = map_characters(code_points, small_letter)
    mask = (letters != 0) | ragged.run_starts(letters)
    mask[offsets[:-1]] = True
    letters = letters[mask]
    text_indices = ragged.owners(
        ragged.lengths_to_offsets(ragged.segment_sums(mask, offsets))
    )
    trigrams = (
        (letters[:-2] << 2 * _LETTER_BITS)
        | (letters[1:-1] << _LETTER_BITS)
        | letters[2:]
    )
    within_text = text_indices[:-2] == text_indices[2:]
    return trigrams[within_text], text_indices[2:][within_text]


def _encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as bit-packed vectors, where XOR is equivalent to multiplying signs."""
    vectors = np.zeros((len(trigrams), -(-dimensions // 8)), np.uint8)
    for position in range(_NGRAM_SIZE):
        code_points = (trigrams >> position * _LETTER_BITS) % (1 << _LETTER_BITS)
        letters, letter_indices = np.unique(code_points, return_inverse=True)
        rotated = np.roll(letter_vectors(letters, dimensions), position, axis=1)
        vectors ^= np.packbits(rotated, axis=1)[letter_indices]
    return vectors


def _sum_profiles_by_language(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's profiles by language, in fixed point so the result is order-independent."""
    profile_sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
    for batch in batches:
        for row_slice in text_slices(batch["text"], **_SLICE_OPTIONS):
            profiles = np.rint(
                text_profiles(batch["text"][row_slice], dimensions) * 2**24
            )
            for language, profile in zip(
                batch["lang"][row_slice].to_pylist(), profiles
            ):
                profile_sums[language] += profile.astype(np.int64)
    for language, profile_sum in profile_sums.items():
        if profile_sum.any():
            yield pa.record_batch({"lang": [language], "bundle": [profile_sum]})


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
