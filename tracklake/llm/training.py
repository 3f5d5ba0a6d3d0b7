"""Utilities for training small models on a bounded, deterministic sample of labelled documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, shiftrightunsigned, xxhash64

from tracklake.llm.texts import clean_text
from tracklake.sources.scratch import ScratchSpace

# Texts above this fraction of the byte budget are considered last, as they displace too many others.
_LARGE_DOCUMENT_FRACTION = 1 / 16


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. False for a null id."""
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return remainder.eqNullSafe(fold)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    featurise: Callable[[DataFrame], DataFrame],
    max_documents: int,
    max_bytes: int,
    size: str = "octet_length(text)",
) -> pa.Table:
    """Collect ``label`` and features for at most ``max_documents`` texts and ``max_bytes`` in total.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 are ignored, and documents
    with conflicting labels are excluded. Whole documents are sampled in hash order, so the result
    does not depend on partitioning. Large documents are considered last, and any whose ``size``
    exceeds the remaining budget is skipped. ``featurise`` runs on executors; no text is collected.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sampled_labels = _sample_by_lowest_hash(
            scratch.save(valid_labels), max_documents
        )
        examples = scratch.save(
            docs.select("doc_id", clean_text().alias("text"))
            .join(broadcast(sampled_labels), "doc_id")
            .selectExpr(
                "xxhash64(doc_id, text) turn", f"{size} AS size", "label", "text"
            )
        )
        selected_keys = broadcast(
            _select_within_budget(examples, max_documents, max_bytes)
        )
        sample = featurise(examples.join(selected_keys, "turn", "left_semi")).drop(
            "text", "size"
        )
        return sample.toArrow().sort_by("turn")


def _sample_by_lowest_hash(df: DataFrame, count: int) -> DataFrame:
    """Return up to ``count`` rows with the lowest ``doc_id`` hashes.

    Pre-filtering to about twice ``count`` rows bounds the amount of data sent to any one task.
    """
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 1)
    fraction = (2 * count + 100) / max(df.count(), 1)
    return df.filter(id_hash <= fraction * 2.0**63).orderBy(id_hash).limit(count)


def _select_within_budget(
    examples: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    key_totals = examples.groupBy("turn").agg(F.count("*"), F.sum("size").alias("size"))
    candidates = key_totals.orderBy(
        col("size") > _LARGE_DOCUMENT_FRACTION * max_bytes, "turn"
    ).head(max_documents)
    selected_keys = []
    for key, row_count, size in candidates:
        if row_count <= max_documents and size <= max_bytes:
            selected_keys.append(key)
            max_documents = max_documents - row_count
            max_bytes = max_bytes - size
    return examples.sparkSession.createDataFrame(
        pa.table({"turn": pa.array(selected_keys, pa.int64())})
    )


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    num_examples: int,
    *,
    steps: int,
    batch_size: int,
    rate: float,
) -> None:
    """Minimise a loss with Adam, updating ``parameters`` in place.

    ``gradient_fn`` receives the example indices of a random mini-batch. Sampling is seeded for
    reproducibility, and the learning rate decays linearly from ``rate`` to zero.
    """
    rng = np.random.default_rng(0)
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1 if num_examples else 0):
        batch = rng.choice(num_examples, min(batch_size, num_examples), replace=False)
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(batch), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient * gradient - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
