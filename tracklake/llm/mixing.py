"""Mix sources to target weights with hash-based sampling, using only DataFrame operations.

Each source meets its target with full passes over its documents, plus one partial pass over those
whose hash is below a threshold. A histogram of word counts by source and hash bucket locates the
bucket containing that threshold, and only that bucket is refined further. Documents are never
sorted, and no task holds more of a source than its histogram.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tracklake.llm.columns import unused_column_name
from tracklake.operators.joins import lookup
from tracklake.operators.ranking import number_all_rows
from tracklake.sources.scratch import ScratchSpace, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HASH_BITS = 60


@dataclass(frozen=True)
class Mix:
    """A sampling plan: document word counts (``sizes``) and ``quotas`` per source and budget."""

    sizes: DataFrame
    quotas: DataFrame
    seed: int

    def ledger(self) -> DataFrame:
        """Return one row per document and budget, with its ``copies`` and total words ``taken``."""
        return lookup(self.sizes, self.quotas, "origin").select(
            "budget",
            "doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            _copy_count().alias("copies"),
            (_copy_count() * col("size")).alias("taken"),
        )

    def draw(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """Sample ``docs`` for a planned budget, with one row per ``epoch`` a document appears in.

        An existing ``epoch`` column is replaced; other columns are preserved.
        """
        keyed_df = docs.select(
            struct("*").alias("row"), _origin(), _sampling_hash(self.seed)
        )
        epoch_col = unused_column_name(docs, "epoch")
        return (
            lookup(keyed_df, self.quotas.filter(col("budget") == budget), "origin")
            .filter(_copy_count() > 0)
            .select("row.*", explode(sequence(lit(1), _copy_count())).alias(epoch_col))
            .drop("epoch")
            .withColumnRenamed(epoch_col, "epoch")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
    bucket_bits: int = 10,
) -> Mix:
    """Allocate each budget, a multiple of the total word count, across sources by ``weights``.

    ``weights`` has ``source`` and ``weight``; sources without a positive weight are not sampled.
    Each source is capped at ``max_repeats`` times its word count, and the excess is redistributed
    to the others. Documents are sampled whole, so a source misses its target by at most half a
    document. If including or excluding a document gives the same error, it is included.
    Mixes are nested: a larger budget samples every document at least as often as a smaller one.

    Words are delimited by ASCII whitespace; null or empty texts have none. A null source is treated
    as its own source. Rows sharing a ``doc_id``, including null, all count and are sampled equally
    often. The result is deterministic for a given ``seed``, and empty input produces an empty mix.
    Other columns are ignored.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    doc_sizes = materialize(
        docs.select("doc_id", _origin(), _sampling_hash(seed), word_count.alias("size"))
    )
    weights = weights.groupBy(_origin()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sources = scratch.save(
            doc_sizes.groupBy("origin")
            .agg(F.sum("size").alias("source_size"))
            .join(weights, "origin", "left")
            .withColumn("weight", greatest("weight", lit(0.0)))
        )
        targets = reduce(
            DataFrame.unionByName,
            (
                _allocate_budget(sources, budget, max_repeats)
                for budget in sorted(set(budgets))
            ),
        )
        allocations = targets.selectExpr(
            "*",
            "bigint(round(target)) div greatest(source_size, 1) AS passes",
            "bigint(round(target)) % greatest(source_size, 1) AS missing",
        )
        thresholds = _find_sampling_thresholds(
            doc_sizes, allocations, bucket_bits, scratch
        )
        quotas = allocations.drop("missing").join(
            thresholds, ["budget", "origin"], "left"
        )
        return Mix(doc_sizes, materialize(quotas.fillna({"threshold": 0})), seed)


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``weight_cycle`` round-robin to the sorted sources, nulls last."""
    sources = docs.select("source").distinct()
    numbered_df = number_all_rows(sources, [col("source").asc_nulls_last()], "place")
    weight_index = ((col("place") - 1) % len(weight_cycle)).cast("int")
    return numbered_df.select(
        "source", get(lit(list(weight_cycle)), weight_index).alias("weight")
    )


def _origin() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _HASH_BITS).alias(
        "lot"
    )


def _copy_count() -> Column:
    return expr("passes + int(lot < threshold)")


def _allocate_budget(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Allocate by water-filling: raise words per unit weight until uncapped sources fill the budget."""
    cap = col("source_size") * max_repeats
    weight = col("weight")
    allocation, prev_num_uncapped = lit(0.0), None
    while True:
        is_uncapped = allocation < cap
        remaining_words, uncapped_weight, num_uncapped = sources.select(
            F.sum("source_size") * float(budget)
            - F.sum(when(is_uncapped, 0).otherwise(cap)),
            F.sum(when(is_uncapped, weight)),
            count_if(is_uncapped),
        ).first()
        if not uncapped_weight or (
            prev_num_uncapped is not None and num_uncapped >= prev_num_uncapped
        ):
            break
        allocation = weight * remaining_words / uncapped_weight
        prev_num_uncapped = num_uncapped
    target = least(allocation, cap.cast("double")).alias("target")
    return sources.select(
        lit(float(budget)).alias("budget"), "origin", "source_size", target
    )


def _find_sampling_thresholds(
    doc_sizes: DataFrame,
    allocations: DataFrame,
    bucket_bits: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find the hash threshold that samples closest to ``missing`` words, per budget and source.

    Each pass subdivides only the previous pass's boundary buckets, until each holds one document.
    """
    pending_df = allocations.selectExpr("budget", "origin", "missing", "0L AS parent")
    candidates = doc_sizes.filter("size > 0").selectExpr(
        "origin", "lot", "size", "0L AS parent"
    )
    cumulative_window = Window.partitionBy("budget", "origin").orderBy("bucket")
    boundaries = scratch.series()
    for shift in [*range(_HASH_BITS - bucket_bits, 0, -bucket_bits), 0]:
        bucket = shiftright("lot", shift)
        histogram = candidates.groupBy("origin", "parent", bucket.alias("bucket")).agg(
            F.sum("size").alias("words"),
            F.min("lot").alias("low"),
            F.max("lot").alias("high"),
        )
        boundary_buckets = boundaries.save(
            histogram.join(pending_df, ["origin", "parent"])
            .withColumn(
                "missing",
                col("missing") + col("words") - F.sum("words").over(cumulative_window),
            )
            .filter("missing BETWEEN 1 AND words")
        )
        pending_df = boundary_buckets.filter("low < high").selectExpr(
            "budget", "origin", "missing", "bucket AS parent"
        )
        if pending_df.isEmpty():
            break
        candidates = candidates.withColumn("parent", bucket)
        candidates = scratch.save(
            lookup(candidates, pending_df, ["origin", "parent"], "left_semi")
        )
    resolved_df = boundaries.whole().filter("low = high")
    return resolved_df.selectExpr(
        "budget", "origin", "low + int(2 * missing >= words) AS threshold"
    )
