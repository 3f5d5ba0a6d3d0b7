"""Rank documents for text queries, scoring each distinct bag of terms only once.

Scores are BM25 in integer arithmetic. A document's score depends only on its *bag* (the frequencies
of the terms that appear in any query) and its length normalization factor ``m``. Documents that
match on both form a *group*, identified by hash and verified by comparing the bags. Groups are
scored, and the top groups are expanded to their members in ascending id order. Duplicates therefore
add no scoring cost, and texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from tracklake.llm import ragged
from tracklake.llm.item_blocks import fetch_blocks
from tracklake.llm.texts import MEGABYTE, with_text_results
from tracklake.llm.words import Words
from tracklake.operators.ranking import top_rows
from tracklake.session import run_in_parallel
from tracklake.sources.scratch import ScratchSpace, materialize

_CLASS = ["hash", "m", "terms", "counts"]
_SCORES_AT_ONCE = 2_000_000


@dataclass(frozen=True)
class BM25Params:
    """Parameters for integer BM25 scoring.

    Each term contributes ``w * (10 ** 9 * tf div (1000 * tf + k1_tenths * m))`` to the score, where
    the IDF weight ``w`` is ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``. A document of ``n``
    terms has ``m = 100 - b_percent + b_percent * n * N div L``. ``N`` is the number of documents
    with at least one term, ``L`` their total term count, ``df`` the document frequency and ``tf``
    the term frequency.
    """

    k1_tenths: int = 20
    b_percent: int = 50


DEFAULT_SCORING = BM25Params()


@dataclass(frozen=True)
class QueryBlock:
    """A block of queries with an inverted index from ``vocabulary`` to item indices (``askers``)."""

    item_ids: pa.Array
    vocabulary: pa.Array
    askers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, items: pa.Table) -> QueryBlock:
        words = Words.of(items["text"].combine_chunks())
        encoded_terms = words.spellings.dictionary_encode()
        encoded_ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        item_indices = encoded_ids.indices.to_numpy()[ragged.owners(words.offsets)]
        term_ids = encoded_terms.indices.to_numpy().astype(np.int64)
        postings = ragged.distinct_per_group(
            term_ids, item_indices, len(encoded_terms.dictionary)
        )
        return cls(encoded_ids.dictionary, encoded_terms.dictionary, *postings)

    def bags(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each text's term count, sorted in-vocabulary term ids and their frequencies."""
        words = Words.of(texts)
        term_ids = (
            pc.index_in(words.spellings, self.vocabulary).fill_null(-1).to_numpy()
        )
        doc_term_keys = (ragged.owners(words.offsets) << 32 | term_ids)[term_ids >= 0]
        distinct_keys, counts = np.unique(doc_term_keys, return_counts=True)
        offsets = np.searchsorted(distinct_keys, np.arange(len(texts) + 1) << 32)
        list_arrays = (
            ragged.to_lists(values.astype(np.int32), offsets)
            for values in (distinct_keys, counts)
        )
        return np.diff(words.offsets), *list_arrays

    def scores(
        self, groups: pa.RecordBatch, weights: np.ndarray, scoring: BM25Params
    ) -> np.ndarray:
        """Return a groups-by-items score matrix, evaluating only the terms each pair shares."""
        term_ids, offsets = ragged.from_lists(groups["terms"])
        group_indices = ragged.owners(offsets)
        term_freqs = ragged.from_lists(groups["counts"])[0].astype(np.int64)
        denominators = (
            1000 * term_freqs
            + scoring.k1_tenths * groups["m"].to_numpy()[group_indices]
        )
        term_scores = weights[term_ids] * (10**9 * term_freqs // denominators)
        posting_indices, posting_offsets = ragged.gather_indices(self.offsets, term_ids)
        items_per_term = np.diff(posting_offsets)
        scores = np.zeros((len(groups), len(self.item_ids)), np.int64)
        flat_indices = (
            np.repeat(group_indices * len(self.item_ids), items_per_term)
            + self.askers[posting_indices]
        )
        np.add.at(scores.ravel(), flat_indices, np.repeat(term_scores, items_per_term))
        return scores

    def slices(self, groups: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Split ``groups`` into batches that can be scored in bounded memory."""
        term_ids, offsets = ragged.from_lists(groups["terms"])
        costs = ragged.segment_sums(np.diff(self.offsets)[term_ids], offsets) + len(
            self.item_ids
        )
        return (
            groups[row_slice] for row_slice in ragged.slices(costs, _SCORES_AT_ONCE)
        )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    scoring: BM25Params = DEFAULT_SCORING,
    block_bytes: int = 2 * MEGABYTE,
) -> DataFrame:
    """Return ``rank``, ``doc_id`` and ``score`` for each item's top ``k`` documents scoring above 0.

    ``items`` has ``item_id`` and ``text``, and texts are tokenized by ``tracklake.llm.words``. Query
    terms are deduplicated across all rows with the same ``item_id``, which may be null. Null or
    empty texts have no terms, and texts are never truncated. Every row of ``docs`` is a document,
    including duplicates. Ties are broken by ascending integer ``doc_id``, nulls last. Other columns
    are ignored, and the result is empty if either input is. Items are sent to the tasks in blocks
    of about ``block_bytes``, and each block requires one scan of the documents.
    """
    id_type = dict(items.select("item_id").dtypes)["item_id"]
    with ScratchSpace(docs.sparkSession) as scratch:
        rankings = scratch.series()
        for block in map(QueryBlock.of, fetch_blocks(items, block_bytes)):
            with ScratchSpace(docs.sparkSession) as block_scratch:
                bags = block_scratch.save(build_term_bags(docs, block))
                groups, weights = group_identical_bags(
                    bags, k, scoring
                ), _compute_idf_weights(bags, block)
                top_groups = groups.mapInArrow(
                    partial(
                        _top_k_groups,
                        block=block,
                        weights=weights,
                        scoring=scoring,
                        k=k,
                    ),
                    f"item_id {id_type}, score bigint, members array<bigint>",
                )
                rankings.save(_expand_groups(top_groups, k))
        return materialize(rankings.whole())


def build_term_bags(docs: DataFrame, block: QueryBlock) -> DataFrame:
    """Compute each document's ``length`` and its in-vocabulary ``terms`` with their ``counts``.

    Documents of length 0 are dropped.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    bags = with_text_results(
        texts, block.bags, "length long, terms array<int>, counts array<int>"
    )
    return bags.filter("length > 0").drop("text")


def group_identical_bags(bags: DataFrame, k: int, scoring: BM25Params) -> DataFrame:
    """Group by ``m``, ``terms`` and ``counts``, collecting the lowest ``k`` ids as ``members``.

    No other member can reach the top ``k``, so large groups are truncated before the shuffle.
    """
    num_docs, total_terms = bags.selectExpr(
        "count(*)", "coalesce(sum(length), 1)"
    ).first()
    scaled_length_expr = (
        f"cast(length AS decimal(19)) * {scoring.b_percent * num_docs}BD"
    )
    keyed_bags = (
        bags.filter("size(terms) > 0")
        .withColumn(
            "m",
            expr(f"{100 - scoring.b_percent} + {scaled_length_expr} div {total_terms}"),
        )
        .select("doc_id", xxhash64(*_CLASS[1:]).alias("hash"), *_CLASS[1:])
    )
    members = sort_array(collect_list(struct("row_number", "doc_id"))).doc_id
    top_members = top_rows(keyed_bags, _CLASS, [asc_nulls_last("doc_id")], k)
    return top_members.groupBy(*_CLASS).agg(members.alias("members")).drop("hash")


def _compute_idf_weights(bags: DataFrame, block: QueryBlock) -> np.ndarray:
    """Compute each term's IDF weight. Only the block's terms are collected to the driver."""
    doc_freqs_df = bags.select(explode("terms").alias("term")).groupBy("term").count()
    num_docs, doc_freqs_table = run_in_parallel(
        bags.sparkSession, bags.count, doc_freqs_df.toArrow
    )
    doc_freqs = np.zeros(len(block.vocabulary))
    doc_freqs[doc_freqs_table["term"].to_numpy()] = doc_freqs_table["count"].to_numpy()
    return np.floor(1000 * np.log((2 * num_docs + 2) / (2 * doc_freqs + 1))).astype(
        np.int64
    )


def _top_k_groups(
    batches: Iterator[pa.RecordBatch],
    block: QueryBlock,
    weights: np.ndarray,
    scoring: BM25Params,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top ``k`` groups per item, pruning with the running k-th best score."""
    top_tables = []
    min_scores = np.ones(len(block.item_ids), np.int64)
    for groups in (chunk for batch in batches for chunk in block.slices(batch)):
        scores = block.scores(groups, weights, scoring)
        group_indices, item_indices = np.nonzero(scores >= min_scores)
        members = groups["members"].take(group_indices)
        columns = {
            "item": item_indices,
            "score": scores[group_indices, item_indices],
            "members": members,
        }
        columns["first"] = pc.list_element(members, 0)
        candidates = pa.concat_tables([*top_tables, pa.table(columns)]).sort_by(
            [("item", "ascending"), ("score", "descending"), ("first", "ascending")]
        )
        item_indices = candidates["item"].to_numpy()
        ranks = ragged.places(ragged.run_offsets(ragged.run_starts(item_indices)))
        min_scores[item_indices[ranks == k - 1]] = candidates["score"].to_numpy()[
            ranks == k - 1
        ]
        top_tables = [candidates.filter(ranks < k)]
    for top_groups in top_tables:
        item_ids = block.item_ids.take(top_groups["item"])
        yield from top_groups.select(["score", "members"]).add_column(
            0, "item_id", item_ids
        ).to_batches()


def _expand_groups(groups: DataFrame, k: int) -> DataFrame:
    """Explode each item's top ``k`` groups and return its top ``k`` documents.

    Later groups can be skipped: the first members of ``k`` better groups outrank all their members.
    """
    group_order = [desc("score"), col("members")[0].asc_nulls_last()]
    top_groups = top_rows(groups, ["item_id"], group_order, k)
    members = top_groups.select("item_id", "score", explode("members").alias("doc_id"))
    ranked_df = top_rows(
        members, ["item_id"], [desc("score"), asc_nulls_last("doc_id")], k
    )
    return ranked_df.selectExpr("item_id", "int(row_number) AS rank", "doc_id", "score")
