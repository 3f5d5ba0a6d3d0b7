"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards and builds a word-level FM-index for each shard. Every
benchmark window (word n-gram) is located by backward search, and adjacent or overlapping matches
are merged into removal spans. Documents are never shuffled or copied.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    expr,
    sort_array,
    struct,
)

from tracklake.llm import ragged
from tracklake.llm.fm_index import FMIndex
from tracklake.llm.item_blocks import distribute_blocks
from tracklake.llm.texts import MEGABYTE, with_text_results
from tracklake.llm.words import Words

# Symbol ids for the document separator, out-of-vocabulary words and the first vocabulary word.
_GAP, _ABSENT, _FIRST_WORD = 1, 2, 3

_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
_MATCH_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}, cut_text string"


class IndexShard:
    """A word-level FM-index over a shard of texts. ``origins`` holds each text's start offset."""

    def __init__(self, words: Words) -> None:
        encoded = words.spellings.dictionary_encode()
        symbols = np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD, words.offsets[1:], _GAP
        )
        self.origins = words.offsets + np.arange(len(words.offsets))
        self._vocabulary = encoded.dictionary
        self._index = FMIndex(symbols, len(self._vocabulary) + _FIRST_WORD)

    def search(self, items: Words, window_words: int) -> tuple[np.ndarray, ...]:
        """Return the starts and ends of all window matches, and the paired text and item indices."""
        item_lengths = np.diff(items.offsets)
        lengths = np.minimum(item_lengths, window_words)
        windows_per_item = np.where(item_lengths > 0, item_lengths - lengths + 1, 0)
        window_ends = ragged.ranges(items.offsets[:-1] + lengths, windows_per_item)
        window_items = ragged.owners(ragged.lengths_to_offsets(windows_per_item))
        lengths = lengths[window_items]

        first_rows, end_rows = self._index.search(
            self._symbols_of(items), window_ends, lengths
        )
        matched = np.flatnonzero(first_rows < end_rows)
        # Identical windows share their rows and length. Deduplicate to locate each phrase only once.
        _, unique_windows, phrase_ids = np.unique(
            first_rows[matched] << 32 | lengths[matched],
            return_index=True,
            return_inverse=True,
        )
        unique_windows = matched[unique_windows]
        counts = (end_rows - first_rows)[unique_windows]
        starts = self._index.locate(ragged.ranges(first_rows[unique_windows], counts))
        ends = starts + np.repeat(lengths[unique_windows], counts)

        match_texts = np.searchsorted(self.origins, starts, "right") - 1
        match_phrases = ragged.owners(ragged.lengths_to_offsets(counts))
        text_phrases = ragged.distinct_per_group(
            match_texts, match_phrases, len(self.origins) - 1
        )
        phrase_items = ragged.distinct_per_group(
            phrase_ids, window_items[matched], len(unique_windows)
        )
        item_idx, offsets = _compose_groups(text_phrases, phrase_items)
        return starts, ends, ragged.owners(offsets), item_idx

    def _symbols_of(self, words: Words) -> np.ndarray:
        vocab_idx = pc.index_in(words.spellings, self._vocabulary)
        return vocab_idx.fill_null(_ABSENT - _FIRST_WORD).to_numpy() + _FIRST_WORD


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shard_bytes: int = 2 * MEGABYTE,
    block_bytes: int = 8 * MEGABYTE,
) -> DataFrame:
    """Annotate documents with matches of any ``window_words`` consecutive words of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A shorter item forms a single window,
    and items with no words are ignored. Adds these columns, replacing any with the same name:

    - ``n_words`` and ``n_hit``: the total word count and the number of words inside a match;
    - ``item_ids``: the distinct non-null ids of the matched items, as sorted strings;
    - ``spans``: the merged matches, as half-open word and UTF-8 byte ranges;
    - ``cut_text``: the text with those spans removed;
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_percent`` of ``n_words``.

    Null or empty text has no words. Texts are indexed in full regardless of length, and each row is
    evaluated independently, including duplicates. An empty benchmark matches nothing. Each shard
    holds ``shard_bytes`` of text, is indexed once, and is queried with benchmark blocks of
    ``block_bytes``.
    """
    items = benchmark.select(col("item_id").cast("string"), "text")
    find_matches = partial(_find, distribute_blocks(items, block_bytes), window_words)
    annotated = with_text_results(
        docs, find_matches, _MATCH_SCHEMA, slice_bytes=shard_bytes
    )
    return annotated.withColumns(
        {
            "item_ids": sort_array(array_distinct(array_compact("item_ids"))),
            "cut_text": coalesce("cut_text", "text"),
            "contaminated": expr(
                f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"
            ),
        }
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options: int) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest.

    See ``find_contamination`` for ``options`` and edge cases. The result has exactly the columns of
    ``docs``, regardless of their names.
    """
    wrapped = docs.select(struct("*").alias("row"), "text")
    annotated = find_contamination(wrapped, benchmark, **options)
    cleaned_row = col("row").withField("text", col("cut_text"))
    return (
        annotated.filter("NOT contaminated")
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _find(blocks: Iterable[pa.Table], window_words: int, texts: pa.Array) -> tuple:
    words = Words.of(texts)
    shard, block_matches = IndexShard(words), []
    coverage_deltas = np.zeros(shard.origins[-1], np.int64)
    for block in blocks:
        items = Words.of(block["text"].combine_chunks())
        starts, ends, text_idx, item_idx = shard.search(items, window_words)
        np.add.at(coverage_deltas, starts, 1)
        np.add.at(coverage_deltas, ends, -1)
        block_matches.append(
            pa.table({"text": text_idx, "item_id": block["item_id"].take(item_idx)})
        )
    matches = pa.concat_tables(block_matches).sort_by("text")
    offsets = np.searchsorted(matches["text"], np.arange(len(texts) + 1))
    item_ids = ragged.to_lists(matches["item_id"].combine_chunks(), offsets)
    n_hit, spans, cleaned_texts = _summarize_matches(
        words, *_merged(coverage_deltas.cumsum(), shard.origins)
    )
    return np.diff(words.offsets), n_hit, item_ids, spans, cleaned_texts


def _compose_groups(
    outer: tuple[np.ndarray, np.ndarray], inner: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of the ``inner`` groups referenced by each ``outer`` group."""
    (inner_ids, outer_offsets), (values, inner_offsets) = outer, inner
    value_idx, offsets = ragged.gather_indices(inner_offsets, inner_ids)
    outer_ids = ragged.owners(offsets[outer_offsets])
    return ragged.distinct_per_group(
        outer_ids, values[value_idx], len(outer_offsets) - 1
    )


def _merged(
    coverage: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge matched words into spans and return their start words, end words and per-text offsets."""
    starts, ends = ragged.nonzero_runs(coverage)
    offsets = np.searchsorted(starts, text_starts)
    base_offsets = text_starts[ragged.owners(offsets)]
    return starts - base_offsets, ends - base_offsets, offsets


def _summarize_matches(
    words: Words, first_words: np.ndarray, end_words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array, list[str | None]]:
    """Return each text's matched word count, spans and cleaned text (``None`` if it has no spans)."""
    text_idx = ragged.owners(offsets)
    starts = words.starts[words.offsets[text_idx] + first_words]
    ends = words.ends[words.offsets[text_idx] + end_words - 1]
    cleaned_texts: list[str | None] = [None] * (len(offsets) - 1)
    for i in ragged.distinct(text_idx):
        span_slice = slice(offsets[i], offsets[i + 1])
        unmatched_ranges = zip(
            [words.text_offsets[i], *ends[span_slice]],
            [*starts[span_slice], words.text_offsets[i + 1] - 1],
        )
        cleaned_texts[i] = b"".join(
            words.data[start:end] for start, end in unmatched_ranges
        ).decode()
    base_offsets = words.text_offsets[text_idx]
    fields = [first_words, end_words, starts - base_offsets, ends - base_offsets]
    spans = ragged.to_lists(pa.StructArray.from_arrays(fields, _SPAN_FIELDS), offsets)
    return ragged.segment_sums(end_words - first_words, offsets), spans, cleaned_texts
