import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    VERY_LONG_TEXT,
    documents,
    make_edge_case_documents,
    generate_prose,
    run_on_edge_cases,
)
from tests.support import assert_same_rows, read_table_rows
from tracklake.llm import passages, queries, ragged, repeats
from tracklake.llm.passages import Passages
from tracklake.llm.repeats import find_repeats, remove_repeats
from tracklake.llm.run_index import RunIndex


def brute_force_repeats(rows, width):
    """Yield each row's ID, repeated spans, kept bytes and lowest source ID by indexing every window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        min_id_by_window |= {
            data[start : start + width]: doc_id
            for start in range(len(data) - width + 1)
        }
    for doc_id, data in texts:
        removal_mask, source_ids = bytearray(len(data)), []
        for start in range(len(data) - width + 1 if doc_id is not None else 0):
            if (source_id := min_id_by_window[data[start : start + width]]) < doc_id:
                removal_mask[start : start + width] = b"x" * width
                source_ids.append(source_id)
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, spans, kept_bytes, min(source_ids, default=None)


def assert_matches_brute_force(spark, rows, width, **options):
    ids, texts = zip(*rows)
    actual = find_repeats(documents(spark, texts, ids), width, **options).collect()
    assert all(
        r.n_removed == len((r.text or "").encode()) - len(r.kept_bytes) for r in actual
    )
    assert_same_rows(
        [
            (r.doc_id, tuple(map(tuple, r.spans)), bytes(r.kept_bytes), r.source_id)
            for r in actual
        ],
        brute_force_repeats(rows, width),
    )


def generate_overlapping_texts(seed, count):
    """Generate (doc_id, text) pairs with random IDs, mixing new prose with excerpts of earlier texts."""
    rng = random.Random(seed)
    texts = [generate_prose(seed, 80, "east"), "ab" * 90, "a" * 200]
    while len(texts) < count:
        parts = [generate_prose(rng.random(), rng.randint(1, 9), "south")]
        for text in rng.choices(texts, k=rng.randint(0, 3)):
            start = rng.randrange(len(text))
            parts.append(text[start : start + rng.choice([30, 49, 50, 51, 70, 700])])
        texts.append("".join(rng.sample(parts, len(parts))))
    return list(zip(rng.sample(range(-count, count), count), texts))


def _flatten_texts(texts):
    return b"".join(texts), ragged.lengths_to_offsets(
        np.array([len(text) for text in texts], np.int64)
    )


TEXTS = st.lists(
    st.text("ab\x00é", max_size=40).map(str.encode), min_size=1, max_size=5
)


@given(TEXTS, TEXTS, st.integers(1, 30))
@settings(deadline=None)
def test_matching_statistics_return_longest_matches(texts, patterns, max_length):
    index = RunIndex(*_flatten_texts(texts))
    lengths, positions = index.matching_statistics(
        *_flatten_texts(patterns), max_length
    )
    suffixes = [
        pattern[start:][:max_length]
        for pattern in patterns
        for start in range(len(pattern))
    ]
    for suffix, length, text_index in zip(
        suffixes, lengths, index.texts_at(positions), strict=True
    ):
        assert length == 0 or suffix[:length] in texts[text_index]
        assert length == len(suffix) or not any(
            suffix[: length + 1] in text for text in texts
        )


def test_duplicate_texts_add_few_index_runs():
    text = generate_prose("once", 300).encode()
    assert (
        RunIndex(*_flatten_texts([text] * 200)).runs
        < 1.05 * RunIndex(*_flatten_texts([text])).runs
    )


def test_anchors_are_shared_by_many_windows():
    text = generate_prose("anchors", 5000).encode()
    segments, _ = Passages(pa.table({"data": [text]}), 50).anchors(whole_windows=False)
    assert segments.counts.sum() == len(text) - 49 > 14 * len(segments.counts)


@pytest.mark.parametrize("width", [3, 13, 50])
def test_repeated_spans_match_brute_force(spark, as_on_a_cluster, width):
    rows = generate_overlapping_texts(width, 250)
    rows += [rows[7], (rows[8][0], rows[9][1]), (None, rows[0][1]), (999, None)]
    assert_matches_brute_force(spark, rows, width, shard_bytes=4000)


def test_hash_collisions_do_not_change_results(spark, monkeypatch):
    original_hashes = passages._hashes
    monkeypatch.setattr(
        passages, "_hashes", lambda *args: original_hashes(*args) % 1500
    )
    assert_matches_brute_force(spark, generate_overlapping_texts("collisions", 40), 50)


def test_long_texts_are_matched_across_chunk_boundaries(spark, losing_executors):
    article = generate_prose("article", 12, lines=1200)
    rows = [
        (1, article + article),
        (2, article[30_000:70_000] + "!"),
        (0, article[-77:]),
    ]
    assert_matches_brute_force(spark, rows, 50, shard_bytes=40_000)


def test_task_input_is_bounded_when_all_documents_share_a_passage(spark, monkeypatch):
    original_match = repeats._MatchPass.match
    boilerplate = generate_prose("notice", 40)

    def match_with_size_check(match_pass, shard):
        assert shard["data"].nbytes < 3 * 20_000
        return original_match(match_pass, shard)

    monkeypatch.setattr(repeats._MatchPass, "match", match_with_size_check)
    rows = [
        (doc_id, f"{doc_id % 300} {boilerplate} {doc_id % 7}") for doc_id in range(1500)
    ]
    assert_matches_brute_force(spark, rows, 50, shard_bytes=20_000)


def test_removes_multibyte_character_split_by_span_boundary(spark):
    shared = generate_prose("shared", 20)
    docs_df = documents(spark, [f"{shared}é", f"Kept: {shared}è, and so on", None])
    deduplicated_rows = remove_repeats(docs_df).orderBy("doc_id").collect()
    assert [row.text for row in deduplicated_rows] == [
        f"{shared}é",
        "Kept: , and so on",
        None,
    ]


def test_removes_split_characters_and_preserves_replacement_characters(spark):
    # Each triple holds a character, one with the same trailing UTF-8 bytes, and one with the same leading bytes.
    char_triples = ["éĩè", "€ガ₭", "🎶\U0002f3b6🎵"]
    texts = []
    expected = []
    for original, before, after in char_triples:
        shared = generate_prose(original, 20)
        texts += [
            f"{original}{shared}{original}",
            f"\ufffd{before}{shared}{after}\ufffd",
        ]
        expected += [texts[-2], "\ufffd\ufffd"]
    deduplicated_rows = (
        remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.text for row in deduplicated_rows] == expected


def test_handles_edge_case_rows(spark):
    added_columns = ["spans", "n_removed", "kept_bytes", "source_id"]
    rows = run_on_edge_cases(spark, find_repeats, added_columns)
    assert all(row.kept_bytes == (row.text or "").encode() for row in rows.values())
    assert rows[6].text == VERY_LONG_TEXT and not any(
        row.spans for row in rows.values()
    )

    docs_df = make_edge_case_documents(spark)
    assert set(CONFLICTING_COLUMN_NAMES) < set(docs_df.columns)
    assert_same_rows(remove_repeats(docs_df).collect(), docs_df.collect())


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes, _ in brute_force_repeats(rows, 50)
        for n_removed in [sum(end - start for start, end in spans)]
    ]
    assert_same_rows(queries.repeated_passages(spark, data_dir).collect(), expected)
