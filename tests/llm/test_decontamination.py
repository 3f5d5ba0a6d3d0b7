import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    SCHEMAS,
    VERY_LONG_TEXT,
    documents,
    generate_prose,
    run_on_edge_cases,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, create_df
from tracklake.llm.decontamination import decontaminate, find_contamination
from tracklake.llm.fm_index import FMIndex, build_suffix_array
from tracklake.llm.queries import (
    BENCHMARK_OVERLAP_SQL,
    benchmark_overlap,
    read_corpus_table,
)

SYMBOLS = st.sampled_from([1, 2, 3, 299])


def _words(text):
    return list(
        re.finditer(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def _brute_force_contamination(text, items, ngram_size):
    word_matches = _words(text)
    words = [word[0] for word in word_matches]
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = [word[0] for word in _words(item)]
        size = min(len(item), ngram_size)
        ngrams = [
            item[start : start + size] for start in range(len(item) - size + 1) if item
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [
        (run[0], run[-1] + 1, word_matches[run[0]].start(), word_matches[run[-1]].end())
        for run in runs
    ]
    for *_, start, end in reversed(spans):
        text = (text.encode()[:start] + text.encode()[end:]).decode()
    contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        spans,
        text,
        contaminated,
    )


@settings(deadline=None, database=None)
@given(
    unit=st.lists(SYMBOLS),
    repeats=st.integers(1, 30),
    phrase=st.lists(SYMBOLS, min_size=1, max_size=4),
)
def test_fm_index_finds_all_occurrences(unit, repeats, phrase):
    text = unit * repeats
    terminated_text = [*text, 0]
    expected_suffix_array = sorted(
        range(len(terminated_text)), key=lambda start: terminated_text[start:]
    )
    assert (
        build_suffix_array(np.array(terminated_text)).tolist() == expected_suffix_array
    )

    index = FMIndex(np.array(text, int), 300, sample_rate=5)
    size = np.array([len(phrase)])
    (first,), (end,) = index.search(np.array(phrase), size, size)
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, end))) == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 10_000, "block_bytes": 150}], ids=str
)
def test_find_contamination_matches_brute_force(spark, sizes):
    rng = random.Random(3)
    vocabulary = ["a", "A", "b", "É", "é", "7", "x y"]

    def generate_text(size):
        return "".join(
            rng.choice(vocabulary) + rng.choice(" _\n.\x7f") for _ in range(size)
        )

    items = [(item_id, generate_text(rng.randint(5, 9))) for item_id in range(5, 17)]
    items += [
        items[0],
        (100, items[1][1]),
        (None, generate_text(6)),
        (2, "7 b é"),
        (3, "..."),
        (4, None),
    ]
    texts = [
        generate_text(size % 90).strip() + " other" * (size % 7 * 50)
        for size in range(400)
    ]
    texts += ["7 b", "é", *(item for _, item in items)]

    benchmark = create_df(spark, SCHEMAS["benchmark"], items)
    result_df = find_contamination(
        documents(spark, texts).coalesce(2), benchmark, 4, **sizes
    )
    columns = ("n_words", "n_hit", "item_ids", "spans", "cut_text", "contaminated")
    rows = result_df.orderBy("doc_id").select(*columns).collect()
    assert rows == [_brute_force_contamination(text, items, 4) for text in texts]
    assert {(row.n_hit > 0, row.contaminated) for row in rows} == {
        (0, 0),
        (1, 0),
        (1, 1),
    }


def test_multi_block_search_runs_in_one_pass_without_collecting_blocks_or_copying_texts(
    spark, data_dir, monkeypatch, written_plans, capsys
):
    docs, benchmark = (
        read_corpus_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    expected = find_contamination(docs, benchmark).orderBy("doc_id").collect()
    monkeypatch.setattr(type(docs), "toArrow", None)
    result_df = find_contamination(docs, benchmark, block_bytes=2000)
    assert result_df.orderBy("doc_id").collect() == expected
    assert len(written_plans) == 1 and "documents" not in written_plans[0]
    result_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_drops_documents_at_five_percent_overlap_and_removes_spans_below_it(spark):
    item = generate_prose("item", 13, "south")
    texts = [
        f"{generate_prose(1, 247)} {item}",
        f"{generate_prose(1, 248)} {item}",
        item.rpartition(" ")[0],
        None,
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    cleaned_df = decontaminate(
        docs, create_df(spark, SCHEMAS["benchmark"], [(1, item)])
    )
    assert cleaned_df.columns == docs.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "contaminated").collect(),
        [
            (1, f"{generate_prose(1, 248)} .", "mine"),
            (2, texts[2], "mine"),
            (3, None, "mine"),
        ],
    )


@pytest.mark.parametrize(
    "items", [[], [(9, " ".join(VERY_LONG_TEXT.split()[-20:]))]], ids=len
)
def test_find_contamination_handles_edge_cases(spark, items):
    benchmark = with_conflicting_columns(create_df(spark, SCHEMAS["benchmark"], items))
    added_cols = ["n_words", "n_hit", "item_ids", "spans", "cut_text", "contaminated"]
    rows = run_on_edge_cases(
        spark, lambda docs: find_contamination(docs, benchmark), added_cols
    )
    assert [rows[doc_id].n_words for doc_id in range(7)] == [0, 0, 0, 2, 0, 1, 300_000]
    assert sum(row.n_hit for row in rows.values()) == rows[6].n_hit == 20 * len(items)


def test_benchmark_overlap_matches_sql_on_sample_data(spark, data_dir):
    assert_matches_sql(
        benchmark_overlap(spark, data_dir), data_dir, BENCHMARK_OVERLAP_SQL
    )
