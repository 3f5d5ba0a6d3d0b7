import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, create_df
from tracklake.llm import lexical_search, queries
from tracklake.llm.lexical_search import (
    DEFAULT_SCORING,
    QueryBlock,
    BM25Params,
    group_identical_bags,
    rank_documents,
    build_term_bags,
)

ITEMS_SCHEMA = "item_id string, text string"


def _tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_ranking(docs, items, k, scoring=DEFAULT_SCORING):
    bags = [
        (doc_id, Counter(_tokenize(text))) for doc_id, text in docs if _tokenize(text)
    ]
    doc_freqs = Counter(term for _, bag in bags for term in bag)
    total_tokens = sum(bag.total() for _, bag in bags)

    def score(bag, terms):
        length_norm = (
            100
            - scoring.b_percent
            + scoring.b_percent * bag.total() * len(bags) // total_tokens
        )
        return sum(
            math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * bag[term]
                // (1000 * bag[term] + scoring.k1_tenths * length_norm)
            )
            for term in terms & bag.keys()
        )

    for item_id in {key for key, _ in items}:
        terms = {
            term for key, text in items if key == item_id for term in _tokenize(text)
        }
        scored = [(doc_id, score(bag, terms)) for doc_id, bag in bags]
        scored.sort(key=lambda entry: (-entry[1], entry[0] is None, entry[0] or 0))
        yield from (
            (item_id, rank, *hit)
            for rank, hit in enumerate(scored[:k], 1)
            if hit[1] > 0
        )


@pytest.mark.parametrize(
    ("k", "scoring", "block_bytes"),
    [(7, DEFAULT_SCORING, 10**6), (40, BM25Params(12, 75), 40)],
)
def test_rankings_with_many_ties_match_brute_force(
    spark, as_on_a_cluster, monkeypatch, k, scoring, block_bytes
):
    monkeypatch.setattr(lexical_search, "_SCORES_AT_ONCE", 100)
    rng = random.Random(k)
    words = "Ab ab cd É é 42 x_y rare unasked".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 5))) for _ in range(600)]
    ids = [rng.choice([None, *range(-200, 200)]) for _ in texts]
    items = [(f"i{n}", "-".join(rng.sample(words[:-1], n % 4))) for n in range(9)]
    items += [
        ("i1", "rare"),
        ("i1", "rare"),
        (None, "CD cd"),
        ("lost", "nowhere"),
        ("no", None),
    ]
    docs_df = documents(spark, texts, ids)
    items_df = create_df(spark, ITEMS_SCHEMA, items)
    ranked_df = rank_documents(docs_df, items_df, k, scoring, block_bytes)
    assert_same_rows(
        ranked_df.collect(),
        brute_force_ranking(list(zip(ids, texts)), items, k, scoring),
    )


def test_groups_documents_that_differ_only_in_non_query_terms(spark):
    texts = [f"other{i} tea, TEA and milk" for i in range(500)] + [
        "tea milk a b c",
        "x",
    ]
    block = QueryBlock.of(pa.table({"item_id": [1], "text": ["milk tea"]}))
    groups_df = group_identical_bags(
        build_term_bags(documents(spark, texts), block), 3, DEFAULT_SCORING
    )
    actual = sorted((row.counts, row.members) for row in groups_df.collect())
    assert actual == [([1, 1], [500]), ([1, 2], [0, 1, 2])]


def test_hash_collisions_do_not_merge_distinct_bags(spark, monkeypatch):
    monkeypatch.setattr(
        lexical_search.F, "xxhash64", lambda *_: lexical_search.F.lit(0)
    )
    docs = list(enumerate(["a", "a a", "a b", "b", "c"]))
    items = [("q", "a b")]
    ranked_df = rank_documents(
        documents(spark, dict(docs).values()), create_df(spark, ITEMS_SCHEMA, items)
    )
    assert_same_rows(ranked_df.collect(), brute_force_ranking(docs, items, 50))


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    items = [("a", generate_prose("twice", 9)), ("b", "1984 🎶 X")]
    items_df = with_conflicting_columns(create_df(spark, ITEMS_SCHEMA, items))
    expected = list(
        brute_force_ranking(docs_df.select("doc_id", "text").collect(), items, 50)
    )
    assert {3, 5, 6, 50, None} == {doc_id for _, _, doc_id, _ in expected}
    assert_same_rows(rank_documents(docs_df, items_df).collect(), expected)
    assert rank_documents(docs_df, items_df.limit(0)).isEmpty()
    assert rank_documents(docs_df.limit(0), items_df).isEmpty()


def test_query_matches_sql_and_does_not_shuffle_text(spark, data_dir, written_plans):
    result_df = queries.ranked_documents(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries.RANKED_DOCUMENTS_SQL)
    (text_scan_plan,) = [plan for plan in written_plans if "text:string" in plan]
    assert "Exchange" not in text_scan_plan
