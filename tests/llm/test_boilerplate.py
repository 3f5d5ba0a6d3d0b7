import random
import time
from collections import defaultdict
from functools import partial

import pytest

from tests.llm.corpus import (
    VERY_LONG_TEXT,
    documents,
    run_on_edge_cases,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows
from tracklake.llm.boilerplate import find_boilerplate_lines, remove_boilerplate
from tracklake.llm.queries import LINE_DEDUP_SQL, line_dedup


def test_removes_only_lines_meeting_min_sites(spark, as_on_a_cluster):
    # (doc_id, source, input text, expected text, expected n_removed)
    cases = [
        (
            1,
            "a",
            "Cookies!\nOwn menu\n\nTwo sites\nCookies!",
            "Own menu\n\nTwo sites",
            2,
        ),
        (2, "a", "Own menu\n" * 50, "Own menu\n" * 50, 0),
        (
            3,
            "",
            "Two sites\r\n\n \tCookies! \r\ncookies!",
            "Two sites\r\n\ncookies!",
            1,
        ),
        (4, None, "Cookies!", "", 1),
        (4, None, "Cookies!", "", 1),
        (4, None, "Same id\n\nCookies!", "Same id\n", 1),
        (None, "a", f"{VERY_LONG_TEXT}\nCookies!", VERY_LONG_TEXT, 1),
        (5, "b", None, None, 0),
    ]
    texts = [(text, None, source) for _, source, text, *_ in cases]
    docs = with_conflicting_columns(
        documents(spark, texts, [case[0] for case in cases])
    )
    rows = (
        remove_boilerplate(docs, min_sites=3)
        .select("doc_id", "text", "n_removed")
        .collect()
    )
    assert_same_rows(rows, [(case[0], *case[3:]) for case in cases])


@pytest.mark.parametrize("keep_first", [False, True])
def test_remove_boilerplate_matches_brute_force(spark, as_on_a_cluster, keep_first):
    rng = random.Random(0)
    sites_by_line = defaultdict(set)
    doc_keys_by_line = defaultdict(list)

    def generate_line():
        return rng.choice(["{}", " {}\r", "\t"]).format(int(rng.paretovariate(0.5)))

    ids = [*rng.sample(range(-99, 99), 150), None]
    rows = [
        (doc_id, [generate_line() for _ in range(8)], rng.choice([*"abcdef", None]))
        for doc_id in ids
    ]
    rows += rows[:9]
    for doc_id, lines, source in rows:
        for stripped in filter(None, map(str.strip, lines)):
            sites_by_line[stripped].add(source)
            doc_keys_by_line[stripped].append((doc_id is None, doc_id or 0))

    def should_keep(doc_id, stripped):
        return (
            len(sites_by_line[stripped]) < 4
            or keep_first
            and min(doc_keys_by_line[stripped]) == (doc_id is None, doc_id or 0)
        )

    expected = [
        (doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines))
        for doc_id, lines, _ in rows
        for retained_lines in [
            [line for line in lines if should_keep(doc_id, line.strip())]
        ]
    ]
    texts = [("\n".join(lines), None, source) for _, lines, source in rows]
    docs = with_conflicting_columns(documents(spark, texts, [row[0] for row in rows]))
    cleaned_df = remove_boilerplate(docs, min_sites=4, keep_first=keep_first)
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_removed").collect(), expected
    )


def test_downstream_filter_does_not_resplit_text_per_line(spark):
    docs = documents(
        spark, [(f"Cookies!\n{VERY_LONG_TEXT}", None, "a"), ("Cookies!", None, "b")]
    )
    cleaned_df = remove_boilerplate(docs, min_sites=2)
    start_time = time.monotonic()
    assert [row.text for row in cleaned_df.filter("text <> ''").collect()] == [
        VERY_LONG_TEXT
    ]
    assert time.monotonic() - start_time < 30


def test_uses_exact_counts_when_sketch_is_inconclusive(spark):
    """Line ``n`` appears on ``n`` sites, and the sketch has a relative error of about 10%."""
    site_counts = [10, *range(190, 210), 2000]
    docs = spark.createDataFrame(zip(site_counts), "sites int").selectExpr(
        "string(sites) AS text",
        "explode(sequence(sites * 10000 + 1, sites * 10001)) AS source",
    )
    rows = find_boilerplate_lines(docs, min_sites=200, sketch_bits=7).collect()
    assert sorted(row.sites for row in rows if row.exact) == list(range(200, 210))
    assert [1400 < row.sites < 2600 for row in rows if not row.exact] == [True]


@pytest.mark.parametrize("keep_first", [False, True])
def test_remove_boilerplate_handles_edge_cases(spark, keep_first):
    operator = partial(remove_boilerplate, keep_first=keep_first)
    rows = run_on_edge_cases(spark, operator, ["n_removed"])
    assert [rows[0].text, rows[1].text, rows[6].text] == [None, "", VERY_LONG_TEXT]
    assert {row.n_removed for row in rows.values()} == {0}


def test_line_dedup_matches_sql_on_sample_data(spark, data_dir):
    assert_matches_sql(line_dedup(spark, data_dir), data_dir, LINE_DEDUP_SQL)
