import random
import re
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_documents,
    generate_prose,
    write_corpus,
)
from tests.support import assert_same_rows
from tracklake.llm import queries

QUERIES = [
    queries.quality_scores,
    queries.token_counts,
    queries.line_dedup,
    queries.benchmark_overlap,
    queries.source_mix,
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.document_languages,
    queries.nearest_vectors,
    queries.pseudonymised_texts,
    queries.filter_interactions,
    queries.ranked_documents,
    queries.repeated_passages,
    corpus_pipeline.run,
]


def test_applies_every_stage_despite_executor_loss(spark, tmp_path, losing_executors):
    boilerplate = generate_prose("notice", 8)
    benchmark_text = generate_prose("item", 20)
    clean_texts = {doc_id: generate_prose(doc_id, 100) for doc_id in range(30)}
    texts = {
        doc_id: f"{boilerplate}\n{text}" for doc_id, text in clean_texts.items()
    } | {
        100: "12345",
        101: None,
        102: generate_prose(0, 100, "east"),
        103: f"{boilerplate}\n",
        104: clean_texts[3].upper(),
        105: f"{generate_prose(105, 50)} {benchmark_text}",
    }
    docs = [
        (doc_id, text, "north" if doc_id < 20 else None, f"s{doc_id % 6}")
        for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(tmp_path, documents=docs, benchmark=[(1, benchmark_text)])
    rows = corpus_pipeline.run(spark, corpus_dir).collect()

    clean_texts[0] = texts[0]
    assert all(
        (row.text, row.n_chars) == (clean_texts[row.doc_id], len(row.text))
        for row in rows
    )
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    for source, weight in enumerate([5, 2, 1] * 2):
        assert sum(row.source == f"s{source}" for row in rows) == round(
            30 * weight / 16
        )


@pytest.mark.parametrize("words", [3, 300])
def test_line_dedup_keeps_one_copy_of_syndicated_article(spark, words):
    article = generate_prose("article", words, lines=2)
    texts = [f"By reporter {i}\n{article}" for i in range(5)] + [article] * 3
    docs_df = documents(
        spark, [(text, "north", f"s{i}") for i, text in enumerate(texts)]
    )
    deduplicated_rows = (
        corpus_pipeline.remove_shared_lines(spark, docs_df, "")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        deduplicated_rows,
        [(0, texts[0]), *((n, f"By reporter {n}") for n in range(1, 5))],
    )


def test_language_filter_drops_gibberish_and_keeps_unlabelled_prose(
    spark, large_data_dir
):
    rng = random.Random(0)

    def generate_gibberish(word_count):
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=6)) for _ in range(word_count)
        )

    corpus_df = queries.read_corpus_table(spark, large_data_dir, "documents")
    corpus_df = corpus_df.withColumn("lang", when(col("doc_id") % 4 > 0, col("lang")))
    gibberish_df = documents(
        spark, map(generate_gibberish, [10, 30, 100, 1000, 20_000] * 20), range(-100, 0)
    )
    docs_df = corpus_df.unionByName(gibberish_df)
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "").where(
        "lang IS NULL"
    )
    ids = [row.doc_id for row in filtered_df.select("doc_id").collect()]
    assert sum(doc_id < 0 for doc_id in ids) <= 5
    assert (
        sum(doc_id >= 0 for doc_id in ids)
        >= 0.99 * corpus_df.where("lang IS NULL").count()
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    {
        "language_id": [6, 50, 50, None],
        "line_dedup": [0, 1, 2, 3, 4, 5, 6, 50, 50, None],
        "near_dedup": [0, 3, 4, 5, 6, 50, None],
        "decontamination": [0, 1, 2, 3, 4, 5, 6, 50, 50, None],
        "source_mix": [0, 1, 2, 3, 4, 5, 6, 50, 50, None],
    }.items(),
)
def test_handles_edge_case_rows(spark, tmp_path, name, kept):
    docs_df = make_edge_case_documents(spark).selectExpr(
        "* EXCEPT (lang)", "if(doc_id = 50, 'north', NULL) lang"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_corpus(tmp_path)
    )
    rows = result_df.drop("text").collect()
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    assert_same_rows([[row.doc_id] for row in rows], zip(kept))
    assert all(
        row[column] == "mine"
        for row in rows
        for column in set(CONFLICTING_COLUMN_NAMES) - {"epoch"}
    )


def test_language_filter_without_labels_drops_only_texts_with_no_letters(spark):
    docs_df = documents(spark, [generate_prose(1), "1984", None])
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert [row.doc_id for row in filtered_df.collect()] == [0]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.token_counts, queries.benchmark_overlap, queries.pseudonymised_texts],
)
def test_texts_are_read_once_and_not_shuffled(spark, data_dir, capsys, query):
    query(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "struct<doc_id:bigint,text:string>" in plan


@pytest.mark.parametrize("name", ["line_dedup", "near_dedup"])
def test_texts_are_shuffled_only_once_to_join_dedup_results(
    spark, as_on_a_cluster, data_dir, capsys, name
):
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir).explain()
    plan_above_scan, text_scan, *_ = capsys.readouterr().out.split("FileScan")
    assert plan_above_scan.count("Exchange") == 1 and "text:string" in text_scan


def test_source_mix_uses_no_python_udfs(spark, data_dir, tmp_path, written_plans):
    queries.source_mix(spark, data_dir).write.parquet(str(tmp_path / "mix"))
    assert len(written_plans) > 4
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(written_plans)
    )
