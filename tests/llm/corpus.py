"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
LABELS_SCHEMA = "doc_id bigint, label int"

SYLLABLES = {
    "north": "sk va fj or en tt gr un dal vik".split(),
    "south": "la mi ci on es ta ro be qui ño".split(),
    "east": "ка ло ми ст ра ен ов ду пр жи".split(),
}

# All output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    _result _result_ _document _cut _lines _place _changed _epoch _earlier_items _key row own first
    position line site hash_high count turn size label origin lot weight passes threshold key root
    mask shard block vector rank score line_scores lang_pred n_tokens n_removed n_words n_hit spans
    item_ids cut_text contaminated fingerprint pii_spans epoch odd.name owner positions lines
""".split()


def generate_prose(seed, words=60, language="north", lines=1):
    rng = random.Random(f"{seed} {language}")

    def generate_sentence(length):
        word_syllables = (
            rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(length)
        )
        return " ".join(map("".join, word_syllables)).capitalize() + "."

    return "\n".join(
        " ".join(
            generate_sentence(min(10, words - offset)) for offset in range(0, words, 10)
        )
        for _ in range(lines)
    )


VERY_LONG_TEXT = generate_prose("long", words=12, lines=25_000)
EDGE_CASE_TEXTS = [None, "", " \t\r\n\n", "1984 ... 🎶", "\x00", "x", VERY_LONG_TEXT]


def documents(spark, texts, ids=None):
    """Create a documents DataFrame from texts or ``(text, lang, source)`` tuples."""
    rows = [text if isinstance(text, tuple) else (text,) for text in texts]
    ids = range(len(rows)) if ids is None else ids
    return create_df(
        spark, SCHEMAS["documents"], [(doc_id, *row) for doc_id, row in zip(ids, rows)]
    )


def make_edge_case_documents(spark):
    """Create documents from ``EDGE_CASE_TEXTS`` (IDs from 0), two identical rows and a null-ID row."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose("twice"),
        generate_prose("twice"),
        generate_prose("nameless"),
    ]
    return with_conflicting_columns(
        documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, None])
    )


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def run_on_edge_cases(spark, operator, added_cols):
    """Assert that ``operator`` preserves rows and passthrough columns; return its rows by ``doc_id``."""
    docs = make_edge_case_documents(spark)
    result_df = operator(docs)
    rows = result_df.collect()
    assert sorted(result_df.columns) == sorted({*docs.columns, *added_cols})
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    assert all(
        row[name] == "mine"
        for row in rows
        for name in set(CONFLICTING_COLUMN_NAMES) - set(added_cols)
    )
    first, second = (row for row in rows if row.doc_id == 50)
    assert first == second
    assert operator(documents(spark, [])).collect() == []
    return {row.doc_id: row for row in rows}


def write_corpus(output_dir, **tables):
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        columns = [column_def.split()[0] for column_def in schema.split(", ")]
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(arrow_table(schema, rows), Path(output_dir) / f"{name}.parquet")
    return str(output_dir)
