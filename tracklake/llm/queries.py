"""Predefined corpus queries, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding) as
``<name>.parquet``. Queries that fit a model exclude one fold of the documents from training and
flag it as ``held_out``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, lpad

from tracklake.llm.boilerplate import remove_boilerplate
from tracklake.llm.decontamination import find_contamination
from tracklake.llm.filter_audit import audit_filters, compute_text_metrics
from tracklake.llm.language import fit_languages, identify_languages
from tracklake.llm.lexical_search import rank_documents
from tracklake.llm.mixing import assign_cyclic_weights, plan_mix
from tracklake.llm.pii import pseudonymise
from tracklake.llm.quality import fit_quality, score_quality
from tracklake.llm.repeats import find_repeats
from tracklake.llm.search import quantise, top_k_search
from tracklake.llm.simhash import near_duplicate_groups
from tracklake.llm.tokens import count_tokens
from tracklake.llm.toxicity import fit_toxicity, score_toxicity
from tracklake.llm.training import in_fold
from tracklake.sources.scratch import materialize
from tracklake.sources.tables import table_path

MIN_BOILERPLATE_SITES = 5
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
WEIGHT_CYCLE = (5, 2, 1)
CONTEXT_TOKENS = 4096
MIN_REPEAT_BYTES = 50

# Filter name -> SQL predicate on the ``compute_text_metrics`` columns. Matching documents are removed.
AUDITED_FILTERS = {
    "A": "n_words < 50",
    "B": "100 * n_distinct_words < 65 * n_words",
    "C": "100 * n_capitals > 5 * n_characters",
    "D": "has_symbol",
    "E": "is_copy",
}

SECRET_CONFIG_KEY = "spark.tracklake.pii.secret"

# For demos only: this secret is public, so anyone can reverse the pseudonyms generated with it.
DEMO_SECRET = "tracklake trial"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on labels from two thirds of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_quality(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(score_quality(docs, model), held_out, threshold=0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels from two thirds of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = fit_toxicity(docs, _read_labels(spark, data_dir, "toxic").filter(~held_out))
    return _select_predictions(score_toxicity(docs, model), held_out, threshold=0.7)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on ``lang`` from three quarters of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"), model_path
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in five or more sources from each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_boilerplate(docs, MIN_BOILERPLATE_SITES).select(
        "doc_id", "text", "n_removed"
    )


LINE_DEDUP_SQL = f"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
        FROM split
    )
), spread AS (
    SELECT bare, bare <> '' AND count(*) >= {MIN_BOILERPLATE_SITES} AS boilerplate
    FROM (SELECT DISTINCT bare, source FROM lines) GROUP BY bare
), rebuilt AS (
    SELECT doc_id, count(*) FILTER (boilerplate) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT boilerplate), '') AS text
    FROM lines JOIN spread USING (bare) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 13-gram overlap with the benchmark and summarise matched items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT id::VARCHAR AS item_id, size, unnest(
        [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS phrase
    FROM (SELECT *, least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0)
), passages AS (
    SELECT id, unnest(range(1, len(words) - size + 2)) AS start, unnest(
        [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS phrase
    FROM texts JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT position) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT id, item_id, unnest(range(start, start + size)) AS position
        FROM passages JOIN windows USING (phrase)
    ) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with source weights cycling 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    allocations = plan_mix(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE)).ledger()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest id among its near duplicates."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, excluding itself."""
    vectors = materialize(quantise(read_corpus_table(spark, data_dir, "embeddings")))
    return top_k_search(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, coalesce(
        list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.vector, other.vector)]), 0
    )::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms, returning the new text and their spans.

    Set ``spark.tracklake.pii.secret`` for real data; otherwise the public demo secret is used.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    pseudonymised_docs = pseudonymise(
        docs, spark.conf.get(SECRET_CONFIG_KEY, DEMO_SECRET)
    )
    return pseudonymised_docs.selectExpr(
        "doc_id", "text", "bigint(size(pii_spans)) AS n_pii", "pii_spans"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count removed documents (total, good and toxic) per source for every ordering of five filters.

    The filters remove texts that are (A) short, (B) repetitive or (C) uppercase-heavy, (D) texts
    containing certain symbols, and (E) exact duplicates.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    labels_by_doc = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id")
    label_flags = labels_by_doc.agg(
        expr("any(quality = 1) AS is_good"), expr("any(toxic = 1) AS is_toxic")
    )
    audit = audit_filters(
        compute_text_metrics(docs).join(label_flags, "doc_id", "left"),
        {name: expr(condition) for name, condition in AUDITED_FILTERS.items()},
        part=col("source"),
        losses={"good_lost": col("is_good"), "toxic_lost": col("is_toxic")},
    )
    return audit.steps(separator="").drop("filter")


FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter,
        string_split(filter_order, '')[:step - 1] AS earlier
    FROM orders, range(1, 6) AS numbers(step) WHERE length(filter_order) = 5
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, list_filter([
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ], lambda name: name <> '') AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), counted AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (NOT gone AND NOT fails) AS kept,
        count(*) FILTER (NOT gone AND fails) AS removed,
        count(*) FILTER (gone AND fails) AS redundant,
        count(*) FILTER (failed = [letter]) AS unique_fails,
        count(*) FILTER (NOT gone AND fails AND quality = 1) AS good_lost,
        count(*) FILTER (NOT gone AND fails AND toxic = 1) AS toxic_lost
    FROM (
        SELECT *, list_has_any(failed, earlier) AS gone, list_contains(failed, letter) AS fails
        FROM judged, steps
    ) GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by lexical relevance for each benchmark item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return rank_documents(docs, read_corpus_table(spark, data_dir, "benchmark"), k=50)


RANKED_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT is_item, id, term, count(*) AS tf FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM (
            SELECT false AS is_item, doc_id AS id, text FROM documents
            UNION ALL SELECT true, item_id, text FROM benchmark
        )
    ) GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT id) AS docs, sum(tf) AS total FROM terms WHERE NOT is_item
), postings AS (
    SELECT id AS doc_id, term, tf,
        50 + (50 * sum(tf) OVER (PARTITION BY id) * docs) // total AS m,
        floor(1000 * ln((2 * docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS w
    FROM terms, corpus WHERE NOT is_item
), scores AS (
    SELECT id AS item_id, doc_id,
        sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM postings JOIN (SELECT id, term FROM terms WHERE is_item) USING (term) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 50-byte substrings also found in a lower-id document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_repeats(docs, MIN_REPEAT_BYTES).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{label_col} AS label"
    )


def _select_predictions(
    scored_docs: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select("doc_id", held_out.alias("held_out"), "score", predicted)
