"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus
tables. Every stage except the last preserves its input columns, regardless of their names, and
keeps ``n_chars`` in sync with the text. All columns are nullable, texts may have any length, and
empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tracklake.llm.boilerplate import remove_boilerplate
from tracklake.llm.decontamination import decontaminate
from tracklake.llm.language import (
    drop_unknown_languages,
    fit_language_thresholds,
    fit_languages,
)
from tracklake.llm.mixing import assign_cyclic_weights, plan_mix
from tracklake.llm.queries import (
    MAX_BIT_DISTANCE,
    MIN_BOILERPLATE_SITES,
    SHINGLE_WORDS,
    WEIGHT_CYCLE,
    read_corpus_table,
)
from tracklake.llm.simhash import drop_near_duplicates
from tracklake.session import build_session
from tracklake.sources.scratch import ScratchSpace, leaving_nothing


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score below the similarity threshold for every known language.

    The threshold is half the typical score of that language's own texts of similar length. The
    model is fitted on all documents with a ``lang``; unlabeled documents are scored like any other.
    Null texts and texts without letters are always dropped, and are the only rows dropped if no
    language can be learned. Duplicate rows are either all kept or all dropped.
    """
    return drop_unknown_languages(
        docs, fit_language_thresholds(docs, fit_languages(docs))
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, and drop documents left blank as a result.

    Each shared line is kept in the document with the lowest ID, so one copy of a syndicated article
    is retained regardless of its length. Documents without shared lines pass through unchanged,
    including null, empty and duplicate ones.
    """
    packed_df = _pack_columns(docs, "doc_id", "source")
    cleaned_df = remove_boilerplate(packed_df, MIN_BOILERPLATE_SITES, keep_first=True)
    return _update_char_count(
        _unpack_columns(
            cleaned_df.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
        )
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID.

    Texts without words form a single cluster.
    """
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove matching spans from the rest.

    Documents without overlap pass through unchanged, including null, empty and duplicate ones.
    """
    return _update_char_count(
        decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight.

    Returns one row per document and ``epoch`` in which it is sampled. A null source sorts last, and
    duplicate rows are sampled the same number of times.
    """
    return plan_mix(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE)).draw(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the training mix.

    Each stage's output is written as Parquet to the shared directory and read back by the next, so
    executor loss does not recompute earlier stages. Only the final table is retained there.
    """
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with leaving_nothing(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return ScratchSpace(spark).save(final_stage(spark, docs, sf_dir))


def _pack_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``text`` and ``required_cols``, nesting the rest in ``row`` to avoid name collisions."""
    return docs.select(
        struct("*").withField("text", lit("")).alias("row"), "text", *required_cols
    )


def _unpack_columns(packed_df: DataFrame) -> DataFrame:
    return packed_df.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.out)
