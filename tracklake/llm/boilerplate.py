"""Remove boilerplate: lines that appear on many distinct sites.

A line repeated on one site may be real content, but one shared by many sites is typically a cookie
notice or a licence. Distinct sites per line hash are estimated with a HyperLogLog sketch. Sketches
merge in a partial aggregation, so even the most frequent line costs one small row per task. Exact
counts are computed only for lines whose estimate is too close to the threshold to be reliable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tracklake.llm.columns import document_key, unused_column_name
from tracklake.operators.joins import lookup
from tracklake.sources.scratch import ScratchSpace, materialize

# Use two hashes because a single 64-bit hash would collide at web-crawl scale.
_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]

# An estimate is trusted only if it is at least this many standard errors from the threshold.
_STANDARD_ERRORS = 6


def find_boilerplate_lines(
    docs: DataFrame, min_sites: int, site: str = "source", sketch_bits: int = 12
) -> DataFrame:
    """Find lines with at least ``min_sites`` distinct ``site`` values, counting null as one site.

    Returns ``hash_high``, ``hash_low``, the ``sites`` count and whether that count is ``exact``.
    Each sketch has ``2 ** sketch_bits`` registers.
    """
    margin = _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    lower_bound = math.floor(min_sites * (1 - margin))
    upper_bound = math.ceil(min_sites * (1 + margin))
    lines = _explode_line_hashes(docs, col(site).alias("site"))
    sketch = hll_sketch_agg(xxhash64("site"), sketch_bits)
    with ScratchSpace(docs.sparkSession) as scratch:
        estimates = scratch.save(
            lines.groupBy(*_LINE_HASH_COLUMNS)
            .agg(hll_sketch_estimate(sketch).alias("sites"))
            .filter(col("sites") >= lower_bound)
        )
        borderline = estimates.filter(col("sites") <= upper_bound)
        exact_counts = (
            lookup(lines, borderline, _LINE_HASH_COLUMNS, "left_semi")
            .select(*_LINE_HASH_COLUMNS, "site")
            .distinct()
            .groupBy(*_LINE_HASH_COLUMNS)
            .agg(count("*").alias("sites"), lit(True).alias("exact"))
            .filter(col("sites") >= min_sites)
        )
        approx_counts = estimates.filter(col("sites") > upper_bound).withColumn(
            "exact", lit(False)
        )
        return materialize(exact_counts.unionByName(approx_counts))


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    site: str = "source",
    sketch_bits: int = 12,
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, and add ``n_removed``.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Blank lines are never boilerplate. All rows are returned, including duplicates: null or empty
    text is unchanged, and text that is all boilerplate becomes empty. Texts and lines may have any
    length. Other columns are preserved, but an existing ``n_removed`` is overwritten.

    An article syndicated across many sites has only shared lines and would be removed from all of
    them. With ``keep_first``, each shared line is kept in the document with the lowest ``doc_id``
    that contains it. Null ids sort last, and ties between texts with one id are broken by hash.

    Finding the lines to remove shuffles only hashes and positions. Text is shuffled at most once,
    in the final join.
    """
    boilerplate = find_boilerplate_lines(docs, min_sites, site, sketch_bits)
    key_col = unused_column_name(docs, "document")
    positions_col = unused_column_name(docs, "cut")
    removals = _find_lines_to_remove(docs, boilerplate, keep_first)
    has_removals = col(positions_col).isNotNull()
    return (
        docs.withColumn(key_col, document_key())
        .join(removals.toDF(key_col, positions_col), key_col, "left")
        .withColumn(
            "text",
            when(has_removals, _remove_lines(positions_col)).otherwise(col("text")),
        )
        .withColumn(
            "n_removed",
            when(has_removals, size(positions_col)).otherwise(0).cast("bigint"),
        )
        .drop(key_col, positions_col)
    )


def _find_lines_to_remove(
    docs: DataFrame, boilerplate: DataFrame, keep_first: bool
) -> DataFrame:
    """Return each affected document's key and the positions of the lines to remove."""
    doc_ref = struct(
        isnull("doc_id").alias("nameless"), "doc_id", document_key().alias("key")
    )
    matches = lookup(
        _explode_line_hashes(docs, doc_ref.alias("owner")),
        boilerplate,
        _LINE_HASH_COLUMNS,
        "left_semi",
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        if keep_first:
            matches = scratch.save(matches)
            first_docs = scratch.save(
                matches.groupBy(*_LINE_HASH_COLUMNS).agg(F.min("owner").alias("first"))
            )
            matches = lookup(matches, first_docs, _LINE_HASH_COLUMNS).filter(
                "owner <> first"
            )
        return materialize(
            matches.groupBy("owner.key").agg(collect_set("position").alias("lines"))
        )


def _remove_lines(positions_col: str) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = array_except(
            sequence(lit(0), size(lines) - 1), positions_col
        )
        return array_join(transform(remaining_positions, lambda pos: lines[pos]), "\n")

    # Bind the split to a lambda argument so it runs once. A column might be inlined for every line.
    return transform(array(split("text", "\n")), join_remaining_lines)[0]


def _explode_line_hashes(docs: DataFrame, id_col: Column) -> DataFrame:
    """Return one row per non-blank line, with ``id_col``, ``position`` and the line's hash."""
    return (
        docs.select(id_col, "text")
        .select("*", posexplode(split("text", "\n")).alias("position", "line"))
        .withColumn("line", btrim("line", lit(" \t\r")))
        .filter("line <> ''")
        .withColumns(
            {"hash_high": xxhash64("line"), "hash_low": xxhash64(lit(1), "line")}
        )
        .drop("text", "line")
    )
