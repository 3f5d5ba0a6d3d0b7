"""Near-duplicate detection with SimHash (Charikar, "Similarity Estimation Techniques", 2002).

Texts are read once to compute fingerprints. Fingerprints are deduplicated before comparison, so a
million copies cost the same as one. The byte-position index links similar fingerprints, and each
connected component forms a group.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, row_number, struct

from tracklake.llm.byte_index import link_fingerprints
from tracklake.llm.columns import document_key, unused_column_name
from tracklake.llm.texts import with_text_results
from tracklake.operators.graphs import linked_groups
from tracklake.operators.joins import lookup
from tracklake.sources.scratch import ScratchSpace, materialize

# Matches the seed of Spark's built-in xxhash64.
_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000


def simhash(text: bytes, shingle_size: int) -> int:
    """Return the strict bitwise majority of the text's XXH64 shingle hashes as a signed long.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_size`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_size, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Add a ``fingerprint`` column with the full text's ``simhash``, treating null as empty."""

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        return [
            [
                simhash(text, shingle_size)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return with_text_results(docs, compute_fingerprints, "fingerprint bigint")


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2, shard_size: int = 256
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``shard_size``
    tunes the index and does not affect the result. Null, empty and blank texts have fingerprint 0
    and are linked like any other. Long texts are not truncated, and duplicate rows are preserved.
    ``component_id`` is null only if every id in the group is null. Empty input returns no rows, and
    extra columns are ignored.
    """
    members = _group_members(docs, shingle_size, max_distance, shard_size)
    return members.selectExpr(
        "own.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2, shard_size: int = 256
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each group from ``near_duplicate_groups``.

    If several rows share that id and text, only one is kept. All columns are preserved.
    """
    join_key = unused_column_name(docs, "document")
    row_num_col = unused_column_name(docs, "place")
    members = _group_members(docs, shingle_size, max_distance, shard_size)
    duplicates = members.filter("own <> first").select(col("own.key").alias(join_key))
    return (
        docs.withColumn(join_key, document_key())
        .withColumn(
            row_num_col,
            row_number().over(Window.partitionBy(join_key).orderBy("doc_id")),
        )
        .filter(col(row_num_col) == 1)
        .join(duplicates, join_key, "left_anti")
        .drop(join_key, row_num_col)
    )


def _group_members(
    docs: DataFrame, shingle_size: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's ``fingerprint``, identity (``own``) and group minimum (``first``)."""
    identity = struct(
        isnull("doc_id").alias("nameless"), "doc_id", document_key().alias("key")
    )
    fingerprints = with_fingerprints(docs.select("doc_id", "text"), shingle_size)
    fingerprints = materialize(
        fingerprints.select("fingerprint", identity.alias("own"))
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        vertices = scratch.save(
            fingerprints.groupBy("fingerprint").agg(
                F.min("own").alias("first"), count("*").alias("n")
            )
        )
        edges = scratch.save(
            link_fingerprints(vertices, max_distance, shard_size, scratch)
        )
        duplicates = scratch.save(
            vertices.join(
                linked_groups(edges, "fingerprint", scratch), "fingerprint", "left"
            )
            .filter("n > 1 OR root IS NOT NULL")
            .selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
        )
        representatives = duplicates.groupBy("root").agg(F.min("first").alias("first"))
        groups = materialize(
            lookup(duplicates.drop("first"), representatives, "root").drop("root")
        )
    members = lookup(fingerprints, groups, "fingerprint", "left")
    return members.withColumn("first", coalesce("first", "own"))
