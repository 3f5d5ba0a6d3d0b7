import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    VERY_LONG_TEXT,
    documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, create_df, read_table_rows
from tracklake.llm.byte_index import find_close_pairs, link_fingerprints
from tracklake.llm.queries import near_duplicates
from tracklake.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tracklake.sources.scratch import ScratchSpace


def _reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def _brute_force_close_pairs(fingerprints, max_distance):
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return [
        [i, i + 1 + offset]
        for i, value in enumerate(bits)
        for offset in np.flatnonzero(
            np.bitwise_count(bits[i + 1 :] ^ value) <= max_distance
        )
    ]


def _component_roots(node_count, edges):
    parents = list(range(node_count))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return list(map(find_root, range(node_count)))


def _clustered_fingerprints():
    """Generate random fingerprints, a dense cluster, a group varying in only two bytes, and a random walk."""
    rng = random.Random(0)
    centre, walk_value, *fingerprints = (rng.getrandbits(64) for _ in range(300))
    for _ in range(900):
        flipped_bits = rng.sample(range(64), rng.randint(0, 4))
        fingerprints.append(centre ^ sum(1 << bit for bit in flipped_bits))
    fingerprints += [rng.getrandbits(16) << 48 for _ in range(120)]
    for _ in range(80):
        walk_value ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 3]))
        )
        fingerprints.append(walk_value)
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "ONE\x0btwo",
        "É é a b\x1cc d",
        "a b c d",
        "a a a a a b",
        VERY_LONG_TEXT,
    ],
    ids=len,
)
def test_simhash_matches_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode(), 3) % 2**64 == _reference_simhash(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 7])
def test_close_pairs_match_brute_force(distance):
    fingerprints = _clustered_fingerprints()
    blocks = find_close_pairs(
        fingerprints, np.array([0, len(fingerprints)]), np.array([0]), distance
    )
    actual = [list(pair) for left, right in blocks for pair in zip(left, right)]
    assert actual == _brute_force_close_pairs(fingerprints.tolist(), distance)


@pytest.mark.parametrize(("distance", "shard_size"), [(2, 256), (2, 4), (3, 100)])
def test_splitting_oversized_shards_preserves_connected_components(
    spark, as_on_a_cluster, distance, shard_size
):
    fingerprints = _clustered_fingerprints().tolist()
    fingerprints_df = create_df(spark, "fingerprint bigint", zip(fingerprints))
    with ScratchSpace(spark) as scratch:
        edges = link_fingerprints(
            fingerprints_df, distance, shard_size, scratch
        ).collect()
    node_ids = {fingerprint: i for i, fingerprint in enumerate(fingerprints)}
    actual = _component_roots(
        len(fingerprints), ([node_ids[endpoint] for endpoint in edge] for edge in edges)
    )
    assert actual == _component_roots(
        len(fingerprints), _brute_force_close_pairs(fingerprints, distance)
    )


def test_keeps_one_document_per_near_duplicate_group(spark, as_on_a_cluster):
    story = generate_prose("story", 3000)
    texts = [
        generate_prose(1),
        f"{story} More.",
        *[story] * 300,
        story.upper(),
        generate_prose(2),
        generate_prose(1),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, texts))
    assert sorted(row.doc_id for row in deduplicated_df.select("doc_id").collect()) == [
        0,
        1,
        303,
    ]


def test_handles_edge_case_rows(spark):
    null_id_duplicate_df = documents(spark, [generate_prose("twice")], [None])
    docs_df = make_edge_case_documents(spark).unionByName(
        null_id_duplicate_df, allowMissingColumns=True
    )
    groups_df = near_duplicate_groups(docs_df).selectExpr(
        "doc_id", "fingerprint = 0", "component_id"
    )
    root_rows = [(doc_id, False, doc_id) for doc_id in (3, 4, 5, 6, 50, 50, None)]
    blank_text_rows = [(doc_id, True, 0) for doc_id in range(3)]
    assert_same_rows(
        groups_df.collect(), [*blank_text_rows, *root_rows, (None, False, 50)]
    )

    deduplicated_rows = drop_near_duplicates(docs_df).drop("text").collect()
    assert_same_rows(
        [row[:1] for row in deduplicated_rows], zip([0, 3, 4, 5, 6, 50, None])
    )
    assert all(
        row[name] == "mine"
        for row in deduplicated_rows
        for name in CONFLICTING_COLUMN_NAMES
    )


def test_query_matches_brute_force_on_sample_documents(spark, large_data_dir):
    docs = sorted(
        read_table_rows(large_data_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    fingerprints = [_reference_simhash(doc["text"]) for doc in docs]
    roots = _component_roots(len(docs), _brute_force_close_pairs(fingerprints, 2))
    assert len(set(roots)) < len(set(fingerprints))
    assert_same_rows(
        near_duplicates(spark, large_data_dir).collect(),
        [
            (doc["doc_id"], f"{fingerprint:016x}", docs[root]["doc_id"])
            for doc, fingerprint, root in zip(docs, fingerprints, roots)
        ],
    )
