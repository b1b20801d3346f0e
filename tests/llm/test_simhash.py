"""Compare SimHash fingerprints and near-duplicate groups with a brute-force reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ridelens.llm.queries import near_duplicate_groups
from ridelens.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    simhash_groups,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_documents,
    make_dataframe,
    make_prose,
    split_words,
)


def plain_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}


def compute_reference_groups(texts):
    fingerprints = list(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (i, j)
        for i, a in fingerprints
        for j, b in fingerprints[:i]
        if (a ^ b).bit_count() <= 3
    ]
    component_ids = compute_reference_components(range(len(texts)), edges)
    return [
        (f"{fingerprint:016x}", component_ids[i]) for i, fingerprint in fingerprints
    ]


def test_sample_groups_match_brute_force(spark, sample, sample_texts):
    actual = collect_by_id(
        near_duplicate_groups(spark, sample), "fingerprint", "component_id"
    )
    assert actual == compute_reference_groups(sample_texts)


def test_edge_case_long_and_near_duplicate_texts_match_brute_force(spark):
    long_text = make_prose(1, 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper(),
        long_text + " more",
        "x " * 70_000,
        "a b c d",
    ]
    actual = collect_by_id(
        simhash_groups(make_documents(spark, texts)), "fingerprint", "component_id"
    )
    assert actual == compute_reference_groups(texts)
    assert actual[:3] == [("0" * 16, 0)] * 3 and actual[-3][1] == len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(3, 1024), (3, 4), (1, 4), (5, 1024)]
)
def test_grid_join_components_match_all_pairs_comparison(
    cramped_spark, distance, tile_rows
):
    rng = random.Random(distance)
    fingerprints = {
        0,
        2**63,
        2**64 - 1,
        0x5555555555555555,
        0xAAAAAAAAAAAAAAAA,
        0x5555555555555566,
    }
    for _ in range(150):
        bits_to_flip = rng.sample(
            rng.choice([range(64), range(56, 64)]), rng.randint(1, 6)
        )
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in bits_to_flip)
        )
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    reference_edges = {
        (a, b)
        for a in signed
        for b in signed
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    fingerprints_df = make_dataframe(
        cramped_spark, fingerprint=(signed * 2, pa.int64())
    )
    edges = set(
        map(
            tuple,
            link_similar_fingerprints(fingerprints_df, distance, tile_rows).collect(),
        )
    )
    assert compute_reference_components(signed, edges) == compute_reference_components(
        signed, reference_edges
    )


def test_dense_cluster_does_not_emit_all_pairs(spark):
    fingerprints_df = spark.range(4096).withColumnRenamed("id", "fingerprint")
    n_similar_pairs = 4096 * (12 + 66 + 220) // 2
    assert (
        link_similar_fingerprints(fingerprints_df).distinct().count()
        < n_similar_pairs / 10
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a = make_prose(1, 3000)
    b = make_prose(2)
    c = make_prose(3)
    rows = [
        (7, a),
        (3, a + " more"),
        (None, a),
        (4, b),
        (4, b),
        (5, b),
        (None, c),
        (None, c),
    ]
    rows += [(4, make_prose(4)), (8, None), (9, "")]
    ids, texts = zip(*rows)
    actual = drop_near_duplicates(make_documents(spark, texts, ids)).collect()
    expected = [(3, a + " more"), (4, b), (None, c), (4, make_prose(4)), (8, None)]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
