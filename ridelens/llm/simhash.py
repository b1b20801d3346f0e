"""Near-duplicate detection by SimHash, with a range join on segment popcounts.

A fingerprint is embedded as a point whose coordinates count the set bits in each of its 32 two-bit
segments. Flipping a bit moves one coordinate by one, so the Manhattan distance of two points is a
lower bound on the fingerprints' Hamming distance. Wider segments would bound it too, but their
counts concentrate around the mean and leave too few occupied cells for a large corpus.

The range join buckets these points on several grids. The axes form eight bands, and points within
distance ``d`` differ in at most ``d`` bands. There is one grid for each choice of ``d`` bands,
whose cells are unbounded along those and one unit wide along all others, so any two close points
share a cell in some grid. Candidate pairs within a cell are prefiltered by Manhattan distance and
then verified by Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lower,
    lpad,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    xxhash64,
)

from ridelens.llm.blocks import map_blocks
from ridelens.llm.corpus import filter_by_keys, row_key, clean_text
from ridelens.operators.graphs import connected_components
from ridelens.operators.skew import salted_lookup_join
from ridelens.session import checkpoint_dataframe
from ridelens.sizing import broadcast_if_small

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_LOW_BIT_OF_SEGMENTS = 0x5555555555555555
_BANDS = 8
_CELL_ROW_BYTES = 24
_LINK_BATCH_SIZE = 1 << 20


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text, as a long.

    Shingles are ASCII-lowercased n-grams of ``shingle_words`` words, or all words of a shorter
    text. A bit is set if it is set in over half of the shingles' XXH64 hashes. A text without words
    hashes to 0.
    """

    def compute_fingerprints(texts: pa.StringArray) -> pa.Array:
        packed = b"".join(
            _simhash(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_blocks(text, compute_fingerprints, "long")


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, tile_rows: int = 1024
) -> DataFrame:
    """Return edges (``node``, ``other``) connecting ``fingerprint`` values within ``max_distance``.

    Tasks reduce their matching pairs to a spanning forest, which preserves connected components and
    avoids a quadratic number of edges for large near-duplicate clusters. A cell with more than
    ``tile_rows`` points is split into parts, and each pair of parts is searched as a separate tile.
    """
    if not 0 <= max_distance < _BANDS:
        raise ValueError(f"max_distance must be from 0 to {_BANDS - 1}")
    hash_col = col("fingerprint")
    low, high = (
        shiftright(hash_col, bit).bitwiseAND(_LOW_BIT_OF_SEGMENTS) for bit in (0, 1)
    )
    point = shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))
    # A segment's popcount is never three, so setting all bits of a band marks it as unbounded.
    cells = [
        point.bitwiseOR(_band_mask(b))
        for b in combinations(range(_BANDS), max_distance)
    ]
    # Repartition explicitly: Spark would size partitions without allowing for the per-grid explode.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct = checkpoint_dataframe(
        fingerprints.select(hash_col).distinct().repartition(n_partitions, hash_col)
    )
    bucketed = distinct.select(hash_col, explode(array(*cells)).alias("cell"))

    part_counts = bucketed.groupBy("cell").agg(
        ceil(count("*") / tile_rows).alias("parts")
    )
    skewed_cells = checkpoint_dataframe(part_counts.filter(col("parts") > 1))
    n_parts = coalesce("parts", lit(1))
    part = pmod(xxhash64(hash_col), n_parts)
    other_part = col("other_part")
    tiles = (
        bucketed.join(
            broadcast_if_small(skewed_cells, skewed_cells.count() * _CELL_ROW_BYTES),
            "cell",
            "left",
        )
        .withColumn("other_part", explode(sequence(lit(0), n_parts - 1)))
        .select(
            "cell",
            (least(part, other_part) * n_parts + greatest(part, other_part)).alias(
                "tile"
            ),
            hash_col,
        )
    )
    return (
        tiles.repartition("cell", "tile")
        .sortWithinPartitions("cell", "tile")
        .mapInArrow(
            partial(_link_tiles, max_distance=max_distance), "node long, other long"
        )
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` in hex and ``component_id`` for each row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Null and empty texts have fingerprint zero and are clustered like any other. Duplicate rows are
    preserved. Only ``doc_id`` and ``text`` are read.
    """
    members = _cluster_documents(docs, shingle_words, max_distance, tile_rows)
    component_ids = members.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return salted_lookup_join(members, component_ids, "root", spread_by="key").select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_rows: int = 1024,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`simhash_groups` cluster, preserving all columns.

    The row with the smallest id is kept, with nulls last and ties broken by a hash of the text.
    Among rows with the same id and text, an arbitrary one is kept.
    """
    members = _cluster_documents(docs, shingle_words, max_distance, tile_rows)
    key_counts = members.groupBy("root", "key").agg(count("*").alias("repeats"))
    canonical_key = min_by("key", struct(isnull("key.doc_id"), "key")).alias("first")
    joined = salted_lookup_join(
        key_counts, members.groupBy("root").agg(canonical_key), "root", spread_by="key"
    )
    is_canonical = col("key") == col("first")
    duplicate_keys = checkpoint_dataframe(
        joined.filter(~is_canonical | (col("repeats") > 1))
    )
    deduplicated = filter_by_keys(
        docs, duplicate_keys.filter(is_canonical), "semi"
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_keys(docs, duplicate_keys, "anti").union(deduplicated)


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``root`` (its cluster's minimum fingerprint)."""
    hash_col = fingerprint(clean_text(), shingle_words).alias("fingerprint")
    fingerprints = checkpoint_dataframe(docs.select(row_key().alias("key"), hash_col))
    roots = connected_components(
        link_similar_fingerprints(fingerprints, max_distance, tile_rows)
    )
    roots = roots.withColumnRenamed("node", "fingerprint")
    members = salted_lookup_join(fingerprints, roots, "fingerprint", spread_by="key")
    return checkpoint_dataframe(
        members.withColumn("root", coalesce("root", "fingerprint"))
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    hashes = np.fromiter(hashes, np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _band_mask(bands: tuple[int, ...]) -> int:
    return int.from_bytes(
        bytes(255 * (b in bands) for b in range(_BANDS)), "little", signed=True
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by tile, buffering each batch's possibly incomplete last tile."""
    rows = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.concatenate([rows, np.column_stack(batch.columns)])
        last_tile_start = np.argmax((rows[:, :2] == rows[-1, :2]).all(axis=1))
        yield _links_within_tiles(rows[:last_tile_start], max_distance)
        rows = rows[last_tile_start:]
    yield _links_within_tiles(rows, max_distance)


def _links_within_tiles(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    tile_ids = np.cumsum(np.diff(rows[:, :2], axis=0, prepend=rows[:1, :2]).any(axis=1))
    tile_end = np.searchsorted(tile_ids, tile_ids, "right")
    fingerprints = np.ascontiguousarray(rows[:, 2])
    bits = fingerprints.view(np.uint64)
    # Encode each count in unary (00, 01, 11), so the popcount of an XOR is the Manhattan distance.
    low = bits & _LOW_BIT_OF_SEGMENTS
    high = (bits >> 1) & _LOW_BIT_OF_SEGMENTS
    points = (low | high) | (low & high) << 1

    edges = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    left, offset = np.arange(len(rows)), 1
    while len(left := left[left + offset < tile_end[left]]):
        candidates = left[
            np.bitwise_count(points[left] ^ points[left + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        edges.append(fingerprints[[matches, matches + offset]])
        n_buffered = n_buffered + len(matches)
        offset = offset + 1
        if n_buffered > _LINK_BATCH_SIZE:
            edges = [_spanning_forest(np.hstack(edges))]
            n_buffered = 0
    return pa.record_batch(list(_spanning_forest(np.hstack(edges))), ["node", "other"])


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.array([nodes, nodes[roots]])[:, nodes != nodes[roots]]
