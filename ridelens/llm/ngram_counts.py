"""Compute corpus-wide n-gram counts and send each document block only the counts it needs.

The count table grows with the corpus and is neither pruned nor broadcast. Following Brants et al.,
"Large Language Models in Machine Translation" (2007), it is sharded and queried in batches. A block
sends each distinct n-gram once, with its local count, to the shard that owns its hash. The shard
sums the counts from all blocks and responds in request order. Even a very frequent word costs only
one entry per block, which avoids skew across shards.

N-grams are keyed by 64-bit hashes. Each batch is shuffled as one delta-encoded, compressed row, at
about six bytes per n-gram. Lengths are counted one at a time so that each shuffle can be released.
Batches would become tiny if every block wrote to millions of shards, so requests pass through
enough relay levels to limit each sender to ``max_fan_out`` receivers: none up to about 80 GB of
text, and one up to about 300 TB.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)

from ridelens.functions.numeric import integer_divide, total
from ridelens.llm.blocks import (
    TextSegments,
    block_slices,
    combine_hashes,
    to_list_array,
    offsets_of,
)
from ridelens.llm.corpus import clean_text
from ridelens.operators.combine import union_by_name
from ridelens.session import checkpoint_dataframe

BEGIN, END = 0, 1
# An n-gram's key combines the key of its context with the hash of its last token.
EMPTY_KEY = np.uint64(0)
# Words never contain spaces, so these cannot collide with real words.
_BOUNDARY_TOKENS = [b" begin", b" end"]
_NGRAMS_PER_SHARD = 3_000_000
_REQUEST_SCHEMA = "sender long, shard long, gaps binary, own binary"
_RESPONSE_SCHEMA = "sender long, shard long, counts binary, total long, types long"


class Ngrams(NamedTuple):
    """A block's distinct n-grams of one length.

    ``keys`` is sorted. ``ending`` holds the index in ``keys`` of the n-gram ending at each token
    position, or -1 where the n-gram would cross a document boundary.
    """

    keys: np.ndarray
    ending: np.ndarray


@dataclass(frozen=True)
class TokenBlock:
    """A block of documents as one stream of token ids, each document wrapped in BEGIN and END."""

    docs: pa.StructArray
    tokens: np.ndarray
    vocabulary: list[bytes]

    @classmethod
    def of(cls, docs: pa.StructArray, texts: pa.StringArray) -> TokenBlock:
        """Tokenize texts into words, lowercasing ASCII letters."""
        words = TextSegments.words(pc.ascii_lower(texts))
        starts = offsets_of(words.count() + 2)
        tokens = np.full(starts[-1], END)
        tokens[starts[:-1]] = BEGIN
        tokens[np.arange(len(words.ids)) + 2 * words.owners + 1] = words.ids + len(
            _BOUNDARY_TOKENS
        )
        return cls(
            docs,
            tokens,
            _BOUNDARY_TOKENS + words.vocabulary.cast(pa.binary()).to_pylist(),
        )

    @classmethod
    def from_row(cls, rows: pa.RecordBatch | pa.Table, index: int) -> TokenBlock:
        """Deserialize a block written by :meth:`to_row`."""
        words = zstandard.decompress(rows["vocabulary"][index].as_py()).split(b"\n")
        return cls(rows["docs"][index].values, _unpack(rows["tokens"][index]), words)

    def to_row(self) -> pa.RecordBatch:
        """Serialize the block as a single compressed row."""
        return pa.record_batch(
            {
                "docs": to_list_array(self.docs, [len(self.docs)]),
                "size": [len(self.tokens)],
                "tokens": [_pack(self.tokens)],
                "vocabulary": [zstandard.compress(b"\n".join(self.vocabulary))],
            }
        )

    def owners(self) -> np.ndarray:
        """Return the document index of each token position."""
        return np.cumsum(self.tokens == BEGIN) - 1

    def hashes(self) -> np.ndarray:
        """Return the hash of the token at each position."""
        return np.fromiter(map(xxhash.xxh64_intdigest, self.vocabulary), np.uint64)[
            self.tokens
        ]

    def ngrams(self, hashes: np.ndarray, min_length: int = 1) -> Iterator[Ngrams]:
        """Yield the n-grams of each length, starting at ``min_length``."""
        keys = np.full(len(hashes), EMPTY_KEY)
        valid_mask = np.ones(len(hashes), bool)
        for length in count(1):
            keys = combine_hashes(np.roll(keys, 1), hashes)
            if length >= min_length:
                key_indices = np.full(len(keys), -1, np.int32)
                distinct_keys, key_indices[valid_mask] = _unique_with_inverse(
                    keys[valid_mask]
                )
                yield Ngrams(distinct_keys, key_indices)
            valid_mask = np.roll(valid_mask, 1) & (self.tokens != BEGIN)


def build_token_blocks(
    docs: DataFrame, held_out: Column, block_bytes: int
) -> DataFrame:
    """Tokenize documents into :class:`TokenBlock` rows, checkpointed to keep block ids stable."""
    texts = docs.select(struct("doc_id", held_out.alias("held_out")), clean_text())
    schema = (
        f"docs array<{texts.dtypes[0][1]}>, size long, tokens binary, vocabulary binary"
    )
    blocks = texts.toDF("doc", "text").mapInArrow(
        partial(_split_into_blocks, block_bytes=block_bytes), schema
    )
    return checkpoint_dataframe(
        blocks.withColumn("block", monotonically_increasing_id())
    )


def count_ngrams(
    blocks: DataFrame, order: int, max_fan_out: int
) -> tuple[DataFrame, int, int]:
    """Return shard responses keyed by ``sender`` block, and the total and distinct token counts."""
    training_docs_per_block = size(array_remove("docs.held_out", True))
    n_tokens, n_training_docs = blocks.agg(
        total("size"), total(training_docs_per_block)
    ).first()
    partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(partitions, math.ceil(n_tokens / _NGRAMS_PER_SHARD))
    hops = next(hops for hops in count(1) if max_fan_out**hops >= shards)
    fan_out = math.ceil(shards ** (1 / hops))

    def exchange_counts(length: int) -> tuple[DataFrame, DataFrame]:
        requests = blocks.mapInArrow(
            partial(_generate_block_requests, length=length, shards=fan_out),
            _REQUEST_SCHEMA,
        )
        responses, shard_responses = _resolve_requests(requests, fan_out, fan_out, hops)
        return (
            responses.select("sender", "shard", "counts", lit(length).alias("length")),
            shard_responses,
        )

    responses, shard_responses = zip(*map(exchange_counts, range(1, order + 1)))
    shard_totals = shard_responses[0].select("shard", "total", "types").distinct()
    n_unigrams, n_types = shard_totals.agg(F.sum("total"), F.sum("types")).first()
    # BEGIN is counted once per training document as context, but is not a token.
    totals = (n_unigrams - n_training_docs, n_types - 1) if n_training_docs else (0, 0)
    return union_by_name(*responses), *totals


def decode_responses(responses: pa.Table) -> np.ndarray:
    """Return the training count of each n-gram in a block, ordered by length and then key."""
    sorted_responses = responses.sort_by(
        [("length", "ascending"), ("shard", "ascending")]
    )
    return _unpack_all(sorted_responses["counts"])


def _resolve_requests(
    requests: DataFrame, shards: int, fan_out: int, hops: int
) -> tuple[DataFrame, DataFrame]:
    """Return the responses to ``requests`` and the underlying responses from the final shards.

    Each relay merges the requests of about ``fan_out`` senders for one key range, forwards them to
    ``fan_out`` subranges, and routes the responses back.
    """
    if hops == 1:
        responses = requests.groupBy("shard").applyInArrow(
            _serve_requests, _RESPONSE_SCHEMA
        )
        responses = checkpoint_dataframe(responses, free_shuffle=True)
        return responses, responses
    relay = pmod(xxhash64("sender"), fan_out ** (hops - 1))
    relay_groups = requests.withColumn("relay", relay).groupBy("shard", "relay")
    forwarded = relay_groups.applyInArrow(
        lambda group: _forward_requests(group, shards * fan_out), _REQUEST_SCHEMA
    )
    returned, shard_responses = _resolve_requests(
        forwarded, shards * fan_out, fan_out, hops - 1
    )
    returned = returned.withColumn("range", integer_divide("shard", fan_out)).groupBy(
        "range", "sender"
    )
    responses = relay_groups.cogroup(returned).applyInArrow(
        _relay_responses, _RESPONSE_SCHEMA
    )
    return checkpoint_dataframe(responses, free_shuffle=True), shard_responses


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].cast(pa.string())
        for rows in block_slices(pc.binary_length(texts).to_numpy(), block_bytes):
            yield TokenBlock.of(batch["doc"][rows], texts[rows]).to_row()


def _generate_block_requests(
    batches: Iterator[pa.RecordBatch], length: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, block_id in enumerate(batch["block"].to_pylist()):
            block = TokenBlock.from_row(batch, index)
            keys, key_indices = next(block.ngrams(block.hashes(), length))
            is_training = ~block.docs.field("held_out").to_numpy(zero_copy_only=False)[
                block.owners()
            ]
            local_counts = np.bincount(
                key_indices[(key_indices >= 0) & is_training], minlength=len(keys)
            )
            if len(keys):
                yield _build_request_batch(block_id, keys, local_counts, shards)


def _build_request_batch(
    sender: int, keys: np.ndarray, local_counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    shard_ids = ((keys >> 32) * shards >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    return pa.record_batch(
        {
            "sender": np.full(len(starts), sender),
            "shard": shard_ids[starts],
            "gaps": [
                _pack(np.r_[chunk[:1], np.diff(chunk)])
                for chunk in np.split(keys, starts[1:])
            ],
            "own": [_pack(chunk) for chunk in np.split(local_counts, starts[1:])],
        }
    )


def _serve_requests(requests: pa.Table) -> pa.Table:
    _, totals, request_indices = _merge(requests)
    return _build_responses(requests, totals, request_indices)


def _forward_requests(requests: pa.Table, shards: int) -> pa.Table:
    keys, totals, _ = _merge(requests)
    return pa.table(
        _build_request_batch(requests["relay"][0].as_py(), keys, totals, shards)
    )


def _relay_responses(requests: pa.Table, returned: pa.Table) -> pa.Table:
    return _build_responses(
        requests, _unpack_all(returned.sort_by("shard")["counts"]), _merge(requests)[2]
    )


def _merge(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each request's indices into those keys."""
    request_keys = [
        np.cumsum(_unpack(deltas).view(np.uint64)) for deltas in requests["gaps"]
    ]
    keys, inverse = _unique_with_inverse(np.concatenate(request_keys))
    totals = np.zeros(len(keys), np.int64)
    np.add.at(totals, inverse, _unpack_all(requests["own"]))
    return (
        keys,
        totals,
        np.split(inverse, offsets_of(list(map(len, request_keys)))[1:-1]),
    )


def _build_responses(
    requests: pa.Table, totals: np.ndarray, request_indices: list[np.ndarray]
) -> pa.Table:
    return pa.table(
        {
            "sender": requests["sender"],
            "shard": requests["shard"],
            "counts": [_pack(totals[indices]) for indices in request_indices],
            "total": np.full(len(request_indices), totals.sum()),
            "types": np.full(len(request_indices), np.count_nonzero(totals)),
        }
    )


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique(keys, return_inverse=True)`` using half the memory."""
    order = np.argsort(keys)
    keys = keys[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return keys[is_first], inverse


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers one byte plane at a time, since the high bytes vary little."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj(values.nbytes)
    planes = values.view(np.uint8).reshape(-1, 8).T
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    packed = b"".join(
        compressor.compress(p.tobytes()) + compressor.flush(flush_mode) for p in planes
    )
    return packed + compressor.flush()


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return planes.T.copy().view(np.int64).ravel()


def _unpack_all(packed: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([_unpack(payload) for payload in packed])
