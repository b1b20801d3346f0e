"""Arrow and NumPy helpers for processing texts in size-bounded blocks within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 2 << 20
MAX_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 64


def block_slices(sizes: np.ndarray, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` bytes; an oversized row gets its own slice."""
    offsets = offsets_of(sizes + _ROW_BYTES)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 1.5 blocks, unless the session already sets a limit.

    Spark's 64 MB default suits narrow rows. Full texts and their derived data are copied several
    times in both the JVM and the Python worker, outside the heap used to size executor memory.
    """
    if spark.conf.get(MAX_BATCH_BYTES, None) is None:
        spark.conf.set(MAX_BATCH_BYTES, 3 * BLOCK_BYTES // 2)


def map_blocks(
    text: Column, func: Callable[[pa.StringArray], pa.Array], schema: str
) -> Column:
    """Apply ``func`` to blocks of texts in an Arrow UDF, returning one value per text.

    The texts must not be null. Each task gets its own copy of ``func``, so it may keep a cache
    between blocks.
    """
    limit_arrow_batch_size(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        blocks = block_slices(pc.binary_length(texts).to_numpy())
        return pa.concat_arrays([func(texts[block]) for block in blocks])

    return arrow_udf(process_batch, schema)(text)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets_of(lengths), pa.int32()), values)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated bytes, and their offsets into it."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``data`` at ``offsets`` into a binary array, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def dense_ids(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode ``values`` as dense, zero-based integer ids."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into one 64-bit hash."""
    # Multipliers and shifts are taken from the SplitMix64 generator.
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


@dataclass(frozen=True)
class TextSegments:
    """Dictionary-encoded words, lines or pre-tokens of a block of texts, in their original order.

    Segment ``i`` is ``vocabulary[ids[i]]`` and belongs to text ``owners[i]``.
    """

    n_texts: int
    owners: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, n_texts: int, owners: np.ndarray, segments: pa.Array) -> TextSegments:
        """Build an instance by dictionary-encoding ``segments``."""
        encoded = segments.dictionary_encode()
        return cls(
            n_texts,
            owners,
            encoded.indices.to_numpy().astype(np.int64),
            encoded.dictionary,
        )

    @classmethod
    def words(cls, texts: pa.StringArray) -> TextSegments:
        """Split texts into words on ASCII whitespace."""
        return cls._not_blank(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.StringArray) -> TextSegments:
        """Split texts into non-blank lines."""
        return cls._not_blank(pc.split_pattern(texts, "\n"))

    @classmethod
    def _not_blank(cls, lists: pa.ListArray) -> TextSegments:
        segments = cls.of(
            len(lists), pc.list_parent_indices(lists).to_numpy(), lists.flatten()
        )
        non_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(segments.vocabulary)).to_numpy()
            > 0
        )
        mask = non_blank[segments.ids]
        return cls(
            segments.n_texts,
            segments.owners[mask],
            segments.ids[mask],
            segments.vocabulary,
        )

    def count(self, where: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the segments in each text, optionally filtered by ``where``."""
        return np.diff(np.searchsorted(self.owners[where], np.arange(self.n_texts + 1)))

    def count_matching(self, pattern: str) -> np.ndarray:
        """Count the segments in each text that contain a match for the regex ``pattern``."""
        is_match = pc.match_substring_regex(self.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )
        return self.count(is_match[self.ids])

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum the segment weights in each text, given one weight per vocabulary entry."""
        return np.bincount(self.owners, weights[self.ids], self.n_texts).astype(float)

    def frequencies(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and occurrence count of each distinct (text, segment) pair."""
        vocab_size = max(1, len(self.vocabulary))
        pair_keys, counts = np.unique(
            self.owners * vocab_size + self.ids, return_counts=True
        )
        return pair_keys // vocab_size, counts

    def vocabulary_hashes(self) -> np.ndarray:
        """Return the XXH64 hash of each vocabulary entry, a stable identifier across blocks."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh64_intdigest, entries), np.uint64, len(entries)
        )
