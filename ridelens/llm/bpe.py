"""Byte-level BPE encoding and decoding, using a segment tree to select merges.

Encoding a pre-token of ``n`` bytes is ``O(n log n)``, so even text without whitespace is encoded
in full. Each task caches its merged pre-tokens, and no shuffle is needed. Letter and digit
classification depends on the Unicode version of the installed ``regex`` package.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct

from ridelens.llm.blocks import (
    to_binary_array,
    to_list_array,
    map_blocks,
    offsets_of,
    to_struct_array,
    utf8_bytes,
)
from ridelens.llm.corpus import clean_text, with_struct_fields
from ridelens.llm.merge_tree import LOCKSTEP_WIDTH, MergeRules
from ridelens.llm.vocabularies import resolve_tokenizer_path

# Standard pre-tokenization pattern for byte-level BPE.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a vocabulary file; the rest map to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_TREE_BATCH_SIZE = 4096
_CACHE_ENTRY_BYTES = 150


@dataclass(frozen=True)
class BpeVocabulary:
    """A tokenizer's id-to-bytes mapping, merge rules and special tokens."""

    spellings: list[bytes]
    rules: MergeRules
    added_ids: Mapping[str, int]

    @classmethod
    def load(cls, file: str | os.PathLike) -> BpeVocabulary:
        """Load a byte-level BPE tokenizer from JSON. Raise ``ValueError`` for other types."""
        config = json.loads(resolve_tokenizer_path(file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        ids, merges = config["model"]["vocab"], config["model"]["merges"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(code): byte for code, byte in enumerate(non_printable, 256)
        }
        id_to_bytes = {
            i: bytes(map(char_to_byte.get, t))
            for t, i in ids.items()
            if t not in added_ids
        }
        id_to_bytes |= {i: token.encode() for token, i in added_ids.items()}
        rules = MergeRules(
            byte_ids=[ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            ranks={
                (ids[left], ids[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            merged_ids=[ids[left + right] for left, right in merges],
        )
        return cls(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            rules,
            added_ids,
        )


class BpeCodec:
    """Encodes and decodes blocks of rows within a task.

    Merged pre-tokens are cached as packed ids. The cache resets once it exceeds ``cache_bytes``.
    """

    def __init__(self, vocabulary: BpeVocabulary, cache_bytes: int = 64 << 20) -> None:
        self._rules = vocabulary.rules
        self._spellings = pa.array(vocabulary.spellings, pa.binary())
        self._added = {
            t: array("i", [i]).tobytes() for t, i in vocabulary.added_ids.items()
        }
        added_pattern = "|".join(
            map(regex.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_token = regex.compile(f"({added_pattern or '(?!)'})")
        self._known = dict(self._added)
        self._known_bytes = 0
        self._cache_bytes = cache_bytes

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as token ids, mapping any special tokens in the text to their ids."""
        rows = [self._pre_tokens(text) for text in texts.to_pylist()]
        self._merge_unknown(chain.from_iterable(rows))
        packed = [b"".join(map(self._known.__getitem__, row)) for row in rows]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return to_list_array(
            ids, np.array([len(row) // ids.itemsize for row in packed])
        )

    def decode(self, rows: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.array(
            (self._spell(row.values) for row in rows), pa.string(), size=len(rows)
        )

    def _pre_tokens(self, text: str) -> list[str]:
        pre_tokens = []
        for part in self._added_token.split(text):
            pre_tokens += (
                [part]
                if part in self._added
                else PRE_TOKEN.findall(part, concurrent=False)
            )
        return pre_tokens

    def _merge_unknown(self, pre_tokens: Iterable[str]) -> None:
        if self._known_bytes > self._cache_bytes:
            self._known, self._known_bytes = dict(self._added), 0
        uncached = list(map(str.encode, set(pre_tokens).difference(self._known)))
        self._known_bytes += _CACHE_ENTRY_BYTES * len(uncached) + 3 * sum(
            map(len, uncached)
        )
        short_words = [word for word in uncached if len(word) < LOCKSTEP_WIDTH]
        for start in range(0, len(short_words), _TREE_BATCH_SIZE):
            batch = short_words[start : start + _TREE_BATCH_SIZE]
            ids, counts = self._rules.merge_in_lockstep(batch)
            packed = to_binary_array(ids.astype(np.int32), 4 * offsets_of(counts))
            self._known.update(
                zip(map(bytes.decode, batch), packed.to_numpy(zero_copy_only=False))
            )
        for word in uncached:
            if len(word) >= LOCKSTEP_WIDTH:
                self._known[word.decode()] = array(
                    "i", self._rules.merge(word)
                ).tobytes()

    def _spell(self, ids: pa.Array | None) -> str:
        if ids is None:
            return ""
        ids = pc.drop_null(ids).to_numpy()
        data, _ = utf8_bytes(
            self._spellings.take(ids[(ids >= 0) & (ids < len(self._spellings))])
        )
        return str(data, "utf-8", "replace")


def encode_documents(docs: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Add ``token_ids`` for each full text. Null and empty texts produce an empty array."""
    token_ids = map_blocks(clean_text(), BpeCodec(vocabulary).encode, "array<int>")
    return with_struct_fields(docs, struct(token_ids.alias("token_ids")))


def decode_documents(encoded: DataFrame, vocabulary: BpeVocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. A null array produces an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoded = arrow_udf(BpeCodec(vocabulary).decode, "string")("token_ids")
    return with_struct_fields(encoded, struct(decoded.alias("decoded")))


def round_trip(vocabulary: BpeVocabulary, column: str = "text") -> Column:
    """Return a struct of ``token_ids`` and their ``decoded`` text, using one Python worker."""
    codec = BpeCodec(vocabulary)

    def encode_and_decode(texts: pa.StringArray) -> pa.Array:
        token_ids = codec.encode(texts)
        return to_struct_array(token_ids=token_ids, decoded=codec.decode(token_ids))

    return map_blocks(
        clean_text(column), encode_and_decode, "token_ids array<int>, decoded string"
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = "single_word", "lstrip", "rstrip"
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(o) for token in config["added_tokens"] for o in token_options
        )
    )
