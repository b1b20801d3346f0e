"""Token counts under a unigram model, with Viterbi scores cached in a trie.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
its distinct pre-tokens into a trie, computes the forward score once per node, and looks up each
pre-token's count at its terminal node. No token sequence is materialised and no shuffle is needed.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, octet_length, replace, when

from ridelens.llm.blocks import (
    TextSegments,
    to_binary_array,
    map_blocks,
    to_struct_array,
    utf8_bytes,
)
from ridelens.llm.corpus import clean_text, with_struct_fields
from ridelens.llm.vocabularies import resolve_tokenizer_path

SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_SPANS_PRE_TOKENS = re.compile(r"[^ ] |.\n|\n.", re.DOTALL)
_CODE_POINT_BITS = 21


def load_piece_scores(model_path: str | os.PathLike) -> dict[str, float]:
    """Load piece log-probabilities from a SentencePiece model, mapping ``SPACE_MARK`` to a space.

    A unigram model stores them directly. A BPE model only ranks its pieces, so probabilities are
    derived from those ranks using Zipf's law. The model's text normalisation is not applied.
    """
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(model_path))
    )
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    scores = {
        processor.id_to_piece(i).replace(SPACE_MARK, " "): processor.get_score(i)
        for i in range(len(processor))
        if not any(is_special(i) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {piece: -math.log(rank * harmonic) for rank, piece in enumerate(scores, 1)}


class PrefixTrie:
    """A trie of pre-tokens in which each node stores its prefix's best score and token count.

    An out-of-vocabulary character falls back to one token per UTF-8 byte, with a score below that
    of any piece. Ties between segmentations go to the one with the longest last piece.
    """

    def __init__(self, piece_scores: Mapping[str, float]) -> None:
        # Index every suffix of every piece so that the backward search can stop early.
        self._endings = {
            p[i:]: -math.inf for p in piece_scores for i in range(1, len(p))
        }
        self._endings.update(piece_scores)
        self._unknown_score = min(piece_scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self.clear()

    def __len__(self) -> int:
        return len(self.scores)

    def clear(self) -> None:
        """Remove all nodes except the root."""
        self.scores, self.counts = array("d", [0.0]), array("q", [0])
        self._children: dict[int, int] = {}
        self._terminals: dict[str, int] = {}

    def insert(self, pre_token: str) -> int:
        """Insert ``pre_token`` and return its terminal node. Only new prefixes are scored."""
        node = self._terminals.get(pre_token)
        if node is None:
            node, path = 0, [0]
            for character in pre_token:
                edge = node << _CODE_POINT_BITS | ord(character)
                node = self._children.get(edge)
                if node is None:
                    node = self._children[edge] = self._add_node(pre_token, path)
                path.append(node)
            self._terminals[pre_token] = node
        return node

    def _add_node(self, pre_token: str, ancestors: list[int]) -> int:
        """Add a node for the next prefix, maximising ancestor score plus last piece score."""
        end = len(ancestors)
        scores = self.scores
        suffix_scores = self._endings
        last_char = pre_token[end - 1]
        predecessor = ancestors[-1]
        n_tokens = 1
        best_score = suffix_scores.get(last_char, -math.inf)
        if best_score == -math.inf:
            best_score = self._unknown_score
            n_tokens = len(last_char.encode())
        best_score += scores[predecessor]
        for start in range(end - 2, -1, -1):
            score = suffix_scores.get(pre_token[start:end])
            if score is None:
                break
            score += scores[ancestors[start]]
            if score >= best_score:
                best_score = score
                predecessor = ancestors[start]
                n_tokens = 1
        scores.append(best_score)
        self.counts.append(self.counts[predecessor] + n_tokens)
        return len(scores) - 1


def count_tokens(
    docs: DataFrame, piece_scores: Mapping[str, float], max_trie_nodes: int = 600_000
) -> DataFrame:
    """Add ``n_pre_tokens``, ``n_tokens`` and ``log_prob`` for each document's best segmentation.

    As in SentencePiece, a space is prepended to the text; null and empty texts have zero tokens.
    A pre-token begins at each run of spaces, and each line feed is its own pre-token. No piece may
    cross these boundaries, so the counts match segmenting the whole text at once. A task clears its
    trie once it exceeds ``max_trie_nodes``, which bounds memory without affecting the counts.
    """
    if invalid_pieces := [
        piece for piece in piece_scores if _SPANS_PRE_TOKENS.search(piece)
    ]:
        raise ValueError(
            f"pieces such as {invalid_pieces[0]!r} span several words or lines"
        )
    trie = PrefixTrie(piece_scores)

    def count_block_tokens(texts: pa.StringArray) -> pa.Array:
        if len(trie) > max_trie_nodes:
            trie.clear()
        pre_tokens = _pre_tokens(texts)
        distinct = pre_tokens.vocabulary.to_numpy(zero_copy_only=False)
        terminals = np.fromiter(map(trie.insert, distinct), np.int64, len(distinct))
        return to_struct_array(
            n_pre_tokens=pre_tokens.count(),
            n_tokens=pre_tokens.total(np.asarray(trie.counts)[terminals]).astype(
                np.int64
            ),
            log_prob=pre_tokens.total(np.asarray(trie.scores)[terminals]),
        )

    text = replace(clean_text(), lit(SPACE_MARK), lit(" "))
    text = concat(when(octet_length("text") > 0, " ").otherwise(""), text)
    schema = "n_pre_tokens long, n_tokens long, log_prob double"
    return with_struct_fields(docs, map_blocks(text, count_block_tokens, schema))


def _pre_tokens(texts: pa.StringArray) -> TextSegments:
    data, offsets = utf8_bytes(texts)
    is_space = data == ord(" ")
    is_line_feed = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (is_space[1:] & ~is_space[:-1]) | is_line_feed[1:] | is_line_feed[:-1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(boundaries, offsets))
    )
    return TextSegments.of(
        len(texts), text_indices, to_binary_array(data, boundaries).view(pa.string())
    )
