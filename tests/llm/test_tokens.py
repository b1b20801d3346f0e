"""Compare unigram token counts and BPE with independent reference implementations."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from ridelens.llm.bpe import BpeCodec, BpeVocabulary, decode_documents, encode_documents
from ridelens.llm.queries import (
    BPE_TOKENIZER,
    PIECE_TOKENIZER,
    bpe_round_trip,
    token_counts,
)
from ridelens.llm.token_counts import PrefixTrie, count_tokens, load_piece_scores
from ridelens.llm.vocabularies import resolve_tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, make_documents, make_prose

TOKEN_SCORES = {
    "a": -2.0,
    "b": -2.3,
    "ab": -3.1,
    "ba": -4.9,
    "aab": -4.7,
    "bbbb": -5.3,
    "cc": -1.7,
}


@pytest.fixture(scope="module")
def published():
    return Tokenizer.from_file(str(resolve_tokenizer_path(BPE_TOKENIZER)))


def enumerate_segmentations(word):
    """Yield the score and token count of every segmentation of ``word``."""
    if not word:
        yield 0.0, 0
    for end in range(1, len(word) + 1):
        if (piece := word[:end]) in TOKEN_SCORES or end == 1:
            head = (
                (TOKEN_SCORES[piece], 1)
                if piece in TOKEN_SCORES
                else (-15.3, len(piece.encode()))
            )
            yield from (
                (head[0] + s, head[1] + n)
                for s, n in enumerate_segmentations(word[end:])
            )


@settings(deadline=None, database=None)
@given(st.lists(st.text("abcé", max_size=9), max_size=8))
def test_trie_finds_highest_scoring_segmentation(words):
    trie = PrefixTrie(TOKEN_SCORES)
    for word in words:
        node, best_score = trie.insert(word), max(enumerate_segmentations(word))[0]
        assert trie.scores[node] == pytest.approx(best_score)
        assert trie.counts[node] in {
            n for score, n in enumerate_segmentations(word) if score > best_score - 1e-9
        }
    assert len(trie) == len(
        {"", *(word[:end] for word in words for end in range(len(word) + 1))}
    )


def test_token_counts_match_unigram_model_on_full_texts(spark, sample, sample_texts):
    scores = load_piece_scores(PIECE_TOKENIZER)
    byte_fallbacks = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = models.Unigram([("<unk>", 0.0), *byte_fallbacks, *scores.items()], 0, True)

    def compute_expected_counts(texts):
        return [len(model.tokenize(" " + text)) if text else 0 for text in texts]

    assert collect_by_id(
        token_counts(spark, sample), "n_tokens"
    ) == compute_expected_counts(sample_texts)
    texts = [
        *EDGE_CASE_TEXTS,
        "    indented\n\n        more",
        "ab" * 50_000,
        make_prose(1, 400_000),
        "last",
    ]
    counts_df = count_tokens(make_documents(spark, texts), scores, max_trie_nodes=10)
    assert collect_by_id(counts_df, "n_tokens") == compute_expected_counts(texts)


def test_rejects_pieces_spanning_multiple_words(spark):
    with pytest.raises(ValueError, match="span several words"):
        count_tokens(make_documents(spark, []), {"of the": -1.0})


def test_sample_bpe_digests_match_reference(spark, sample, sample_texts, published):
    encodings = published.encode_batch(sample_texts, add_special_tokens=False)
    expected = [
        (
            len(e.ids),
            sha256(np.array(e.ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for e, text in zip(encodings, sample_texts)
    ]
    result_df = bpe_round_trip(spark, sample)
    assert (
        collect_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )


def test_edge_case_encodings_match_reference_and_round_trip(
    spark, vocabulary, published
):
    long_word = "".join(random.Random(0).choices("aabenst", k=60_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b<|endoftext|><|endoftext",
        "I'LL we'll ''s",
        long_word,
    ]
    result_df = decode_documents(
        encode_documents(make_documents(spark, texts), vocabulary), vocabulary
    )
    expected = [
        (published.encode(t or "", add_special_tokens=False).ids, t or "")
        for t in texts
    ]
    assert collect_by_id(result_df, "token_ids", "decoded") == expected


def test_random_text_encodings_match_reference_with_small_cache(vocabulary, published):
    rng = random.Random(1)
    alphabet = [
        *"aaeelst  \n\t'.=01",
        " ",
        "\x1c",
        "\x85",
        "é",
        "́",
        "中",
        "²",
        "\N{BUS}",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(2000)]
    texts += [char * length for char in "a =-0\n" for length in range(1, 70)]
    actual = BpeCodec(vocabulary, cache_bytes=1000).encode(pa.array(texts)).to_pylist()
    assert actual == [
        e.ids for e in published.encode_batch(texts, add_special_tokens=False)
    ]


def test_decoding_invalid_and_unknown_ids_matches_reference(vocabulary, published):
    rng = random.Random(2)
    id_sequences = [
        rng.choices([*range(94, 256), 50256, 99999], k=6) for _ in range(2000)
    ]
    actual = (
        BpeCodec(vocabulary)
        .decode(pa.array([*id_sequences, None, [None, -1, 64]]))
        .to_pylist()
    )
    assert actual == [
        *published.decode_batch(id_sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_unsupported_or_missing_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BpeVocabulary.load("word_bpe_49k.json")
    with pytest.raises(FileNotFoundError, match="TOKENIZER_DIR"):
        BpeVocabulary.load("missing.json")
