from __future__ import annotations

import hashlib
import struct
from collections import Counter
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from claimloom.llm.bpe import (
    TokenizerCodec,
    EncodedChunk,
    decode_documents,
    encode_documents,
    split_into_leaves,
    tree_merge_chunks,
)
from claimloom.llm.jobs import get_default_tokenizer_path, token_digests
from tests.llm.corpora import EDGE_CASE_ROWS, to_row_counter, make_text

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")

# Fragments with context-dependent tokenization: long runs, contractions, special tokens and combining marks.
TEXT_FRAGMENTS = [
    "a",
    "a" * 150,
    "ab" * 90,
    "the",
    "!" * 140,
    "'",
    "'s",
    "'ll",
    "<|endoftext|>",
    "<|",
    " ",
    " " * 140,
    "\n",
]
TEXT_FRAGMENTS += [
    "e",
    "́",
    "̣" * 70,
    "ᄀ",
    "ᅡ",
    "ᆨ",
    "İ",
    "Σ",
    "😀",
    "漢字" * 40,
    "12",
    " ",
]


def get_tokenizer_path(file):
    return str(Path(get_default_tokenizer_path()).with_name(file))


@cache
def library(file):
    return Tokenizer.from_file(get_tokenizer_path(file))


@cache
def codec_of(file):
    return TokenizerCodec(Path(get_tokenizer_path(file)).read_text(encoding="utf-8"))


def round_trip_unchunked(text, file=TOKENIZER_FILES[0]):
    """Encode the text without chunking and return the token ids and the decoded text."""
    ids = library(file).encode(text or "", add_special_tokens=False).ids
    return tuple(ids), library(file).decode(ids, skip_special_tokens=False)


def compute_expected_digests(rows):
    def summarize_encoding(ids, decoded):
        payloads = struct.pack(f"<{len(ids)}I", *ids), decoded.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    return Counter(
        (doc_id, *summarize_encoding(*round_trip_unchunked(text)))
        for doc_id, text, _ in rows
    )


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    st.integers(40, 600),
)
def test_tree_merge_matches_unchunked_encoding_for_any_chunk_size(
    file, text, leaf_chars
):
    leaves = [
        EncodedChunk(leaf, codec_of(file).encode(leaf))
        for leaf in split_into_leaves(text, leaf_chars)
    ]
    assert (
        tuple(tree_merge_chunks(codec_of(file), leaves).ids)
        == round_trip_unchunked(text, file)[0]
    )


def test_merging_prose_chunks_reencodes_only_small_windows(monkeypatch):
    codec = codec_of(TOKENIZER_FILES[0])
    text = make_text("prose", 20_000)
    reencoded_windows = []
    leaves = [
        EncodedChunk(leaf, codec.encode(leaf))
        for leaf in split_into_leaves(text, 20_000)
    ]
    monkeypatch.setattr(
        codec,
        "encode",
        lambda window: reencoded_windows.append(window)
        or TokenizerCodec.encode(codec, window),
    )
    assert tuple(tree_merge_chunks(codec, leaves).ids) == round_trip_unchunked(text)[0]
    assert 0 < sum(map(len, reencoded_windows)) < len(text) / 40


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_edge_case_encoding_and_decoding_match_reference_tokenizer(odd_docs, file):
    encoded = encode_documents(
        odd_docs, get_tokenizer_path(file), leaf_chars=300, with_decoded=True
    ).collect()
    actual = Counter((row.doc_id, tuple(row.token_ids), row.decoded) for row in encoded)
    assert actual == Counter(
        (doc_id, *round_trip_unchunked(text, file))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("packed", [False, True])
def test_byte_level_tokenizer_round_trip_is_lossless(odd_docs, packed):
    encoded = encode_documents(odd_docs, get_tokenizer_path(TOKENIZER_FILES[1]), packed)
    with_nulls = encoded.selectExpr(
        "doc_id", "if(n_tokens = 0, NULL, token_ids) AS token_ids"
    )
    decoded = decode_documents(with_nulls, get_tokenizer_path(TOKENIZER_FILES[1]))
    assert to_row_counter(decoded) == Counter(
        (doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS
    )


def test_token_digests_match_reference_tokenizer(
    spark, odd_docs, sample_dir, sample_rows
):
    assert to_row_counter(
        token_digests(spark, {"documents": odd_docs})
    ) == compute_expected_digests(EDGE_CASE_ROWS)
    assert to_row_counter(token_digests(spark, sample_dir)) == compute_expected_digests(
        sample_rows
    )


def test_empty_input_returns_no_rows(no_docs):
    assert decode_documents(
        encode_documents(no_docs, get_default_tokenizer_path()),
        get_default_tokenizer_path(),
    ).isEmpty()
