"""Distributed byte-pair encoding (BPE) and decoding for documents of any length.

A document is recursively split in half, ignoring word boundaries, until the leaf chunks are short enough. The
leaves are encoded in parallel tasks and then merged pairwise up the tree. Splitting changes the tokens near a
chunk boundary, so a window around each boundary is re-encoded, and doubled until both ends align with the chunks'
tokens. Every node therefore holds the exact encoding of its text. Single-leaf documents are encoded without a shuffle.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimloom.llm.batches import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    map_batches,
    map_groups,
    split_words,
    slice_text_batches,
)
from claimloom.llm.text import select_id_and_text

LEAF_CHARS = 32_768

# Initial window radius in characters, and the minimum number of window tokens that must match each chunk.
_FIRST_REACH, _AGREEING_TOKENS = 64, 4

# Size limit in bytes for each worker's word-to-token cache, and the number of uncached words per tokenizer call.
_REMEMBERED_BYTES = 16 << 20
_WORDS_PER_CALL = 1000

_TOKEN_DTYPE = np.dtype("<u4")


class TokenizerCodec:
    """Wrapper around a ``tokenizers`` tokenizer that works on Arrow arrays, packing token IDs as 32-bit integers."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = pa.table(
            {"word": pa.array([], pa.string()), "tokens": pa.array([], pa.binary())}
        )

    def encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, _TOKEN_DTYPE
        )

    @cached_property
    def longest_special(self) -> int:
        """Length in characters of the longest special token. Special tokens are not recognized when split."""
        return max(
            (
                len(token.content)
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
            default=0,
        )

    @cached_property
    def _drops_white_space(self) -> bool:
        """Whether the tokenizer treats whitespace only as a delimiter, so words can be encoded independently."""
        words = ["a", "b", ".", ".", "1", "1", "'s"]
        expected_ids = np.concatenate([self.encode(word) for word in words])
        sample_texts = (
            space + (space * repeats).join(words)
            for space in " \t\n\v\f\r"
            for repeats in (1, 2)
        )
        return all(
            np.array_equal(self.encode(text), expected_ids) for text in sample_texts
        )

    def _encode_new(self, words: pa.Array) -> Iterator[bytes]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            packed_ids = np.array(encoding.ids, _TOKEN_DTYPE).tobytes()
            offsets = _TOKEN_DTYPE.itemsize * np.searchsorted(
                encoding.word_ids, np.arange(len(word_batch) + 1)
            )
            yield from (
                packed_ids[byte_start:byte_end]
                for byte_start, byte_end in pairwise(offsets.tolist())
            )

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Return the packed token IDs for each word, using the cache where possible. ``words`` must be distinct."""
        cached = self._remembered.filter(pc.is_in(self._remembered["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, cached["word"])))
        new_entries = pa.table(
            {"word": misses, "tokens": pa.array(self._encode_new(misses), pa.binary())}
        )
        if (
            new_entries.num_rows
            and self._remembered.nbytes + new_entries.nbytes <= _REMEMBERED_BYTES
        ):
            self._remembered = pa.concat_tables(
                [self._remembered, new_entries]
            ).combine_chunks()
        lookup = pa.concat_tables([cached, new_entries])
        return (
            lookup["tokens"].take(pc.index_in(words, lookup["word"])).combine_chunks()
        )

    def encode_all(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token IDs for each text."""
        if not self._drops_white_space:
            return pa.array(
                [self.encode(text).tobytes() for text in texts.to_pylist()], pa.binary()
            )
        words = split_words(texts)
        return pc.binary_join(
            to_list_array(
                self._encode_words(words.distinct).take(words.codes), words.bounds
            ),
            b"",
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        max_token_id = max(self._tokenizer.get_vocab().values())
        return pa.array(
            map(self._tokenizer.id_to_token, range(max_token_id + 1)), pa.string()
        )

    def decode_all(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs, keeping special tokens. If there is no decoder, join tokens with spaces."""
        if self._tokenizer.decoder is not None:
            texts = [
                self._tokenizer.decode(row, skip_special_tokens=False)
                for row in ids.to_pylist()
            ]
            return pa.array(texts, pa.string())
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        return pc.binary_join(
            to_list_array(self._spellings.take(ids.flatten()), offsets), " "
        )


@lru_cache(maxsize=1)
def _get_cached_codec(definition: str) -> TokenizerCodec:
    """Return the worker process's shared codec, so later tasks reuse its word cache."""
    return TokenizerCodec(definition)


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    ids = np.frombuffer(b"".join(packed.to_pylist()), _TOKEN_DTYPE).astype(np.int32)
    return to_list_array(
        ids,
        lengths_to_offsets(
            pc.binary_length(packed).to_numpy() // _TOKEN_DTYPE.itemsize
        ),
    )


class EncodedChunk(NamedTuple):
    """A chunk of text and the token IDs from encoding it in isolation."""

    text: str
    ids: np.ndarray


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:length] != right[:length], True)))


def _find_splice_point(
    chunk_ids: np.ndarray, overlap_ids: np.ndarray, window_ids: np.ndarray
) -> int | None:
    """Return how many of a chunk's leading tokens the window replaces, or None if they do not align yet.

    ``overlap_ids`` encodes only the text shared by the chunk and the window, from the start of the chunk to the
    end of the window. Tokens that it has in common with both cover the same text in all three encodings.
    """
    n_replaced = _common_prefix_length(chunk_ids, overlap_ids)
    n_matching = (
        n_replaced
        + _common_prefix_length(overlap_ids[::-1], window_ids[::-1])
        - len(overlap_ids)
    )
    return n_replaced if n_matching >= _AGREEING_TOKENS else None


def merge_chunks(
    codec: TokenizerCodec, left: EncodedChunk, right: EncodedChunk
) -> EncodedChunk:
    """Merge two adjacent chunks, re-encoding only as much text around the boundary as needed."""

    def try_align(
        chunk: EncodedChunk, overlap: str, window_ids: np.ndarray, direction: int
    ) -> tuple[int, int] | None:
        """Return the number of chunk tokens to replace and of window edge tokens to trim, or None if not aligned."""
        if len(overlap) == len(chunk.text):
            return len(chunk.ids), 0
        # Combining marks may attach to a base character outside the window.
        if all(map(unicodedata.combining, overlap)):
            return None
        overlap_ids = codec.encode(overlap)
        n_replaced = _find_splice_point(
            chunk.ids[::direction], overlap_ids[::direction], window_ids[::direction]
        )
        return (
            None if n_replaced is None else (n_replaced, len(overlap_ids) - n_replaced)
        )

    radius = max(_FIRST_REACH, 2 * codec.longest_special)
    while True:
        tail = left.text[-radius:]
        head = right.text[:radius]
        window_ids = codec.encode(tail + head)
        if (left_splice := try_align(left, tail, window_ids, -1)) and (
            right_splice := try_align(right, head, window_ids, 1)
        ):
            break
        radius *= 2
    (left_replaced, left_trim), (right_replaced, right_trim) = left_splice, right_splice
    boundary_ids = window_ids[left_trim : len(window_ids) - right_trim]
    ids = np.concatenate(
        [
            left.ids[: len(left.ids) - left_replaced],
            boundary_ids,
            right.ids[right_replaced:],
        ]
    )
    return EncodedChunk(left.text + right.text, ids)


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively split text in half into ordered chunks of at most ``leaf_chars`` characters."""
    middle = len(text) // 2
    return (
        [text]
        if len(text) <= leaf_chars
        else split_into_leaves(text[:middle], leaf_chars)
        + split_into_leaves(text[middle:], leaf_chars)
    )


def tree_merge_chunks(
    codec: TokenizerCodec, leaves: Sequence[EncodedChunk]
) -> EncodedChunk:
    """Recursively merge adjacent chunks pairwise into a single chunk."""
    middle = len(leaves) // 2
    return (
        merge_chunks(
            codec,
            tree_merge_chunks(codec, leaves[:middle]),
            tree_merge_chunks(codec, leaves[middle:]),
        )
        if middle
        else leaves[0]
    )


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    packed: bool = False,
    with_decoded: bool = False,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id``, ``n_tokens`` and ``token_ids``.

    ``tokenizer_path`` is the local path to a ``tokenizers`` JSON file. No special tokens, truncation or padding
    are applied. Token IDs are returned as an array or, if ``packed`` is set, as little-endian unsigned 32-bit
    integers, the binary format that training jobs read. ``with_decoded`` adds a ``decoded`` text column in the
    same pass. ``leaf_chars`` sets the maximum chunk size and does not affect the result.

    Null or empty text produces no tokens. Duplicate rows and rows with a null ID are encoded like any other.
    """
    definition = _broadcast_tokenizer(docs_df, tokenizer_path)
    schema = (
        f"doc_id long, n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    )
    schema += ", decoded string" if with_decoded else ""
    leaf_schema = "doc_id long, tree binary, leaf long, text string"

    def build_output(
        codec: TokenizerCodec, doc_ids: pa.Array, packed_ids: pa.Array
    ) -> pa.RecordBatch:
        id_lists = _unpack_token_ids(packed_ids)
        n_tokens = pc.list_value_length(id_lists).cast(pa.int64())
        columns = {
            "doc_id": doc_ids,
            "n_tokens": n_tokens,
            "token_ids": packed_ids if packed else id_lists,
        }
        return pa.record_batch(
            {**columns, "decoded": codec.decode_all(id_lists)}
            if with_decoded
            else columns
        )

    def encode_short_docs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            codec = _get_cached_codec(definition.value)
            yield build_output(codec, batch["doc_id"], codec.encode_all(batch["text"]))

    def split_long_docs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for doc_id, text in zip(batch["doc_id"], batch["text"].to_pylist()):
                leaves = split_into_leaves(text, leaf_chars)
                text_hashes = pa.repeat(
                    xxhash.xxh3_128_digest(text.encode()), len(leaves)
                )
                doc_ids = pa.repeat(doc_id, len(leaves))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "tree": text_hashes,
                        "leaf": np.arange(len(leaves)),
                        "text": leaves,
                    }
                )

    def encode_leaves(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield batch.append_column(
                "ids", _get_cached_codec(definition.value).encode_all(batch["text"])
            )

    def merge_leaves(group: pa.Table) -> pa.Table:
        codec = _get_cached_codec(definition.value)
        chunks = [
            EncodedChunk(leaf["text"], np.frombuffer(leaf["ids"], _TOKEN_DTYPE))
            for leaf in group.sort_by("leaf").to_pylist()
        ]
        packed_ids = pa.array([tree_merge_chunks(codec, chunks).ids.tobytes()])
        return pa.Table.from_batches(
            [build_output(codec, pa.repeat(group["doc_id"][0], 1), packed_ids)]
            * group["count"][0].as_py()
        )

    texts_df = select_id_and_text(docs_df)
    is_long = (F.octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    # The groupBy shuffle distributes the leaves across tasks and collapses duplicate rows so they are encoded once.
    leaves_df = (
        map_batches(texts_df.filter(is_long), split_long_docs, leaf_schema)
        .groupBy("doc_id", "tree", "leaf", "text")
        .count()
    )
    encoded_leaves_df = map_batches(
        leaves_df, encode_leaves, f"{leaf_schema}, count long, ids binary"
    )
    merged_df = map_groups(encoded_leaves_df, ["doc_id", "tree"], merge_leaves, schema)
    return map_batches(texts_df.filter(~is_long), encode_short_docs, schema).union(
        merged_df
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` (packed binary or an array) and return ``doc_id`` and the ``decoded`` text.

    Special tokens are kept in the output. Null ``token_ids`` decode to an empty string.
    """
    definition = _broadcast_tokenizer(encoded_df, tokenizer_path)
    packed = dict(encoded_df.dtypes)["token_ids"] == "binary"

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _unpack_token_ids(batch["ids"]) if packed else batch["ids"]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": _get_cached_codec(definition.value).decode_all(ids),
                }
            )

    ids_col = F.coalesce("token_ids", F.lit(b"") if packed else F.array()).alias("ids")
    return map_batches(
        encoded_df.select(F.col("doc_id").cast("long"), ids_col),
        decode_batches,
        "doc_id long, decoded string",
    )
