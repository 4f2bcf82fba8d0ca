"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary, without a shuffle.

A task encodes each distinct piece (pre-token) of a batch once, in two tiers. A minimal perfect hash
resolves pieces that are already whole tokens. The rest are merged from their bytes, lowest rank
first, using a heap over a linked list, so even a million-byte piece takes only O(n log n) time.
"""

import base64
import os
import struct
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewcrest.llm.arrays import (
    sizes_to_offsets,
    to_bytes_objects,
    from_byte_buffer,
    to_byte_buffer,
)
from viewcrest.llm.columns import ColumnBatch, sanitize_text, with_computed_columns
from viewcrest.llm.perfect_hash import PerfectHash
from viewcrest.llm.pre_tokens import PreTokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Limits for the per-task cache of merged pieces' token IDs: entry count and piece length.
_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_PIECE_BYTES = 64
_TOKEN_ID_DTYPE = np.dtype("<i4")


class BytePairCodec:
    """A BPE encoder and decoder built from tokens in rank order. A token's rank is its ID."""

    def __init__(self, tokens: list[bytes]):
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.tokens = pa.array(tokens, pa.large_binary())
        self.whole_tokens = PerfectHash(self.tokens)
        self.pre_tokenizer = PreTokenizer()
        self._memo = {}

    @classmethod
    def load(cls, path: str | None = None) -> "BytePairCodec":
        """Load a file with one base64 token and its rank per line, by default from TOKENIZER_DIR.

        Only the calling process reads the file. The vocabulary is serialized with the tasks.
        """
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        fields = vocab_path.read_bytes().split()
        tokens_by_rank = dict(
            zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2]), strict=True)
        )
        if sorted(tokens_by_rank) != list(range(len(fields) // 2)):
            raise ValueError(
                f"The ranks in {vocab_path} must count from 0 without gaps or repeats."
            )
        return cls([tokens_by_rank[rank] for rank in range(len(tokens_by_rank))])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        pieces, text_offsets = self.pre_tokenizer.split(texts)
        distinct_pieces = pieces.dictionary_encode()
        token_ids = self.whole_tokens.find(distinct_pieces.dictionary)
        is_miss = token_ids < 0
        hits = from_byte_buffer(
            token_ids.astype(_TOKEN_ID_DTYPE).view(np.uint8),
            np.arange(len(token_ids) + 1) * _TOKEN_ID_DTYPE.itemsize,
        )
        misses = map(
            self._packed_ids,
            to_bytes_objects(distinct_pieces.dictionary.filter(is_miss)),
        )
        encoded = pc.replace_with_mask(
            hits, is_miss, pa.array(misses, pa.large_binary())
        )
        data, offsets = to_byte_buffer(encoded.take(distinct_pieces.indices))
        return pa.ListArray.from_arrays(
            offsets[text_offsets] // _TOKEN_ID_DTYPE.itemsize,
            data.view(_TOKEN_ID_DTYPE),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        if len(flat_ids) and not 0 <= flat_ids.min() <= flat_ids.max() < len(
            self.tokens
        ):
            raise ValueError(
                f"Token ids must be numbers from 0 to {len(self.tokens) - 1}."
            )
        data, offsets = to_byte_buffer(self.tokens.take(flat_ids))
        return from_byte_buffer(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece and return its token IDs. Rank ties merge leftmost first.

        Segments form a doubly linked list indexed by start offset. A heap entry is stale if its
        left segment has been merged away or its right segment has grown.
        """
        get_rank, size = self.ranks.get, len(piece)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        pairs = (
            (get_rank(piece[left : left + 2]), left, left + 2)
            for left in range(size - 1)
        )
        heap = [pair for pair in pairs if pair[0] is not None]
        heapify(heap)
        while heap:
            _, left, end = heappop(heap)
            right = next_start[left]
            if next_start[right] != end:
                continue
            next_start[left], next_start[right], prev_start[end] = end, size, left
            if left and (rank := get_rank(piece[prev_start[left] : end])) is not None:
                heappush(heap, (rank, prev_start[left], end))
            if (
                end < size
                and (rank := get_rank(piece[left : next_start[end]])) is not None
            ):
                heappush(heap, (rank, left, next_start[end]))
        ids, left = [], 0
        while left < size:
            ids.append(get_rank(piece[left : next_start[left]]))
            left = next_start[left]
        return ids

    def _packed_ids(self, piece: bytes) -> bytes:
        packed = self._memo.get(piece)
        if packed is None:
            ids = self.merge(piece)
            packed = struct.pack(f"<{len(ids)}i", *ids)
            if (
                len(piece) <= _MAX_CACHED_PIECE_BYTES
                and len(self._memo) < _MAX_CACHED_PIECES
            ):
                self._memo[piece] = packed
        return packed


def encode_documents(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add a `token_ids` column to the documents. A null or empty text yields an empty list.

    No special tokens are added, and special-token strings in the input are encoded as plain text.
    """
    return with_computed_columns(
        docs_df,
        lambda texts: {"token_ids": codec.encode(texts)},
        sanitize_text(),
        "token_ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, whose values may end mid-character.

    A null list is treated as empty. A null or out-of-vocabulary ID raises an error.
    """
    return with_computed_columns(
        encoded_df,
        lambda ids: {"decoded": codec.decode(ids)},
        col("token_ids"),
        "decoded binary",
    )


def encode_and_decode(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Apply `encode_documents` and then `decode_documents` in one Python worker instead of two.

    Also adds `packed_ids`: the same IDs as little-endian 32-bit integers, for a flat token file.
    """

    def round_trip(texts: pa.Array) -> ColumnBatch:
        ids = codec.encode(texts)
        data = ids.values.to_numpy().astype(_TOKEN_ID_DTYPE)
        offsets = ids.offsets.to_numpy().astype(np.int64)
        packed = from_byte_buffer(
            data.view(np.uint8), offsets * _TOKEN_ID_DTYPE.itemsize
        )
        return {"token_ids": ids, "packed_ids": packed, "decoded": codec.decode(ids)}

    schema_ddl = "token_ids array<int>, packed_ids binary, decoded binary"
    return with_computed_columns(docs_df, round_trip, sanitize_text(), schema_ddl)
