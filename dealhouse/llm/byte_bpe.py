"""Byte-level BPE encoding and decoding from a token rank file, using a two-tier lookup.

A minimal perfect hash resolves pre-tokens that exactly match a vocabulary entry. The rest are merged using a heap
over a linked list of bytes, in O(n log n) time for any pre-token length. Neither encoding nor decoding shuffles.
"""

import base64
import struct
from collections.abc import Iterator, Mapping
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from dealhouse.llm.arrays import (
    to_binary_column,
    split_batches_by_bytes,
    flat,
    to_list_column,
    lengths_to_offsets,
)
from dealhouse.llm.documents import select_texts
from dealhouse.llm.perfect_hash import PerfectHash
from dealhouse.llm.token_ids import broadcast_encoder

# Pre-tokenization pattern of public byte-level vocabularies: contractions, letters, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_DECODE_BATCH_SIZE = 256


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file with one Base64 token and its rank per line. The rank is also the token ID."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_documents(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return ``doc_id`` and each full text's token ``ids``, without special tokens. Null or empty text has no IDs."""
    encoder = broadcast_encoder(docs.sparkSession, TwoTierEncoder(ranks))
    return select_texts(docs).mapInArrow(
        partial(_encode_batches, encoder), "doc_id long, ids array<int>"
    )


def decode_documents(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes. Null ``ids`` decode to empty bytes; unknown IDs raise."""
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    decode = partial(_decode_batches, pa.array(tokens, pa.large_binary()))
    return encoded_df.select("doc_id", "ids").mapInArrow(
        decode, "doc_id long, ids array<int>, decoded binary"
    )


class TwoTierEncoder:
    """Encodes text chunks as token IDs packed into little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
        self._ranks = dict(ranks)
        self._whole_tokens = PerfectHash(list(ranks))
        self._packed_ids = [struct.pack("<I", rank) for rank in ranks.values()]
        self._pattern = regex.compile(SPLIT_PATTERN)

    def __call__(self, chunks: list[bytes]) -> list[bytes]:
        chunk_matches = [self._pattern.findall(chunk.decode()) for chunk in chunks]
        pretokens = list(map(str.encode, chain.from_iterable(chunk_matches)))
        encoded = (
            self._packed_ids[vocab_index] if vocab_index >= 0 else self._merge(pretoken)
            for pretoken, vocab_index in zip(
                pretokens, self._whole_tokens.find(pretokens).tolist()
            )
        )
        return [
            (
                next(encoded)
                if len(matches) == 1
                else b"".join(islice(encoded, len(matches)))
            )
            for matches in chunk_matches
        ]

    def _merge(self, pretoken: bytes) -> bytes:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

        Symbols form a doubly linked list indexed by start offset. Each heap entry stores the byte span of a
        candidate merge and becomes stale once that span no longer covers exactly two symbols.
        """
        get_rank, size = self._ranks.get, len(pretoken)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(pretoken[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, left, end = heappop(heap)
            right = next_start[left]
            if right >= end or next_start[right] != end:
                continue
            next_start[left], next_start[right], prev_start[end] = end, size, left
            if (
                left
                and (rank := get_rank(pretoken[prev_start[left] : end])) is not None
            ):
                heappush(heap, (rank, prev_start[left], end))
            if (
                end < size
                and (rank := get_rank(pretoken[left : next_start[end]])) is not None
            ):
                heappush(heap, (rank, left, next_start[end]))
        token_ids, i = [], 0
        while i < size:
            token_ids.append(get_rank(pretoken[i : next_start[i]]))
            i = next_start[i]
        return struct.pack(f"<{len(token_ids)}I", *token_ids)


def _encode_batches(
    encoder: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        token_ids, offsets = encoder.value.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": to_list_column(token_ids.view(np.int32), offsets),
            }
        )


def _decode_batches(
    tokens: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_SIZE):
            chunk = batch.slice(start, _DECODE_BATCH_SIZE)
            token_bytes = tokens.take(chunk["ids"].flatten())
            if token_bytes.null_count:
                raise ValueError("An id is null or not in the vocabulary.")
            data, token_offsets = flat(token_bytes)
            row_offsets = lengths_to_offsets(
                pc.list_value_length(chunk["ids"]).fill_null(0).to_numpy()
            )
            yield chunk.append_column(
                "decoded", to_binary_column(data, token_offsets[row_offsets])
            )
