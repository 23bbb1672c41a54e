"""Byte-level BPE tokenization of full texts, with a per-worker cache to avoid re-encoding repeated words."""

import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from dealhouse.llm.arrays import (
    to_binary_column,
    split_batches_by_bytes,
    flat,
    lengths_to_offsets,
)
from dealhouse.llm.documents import select_texts

ID_TYPE = np.dtype("<u4")
_CHUNKS_PER_CALL = 64

ChunkEncoder = Callable[[list[bytes]], list[bytes]]


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes texts chunk by chunk and caches the token ids of up to ``max_chunks`` short chunks.

    Texts are split only where the byte-level pre-tokenizer regex ends a match regardless of context, so the ids
    are the same as when encoding the full text.
    """

    def __init__(self, encode_chunks: ChunkEncoder, max_chunks: int = 650_000):
        self._encode_chunks = encode_chunks
        self._max_chunks = max_chunks
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text's ids."""
        data, offsets = flat(texts)
        split_points = _find_split_points(data, offsets)
        chunks = to_binary_column(data, split_points).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = flat(
            self._look_up(distinct_chunks).take(chunks.indices), ID_TYPE
        )
        return ids, id_offsets[np.searchsorted(split_points, offsets)]

    def _look_up(self, chunks: list[bytes]) -> pa.Array:
        encoded = list(map(self._known.get, chunks))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        has_capacity = len(self._known) < self._max_chunks
        for index, ids in zip(
            cache_misses, self._encode_chunks([chunks[index] for index in cache_misses])
        ):
            encoded[index] = ids
            if has_capacity and len(chunks[index]) <= 32:
                self._known[chunks[index]] = ids
        return pa.array(encoded, pa.large_binary())


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: between texts, before a word's leading space, and between an ASCII letter and , or ."""
    before, after = data[:-1], data[1:]
    lowercase = before | 0x20
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = _is_word_start(before, after)
    is_split[1:-1] |= (
        (lowercase >= ord("a"))
        & (lowercase <= ord("z"))
        & ((after == ord(",")) | (after == ord(".")))
    )
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _is_word_start(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    # In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    return (
        (first == 0x20)
        & (second > 0x20)
        & (second != 0xC2)
        & ((second < 0xE1) | (second > 0xE3))
    )


class _PickleByValue:
    """Serializes a value and its class definitions with cloudpickle, so workers don't need the package installed."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_encoder(spark: SparkSession, encode_chunks: ChunkEncoder) -> Broadcast:
    """Broadcast a vocabulary-sized ``TextEncoder``. Each worker reuses its copy and its cache across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(TextEncoder(encode_chunks)))


class LibraryEncoder:
    """Encodes chunks with a ``tokenizers`` file, which must describe a plain byte-level BPE."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ValueError(
                f"{path} is not a byte-level BPE without normalization and prefix space."
            )
        overrides = {"added_tokens": [], "truncation": None, "padding": None}
        self._tokenizer = Tokenizer.from_str(json.dumps(config | overrides))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def __call__(self, chunks: list[bytes]) -> list[bytes]:
        """Encode chunks. Those starting a word can safely follow any chunk, so they are concatenated to save calls."""
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        joined = b"".join(chunks)
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        data = np.frombuffer(joined + b" ", np.uint8)
        offsets = lengths_to_offsets(lengths)
        joins_previous = (lengths > 1) & _is_word_start(
            data[offsets[:-1]], data[offsets[:-1] + 1]
        )
        joins_previous[::_CHUNKS_PER_CALL] = False
        ids: list[int] = []
        for start, end in pairwise(
            [*offsets[:-1][~joins_previous].tolist(), len(joined)]
        ):
            ids += self._tokenizer.encode_batch_fast(
                [joined[start:end].decode()], add_special_tokens=False
            )[0].ids
        id_array = np.array(ids, ID_TYPE)
        encoded = to_binary_column(
            id_array,
            np.searchsorted(lengths_to_offsets(self._token_bytes[id_array]), offsets),
        )
        return encoded.to_numpy(zero_copy_only=False).tolist()


def append_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's token ids and return the updated ids and offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def tokenize(docs: DataFrame, tokenizer_file: str | Path, end_id: int) -> DataFrame:
    """Return ``doc_id`` and ``ids``: each text's token ids followed by ``end_id``, as little-endian uint32 values.

    Special token strings within a text are encoded as ordinary text. A null or empty text yields only ``end_id``.
    """
    encoder = broadcast_encoder(docs.sparkSession, LibraryEncoder(tokenizer_file))
    return select_texts(docs).mapInArrow(
        partial(_tokenize_batches, encoder, end_id), "doc_id long, ids binary"
    )


def _tokenize_batches(
    encoder: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        ids = to_binary_column(*append_id(*encoder.value.encode(batch["text"]), end_id))
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})
