"""Parallel writer and reader for entropy-coded files of token ids, stored in document order.

A dataset is a directory with ``shards/*.rans`` and an ``index`` table that has one row per block. All numbers in a
shard are little-endian, and each frame is laid out as ``size u64, crc32 u32, payload``. A shard contains:

- the eight magic bytes ``DHRANS01``;
- one frame with the frequency table shared by all its blocks: one u32 per id, zlib-compressed;
- one frame per block: ``documents u32, lanes u32, crc32 of the ids u32``, per document ``doc_id i64, has_id u8,
  n_tokens u32``, a checkpoint of one u64 state per lane, and the u32 words of the rANS stream.

A block depends only on the frequency table and its own checkpoint, so any task can decode any block. The index is
committed last and references only complete shards, so files left by failed or duplicate task attempts are never read.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealhouse.llm.arrays import (
    to_binary_column,
    split_batches_by_bytes,
    lengths_to_offsets,
)
from dealhouse.llm.documents import select_texts
from dealhouse.llm.rans import FrequencyTable
from dealhouse.llm.token_ids import LibraryEncoder, append_id, broadcast_encoder
from dealhouse.sources.locations import Location, arrow_file_system

_MAGIC = b"DHRANS01"
_FRAME_HEADER = "<QI"
_BLOCK_HEADER = "<III"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_INDEX_SCHEMA = (
    "part int, start_in_part long, n_tokens long, shard string, position long"
)
_BLOCKS_PER_TASK = 16


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_file: str | Path,
    end_id: int,
    block_bytes: int = 2**21,
    blocks_per_shard: int = 8,
) -> None:
    """Write each text's token ids followed by ``end_id`` to a new dataset, by ascending ``doc_id`` with nulls last.

    A block holds whole documents totalling up to ``block_bytes`` of text, or one larger document. A null or empty text
    yields only ``end_id``, and duplicate rows are preserved. An existing dataset is never overwritten. The texts are
    range-partitioned in a single shuffle, with input position as a tiebreaker so duplicate rows do not cause skew.
    """
    spark = docs.sparkSession
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), "place"]
    partitioned = select_texts(
        docs, F.monotonically_increasing_id().alias("place")
    ).repartitionByRange(*sort_keys)
    encoder = broadcast_encoder(spark, LibraryEncoder(tokenizer_file))
    write_partition = partial(
        _write_part,
        Location(spark, dataset_dir).uri(),
        encoder,
        end_id,
        block_bytes,
        blocks_per_shard,
    )
    partitioned.sortWithinPartitions(*sort_keys).drop("place").mapInArrow(
        write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{dataset_dir}/index")


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` for each stored document.

    The ids are little-endian uint32 values. A corrupt frequency table or block fails the job with a checksum error.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{dataset_dir}/index")
    # This unpartitioned window only processes one row per writer task.
    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_start = F.coalesce(F.sum(F.sum("n_tokens")).over(preceding_parts), F.lit(0))
    blocks = index.join(
        index.groupBy("part").agg(part_start.alias("part_start")), "part"
    ).select(
        "shard",
        "position",
        (F.col("part_start") + F.col("start_in_part")).alias("start"),
    )
    num_partitions = max(
        index.count() // _BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    read_partition = partial(_read_blocks, Location(spark, dataset_dir).uri())
    partitioned = blocks.repartitionByRange(
        num_partitions, "start"
    ).sortWithinPartitions("start")
    return partitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_part(
    dataset_uri: str,
    encoder: Broadcast,
    end_id: int,
    block_bytes: int,
    blocks_per_shard: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = arrow_file_system(f"{dataset_uri}/shards")
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    tokenized = (
        (
            batch["doc_id"].to_pylist(),
            *append_id(*encoder.value.encode(batch["text"]), end_id),
        )
        for batch in split_batches_by_bytes(batches, "text", max_bytes=block_bytes)
    )
    while blocks := list(islice(tokenized, blocks_per_shard)):
        num_symbols = 1 + max(int(ids.max()) for _, ids, _ in blocks)
        table = FrequencyTable.of_counts(
            sum(np.bincount(ids, minlength=num_symbols) for _, ids, _ in blocks)
        )
        shard = f"{partition_id:06d}-{tokens_written:012d}-{uuid.uuid4().hex}.rans"
        index_entries = []
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{shard}") as stream:
            stream.write(
                _MAGIC + _frame(zlib.compress(table.frequencies.astype("<u4")))
            )
            for doc_ids, ids, offsets in blocks:
                token_range = {
                    "part": np.int32(partition_id),
                    "start_in_part": tokens_written,
                    "n_tokens": len(ids),
                }
                index_entries.append(
                    token_range | {"shard": shard, "position": stream.tell()}
                )
                stream.write(_frame(_encode_block(table, doc_ids, ids, offsets)))
                tokens_written += len(ids)
        yield pa.RecordBatch.from_pylist(index_entries)


def _read_blocks(
    dataset_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = arrow_file_system(f"{dataset_uri}/shards")
    index_entries = (entry for batch in batches for entry in batch.to_pylist())
    for shard, blocks in groupby(index_entries, itemgetter("shard")):
        with fs.open_input_file(f"{root}/{shard}") as file:
            if file.read(len(_MAGIC)) != _MAGIC:
                raise ValueError(f"{shard} is not a token file.")
            table = FrequencyTable(
                np.frombuffer(
                    zlib.decompress(_read_frame(file, len(_MAGIC), shard)), "<u4"
                )
            )
            for block in blocks:
                yield _decode_block(
                    table, _read_frame(file, block["position"], shard), block["start"]
                )


def _encode_block(
    table: FrequencyTable,
    doc_ids: list[int | None],
    ids: np.ndarray,
    offsets: np.ndarray,
) -> bytes:
    documents = [
        (doc_id or 0, doc_id is not None, size)
        for doc_id, size in zip(doc_ids, np.diff(offsets).tolist())
    ]
    states, words = table.encode(ids)
    header = struct.pack(_BLOCK_HEADER, len(documents), len(states), zlib.crc32(ids))
    return b"".join(
        [
            header,
            np.array(documents, _DOCUMENT_DTYPE).tobytes(),
            states.tobytes(),
            words.tobytes(),
        ]
    )


def _decode_block(table: FrequencyTable, payload: bytes, start: int) -> pa.RecordBatch:
    reader = pa.BufferReader(payload)
    num_docs, num_lanes, checksum = struct.unpack(
        _BLOCK_HEADER, reader.read(struct.calcsize(_BLOCK_HEADER))
    )
    documents = np.frombuffer(
        reader.read(num_docs * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
    )
    offsets = lengths_to_offsets(documents["n_tokens"].astype(np.int64))
    states = np.frombuffer(reader.read(8 * num_lanes), "<u8")
    ids = table.decode(states, np.frombuffer(reader.read(), "<u4"), offsets[-1])
    if zlib.crc32(ids) != checksum:
        raise ValueError(f"The ids from {start} on fail their checksum.")
    return pa.record_batch(
        {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_binary_column(ids, offsets),
        }
    )


def _frame(payload: bytes) -> bytes:
    return struct.pack(_FRAME_HEADER, len(payload), zlib.crc32(payload)) + payload


def _read_frame(file: pa.NativeFile, position: int, shard: str) -> bytes:
    file.seek(position)
    size, checksum = struct.unpack(
        _FRAME_HEADER, file.read(struct.calcsize(_FRAME_HEADER))
    )
    payload = file.read(min(size, file.size()))
    if len(payload) != size or zlib.crc32(payload) != checksum:
        raise ValueError(f"The frame at byte {position} of {shard} fails its checksum.")
    return payload
