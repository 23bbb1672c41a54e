"""Shuffle billions of small records by packing them into compressed rows (parcels), one per batch and shard.

A table is a 2-D uint64 array of shape (columns, records). Shards are equal-sized ranges of the hash space.
A parcel stores ``length`` records, either as a table of ``width`` columns or as ``width`` runs of hashes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealhouse.llm.arrays import changes

PARCEL_SCHEMA = "shard long, kind long, width long, length long, payload binary"
_RECORDS_PER_BATCH = 2**20


class Shard:
    """Single-pass reader for one shard's parcels, which must be consumed in ascending order of ``kind``."""

    def __init__(self, parcels: Iterator[dict]):
        self._parcels = parcels
        self._next = next(parcels, None)

    def tables(self, kind: int) -> Iterator[np.ndarray]:
        """Lazily decode the parcels of the given ``kind`` into tables, skipping any with a lower ``kind``."""
        return map(unpack, self._of_kind(kind))

    def runs(self, kind: int) -> Iterator[list[np.ndarray]]:
        """Like ``tables``, but decode ``pack_runs_by_shard`` output into owner IDs, run lengths and hashes."""
        for parcel in self._of_kind(kind):
            num_runs = parcel["width"]
            yield np.split(
                decompress_array(parcel["payload"], 2 * num_runs + parcel["length"]),
                [num_runs, 2 * num_runs],
            )

    def unopened(self, kind: int) -> Iterator[pa.RecordBatch]:
        """Like ``tables``, but pass the parcels through without decoding them."""
        return (pa.RecordBatch.from_pylist([parcel]) for parcel in self._of_kind(kind))

    def _of_kind(self, kind: int) -> Iterator[dict]:
        while self._next and self._next["kind"] <= kind:
            if self._next["kind"] == kind:
                yield self._next
            self._next = next(self._parcels, None)


def get_shard_ids(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each hash."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(
        np.min_scalar_type(num_shards)
    )


def in_shards(hashes: np.ndarray, shard_range: range, num_shards: int) -> np.ndarray:
    """Return a mask of the hashes whose shard is in ``shard_range``, which must not be empty."""
    low, high = (
        -(-bound * 2**32 // num_shards) << 32
        for bound in (shard_range.start, shard_range.stop)
    )
    return (hashes >= np.uint64(low)) & (hashes <= np.uint64(high - 1))


def deal(
    kind: int, num_shards: int, columns: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Pack 8-byte columns into one parcel per shard. The first is the shard key, stored sorted and delta-encoded."""
    columns = [column.view(np.uint64) for column in columns]

    def encode_shard(indices: np.ndarray) -> tuple[int, np.ndarray]:
        table = np.stack([column.take(indices) for column in columns])
        table[0, 1:] = np.diff(table[0])
        return len(table), table

    return _parcels(
        kind,
        get_shard_ids(columns[0], num_shards),
        np.argsort(columns[0]),
        encode_shard,
    )


def pack_runs_by_shard(
    kind: int, num_shards: int, owner_ids: np.ndarray, hashes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pack ``hashes`` into one parcel per shard, run-length encoding their ``owner_ids``."""

    def encode_shard(indices: np.ndarray) -> tuple[int, np.ndarray]:
        starts = np.flatnonzero(changes(owner_ids.take(indices)))
        lengths = np.diff(starts, append=len(indices)).astype(np.uint64)
        return len(starts), np.concatenate(
            [owner_ids.take(indices[starts]), lengths, hashes.take(indices)]
        )

    shard_ids = get_shard_ids(hashes, num_shards)
    return _parcels(kind, shard_ids, np.argsort(shard_ids, kind="stable"), encode_shard)


def unpack(parcel: dict) -> np.ndarray:
    """Decompress a parcel into a table and delta-decode its first column."""
    width, length = parcel["width"], parcel["length"]
    table = decompress_array(parcel["payload"], width * length).reshape(width, length)
    np.cumsum(table[0], out=table[0])
    return table


def by_shard(parcels_df: DataFrame, num_shards: int) -> DataFrame:
    """Repartition and sort the parcels of ``num_shards`` consecutive shards for one or more ``map_shards`` calls."""
    return parcels_df.repartitionById(
        num_shards, parcels_df["shard"].cast("int")
    ).sortWithinPartitions("shard", "kind")


def map_shards(
    sharded_df: DataFrame,
    func: Callable[..., Iterator[pa.RecordBatch]],
    *args: object,
    schema: str = PARCEL_SCHEMA
) -> DataFrame:
    """Apply ``func(*args, shard)`` to each ``Shard`` and return the output as a DataFrame with the given ``schema``."""
    return sharded_df.mapInArrow(partial(_process_shards, partial(func, *args)), schema)


def concat_in_batches(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate tables into batches of about a million records."""
    buffer, num_records = [], 0
    for table in tables:
        buffer.append(table)
        num_records += table.shape[1]
        if num_records >= _RECORDS_PER_BATCH:
            batch = np.hstack(buffer)
            buffer = []
            num_records = 0
            yield batch
    if num_records:
        yield np.hstack(buffer)


def sum_by_key(
    tables: Iterable[np.ndarray],
    width: int,
    num_keys: int = 1,
    key_func: Callable = itemgetter(0),
) -> np.ndarray:
    """Group by ``key_func`` and sum all but the first ``num_keys`` columns, keeping one running total per key."""
    totals = np.zeros((width, 0), np.uint64)
    for table in concat_in_batches(tables):
        table = np.hstack([totals, table])
        group_keys = key_func(table)
        order = np.argsort(group_keys)
        starts = np.flatnonzero(changes(group_keys[order]))
        sums = np.add.reduceat(table[num_keys:].take(order, axis=1), starts, axis=1)
        totals = np.vstack([table[:num_keys].take(order[starts], axis=1), sums])
    return totals


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array with zstd, byte-shuffling it first so that small values compress well."""
    return pa.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.ravel(),
        "zstd",
        asbytes=True,
    )


def decompress_array(payload: bytes, count: int, dtype: type = np.uint64) -> np.ndarray:
    """Decompress ``count`` values from a payload produced by ``compress_array``."""
    item_size = np.dtype(dtype).itemsize
    byte_planes = np.frombuffer(
        pa.decompress(payload, item_size * count, "zstd"), np.uint8
    )
    return (
        np.stack(list(byte_planes.reshape(item_size, -1)), axis=1).view(dtype).ravel()
    )


def _parcels(
    kind: int, shard_ids: np.ndarray, order: np.ndarray, encode_shard: Callable
) -> Iterator[pa.RecordBatch]:
    """Build one parcel per shard. ``order`` sorts the records by shard; ``encode_shard`` returns (width, values)."""
    if not len(order):
        return
    starts = np.flatnonzero(changes(shard_ids[order]))
    indices_by_shard = np.split(order, starts[1:])
    widths, payloads = zip(
        *(
            (width, compress_array(values))
            for width, values in map(encode_shard, indices_by_shard)
        )
    )
    yield pa.record_batch(
        {
            "shard": shard_ids[order[starts]].astype(np.int64),
            "kind": [kind] * len(indices_by_shard),
            "width": widths,
            "length": list(map(len, indices_by_shard)),
            "payload": payloads,
        }
    )


def _process_shards(
    func: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, 64)
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    for _, parcels in groupby(
        (parcel for chunk in chunks for parcel in chunk.to_pylist()),
        itemgetter("shard"),
    ):
        yield from func(Shard(parcels))
