"""Shared executor-side utilities: size-bounded Arrow batch slicing, NumPy views and vectorized hashing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], *columns: str, max_bytes: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``columns`` total at most ``max_bytes`` in each. An oversized row gets its own batch."""
    for batch in batches:
        end_offsets = np.cumsum(
            sum(
                pc.binary_length(batch[name]).to_numpy().astype(np.int64)
                for name in columns
            )
        )
        start = 0
        while start < len(end_offsets):
            limit = max_bytes + (end_offsets[start - 1] if start else 0)
            end = max(start + 1, int(np.searchsorted(end_offsets, limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup non-empty batches sorted by ``key`` so that no key spans batches. The caller must bound group size."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = int(np.flatnonzero(changes(batch[key].to_numpy()))[-1])
        if last_group_start or pending and pending[-1][key][-1] != batch[key][0]:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def flat(
    column: pa.Array, dtype: np.dtype | type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat NumPy view of a string or binary column's values, along with its row offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from values and row offsets. This is the inverse of ``flat``."""
    if values.nbytes >= 2**31:
        raise OverflowError("A single row cannot hold 2 GB or more.")
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column whose i-th row is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``lengths``, starting with 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array with the given row ``lengths``."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first row, and each row where any column differs from the previous row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def deduplicate_per_row(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row of a flattened array. Return the values and the new row lengths."""
    values = values.copy()
    offsets = lengths_to_offsets(lengths).tolist()
    row_indices = lengths_to_row_indices(lengths)
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    is_distinct = changes(row_indices, values)
    return values[is_distinct], np.bincount(
        row_indices[is_distinct], minlength=len(lengths)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer (Steele, Lea and Flood, 2014)."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def view_uint64_windows(data: np.ndarray) -> np.ndarray:
    """View each sliding 8-byte window of ``data`` as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty span of ``data``."""
    windows = view_uint64_windows(data)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        return mix64(
            (windows[positions] << excess_bits)
            + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_block_counts)
    block_offsets = 8 * concat_ranges(1, extra_block_counts)
    np.add.at(
        hashes,
        span_ids,
        mix64(
            hash_blocks(
                starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
            )
        ),
    )
    return hashes


def find_word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the runs of ``in_word`` bytes within each row. Return their starts, their lengths and the count per row."""
    is_start, is_end = in_word.copy(), in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    is_end[:-1] &= ~in_word[1:]
    row_boundaries = offsets[(offsets > 0) & (offsets < len(in_word))]
    is_start[row_boundaries], is_end[row_boundaries - 1] = (
        in_word[row_boundaries],
        in_word[row_boundaries - 1],
    )
    starts = np.flatnonzero(is_start)
    return (
        starts,
        np.flatnonzero(is_end) + 1 - starts,
        np.diff(np.searchsorted(starts, offsets)),
    )


def hash_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split each text on ASCII whitespace. Return the word hashes in order and the word count per text."""
    data, offsets = flat(column)
    starts, lengths, counts = find_word_spans(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    return hash_spans(data, starts, lengths), counts
