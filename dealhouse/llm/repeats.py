"""Exact substring deduplication using suffix arrays sharded by content.

Each fixed-length window has an anchor: its minimizer, the q-gram with the smallest hash. Equal windows have equal
anchors, and consecutive windows with the same anchor form a segment. Bucketing segments by anchor therefore puts all
occurrences of a window in the same bucket, and each task builds the suffix array for its buckets by bucket-pointer
refinement. Anchors are counted first, so segments whose anchor occurs only once are never extracted.

A bucket too large for one task is salted into sub-buckets that are sorted independently. Only the first occurrence of
each distinct window in a sub-bucket remains unresolved, and these are re-bucketed by longer anchors in the next pass.
Even a passage found in a third of all documents is thus spread across the cluster, and each pass reduces its
occurrences by a factor of the sub-bucket size.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.llm.arrays import (
    GOLDEN_RATIO,
    split_batches_by_bytes,
    changes,
    view_uint64_windows,
    flat,
    to_list_column,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    rebatch_by_key,
)
from dealhouse.llm.documents import (
    DOCUMENT_KEY,
    KEY_SCHEMA,
    get_passthrough_columns,
    select_keyed_texts,
    take_keys,
    checkpoint_and_clean_shuffle,
)
from dealhouse.llm.suffix_sort import group_equal_windows
from dealhouse.operators.joins import join_lookup, union_all

_POSITION_COLUMNS = [*DOCUMENT_KEY, "start"]
_SEGMENT_SCHEMA = f"{KEY_SCHEMA}, start int, end int, anchor long"
_POSITION_BITS = 20
_WINDOWS_PER_STEP = 2**15


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    carry: Sequence[str] = (),
    max_bucket_bytes: int = 2**18,
) -> DataFrame:
    """Remove every byte of the UTF-8 texts covered by a ``length``-byte substring that also occurs earlier.

    An occurrence is earlier if it has a smaller ``doc_id``, or a smaller offset in the same document. Substrings may
    overlap, never cross documents, and are matched against the original input. Returns each row's ``doc_id``, the
    ``carry`` columns, ``n_bytes``, the maximal removed ``spans`` (``start`` and ``end`` byte offsets), the remaining
    ``kept`` bytes, and their decoded ``text``, which omits any character split by a span boundary. A null text is
    treated as empty. ``max_bucket_bytes`` limits per-task memory and does not affect the result.
    """
    if not 8 <= length <= 2**16:
        raise ValueError("The length must be from 8 to 65,536 bytes.")
    passthrough = get_passthrough_columns(carry, ["spans", "n_bytes", "kept"])
    keyed_docs = select_keyed_texts(
        docs, F.col("doc_id").cast("long"), *passthrough.values()
    )
    spans = _find_repeated_spans(
        keyed_docs.select(*DOCUMENT_KEY, "text"),
        length,
        max(max_bucket_bytes, 4 * length),
    )
    spans = checkpoint_and_clean_shuffle(
        spans.groupBy(*DOCUMENT_KEY).agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
        )
    )
    docs_with_spans = join_lookup(keyed_docs, spans, DOCUMENT_KEY).select(
        "doc_id", *passthrough, "spans", "text"
    )
    schema = docs_with_spans.select(
        "*", F.lit(0).cast("long").alias("n_bytes"), F.lit(b"").alias("kept")
    ).schema.toNullable()
    return docs_with_spans.mapInArrow(_remove_spans, schema)


def _find_repeated_spans(
    docs: DataFrame, length: int, max_bucket_bytes: int
) -> DataFrame:
    """Return the key, ``start`` and ``end`` of possibly overlapping spans that cover exactly the bytes to remove."""
    all_segments = docs.mapInArrow(
        partial(_anchor_batches, length), f"{_SEGMENT_SCHEMA}, hits int"
    )
    num_parts = F.ceil(F.sum(F.col("end") - F.col("start")) / max_bucket_bytes).alias(
        "parts"
    )
    repeated_anchors = (
        all_segments.groupBy("anchor")
        .agg(F.sum("hits").alias("hits"), num_parts)
        .filter(F.col("hits") > 1)
    )
    candidates = join_lookup(
        all_segments.drop("hits"), repeated_anchors, ["anchor"], "inner"
    ).groupBy(*DOCUMENT_KEY)
    candidates = checkpoint_and_clean_shuffle(
        candidates.agg(
            F.collect_set(F.struct("start", "end", "anchor", "parts")).alias("segments")
        )
    )
    segments = docs.join(candidates, DOCUMENT_KEY).mapInArrow(
        _extract_segments, f"{_SEGMENT_SCHEMA}, parts long, bytes binary"
    )

    span_dfs = []
    for next_q in chain([max(8, length * 4 // 5)], repeat(length)):
        salted_bucket = F.xxhash64(
            "anchor", F.pmod(F.xxhash64(*_POSITION_COLUMNS), "parts")
        ).alias("bucket")
        partitioned = segments.select(
            *_POSITION_COLUMNS,
            salted_bucket,
            (F.col("parts") > 1).alias("is_split"),
            "bytes",
        ).repartition("bucket")
        sort_func = partial(_sort_buckets, length, next_q)
        result = checkpoint_and_clean_shuffle(
            partitioned.sortWithinPartitions("bucket").mapInArrow(
                sort_func, f"{_SEGMENT_SCHEMA}, bytes binary"
            )
        )
        span_dfs.append(
            result.filter(F.isnull("bytes")).select(*_POSITION_COLUMNS, "end")
        )
        unresolved = result.filter(F.isnotnull("bytes"))
        if not unresolved.count():
            return union_all(span_dfs)
        segments = join_lookup(
            unresolved, unresolved.groupBy("anchor").agg(num_parts), ["anchor"], "inner"
        )


def _window_anchors(
    data: np.ndarray, length: int, q: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and leftmost position of each window's ``q``-byte anchor in ``data``, computed by doubling."""
    hashes = view_uint64_windows(data)[: len(data) - 7] * GOLDEN_RATIO
    width = 8
    while width < q:
        step = min(width, q - width)
        hashes = ((hashes ^ (hashes >> 29))[:-step] + hashes[step:]) * GOLDEN_RATIO
        width = width + step
    minima = (hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width = 1
    while width < length - q + 1:
        step = min(width, length - q + 1 - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    positions = (minima & ((1 << _POSITION_BITS) - 1)).view(np.int64)
    return hashes[positions].view(np.int64), positions


def _window_start_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the start positions whose window fits entirely within its row."""
    mask = np.ones(offsets[-1], bool)
    tail_lengths = np.minimum(np.diff(offsets), length - 1)
    mask[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return mask


def _build_segments(
    data: np.ndarray, start_mask: np.ndarray, length: int, q: int
) -> list[np.ndarray]:
    """Merge the selected windows into segments and return their starts, ends, anchors and anchor counts (at most 2)."""
    chunks = [np.empty((4, 0), np.int64)]
    for base in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
        anchors, positions = _window_anchors(
            data[base : base + _WINDOWS_PER_STEP + length - 1], length, q
        )
        chunk_mask = start_mask[base : base + len(anchors)]
        bounds = np.append(np.flatnonzero(changes(anchors, chunk_mask)), len(anchors))
        is_selected = chunk_mask[bounds[:-1]]
        first = bounds[:-1][is_selected]
        last = bounds[1:][is_selected] - 1
        chunks.append(
            (
                base + first,
                base + last + length,
                anchors[first],
                1 + (positions[first] != positions[last]),
            )
        )
    return list(map(np.concatenate, zip(*chunks)))


def _anchor_batches(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        data, offsets = flat(batch["text"])
        starts, ends, anchors, hits = _build_segments(
            data, _window_start_mask(offsets, length), length, max(8, length * 2 // 5)
        )
        rows = np.searchsorted(offsets, starts, side="right") - 1
        spans = take_keys(batch, rows) | _span_columns(
            starts - offsets[rows], ends - offsets[rows]
        )
        yield pa.record_batch(
            spans | {"anchor": anchors, "hits": hits.astype(np.int32)}
        )


def _span_columns(starts: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    return {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        batch = batch.filter(_is_document_start(batch))
        data, offsets = flat(batch["text"])
        rows, text = (
            lengths_to_row_indices(pc.list_value_length(batch["segments"]).to_numpy()),
            data.tobytes(),
        )
        starts, ends, anchors, num_parts = batch["segments"].flatten().flatten()
        segment_bytes = [
            text[start:end]
            for start, end in zip(
                (offsets[rows] + starts).tolist(), (offsets[rows] + ends).tolist()
            )
        ]
        columns = {
            "start": starts,
            "end": ends,
            "anchor": anchors,
            "parts": num_parts,
            "bytes": segment_bytes,
        }
        yield pa.record_batch(take_keys(batch, rows) | columns)


def _is_document_start(batch: pa.RecordBatch) -> np.ndarray:
    return changes(*(batch[name].to_numpy() for name in DOCUMENT_KEY))


def _sort_buckets(
    length: int, next_q: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(
        split_batches_by_bytes(batches, "bytes", max_bytes=2**19), "bucket"
    ):
        yield from _find_duplicate_windows(
            batch.sort_by([(name, "ascending") for name in _POSITION_COLUMNS]),
            length,
            next_q,
        )


def _find_duplicate_windows(
    batch: pa.RecordBatch, length: int, next_q: int
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort the distinct segments of complete buckets and yield the spans of windows that also occur earlier.

    First occurrences in split buckets are then yielded as new segments, with their bytes and longer anchors. Within
    the batch, a position is packed into one integer: the document's rank in the high bits, the offset in the low 32.
    """
    is_doc_start = _is_document_start(batch)
    positions = (np.cumsum(is_doc_start) - 1) * 2**32 + batch["start"].to_numpy()
    encoded = batch["bytes"].dictionary_encode()
    (data, offsets), segment_ids = flat(encoded.dictionary), encoded.indices.to_numpy()
    sizes = np.diff(offsets)
    first_rows = np.unique(segment_ids, return_index=True)[1]
    first_positions = concat_ranges(positions[first_rows], sizes)

    starts, is_run_start = group_equal_windows(
        data, _window_start_mask(offsets, length), length
    )
    min_positions = np.full(len(data), -1)
    min_positions[starts] = np.minimum.reduceat(
        first_positions[starts], np.flatnonzero(is_run_start)
    )[np.cumsum(is_run_start) - 1]

    def build_batch(
        span_positions: np.ndarray,
        lengths: np.ndarray,
        anchors: pa.Array,
        segment_bytes: pa.Array,
    ) -> pa.RecordBatch:
        doc_rank, start = np.divmod(span_positions, 2**32)
        keys = take_keys(batch, np.flatnonzero(is_doc_start)[doc_rank])
        return pa.record_batch(
            keys
            | _span_columns(start, start + lengths)
            | {"anchor": anchors, "bytes": segment_bytes}
        )

    window_counts = sizes[segment_ids] - length + 1
    window_positions = concat_ranges(positions, window_counts)
    duplicate_positions = window_positions[
        window_positions
        > min_positions[concat_ranges(offsets[segment_ids], window_counts)]
    ]
    run_starts = np.flatnonzero(
        changes(duplicate_positions - np.arange(len(duplicate_positions)))
    )
    null_columns = [
        pa.nulls(len(run_starts), dtype) for dtype in (pa.int64(), pa.binary())
    ]
    yield build_batch(
        duplicate_positions[run_starts],
        np.diff(run_starts, append=len(duplicate_positions)) + length - 1,
        *null_columns,
    )

    is_split = batch["is_split"].to_numpy(zero_copy_only=False)[first_rows]
    if is_split.any():
        is_unresolved = np.repeat(is_split, sizes) & (first_positions == min_positions)
        starts, ends, anchors, _ = _build_segments(data, is_unresolved, length, next_q)
        segment_bytes = pa.array(
            [data[start:end].tobytes() for start, end in zip(starts, ends)], pa.binary()
        )
        yield build_batch(
            first_positions[starts], ends - starts, pa.array(anchors), segment_bytes
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        data, offsets = flat(batch["text"])
        rows = lengths_to_row_indices(
            pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
        )
        starts, ends = (
            offsets[rows] + field.to_numpy()
            for field in batch["spans"].flatten().flatten()
        )
        ends = np.maximum.accumulate(ends)
        is_new_span = changes(rows) | (starts > np.roll(ends, 1))
        rows, starts, ends = (
            rows[is_new_span],
            starts[is_new_span],
            ends[np.roll(is_new_span, -1)],
        )

        span_offsets, text = (
            np.searchsorted(rows, np.arange(len(offsets))),
            data.tobytes(),
        )
        kept_ranges = zip(
            np.insert(ends, span_offsets[:-1], offsets[:-1]),
            np.insert(starts, span_offsets[1:], offsets[1:]),
        )
        chunks = [text[start:end] for start, end in kept_ranges]
        chunks_by_doc = [
            chunks[first:last]
            for first, last in pairwise(lengths_to_offsets(np.diff(span_offsets) + 1))
        ]
        spans = pa.record_batch(
            _span_columns(starts - offsets[rows], ends - offsets[rows])
        ).to_struct_array()
        columns = {
            "spans": to_list_column(spans, span_offsets),
            "text": [
                "".join(chunk.decode(errors="ignore") for chunk in doc_chunks)
                for doc_chunks in chunks_by_doc
            ],
            "n_bytes": np.diff(offsets),
            "kept": [b"".join(doc_chunks) for doc_chunks in chunks_by_doc],
        }
        yield pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)
