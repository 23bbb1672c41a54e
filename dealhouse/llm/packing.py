"""Vector bin packing of tokenized examples into training sequences using the dot-product heuristic.

Each sequence has three capacity limits: tokens, segments and loss tokens. It is filled greedily by selecting the
segment that fits and whose demand vector best aligns with the remaining capacity (Panigrahy et al., 2011), so
examples with long prompts are packed together with examples with long answers.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.llm.arrays import (
    to_binary_column,
    split_batches_by_bytes,
    changes,
    flat,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from dealhouse.llm.token_ids import ID_TYPE
from dealhouse.operators.sizing import estimate_input_bytes

_LENGTH_DISCOUNT = 0.8
# Each task ends with a partially filled sequence, so avoid tasks that produce only a few sequences.
_MIN_INPUT_BYTES_PER_TASK = 2**21
_PIECE_SCHEMA = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary, sequence_id long, offset long"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1.")


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    prompt_tokens: str | None = None,
    pool_size: int = 2048,
) -> DataFrame:
    """Pack all tokens in ``examples`` (``doc_id`` and ``ids`` from ``tokenize``) and return one row per segment.

    The ``prompt_tokens`` column gives the number of leading tokens excluded from the loss; if omitted or null, all
    tokens count. An example is split only if it exceeds a limit on its own. Each segment has ``doc_id``, its ``start``
    and ``length`` within the example's ``doc_tokens``, ``loss_tokens`` (always its trailing tokens), ``ids``, and its
    ``offset`` in sequence ``sequence_id``. Sequence IDs are unique but not consecutive. Duplicate rows are each
    packed; null or empty ``ids`` produce no segments.

    Examples are partitioned round-robin, regardless of content, and each task packs from a rolling pool of
    ``pool_size`` segments. Row order within a partition is deterministic, so a retried task gives the same sequences.
    """
    prompt_length = F.col(prompt_tokens) if prompt_tokens else F.lit(0)
    normalized = examples.select(
        F.col("doc_id").cast("long"),
        F.coalesce("ids", F.lit(b"")).alias("ids"),
        F.greatest(prompt_length, F.lit(0)).cast("long").alias("prompt"),
    )
    max_partitions = int(
        normalized.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = min(
        estimate_input_bytes(normalized) // _MIN_INPUT_BYTES_PER_TASK + 1,
        max_partitions,
    )
    partitioned = normalized.repartition(n_partitions).sortWithinPartitions(
        F.xxhash64("doc_id", "ids"), "doc_id", "prompt"
    )
    return partitioned.mapInArrow(
        partial(_pack_partition, np.array(astuple(limits)), pool_size), _PIECE_SCHEMA
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Aggregate segments into one row per sequence, with its ``ids`` and each segment's document, length and loss tokens."""
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "loss_tokens", "ids"))
    )
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform(
                "pieces", lambda segment: segment.dropFields("offset", "ids")
            ).alias("segments"),
        )
    )


def fill_sequences(
    demands: np.ndarray, capacity: np.ndarray, max_pending: int = 0
) -> list[list[int]]:
    """Greedily pack the rows of ``demands`` into sequences until at most ``max_pending`` rows remain.

    Demands and remaining capacity are normalized by ``capacity``, and dimensions with more pending demand get more
    weight. A plain dot product would favour large segments and leave small ones to hit the segment limit, so most
    of each demand vector's magnitude is normalized out. Ties go to the earlier row.
    """
    demands_by_dim = np.ascontiguousarray(demands.T)
    normalized_demands = demands_by_dim / capacity[:, None]
    is_pending = np.ones(len(demands), bool)
    n_pending = len(demands)
    sequences = []
    while n_pending > max_pending:
        weights = (normalized_demands @ is_pending)[:, None] ** 2
        directions = (
            normalized_demands
            * weights
            / np.sqrt((normalized_demands**2 * weights).sum(axis=0)) ** _LENGTH_DISCOUNT
        )
        remaining_capacity = capacity.copy()
        fits = is_pending.copy()
        members = []
        while fits.any():
            best_row = int(
                np.argmax(((remaining_capacity / capacity) @ directions) * fits)
            )
            members.append(best_row)
            remaining_capacity -= demands[best_row]
            is_pending[best_row] = False
            fits = is_pending & (demands_by_dim <= remaining_capacity[:, None]).all(
                axis=0
            )
        sequences.append(members)
        n_pending -= len(members)
    return sequences


def _pack_partition(
    capacity: np.ndarray, pool_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    next_id = TaskContext.get().partitionId() << 32
    for pool, sequences in _pack_rolling_pools(capacity, pool_size, batches):
        packed = pool.take(np.concatenate(sequences))
        sequence_indices = lengths_to_row_indices(
            np.array([len(members) for members in sequences])
        )
        batch_offsets = lengths_to_offsets(packed["length"].to_numpy())[:-1]
        sequence_offsets = pa.array(
            batch_offsets - batch_offsets[changes(sequence_indices)][sequence_indices]
        )
        yield packed.append_column(
            "sequence_id", pa.array(next_id + sequence_indices)
        ).append_column("offset", sequence_offsets)
        next_id += len(sequences)


def _pack_rolling_pools(
    capacity: np.ndarray, pool_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, list[list[int]]]]:
    """Pack half of each full pool and then refill it, so only a task's final sequences have few candidates."""

    def pack_pool(pool: pa.RecordBatch, max_pending: int) -> list[list[int]]:
        demands = np.column_stack(
            [pool["length"], np.ones(len(pool), np.int64), pool["loss_tokens"]]
        )
        return fill_sequences(demands, capacity, max_pending)

    pool = None
    for batch in split_batches_by_bytes(batches, "ids"):
        segments = _split_examples(batch, capacity)
        for start in range(0, len(segments), pool_size):
            new_segments = segments.slice(start, pool_size)
            pool = pa.concat_batches([pool, new_segments]) if pool else new_segments
            if len(pool) >= pool_size:
                sequences = pack_pool(pool, pool_size // 2)
                yield pool, sequences
                pool = pool.take(
                    np.setdiff1d(np.arange(len(pool)), np.concatenate(sequences))
                )
    if pool:
        yield pool, pack_pool(pool, 0)


def _split_examples(examples: pa.RecordBatch, capacity: np.ndarray) -> pa.RecordBatch:
    """Split each example into the longest segments that fit in an empty sequence."""
    max_tokens, _, max_loss_tokens = capacity.tolist()
    ids, offsets = flat(examples["ids"], ID_TYPE)
    segments = []
    for row, (doc_length, prompt_length) in enumerate(
        zip(np.diff(offsets).tolist(), examples["prompt"].to_pylist())
    ):
        start = 0
        while start < doc_length:
            loss_start = max(start, prompt_length)
            end = min(doc_length, start + max_tokens, loss_start + max_loss_tokens)
            segments.append(
                (row, start, end - start, max(end - loss_start, 0), doc_length)
            )
            start = end
    row_indices, starts, lengths, loss_token_counts, doc_lengths = (
        np.array(segments, np.int64).reshape(-1, 5).T
    )
    return pa.record_batch(
        {
            "doc_id": examples["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "loss_tokens": loss_token_counts,
            "doc_tokens": doc_lengths,
            "ids": to_binary_column(ids, lengths_to_offsets(lengths)),
        }
    )
