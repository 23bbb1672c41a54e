"""Exact set similarity within large candidate clusters, such as pages generated from the same template.

Each set is delta-encoded as its symmetric difference with the cluster's template. As in a parity sketch, the template
cancels out of every comparison, so distances are preserved. The small deltas reduce shuffle size, and entire tiles
are compared at once by computing the pairwise intersection sizes of their deltas.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.llm.arrays import (
    split_batches_by_bytes,
    flat,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from dealhouse.llm.parity_sketch import Similarity, merge_linked_groups
from dealhouse.operators.joins import join_lookup

# Matrix multiplication is faster than pairwise counting for values shared by more than 1 in _DENSE_RATIO pairs.
_DENSE_RATIO = 500
_DENSE_COLUMNS = 1024
_PAIRS_PER_BATCH = 2**21

PackedSets = tuple[np.ndarray, np.ndarray]


def encode_template_deltas(
    members: DataFrame, samples: DataFrame, similarity: Similarity
) -> DataFrame:
    """Replace each member's ``text`` with its shingle set ``size`` and its delta (``changes``) from the hub's template.

    A template contains the shingles found in a majority of the ``samples`` for a ``hub``. Each hub's samples must fit
    in a single task.
    """
    templates = samples.select("hub", "text").groupBy("hub")
    templates = templates.applyInArrow(
        lambda group: _build_template(similarity, group), "hub long, template binary"
    )
    schema = (
        members.drop("text")
        .withColumns({"size": F.lit(0).cast("long"), "changes": F.lit(b"")})
        .schema
    )
    return join_lookup(members, templates, ["hub"]).mapInArrow(
        partial(_compute_deltas, similarity), schema.toNullable()
    )


def compute_match_matrix(
    left: pa.RecordBatch, right: pa.RecordBatch, similarity: Similarity
) -> np.ndarray:
    """Return a boolean matrix marking the ``left`` and ``right`` row pairs that meet the similarity threshold.

    Both batches contain rows produced by ``encode_template_deltas``.
    """
    deltas = [flat(batch["changes"], np.uint64) for batch in (left, right)]
    threshold_pct = similarity.percent
    left_excess, right_excess = (
        np.diff(offsets) * (100 + threshold_pct)
        - batch["size"].to_numpy() * (100 - threshold_pct)
        for batch, (_, offsets) in zip((left, right), deltas)
    )
    overlap_scores = compute_intersection_sizes(*deltas)
    overlap_scores *= 2 * (100 + threshold_pct)
    overlap_scores -= right_excess
    return overlap_scores >= left_excess[:, None]


def merge_crowd(
    tile: pa.RecordBatch, similarity: Similarity, known: np.ndarray, seeks: np.ndarray
) -> np.ndarray:
    """Merge the ``known`` group labels wherever a probe row (marked by ``seeks``) matches a non-probe row."""
    groups = known.copy()
    probe_rows = np.flatnonzero(seeks)
    candidate_rows = np.flatnonzero(~seeks)
    matches = compute_match_matrix(
        tile.take(probe_rows), tile.take(candidate_rows), similarity
    )
    for row in np.flatnonzero(matches.any(axis=1)):
        merge_linked_groups(
            groups, np.append(candidate_rows[matches[row]], probe_rows[row])
        )
    return groups


def compute_intersection_sizes(left: PackedSets, right: PackedSets) -> np.ndarray:
    """Return the pairwise intersection sizes of the ``left`` and ``right`` sets, given as ``(values, offsets)``."""
    num_left = len(left[1]) - 1
    num_right = len(right[1]) - 1
    values, value_ids = np.unique(
        np.concatenate([left[0], right[0]]), return_inverse=True
    )
    left_ids, right_ids = np.split(value_ids, [len(left[0])])
    left_rows = lengths_to_row_indices(np.diff(left[1]))
    right_rows = lengths_to_row_indices(np.diff(right[1]))
    right_counts = np.bincount(right_ids, minlength=len(values))
    pair_counts = np.bincount(left_ids, minlength=len(values)) * right_counts
    is_dense = pair_counts * _DENSE_RATIO > num_left * num_right
    sizes = np.zeros((num_left, num_right), np.int64)

    dense_ids = np.flatnonzero(is_dense)
    for start in range(0, len(dense_ids), _DENSE_COLUMNS):
        block = dense_ids[start : start + _DENSE_COLUMNS]
        id_to_column = np.full(len(values), len(block))
        id_to_column[block] = np.arange(len(block))
        incidence = np.zeros((num_left + num_right, len(block) + 1), np.float32)
        incidence[left_rows, id_to_column[left_ids]] = incidence[
            num_left + right_rows, id_to_column[right_ids]
        ] = 1
        sizes += (incidence[:num_left, :-1] @ incidence[num_left:, :-1].T).astype(
            np.int16
        )

    right_rows = right_rows[np.argsort(right_ids)]
    posting_offsets = lengths_to_offsets(right_counts)
    sparse_indices = np.flatnonzero((~is_dense & (pair_counts > 0))[left_ids])
    chunk_ids = np.cumsum(right_counts[left_ids[sparse_indices]]) // _PAIRS_PER_BATCH
    for chunk in np.split(sparse_indices, np.flatnonzero(np.diff(chunk_ids)) + 1):
        match_counts = right_counts[left_ids[chunk]]
        np.add.at(
            sizes.ravel(),
            np.repeat(left_rows[chunk] * num_right, match_counts)
            + right_rows[concat_ranges(posting_offsets[left_ids[chunk]], match_counts)],
            1,
        )
    return sizes


def _build_template(similarity: Similarity, samples: pa.Table) -> pa.Table:
    shingles, doc_freqs = np.unique(
        similarity.shingle_sets(samples["text"].combine_chunks())[0], return_counts=True
    )
    return pa.table(
        {
            "hub": samples["hub"][:1],
            "template": [shingles[2 * doc_freqs > len(samples)].tobytes()],
        }
    )


def _compute_deltas(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filled_batches = (
        batch.drop_columns("template").append_column(
            "template", batch["template"].fill_null(b"")
        )
        for batch in batches
    )
    for batch in split_batches_by_bytes(filled_batches, "text", "template"):
        shingles, sizes = similarity.shingle_sets(batch["text"])
        templates, offsets = flat(batch["template"], np.uint64)
        pairs = zip(
            np.split(shingles, lengths_to_offsets(sizes)[1:-1]),
            np.split(templates, offsets[1:-1]),
        )
        deltas = pa.array(
            [
                np.setxor1d(doc_shingles, template, assume_unique=True).tobytes()
                for doc_shingles, template in pairs
            ]
        )
        passthrough = batch.drop_columns(["text", "template"])
        yield passthrough.append_column("size", pa.array(sizes)).append_column(
            "changes", deltas
        )
