"""Shingle sets, parity sketches, and exact Jaccard comparison within a tile (a bounded batch of texts).

A parity sketch partitions the shingle hashes into cells and XORs the hashes in each cell. Shingles shared by two sets
cancel out, so the cell-wise Hamming distance between two sketches is at most the size of the sets' symmetric
difference. Sketches with 64-bit cells generate candidates; sketches with one-bit cells filter them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dealhouse.llm.arrays import (
    GOLDEN_RATIO,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    deduplicate_per_row,
    hash_words,
)

# Lower bounds of the set-size bands, growing by a factor of 1.5.
_BAND_STARTS = np.unique(np.ceil(1.5 ** np.arange(60)).astype(np.int64))
# Extra cells give even small sets enough non-empty cells to avoid the skewed buckets of empty cells.
_SPARE_CELLS = 8


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the percentage must be from 1 to 100."
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingle hashes and the size of each set.

        A text with at least one word but fewer than ``shingle_words`` is padded to a single shingle.
        """
        word_hashes, word_counts = hash_words(pc.ascii_lower(texts))
        padded_lengths = np.where(
            word_counts > 0, np.maximum(word_counts, self.shingle_words), 0
        )
        offsets = lengths_to_offsets(padded_lengths)
        padded = np.zeros(offsets[-1] + self.shingle_words, np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
        hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(self.shingle_words):
            hashes = mix64(hashes + padded[shift : shift + offsets[-1]])
        shingle_counts = np.maximum(padded_lengths - self.shingle_words + 1, 0)
        return deduplicate_per_row(
            hashes[concat_ranges(offsets[:-1], shingle_counts)], shingle_counts
        )

    def max_difference(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two matching sets, given an upper bound on the smaller's size."""
        return smaller_size * (100 - self.percent) // self.percent


@dataclass(frozen=True)
class BandSketches:
    """One sketch per (set, band) pair: the set's ``row`` index, the ``band``, its ``slack`` and its int64 cells.

    Two matching sets are both sketched in the smaller set's band, where their sketches differ in at most ``slack``
    cells. By the pigeonhole principle, any ``slack + 1`` cells of one sketch include a cell that matches the other.
    """

    row: np.ndarray
    band: np.ndarray
    slack: np.ndarray
    cells: np.ndarray
    offsets: np.ndarray


def build_band_sketches(
    shingles: np.ndarray, sizes: np.ndarray, similarity: Similarity
) -> BandSketches:
    """Sketch each non-empty set for its own size band and every lower band that could contain a match."""
    max_band = np.searchsorted(_BAND_STARTS, sizes, side="right") - 1
    min_band = (
        np.searchsorted(
            _BAND_STARTS, -(-sizes * similarity.percent // 100), side="right"
        )
        - 1
    )
    band_counts = np.where(sizes > 0, max_band - min_band + 1, 0)
    rows = lengths_to_row_indices(band_counts)
    bands = concat_ranges(min_band, band_counts)
    max_sizes = _BAND_STARTS[bands + 1] - 1
    widths = similarity.max_difference(max_sizes) * 5 // 4 + _SPARE_CELLS
    offsets = lengths_to_offsets(widths)
    hashes = shingles[concat_ranges(lengths_to_offsets(sizes)[rows], sizes[rows])]
    sketch_ids = lengths_to_row_indices(sizes[rows])
    cells = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(
        cells,
        offsets[sketch_ids]
        + ((hashes >> 33).view(np.int64) * widths[sketch_ids] >> 31),
        hashes,
    )
    salted_cells = cells ^ mix64(
        concat_ranges(bands << 32, widths).view(np.uint64) + GOLDEN_RATIO
    )
    slack = similarity.max_difference(np.minimum(sizes[rows], max_sizes))
    return BandSketches(rows, bands, slack, salted_cells.view(np.int64), offsets)


class Tile:
    """Shingle sets for a bounded batch of non-empty texts, prepared for pairwise comparison."""

    def __init__(self, texts: pa.Array, similarity: Similarity):
        self._shingles, self._sizes = similarity.shingle_sets(texts)
        self._offsets = lengths_to_offsets(self._sizes)
        self._percent = similarity.percent
        self._sketches = _build_bit_sketches(self._shingles, self._sizes)

    def partners(self, row: int, candidate_mask: np.ndarray) -> np.ndarray:
        """Return the indices of the rows in ``candidate_mask`` that are near-duplicates of ``row``.

        Candidates are pruned by set size and one-bit sketch distance before the exact shingle comparison.
        """
        sizes = self._sizes
        size = self._sizes[row]
        offsets = self._offsets
        percent = self._percent
        candidates = np.flatnonzero(
            candidate_mask
            & (100 * sizes >= percent * size)
            & (100 * size >= percent * sizes)
        )
        if not len(candidates):
            return candidates
        distances = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[row]
        ).sum(axis=1, dtype=np.int64)
        candidates = candidates[
            distances * (100 + percent) <= (size + sizes[candidates]) * (100 - percent)
        ]
        query_shingles = self._shingles[offsets[row] : offsets[row + 1]]
        candidate_shingles = self._shingles[
            concat_ranges(offsets[candidates], sizes[candidates])
        ]
        is_shared = (
            query_shingles.take(
                np.searchsorted(query_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            100 * overlaps >= percent * (size + sizes[candidates] - overlaps)
        ]

    def merge_groups(
        self, initial_groups: np.ndarray, query_mask: np.ndarray
    ) -> np.ndarray:
        """Merge the group of each row in ``query_mask`` with the groups of its matches, keeping the lowest group ID.

        Pairs already in the same group are skipped, so a near-duplicate cluster costs one exact comparison per member.
        """
        groups = initial_groups.copy()
        unvisited = np.ones(len(initial_groups), bool)
        for row in np.flatnonzero(query_mask):
            unvisited[row] = False
            matches = self.partners(row, unvisited & (groups != groups[row]))
            if len(matches):
                merge_linked_groups(groups, np.append(matches, row))
        return groups


def merge_linked_groups(groups: np.ndarray, rows: np.ndarray) -> None:
    """Merge the ``groups`` containing ``rows`` in place, assigning the lowest of their IDs to all members."""
    linked_groups = groups[rows]
    is_merged = np.zeros(len(groups), bool)
    is_merged[linked_groups] = True
    groups[is_merged[groups]] = linked_groups.min()


def _build_bit_sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a fixed-width bit sketch for each set, using about four bits per shingle of the average set."""
    num_words = int(sizes.mean()) // 16 + 1
    sketches = np.zeros(len(sizes) * num_words, np.uint64)
    word_indices = lengths_to_row_indices(sizes) * num_words + (
        (shingles >> 33).view(np.int64) * num_words >> 31
    )
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (shingles & 63))
    return sketches.reshape(-1, num_words)
