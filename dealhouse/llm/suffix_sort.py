"""Suffix sorting by bucket-pointer refinement (Schuermann and Stoye, 2007), used to find repeated substrings."""

import numpy as np

from dealhouse.llm.arrays import changes, view_uint64_windows

_PREFIX_BYTES = 8
_CHUNK_SIZE = 2**15


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``, sorted by at least the first ``depth`` bytes of each suffix.

    Suffixes are initially bucketed by their first eight bytes, and each stores a pointer to its bucket. A bucket whose
    suffixes share their first ``offset`` bytes is split by sorting on the pointers ``offset`` bytes ahead. Buckets are
    processed in chunks and their pointers updated immediately, so later chunks sort on refined pointers and converge
    faster than plain prefix doubling. Suffixes shorter than eight bytes sort as if zero-padded.
    """
    size = len(data)
    prefixes = view_uint64_windows(data).byteswap()
    suffixes = np.argsort(prefixes)
    is_bucket_start = np.append(changes(prefixes[suffixes]), True)
    pointers = np.zeros(size + depth, np.int64)
    pointers[suffixes] = np.maximum.accumulate(
        np.arange(1, size + 1) * is_bucket_start[:-1]
    )
    offset = _PREFIX_BYTES
    while offset < depth:
        unsorted_ranks = np.flatnonzero(~(is_bucket_start[:-1] & is_bucket_start[1:]))
        bucket_starts = np.flatnonzero(is_bucket_start[unsorted_ranks])
        for ranks in np.split(
            unsorted_ranks, bucket_starts[changes(bucket_starts // _CHUNK_SIZE)][1:]
        ):
            chunk_suffixes = suffixes[ranks]
            keys = pointers[chunk_suffixes] << 32 | pointers[chunk_suffixes + offset]
            order = np.argsort(keys, kind="stable")
            chunk_suffixes = chunk_suffixes[order]
            is_new_key = changes(keys[order])
            suffixes[ranks], is_bucket_start[ranks] = chunk_suffixes, is_new_key
            pointers[chunk_suffixes] = np.maximum.accumulate((ranks + 1) * is_new_key)
        offset *= 2
    return suffixes


def group_equal_windows(
    data: np.ndarray, start_mask: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the ``length``-byte windows selected by ``start_mask`` so that equal windows are adjacent.

    Returns their start positions in ``data`` and a mask marking the first window in each run of equal windows.
    """
    suffixes = sort_suffixes(data, length)
    starts = suffixes[start_mask[suffixes]]
    words = view_uint64_windows(data)
    duplicate_indices = np.arange(1, len(starts))
    for offset in (length - 8, *range(0, length - 8, 8)):
        duplicate_indices = duplicate_indices[
            words[starts[duplicate_indices] + offset]
            == words[starts[duplicate_indices - 1] + offset]
        ]
    is_run_start = np.ones(len(starts), bool)
    is_run_start[duplicate_indices] = False
    return starts, is_run_start
