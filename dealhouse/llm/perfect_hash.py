"""Minimal perfect hashing of a fixed set of byte strings using hash and displace (Pagh, 1999)."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from dealhouse.llm.arrays import GOLDEN_RATIO, mix64

_SEEDS_PER_BATCH = 32


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without collisions.

    Each key hashes to one of n buckets. A bucket with several keys stores a seed that rehashes them to free slots.
    Single-key buckets are assigned the remaining slots last and store the slot directly, encoded as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]):
        hashes = _hash_keys(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError(
                "A perfect hash needs one or more keys, all with different hashes."
            )
        self._size = len(keys)
        self._seeds = np.zeros(self._size, np.int64)
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets, minlength=self._size)
        hashes_by_bucket = np.split(
            hashes[np.argsort(buckets)], np.cumsum(bucket_sizes)[:-1]
        )
        occupied = np.zeros(self._size, bool)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            self._seeds[bucket] = self._displace(hashes_by_bucket[bucket], occupied)
        self._seeds[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
        self._positions = np.argsort(self.slots(keys))
        self._keys = pa.array(keys, pa.large_binary())

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot."""
        hashes = _hash_keys(keys)
        seeds = self._seeds[self._buckets(hashes)]
        return np.where(seeds < 0, ~seeds, self._scatter(hashes, seeds))

    def find(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return each key's index in the original list, or -1 if absent, using one probe and one comparison per key."""
        positions = self._positions[self.slots(keys)]
        found = pc.equal(self._keys.take(positions), pa.array(keys, pa.large_binary()))
        return np.where(found.to_numpy(zero_copy_only=False), positions, -1)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self._size).astype(np.int64)

    def _scatter(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return self._buckets(mix64(hashes + seeds.astype(np.uint64) * GOLDEN_RATIO))

    def _displace(self, hashes: np.ndarray, occupied: np.ndarray) -> int:
        """Return the first seed that maps ``hashes`` to distinct free slots, and mark those slots as occupied."""
        for base_seed in count(0, _SEEDS_PER_BATCH):
            slots = np.sort(
                self._scatter(
                    hashes, np.arange(base_seed, base_seed + _SEEDS_PER_BATCH)[:, None]
                )
            )
            valid_offsets = np.flatnonzero(
                ~occupied[slots].any(axis=1) & np.diff(slots).all(axis=1)
            )
            if len(valid_offsets):
                occupied[slots[valid_offsets[0]]] = True
                return base_seed + int(valid_offsets[0])


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
