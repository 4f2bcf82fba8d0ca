"""A minimal perfect hash function for byte strings, built with hash-and-displace.

Keys are hashed into small buckets, and each bucket stores a pilot value that maps its keys to
collision-free slots (Pibiri and Trani, "PTHash: Revisiting FCH Minimal Perfect Hashing", SIGIR
2021). There are exactly as many slots as keys, and lookups are vectorised over the input strings.
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewcrest.llm.arrays import HASH_MULTIPLIER, hash_strings, find_run_offsets


class PerfectHash:
    """Map strings to their indices in a non-empty array of distinct `keys`."""

    def __init__(self, keys: pa.Array):
        self.keys, hashes = keys, hash_strings(keys)
        if not 0 < len(keys) == len(np.unique(hashes)):
            raise ValueError("A perfect hash needs distinct keys, and at least one.")
        self.pilots = np.zeros(len(keys), np.int32)
        self.key_of_slot = np.full(len(keys), -1, np.int32)

        buckets = self._buckets(hashes)
        order = np.argsort(buckets, kind="stable")
        is_singleton = np.bincount(buckets)[buckets[order]] == 1
        colliding = order[~is_singleton]
        singletons = order[is_singleton]
        bucket_groups = np.split(colliding, find_run_offsets(buckets[colliding])[1:-1])
        for key_indices in sorted(bucket_groups, key=len, reverse=True):
            for pilot in count():
                slots = self._displaced(hashes[key_indices], np.int32(pilot))
                if (self.key_of_slot[slots] < 0).all() and len(set(slots)) == len(
                    slots
                ):
                    self.pilots[buckets[key_indices]], self.key_of_slot[slots] = (
                        pilot,
                        key_indices,
                    )
                    break
        # Singleton buckets can use any free slot, encoded directly as a negative pilot (~slot).
        free_slots = np.flatnonzero(self.key_of_slot < 0)
        self.pilots[buckets[singletons]], self.key_of_slot[free_slots] = (
            ~free_slots,
            singletons,
        )

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the index of each string in `keys`, or -1 if it is not present."""
        hashes = hash_strings(strings)
        pilots = self.pilots[self._buckets(hashes)]
        key_indices = self.key_of_slot[
            np.where(pilots < 0, ~pilots, self._displaced(hashes, pilots))
        ]
        is_match = pc.equal(self.keys.take(key_indices), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, key_indices, -1)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self.keys))).astype(np.int64)

    def _displaced(self, hashes: np.ndarray, pilots: np.ndarray) -> np.ndarray:
        return self._buckets(
            hashes * (2 * pilots.astype(np.uint64) + 1) * HASH_MULTIPLIER
            >> np.uint64(32)
        )
