"""A vectorized cuckoo filter over 64-bit hashes (Fan, Andersen, Kaminsky and Mitzenmacher, 2014).

It uses two bytes per slot, has no false negatives, and has a false positive rate of at most 1 in 8,000.
"""

import numpy as np

_SLOTS_PER_BUCKET = 4
_INITIAL_LOAD = 0.8
_MAX_KICKS = 500


class CuckooFilter:
    """Buckets of 16-bit fingerprints, where 0 marks an empty slot. The number of buckets is a power of two."""

    def __init__(self, image: bytes) -> None:
        self._slots = np.frombuffer(image, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter that contains the given keys and has spare capacity."""
        num_buckets = (
            1 << int(len(hashes) / _SLOTS_PER_BUCKET / _INITIAL_LOAD).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))
        ).insert(hashes):
            num_buckets *= 2
        return cuckoo_filter

    def image(self) -> bytes:
        """Serialize the filter to bytes that can be passed to the constructor."""
        return self._slots.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        buckets, fingerprints = self._place(hashes)
        candidate_slots = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, fingerprints)]]
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert keys. Returns False if they do not fit, in which case the filter must be rebuilt."""
        if len(hashes) > np.count_nonzero(self._slots == 0):
            return False
        buckets, fingerprints = self._place(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            # One key per bucket fills an empty slot or evicts another key. Unplaced keys then try their alternate bucket.
            target_buckets, key_indices = np.unique(buckets, return_index=True)
            is_empty = self._slots[target_buckets] == 0
            slot = np.where(
                is_empty.any(axis=1),
                is_empty.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(is_empty)),
            )
            fingerprints[key_indices], self._slots[target_buckets, slot] = (
                self._slots[target_buckets, slot],
                fingerprints[key_indices],
            )
            buckets = buckets[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
            buckets = self._other(buckets, fingerprints)
        return not len(fingerprints)

    def delete(self, hashes: np.ndarray) -> None:
        """Delete previously inserted keys. Other keys with the same fingerprint remain, as each has its own slot."""
        buckets, fingerprints = self._place(hashes)
        while len(fingerprints):
            in_primary = (self._slots[buckets] == fingerprints[:, None]).any(axis=1)
            target_buckets, key_indices = np.unique(
                np.where(in_primary, buckets, self._other(buckets, fingerprints)),
                return_index=True,
            )
            matches = self._slots[target_buckets] == fingerprints[key_indices, None]
            if not matches.any(axis=1).all():
                raise KeyError("a key to delete is not in the filter")
            self._slots[target_buckets, matches.argmax(axis=1)] = 0
            buckets = np.delete(buckets, key_indices)
            fingerprints = np.delete(fingerprints, key_indices)

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes & (len(self._slots) - 1), (hashes >> 32) % 0xFFFF + 1

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (buckets ^ (fingerprints * 0x5BD1E995 >> 8)) & (len(self._slots) - 1)
