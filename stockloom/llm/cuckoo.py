"""A cuckoo filter over 64-bit hashes, with vectorized inserts and lookups."""

import math

import numpy as np

from stockloom.llm.words import mix64

_SLOTS_PER_BUCKET = 4
_MAX_ROUNDS = 500
# Maximum load factor of a new filter, leaving room for later insertions.
_INITIAL_LOAD_FACTOR = 0.7


class CuckooFilter:
    """A cuckoo filter with four 16-bit fingerprints per bucket, where 0 marks an empty slot.

    There are no false negatives for keys that were inserted and not deleted. The false positive
    rate is about 1 in 10,000.
    """

    def __init__(self, slots: np.ndarray) -> None:
        self._slots = slots

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter sized for the given distinct keys and insert them."""
        num_buckets = (
            1
            << math.ceil(
                len(keys) / _SLOTS_PER_BUCKET / _INITIAL_LOAD_FACTOR
            ).bit_length()
        )
        while not (
            cuckoo := cls(np.zeros((num_buckets, _SLOTS_PER_BUCKET), "<u2"))
        ).insert(keys):
            num_buckets *= 2
        return cuckoo

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        """Deserialize a filter from the output of `to_bytes`."""
        return cls(np.frombuffer(data, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy())

    def to_bytes(self) -> bytes:
        """Serialize the filter using two bytes per slot."""
        return self._slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        buckets, fingerprints = self._locate(keys)
        candidates = np.hstack(
            [self._slots[buckets], self._slots[self._other(buckets, fingerprints)]]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. Return False if the filter overflowed and must be rebuilt."""
        buckets, fingerprints = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_ROUNDS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket per round, evicting another if the bucket is full.
            targets, indices = np.unique(buckets, return_index=True)
            is_empty = self._slots[targets] == 0
            random_slots = rng.integers(_SLOTS_PER_BUCKET, size=len(targets))
            slots = np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), random_slots
            )
            fingerprints[indices], self._slots[targets, slots] = (
                self._slots[targets, slots],
                fingerprints[indices],
            )
            pending = fingerprints != 0
            buckets = self._other(buckets, fingerprints)[pending]
            fingerprints = fingerprints[pending]
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Raise `KeyError` if any key is not found."""
        buckets, fingerprints = self._locate(keys)
        while len(fingerprints):
            in_bucket = (self._slots[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, fingerprints))
            # Delete one fingerprint per bucket per round so that duplicates each clear a slot.
            targets, indices = np.unique(buckets, return_index=True)
            matches = self._slots[targets] == fingerprints[indices, None]
            if not matches.any(axis=1).all():
                raise KeyError("only inserted keys can be deleted")
            self._slots[targets, matches.argmax(axis=1)] = 0
            buckets = np.delete(buckets, indices)
            fingerprints = np.delete(fingerprints, indices)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64)
        return keys % len(self._slots), ((keys >> 40) % 0xFFFF + 1).astype(np.uint16)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (mix64(fingerprints.astype(np.uint64)) % len(self._slots))
