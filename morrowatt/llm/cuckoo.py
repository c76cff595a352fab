"""A cuckoo filter (Fan et al., 2014) for 64-bit hashes, with two-byte fingerprints (tags) and support for deletion."""

from __future__ import annotations

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
TARGET_LOAD = 0.8
# MurmurHash2 multiplier, used to mix a tag across the bucket index bits.
TAG_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Approximate membership filter with no false negatives and a false positive rate of about 1 in 8,000."""

    def __init__(self, tags: np.ndarray) -> None:
        self._tags = tags.reshape(-1, SLOTS_PER_BUCKET)

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").copy())

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build the smallest filter that holds ``hashes`` below the target load factor."""
        num_buckets = (
            1 << int(len(hashes) / (SLOTS_PER_BUCKET * TARGET_LOAD)).bit_length()
        )
        while not (
            cuckoo_filter := cls(np.zeros(num_buckets * SLOTS_PER_BUCKET, "<u2"))
        ).add(hashes):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._tags.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        tags, buckets = self._addresses(hashes)
        candidate_tags = np.hstack(
            [self._tags[buckets], self._tags[self._alternate(buckets, tags)]]
        )
        return (candidate_tags == tags[:, None]).any(axis=1)

    def add(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False on overflow, in which case the filter has lost an entry and must be rebuilt."""
        tags, buckets = self._addresses(hashes)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(tags):
                break
            # Insert one tag per bucket each round. Any evicted tag is retried in its alternate bucket.
            target_buckets, tag_indices = np.unique(buckets, return_index=True)
            is_empty = self._tags[target_buckets] == 0
            slots = np.where(
                is_empty.any(axis=1),
                is_empty.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(target_buckets)),
            )
            self._tags[target_buckets, slots], tags[tag_indices] = (
                tags[tag_indices],
                self._tags[target_buckets, slots],
            )
            tags, buckets = tags[tags != 0], self._alternate(buckets, tags)[tags != 0]
        return not len(tags)

    def remove(self, hashes: np.ndarray) -> None:
        """Remove previously added hashes. Removing any other hash could delete a different entry with the same tag."""
        tags, buckets = self._addresses(hashes)
        for tag, *candidate_buckets in zip(
            tags, buckets, self._alternate(buckets, tags)
        ):
            candidate_index, slot = np.argwhere(self._tags[candidate_buckets] == tag)[0]
            self._tags[candidate_buckets[candidate_index], slot] = 0

    def _addresses(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 40) % 0xFFFF + 1, hashes & (len(self._tags) - 1)

    def _alternate(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return (buckets ^ tags * TAG_MULTIPLIER) & (len(self._tags) - 1)
