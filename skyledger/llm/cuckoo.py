"""A cuckoo filter (Fan et al., 2014) over 64-bit digests that also stores the full keys."""

import random
from array import array
from collections.abc import Iterator, Sequence

BUCKET_SLOTS = 4

_MAX_EVICTIONS = 200
_EMPTY_SLOT = 0


def matching_slots(fingerprints: Sequence[int], digest: int) -> Iterator[int]:
    """Return the slots whose fingerprint matches the digest.

    There are no false negatives, and the false positive rate is about 1 in 8,000.
    """
    buckets = len(fingerprints) // BUCKET_SLOTS
    fingerprint = _fingerprint(digest)
    return (
        slot
        for slot in _candidate_slots(digest, buckets)
        if fingerprints[slot] == fingerprint
    )


class CuckooFilter:
    """A cuckoo filter with a reference count for each digest.

    ``fingerprints`` is the filter itself and is sufficient for membership queries. The parallel
    arrays ``digests`` and ``counts`` make deletion safe when fingerprints collide, and allow the
    filter to be rebuilt at twice the capacity on overflow.
    """

    def __init__(
        self, fingerprints: bytes = b"", digests: bytes = b"", counts: bytes = b""
    ):
        self.fingerprints = array("H", fingerprints)
        self.digests = array("q", digests)
        self.counts = array("q", counts)
        self._random = random.Random(0)
        if not fingerprints:
            self._clear(buckets=16)

    @property
    def buckets(self) -> int:
        return len(self.fingerprints) // BUCKET_SLOTS

    def items(self) -> list[tuple[int, int]]:
        """Return all ``(digest, count)`` pairs with a non-zero count."""
        return [
            (digest, count) for digest, count in zip(self.digests, self.counts) if count
        ]

    def insert(self, digest: int, count: int = 1) -> None:
        slot = self._find(digest)
        if slot is None:
            self._place(digest, count)
        else:
            self.counts[slot] += count

    def delete(self, digest: int, count: int = 1) -> None:
        """Decrement a digest's count and free its slot at zero. Unknown digests are ignored."""
        slot = self._find(digest)
        if slot is not None:
            self.counts[slot] = max(self.counts[slot] - count, 0)
            if not self.counts[slot]:
                self.fingerprints[slot] = _EMPTY_SLOT

    def _find(self, digest: int) -> int | None:
        matches = matching_slots(self.fingerprints, digest)
        return next((slot for slot in matches if self.digests[slot] == digest), None)

    def _place(self, digest: int, count: int) -> None:
        for _ in range(_MAX_EVICTIONS):
            slots = _candidate_slots(digest, self.buckets)
            free_slots = [
                slot for slot in slots if self.fingerprints[slot] == _EMPTY_SLOT
            ]
            slot = free_slots[0] if free_slots else self._random.choice(slots)
            self.fingerprints[slot] = _fingerprint(digest)
            digest, self.digests[slot] = self.digests[slot], digest
            count, self.counts[slot] = self.counts[slot], count
            if free_slots:
                return
        entries = [*self.items(), (digest, count)]
        self._clear(2 * self.buckets)
        for entry in entries:
            self._place(*entry)

    def _clear(self, buckets: int) -> None:
        num_slots = buckets * BUCKET_SLOTS
        self.fingerprints = array("H", [_EMPTY_SLOT]) * num_slots
        self.digests = array("q", [0]) * num_slots
        self.counts = array("q", [0]) * num_slots


def _fingerprint(digest: int) -> int:
    return (digest >> 48) & 0xFFFF or 1


def _candidate_slots(digest: int, buckets: int) -> list[int]:
    """Return the slots of a digest's two buckets, which differ by a hash of its fingerprint."""
    primary = digest % buckets * BUCKET_SLOTS
    alternate = (digest ^ _fingerprint(digest) * 0x5BD1E995) % buckets * BUCKET_SLOTS
    return [
        *range(primary, primary + BUCKET_SLOTS),
        *range(alternate, alternate + BUCKET_SLOTS),
    ]
