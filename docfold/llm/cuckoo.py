"""A cuckoo filter over 64-bit keys that is filled and read whole arrays at a time."""

from __future__ import annotations

import numpy as np

SLOTS = 4
ROUNDS = 500


class CuckooFilter:
    """Remembers keys by 16-bit fingerprints in one of two buckets; keys can be removed again.

    A key that was added is always found.  About one in eight thousand others
    is found too, so hits are to be confirmed elsewhere.
    """

    def __init__(self, cells: np.ndarray):
        self.cells = cells.reshape(-1, SLOTS)

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """A filter of distinct keys, at most four fifths full."""
        size = 1 << int(np.ceil(np.log2(max(len(keys) / SLOTS / 0.8, 1))))
        while True:
            made = cls(np.zeros(size * SLOTS, np.uint16))
            if made._add(keys):
                return made
            size *= 2

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = np.maximum(keys & np.uint64(0xFFFF), np.uint64(1)).astype(np.uint16)
        return prints, ((keys >> np.uint64(16)) % np.uint64(len(self.cells))).astype(np.int64)

    def _other(self, prints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (prints.astype(np.int64) * 0x5BD1E995 & (len(self.cells) - 1))

    def _add(self, keys: np.ndarray) -> bool:
        prints, buckets = self._places(keys)
        random = np.random.default_rng(0)
        for turn in range(ROUNDS):
            if not len(prints):
                return True
            order = np.argsort(buckets, kind="stable")
            prints, buckets = prints[order], buckets[order]
            first = np.searchsorted(buckets, buckets)
            rank = np.arange(len(buckets)) - first
            taken = self.cells[buckets] != 0
            fits = rank < SLOTS - taken.sum(1)
            slots = np.argsort(taken[fits], axis=1, kind="stable")[np.arange(fits.sum()), rank[fits]]
            self.cells[buckets[fits], slots] = prints[fits]
            prints, buckets = prints[~fits], buckets[~fits]
            if turn:  # both buckets were full: one waiting print per bucket takes the place of another
                _, one = np.unique(buckets, return_index=True)
                slot = random.integers(0, SLOTS, len(one))
                moved = self.cells[buckets[one], slot]
                self.cells[buckets[one], slot] = prints[one]
                prints[one] = moved
            buckets = self._other(prints, buckets)
            kept = prints != 0
            prints, buckets = prints[kept], buckets[kept]
        return False

    def holds(self, keys: np.ndarray) -> np.ndarray:
        prints, buckets = self._places(keys)
        return ((self.cells[buckets] == prints[:, None]) | (self.cells[self._other(prints, buckets)] == prints[:, None])).any(1)

    def remove(self, keys: np.ndarray) -> None:
        """Forget keys that were added; others must not be given."""
        prints, buckets = self._places(keys)
        for fingerprint, a, b in zip(prints, buckets, self._other(prints, buckets)):
            for bucket in (a, b):
                if len(found := np.flatnonzero(self.cells[bucket] == fingerprint)):
                    self.cells[bucket, found[0]] = 0
                    break
