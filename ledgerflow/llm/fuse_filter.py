"""Static three-way binary fuse filters over 64-bit keys."""

from __future__ import annotations

import numpy as np

from ledgerflow.udf import ship_by_value


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class FuseFilter:
    """Holds a fixed key set in about nine bits a key; one in 256 other keys passes too.

    A key has one slot in each of three neighbouring segments, and the XOR of the three
    bytes there is the key's fingerprint.  Building peels off, round by round, the keys
    that are alone in a slot, and then fills the slots in the opposite order.
    """

    def __init__(self, seed: int, segment: int, data: np.ndarray):
        self.seed, self.segment, self.data = seed, segment, data

    @staticmethod
    def _places(h: np.ndarray, segment: int, size: int) -> np.ndarray:
        starts = np.uint64(size // segment - 2)
        first = ((h >> np.uint64(32)) * starts >> np.uint64(32)).astype(np.int64) * segment
        low = np.uint64(segment - 1)
        return np.stack([first + ((h >> np.uint64(shift)) & low).astype(np.int64) + i * segment
                         for i, shift in enumerate((0, 16, 40))])

    @staticmethod
    def _prints(h: np.ndarray) -> np.ndarray:
        return (h ^ (h >> np.uint64(24))).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(np.asarray(keys, np.uint64))
        n = len(keys)
        segment = 1 << min(15, max(2, int(np.log(max(n, 2)) / np.log(3.33) + 2.25)))
        factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
        size = (max(1, int(np.ceil(n * factor / segment))) + 2) * segment
        seed = 0
        while True:
            seed += 1
            h = _mixed(keys, seed)
            places = cls._places(h, segment, size)
            count = np.bincount(places.ravel(), minlength=size)
            held = np.zeros(size, np.int64)
            for row in places:
                np.add.at(held, row, np.arange(n))
            order, free, left = [], np.flatnonzero(count == 1), n
            while len(free):
                alone, at = np.unique(held[free], return_index=True)
                order.append((alone, free[at]))
                for row in places[:, alone]:
                    np.subtract.at(count, row, 1)
                    np.subtract.at(held, row, alone)
                left -= len(alone)
                touched = np.unique(places[:, alone])
                free = touched[count[touched] == 1]
            if not left:
                break
        data, prints = np.zeros(size, np.uint8), cls._prints(h)
        for alone, slots in reversed(order):
            data[slots] = 0
            data[slots] = prints[alone] ^ np.bitwise_xor.reduce(data[places[:, alone]], 0)
        return cls(seed, segment, data)

    def has(self, keys: np.ndarray) -> np.ndarray:
        """True for every key of the set, and rarely for another."""
        h = _mixed(np.asarray(keys, np.uint64), self.seed)
        places = self._places(h, self.segment, len(self.data))
        return np.bitwise_xor.reduce(self.data[places], 0) == self._prints(h)

    def to_bytes(self) -> bytes:
        return np.array([self.seed, self.segment], np.int64).tobytes() + self.data.tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes) -> FuseFilter:
        seed, segment = np.frombuffer(raw[:16], np.int64)
        return cls(int(seed), int(segment), np.frombuffer(raw[16:], np.uint8))


ship_by_value(__name__)
