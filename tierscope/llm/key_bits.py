"""Sets of evenly spread 64-bit keys: bitmaps of them, their ranges, and places in sorted arrays.

Bitmaps of bounded size tell tasks which keys cannot be in a set.  They save
shuffling keys that nothing will match, and never change a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierscope.session import stored

#: Bits of a bitmap for each range of keys, and most bits of it in all, as powers of two.
_RANGE_BITS, _MOST_BITS = 21, 29


@dataclass
class KeyBits:
    """Which keys belong to a set: yes for all that do, no for most others.  The first bits of a key are its place."""

    bits: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(65 - (8 * len(self.bits)).bit_length())
        return (self.bits[(at >> np.uint64(3)).view(np.int64)] >> (at.astype(np.uint8) & np.uint8(7)) & np.uint8(1)).view(bool)


class KeyIndex:
    """Finds keys in a sorted array: a key's distance from the smallest one tells about where it is."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        span = int(keys[-1] - keys[0]) if len(keys) else 0
        self.shift = np.uint64(max(span.bit_length() - len(keys).bit_length(), 0))
        sizes = np.bincount(self._near(keys)) if len(keys) else np.zeros(0, np.int64)
        self.begins = (np.cumsum(sizes) - sizes).astype(np.uint32)

    def _near(self, wanted: np.ndarray) -> np.ndarray:
        # Keys below the smallest one wrap around and so count as the largest.
        return (np.minimum(wanted - self.keys[0], self.keys[-1] - self.keys[0]) >> self.shift).view(np.int64)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each wanted key, and whether it is there."""
        if not len(self.keys):
            return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
        at = self.begins[self._near(wanted)].astype(np.int64)
        behind = np.flatnonzero(self.keys[at] < wanted)
        while len(behind):
            behind = behind[at[behind] < len(self.keys) - 1]
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < wanted[behind]]
        return at, self.keys[at] == wanted


def key_order(keys: np.ndarray) -> np.ndarray:
    """What np.argsort(keys, kind="stable") returns; several times faster for evenly spread keys.

    The first bits of each key are sorted as one number with the key's place.
    """
    span = int(keys.max() - keys.min()) if len(keys) else 0
    if not span:
        return np.arange(len(keys))
    places = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = (keys - keys.min()) << np.uint64(64 - span.bit_length()) & ~places | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & places).view(np.int64)
    keys = keys[order]
    # Different keys with the same first bits may still be in the wrong order.
    return order if (keys[1:] >= keys[:-1]).all() else order[np.argsort(keys, kind="stable")]


def by_range(keys: np.ndarray, split: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of each of 2**split equal ranges that holds some of the keys, and where those are."""
    ranges = (keys >> np.uint64(64 - split)).astype(np.uint16 if split <= 16 else np.uint32) if split else np.zeros(len(keys), np.uint16)
    order = np.argsort(ranges, kind="stable")
    cuts = [0, *np.cumsum(np.bincount(ranges, minlength=1 << split))]
    return ((k, order[a:b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b)


def key_ranges(keys: np.ndarray, split: int) -> Iterator[tuple[int, int, int]]:
    """Number, begin and end of each of 2**split equal ranges that holds some of the sorted keys."""
    cuts = np.searchsorted(keys, np.arange(1, 1 << split, dtype=np.uint64) << np.uint64(64 - split)) if split else []
    cuts = [0, *cuts, len(keys)]
    return ((k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b)


def short_keys(keys: np.ndarray, split: int) -> pa.RecordBatch:
    """The 32 bits that follow the range of each of the sorted keys, a row for each range."""
    short = (keys >> np.uint64(32 - split)).astype(np.uint32)
    parts = list(key_ranges(keys, split))
    return pa.RecordBatch.from_arrays([pa.array([k for k, _, _ in parts], pa.int32()), pa.array([short[a:b].tobytes() for _, a, b in parts], pa.binary())], names=["part", "keys"])


def repeated_bits(blocks: pa.ChunkedArray, split: int, least: int) -> bytes:
    """Bits of one range of keys: those that are in its rows of short_keys at least so many times."""
    size = min(_RANGE_BITS, _MOST_BITS - split)
    keys = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in blocks]))
    often = keys[least - 1 :][keys[least - 1 :] == keys[: len(keys) - least + 1]]
    marked = np.zeros(1 << size, dtype=bool)
    marked[often >> np.uint32(32 - size)] = True
    return np.packbits(marked, bitorder="little").tobytes()


def joined_bits(ranges: DataFrame, split: int) -> KeyBits:
    """One bitmap from a table with the columns part and bits of the ranges that hold keys."""
    bits = np.zeros((1 << split, 1 << min(_RANGE_BITS, _MOST_BITS - split) - 3), dtype=np.uint8)
    for row in ranges.toLocalIterator():
        bits[row["part"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return KeyBits(bits.ravel())


def repeated_keys(short: DataFrame, split: int, least: int) -> KeyBits:
    """Marks keys that are in rows of short_keys at least so many times."""

    def mark(blocks: pa.Table) -> pa.Table:
        return pa.table({"part": blocks.column("part")[:1], "bits": pa.array([repeated_bits(blocks.column("keys"), split, least)], pa.binary())})

    return joined_bits(stored(short.groupBy("part").applyInArrow(mark, "part int, bits binary")), split)
