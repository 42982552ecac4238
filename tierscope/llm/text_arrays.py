"""Vectorised words and hashes over the UTF-8 bytes of whole columns of texts.

Tasks that need every word of every document would spend most of their time
creating Python strings.  These helpers treat an Arrow string column as one
byte array and find words, and a 64-bit hash for each, with a few array
operations.  A word is a maximal run of bytes that are neither the space nor
one of the control characters 0x09 to 0x0D; A-Z count as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in blocks of about this many bytes (one text at least).
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    letters = np.arange(256, dtype=np.uint8)
    letters[65:91] += 32
    gap = np.zeros(256, dtype=bool)
    gap[[0x20, *range(0x09, 0x0E)]] = True
    return letters, gap


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the murmur3 finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class WordHasher:
    """Words of byte blocks with their hashes; keeps its power tables between blocks."""

    def __init__(self) -> None:
        self.letters, self.gap = _byte_tables()
        self.values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_INVERSE))
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) <= size:
            for name, base in (("powers", _BASE), ("inverses", _INVERSE)):
                table = np.full(size + 1, base, dtype=np.uint64)
                table[0] = 1
                setattr(self, name, np.cumprod(table, dtype=np.uint64))

    def spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end byte of every word; no word crosses from one text into the next."""
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = (~self.gap)[data]
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        begins[cuts] = inside[cuts + 1]
        ends[cuts - 1] = inside[cuts]
        return np.flatnonzero(begins), np.flatnonzero(ends) + 1

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every word, and for each text the index of its first word (one more at the end)."""
        begins, ends = self.spans(data, offsets)
        return self.hashes(data, begins, ends), np.searchsorted(begins, offsets)

    def hashes(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A polynomial hash of bytes begins..ends, from prefix sums modulo 2**64."""
        self._grow(len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        values = self.values[self.letters][data]
        values *= self.powers[: len(data)]
        np.cumsum(values, out=sums[1:])
        return mix((sums[ends] - sums[begins]) * self.inverses[begins] + (ends - begins).astype(np.uint64))


#: Words of more bytes are hashed byte by byte, shorter ones eight bytes at a time.
_SHORT_WORD = 64
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def word_keys(hasher: WordHasher, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `WordHasher.words` with other keys, in about half its time; words are those of an unchanged hasher."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[1:] = (data - np.uint8(9) > 4) & (data != 32)
    edges = np.flatnonzero(np.append(inside[1:] != inside[:-1], inside[-1]))
    # A word that touches the next text's first one ends there.
    cuts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    cuts = np.repeat(cuts[inside[cuts] & inside[cuts + 1]], 2)
    edges = np.insert(edges, np.searchsorted(edges, cuts), cuts)
    begins, ends = edges[::2], edges[1::2]

    lower = np.zeros(len(data) + 8, dtype=np.uint8)
    lower[:-8] = data + ((data - np.uint8(65) < 26).view(np.uint8) << 5)
    eight = np.ndarray(len(data) + 1, "<u8", lower, strides=(1,))
    size = ends - begins
    keys = mix((eight[begins] & _FIRST_BYTES[np.minimum(size, 8)]) + size.astype(np.uint64) * np.uint64(_BASE))
    long = np.flatnonzero(size > 8)
    for done in range(8, _SHORT_WORD, 8):
        keys[long] = mix(keys[long] * np.uint64(_BASE) + (eight[begins[long] + done] & _FIRST_BYTES[np.minimum(size[long] - done, 8)]))
        long = long[size[long] > done + 8]
    if len(long):
        keys[long] = hasher.hashes(data, begins[long], ends[long])
    return keys, np.searchsorted(begins, offsets)


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words within each text, and each text's first run.

    A text with fewer words, but at least one, has its whole sequence as its only run.
    """
    counts = np.diff(first)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    starts = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(runs, out=starts[1:])
    at = np.repeat(first[:-1] - starts[:-1], runs) + np.arange(starts[-1])
    left = np.repeat(first[1:], runs) - at
    out = np.full(len(at), width, dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(width, dtype=np.uint64)])
    for k in range(width):
        out = np.where(k < left, mix(out * np.uint64(_BASE) + padded[at + k]), out)
    return out, starts
