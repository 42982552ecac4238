"""Pack documents into fixed-length training sequences, neighbours in content side by side.

Each document becomes a hashed word vector, projected to a few dimensions.  A
Hilbert curve through that space gives every document one number; documents
are range-sorted by it, joined end to end and cut into sequences.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.llm.text_arrays import WordHasher, byte_blocks
from tierscope.session import materialize

DIMENSIONS = 4
BITS = 12
BUCKETS = 256
#: Pieces of text whose ids a task remembers; older ones are forgotten together.
CACHED_PIECES = 250_000


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of integer points in [0, 2**bits)**d (at most 63 bits in all).

    Works through the bits from the highest: each level undoes the rotation
    that the curve made in the cells above, then a Gray code orders the cells.
    """
    x = [points[:, k].astype(np.int64) for k in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k in range(len(x)):
            upper = (x[k] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[k]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swap)
            if k:
                x[k] = x[k] ^ swap
    for k in range(1, len(x)):
        x[k] = x[k] ^ x[k - 1]
    turn = np.zeros(len(points), dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    key = np.zeros(len(points), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for part in x:
            key = (key << 1) | (((part ^ turn) >> level) & 1)
    return key


class CurvePlacer:
    """Curve keys of the texts of an Arrow array."""

    def __init__(self) -> None:
        self.hasher = WordHasher()
        self.directions = np.random.default_rng(7).standard_normal((BUCKETS, DIMENSIONS))

    def keys(self, texts: pa.Array) -> np.ndarray:
        out = [np.zeros(0, dtype=np.int64)]
        for _, data, offsets in byte_blocks(texts):
            words, first = self.hasher.words(data, offsets)
            rows = len(offsets) - 1
            cell = np.repeat(np.arange(rows), np.diff(first)) * BUCKETS + (words >> np.uint64(40)).astype(np.int64) % BUCKETS
            vectors = np.sqrt(np.bincount(cell, minlength=rows * BUCKETS).reshape(rows, BUCKETS))
            vectors -= vectors.mean(axis=1, keepdims=True)
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            spread = 0.5 + 0.5 * np.tanh(0.8 * (vectors @ self.directions))
            out.append(hilbert_keys(np.minimum(spread * (1 << BITS), (1 << BITS) - 1).astype(np.int64)))
        return np.concatenate(out)


#: How byte-level tokenizers split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_ranks(told: dict) -> dict[bytes, int]:
    """The vocabulary of a byte-level tokenizer file as bytes with their ranks.

    Such files write each byte as one printable character: itself if it has
    one, else the next character from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    as_byte = {chr(byte): byte for byte in shown} | {chr(256 + k): byte for k, byte in enumerate(hidden)}
    special = {token["content"] for token in told.get("added_tokens", [])}
    return {bytes(as_byte[c] for c in token): rank for token, rank in told["model"]["vocab"].items() if token not in special}


class _Pieces(dict):
    """Ids of pieces that follow a space, as bytes, encoded when first asked for.

    With `plain`, a piece that is empty or ends in white space is None: a text
    that has one before a space must be split with more care.
    """

    def __init__(self, encode: Callable[[str], list[int]], kind: str, plain: bool) -> None:
        self.encode, self.kind, self.plain = encode, kind, plain

    def __missing__(self, piece: str) -> bytes | None:
        if len(self) > CACHED_PIECES:
            self.clear()
        if self.plain and (not piece or piece[-1].isspace()):
            ids = None
        else:
            ids = array(self.kind, self.encode(" " + piece)).tobytes()
        self[piece] = ids
        return ids


class CachedEncoder:
    """Token ids of whole texts, looked up by the pieces between single spaces.

    The tokenizer never joins characters across a space that follows a
    non-space character, so a text's ids are those of its pieces in order.
    Pieces are encoded from the ranks of the tokenizer file; texts that hold
    one of its special tokens go through the tokenizer itself.
    """

    SPLIT = re.compile(r"(?<=\S) ")

    def __init__(self, tokenizer_json: str) -> None:
        import tiktoken

        told = json.loads(tokenizer_json)
        self.special = [token["content"] for token in told.get("added_tokens", [])]
        self.tokenizer_json = tokenizer_json
        self.merge = tiktoken.Encoding("pieces", pat_str=PATTERN, mergeable_ranks=merge_ranks(told), special_tokens={}).encode_ordinary
        self.kind = "H" if _vocabulary_size(told) <= 1 << 16 else "I"
        self.plain, self.careful = (_Pieces(self.merge, self.kind, plain) for plain in (True, False))

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.tokenizer_json)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian integers of two bytes, or four for a large vocabulary."""
        if any(token in text for token in self.special):
            return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = text.split(" ")
        if first and not first[-1].isspace() or not rest or not first:
            try:
                return array(self.kind, self.merge(first)).tobytes() + b"".join(map(self.plain.__getitem__, rest))
            except TypeError:
                pass
        first, *rest = self.SPLIT.split(text)
        return array(self.kind, self.merge(first)).tobytes() + b"".join(map(self.careful.__getitem__, rest))


def _encode(tokenizer_json: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, placer = CachedEncoder(tokenizer_json), CurvePlacer()
        end = array(encoder.kind, [end_id]).tobytes()
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = [encoder.encode(text) + end for text in part.column(1).fill_null("").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(placer.keys(part.column(1))), pa.array(ids, pa.binary())], names=["id", "curve_key", "ids"]
                )

    return run


def _pack(length: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        position = 0  # tokens written so far by this task, whose documents come in curve order
        base = TaskContext.get().partitionId() << 36
        for batch in batches:
            rows, starts, pieces, totals, sequences, offsets = [], [], [], [], [], []
            for k, ids in enumerate(batch.column(1)):
                ids = np.frombuffer(ids.as_py(), dtype=f"<u{width}").astype("<u4")
                at = 0
                while at < len(ids):
                    size = min(length - position % length, len(ids) - at)
                    rows.append(k)
                    starts.append(at)
                    pieces.append(ids[at : at + size].tobytes())
                    totals.append(len(ids))
                    sequences.append(base + position // length)
                    offsets.append(position % length)
                    at += size
                    position += size
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()), pa.array(pieces, pa.binary()), pa.array(totals, pa.int64()), pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                names=["id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    return run


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut all documents into sequences of at most `length` tokens, in curve order.

    `tokenizer_json` is the content of a byte-level tokenizer file; `end_id` follows each
    document.  Returns one row per piece: id_col, start (tokens of the document
    before it), ids (little-endian unsigned 32-bit), doc_tokens, sequence_id
    and offset in the sequence.  Every token lies in exactly one piece, and
    only the last sequence of each task is shorter than `length`.  Empty and
    null texts consist of `end_id` alone.  Repeated rows are packed once each.
    Other columns are not read.
    """
    width = 2 if _vocabulary_size(json.loads(tokenizer_json)) <= 1 << 16 else 4
    kind = docs.schema[id_col].dataType.simpleString()
    encoded = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(_encode(tokenizer_json, end_id), f"id {kind}, curve_key bigint, ids binary")
    )
    ordered = encoded.repartitionByRange("curve_key", "id").sortWithinPartitions("curve_key", "id").select("id", "ids")
    packed = ordered.mapInArrow(_pack(length, width), f"id {kind}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
    return packed.withColumnRenamed("id", id_col)


def _vocabulary_size(told: dict) -> int:
    return len({*told["model"]["vocab"], *(x["content"] for x in told.get("added_tokens", []))})
