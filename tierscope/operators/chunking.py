"""Deduplication of shifted content: files are cut where their bytes say so.

A fixed grid of blocks misses equal content as soon as one byte is put in before
it.  Here a block ends where a hash of the last bytes has a rare value, so that
borders move along with the content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes that decide about a border, the base of their polynomial hash, and the hashes (of 2**32) that end a block.
WINDOW, BASE, ENDING = 48, 2654435761, 1 << 20
#: Bytes hashed at a time; a file of any length needs no more memory than its own bytes and this.
STRETCH = 1 << 22


def block_ends(content: np.ndarray) -> np.ndarray:
    """Where the blocks of a file end (one past their last byte); none for an empty file.

    The hash of each window is a difference of prefix sums, in which each byte
    is weighted by the inverse power of its place, modulo 2**32.
    """
    ends = []
    for start in range(0, len(content), STRETCH):
        begin = max(start - WINDOW + 1, 0)
        data = content[begin : start + STRETCH].astype(np.uint32)
        if len(data) < WINDOW:
            continue
        powers, inverses = (np.full(len(data), base, dtype=np.uint32) for base in (BASE, pow(BASE, -1, 1 << 32)))
        powers[0] = inverses[0] = 1
        powers, inverses = np.cumprod(powers, dtype=np.uint32), np.cumprod(inverses, dtype=np.uint32)
        sums = np.concatenate([np.zeros(1, np.uint32), np.cumsum(data * inverses, dtype=np.uint32)])
        hashes = (sums[WINDOW:] - sums[:-WINDOW]) * powers[WINDOW - 1 :]
        ends.append(np.flatnonzero(hashes >= np.uint32((1 << 32) - ENDING)) + begin + WINDOW)
    found = np.concatenate([np.zeros(0, np.int64), *ends])
    return found if not len(content) or (len(found) and found[-1] == len(content)) else np.append(found, len(content))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dataset, content in zip(batch.column(0), batch.column(1), strict=True):
            data = memoryview(content.as_buffer() or b"")
            ends = block_ends(np.frombuffer(data, dtype=np.uint8)).tolist()
            starts = [0, *ends[:-1]]
            digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(starts, ends, strict=False)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([dataset.as_py()] * len(ends), pa.string()), pa.array(digests, pa.binary()), pa.array([b - a for a, b in zip(starts, ends, strict=False)], pa.int64())],
                names=["dataset", "digest", "length"],
            )


def shifted_dedup_estimate(contents: DataFrame) -> DataFrame:
    """Files, bytes, blocks and distinct blocks of each dataset; only digests and lengths are shuffled."""
    length = F.octet_length("content")
    files = contents.groupBy("dataset").agg(F.count("*").alias("files"), F.coalesce(F.sum(length), F.lit(0)).alias("logical_bytes"))
    blocks = contents.where(length > 0).select("dataset", "content").mapInArrow(_blocks, "dataset string, digest binary, length bigint")
    per = blocks.groupBy("dataset", "digest", "length").agg(F.count("*").alias("times")).groupBy("dataset").agg(
        F.sum("times").alias("blocks"), F.count("*").alias("unique_blocks"), F.sum("length").alias("unique_bytes")
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("blocks", "unique_blocks", "unique_bytes")]
    return files.join(per, "dataset", "left").select(
        "dataset", "files", "logical_bytes", *counts, F.when(F.col("unique_bytes") > 0, F.col("logical_bytes") / F.col("unique_bytes")).alias("dedup_ratio")
    )
