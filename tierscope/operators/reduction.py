"""Space-reduction estimates: block deduplication, compression and pool ratios.

Deduplication cuts every sampled file into fixed-size blocks and counts the
distinct ones per dataset.  Blocks are identified by their SHA-256 digest and
length, computed on executors; the grouped count combines map-side, so a
block repeated everywhere (an all-zero block) is reduced before the shuffle.
Only the compressed length of a block needs Python (zstd via an Arrow-batched
pandas UDF).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

BLOCK_SIZE = 4096
ZSTD_LEVEL = 3

# Size suffixes of capacity readings: powers of 1024.
UNIT_FACTORS = {"": 1, "K": 1024, "M": 1024**2, "G": 1024**3, "T": 1024**4}
SIZE_TEXT = r"^([0-9]*\.?[0-9]+(?:[eE][+-]?[0-9]+)?)([KMGT]?)\z"


def blocks(contents: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """One row per block: dataset, path, block index, digest, length (and bytes)."""
    n = F.octet_length("content")
    count = F.floor((n + F.lit(block_size - 1)) / F.lit(block_size)).cast("int")
    idx = F.explode(F.sequence(F.lit(0), count - 1))
    rows = contents.where(n > 0).select("dataset", "path", "content", idx.alias("block"))
    piece = F.call_function("substr", F.col("content"), F.col("block") * F.lit(block_size) + F.lit(1), F.lit(block_size))
    return rows.select("dataset", "path", "block", piece.alias("data")).select(
        "dataset", "path", "block", F.sha2("data", 256).alias("digest"), F.octet_length("data").alias("length"), "data"
    )


def dedup_estimate(contents: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Files, logical bytes, blocks and distinct blocks and bytes per dataset."""
    files = contents.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum(F.octet_length("content")), F.lit(0)).cast("bigint").alias("logical_bytes")
    )
    b = blocks(contents, block_size).select("dataset", "digest", "length")
    distinct = b.groupBy("dataset", "digest", "length").agg(F.count(F.lit(1)).alias("_n"))
    per = distinct.groupBy("dataset").agg(
        F.sum("_n").cast("bigint").alias("blocks"),
        F.count(F.lit(1)).alias("unique_blocks"),
        F.sum("length").cast("bigint").alias("unique_bytes"),
    )
    out = files.join(per, "dataset", "left")
    return out.select(
        "dataset", "files", "logical_bytes",
        F.coalesce(F.col("blocks"), F.lit(0)).cast("bigint").alias("blocks"),
        F.coalesce(F.col("unique_blocks"), F.lit(0)).cast("bigint").alias("unique_blocks"),
        F.coalesce(F.col("unique_bytes"), F.lit(0)).cast("bigint").alias("unique_bytes"),
        F.when(F.col("unique_bytes") > 0, F.col("logical_bytes") / F.col("unique_bytes")).alias("dedup_ratio"),
    )


@F.pandas_udf(LongType())
def zstd_length(data: pd.Series) -> pd.Series:
    """Compressed length of each value with zstd at the default pool level."""
    import zstandard

    c = zstandard.ZstdCompressor(level=ZSTD_LEVEL)
    return data.map(lambda b: len(c.compress(bytes(b))) if b is not None else None)


def compression_estimate(contents: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Compressed size of each dataset's distinct blocks and the resulting ratios.

    ``compression_ratio`` = distinct bytes / compressed distinct bytes;
    ``reduction_ratio`` = logical bytes / compressed distinct bytes, the
    combined effect of deduplication and compression.
    """
    # Blocks are measured where they are read: only digests and lengths are shuffled.
    b = blocks(contents, block_size).select("dataset", "digest", "length", zstd_length("data").alias("compressed"))
    sized = b.groupBy("dataset", "digest", "length").agg(F.min("compressed").alias("compressed"))
    per = sized.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("unique_blocks"),
        F.sum("length").cast("bigint").alias("unique_bytes"),
        F.sum(F.least(F.col("compressed"), F.col("length"))).cast("bigint").alias("compressed_bytes"),
    )
    logical = contents.groupBy("dataset").agg(F.sum(F.octet_length("content")).cast("bigint").alias("logical_bytes"))
    out = logical.join(per, "dataset", "left")
    return out.select(
        "dataset", "logical_bytes",
        F.coalesce(F.col("unique_blocks"), F.lit(0)).cast("bigint").alias("unique_blocks"),
        F.coalesce(F.col("unique_bytes"), F.lit(0)).cast("bigint").alias("unique_bytes"),
        F.coalesce(F.col("compressed_bytes"), F.lit(0)).cast("bigint").alias("compressed_bytes"),
        F.when(F.col("compressed_bytes") > 0, F.col("unique_bytes") / F.col("compressed_bytes")).alias("compression_ratio"),
        F.when(F.col("compressed_bytes") > 0, F.col("logical_bytes") / F.col("compressed_bytes")).alias("reduction_ratio"),
    )


def size_text_bytes(text: Column) -> Column:
    """'1.50T', '812G', '96.5M', '4096' -> bytes as a double; anything else NULL."""
    number = F.regexp_extract(text, SIZE_TEXT, 1)
    unit = F.regexp_extract(text, SIZE_TEXT, 2)
    factor = F.element_at(F.create_map(*[x for k, v in UNIT_FACTORS.items() for x in (F.lit(k), F.lit(float(v)))]), unit)
    return F.when(text.rlike(SIZE_TEXT), number.try_cast("double") * factor)


def reduction_ratio(readings: DataFrame) -> DataFrame:
    """Logical over physical size per pool reading, truncated to two decimals.

    Readings pair on (pool, ts); when a side has several readings every pair
    counts.
    """
    r = readings.select("pool", "ts", "kind", size_text_bytes(F.col("used")).alias("bytes"))
    logical = r.where(F.col("kind") == "logical").select("pool", "ts", F.col("bytes").alias("logical_bytes"))
    physical = r.where(F.col("kind") == "physical").select("pool", "ts", F.col("bytes").alias("physical_bytes"))
    j = logical.join(physical, ["pool", "ts"])
    ratio = F.floor(F.col("logical_bytes") / F.col("physical_bytes") * F.lit(100.0) + F.lit(1e-9)) / F.lit(100.0)
    return j.select(
        "pool", "ts", "logical_bytes", "physical_bytes",
        F.when(F.col("physical_bytes") != 0, ratio).alias("ratio"),
    )
