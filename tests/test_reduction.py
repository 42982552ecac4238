"""Deduplication and compression estimates against a Python computation over built files."""

from __future__ import annotations

import random

import pytest
import zstandard

from tierscope.operators.reduction import compression_estimate, dedup_estimate

BLOCK = 4096


def _files():
    zero = bytes(BLOCK)
    text = (b"storage report line\n" * 300)[:BLOCK]
    noise = random.Random(7).randbytes(3 * BLOCK + 17)
    return [
        # A dataset with repeated zero and text blocks, a whole-file copy, a short tail and an empty file.
        ("a", "/a/1", zero * 3 + text + noise),
        ("a", "/a/2", zero * 3 + text + noise),
        ("a", "/a/3", text + b"tail"),
        ("a", "/a/empty", b""),
        # A dataset holding one all-zero file only.
        ("b", "/b/zeros", zero * 5),
    ]


def _blocks(data):
    return [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]


@pytest.fixture(scope="module")
def contents(spark):
    return spark.createDataFrame(_files(), "dataset string, path string, content binary")


def test_estimates_match_python(spark, contents):
    dd = {r["dataset"]: r for r in dedup_estimate(contents).collect()}
    cz = {r["dataset"]: r for r in compression_estimate(contents).collect()}
    for ds in ("a", "b"):
        files = [c for d, _, c in _files() if d == ds]
        blocks = [b for c in files for b in _blocks(c)]
        unique = set(blocks)
        logical = sum(len(c) for c in files)
        assert dd[ds]["files"] == len(files)
        assert dd[ds]["logical_bytes"] == logical
        assert dd[ds]["blocks"] == len(blocks)
        assert dd[ds]["unique_blocks"] == len(unique)
        assert dd[ds]["unique_bytes"] == sum(len(b) for b in unique)
        compressed = sum(min(len(zstandard.ZstdCompressor(level=3).compress(b)), len(b)) for b in unique)
        assert cz[ds]["unique_blocks"] == len(unique)
        assert cz[ds]["compressed_bytes"] == compressed
        assert cz[ds]["compression_ratio"] == pytest.approx(sum(len(b) for b in unique) / compressed)
        assert cz[ds]["reduction_ratio"] == pytest.approx(logical / compressed)
