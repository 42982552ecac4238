"""Content-defined blocks: borders against the plain definition, and what a shift does to them."""

from __future__ import annotations

import numpy as np
import pytest

from tierscope.operators import chunking


def ends_by_definition(content: bytes) -> list[int]:
    ends = []
    for k in range(chunking.WINDOW - 1, len(content)):
        h = sum(content[k - j] * pow(chunking.BASE, j, 1 << 32) for j in range(chunking.WINDOW)) % (1 << 32)
        if h >= (1 << 32) - chunking.ENDING:
            ends.append(k + 1)
    return ends if not content or (ends and ends[-1] == len(content)) else [*ends, len(content)]


@pytest.mark.parametrize("size", [0, 1, 47, 48, 49, 30_000])
@pytest.mark.parametrize("stretch", [1000, 1 << 22])
def test_borders_equal_the_definition(monkeypatch, size, stretch):
    monkeypatch.setattr(chunking, "STRETCH", stretch)
    content = np.random.default_rng(size).integers(0, 256, size, dtype=np.uint8)
    assert chunking.block_ends(content).tolist() == ends_by_definition(content.tobytes())


def test_one_byte_at_the_start_changes_one_block(spark):
    content = np.random.default_rng(1).integers(0, 256, 200_000, dtype=np.uint8).tobytes()
    rows = [("shifted", "a", content), ("shifted", "b", b"x" + content), ("empty", "c", b""), ("zeros", "d", bytes(70_000))]
    found = {r["dataset"]: r for r in chunking.shifted_dedup_estimate(spark.createDataFrame(rows, "dataset string, path string, content binary")).collect()}
    blocks = len(ends_by_definition(content))
    assert blocks > 20
    assert (found["shifted"]["blocks"], found["shifted"]["unique_blocks"]) == (2 * blocks, blocks + 1)
    assert found["shifted"]["files"] == 2 and found["shifted"]["dedup_ratio"] > 1.8
    assert tuple(found["empty"])[1:] == (1, 0, 0, 0, 0, None)
    assert tuple(found["zeros"])[1:] == (1, 70_000, 1, 1, 70_000, 1.0)
