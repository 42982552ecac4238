"""Exact Jaccard join of documents on their word n-grams, by vertical partitioning.

The 64-bit hash order of all n-grams is cut into fragments, the same for every
document.  Two sets as similar as asked differ in few n-grams, so they agree
completely in several fragments; documents that agree in one are brought
together, and there the overlap of each pair is counted fragment by fragment
and summed.  Most fragments are in one document only; a bitmap of those that
may be in several keeps the others out of every shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.llm.components import broadcast_if_small, connected_components
from tierscope.llm.key_bits import KeyBits, repeated_keys, short_keys
from tierscope.llm.text_arrays import WordHasher, byte_blocks, mix, shingles
from tierscope.session import materialize

#: Fragment counts in use grow by this factor, so that documents of like size are cut alike.
GRID_STEP = 1.3
#: Fragments per difference that a linked pair may have: the more, the more weak fragments can be skipped.
SLACK = 2
#: Documents on each side of one counting task.
BLOCK_ROWS = 1024
#: Clusters of up to so many blocks are compared pair by pair.
WHOLE_BLOCKS = 8
#: Of a larger cluster, about this many documents are compared with all others first.
LEADERS = 16
#: Blocks of a large cluster that are compared with all of it in one round; the shuffle files of a round are gone before the next.
ROUND_BLOCKS = 4
#: N-grams of one fragment in a counting task.
FRAGMENT_GRAMS = 2048
#: Fragments for each range of keys in the bitmap of repeated ones.
RANGE_KEYS = 1_000_000


LINKS = "a bigint, b bigint"


class FragmentCuts:
    """How to cut sets so that sets with intersection/union >= share[0]/share[1] agree in a kept fragment.

    A set may differ from a partner of size b in at most (a + b)(q - p)/(q + p)
    elements.  With more fragments than that, plus s, a linked pair agrees in
    at least s + 1 of them.  Each set may then leave out its s smallest
    fragments: the largest that the two share is never among those, in either
    set.  That removes the empty and tiny fragments on which unrelated sets
    agree by chance, and loses no link.
    """

    def __init__(self, share: tuple[int, int]) -> None:
        self.p, self.q = share
        self.grid = np.ones(1, dtype=np.int64)

    def _wanted(self, size: int) -> int:
        differences = 2 * size * (self.q - self.p) // (self.q + self.p)
        return (differences + 1) * SLACK if differences else 1

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """Hashes of the kept fragments of a sorted set, each with the cut's and the fragment's number."""
        size = len(grams)
        if not size:
            return grams
        largest = size * self.q // self.p
        keep = (size + largest) * (self.q - self.p) // (self.q + self.p) + 1
        while self.grid[-1] < self._wanted(largest):
            self.grid = np.append(self.grid, max(self.grid[-1] + 1, int(self.grid[-1] * GRID_STEP)))
        first, last = np.searchsorted(self.grid, [self._wanted(size), self._wanted(largest)])
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(mix(grams), out=sums[1:])
        out = []
        for count in self.grid[first : last + 1]:
            numbers = np.arange(count + 1, dtype=np.uint64)
            cuts = np.searchsorted((grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32), numbers)
            keys = mix(mix(sums[cuts[1:]] - sums[cuts[:-1]]) + numbers[1:] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(count))
            out.append(keys[np.lexsort((keys, np.diff(cuts)))[-keep:]] if keep < count else keys)
        return np.concatenate(out)


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    hasher = WordHasher()
    for _, data, offsets in byte_blocks(texts):
        grams, starts = shingles(*hasher.words(data, offsets), width)
        for k in range(len(offsets) - 1):
            yield np.unique(grams[starts[k] : starts[k + 1]])


def _digest(grams: np.ndarray) -> int:
    """One signed 64-bit number for a set."""
    return int(mix(np.array([mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum() + np.uint64(len(grams))], dtype=np.uint64)).view(np.int64)[0])


def _describe(width: int, share: tuple[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = FragmentCuts(share)
        for batch in batches:
            sizes, digests, keys = [], [], []
            for grams in _sets(batch.column(1), width):
                sizes.append(len(grams))
                digests.append(_digest(grams))
                keys.append(cuts.keys(grams).view(np.int64))
            ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), lists],
                names=["id", "n_shingles", "set_id", "keys"],
            )

    return run


def _fragments(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Ids of the different sets of a batch, how many fragments each has, and all those fragments."""
    _, first = np.unique(batch.column(0).to_numpy(), return_index=True)
    batch = batch.take(pa.array(first))
    return batch.column(0), np.diff(batch.column(1).offsets.to_numpy()), batch.column(1).flatten().to_numpy().view(np.uint64)


def _short_fragments(split: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield short_keys(np.sort(_fragments(batch)[2]), split)

    return run


def _shared_fragments(repeated: KeyBits):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, counts, keys = _fragments(batch)
            kept = repeated.may_hold(keys)
            ends = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], np.cumsum(counts)])]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[kept].view(np.int64)))
            yield pa.RecordBatch.from_arrays([ids, lists], names=["set_id", "keys"]).filter(pa.array(np.diff(ends) > 0))

    return run


def with_shared_fragments(sets: DataFrame) -> DataFrame:
    """Sets (set_id, keys) with those of their fragments that may be in another row as well; sets without any are left out."""
    split = ((sets.agg(F.sum(F.size("keys"))).first()[0] or 0) // RANGE_KEYS).bit_length()
    repeated = repeated_keys(sets.mapInArrow(_short_fragments(split), "part int, keys binary"), split, 2)
    return sets.mapInArrow(_shared_fragments(repeated), "set_id bigint, keys array<bigint>")


def _members(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(1).to_pylist()
            found = [(k, grams.tobytes()) for k, grams in enumerate(_sets(batch.column(0), width)) if _digest(grams) == wanted[k]]
            rows = batch.take(pa.array([k for k, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [rows.column(1), rows.column(2), rows.column(3), pa.array([g for _, g in found], pa.binary())],
                names=["set_id", "cluster", "blocks", "grams"],
            )

    return run


def pair_overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of two lists of sets: partial counts for each fragment of the order, summed."""
    sides = []
    for sets in (left, right):
        rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        grams = np.concatenate(sets)
        order = np.argsort(grams, kind="stable")
        sides.append((grams[order], rows[order]))
    shared = np.intersect1d(sides[0][0], sides[1][0])
    total = np.zeros((len(left), len(right)), dtype=np.float64)
    for start in range(0, len(shared), FRAGMENT_GRAMS):
        fragment = shared[start : start + FRAGMENT_GRAMS]
        marks = []
        for count, (grams, rows) in zip((len(left), len(right)), sides, strict=True):
            a, b = np.searchsorted(grams, fragment[0]), np.searchsorted(grams, fragment[-1], side="right")
            column = np.minimum(np.searchsorted(fragment, grams[a:b]), len(fragment) - 1)
            held = fragment[column] == grams[a:b]
            mark = np.zeros((count, len(fragment)), dtype=np.float32)
            mark[rows[a:b][held], column[held]] = 1
            marks.append(mark)
        total += marks[0] @ marks[1].T
    return total


def _count_pairs(share: tuple[int, int]):
    p, q = share

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Links found between two blocks of a cluster (or inside one), thinned to a forest."""
        _, a, b = key
        rows = rows.sort_values(["set_id", "block"]).drop_duplicates(["set_id", "block"])
        ids = rows["set_id"].to_numpy()
        sets = [np.frombuffer(g, dtype=np.uint64) for g in rows["grams"]]
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        one, two = (np.flatnonzero(rows["block"].to_numpy() == k) for k in (a, b))
        links: list[tuple[int, int]] = []
        if len(one) and len(two):
            common = pair_overlaps([sets[k] for k in one], [sets[k] for k in two])
            linked = q * common >= p * (sizes[one][:, None] + sizes[two][None, :] - common)
            left, right = set(range(len(one))), set(range(len(two)))
            while left:  # breadth first; each set is visited once from either side
                root = left.pop()
                border = [root]
                while border:
                    k = border.pop()
                    for j in [j for j in np.flatnonzero(linked[k]) if j in right]:
                        right.discard(j)
                        links.append((one[root], two[j]))
                        for i in [i for i in np.flatnonzero(linked[:, j]) if i in left]:
                            left.discard(i)
                            links.append((one[root], one[i]))
                            border.append(i)
        pairs = np.array([(i, j) for i, j in links if i != j], dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return run


def _large_cluster_links(members: DataFrame, share: tuple[int, int]) -> DataFrame:
    """Links that join all linked members of clusters of many blocks.

    A few leaders are compared with the whole cluster.  Members that hang
    together through them need no comparison with each other: only those
    outside the cluster's largest group are compared with everybody.  So a
    group of near copies costs in proportion to its size.
    """
    leads = F.pmod(F.xxhash64(F.lit("leader"), "set_id"), F.col("blocks") * F.lit(BLOCK_ROWS)) < LEADERS
    leaders = members.where(leads).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # The block of leaders is named -1 and meets every block.
    beside = members.select("cluster", F.lit(-1).alias("low"), F.col("block").alias("high"), "set_id", "block", "grams")
    beside = beside.union(leaders.select("cluster", F.lit(-1), "other", "set_id", F.lit(-1), "grams"))
    found = materialize(beside.groupBy("cluster", "low", "high").applyInPandas(_count_pairs(share), LINKS))

    groups = connected_components(found, "a", "b")
    told = members.join(groups, F.col("set_id") == F.col("node"), "left").select("cluster", "set_id", F.coalesce("component", "set_id").alias("group"))
    sizes = told.groupBy("cluster", "group").count().groupBy("cluster").agg(F.max_by("group", F.struct("count", "group")).alias("group"))
    outside = materialize(told.join(sizes, ["cluster", "group"], "left_anti").select("cluster", "set_id"))
    dealt = materialize(outside.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("rests")))
    rest = members.join(outside, ["cluster", "set_id"], "left_semi").join(dealt, "cluster").withColumn("rest", -1 - F.pmod(F.xxhash64("set_id"), F.col("rests")).cast("int"))

    def compared(k: int) -> DataFrame:
        """Links of every `rounds`-th block of the rest, from the k-th on, to everybody."""
        one = rest.where(F.pmod("rest", F.lit(rounds)) == k).withColumn("high", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        lows = F.filter(F.sequence(-F.col("rests"), F.lit(-1)), lambda low: F.pmod(low, F.lit(rounds)) == k)
        everybody = members.join(dealt, "cluster").withColumn("low", F.explode(lows)).select("cluster", "low", F.col("block").alias("high"), "set_id", "block", "grams")
        one = one.select("cluster", F.col("rest").alias("low"), "high", "set_id", F.col("rest").alias("block"), "grams")
        return one.union(everybody).groupBy("cluster", "low", "high").applyInPandas(_count_pairs(share), LINKS)

    # Each block of the rest sends a copy of its whole cluster through a shuffle; in rounds, only a few copies are on disk at a time.
    rounds = -(-(dealt.agg(F.max("rests")).first()[0] or 0) // ROUND_BLOCKS)
    return reduce(DataFrame.union, [materialize(compared(k)) for k in range(rounds)], found)


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, share: tuple[int, int] = (8, 10)) -> DataFrame:
    """Groups of documents linked by n-gram sets with intersection/union >= share[0]/share[1].

    Words are runs of characters other than ASCII white space, A-Z lowered;
    a text with fewer than `width` words has its whole sequence as its one
    n-gram.  Returns (id_col, n_shingles, component_id), one row per input row;
    component_id is the smallest id reachable by links.  Empty and null texts
    have no n-grams and are linked with nothing.  Rows without an id take part;
    a component of only such rows has a null component_id.  Repeated rows are
    linked with each other.  Other columns are not read.

    Sets that are equal are one node throughout, so copies cost nothing after
    the first pass.  Sets and n-grams are compared as 64-bit hashes.
    """
    # An id alone does not name a text: ids can be missing or repeated.
    kind = docs.schema[id_col].dataType.simpleString()
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    described = docs.select(row.alias("row"), F.col(text_col).alias("text")).mapInArrow(
        _describe(width, share), f"row struct<id:{kind},text:bigint>, n_shingles bigint, set_id bigint, keys array<bigint>"
    )
    described = materialize(described.select(F.col("row.id").alias("id"), "row", "n_shingles", "set_id", "keys"))
    sets = with_shared_fragments(described.where("n_shingles > 0").select("set_id", "keys")).groupBy("set_id").agg(F.first("keys").alias("keys"))
    agreeing = sets.select("set_id", F.explode("keys").alias("key"))
    agreeing = agreeing.withColumn("leader", F.min("set_id").over(Window.partitionBy("key"))).where("leader < set_id")
    clusters = connected_components(agreeing, "set_id", "leader")

    # Few documents are in a cluster with others; only their texts are read again.
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    first = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("id"), F.min("row").alias("row"))
    wanted = materialize(
        clusters.join(blocks, "component").join(first, F.col("node") == first["set_id"]).select(F.col("row.id").alias("id"), F.col("row.text").alias("digest"), "set_id", F.col("component").alias("cluster"), "blocks")
    )
    wanted_texts = (
        docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("of"), F.col(text_col).alias("text"))
        .join(broadcast_if_small(wanted), F.col("doc").eqNullSafe(F.col("id")) & (F.col("of") == F.col("digest")))
        .select("text", "set_id", "cluster", "blocks")
    )
    members = wanted_texts.mapInArrow(_members(width), "set_id bigint, cluster bigint, blocks int, grams binary")
    members = members.withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    tasks = (
        members.where(F.col("blocks") <= WHOLE_BLOCKS)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "set_id", "block", "grams")
    )
    links = tasks.groupBy("cluster", "low", "high").applyInPandas(_count_pairs(share), LINKS)
    if not wanted.where(F.col("blocks") > WHOLE_BLOCKS).isEmpty():
        links = links.union(_large_cluster_links(materialize(members.where(F.col("blocks") > WHOLE_BLOCKS)), share))
    linked = connected_components(links, "a", "b")

    groups = first.join(linked, F.col("set_id") == F.col("node"), "left").select("set_id", "id", F.coalesce("component", "set_id").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = groups.join(smallest, "component").select("set_id", "component_id")
    return (
        described.select("id", "n_shingles", "set_id")
        .join(labels, "set_id", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
    )
