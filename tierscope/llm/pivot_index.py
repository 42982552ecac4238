"""Near-duplicate vectors through a pivot permutation index.

A vector is described by its nearest reference points, in order.  Close
vectors have nearly the same ones, so each vector is entered in the inverted
lists of the pairs of pivots among its first few, and is compared only with
vectors of those lists that share enough pivots in all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.llm.components import broadcast_if_small, connected_components
from tierscope.session import materialize

#: The number of pivots is the square root of the number of vectors, so that lists stay short; but at least this.
PIVOTS = 16
#: Pivots have a cosine below this to each other.
APART = 0.8
#: Nearest pivots whose pairs name a vector's inverted lists.
LISTED = 4
#: Nearest pivots compared between two vectors, and how many of them must be shared.
DESCRIBED = 8
SHARED = 3
#: Vectors on each side of one comparing task.
BLOCK_ROWS = 1024


def _usable(vector: Column) -> Column:
    """Vectors without null or non-finite components and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: pa.Array) -> np.ndarray:
    rows = np.array(vectors.to_pylist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pivots(distinct: DataFrame) -> dict[int, np.ndarray]:
    """Reference points for each vector length, drawn by hash from the vectors themselves.

    Points close to an earlier one are left out: between them, the order of a
    vector's nearest points would be chance.
    """
    count = distinct.count()
    wanted = max(int(count**0.5), PIVOTS)
    drawn = distinct.orderBy(F.xxhash64(F.lit("pivot"), "node")).limit(2 * wanted).select("vector").toArrow().column(0).to_pylist()
    out: dict[int, np.ndarray] = {}
    for size in {len(v) for v in drawn}:
        rows = np.array([v for v in drawn if len(v) == size], dtype=np.float64)
        rows /= np.abs(rows).max(axis=1, keepdims=True)
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        apart = np.abs(np.tril(rows @ rows.T, -1)).max(axis=1) < APART
        out[size] = rows[apart][:wanted]
    return out


def _describe(pivots: dict[int, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(1)])
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                points = pivots.get(int(size), np.random.default_rng(int(size)).standard_normal((PIVOTS, int(size))))
                near = np.argsort(-(_units(part.column(1)) @ points.T), axis=1, kind="stable")[:, :DESCRIBED].astype(np.int64)
                listed = np.sort(near[:, :LISTED], axis=1)
                pairs = list(combinations(range(listed.shape[1]), 2)) or [(0, 0)]
                keys = np.stack([listed[:, a] * (1 << 20) + listed[:, b] for a, b in pairs], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(near), pa.list_(pa.int64())), pa.array(list(keys), pa.list_(pa.int64()))],
                    names=["node", "vector", "class", "copies", "near", "lists"],
                )

    return run


def _compare(least: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        """Links between two blocks of one list: their number for each vector, and a forest that joins the linked."""
        _, _, posting, low, high = (k.as_py() for k in key)
        nodes, copies, block = (table.column(c).to_numpy() for c in ("node", "copies", "block"))
        order = np.argsort(nodes)
        nodes, copies, block = nodes[order], copies[order], block[order]
        table = table.take(pa.array(order))
        units = _units(table.column("vector"))
        near, lists = (np.array(table.column(c).to_pylist(), dtype=np.int64) for c in ("near", "lists"))
        marks = np.zeros((len(nodes), near.max() + 1), dtype=np.float32)
        marks[np.arange(len(nodes))[:, None], near] = 1
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        shared = marks[left] @ marks[right].T >= min(SHARED, near.shape[1])
        i, j = np.nonzero(shared & (units[left] @ units[right].T >= least))
        i, j = left[i], right[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        # A pair may meet in several lists and counts in the first of them only.
        first = np.ones(len(i), dtype=bool)
        for start in range(0, len(i), 50_000):
            a, b = lists[i[start : start + 50_000]], lists[j[start : start + 50_000]]
            common = np.where((a[:, :, None] == b[:, None, :]).any(axis=2), a, np.iinfo(np.int64).max).min(axis=1)
            first[start : start + 50_000] = common == posting
        i, j = i[first], j[first]
        links = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
        root = np.arange(len(nodes))
        while len(i):  # point both ends of every link at the smaller root until nothing changes
            lower = root.copy()
            np.minimum.at(lower, i, root[j])
            np.minimum.at(lower, j, root[i])
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        held = np.flatnonzero(links > 0)
        return pa.table({"node": nodes[held], "root": nodes[root[held]], "links": links[held].astype(np.int64)})

    return run


def near_vectors(vectors: DataFrame, least: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", class_col: str = "label") -> DataFrame:
    """Link vectors of the same class whose cosine, in double precision, is at least `least`.

    Returns one row per input row: id_col, n_links (other rows linked
    directly), component_id (smallest id reachable by links, itself included)
    and kept (the row has that id).  Vectors that are null, empty, zero or
    hold null or non-finite components, and rows with a null class, are linked
    with nothing.  Vectors of different length are not compared.  Equal
    vectors are linked and are compared as one.  Other columns are not read.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("vector"), F.col(class_col).alias("class"))
    rows = rows.withColumn("node", F.when(_usable(F.col("vector")) & F.col("class").isNotNull(), F.xxhash64("class", "vector")))
    distinct = materialize(rows.where("node is not null").groupBy("node").agg(F.first("vector").alias("vector"), F.first("class").alias("class"), F.count("*").alias("copies"), F.min("id").alias("id")))
    kind = distinct.schema["class"].dataType.simpleString()
    columns = distinct.select("node", "vector", "class", "copies")
    described = columns.mapInArrow(_describe(_pivots(distinct)), f"node bigint, vector array<double>, class {kind}, copies bigint, near array<bigint>, lists array<bigint>")
    entries = described.withColumn("size", F.size("vector")).withColumn("posting", F.explode("lists"))
    lists = materialize(entries.groupBy("class", "size", "posting").count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS).cast("int")))
    placed = entries.join(broadcast_if_small(lists), ["class", "size", "posting"]).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    tasks = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "class", "size", "posting", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "copies", "block", "vector", "near", "lists"
    )
    found = materialize(tasks.groupBy("class", "size", "posting", "low", "high").applyInArrow(_compare(least), "node bigint, root bigint, links bigint"))

    linked = connected_components(found, "node", "root").withColumnRenamed("node", "linked")
    groups = distinct.join(linked, F.col("node") == F.col("linked"), "left").select("node", "id", "copies", F.coalesce("component", "node").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    links = found.groupBy(F.col("node").alias("linked")).agg(F.sum("links").alias("links"))
    told = groups.join(smallest, "component").join(links, F.col("node") == F.col("linked"), "left")
    told = told.select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return (
        rows.select("id", "node")
        .join(told, "node", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )
