"""Connected components of a link table, and joins whose small side is counted first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.session import materialize

#: A side of a join is broadcast only after it was counted and found to have at most this many narrow rows.
BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for a broadcast join if it has at most `rows` rows; else leave the join to a shuffle.

    Counting reads `df`, so pass a materialised table of narrow rows.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    `links` is an undirected link table over two integer columns; repeated
    links, self links and links with a null end are harmless.  Returns
    (node, component), one row per node that has a link to another node.

    Each round points the larger neighbours of a node at its smallest
    neighbour, then its smaller ones, so that long chains shrink
    geometrically and no task ever holds all links of a component.  A round's
    links are written to the checkpoint folder, which keeps the plan short and
    lets a lost executor's part be read again.
    """
    pairs = materialize(_stars(links.select(F.col(left).alias("a"), F.col(right).alias("b"))))
    mark = None
    while True:
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == mark or not found[0]:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct()
            )
        mark = tuple(found)
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pairs = materialize(_stars(_to_smallest(_stars(_to_smallest(both, larger_only=True)))))


def _stars(pairs: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("real")).where("real").select("a", "b").distinct()


def _to_smallest(pairs: DataFrame, larger_only: bool = False) -> DataFrame:
    """Link the neighbours `b` of each node `a` (only those above it, or all) to the smallest of them and `a`."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = pairs.join(smallest, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", F.col("low").alias("b")))
