"""Divide documents over shards of near equal bytes through fixed virtual slots.

A record's hash puts it into one of thousands of slots for good.  Only the
small slot-to-shard map changes: rebalancing reads the bytes of each slot and
writes a new version of the map in which some slots have moved.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


@dataclass
class SlotMap:
    """All versions of a slot-to-shard map; the last is in force."""

    shards: int
    versions: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self) -> None:
        if not self.versions:
            self.versions.append(np.arange(SLOTS) % self.shards)

    def rebalance(self, slot_bytes: np.ndarray) -> int:
        """Add a version in which slots went from the fullest to the emptiest shard; return how many moved.

        Each edit exchanges the two slots (or moves the one slot) that bring
        the pair of shards closest to equal, until no edit helps.
        """
        current = self.versions[-1].copy()
        totals = np.bincount(current, slot_bytes, minlength=self.shards)
        for _ in range(4 * SLOTS):
            full, empty = int(totals.argmax()), int(totals.argmin())
            gap = totals[full] - totals[empty]
            ours, theirs = np.flatnonzero(current == full), np.flatnonzero(current == empty)
            gains = slot_bytes[ours][:, None] - np.append(slot_bytes[theirs], 0)[None, :]
            distance = np.where((gains > 0) & (gains < gap), np.abs(gains - gap / 2), np.inf)
            if not distance.size or not np.isfinite(distance.min()):
                break
            i, j = np.unravel_index(distance.argmin(), distance.shape)
            current[ours[i]] = empty
            if j < len(theirs):
                current[theirs[j]] = full
            totals[full] -= gains[i, j]
            totals[empty] += gains[i, j]
        self.versions.append(current)
        return int((self.versions[-1] != self.versions[-2]).sum())

    def table(self, spark: SparkSession) -> DataFrame:
        """The map as rows (version, slot, shard), to be stored beside the shards."""
        rows = [(v, slot, int(shard)) for v, shards in enumerate(self.versions, 1) for slot, shard in enumerate(shards)]
        return spark.createDataFrame(rows, "version int, virtual_slot int, shard int")

    def use_shards(self, shards: int) -> None:
        """Divide the slots over another number of shards from the next version on; slots of shards that go are dealt out."""
        if shards != self.shards:
            self.shards = shards
            self.versions[-1:] = [self.versions[-1], self.versions[-1] % shards]

    @classmethod
    def stored(cls, table: DataFrame) -> SlotMap:
        """Read back what `table` returned; a map has at most a few thousand rows a version."""
        rows = table.orderBy("version", "virtual_slot").collect()
        versions: dict[int, list[int]] = {}
        for row in rows:
            versions.setdefault(row["version"], []).append(row["shard"])
        return cls(max(r["shard"] for r in rows) + 1, [np.array(v) for v in versions.values()])


def slotted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, size (UTF-8 bytes and one), text_crc32 and virtual slot of every document; null texts have size 1."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64(id_col, "text_crc32"), F.lit(SLOTS)).cast("int"))


def _stored_map(spark: SparkSession, map_path: str) -> SlotMap | None:
    try:
        return SlotMap.stored(spark.read.parquet(map_path))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def shard_documents(docs: DataFrame, map_path: str, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put all documents into `shards` shards whose bytes are near equal.

    The slot map is stored as Parquet at `map_path`.  A map that is already
    there is edited: this adds a version in which only the slots have moved that
    make the shards even again.  Returns id_col, size, text_crc32, shard, slot (position in the
    shard, from 0 without gaps), virtual_slot and map_version.  Rows with null
    ids or texts take part; a repeated row stays in the slot of its copies.
    Other columns are not read.
    """
    spark = docs.sparkSession
    rows = slotted(docs, id_col, text_col)
    totals = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    slot_bytes, slot_rows = np.zeros(SLOTS), np.zeros(SLOTS, dtype=np.int64)
    for row in totals:
        slot_bytes[row["virtual_slot"]], slot_rows[row["virtual_slot"]] = row["bytes"], row["rows"]
    slot_map = _stored_map(spark, map_path)
    known = len(slot_map.versions) if slot_map else 0
    slot_map = slot_map or SlotMap(shards)
    slot_map.use_shards(shards)
    slot_map.rebalance(slot_bytes)
    slot_map.table(spark).where(F.col("version") > known).coalesce(1).write.mode("append").parquet(map_path)

    placed = []
    filled = np.zeros(shards, dtype=np.int64)
    for slot, shard in enumerate(slot_map.versions[-1]):
        placed.append((slot, int(shard), int(filled[shard]), len(slot_map.versions)))
        filled[shard] += slot_rows[slot]
    where = F.broadcast(spark.createDataFrame(placed, "virtual_slot int, shard int, before bigint, map_version int"))
    position = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(id_col, "text_crc32", "size"))
    return (
        rows.withColumn("position", position)
        .join(where, "virtual_slot")
        .select(id_col, "size", "text_crc32", "shard", (F.col("before") + F.col("position") - 1).alias("slot"), "virtual_slot", "map_version")
    )
