"""An inventory stored by season, kept up to date without rewriting what did not change.

Below its root, ``data`` holds the files, one folder per write and season, and
``seasons`` one small table per version that names the write which holds each
season.  A refresh adds files and then a version; it never changes or removes
files, so readers always see one whole version, and a failed refresh leaves the
last one in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.operators.quantiles import join_on
from tierscope.session import materialize

SEASONS = "season string, files bigint, bytes bigint, digest decimal(38,0), other_digest decimal(38,0), written string"
STATE = ["files", "digest", "other_digest"]
#: Season names are sent to all tasks only after they were counted.
BROADCAST_SEASONS = 100_000


def season(path: str = "path") -> Column:
    """The second directory of a path; NULL if it has fewer (the last part is the file's name)."""
    parts = F.filter(F.split(path, r"[/\\\\]+"), lambda part: part != "")
    return F.when(F.size(parts) > 2, F.get(parts, F.lit(1)))


def _summary(inv: DataFrame) -> DataFrame:
    """Rows, bytes and two order-free digests of all columns, per season."""
    # A NULL leaves a hash as it is, so which columns are NULL is hashed too.
    row = [c for name in inv.columns for c in (F.col(name), F.col(name).isNull())]
    digests = [F.sum(F.xxhash64(F.lit(k), *row).cast("decimal(38,0)")) for k in range(2)]
    return inv.groupBy(season().alias("season")).agg(
        F.count("*").alias("files"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), digests[0].alias("digest"), digests[1].alias("other_digest")
    )


def _newest(spark: SparkSession, root: str) -> tuple[int, DataFrame]:
    versions = spark.read.schema(f"{SEASONS}, version bigint").parquet(f"{root}/seasons")
    newest = versions.agg(F.max("version")).first()[0]
    return newest, versions.where(F.col("version") == newest).drop("version")


def _write(inv: DataFrame, root: str, version: int, seasons: DataFrame, changed: DataFrame | None) -> None:
    """Write the rows of changed seasons (None: all), then the version that names them."""
    written = uuid.uuid4().hex
    rows = inv.withColumn("season", season())
    if changed is not None:
        small = changed.count() <= BROADCAST_SEASONS
        rows = join_on(rows, F.broadcast(changed) if small else changed, ["season"], "left_semi")
    # Few files for each season, and several for a large one.
    rows.hint("rebalance", "season").write.partitionBy("season").parquet(f"{root}/data/written={written}")
    seasons.withColumn("written", F.coalesce("written", F.lit(written))).write.parquet(f"{root}/seasons/version={version}")


def create_store(inv: DataFrame, root: str) -> None:
    """Store an inventory at `root`, which must not hold one yet."""
    _write(inv, root, 0, _summary(inv).withColumn("written", F.lit(None).cast("string")), None)


def refresh_store(inv: DataFrame, root: str) -> DataFrame:
    """Bring the inventory stored at `root` up to date and return (season, rewritten) for every season, old or new."""
    spark = inv.sparkSession
    version, stored = _newest(spark, root)
    found = materialize(_summary(inv))
    old = stored.select("season", F.struct(*STATE).alias("state"), "written")
    same = F.col("state").eqNullSafe(F.struct(*STATE))
    seasons = materialize(join_on(found, old, ["season"], "left").select(*found.columns, F.when(same, F.col("written")).alias("written")))
    changed = seasons.where("written is null").select("season")
    gone = materialize(join_on(old.select("season"), found, ["season"], "left_anti"))
    if not changed.isEmpty():
        _write(inv, root, version + 1, seasons, changed)
    elif not gone.isEmpty():
        seasons.write.parquet(f"{root}/seasons/version={version + 1}")
    return seasons.select("season", F.col("written").isNull().alias("rewritten")).union(gone.select("season", F.lit(True)))


def read_store(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The stored inventory with its season; `schema` names the inventory's columns.

    A filter on the season reads the folders of that season only.
    """
    _, seasons = _newest(spark, root)
    rows = spark.read.schema(f"{schema}, written string, season string").parquet(f"{root}/data")
    return join_on(rows, seasons.select("season", "written"), ["season", "written"], "left_semi").drop("written")
