"""Reports on whole directory trees: how full they are, what can be archived, and who owns what.

Files are first summed up per parent directory, so only directories, not
files, are repeated for the directories above them.  Paths are compared after
turning each backslash into '/' and runs of '/' into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions import paths as P
from tierscope.functions.time import DEFAULT_AS_OF, ntz_literal
from tierscope.operators import inventory as I
from tierscope.session import materialize


def plain_path(path: str = "path") -> Column:
    return F.regexp_replace(F.translate(path, "\\", "/"), "/+", "/")


def _parent(path: str) -> Column:
    """Text before the last '/'; NULL without one."""
    return F.when(F.contains(F.col(path), F.lit("/")), P.directory(path))


def _levels(folder: str) -> Column:
    """A directory and all above it, as (level, directory)."""
    levels = F.sequence(F.lit(1), P.depth(folder))
    return F.transform(levels, lambda n: F.struct(n.alias("level"), P.prefix_at(folder, n).alias("directory")))


def cold_directories(inv: DataFrame, errors: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = I.COLD_DAYS) -> DataFrame:
    """Directories in which no file was read for more than ``days`` days, at any depth.

    A directory with an unreadable part is left out, as are those above it.
    """
    files = inv.dropDuplicates().select(plain_path().alias("path"), "size", "access_time", F.coalesce(I.is_cold(as_of, days), F.lit(False)).alias("cold"))
    held = files.groupBy(_parent("path").alias("folder")).agg(
        F.count("*").alias("files"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.max("access_time").alias("last_access"), F.min("cold").alias("cold")
    )
    unread = errors.select(plain_path().alias("folder")).distinct().select(
        "folder", F.lit(0).alias("files"), F.lit(0).alias("bytes"), F.lit(None).cast("timestamp_ntz").alias("last_access"), F.lit(False).alias("cold")
    )
    # A NULL folder has no levels.  Filtering it out here would parse each path several times over, as Spark moves such a filter down to the scan.
    trees = held.union(unread).select(F.explode(_levels("folder")).alias("at"), "files", "bytes", "last_access", "cold")
    return trees.where("at.directory <> ''").groupBy("at.directory").agg(
        F.sum("files").alias("files"), F.sum("bytes").alias("bytes"), F.max("last_access").alias("last_access"), F.min("cold").alias("cold")
    ).where("cold").drop("cold")


def archive_plan(inv: DataFrame, errors: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = I.COLD_DAYS) -> DataFrame:
    """The topmost of the cold directories: none of them lies below another."""
    # Read twice below; without the copy every tree would be summed up twice.
    cold = materialize(cold_directories(inv, errors, as_of, days))
    above = cold.select(F.col("directory").alias("above"))
    return cold.withColumn("parent", _parent("directory")).join(above, F.col("parent") == F.col("above"), "left_anti").drop("parent")


def team_coldness(inv: DataFrame, teams: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Files, bytes and cold share per team; a file belongs to the nearest registered directory above it."""
    size = F.col("size")
    held = inv.where(F.col("access_time") <= ntz_literal(as_of)).withColumn("path", plain_path()).groupBy(_parent("path").alias("folder")).agg(
        F.count("*").alias("files"), F.coalesce(F.sum(size), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(I.is_hot(as_of), size)), F.lit(0)).alias("hot"), F.coalesce(F.sum(F.when(I.is_cold(as_of), size)), F.lit(0)).alias("cold"),
    )
    above = held.select("*", F.explode_outer(_levels("folder")).alias("at"))
    owned = above.join(teams.distinct(), F.col("at.directory") == F.col("directory"), "left").groupBy("folder").agg(
        F.max(F.when(F.col("directory").isNotNull(), F.struct("at.level", "team"))).alias("owner"), *[F.max(c).alias(c) for c in ("files", "total", "hot", "cold")]
    )
    out = owned.groupBy(F.col("owner.team").alias("team")).agg(
        F.sum("files").alias("files"), F.sum("total").alias("total_bytes"), F.sum("hot").alias("hot_bytes"), F.sum("cold").alias("cold_bytes")
    )
    return out.withColumn("cold_pct", F.coalesce(F.try_divide(F.col("cold_bytes") * F.lit(100.0), F.col("total_bytes")), F.lit(0.0)))


def directory_usage(inv: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = I.COLD_DAYS) -> DataFrame:
    """Files, bytes and cold bytes below every directory, at any depth, and its latest access."""
    size = F.col("size")
    held = inv.dropDuplicates().withColumn("path", plain_path()).groupBy(_parent("path").alias("folder")).agg(
        F.count("*").alias("files"), F.coalesce(F.sum(size), F.lit(0)).alias("bytes"),
        F.coalesce(F.sum(F.when(I.is_cold(as_of, days), size)), F.lit(0)).alias("cold_bytes"), F.max("access_time").alias("last_access"),
    ).where("folder is not null")
    trees = held.select("*", F.explode(_levels("folder")).alias("at")).where("at.directory <> ''")
    own = F.when(F.col("at.directory") == F.col("folder"), F.col("files")).otherwise(0)
    return trees.groupBy("at.directory").agg(
        F.sum("files").alias("files"), F.sum(own).alias("own_files"), F.sum("bytes").alias("bytes"), F.sum("cold_bytes").alias("cold_bytes"), F.max("last_access").alias("last_access")
    )
