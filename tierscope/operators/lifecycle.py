"""Object versions: mirroring plans, replication state and version expiry.

``object_versions`` lists every version of every key on two sites:
``site, bucket, key, version_id, modified, is_delete_marker, size, etag``.
These operators return plans and reports as tables; none copies or deletes
anything.  Versions of a key are ordered newest first by ``modified``, then
``version_id``; the first one is current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.time import MICROS_PER_SECOND, utc_literal

OBJECT = ["bucket", "key"]


def _newest_first() -> list[Column]:
    return [F.col("modified").desc(), F.col("version_id").desc()]


def listing(versions: DataFrame, site: str) -> DataFrame:
    """A site's visible objects: each key's newest version unless it is a delete marker.

    The newest version is a max over (modified, version_id) per key -- a
    partial aggregation, so a key with many versions never lands whole in one
    task before the shuffle.
    """
    v = versions.where(F.col("site") == site)
    newest = F.max(F.struct("modified", "version_id", "is_delete_marker", "size", "etag"))
    latest = v.groupBy(*OBJECT).agg(newest.alias("_n"))
    return latest.where(~F.col("_n.is_delete_marker")).select(
        *OBJECT, F.col("_n.size").alias("size"), F.col("_n.etag").alias("etag"), F.col("_n.version_id").alias("version_id")
    )


def _compare(versions: DataFrame, source: str, target: str) -> DataFrame:
    s = listing(versions, source).alias("s")
    t = listing(versions, target).alias("t")
    j = s.join(t, [s.bucket == t.bucket, s.key == t.key], "full_outer")
    return j.select(
        F.coalesce(F.col("s.bucket"), F.col("t.bucket")).alias("bucket"),
        F.coalesce(F.col("s.key"), F.col("t.key")).alias("key"),
        F.col("s.bucket").isNotNull().alias("_in_s"),
        F.col("t.bucket").isNotNull().alias("_in_t"),
        F.col("s.size").alias("source_size"),
        F.col("t.size").alias("target_size"),
        (F.col("s.size").eqNullSafe(F.col("t.size")) & F.col("s.etag").eqNullSafe(F.col("t.etag"))).alias("_same"),
    )


def mirror_plan(versions: DataFrame, source: str = "primary", target: str = "replica") -> DataFrame:
    """Per object: copy (only in source), overwrite (differs) or remove (only in target)."""
    c = _compare(versions, source, target)
    action = (
        F.when(F.col("_in_s") & ~F.col("_in_t"), F.lit("copy"))
        .when(~F.col("_in_s") & F.col("_in_t"), F.lit("remove"))
        .when(~F.col("_same"), F.lit("overwrite"))
    )
    return c.select(*OBJECT, action.alias("action"), "source_size", "target_size").where(F.col("action").isNotNull())


def replication_status(versions: DataFrame, source: str = "primary", target: str = "replica") -> DataFrame:
    """Objects and bytes in sync, pending or orphaned per bucket."""
    c = _compare(versions, source, target)
    status = (
        F.when(F.col("_in_s") & F.col("_in_t") & F.col("_same"), F.lit("in_sync"))
        .when(F.col("_in_s"), F.lit("pending"))
        .otherwise(F.lit("orphaned"))
    )
    size = F.when(F.col("_in_s"), F.col("source_size")).otherwise(F.col("target_size"))
    return c.select("bucket", status.alias("status"), size.alias("_size")).groupBy("bucket", "status").agg(
        F.count(F.lit(1)).alias("objects"), F.coalesce(F.sum("_size"), F.lit(0)).cast("bigint").alias("bytes")
    )


def ranked_versions(versions: DataFrame, piece: str = "day") -> DataFrame:
    """Versions with their position (1 = current) and their successor's time.

    One object can hold a large share of all versions, so its versions are
    never ordered in one piece: ``row_number`` and ``lag`` run inside
    (object, ``piece`` of ``modified``) pieces -- ``date_trunc`` units -- and
    each piece learns from one summary row per newer piece how many versions
    come before it and which version is its newest row's successor.
    """
    keys = ["site", *OBJECT]
    v = versions.withColumn("_piece", F.date_trunc(piece, "modified"))
    w = Window.partitionBy(*keys, "_piece").orderBy(*_newest_first())
    inner = v.withColumn("_rn", F.row_number().over(w)).withColumn("_succ", F.lag("modified", 1).over(w))
    pieces = v.groupBy(*keys, "_piece").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min(F.struct("modified", "version_id")).alias("_oldest")
    )
    newer = Window.partitionBy(*keys).orderBy(F.col("_piece").desc())
    pieces = pieces.select(
        *keys, "_piece",
        F.coalesce(F.sum("_cnt").over(newer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_oldest", 1).over(newer).alias("_next_newer"),
    )
    r = inner.join(pieces, [*keys, "_piece"])
    return r.withColumn("_pos", F.col("_rn") + F.col("_before")).withColumn(
        "noncurrent_since", F.coalesce(F.col("_succ"), F.col("_next_newer.modified"))
    ).drop("_piece", "_rn", "_succ", "_before", "_next_newer")


def expire_versions(
    versions: DataFrame, site: str = "primary", days: float = 1, keep: int | None = None, piece: str = "day"
) -> DataFrame:
    """Versions due for deletion.

    A noncurrent version expires ``days`` after its successor was written, or
    at once when more than ``keep`` newer noncurrent versions exist.  A current
    delete marker expires when every older version of its key expires too (or
    there are none).  ``as_of`` is the site's latest ``modified``.
    """
    v = versions.where(F.col("site") == site)
    as_of = v.agg(F.max("modified")).scalar()
    r = ranked_versions(v, piece)
    limit_us = int(days * 86_400 * MICROS_PER_SECOND)
    aged = (F.unix_micros(as_of) - F.unix_micros("noncurrent_since")) > F.lit(limit_us)
    expired = aged
    if keep is not None:
        expired = expired | (F.col("_pos") > F.lit(keep + 1))
    r = r.withColumn("_exp", F.when(F.col("_pos") > 1, expired).otherwise(F.lit(False)))
    cols = ["bucket", "key", "version_id", "noncurrent_since", "is_delete_marker", "size"]
    # Whether every older version expires: one aggregate row per object, joined
    # only to current delete markers (at most one per object).
    older = r.where(F.col("_pos") > 1).groupBy("site", *OBJECT).agg(F.min(F.col("_exp").cast("int")).alias("_older_all"))
    markers = r.where((F.col("_pos") == 1) & F.col("is_delete_marker")).join(older, ["site", *OBJECT], "left")
    markers = markers.where(F.coalesce(F.col("_older_all") == 1, F.lit(True)))
    return r.where(F.col("_exp")).select(*cols).unionByName(markers.select(*cols))


def version_storage_summary(versions: DataFrame) -> DataFrame:
    """Per site and bucket: keys, versions, markers and current/noncurrent bytes.

    Every measure is an aggregate per object -- the current version is the
    largest (modified, version_id) -- so the report needs no window and
    combines partially before any shuffle, however many versions one object has.
    """
    live = ~F.col("is_delete_marker")
    per_key = versions.groupBy("site", *OBJECT).agg(
        F.count(F.when(live, F.lit(1))).alias("_versions"),
        F.count(F.when(~live, F.lit(1))).alias("_markers"),
        F.coalesce(F.sum(F.when(live, F.col("size"))), F.lit(0)).alias("_live"),
        F.max(F.struct("modified", "version_id", "is_delete_marker", "size")).alias("_cur_row"),
    )
    cur_live = ~F.col("_cur_row.is_delete_marker")
    per_key = per_key.select(
        "site", "bucket", "_versions", "_markers",
        F.when(cur_live, F.coalesce(F.col("_cur_row.size"), F.lit(0))).otherwise(F.lit(0)).alias("_cur"),
        F.when(F.col("_cur_row.is_delete_marker"), F.lit(1)).alias("_deleted"), "_live",
    ).withColumn("_non", F.col("_live") - F.col("_cur"))
    return per_key.groupBy("site", "bucket").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("_versions").cast("bigint").alias("versions"),
        F.sum("_markers").cast("bigint").alias("delete_markers"),
        F.sum("_cur").cast("bigint").alias("current_bytes"),
        F.sum("_non").cast("bigint").alias("noncurrent_bytes"),
        F.count("_deleted").alias("deleted_keys"),
    )


AGE_LIMIT_DAYS = (1, 30, 90, 180, 365, 730)


def version_age_report(versions: DataFrame, limits: Sequence[int] = AGE_LIMIT_DAYS) -> DataFrame:
    """Noncurrent versions and bytes per site, bucket and age band, to size expiry rules.

    A version's age runs from the write that replaced it to the table's latest
    ``modified``.  ``expirable_bytes`` is what a rule with the band's lower
    limit would free.  Delete markers replace versions but are not counted.
    """
    as_of = F.unix_micros(versions.agg(F.max("modified")).scalar())
    ranked = ranked_versions(versions)
    age = F.when((F.col("_pos") > 1) & ~F.col("is_delete_marker"), as_of - F.unix_micros("noncurrent_since"))
    ranked = ranked.select("site", "bucket", "size", age.alias("_age"))
    bands = list(zip([0, *limits], [*limits, None]))

    def older(days: int) -> Column:
        return F.col("_age") >= 0 if days == 0 else F.col("_age") > F.lit(days * 86_400 * MICROS_PER_SECOND)

    totals = ranked.groupBy("site", "bucket").agg(*[
        F.struct(F.count(F.when(older(low), F.lit(1))).alias("n"), F.coalesce(F.sum(F.when(older(low), F.col("size"))), F.lit(0)).alias("bytes")).alias(f"_{low}")
        for low, _ in bands
    ])

    def band(low: int, high: int | None) -> Column:
        this, rest = F.col(f"_{low}"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("bytes")) if high is None else F.col(f"_{high}")
        return F.struct(
            F.lit(low).alias("over_days"), F.lit(high).cast("int").alias("up_to_days"), (this["n"] - rest["n"]).cast("bigint").alias("versions"),
            (this["bytes"] - rest["bytes"]).cast("bigint").alias("bytes"), this["bytes"].cast("bigint").alias("expirable_bytes"),
        )

    return totals.select("site", "bucket", F.inline(F.array(*[band(*b) for b in bands])))


def restore_plan(versions: DataFrame, restore_to: str, site: str = "primary") -> DataFrame:
    """What brings every object of a site back to its state at a moment.

    ``restore`` brings back an object that is gone, ``revert`` an older version,
    and ``remove`` takes away an object that did not exist then.
    """
    version = F.struct("modified", "version_id", "is_delete_marker", "size")
    seen = versions.where(F.col("site") == site).groupBy(*OBJECT).agg(
        F.max(F.when(F.col("modified") <= utc_literal(restore_to), version)).alias("then"), F.max(version).alias("now")
    )
    was, is_there = F.coalesce(~F.col("then.is_delete_marker"), F.lit(False)), ~F.col("now.is_delete_marker")
    action = (
        F.when(was & ~is_there, F.lit("restore"))
        .when(was & (F.col("then.version_id") != F.col("now.version_id")), F.lit("revert"))
        .when(~was & is_there, F.lit("remove"))
    )
    return seen.withColumn("action", action).where("action is not null").select(
        *OBJECT, "action", F.when(was, F.col("then.version_id")).alias("version_id"), F.when(was, F.col("then.size")).alias("size"), F.col("now.version_id").alias("current_version_id")
    )
