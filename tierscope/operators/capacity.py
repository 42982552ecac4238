"""Space and data reduction of a whole fleet of pools that report at different times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.time import MICROS_PER_DAY
from tierscope.operators.ordered import running_sums, with_largest_before
from tierscope.operators.reduction import size_text_bytes

#: Exact sums, whatever the order in which readings are added.
EXACT = "decimal(28,6)"
#: One window holds this much time of a pool, and of the fleet.
PIECE = 30 * MICROS_PER_DAY


def fleet_reduction(readings: DataFrame) -> DataFrame:
    """Logical and physical bytes of all pools, and their ratio, at every time at which any pool reported.

    A pool counts with its latest reading of each kind, however old, once it
    has both.  Instead of looking up all pools at every time, each reading is
    turned into what it changes, and the changes are added up over time.
    """
    known = readings.where(F.col("kind").isin("logical", "physical")).select(
        "pool", F.unix_micros("ts").alias("t"), "kind", size_text_bytes(F.col("used")).alias("bytes")
    ).where("bytes is not null").groupBy("pool", "t").agg(*[F.max(F.when(F.col("kind") == kind, F.col("bytes"))).alias(kind) for kind in ("logical", "physical")])
    latest = {kind: F.when(F.col(kind).isNotNull(), F.struct("t", F.col(kind).alias("bytes"))) for kind in ("logical", "physical")}
    now = with_largest_before(known, ["pool"], "t", {f"{kind}_now": v for kind, v in latest.items()}, PIECE)
    both = with_largest_before(now, ["pool"], "t", {f"{kind}_before": v for kind, v in latest.items()}, PIECE, itself=False)

    def told(when: str, kind: str | None = None):
        has_both = F.col(f"logical_{when}").isNotNull() & F.col(f"physical_{when}").isNotNull()
        return F.when(has_both, F.col(f"{kind}_{when}.bytes").cast(EXACT) if kind else F.lit(1)).otherwise(F.lit(0))

    changes = both.groupBy("t").agg(
        F.sum(told("now") - told("before")).alias("pools"),
        *[F.sum((told("now", kind) - told("before", kind)).cast(EXACT)).alias(f"{kind}_bytes") for kind in ("logical", "physical")],
    )
    fleet = running_sums(changes, "t", ["pools", "logical_bytes", "physical_bytes"], PIECE)
    size = {c: F.col(c).cast("double") for c in ("logical_bytes", "physical_bytes")}
    return fleet.select(
        F.timestamp_micros("t").alias("ts"), F.col("pools").cast("bigint").alias("pools"), *[v.alias(c) for c, v in size.items()],
        F.when(F.col("physical_bytes") != 0, size["logical_bytes"] / size["physical_bytes"]).alias("ratio"),
    )
