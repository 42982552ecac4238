"""Positions in a global order, without sorting everything in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierscope.session import materialize


def ranked(df: DataFrame, order: Sequence[Column], within: Sequence[str] = ()) -> DataFrame:
    """Add ``rank``, the 1-based position under ``order``, per value of ``within``.

    Rows are dealt into ranges of the order and numbered inside each; one row
    per range carries how many rows come before it.  ``within`` holds no NULLs.
    """
    ranges = df.repartitionByRange(*[F.col(k) for k in within], *order).withColumn("_range", F.spark_partition_id())
    ranges = materialize(ranges)
    keys = [*within, "_range"]
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy(*keys).agg(F.count("*").alias("_n")).select(*keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    numbered = ranges.withColumn("_inside", inside).join(before, keys)
    return numbered.select(*df.columns, (F.col("_before") + F.col("_inside")).cast("int").alias("rank"))
