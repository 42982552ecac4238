"""What came before a row, for keys that can hold a large share of all rows.

A window over one key runs in one task.  Here the rows of a key are cut into
pieces of their order column, each piece is a window of its own, and one summary
row per piece carries what earlier pieces hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.time import floor_div
from tierscope.operators.quantiles import join_on


def with_largest_before(rows: DataFrame, keys: Sequence[str], order: str, values: dict[str, Column], piece: int, itself: bool = True) -> DataFrame:
    """Add, per value, its largest at or before each row (or only before it, without ``itself``).

    ``order`` names a whole-number column; rows that are equal in it count as
    simultaneous.  A value that is a struct which begins with ``order`` gives
    the latest one.  NULL values don't count; NULL keys are a key.  ``piece`` is how much
    of ``order`` one window may span.
    """
    keys = list(keys)
    cut = rows.select("*", floor_div(F.col(order), piece).alias("_piece"), *[v.alias(f"_v_{name}") for name, v in values.items()])
    inside = Window.partitionBy(*keys, "_piece").orderBy(order).rangeBetween(Window.unboundedPreceding, 0 if itself else -1)
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = cut.groupBy(*keys, "_piece").agg(*[F.max(f"_v_{name}").alias(f"_v_{name}") for name in values])
    carried = pieces.select(*keys, "_piece", *[F.max(f"_v_{name}").over(earlier).alias(f"_c_{name}") for name in values])
    own = cut.select(*rows.columns, "_piece", *[F.max(f"_v_{name}").over(inside).alias(f"_o_{name}") for name in values])
    found = join_on(own, carried, [*keys, "_piece"])
    return found.select(*rows.columns, *[F.greatest(f"_o_{name}", f"_c_{name}").alias(name) for name in values])


def running_sums(rows: DataFrame, order: str, values: Sequence[str], piece: int) -> DataFrame:
    """Replace each value by its sum over all rows up to this one, over a table with one row per ``order``."""
    cut = rows.withColumn("_piece", floor_div(F.col(order), piece))
    inside = Window.partitionBy("_piece").orderBy(order)
    # One row per piece: the only window that sees the whole table.
    earlier = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = cut.groupBy("_piece").agg(*[F.sum(v).alias(v) for v in values])
    carried = pieces.select("_piece", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_c_{v}") for v in values])
    own = cut.select(order, "_piece", *[F.sum(v).over(inside).alias(v) for v in values])
    return own.join(carried, "_piece").select(order, *[(F.col(v) + F.col(f"_c_{v}")).alias(v) for v in values])
