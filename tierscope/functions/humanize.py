"""Readable byte sizes, counts and percentages as native Spark expressions.

Sizes step by 1024.  The three report dialects differ only in decimals, unit
names and spacing:

* ``v1``: one decimal, a space, units '', K, M, G, T, P, E, Z then 'B' ('1.5 KB');
* ``v2``: two decimals, a space, units bytes, KB, MB, GB, TB, PB ('1.50 KB');
* ``v3``: as v1 without the space ('1.5KB').

Rounding goes through ``format_number`` with a decimal pattern, which rounds the
exact binary value half-to-even, like Python's ``format`` (1.25 -> '1.2').
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SizeDialect:
    units: tuple[str, ...]
    decimals: int
    separator: str
    suffix: str
    # Past the last unit: v1/v3 switch to an extra unit, v2 keeps dividing no further.
    overflow_unit: str | None


# Unit ladders of the three report generations.
V1 = SizeDialect(("", "K", "M", "G", "T", "P", "E", "Z"), 1, " ", "B", "Y")
V2 = SizeDialect(("bytes", "KB", "MB", "GB", "TB", "PB"), 2, " ", "", None)
V3 = SizeDialect(("", "K", "M", "G", "T", "P", "E", "Z"), 1, "", "B", "Y")

DIALECTS = {"v1": V1, "v2": V2, "v3": V3}


def _pattern(decimals: int) -> str:
    return "0." + "0" * decimals if decimals else "0"


def _fmt(value: Column, pattern: str) -> Column:
    """SQL ``format_number`` with a decimal-format pattern (the Python API only
    takes a number of decimals, which would add grouping separators)."""
    return F.call_function("format_number", value, F.lit(pattern))


def human_size(size: Column | str, dialect: str = "v1") -> Column:
    """Render a byte count; NULL stays NULL."""
    d = DIALECTS[dialect]
    v = (F.col(size) if isinstance(size, str) else size).cast("double")
    magnitude = F.abs(v)
    labels = list(d.units)
    if d.overflow_unit is not None:
        labels.append(d.overflow_unit)
    last = len(labels) - 1
    unit_index = F.lit(last)
    for k in range(last - 1, -1, -1):
        unit_index = F.when(magnitude < F.lit(float(1024 ** (k + 1))), F.lit(k)).otherwise(unit_index)
    scaled = v / F.pow(F.lit(1024.0), unit_index)
    unit = F.element_at(F.array(*[F.lit(u + d.suffix) for u in labels]), unit_index + 1)
    return F.when(v.isNotNull(), F.concat(_fmt(scaled, _pattern(d.decimals)), F.lit(d.separator), unit))


def human_count(n: Column | str) -> Column:
    """Thousands separators: 1234567 -> '1,234,567'."""
    c = F.col(n) if isinstance(n, str) else n
    return _fmt(c.cast("bigint"), "#,##0")


def human_percent(p: Column | str, decimals: int = 2) -> Column:
    """Two decimals and a percent sign: 12.345 -> '12.35%' (half-even on exact ties)."""
    c = F.col(p) if isinstance(p, str) else p
    return F.concat(_fmt(c.cast("double"), _pattern(decimals)), F.lit("%"))


def humanize_columns(df, size_columns=(), count_columns=(), percent_columns=(), dialect: str = "v1"):
    """Replace the named columns of a small report table by their text form."""
    out = df
    for c in size_columns:
        out = out.withColumn(c, human_size(c, dialect))
    for c in count_columns:
        out = out.withColumn(c, human_count(c))
    for c in percent_columns:
        out = out.withColumn(c, human_percent(c))
    return out
