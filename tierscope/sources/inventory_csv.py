"""File inventories as CSV: writing and typed reading.

The crawler writes UTF-8 CSV with a header, a chosen field order and minimal
quoting (a field is quoted only when it holds a comma, quote or line break;
quotes are doubled).  Readers resolve columns by header name, so reordered or
missing columns are fine, and turn unparseable times and sizes into NULL.
Multi-line records cannot be split, so each CSV file is read by one task;
convert once to Parquet and analyse the copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INVENTORY_FIELDS = ("path", "access_time", "modify_time", "change_time", "size", "file_type", "error")
TIME_FIELDS = ("access_time", "modify_time", "change_time")
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_inventory_csv(inv: DataFrame, path: str, fields=INVENTORY_FIELDS, mode: str = "errorifexists") -> None:
    """Write the inventory as CSV in ``fields`` order; an unknown field is blank.

    Refuses to overwrite an existing output unless ``mode`` says otherwise.
    """
    cols = []
    for f in fields:
        if f in inv.columns:
            c = F.col(f)
            if f in TIME_FIELDS:
                c = F.date_format(c, TIME_FORMAT)
            cols.append(c.cast("string").alias(f))
        else:
            cols.append(F.lit(None).cast("string").alias(f))
    (
        inv.select(*cols)
        .write.mode(mode)
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"})
        .option("quoteAll", "false")
        .option("emptyValue", "")
        .csv(path)
    )


def read_inventory_csv(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Typed inventory rows from CSV, columns matched by header name."""
    raw = spark.read.options(**CSV_OPTIONS).csv(path)
    wanted = list(columns or INVENTORY_FIELDS)
    out = []
    for f in wanted:
        c = F.col(f"`{f}`") if f in raw.columns else F.lit(None).cast("string")
        c = F.when(c != F.lit(""), c)
        if f in TIME_FIELDS:
            c = c.try_cast("timestamp_ntz")
        elif f == "size":
            c = c.try_cast("bigint")
        out.append(c.alias(f))
    return raw.select(*out)
