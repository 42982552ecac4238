"""Reading request logs exported as (optionally compressed) CSV.

The schema is declared, never inferred; times are ISO-8601 instants.  A
filter on operation or host is applied right after the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUEST_SCHEMA = (
    "request_id bigint, run_id string, client_id string, thread int, op string, host string, object_key string, "
    "objects int, bytes bigint, start_time timestamp, first_byte_time timestamp, end_time timestamp, error string"
)
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_request_log(spark: SparkSession, path: str, op: str | None = None, host: str | None = None) -> DataFrame:
    df = (
        spark.read.schema(REQUEST_SCHEMA)
        .option("header", "true")
        .option("timestampFormat", ISO_MICROS)
        .option("mode", "FAILFAST")
        .option("escape", '"')  # a quote inside a quoted text is doubled; a backslash is itself
        .option("multiLine", "true")
        .csv(path)
    )
    if op is not None:
        df = df.where(F.col("op") == F.lit(op))
    if host is not None:
        df = df.where(F.col("host") == F.lit(host))
    return df

