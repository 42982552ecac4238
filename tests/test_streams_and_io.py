"""Streams equal their batch form and resume from a checkpoint; inventory
CSV and Parquet round trips keep awkward paths exactly."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from tests.compare import rows_of_spark
from tierscope.sources import inventory_csv
from tierscope.sources.tables import read_table, table_path


def _copy_table(folder: str, name: str, dest_dir: str, part: str) -> None:
    os.makedirs(dest_dir, exist_ok=True)
    shutil.copy(table_path(folder, name), os.path.join(dest_dir, part))


def test_inventory_csv_round_trip_keeps_odd_paths(spark):
    work = tempfile.mkdtemp(prefix="csv-")
    t = dt.datetime(2024, 1, 2, 3, 4, 5)
    # Made-up paths chosen to stress CSV quoting.
    rows = [
        ('/mnt/a,b/"quoted" name.txt', t, t, t, 1, "file", None),
        ("/mnt/line\nbreak.txt", t, t, t, 2, "file", None),
        ("/mnt/trailing  ", t, t, t, 3, "file", None),
        ("/mnt/tab\there/ü.dat", None, None, None, None, None, "Permission denied"),
    ]
    df = spark.createDataFrame(rows, "path string, access_time timestamp_ntz, modify_time timestamp_ntz, change_time timestamp_ntz, size bigint, file_type string, error string")
    inventory_csv.write_inventory_csv(df, f"{work}/inv", ("error", "size", "path", "change_time", "access_time", "modify_time", "file_type"))
    back = inventory_csv.read_inventory_csv(spark, f"{work}/inv")
    assert rows_of_spark(back) == rows_of_spark(df)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from tierscope.operators import reports as R

    inv = read_table(spark, sf001, "file_listing")
    a = rows_of_spark(R.top_dirs_by_depth(inv))
    b = rows_of_spark(R.top_dirs_by_depth(inv.repartition(7)))
    assert a == b
    s1 = rows_of_spark(R.sample_rows(inv, 50, 1))
    s2 = rows_of_spark(R.sample_rows(inv.repartition(5), 50, 1))
    assert s1 == s2 and len(s1) == 50


# Per minute and source: counts and UTF-8 bytes over on-time records and over all records.
LOG_WINDOW_BOUNDS_SQL = r"""
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS w, namespace, pod, container,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) <= 30000000) AS on_time_records,
  count(*) AS all_records,
  coalesce(sum(octet_length(encode(message))) FILTER (WHERE epoch_us(ingested_at) - epoch_us(ts) <= 30000000), 0) AS on_time_bytes,
  sum(octet_length(encode(message))) AS all_bytes
FROM log_records GROUP BY ALL"""
