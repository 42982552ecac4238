"""Messages made from known templates return to them."""

from __future__ import annotations

import datetime as dt

from tierscope.operators.templates import log_templates

NAMES = [f"user{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(60)]


def found(spark, messages, **options):
    rows = [(m, dt.datetime(2024, 10, 1, 0, 0, k % 60)) for k, m in enumerate(messages)]
    return {r["template"]: r["messages"] for r in log_templates(spark.createDataFrame(rows, "message string, ts timestamp"), **options).collect()}


def test_values_and_names_are_blanked_out(spark):
    # Messages made up for the test.
    messages = [f"login of {name} failed" for name in NAMES] + ["login of user7 failed", "login  of\tx1\nfailed "]
    messages += [f"read {k} bytes from disk-{k % 7}" for k in range(90)] + ["", " \n", "started", "stopped"] + NAMES
    messages += [f"mode {name} set" for name in NAMES[:20]]  # too few to be names
    assert found(spark, messages) == {"login of <*> failed": 62, "read <*> bytes from <*>": 90, "": 2, "started": 1, "stopped": 1} | dict.fromkeys(NAMES, 1) | {f"mode {n} set": 1 for n in NAMES[:20]}


def test_names_in_two_places_share_one_template(spark):
    pairs = [f"copy {a} to {b} done" for a in NAMES[:12] for b in NAMES[:12]]
    assert found(spark, pairs, names=10) == {"copy <*> to <*> done": 144}


def test_at_most_half_of_the_places_hold_names(spark):
    # Both places could hold names, but only one of two may; the one with more words does.
    pairs = [f"{a} {b}" for a in NAMES[:12] for b in NAMES[:15]]
    assert found(spark, pairs, names=10) == {f"{a} <*>": 15 for a in NAMES[:12]}


def test_first_and_last_time(spark):
    rows = [("a 1", dt.datetime(2024, 10, 2)), ("a 2", dt.datetime(2024, 10, 1)), ("a 3", dt.datetime(2024, 10, 3))]
    row = log_templates(spark.createDataFrame(rows, "message string, ts timestamp")).collect()
    assert [tuple(r) for r in row] == [("a <*>", 3, dt.datetime(2024, 10, 1), dt.datetime(2024, 10, 3))]
