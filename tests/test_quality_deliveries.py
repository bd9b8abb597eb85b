"""Delivery quality, serving-table maintenance and archive listing checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from diskfleet.operators import quality as Q
from diskfleet.session import work_dir
from diskfleet.sinks.tables import replace_table


def test_dedupe_resolves_exact_copies_and_later_loads(spark):
    d, t1, t2 = dt.date(2019, 1, 1), dt.datetime(2019, 1, 2), dt.datetime(2019, 2, 1)
    rows = [(d, "A", "X", 0, t1), (d, "A", "X", 0, t1), (d, "A", "X", 1, t2), (None, "A", "X", 0, t1),
            (None, "A", "Y", 0, t2)]
    df = spark.createDataFrame(rows, "date date, serial_number string, model string, failure int, "
                                     "loaded_at timestamp")
    for c in Q.RECORD_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    out = {(r.date, r.serial_number): (r.failure, r.model) for r in Q.dedupe_drive_days(df).collect()}
    assert out == {(d, "A"): (1, "X"), (None, "A"): (0, "Y")}


def test_merge_prefers_fresh_and_keeps_latest_served(spark):
    d1, d2, d3 = dt.date(2019, 1, 1), dt.date(2019, 1, 2), dt.date(2019, 1, 3)
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    served = spark.createDataFrame(
        [(d1, 5, 1, t1), (d1, 6, 1, t2), (d2, 7, None, t2), (d2, 7, 2, t2), (None, 1, 1, t1)],
        "date date, count long, failure long, loaded_at timestamp")
    fresh = spark.createDataFrame([(d1, 9, 0), (d3, 3, None)], "date date, count long, failure long")
    out = {r.date: (r["count"], r.failure) for r in Q.merge_daily_serving(served, fresh).collect()}
    assert out == {d1: (9, 0), d2: (7, 2), d3: (3, None), None: (1, 1)}


def test_replace_table_reads_and_overwrites_same_path(spark):
    path = work_dir(spark, "serving")
    spark.createDataFrame([(1,), (1,), (2,)], "x int").write.parquet(path)
    out = replace_table(spark.read.parquet(path).distinct(), path)
    assert sorted(r.x for r in out.collect()) == [1, 2]
