"""Sources and sinks: CSV reports, JDBC tables, archives, uploads, partitioned tables."""

from __future__ import annotations

import datetime as dt
import io
import os
import uuid
import zipfile

import pytest

from diskfleet.plans import lake_tables as LT
from diskfleet.schemas import DAILY_SUMMARY
from diskfleet.session import work_dir
from diskfleet.sources.lake import read_lake_lines

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _derby():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def _daily(spark, rows):
    return spark.createDataFrame(rows, DAILY_SUMMARY)


def _zip_bytes(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(zipfile.ZipInfo(name), data)
    return buf.getvalue()


HEADER = b"date,serial_number,model,capacity_bytes,failure\n"


def test_lake_paths_with_spaces_and_plus_signs(spark):
    from diskfleet.sources.day_files import read_drive_stats
    lake = _local(work_dir(spark, "lake"))
    _write(f"{lake}/data Q1 2019/pod+1/2019-01-01.csv", HEADER + b"2019-01-01,A,ST1,1,1\n")
    _write(f"{lake}/data Q1 2019/pod 2/2019-01-02.csv", b"model,failure,date\nCT1,0,2019-01-02\n")
    got = sorted(tuple(r) for r in read_drive_stats(spark, lake).collect())
    assert got == [(dt.date(2019, 1, 1), "ST1", 1), (dt.date(2019, 1, 2), "CT1", 0)]


def test_quarter_overwrite_leaves_other_quarters(spark):
    path = work_dir(spark, "by_quarter")
    d = dt.date
    recs = spark.createDataFrame([(d(2019, 12, 31), "A", 1), (d(2020, 1, 1), "B", 0)],
                                 "date date, model string, failure int")
    LT.store_quarterly_report(LT.daily_report_by_quarter(recs), path)
    changed = spark.createDataFrame([(d(2019, 12, 31), "A", 5), (d(2020, 1, 1), "B", 1)],
                                    "date date, model string, failure int")
    LT.recompute_quarter(changed, path, "Q1_2020")
    out = {r.date: r.failure for r in LT.read_quarterly_report(spark, path).collect()}
    assert out == {d(2019, 12, 31): 1, d(2020, 1, 1): 1}


FIVE_TYPES = "a bigint, b double, c string, d date, e timestamp"


def _five_types(spark):
    return spark.createDataFrame(
        [(1, 2.5, "x", dt.date(2019, 1, 1), dt.datetime(2019, 1, 1, 12, 30, 0)),
         (9_000_000_000, -0.125, "y, z", dt.date(2020, 2, 29), dt.datetime(2020, 2, 29, 0, 0, 1)),
         (3, 1e-3, "", dt.date(1999, 12, 31), dt.datetime(1999, 12, 31, 23, 59, 59))], FIVE_TYPES)


def test_hadoop_names_of_object_stores_are_understood(monkeypatch):
    from diskfleet.sources import filesystems

    asked = []
    named = staticmethod(lambda uri: (asked.append(uri), uri.split("://")[1]))
    monkeypatch.setattr(filesystems.pafs, "FileSystem", type("Named", (), {"from_uri": named}))
    assert filesystems.resolve("s3a://bucket/lake/day.csv")[1] == "bucket/lake/day.csv"
    assert asked == ["s3://bucket"]
