"""Reading raw day-file lines with header binding and strict value parsing."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from diskfleet.functions.paths import base_name, is_day_file
from diskfleet.plans import incremental as INC
from diskfleet.sources import day_files as D

HEADER = "date,serial_number,model,capacity_bytes,failure"


def _lines(spark, files):
    rows = [(path, i + 1, text) for path, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def test_path_checks_take_time_by_length_alone(spark):
    folder = "x" * 300_000
    paths = {"a.csv": True, "q/.a.csv": False, "__MACOSX/a.csv": False, "q/__MACOSX/a.csv": False, "q__MACOSX/a.csv": True, "q/a.csv/": False,
             "q/a.CSV": False, f"{folder}/a.csv": True, f"{folder}/.a.csv": False}
    started = time.monotonic()
    found = spark.createDataFrame([(path,) for path in paths], "path string").select("path", is_day_file("path").alias("is_day_file"), base_name("path").alias("name")).collect()
    assert time.monotonic() - started < 15
    assert {r.path: r.is_day_file for r in found} == paths
    assert all(r.name == r.path.split("/")[-1] for r in found)


def test_lake_reads_long_headers_and_names_rejected_files(spark, tmp_path, caplog):
    wide = ",".join([HEADER, *(f"smart_{i}_note_{'x' * 40}" for i in range(2000))])
    assert len(wide) > 1 << 16
    (tmp_path / "wide.csv").write_text(f'{wide}\n2020-07-01,S1,"WDC, X",100,1{"," * 2000}\n')
    (tmp_path / "short.csv").write_text("date,serial_number,model\n2020-07-01,S2,CT1\n")
    rows = D.read_lake_records(spark, str(tmp_path)).collect()
    assert [(r.path, r.model, r.failure) for r in rows] == [("wide.csv", "WDC, X", 1)]
    listed = spark.read.parquet(caplog.records[-1].args[0]).collect()
    assert [(r.path, r.missing) for r in listed] == [("short.csv", ["failure"])]


def test_edge_lines(spark):
    files = {
        "q/a/2020-07-01.csv": ["﻿" + HEADER + "\r", '2020-07-01,S1,"WDC, X",100,1\r', "",
                               HEADER, " 2020-07-01,S2, ST1,oops,1.0", "2020-07-01,S3,ST1", "bad,S4,,-5,+1",
                               '2020-02-30,S5,"say ""hi""",7,0'],
        "q/b/2020-07-01.csv": ["model,failure,date,datacenter,serial_number", "CT1,0,2020-07-01,dc1,S6"],
        "q/c/2020-07-01.csv": ["date,serial_number,model", "2020-07-01,S7,CT1"],
        "q/notes.txt": ["date,model,failure", "2020-07-01,CT1,1"],
        "__MACOSX/q/._x.csv": [HEADER, "2020-07-01,S8,CT1,1,1"],
        "q/.hidden.csv": [HEADER, "2020-07-01,S9,CT1,1,1"],
    }
    out = {(r.path, r.line_no): r for r in D.parse_day_files(_lines(spark, files)).collect()}
    assert sorted(k[1] for k in out if k[0] == "q/a/2020-07-01.csv") == [2, 5, 6, 7, 8]
    a2 = out[("q/a/2020-07-01.csv", 2)]
    assert (a2.date, a2.model, a2.capacity_bytes, a2.failure) == (dt.date(2020, 7, 1), "WDC, X", 100, 1)
    a5 = out[("q/a/2020-07-01.csv", 5)]
    assert (a5.date, a5.model, a5.capacity_bytes, a5.failure) == (None, " ST1", None, None)
    a6 = out[("q/a/2020-07-01.csv", 6)]
    assert (a6.model, a6.capacity_bytes, a6.failure) == ("ST1", None, None)
    a7 = out[("q/a/2020-07-01.csv", 7)]
    assert (a7.date, a7.model, a7.capacity_bytes, a7.failure) == (None, None, -5, 1)
    a8 = out[("q/a/2020-07-01.csv", 8)]
    assert (a8.date, a8.model) == (None, 'say "hi"')
    b = out[("q/b/2020-07-01.csv", 2)]
    assert (b.serial_number, b.model, b.failure, b.datacenter) == ("S6", "CT1", 0, "dc1")
    assert not any(k[0] in ("q/c/2020-07-01.csv", "q/notes.txt", "__MACOSX/q/._x.csv", "q/.hidden.csv")
                   for k in out)
    bad = {(r.path, r.line_no, r.reason, r.column_name)
           for r in D.quarantine_day_files(_lines(spark, files)).collect()}
    assert ("q/c/2020-07-01.csv", None, "missing_column", "failure") in bad
    assert ("q/a/2020-07-01.csv", 5, "bad_value", "date") in bad
    assert ("q/a/2020-07-01.csv", 5, "bad_value", "failure") in bad
    assert ("q/a/2020-07-01.csv", 5, "bad_value", "capacity_bytes") in bad
    assert ("q/a/2020-07-01.csv", 6, "bad_value", "failure") not in bad
    variants = {r.header: (r.files, r.missing) for r in D.header_variants(_lines(spark, files)).collect()}
    assert variants[HEADER] == (1, [])
    assert variants["date,serial_number,model"] == (1, ["failure"])


def test_a_delivery_loaded_twice_counts_once(spark, sf001):
    from diskfleet.session import work_dir
    from diskfleet.sources.tables import drive_days, read_table
    root, lines, known = work_dir(spark, "loads"), read_table(spark, sf001, "raw_lines"), drive_days(spark, sf001)
    load = lambda delivery: INC.incremental_drop_load(lines, known, f"{root}/records", f"{root}/rejects", delivery).collect()
    first = load("a")
    records = spark.read.parquet(f"{root}/records").count()
    assert first and load("a") == first and spark.read.parquet(f"{root}/records").count() == records
    assert load("b") == first and spark.read.parquet(f"{root}/records").count() == 2 * records
