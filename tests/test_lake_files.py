"""Lakes and archives of many files, and files that several tasks read."""

from __future__ import annotations

import io
import os
import random
import tracemalloc
import zipfile

import pandas as pd
import pytest

from diskfleet.session import work_dir
from diskfleet.sources import lake


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(data)


def test_the_driver_keeps_no_list_of_files(spark, monkeypatch):
    root = work_dir(spark, "lake").removeprefix("file:")
    for name in ("2019-01-01.csv", "a/2019-01-02.csv", "a/b/c/d/2019-01-03.csv", "a/b/_temporary/2019-01-04.csv", "a/.x/2019-01-05.csv", "a/2020-01-01.csv"):
        _write(f"{root}/{name}", b"date,model,failure\n2019-01-01,ST1,0\n")
    monkeypatch.setattr(lake, "LISTED_TOGETHER", 2)
    files = lake.lake_day_files(spark, root, "2019-01-0[1-5].c{sv,sw}")
    assert "InMemoryFileIndex" not in files._jdf.queryExecution().toString() and files.inputFiles() == []
    assert sorted(r.key for r in files.collect()) == ["2019-01-01.csv", "a/2019-01-02.csv", "a/b/c/d/2019-01-03.csv"]
    assert lake.list_all_files(spark, root).count() == 6
    assert lake.list_all_files(spark, root + "-absent").count() == 0
    lines = lake.read_lake_lines(spark, root)
    assert lines.count() == 8 and lines.inputFiles() == []
