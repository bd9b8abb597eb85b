"""Inferred column types against SQL and on hand-written files."""

from __future__ import annotations

import os

import pytest

from diskfleet.session import work_dir
from diskfleet.sources import inference


# Made-up files with malformed, overflowing, empty and shifted values.
FILES = {
    "a/2020-01-01.csv": "\ufeffday,small,large,huge,ratio,text\r\n2020-01-01,1,3000000000,99999999999999999999,1.5,x\r\n\r\nday,small,large,huge,ratio,text\r\n,-7,,5,2,\" \"\r\n",
    "a/2020-01-02.csv": 'large,day,"small",bad_day,none\n12,2020-02-29,2147483647,2020-02-30\n-3,2020-03-01,,2020-02-01,\n',
    "b/2020-01-03.csv": "only,day\n",
}


def _lake(spark):
    root = work_dir(spark, "inferred-lake")
    for name, text in FILES.items():
        path = os.path.join(root.removeprefix("file:"), name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write(text)
    return root


def test_types_merge_over_files_with_other_columns(spark):
    lines = [(path, i + 1, line) for path, text in FILES.items() for i, line in enumerate(text.split("\n"))]
    found = inference.infer_types(spark.createDataFrame(lines, "path string, line_no int, line string"))
    assert {tuple(r) for r in found.collect()} == {
        ("day", "DATE", 3, 1), ("small", "INT", 3, 1), ("large", "BIGINT", 3, 1), ("huge", "DOUBLE", 2, 0), ("ratio", "DOUBLE", 2, 0),
        ("text", "STRING", 2, 0), ("bad_day", "STRING", 2, 0), ("none", "STRING", 0, 2), ("only", "STRING", 0, 0)}


def test_lake_is_read_with_inferred_types(spark):
    found = inference.read_inferred(spark, _lake(spark))
    assert dict(found.dtypes) == {"path": "string", "bad_day": "string", "day": "date", "huge": "double", "large": "bigint",
                                  "none": "string", "only": "string", "ratio": "double", "small": "int", "text": "string"}
    assert {(r.path, str(r.day), r.small, r.large, r.text) for r in found.collect()} == {
        ("a/2020-01-01.csv", "2020-01-01", 1, 3_000_000_000, "x"), ("a/2020-01-01.csv", "None", -7, None, " "),
        ("a/2020-01-02.csv", "2020-02-29", 2**31 - 1, 12, None), ("a/2020-01-02.csv", "2020-03-01", None, -3, None)}


def test_one_header_for_all_files_is_read_with_spark_types(spark):
    from diskfleet.sources.lake import read_csv
    root = work_dir(spark, "plain-csv")
    spark.createDataFrame([("2019-01-01", "ST1", 1), ("2019-01-02", None, 0)], "date string, model string, failure int").write.option("header", True).csv(root)
    found = read_csv(spark, root)
    assert dict(found.dtypes) == {"date": "date", "model": "string", "failure": "int"} and found.count() == 2
    assert dict(read_csv(spark, root, "date string, model string, failure long").dtypes)["failure"] == "bigint"
