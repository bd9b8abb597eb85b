"""The daily and yearly reports and the summaries built from the same grain."""

from __future__ import annotations

import datetime as dt

import pytest
from diskfleet.operators import reports as R
from diskfleet.schemas import DRIVE_RECORD


def edge_records(spark):
    """Small hand-made records covering null dates, null models and sums, copies,
    lower-case and padded models, and a failure value of 2."""
    d = dt.date
    rows = [
        (d(2019, 1, 1), "CT250X", 0), (d(2019, 1, 1), "DELLBOSS X1", 1),
        (d(2019, 1, 1), "HGST H400", 0), (d(2019, 1, 1), "ST4000X", 1),
        (d(2019, 1, 1), "ST4000X", 1), (d(2019, 1, 2), "Seagate SSD X", 1),
        (d(2019, 1, 2), "TOSHIBA T14", 0), (d(2019, 1, 2), "st4000x", 1),
        (d(2019, 1, 2), " ST4000X", 1), (d(2019, 12, 31), None, 1),
        (d(2020, 1, 1), "WDC W16", None), (d(2020, 2, 29), "WD Blue X", 0),
        (d(2020, 2, 29), "Hitachi H2", 2), (None, "STEC S1", 1),
    ]
    return spark.createDataFrame(rows, "date date, model string, failure int")


def test_daily_summary_edge_cases(spark):
    out = [tuple(r) for r in R.daily_summary(edge_records(spark)).collect()]
    d = dt.date
    assert out == [(None, 1, 1), (d(2019, 1, 1), 5, 3), (d(2019, 1, 2), 4, 3),
                   (d(2019, 12, 31), 0, 1), (d(2020, 1, 1), 1, None), (d(2020, 2, 29), 2, 2)]


def test_yearly_brand_failures_edge_cases(spark):
    out = [tuple(r) for r in R.yearly_brand_failures(edge_records(spark)).collect()]
    assert out == [(None, "Seagate", 1), (2019, "Crucial", 0), (2019, "Dell BOSS", 1),
                   (2019, "HGST", 0), (2019, "Other", 3), (2019, "Seagate", 3),
                   (2019, "Toshiba", 0), (2020, "Other", 2), (2020, "Western Digital", None)]


def test_report_schemas(spark):
    df = edge_records(spark)
    assert R.daily_summary(df).schema.simpleString() == "struct<date:date,count:bigint,failure:bigint>"
    assert R.yearly_brand_failures(df).schema.simpleString() == "struct<year:int,brand:string,failure:bigint>"


def test_brand_grain_sums_to_both_reports(spark, sf01):
    df = R.project_drive_columns(spark.read.parquet(f"{sf01}/drive_days.parquet"))
    grain = R.daily_brand_summary(df)
    assert R.daily_from_brand_grain(grain).collect() == R.daily_summary(df).collect()
    assert R.yearly_from_brand_grain(grain).collect() == R.yearly_brand_failures(df).collect()


def test_empty_input_keeps_schema(spark):
    empty = spark.createDataFrame([], DRIVE_RECORD)
    assert R.daily_summary(empty).count() == 0
    assert R.yearly_brand_failures(empty).columns == ["year", "brand", "failure"]


def test_sorted_order(spark, sf01):
    rows = R.daily_summary_job(spark, sf01).collect()
    dates = [r["date"] for r in rows]
    nulls = [d for d in dates if d is None]
    assert dates[:len(nulls)] == nulls
    assert dates[len(nulls):] == sorted(d for d in dates if d is not None)


def test_inconsistent_reports_raise(spark):
    check = spark.createDataFrame([(1, 2, 3, False)],
                                  "records long, daily_failures long, yearly_failures long, consistent boolean")
    with pytest.raises(R.InconsistentReports):
        R.assert_consistent(check)
    R.assert_consistent(R.report_consistency(edge_records(spark)))


def test_rollup_levels(spark):
    df = spark.createDataFrame([(None, "CT1", 1), ("a", "CT1", None), ("a", "X", 0)],
                               "datacenter string, model string, failure int")
    rows = {(r.level, r.datacenter, r.brand): (r.records, r.failures)
            for r in R.datacenter_brand_rollup(df).collect()}
    assert rows[("detail", None, "Crucial")] == (1, 1)
    assert rows[("datacenter", None, None)] == (1, 1)
    assert rows[("datacenter", "a", None)] == (2, 0)
    assert rows[("total", None, None)] == (3, 1)
    assert len(rows) == 6


def test_yearly_report_is_sorted_by_year_then_brand(spark):
    day = lambda year: dt.date(year, 1, 1)
    rows = [(day(2020), "WDC", 1), (None, "ST1", 1), (day(2019), "WDC", 0), (day(2020), "CT1", 1), (day(2018), "ST1", 1), (day(2019), "HGST", 1)]
    report = R.yearly_brand_failures(spark.createDataFrame(rows, "date date, model string, failure int").repartition(5)).collect()
    assert [(r.year, r.brand) for r in report] == [(None, "Seagate"), (2018, "Seagate"), (2019, "HGST"), (2019, "Western Digital"),
                                                   (2020, "Crucial"), (2020, "Western Digital")]
