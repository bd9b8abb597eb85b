"""Failure rates and fleet size counted per distinct drive-day."""

from __future__ import annotations

import datetime as dt

import pytest

from diskfleet.operators import reliability as L


def _records(spark, rows):
    return spark.createDataFrame(
        rows, "date date, serial_number string, model string, failure int, capacity_bytes long")


def test_copies_count_once(spark):
    d = dt.date(2019, 1, 1)
    df = _records(spark, [(d, "A", "ST1", 1, 10), (d, "A", "ST1", 1, 10), (d, "B", "ST1", 0, 10),
                          (None, "C", "ST1", 0, 10)])
    row = L.afr_by_model(df).collect()[0]
    assert (row.drive_days, row.failures) == (2, 1)
    assert row.afr == pytest.approx(100 * 365 / 2)


def test_rolling_window_spans_thirty_days(spark):
    d0 = dt.date(2019, 1, 1)
    rows = [(d0, "A", "ST1", 1, 1), (d0 + dt.timedelta(days=29), "B", "ST1", 0, 1),
            (d0 + dt.timedelta(days=30), "C", "ST1", 0, 1)]
    out = {r.date: (r.drive_days, r.failures) for r in L.rolling_failure_rate(_records(spark, rows)).collect()}
    assert out[d0 + dt.timedelta(days=29)] == (2, 1)
    assert out[d0 + dt.timedelta(days=30)] == (2, 0)


def test_capacity_sum_does_not_overflow(spark):
    d = dt.date(2019, 1, 1)
    rows = [(d, f"S{i}", "ST1", 0, 9_000_000_000_000_000_000 // 4) for i in range(8)]
    row = L.capacity_in_service_daily(_records(spark, rows)).collect()[0]
    assert row.capacity_tb == pytest.approx(8 * 2_250_000.0)


def test_capacity_class_rounds_half_up(spark):
    df = spark.createDataFrame([(2_500_000_000_000,), (2_499_999_999_999,)], "capacity_bytes long")
    assert [r[0] for r in df.select(L.capacity_class_tb()).collect()] == [3, 2]


def test_shrunk_rate_moves_toward_brand(spark):
    d = dt.date(2019, 1, 1)
    rows = [(d + dt.timedelta(days=i), "A", "ST_big", 0, 1) for i in range(300)]
    rows += [(d, "B", "ST_small", 1, 1)]
    out = {r.model: r for r in L.shrunk_afr_by_model(_records(spark, rows)).collect()}
    small = out["ST_small"]
    assert small.afr == pytest.approx(36500.0)
    assert small.brand_afr < small.shrunk_afr < small.afr
