"""Replacements, failure bursts, the monthly balance, delivered files and failure odds."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from diskfleet.operators import odds as O
from diskfleet.operators import turnover as T


def _records(spark, rows):
    """Rows of (day of January 2020, serial, pod, failure)."""
    return spark.createDataFrame(
        [(d and dt.date(2020, 1, d), s, "ST1", f, f"data_Q1_2020/v1/{p}/x.csv") for d, s, p, f in rows],
        "date date, serial_number string, model string, failure int, source_file string")


def test_replacement_is_the_next_new_drive_of_the_pod(spark):
    df = _records(spark, [(1, "A", "p1", 0), (3, "A", "p1", 1), (3, "A", "p1", 1), (3, "B", "p1", 0), (4, "C", "p2", 0),
                          (9, "D", "p1", 0), (9, "D", "p1", 1), (None, "E", "p1", 1)])
    got = {r.serial_number: r.lag_days for r in T.drive_replacement_lag(df).collect()}
    assert got == {"A": 6, "D": None}


def test_bursts_join_failures_up_to_a_week_apart(spark):
    df = _records(spark, [(1, "A", "p1", 1), (8, "B", "p1", 1), (8, "C", "p1", 1), (16, "D", "p1", 1), (2, "E", "p2", 1)])
    got = [(r.first_failure.day, r.last_failure.day, r.drives, r.serial_numbers) for r in T.pod_failure_bursts(df).collect()]
    assert got == [(1, 8, 3, ["A", "B", "C"])]


def _likeliest(x, y):
    """Plain Newton iteration over the whole design matrix."""
    x = np.column_stack([np.ones(len(x)), x])
    at = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ at))
        information = (x * (p * (1 - p))[:, None]).T @ x
        at = at + np.linalg.solve(information, x.T @ (y - p))
    return at, np.sqrt(np.diag(np.linalg.inv(information)))


def test_odds_match_a_direct_fit(spark):
    random = np.random.default_rng(3)
    x = random.normal([30, 3, 8], [4, 1, 3], (2000, 3))
    y = (random.random(2000) < 1 / (1 + np.exp(-(x @ [0.2, 0.5, -0.1] - 9)))).astype(int)
    examples = spark.createDataFrame([(int(b), *map(float, a)) for a, b in zip(x, y)],
                                     "failed int, temperature double, age double, capacity double")
    got, want = O.fit_log_odds(examples), _likeliest(x, y)
    assert np.allclose(got[0], want[0], rtol=1e-6) and np.allclose(got[1], want[1], rtol=1e-6)


@pytest.mark.parametrize("rows", [
    [],
    [(0, 30.0, 1.0, 4.0), (0, 31.0, 2.0, 8.0)],
    [(i % 2, 30.0 + i, 1.0 + i, float(i * i)) for i in range(9)],
    [(int(i > 4), 30.0 + i, float(i * i % 5), float(i * 7 % 4)) for i in range(12)],
], ids=["empty", "one outcome", "dependent factors", "separated outcomes"])
def test_no_odds_without_a_unique_maximum(spark, rows):
    examples = spark.createDataFrame(rows, "failed int, temperature double, age double, capacity double")
    assert O.fit_log_odds(examples) is None


def test_odds_of_the_fleet(spark, sf01):
    rows = O.failure_odds_drivers_job(spark, sf01).collect()
    assert [r.term for r in rows] == ["intercept", "temperature", "age", "capacity"]
    assert all(r.std_error > 0 for r in rows)
