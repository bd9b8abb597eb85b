"""Per-drive histories, survival fits and SMART views."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from diskfleet.operators import lifetimes as LT
from diskfleet.operators import smart as SM


def test_exact_ranks_against_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g in range(6):
        n = int(rng.integers(1, 60))
        rows += [(f"g{g}", int(v)) for v in rng.integers(0, 15, n)]
    rows += [("g_null", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: (r.n, r.p50, r.p95) for r in
           SM.exact_rank_values(df, ["g"], "v", {"p50": (1, 2), "p95": (95, 100)}).collect()}
    for g in {r[0] for r in rows if r[1] is not None}:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vals)
        want = (n, vals[-(-n // 2) - 1], vals[-(-95 * n // 100) - 1])
        assert got[g] == want
    assert "g_null" not in got


def test_weibull_fit_maximizes_likelihood():
    rng = np.random.default_rng(3)
    t = np.ceil(rng.weibull(1.6, 400) * 300)
    censor = rng.uniform(50, 700, 400)
    event = t <= censor
    t = np.where(event, t, np.ceil(censor))
    w = np.ones_like(t)
    k, lam = LT.fit_censored_weibull(t, event, w)
    best = LT.weibull_log_likelihood(t, event, w, k, lam)
    for dk in (0.97, 1.03):
        for dl in (0.97, 1.03):
            assert LT.weibull_log_likelihood(t, event, w, k * dk, lam * dl) < best
    assert 1.2 < k < 2.0


def test_weibull_job_counts(spark, sf01):
    out = LT.weibull_lifetime_fit_by_brand_job(spark, sf01).collect()
    assert out and all(r.events > 0 and r.shape > 0 and r.scale > 0 for r in out)


def test_lifetime_model_prefers_non_null(spark):
    d = dt.date
    ts = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame(
        [("A", d(2019, 1, 1), "X1", 0, ts), ("A", d(2019, 1, 3), None, 1, ts),
         ("A", d(2019, 1, 3), None, 1, ts), ("B", None, None, None, ts)],
        "serial_number string, date date, model string, failure int, loaded_at timestamp")
    out = {r.serial_number: r for r in LT.drive_lifetimes(df).collect()}
    assert out["A"].model == "X1" and out["A"].days_reported == 2 and out["A"].failed
    assert out["A"].failure_date == d(2019, 1, 3)
    assert out["B"].first_date is None and out["B"].days_reported == 0 and out["B"].failed is False


def test_lifetimes_without_a_finite_fit_are_null(spark):
    rows = [("HGST", 10, True), ("HGST", 10, True), ("HGST", 4, False), ("Other", 10, True), ("Other", 11, False)]
    fits = {r.brand: r for r in LT.weibull_fit_from_durations(
        spark.createDataFrame(rows, "brand string, duration int, event boolean")).collect()}
    assert (fits["HGST"].drives, fits["HGST"].events, fits["HGST"].shape, fits["HGST"].scale) == (3, 2, None, None)
    assert fits["Other"].shape > 1 and fits["Other"].scale > 10
