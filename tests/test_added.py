"""Vault and pod rollup, AFR confidence bounds and expected failures."""

from __future__ import annotations

import numpy as np
import pytest

from diskfleet.operators import lifetimes as LT
from diskfleet.operators import reliability as L
from diskfleet.operators import reports as R


def test_poisson_bounds_close_to_exact(spark):
    ks = [0, 1, 2, 5, 9, 10, 20, 100]
    df = spark.createDataFrame([(k,) for k in ks], "k long")
    lo, hi = L.poisson_bounds(df["k"])
    got = {r.k: (r.lo, r.hi) for r in df.select("k", lo.alias("lo"), hi.alias("hi")).collect()}
    for k in ks:
        el, eh = L.exact_poisson_bounds(k)
        assert got[k][0] == pytest.approx(el, rel=0.002, abs=1e-9)
        assert got[k][1] == pytest.approx(eh, rel=0.002)


def test_expected_failures_against_direct_sum(spark, sf01):
    records = spark.read.parquet(f"{sf01}/drive_days.parquet")
    fits = {r.brand: (r.shape, r.scale) for r in LT.weibull_lifetime_fit_by_brand(records).collect()}
    drives = LT.drive_durations(records).collect()
    newest = max(r.last_date for r in drives)
    running = [r for r in drives if not r.event and (newest - r.last_date).days <= 30 and r.brand in fits]
    got = {r.brand: r for r in LT.expected_failures_next_period(records, 91).collect()}
    for brand, (k, lam) in fits.items():
        ages = np.array([r.duration for r in running if r.brand == brand], dtype=float)
        want = float(np.sum(1 - np.exp((ages / lam) ** k - ((ages + 91) / lam) ** k)))
        assert got[brand].drives_in_service == len(ages)
        assert got[brand].expected_failures == pytest.approx(want, rel=1e-9)


def test_vault_pod_rollup_handles_odd_paths(spark):
    rows = [("data_Q1_2019/v1/p1/2019-01-01.csv", "A", 1), ("data_Q1_2019/v1/p1/2019-01-02.csv", "A", 0),
            ("data_Q1_2019/notes.csv", "B", None), ("flat.csv", "C", 1)]
    df = spark.createDataFrame(rows, "source_file string, serial_number string, failure int")
    got = {(r.vault, r.pod): (r.records, r.drives, r.failures) for r in R.vault_pod_rollup(df).collect()}
    assert got == {("v1", "p1"): (2, 1, 1), (None, None): (2, 2, 1)}


def test_datacenter_month_keeps_missing_datacenter(spark):
    import datetime as dt
    d = dt.date(2020, 1, 5)
    rows = [(d, "A", None, 1), (d, "A", None, 1), (d, "B", "dc1", 0), (None, "C", "dc1", 1)]
    df = spark.createDataFrame(rows, "date date, serial_number string, datacenter string, failure int")
    got = {r.datacenter: (r.drive_days, r.failures) for r in L.failures_by_datacenter_month(df).collect()}
    assert got == {None: (1, 1), "dc1": (1, 0)}
