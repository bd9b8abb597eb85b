"""Approximate views checked against exact answers computed by brute force."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from diskfleet.functions.brands import brand_of
from diskfleet.functions.calendar import quarter_label
from diskfleet.operators import sketches as S


@pytest.fixture(scope="module", params=["sf01", "odd"])
def records(spark, request):
    return spark.read.parquet(f"{request.getfixturevalue(request.param)}/drive_days.parquet")


def test_distinct_estimates_within_bounds(records):
    exact = (records.where(F.col("date").isNotNull() & F.col("model").isNotNull())
             .groupBy("model", quarter_label("date").alias("quarter"))
             .agg(F.count_distinct("serial_number").alias("n")))
    joined = S.approx_distinct_drives(records).join(exact, ["model", "quarter"], "full").collect()
    assert all(r.n is not None and r.est_drives is not None for r in joined)
    errs = [abs(r.est_drives - r.n) / r.n for r in joined]
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_quantile_ranks_within_one_percent(records):
    got = {r.model: r for r in S.approx_temperature_quantiles(records).collect()}
    vals = {}
    for r in records.where(F.col("model").isNotNull() & F.col("smart_194_raw").isNotNull()) \
                    .select("model", "smart_194_raw").collect():
        vals.setdefault(r.model, []).append(r.smart_194_raw)
    assert set(got) == set(vals)
    for model, v in vals.items():
        v.sort()
        n = len(v)
        assert got[model].readings == n
        for q, est in ((0.5, got[model].p50), (0.95, got[model].p95)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            lo = sum(x < est for x in v) + 1
            hi = sum(x <= est for x in v)
            assert lo - slack <= target <= hi + slack


def test_stratified_sample_sizes_and_repeatability(records):
    sample = S.stratified_sample_by_brand(records, seed=7)
    again = S.stratified_sample_by_brand(records, seed=7)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    sizes = {r.brand: r.n for r in records.groupBy(brand_of("model").alias("brand"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = {r.brand: r.n for r in sample.groupBy("brand").agg(F.count(F.lit(1)).alias("n")).collect()}
    for brand, n in sizes.items():
        p = 0.01 if n >= 1000 else 0.1
        assert abs(drawn.get(brand, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    cols = ["date", "serial_number", "model", "failure", "loaded_at"]
    assert sample.select(cols).exceptAll(records.select(cols)).count() == 0


def test_heavy_hitters_match_exact_shares(records):
    total = records.count()
    shares = {r.model: r.n / total for r in records.where(F.col("model").isNotNull())
              .groupBy("model").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.model: r.est_share for r in S.heavy_hitter_models(records).collect()}
    assert {m for m, s in shares.items() if s >= 0.05} <= set(got)
    assert all(shares[m] >= 0.04 and abs(got[m] - shares[m]) <= 0.01 for m in got)


def test_bloom_filter_of_several_segments(spark):
    keys = spark.range(20_000).select(F.when(F.col("id") > 0, F.concat(F.lit("Z"), "id")).alias("serial_number"),
                                      (F.col("id") % 2 == 0).cast("int").alias("failure"))
    bloom, segments, _ = S.build_bloom_filter(keys.where("failure = 1"), "serial_number")
    assert segments > 1 and bloom.count() == segments
    found = S.failed_serial_filter(keys)
    assert found.where("failed AND NOT may_have_failed").count() == 0
    assert found.where("may_have_failed AND NOT failed").count() <= 100
    assert found.count() == 20_000


def test_bloom_filter_has_no_false_negatives(records):
    rows = S.failed_serial_filter(records).collect()
    assert all(r.may_have_failed for r in rows if r.failed)
    healthy = [r for r in rows if not r.failed]
    assert sum(r.may_have_failed for r in healthy) <= 0.01 * len(healthy) + 1
    assert len(rows) == records.select("serial_number").distinct().count()
