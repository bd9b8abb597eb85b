"""Physical plans keep the properties large inputs depend on."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from diskfleet.operators import lifetimes, quality, reliability, reports, smart
from diskfleet.sources import day_files


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    reports.daily_summary_job, reports.yearly_brand_failures_job, reliability.afr_by_model_job,
    reliability.fleet_size_daily_job, lifetimes.drive_lifetimes_job, quality.late_rows_by_file_job,
    smart.temperature_stats_by_model_job,
])
def test_aggregates_combine_before_the_shuffle(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "partial_" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_drive_durations_need_no_sort(spark, sf001):
    plan = _plan(lifetimes.drive_durations(spark.read.parquet(f"{sf001}/drive_days.parquet")))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.daily_summary_job(spark, sf001))
    assert "ReadSchema: struct<date:date,model:string,failure:int>" in plan


def test_dedupe_keeps_copies_out_of_the_shuffle(spark, sf001):
    plan = _plan(quality.dedupe_drive_days(spark.read.parquet(f"{sf001}/drive_days.parquet")))
    assert "partial_max" in plan


def test_consistency_check_scans_once(spark, sf001):
    plan = _plan(reports.report_consistency_job(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1


def test_parser_splits_each_line_once(spark, sf001):
    plan = _plan(day_files.parse_day_files_job(spark, sf001))
    assert plan.count("split(text") == 1


def test_lake_lines_join_headers_by_broadcast(spark):
    import os

    from diskfleet.session import work_dir
    from diskfleet.sources.lake import read_lake_lines
    lake = work_dir(spark, "lake")
    local = lake[len("file:"):] if lake.startswith("file:") else lake
    os.makedirs(f"{local}/q1/p0")
    with open(f"{local}/q1/p0/2019-01-01.csv", "w") as f:
        f.write("date,model,failure\n2019-01-01,ST1,0\n")
    plan = _plan(read_lake_lines(spark, lake))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
