"""Report versions, bucket syncs, range fetches and backfills on small files, with failures on the way."""

from __future__ import annotations

import os
import zipfile

import pytest
from pyspark.sql import functions as F

from diskfleet.plans import backfill
from diskfleet.schemas import DAILY_SUMMARY
from diskfleet.session import work_dir
from diskfleet.sinks import sync, versions
from diskfleet.sources import filesystems, ranges
from diskfleet.sources.lake import file_catalog


def local(root: str, name: str = "") -> str:
    return os.path.join(root.removeprefix("file:"), name)


def put(root: str, name: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(local(root, name)), exist_ok=True)
    with open(local(root, name), "wb") as file:
        file.write(data)


def test_versions_appear_whole_and_never_change(spark, monkeypatch):
    root, report = work_dir(spark, "versions"), spark.createDataFrame([(None, 1, None)], DAILY_SUMMARY)
    with pytest.raises(versions.VersionError):
        versions.read_version(spark, root, DAILY_SUMMARY)
    versions.publish_version(report, root, "2020-01")
    with monkeypatch.context() as broken:  # the rows are stored, but the version isn't announced
        broken.setattr(versions, "write_stream_atomically", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            versions.publish_version(report.union(report), root, "2020-02")
    assert versions.list_versions(spark, root) == ["2020-01"] and versions.read_version(spark, root, DAILY_SUMMARY).count() == 1
    versions.publish_version(report.union(report), root, "2020-02")
    assert [versions.read_version(spark, root, DAILY_SUMMARY, v).count() for v in ("2020-01", "2020-02", None)] == [1, 2, 2]
    for name in ("2020-01", "a/b", "", ".x"):
        with pytest.raises(versions.VersionError):
            versions.publish_version(report, root, name)


def test_sync_writes_only_what_differs(spark):
    lake, bucket = work_dir(spark, "lake"), work_dir(spark, "bucket")
    for name, data in {"a b/%20#.csv": b"new", "same.csv": b"same", "other.csv": b"abc", "longer.csv": b"abcd", "bad/x.csv": b"x", "notes.txt": b""}.items():
        put(lake, name, data)
    for name, data in {"same.csv": b"same", "other.csv": b"abd", "longer.csv": b"a", "extra é.csv": b"12", "bad": b"a file where a folder is needed"}.items():
        put(bucket, name, data)
    before = os.stat(local(bucket, "same.csv")).st_mtime_ns
    found = {r.key: (r.action, r.bytes, r.error is None) for r in sync.sync_files(file_catalog(spark, lake), bucket).collect()}
    assert found == {"a b/%20#.csv": ("uploaded", 3, True), "same.csv": ("unchanged", 4, True), "other.csv": ("replaced", 3, True),
                     "longer.csv": ("replaced", 4, True), "extra é.csv": ("extra", 2, True), "bad": ("extra", 31, True), "bad/x.csv": ("failed", None, False)}
    assert os.stat(local(bucket, "same.csv")).st_mtime_ns == before and open(local(bucket, "a b/%20#.csv"), "rb").read() == b"new"
    assert {r.action for r in sync.sync_files(file_catalog(spark, lake), bucket).collect()} == {"unchanged", "extra", "failed"}


def test_any_key_reaches_its_bucket(monkeypatch):
    """Only the scheme and bucket are read as a URI."""
    asked = []
    monkeypatch.setattr(filesystems.pafs, "FileSystem", type("Known", (), {"from_uri": staticmethod(lambda uri: (asked.append(uri), uri.split("://")[1]))}))
    for key in ("a b.csv", "50%20#1?x=y.csv", "é/+&/c.csv", ""):
        assert filesystems.resolve(f"s3a://bucket/{key}")[1] == f"bucket/{key}".rstrip("/")
    assert set(asked) == {"s3://bucket"} and filesystems.split_uri("hdfs://host:9000/a/b c") == ("hdfs://host:9000", "a/b c")


def test_failed_ranges_are_fetched_again_alone(spark):
    source, dest = work_dir(spark, "source"), work_dir(spark, "dest")
    data = {"a.zip": bytes(range(256)) * 41, "b.zip": b"", "c.zip": b"x" * 2000}
    for name, content in data.items():
        put(source, name, content)
    archives = spark.createDataFrame([(name, f"{source}/{name}") for name in data], "archive string, url string")
    seen = []

    def unsteady(url, start, length):
        seen.append((url, start))
        yield from ranges.read_range(url, start, length - (start == 2000 and seen.count((url, start)) < 3))

    found = ranges.fetch_in_ranges(archives, dest, 1000, unsteady).collect()
    assert all(open(local(dest, name), "rb").read() == content for name, content in data.items())
    assert {(r.archive, r.range_no): r.requests for r in found} == {("a.zip", k): 3 if k == 2 else 1 for k in range(11)} | {("b.zip", 0): 1, ("c.zip", 0): 1, ("c.zip", 1): 1}
    nowhere = work_dir(spark, "dest")
    with pytest.raises(Exception, match="cannot fetch range [0-9]+ of"):
        ranges.fetch_in_ranges(archives, nowhere, 1000, lambda url, start, length: iter([b"short"] if start else [b"x" * length]))
    assert not os.path.exists(local(nowhere))


def test_backfill_goes_on_where_it_stopped(spark):
    source, root, downloads = (work_dir(spark, name) for name in ("archives", "backfill", "downloads"))

    def pack(quarter, *rows):
        os.makedirs(local(source), exist_ok=True)
        with zipfile.ZipFile(local(source, f"{quarter}.zip"), "w") as archive:
            archive.writestr(f"{quarter}/1.csv", "\n".join(["date,model,failure", *rows]) + "\n")
    pack("Q1", "2020-01-01,ST1,1", "2020-01-01,ST1,1")
    pack("Q3", "2020-07-01,ST1,")
    put(source, "Q2.zip", b"PK made up: not a whole archive")
    wanted = spark.createDataFrame([(q, f"{source}/{q}.zip", f"{q}.zip") for q in ("Q1", "Q2", "Q3")], "quarter string, url string, archive string")
    report = lambda: {tuple(r) for r in backfill.backfill_report(spark, root).collect()}
    with pytest.raises(backfill.BackfillFailed, match="Q2"):
        backfill.backfill_quarters(wanted, root, downloads)
    assert report() == {("Q1", 1, 2, 2), ("Q3", 1, 1, None)}
    pack("Q2", "2020-04-01,ST1,0")
    assert backfill.backfill_quarters(wanted, root, downloads) == ["Q2"]
    pack("Q1", "2020-01-01,ST1,1", "2020-01-02,HGST,0", "2020-01-02,HGST,0")  # delivered again
    assert backfill.backfill_quarters(wanted, root, downloads) == ["Q1"] and backfill.backfill_quarters(wanted, root, downloads) == []
    assert report() == {("Q1", 3, 3, 1), ("Q2", 2, 1, 0), ("Q3", 1, 1, None)}
    assert backfill.read_backfilled(spark, root).where(F.col("model") == "HGST").count() == 2
