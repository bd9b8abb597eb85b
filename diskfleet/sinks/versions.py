"""Reports published as lasting versions, of which readers see only complete ones.

Each version's rows lie in a folder of their own that is never written again. What
makes a version visible is a small file with that folder's name, which appears in one
step after all rows are stored. A reader therefore sees a whole version or none,
whatever is being published meanwhile, and can go back to any older one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from diskfleet.operators.reports import order_report
from diskfleet.schemas import DAILY_SUMMARY
from diskfleet.session import work_dir
from diskfleet.sinks.reports import read_report, write_report
from diskfleet.sources.filesystems import join, read_chunks, write_stream_atomically
from diskfleet.sources.lake import folder_names
from diskfleet.sources.tables import drive_days


class VersionError(ValueError):
    """A version that was already published, isn't there, or has an unusable name."""


def list_versions(spark: SparkSession, root: str) -> list[str]:
    """Names of all published versions in ascending order."""
    return sorted(name for name in folder_names(spark, join(root, "versions")) if not name.startswith("."))


def publish_version(report: DataFrame, root: str, version: str) -> None:
    """Store ``report`` as ``version`` (a name that sorts after the older ones); a published version can't be replaced.

    Only one publisher may work at a time.
    """
    if not version or "/" in version or version.startswith("."):
        raise VersionError(f"{version!r} can't name a version")
    if version in list_versions(report.sparkSession, root):
        raise VersionError(f"version {version} is already published")
    folder = uuid.uuid4().hex
    write_report(report, join(root, f"data/{folder}"), mode="errorifexists")
    write_stream_atomically(join(root, f"versions/{version}"), [folder.encode()])


def read_version(spark: SparkSession, root: str, schema: T.StructType, version: str | None = None) -> DataFrame:
    """The rows of a version, by default the newest."""
    known = list_versions(spark, root)
    version = version or max(known, default=None)
    if version not in known:
        raise VersionError(f"no version {version}" if version else "nothing is published")
    folder = b"".join(read_chunks(join(root, f"versions/{version}"))).decode()
    return read_report(spark, join(root, f"data/{folder}"), schema)


def publish_loading_months(records: DataFrame, root: str) -> list[str]:
    """Publish the daily report as it stood after each month of loading (``loaded_at``); returns the versions.

    Records are read once: their sums per date and month of loading add up to every version.
    """
    sums = (records.groupBy(F.trunc("loaded_at", "month").alias("month"), "date")
            .agg(F.count("model").alias("count"), F.sum("failure").alias("failure")).checkpoint(eager=True))
    months = [row.month for row in sums.select("month").where("month IS NOT NULL").distinct().orderBy("month").collect()]
    for month in months:
        report = sums.where(F.col("month") <= F.lit(month)).groupBy("date").agg(
            F.sum("count").alias("count"), F.sum("failure").cast("bigint").alias("failure"))
        publish_version(order_report(report, "date"), root, month.isoformat())
    return [month.isoformat() for month in months]


def daily_report_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of a published daily report, with ``revised``: whether the version before had other figures for the date."""
    names = list_versions(spark, root)
    if not names:
        return spark.createDataFrame([], "version date, date date, count bigint, failure bigint, revised boolean")
    rows = None
    for place, name in enumerate(names):
        own = read_version(spark, root, DAILY_SUMMARY, name).select(F.lit(name).cast("date").alias("version"), F.lit(place).alias("place"), "date", "count", "failure")
        rows = own if rows is None else rows.unionByName(own)
    before = Window.partitionBy("date").orderBy("place")
    figures = F.struct("count", "failure")
    earlier = F.lag(F.struct("place", figures.alias("figures"))).over(before)
    return (rows.withColumn("earlier", earlier)
            .withColumn("revised", F.coalesce((F.col("earlier.place") == F.col("place") - 1) & ~figures.eqNullSafe(F.col("earlier.figures")), F.lit(False)))
            .select("version", "date", "count", "failure", "revised"))


def report_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the daily report, published for each month of loading and read back."""
    root = work_dir(spark, "report-versions")
    publish_loading_months(drive_days(spark, tables_dir), root)
    return daily_report_history(spark, root)


REPORT_VERSIONS_SQL = """
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) AS version FROM drive_days),
v AS (SELECT version, date, count(model) AS count, CAST(sum(failure) AS BIGINT) AS failure
      FROM m JOIN drive_days ON CAST(date_trunc('month', loaded_at AT TIME ZONE 'UTC') AS DATE) <= version GROUP BY ALL)
SELECT v.*, o.version IS NOT NULL AND (v.count, v.failure) IS DISTINCT FROM (o.count, o.failure) AS revised
FROM v LEFT JOIN v o ON o.date IS NOT DISTINCT FROM v.date AND o.version = (SELECT max(version) FROM m WHERE m.version < v.version)
"""
