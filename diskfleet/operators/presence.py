"""Exact numbers of distinct drives over any span of days, from stored daily bitmaps.

Distinct counts of single days don't add up, since a drive reports on many. Bitmaps
do: every drive has a number, a day's bitmap has the bits of the drives that
reported, and the union of bitmaps is again such a bitmap. So records are read once,
when they arrive; after that any span is answered from the bitmaps.

Bitmaps are cut into buckets of 32,768 drives (4 kB), which Spark's own bitmap
aggregates build and merge in parallel. Adding a day's records again, or a part of
them late, changes nothing that was there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from diskfleet.session import work_dir
from diskfleet.sources.filesystems import join
from diskfleet.sources.lake import folder_names, path_exists
from diskfleet.sources.tables import drive_days

DRIVE_SCHEMA, DAY_SCHEMA = "serial_number string, drive bigint", "date date, bucket bigint, drives binary, failed binary"
#: Numbers that one addition of records can give to new drives.
_NUMBERS = 1 << 48


def _complete_parts(spark: SparkSession, root: str, table: str) -> list[str]:
    names = folder_names(spark, join(root, table))
    return [join(root, f"{table}/{name}") for name in names if path_exists(spark, join(root, f"{table}/{name}/_SUCCESS"))]


def _read(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    parts = _complete_parts(spark, root, table)
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def add_records(records: DataFrame, root: str) -> None:
    """Add the days of ``records`` (``date``, ``serial_number``, ``failure``) to the daily bitmaps in ``root``.

    Rows without a date or serial are left out. Drives that are new get a number.
    Only one addition may run at a time; one that fails can be repeated.
    """
    spark = records.sparkSession
    number = 1 + max((int(name) for name in folder_names(spark, join(root, "drives"))), default=0)
    days = (records.where("date IS NOT NULL AND serial_number IS NOT NULL").groupBy("date", "serial_number")
            .agg(F.max(F.coalesce(F.col("failure") == 1, F.lit(False))).alias("failed")).checkpoint(eager=True))
    new = days.select("serial_number").distinct().join(_read(spark, root, "drives", DRIVE_SCHEMA), "serial_number", "left_anti")
    # Numbers run on within a task, so that buckets are full whatever the number of tasks.
    new.withColumn("drive", F.monotonically_increasing_id() + number * _NUMBERS).write.parquet(join(root, f"drives/{number}"))
    place = F.bitmap_bit_position("drive")
    (days.join(_read(spark, root, "drives", DRIVE_SCHEMA), "serial_number")
     .groupBy("date", F.bitmap_bucket_number("drive").alias("bucket"))
     # Without a failed drive the second bitmap is empty.
     .agg(F.bitmap_construct_agg(place).alias("drives"), F.bitmap_construct_agg(F.when(F.col("failed"), place)).alias("failed"))
     .write.parquet(join(root, f"days/{number}")))


def drives_between(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> DataFrame:
    """One row: distinct ``drives`` that reported from ``first`` to ``last``, and how many of them ``failed`` then."""
    days = _read(spark, root, "days", DAY_SCHEMA).where(F.col("date").between(F.lit(first), F.lit(last)))
    buckets = days.groupBy("bucket").agg(F.bitmap_or_agg("drives").alias("drives"), F.bitmap_or_agg("failed").alias("failed"))
    return buckets.agg(*(F.coalesce(F.sum(F.bitmap_count(name)), F.lit(0)).alias(name) for name in ("drives", "failed")))


def drives_by_month_span(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``drives`` and ``failed`` ones of every span from one month with records to another.

    Days merge into months first. From each starting month on, a running union over
    the later months gives all its spans.
    """
    months = (_read(spark, root, "days", DAY_SCHEMA).groupBy(F.trunc("date", "month").alias("to_month"), "bucket")
              .agg(F.bitmap_or_agg("drives").alias("drives"), F.bitmap_or_agg("failed").alias("failed")))
    names = [row.to_month for row in months.select("to_month").distinct().orderBy("to_month").collect()]
    calendar = F.array(*map(F.lit, names)).cast("array<date>")
    # A bucket may lack a month in which none of its drives reported.
    grid = (months.select("bucket").distinct().select("bucket", F.explode(calendar).alias("from_month"))
            .select("bucket", "from_month", F.explode(F.filter(calendar, lambda month: month >= F.col("from_month"))).alias("to_month")))
    spans = Window.partitionBy("from_month", "bucket").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    merged = (grid.join(months, ["to_month", "bucket"], "left")
              .select("from_month", "to_month", *(F.bitmap_count(F.bitmap_or_agg(F.coalesce(name, F.lit(b""))).over(spans)).alias(name)
                                                  for name in ("drives", "failed"))))
    return merged.groupBy("from_month", "to_month").agg(F.sum("drives").alias("drives"), F.sum("failed").alias("failed"))


def distinct_drives_any_span_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct drives of every span of months, by way of daily bitmaps of all drive records."""
    root = work_dir(spark, "presence")
    add_records(drive_days(spark, tables_dir), root)
    return drives_by_month_span(spark, root)


DISTINCT_DRIVES_ANY_SPAN_SQL = """
WITH d AS (SELECT serial_number, CAST(date_trunc('month', date) AS DATE) AS month, max(coalesce(failure = 1, false)) AS failed
           FROM drive_days WHERE date IS NOT NULL GROUP BY ALL),
m AS (SELECT DISTINCT month FROM d)
SELECT a.month AS from_month, b.month AS to_month, count(DISTINCT serial_number) AS drives,
       count(DISTINCT serial_number) FILTER (failed) AS failed
FROM m a JOIN m b ON a.month <= b.month JOIN d ON d.month BETWEEN a.month AND b.month
GROUP BY ALL
"""
