"""The drive dimension with its history: which model, capacity and site a drive had when.

Records repeat a drive's attributes every day, with gaps, padding and unknown
values. The dimension has a row per period in which they stayed the same, so that a
fact of any day can be joined to what was true then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from diskfleet.sources.tables import drive_days

ATTRIBUTES = ("model", "capacity_bytes", "datacenter")


def drive_history(records: DataFrame) -> DataFrame:
    """Periods of every ``serial_number`` with ``valid_from``, ``valid_to`` (null for the last) and the attributes.

    Models are trimmed and upper-cased. Null, empty and non-positive values say
    nothing, so the last known one goes on; before the first, an attribute is null.
    Of several values on one day the greatest counts. Records without a date or
    serial are left out.
    """
    daily = (records.where("date IS NOT NULL AND serial_number IS NOT NULL").groupBy("serial_number", "date")
             .agg(F.max(F.nullif(F.upper(F.trim("model")), F.lit(""))).alias("model"),
                  F.max(F.when(F.col("capacity_bytes") > 0, F.col("capacity_bytes"))).alias("capacity_bytes"),
                  F.max(F.nullif(F.col("datacenter"), F.lit(""))).alias("datacenter")))
    # A drive has at most one row per day here, so a task's windows stay small.
    drive = Window.partitionBy("serial_number").orderBy("date")
    known = daily.select("serial_number", "date", F.struct(*(F.last(name, ignorenulls=True).over(drive).alias(name) for name in ATTRIBUTES)).alias("now"))
    starts = (known.withColumn("before", F.lag("now").over(drive))
              .where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before"))))
    return starts.select("serial_number", F.col("date").alias("valid_from"), F.date_sub(F.lead("date").over(drive), 1).alias("valid_to"), "now.*")


def drive_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of all drives."""
    return drive_history(drive_days(spark, tables_dir))


DRIVE_HISTORY_SQL = """
WITH d AS (
  SELECT serial_number, date, max(nullif(upper(trim(model, ' ')), '')) AS model,
         max(capacity_bytes) FILTER (capacity_bytes > 0) AS capacity_bytes, max(nullif(datacenter, '')) AS datacenter
  FROM drive_days WHERE date IS NOT NULL GROUP BY ALL),
k AS (
  SELECT serial_number, date,
         (SELECT arg_max(e.model, e.date) FROM d e WHERE e.serial_number = d.serial_number AND e.date <= d.date AND e.model IS NOT NULL) AS model,
         (SELECT arg_max(e.capacity_bytes, e.date) FROM d e WHERE e.serial_number = d.serial_number AND e.date <= d.date AND e.capacity_bytes IS NOT NULL) AS capacity_bytes,
         (SELECT arg_max(e.datacenter, e.date) FROM d e WHERE e.serial_number = d.serial_number AND e.date <= d.date AND e.datacenter IS NOT NULL) AS datacenter
  FROM d),
n AS (SELECT *, row_number() OVER (PARTITION BY serial_number ORDER BY date) AS place FROM k),
s AS (SELECT n.* FROM n LEFT JOIN n b ON b.serial_number = n.serial_number AND b.place = n.place - 1
      WHERE b.place IS NULL OR (n.model, n.capacity_bytes, n.datacenter) IS DISTINCT FROM (b.model, b.capacity_bytes, b.datacenter))
SELECT serial_number, date AS valid_from, CAST(lead(date) OVER (PARTITION BY serial_number ORDER BY date) - INTERVAL 1 DAY AS DATE) AS valid_to,
       model, capacity_bytes, datacenter
FROM s
"""
