"""Load a newly delivered quarter of raw day files next to the existing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.operators.reports import daily_summary
from diskfleet.session import work_dir
from diskfleet.sinks.tables import write_table
from diskfleet.sources.day_files import PARSE_DAY_FILES_SQL, parse_day_files, quarantine_day_files
from diskfleet.sources.tables import drive_days, read_table


def incremental_drop_load(lines: DataFrame, existing: DataFrame, records_path: str,
                          quarantine_path: str, delivery: str) -> DataFrame:
    """Parse delivered day-file lines, append them, and summarize the new dates.

    Parsed records are appended to the record table at ``records_path`` as the
    partition ``delivery``; files lacking a required column and unparseable
    values go to the quarantine table alike. Loading a delivery again replaces
    its partition, so records are never appended twice, and other deliveries are
    never rewritten. The result is the daily summary of the delivery's records
    for dates (a null date being one value) that the existing records do not
    have. The existing dates are one row per calendar day, so the anti join's
    build side stays small.
    """
    spark = lines.sparkSession
    for rows, path in ((quarantine_day_files(lines), quarantine_path), (parse_day_files(lines), records_path)):
        write_table(rows.withColumn("delivery", F.lit(delivery)), path, partition_by=["delivery"])
    appended = spark.read.parquet(records_path).where(F.col("delivery") == delivery)
    known = existing.select("date").distinct()
    fresh = appended.join(known, appended["date"].eqNullSafe(known["date"]), "left_anti")
    return daily_summary(fresh.select("date", "model", "failure"))


def incremental_drop_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse delivered day-file lines, append them, and summarize the new dates.

    Reads the drive records and the raw day-file lines in ``tables_dir``.
    """
    root = work_dir(spark, "incremental_drop")
    return incremental_drop_load(read_table(spark, tables_dir, "raw_lines"),
                                 drive_days(spark, tables_dir),
                                 f"{root}/records", f"{root}/quarantine", "newest")


INCREMENTAL_DROP_LOAD_SQL = """
WITH p AS (""" + PARSE_DAY_FILES_SQL + """),
k AS (SELECT DISTINCT date FROM drive_days)
SELECT date, COUNT(model) AS count, CAST(SUM(failure) AS BIGINT) AS failure
FROM p WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.date IS NOT DISTINCT FROM p.date)
GROUP BY date
"""
