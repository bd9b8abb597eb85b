"""Columnar copies of the records and partitioned reports.

Partitioning by (year, quarter) lets later reports prune to the periods they
need; dynamic partition overwrite replaces only the partitions a write
touches, so recomputing one quarter never rewrites the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.functions.calendar import quarter_label
from diskfleet.operators.reports import daily_summary
from diskfleet.session import work_dir
from diskfleet.sinks.tables import write_table
from diskfleet.sources.tables import drive_days


def convert_to_partitioned_table(records: DataFrame, path: str,
                                 max_records_per_file: int = 5_000_000) -> None:
    """Write records partitioned by calendar year and quarter of their date.

    There is no shuffle: each scan task writes its own rows, sorted locally
    by partition, into at most one file per quarter it holds (split further
    at ``max_records_per_file``). A large or skewed quarter therefore never
    lands in one task. Rows without a date go to the null partition. Only
    partitions present in ``records`` are replaced.
    """
    keyed = (records.withColumn("year", F.year("date"))
             .withColumn("quarter", F.quarter("date")))
    (keyed.write.mode("overwrite").format("parquet")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", str(max_records_per_file))
     .partitionBy("year", "quarter").save(path))


def partition_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows stored per (year, quarter) partition of a converted table."""
    return (spark.read.parquet(path).groupBy("year", "quarter")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("year").cast("int"), F.col("quarter").cast("int"), "rows"))


def parquet_lake_conversion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the records to a table partitioned by year and quarter; rows per stored partition.

    Reads the drive records in ``tables_dir``.
    """
    path = work_dir(spark, "drive_days_by_quarter")
    convert_to_partitioned_table(drive_days(spark, tables_dir), path)
    return partition_row_counts(spark, path)


def daily_report_by_quarter(records: DataFrame) -> DataFrame:
    """Daily summary of dated records with its delivery quarter label."""
    dated = records.where(F.col("date").isNotNull())
    return daily_summary(dated, ordered=False).withColumn("quarter", quarter_label("date"))


def store_quarterly_report(report: DataFrame, path: str) -> None:
    """Store a daily report partitioned by quarter, replacing only the quarters it holds."""
    write_table(report.repartition("quarter"), path, partition_by=("quarter",))


def recompute_quarter(records: DataFrame, path: str, quarter: str) -> None:
    """Recompute one quarter of the stored daily report from its own records.

    The filter on the quarter's date range reaches the scan, and the write
    replaces that quarter's partition only.
    """
    year, q = int(quarter.split("_")[1]), int(quarter[1])
    start = F.make_date(F.lit(year), F.lit(3 * (q - 1) + 1), F.lit(1))
    in_quarter = (F.col("date") >= start) & (F.col("date") < F.add_months(start, 3))
    store_quarterly_report(daily_report_by_quarter(records.where(in_quarter)), path)


def read_quarterly_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("quarter", "date", "count", "failure")


def quarter_partition_overwrite_job(spark: SparkSession, tables_dir: str,
                                    quarter: str = "Q1_2020") -> DataFrame:
    """Store the daily report by quarter, recompute one quarter, return the stored report.

    Reads the drive records in ``tables_dir``.
    """
    path = work_dir(spark, "daily_by_quarter")
    records = drive_days(spark, tables_dir)
    store_quarterly_report(daily_report_by_quarter(records), path)
    recompute_quarter(records, path, quarter)
    return read_quarterly_report(spark, path)


PARQUET_LAKE_CONVERSION_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       COUNT(*) AS rows
FROM drive_days GROUP BY 1, 2
"""

QUARTER_PARTITION_OVERWRITE_SQL = """
SELECT 'Q' || CAST(quarter(date) AS VARCHAR) || '_' || CAST(year(date) AS VARCHAR) AS quarter,
       date, COUNT(model) AS count, CAST(SUM(failure) AS BIGINT) AS failure
FROM drive_days WHERE date IS NOT NULL GROUP BY date
"""
