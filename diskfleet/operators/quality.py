"""Delivery quality and serving-table maintenance.

Re-delivered files repeat drive-days; late files arrive weeks after their
date; the serving table holds one copy per earlier append. The fixes here are
all keyed aggregations: the winning row per key is a struct maximum, which
Spark combines map-side before the shuffle, so a key with many copies never
piles its rows into one task. Merges and reconciliations union both sides and
group once by date, which treats a null date as one key without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.functions.calendar import delay_days, loaded_late
from diskfleet.operators.reports import daily_summary
from diskfleet.schemas import DRIVE_RECORD
from diskfleet.session import work_dir
from diskfleet.sinks.tables import write_table
from diskfleet.sources.tables import drive_days, read_table

RECORD_COLUMNS = [f.name for f in DRIVE_RECORD.fields]


def dedupe_drive_days(df: DataFrame) -> DataFrame:
    """One record per (date, serial_number): the most recently loaded copy."""
    others = [c for c in RECORD_COLUMNS if c not in ("date", "serial_number", "loaded_at")]
    best = F.max(F.struct("loaded_at", *others)).alias("best")
    return (df.groupBy("date", "serial_number").agg(best)
            .select(*[F.col(c) if c in ("date", "serial_number") else F.col(f"best.{c}").alias(c)
                      for c in RECORD_COLUMNS]))


def late_rows_by_file(df: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Rows, late rows and the largest delivery delay (days) per source file."""
    dated = F.col("date").isNotNull()
    return (df.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(dated & loaded_late("date", "loaded_at", late_after_days), 1))
                 .alias("late_rows"),
                 F.max(F.when(dated, delay_days("date", "loaded_at"))).cast("int")
                 .alias("max_delay_days")))


def latest_served_rows(served: DataFrame) -> DataFrame:
    """Per date of a serving table: the row from the latest load.

    Rows sharing that load keep the largest count, then the largest failure
    (a null failure loses to any value).
    """
    return (served.groupBy("date")
            .agg(F.max(F.struct("loaded_at", "count", "failure")).alias("k"))
            .select("date", F.col("k.count").alias("count"), F.col("k.failure").alias("failure"),
                    F.col("k.loaded_at").alias("loaded_at")))


def served_vs_recomputed(served: DataFrame, records: DataFrame) -> DataFrame:
    """Every date where the serving table and a fresh daily report disagree."""
    fresh = daily_summary(records, ordered=False)
    both = (served.select("date", F.lit(None).cast("struct<count:bigint,failure:bigint>").alias("f"),
                          F.struct("loaded_at", "count", "failure").alias("s"))
            .unionByName(fresh.select("date", F.struct("count", "failure").alias("f"),
                                      F.lit(None).cast("struct<loaded_at:timestamp,count:bigint,"
                                                       "failure:bigint>").alias("s"))))
    per_date = both.groupBy("date").agg(F.max("s").alias("s"), F.max("f").alias("f"))
    s_count, s_fail = F.col("s.count"), F.col("s.failure")
    f_count, f_fail = F.col("f.count"), F.col("f.failure")
    status = (F.when(F.col("s").isNull(), "missing_in_served")
              .when(F.col("f").isNull(), "missing_in_fresh")
              .when(~s_count.eqNullSafe(f_count) | ~s_fail.eqNullSafe(f_fail), "changed"))
    return (per_date.withColumn("status", status)
            .where(F.col("status").isNotNull())
            .select("date", "status", s_count.alias("served_count"), s_fail.alias("served_failure"),
                    f_count.alias("fresh_count"), f_fail.alias("fresh_failure")))


def merge_daily_serving(served: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert a fresh daily report into serving rows: one row per date.

    Dates in ``fresh`` take its values; other dates keep their latest served
    row. Both sides are unioned with a priority and reduced by one aggregate.
    """
    ranked = (fresh.select("date", F.struct(F.lit(1).alias("p"),
                                            F.current_timestamp().alias("loaded_at"),
                                            "count", "failure").alias("k"))
              .unionByName(served.select("date", F.struct(F.lit(0).alias("p"), "loaded_at",
                                                          "count", "failure").alias("k"))))
    return (ranked.groupBy("date").agg(F.max("k").alias("k"))
            .select("date", F.col("k.count").alias("count"), F.col("k.failure").alias("failure"),
                    F.col("k.loaded_at").alias("loaded_at")))


# Jobs over a folder of tables.

def dedupe_drive_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the records and store them as a new columnar table."""
    path = work_dir(spark, "drive_days_deduped")
    write_table(dedupe_drive_days(drive_days(spark, tables_dir)), path)
    return spark.read.parquet(path)


def late_rows_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, late rows and the largest delivery delay (days) per source file.

    Reads the drive records in ``tables_dir``.
    """
    return late_rows_by_file(drive_days(spark, tables_dir))


def served_vs_recomputed_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every date where the serving table and a fresh daily report disagree.

    Reads the drive records and the serving table in ``tables_dir``.
    """
    return served_vs_recomputed(read_table(spark, tables_dir, "served_daily"),
                                drive_days(spark, tables_dir))


# SQL statements of the same checks over the table views.

DEDUPE_DRIVE_DAYS_SQL = """
SELECT date, serial_number, model, capacity_bytes, failure, smart_5_raw, smart_9_raw,
       smart_187_raw, smart_188_raw, smart_194_raw, smart_197_raw, smart_198_raw,
       datacenter, source_file, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY date, serial_number ORDER BY loaded_at DESC) AS rn
      FROM drive_days)
WHERE rn = 1
"""

LATE_ROWS_BY_FILE_SQL = """
SELECT source_file, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE date IS NOT NULL
                        AND loaded_at >= CAST(date + INTERVAL 3 DAY AS TIMESTAMPTZ)) AS late_rows,
       CAST(MAX(CASE WHEN date IS NOT NULL
                     THEN CAST(loaded_at AS DATE) - date END) AS INTEGER) AS max_delay_days
FROM drive_days GROUP BY source_file
"""

_SERVED_LATEST = """
  SELECT date, count, failure FROM (
    SELECT *, row_number() OVER (PARTITION BY date
                                 ORDER BY loaded_at DESC, count DESC, failure DESC NULLS LAST) AS rn
    FROM served_daily) WHERE rn = 1
"""

_FRESH = """
  SELECT date, COUNT(model) AS count, CAST(SUM(failure) AS BIGINT) AS failure
  FROM drive_days GROUP BY date
"""

SERVED_VS_RECOMPUTED_DIFF_SQL = f"""
WITH s AS ({_SERVED_LATEST}), f AS ({_FRESH})
SELECT coalesce(s.date, f.date) AS date,
       CASE WHEN s.count IS NULL THEN 'missing_in_served'
            WHEN f.count IS NULL THEN 'missing_in_fresh'
            ELSE 'changed' END AS status,
       s.count AS served_count, s.failure AS served_failure,
       f.count AS fresh_count, f.failure AS fresh_failure
FROM s FULL OUTER JOIN f ON s.date IS NOT DISTINCT FROM f.date
WHERE s.count IS NULL OR f.count IS NULL
   OR s.count IS DISTINCT FROM f.count OR s.failure IS DISTINCT FROM f.failure
"""
