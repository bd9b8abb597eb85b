"""Choosing alarm levels for warning counters, and finding pods that fail more than their drives explain.

A counter's alarm is raised on the first day that a reading reaches a level. Only
days on which a drive's counter rises above all earlier readings can raise one, and
such a day raises it for every level between the old and the new maximum. So each
rise adds to a range of levels, and running sums over the distinct levels give
all of them at once, without comparing drives with levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from diskfleet.schemas import WARNING_SMART_COLUMNS
from diskfleet.sources.tables import drive_days

HOURS_PER_YEAR = 8766


def alarm_levels(records: DataFrame, counters: tuple[str, ...] = WARNING_SMART_COLUMNS) -> DataFrame:
    """What an alarm at every ``level`` of each ``counter`` would have done.

    A drive fails on its first date with ``failure`` 1, and only earlier records are
    readings. Levels are the readings above 0. ``announced`` and ``missed`` split the
    failed drives, ``false_alarms`` counts drives that never failed, and
    ``mean_notice_days`` averages the days from alarm to failure. Records without a
    date or serial are left out; repeated ones change nothing.
    """
    daily = (records.where("date IS NOT NULL AND serial_number IS NOT NULL").groupBy("serial_number", "date")
             .agg(F.max(F.coalesce(F.col("failure") == 1, F.lit(False))).alias("failed"), *(F.max(c).alias(c) for c in counters)))
    drive = Window.partitionBy("serial_number")
    earlier = drive.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    dated = daily.withColumn("failed_on", F.min(F.when(F.col("failed"), F.col("date"))).over(drive))
    failures = dated.where(F.col("date") == F.col("failed_on")).agg(F.count(F.lit(1)).alias("failures"))
    tops = {f"top_{c}": F.greatest(F.max(c).over(earlier), F.lit(0)) for c in counters}
    pairs = F.array(*(F.struct(F.lit(c).alias("counter"), F.col(c).alias("value"), F.col(f"top_{c}").alias("top")) for c in counters))
    readings = (dated.where(F.col("failed_on").isNull() | (F.col("date") < F.col("failed_on"))).withColumns(tops)
                .select(F.date_diff("failed_on", "date").alias("notice"), F.explode(pairs).alias("r"))
                .select("notice", "r.*").where("value > 0"))
    rises = F.col("value") > F.col("top")
    # A rise counts for levels above the old maximum, and no longer for those above the new one.
    ends = F.array(F.struct(F.col("value").alias("at"), F.when(rises, -1).otherwise(0).alias("sign"), F.lit(True).alias("level")),
                   F.struct(F.col("top").alias("at"), F.when(rises, 1).otherwise(0).alias("sign"), F.lit(False).alias("level")))
    failing = F.col("notice").isNotNull()
    steps = (readings.select("counter", "notice", F.explode(ends).alias("e")).select("counter", "notice", "e.*").groupBy("counter", "at")
             .agg(F.max("level").alias("level"), F.sum(F.when(failing, F.col("sign"))).alias("announced"),
                  F.sum(F.when(~failing, F.col("sign"))).alias("false_alarms"), F.sum(F.col("sign") * F.col("notice")).alias("notice")))
    below = Window.partitionBy("counter").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    summed = steps.select("counter", "at", "level", *(F.coalesce(F.sum(c).over(below), F.lit(0)).alias(c) for c in ("announced", "false_alarms", "notice")))
    total = failures.first().failures
    return summed.where("level").select(
        "counter", F.col("at").alias("level"), "announced", (F.lit(total) - F.col("announced")).alias("missed"), "false_alarms",
        F.try_divide(F.col("notice").cast("double"), F.col("announced")).alias("mean_notice_days"))


def pod_failures_vs_expected(records: DataFrame) -> DataFrame:
    """Each pod's ``drive_days`` and ``failures`` beside the failures ``expected`` for its drives, and their ``ratio``.

    Every drive-day is expected to fail at the rate of its model and age (in years
    of power-on time) over all pods, so pods with old or weak drives don't stand out
    for these alone. The expected failures add up to the real ones. Repeated records
    count once; vault and pod come from the delivery path.
    """
    part = lambda k: F.get(F.split("source_file", "/"), k)
    days = (records.where("date IS NOT NULL AND serial_number IS NOT NULL").groupBy("date", "serial_number")
            .agg(F.max(F.coalesce(F.col("failure") == 1, F.lit(False))).cast("long").alias("failed"), F.max(F.upper(F.trim("model"))).alias("model"),
                 F.floor(F.max("smart_9_raw") / HOURS_PER_YEAR).alias("age"), F.min(F.struct(part(1).alias("vault"), part(2).alias("pod"))).alias("place")))
    mix = days.groupBy("place", "model", "age").agg(F.count(F.lit(1)).alias("days"), F.sum("failed").alias("failed"))
    alike = Window.partitionBy("model", "age")
    expected = F.col("days") * F.sum("failed").over(alike) / F.sum("days").over(alike)
    pods = (mix.withColumn("expected", expected).groupBy("place")
            .agg(F.sum("days").alias("drive_days"), F.sum("failed").alias("failures"), F.sum("expected").alias("expected")))
    return pods.select("place.*", "drive_days", "failures", "expected", F.try_divide("failures", "expected").alias("ratio"))


def alarm_threshold_choice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alarm level of the warning counters over all drive records."""
    return alarm_levels(drive_days(spark, tables_dir))


def pod_failures_vs_expected_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pods' failures against those expected for their drives."""
    return pod_failures_vs_expected(drive_days(spark, tables_dir))


ALARM_THRESHOLD_CHOICE_SQL = """
WITH d AS (SELECT * FROM drive_days WHERE date IS NOT NULL),
f AS (SELECT serial_number, min(date) FILTER (failure = 1) AS failed_on FROM d GROUP BY serial_number),
r AS (SELECT serial_number, failed_on, date, unnest(['smart_5_raw', 'smart_187_raw', 'smart_188_raw', 'smart_197_raw', 'smart_198_raw']) AS counter,
             unnest([smart_5_raw, smart_187_raw, smart_188_raw, smart_197_raw, smart_198_raw]) AS value
      FROM d JOIN f USING (serial_number) WHERE failed_on IS NULL OR date < failed_on),
v AS (SELECT serial_number, failed_on, counter, value, min(date) AS date FROM r WHERE value > 0 GROUP BY ALL),
l AS (SELECT DISTINCT counter, value AS level FROM v),
a AS (SELECT l.counter, level, serial_number, failed_on, min(date) AS date FROM l JOIN v ON v.counter = l.counter AND value >= level GROUP BY ALL)
SELECT counter, level, count(failed_on) AS announced, (SELECT count(failed_on) FROM f) - count(failed_on) AS missed,
       count(*) - count(failed_on) AS false_alarms, avg(date_diff('day', date, failed_on)) AS mean_notice_days
FROM a GROUP BY counter, level
"""

POD_FAILURES_VS_EXPECTED_SQL = """
WITH p AS (SELECT *, nullif(split_part(source_file, '/', 2), '') AS vault, nullif(split_part(source_file, '/', 3), '') AS pod FROM drive_days WHERE date IS NOT NULL),
d AS (SELECT date, serial_number, max(coalesce(failure = 1, false)) AS failed, max(upper(trim(model, ' '))) AS model,
             floor(max(smart_9_raw) / 8766) AS age, min((vault, pod)) AS place FROM p GROUP BY ALL),
r AS (SELECT *, avg(CAST(failed AS INTEGER)) OVER (PARTITION BY model, age) AS rate FROM d)
SELECT place[1] AS vault, place[2] AS pod, count(*) AS drive_days, count(*) FILTER (failed) AS failures, sum(rate) AS expected,
       count(*) FILTER (failed) / nullif(sum(rate), 0) AS ratio
FROM r GROUP BY place
"""
