"""How drives come and go: replacements, failure bursts and the monthly balance.

Drives are first reduced to a row or two each. Windows then run over distinct
days or months, whose number the calendar bounds, so a pod or brand that holds
much of the fleet needs no large window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diskfleet.functions.brands import BRAND_RULES, DEFAULT_BRAND, brand_of, brand_sql
from diskfleet.sources.tables import drive_days

BURST_GAP_DAYS = 7

_BRANDS = sorted({brand for _, brand in BRAND_RULES} | {DEFAULT_BRAND})


def _located(df: DataFrame) -> DataFrame:
    """Dated records with the vault and pod that their day file's path names."""
    part = lambda i: F.get(F.split("source_file", "/"), F.lit(i))
    return df.where("date IS NOT NULL").select("serial_number", "date", "failure", part(1).alias("vault"), part(2).alias("pod"))


def first_failures(located: DataFrame) -> DataFrame:
    """Where and when each failed drive first failed; the smallest vault and pod if that day names several."""
    return (located.where("failure = 1").groupBy("serial_number").agg(F.min(F.struct("date", "vault", "pod")).alias("f"))
            .select("serial_number", "f.vault", "f.pod", F.col("f.date").alias("failure_date")))


def _same_place_and_day(days: DataFrame) -> Column:
    return (F.col("vault").eqNullSafe(days["day_vault"]) & F.col("pod").eqNullSafe(days["day_pod"])
            & (F.col("failure_date") == days["day"]))


def drive_replacement_lag(df: DataFrame) -> DataFrame:
    """Days from each drive's failure to the next arrival of another drive in its vault and pod.

    A failed drive arrived in its pod no later than it failed there, so any
    later arrival is another drive's. Replacement and lag are null when none came.
    """
    located = _located(df)
    failures = first_failures(located)
    arrivals = (located.groupBy("serial_number", "vault", "pod").agg(F.min("date").alias("day"))
                .select("vault", "pod", "day", F.lit(True).alias("arrival")))
    days = (arrivals.unionByName(failures.select("vault", "pod", F.col("failure_date").alias("day"), F.lit(False).alias("arrival")))
            .groupBy("vault", "pod", "day").agg(F.max("arrival").alias("arrival")))
    later = Window.partitionBy("vault", "pod").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("vault").alias("day_vault"), F.col("pod").alias("day_pod"), "day",
                       F.min(F.when(F.col("arrival"), F.col("day"))).over(later).alias("replacement_date"))
    return (failures.join(days, _same_place_and_day(days), "left")
            .select("serial_number", "vault", "pod", "failure_date", "replacement_date",
                    F.date_diff("replacement_date", "failure_date").alias("lag_days")))


def pod_failure_bursts(df: DataFrame, gap_days: int = BURST_GAP_DAYS) -> DataFrame:
    """Runs of two or more failed drives in one pod, each at most ``gap_days`` after the one before."""
    failures = first_failures(_located(df))
    order = Window.partitionBy("vault", "pod").orderBy("failure_date")
    before = F.lag("failure_date").over(order)
    starts = F.when(before.isNull() | (F.date_diff("failure_date", before) > gap_days), F.col("failure_date"))
    days = (failures.select("vault", "pod", "failure_date").distinct().withColumn("start", starts)
            .select(F.col("vault").alias("day_vault"), F.col("pod").alias("day_pod"), F.col("failure_date").alias("day"),
                    F.max("start").over(order).alias("first_failure")))
    return (failures.join(days, _same_place_and_day(days)).groupBy("vault", "pod", "first_failure")
            .agg(F.max("failure_date").alias("last_failure"), F.count("*").alias("drives"),
                 F.sort_array(F.collect_list("serial_number")).alias("serial_numbers"))
            .where("drives >= 2"))


def fleet_flow_monthly(df: DataFrame) -> DataFrame:
    """Drives in service, added, failed and retired for every brand and month.

    A drive is retired after its last report unless it failed or still reported
    in the latest month. Its brand is that of its first day.
    """
    # First day and brand share one number, so that the aggregate needs no sort.
    brand = F.array_position(F.array(*map(F.lit, _BRANDS)), brand_of())
    first = F.min(F.unix_date("date").cast("long") * 100 + brand)
    drives = (df.where("date IS NOT NULL").groupBy("serial_number")
              .agg(first.alias("first"), F.max("date").alias("last_date"),
                   F.min(F.when(F.col("failure") == 1, F.col("date"))).alias("failure_date"))
              .select(F.element_at(F.array(*map(F.lit, _BRANDS)), F.pmod("first", F.lit(100)).cast("int")).alias("brand"),
                      F.date_from_unix_date(F.floor(F.col("first") / 100).cast("int")).alias("first_date"),
                      "last_date", "failure_date"))
    event = lambda day, added, failed, retired: F.struct(
        F.trunc(day, "month").alias("month"), F.lit(added).alias("added"),
        F.lit(failed).cast("int").alias("failed"), F.lit(retired).cast("int").alias("retired"))
    failed = F.col("failure_date").isNotNull()
    flows = (drives.select("brand", F.inline(F.array(
                 event("first_date", 1, 0, 0), event("last_date", 0, 0, ~failed),
                 event(F.coalesce("failure_date", "last_date"), 0, failed, 0))))
             .groupBy("brand", "month").agg(*(F.sum(c).alias(c) for c in ("added", "failed", "retired"))))
    # From here on there is a row per brand and month.
    latest = F.max("month").over(Window.partitionBy())
    flows = flows.withColumn("latest", latest).withColumn("retired", F.when(F.col("month") < F.col("latest"), F.col("retired")).otherwise(0))
    following = F.lead("month").over(Window.partitionBy("brand").orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.col("latest"))
    months = flows.withColumn("until", until).select(
        "brand", F.col("month").alias("own"), "added", "failed", "retired",
        F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    count = lambda name: F.when(F.col("month") == F.col("own"), F.col(name)).otherwise(0)
    at_end = F.sum(F.col("added") - F.col("failed") - F.col("retired")).over(Window.partitionBy("brand").orderBy("month"))
    return (months.select("month", "brand", *(count(c).alias(c) for c in ("added", "failed", "retired")))
            .withColumn("at_end", at_end)
            .select("month", "brand", (F.col("at_end") - F.col("added") + F.col("failed") + F.col("retired")).alias("at_start"),
                    "added", "failed", "retired", "at_end"))


def drive_replacement_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replacement turnaround of every failed drive in ``tables_dir``."""
    return drive_replacement_lag(drive_days(spark, tables_dir))


def pod_failure_bursts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure bursts of every pod in ``tables_dir``."""
    return pod_failure_bursts(drive_days(spark, tables_dir))


def fleet_flow_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly drive balance of every brand in ``tables_dir``."""
    return fleet_flow_monthly(drive_days(spark, tables_dir))


# The same views in SQL, to check the DataFrame code against an independent engine.

_FIRST_FAILURES_SQL = """
WITH r AS (
  SELECT serial_number, date, failure, string_split(source_file, '/')[2] AS vault, string_split(source_file, '/')[3] AS pod
  FROM drive_days WHERE date IS NOT NULL),
f AS (
  SELECT serial_number, vault, pod, date AS failure_date FROM r WHERE failure = 1
  QUALIFY row_number() OVER (PARTITION BY serial_number ORDER BY date, vault, pod) = 1)
"""

DRIVE_REPLACEMENT_LAG_SQL = _FIRST_FAILURES_SQL + """,
a AS (SELECT serial_number, vault, pod, MIN(date) AS arrived FROM r GROUP BY ALL)
SELECT f.serial_number, f.vault, f.pod, f.failure_date, MIN(a.arrived) AS replacement_date,
       CAST(MIN(a.arrived) - f.failure_date AS INTEGER) AS lag_days
FROM f LEFT JOIN a ON a.vault IS NOT DISTINCT FROM f.vault AND a.pod IS NOT DISTINCT FROM f.pod
  AND a.serial_number <> f.serial_number AND a.arrived > f.failure_date
GROUP BY f.serial_number, f.vault, f.pod, f.failure_date
"""

POD_FAILURE_BURSTS_SQL = _FIRST_FAILURES_SQL + """,
g AS (SELECT *, failure_date - lag(failure_date) OVER (PARTITION BY vault, pod ORDER BY failure_date, serial_number) AS gap FROM f),
b AS (SELECT *, SUM(CASE WHEN gap <= 7 THEN 0 ELSE 1 END)
        OVER (PARTITION BY vault, pod ORDER BY failure_date, serial_number) AS burst FROM g)
SELECT vault, pod, MIN(failure_date) AS first_failure, MAX(failure_date) AS last_failure, COUNT(*) AS drives,
       list_sort(list(serial_number)) AS serial_numbers
FROM b GROUP BY vault, pod, burst HAVING COUNT(*) >= 2
"""

FLEET_FLOW_MONTHLY_SQL = f"""
WITH r AS (SELECT serial_number, date, failure, {brand_sql()} AS brand FROM drive_days WHERE date IS NOT NULL),
t AS (SELECT CAST(date_trunc('month', MAX(date)) AS DATE) AS latest FROM r),
d AS (
  SELECT serial_number, MIN(date) AS first_date, MAX(date) AS last_date, MIN(date) FILTER (WHERE failure = 1) AS failure_date
  FROM r GROUP BY 1),
o AS (
  SELECT MIN(r.brand) AS brand, date_trunc('month', first_date) AS came, date_trunc('month', failure_date) AS failed,
         CASE WHEN failure_date IS NULL AND date_trunc('month', last_date) < latest THEN date_trunc('month', last_date) END AS retired
  FROM d JOIN r ON r.serial_number = d.serial_number AND r.date = d.first_date, t
  GROUP BY d.serial_number, first_date, last_date, failure_date, latest),
m AS (
  SELECT brand, CAST(unnest(generate_series(MIN(came)::TIMESTAMP, (SELECT latest FROM t)::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM o GROUP BY brand)
SELECT m.month, m.brand,
       COUNT(*) FILTER (WHERE came < month) - COUNT(*) FILTER (WHERE failed < month) - COUNT(*) FILTER (WHERE retired < month) AS at_start,
       COUNT(*) FILTER (WHERE came = month) AS added, COUNT(*) FILTER (WHERE failed = month) AS failed,
       COUNT(*) FILTER (WHERE retired = month) AS retired,
       COUNT(*) FILTER (WHERE came <= month) - COUNT(*) FILTER (WHERE failed <= month)
         - COUNT(*) FILTER (WHERE retired <= month) AS at_end
FROM m JOIN o USING (brand) GROUP BY m.month, m.brand
"""
