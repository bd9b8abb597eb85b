"""SMART-counter views: temperature distribution, age at failure, warning signals.

Exact quantiles are taken from a histogram: records are counted per
(group, value) with an ordinary aggregate, and a cumulative window over the
distinct values of each group finds the value at a given rank. Memory and
window size are bounded by the number of distinct values (temperatures,
power-on hours), not by how many records a group holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diskfleet.functions.brands import brand_of, brand_sql
from diskfleet.schemas import WARNING_SMART_COLUMNS
from diskfleet.sources.tables import drive_days


def _failed() -> Column:
    return F.coalesce(F.col("failure") == 1, F.lit(False))


def rank_position(n: Column, num: int, den: int) -> Column:
    """ceil(num / den * n), in integer arithmetic so no rounding can shift a rank."""
    return F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("long")


def exact_rank_values(df: DataFrame, keys: Sequence[str], value: str,
                      ranks: dict[str, tuple[int, int]]) -> DataFrame:
    """Per group: ``n`` non-null values and, for each name, the value at rank ceil(q n).

    ``ranks`` maps an output column to a fraction ``(num, den)``.
    """
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c")))
    upto = (Window.partitionBy(*keys).orderBy(value)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy(*keys)
    hist = (hist.withColumn("cum", F.sum("c").over(upto))
            .withColumn("n", F.sum("c").over(whole)))
    picks = [F.min(F.when(F.col("cum") >= rank_position(F.col("n"), num, den), F.col(value)))
             .alias(name) for name, (num, den) in ranks.items()]
    return hist.groupBy(*keys).agg(F.first("n").cast("bigint").alias("n"), *picks)


def temperature_stats_by_model(df: DataFrame) -> DataFrame:
    """Exact min, median, 95th percentile, max and mean temperature per model."""
    temp = "smart_194_raw"
    modeled = df.where(F.col("model").isNotNull())
    stats = (modeled.groupBy("model")
             .agg(F.count(temp).alias("readings"), F.min(temp).alias("min_temp"),
                  F.max(temp).alias("max_temp"), F.avg(temp).alias("mean_temp")))
    ranks = exact_rank_values(modeled, ["model"], temp,
                              {"median_temp": (1, 2), "p95_temp": (95, 100)})
    return (stats.join(ranks, "model", "left")
            .select("model", "readings", "min_temp", "median_temp", "p95_temp",
                    "max_temp", "mean_temp"))


def failure_events(df: DataFrame) -> DataFrame:
    """One row per failed drive-day: age (largest power-on hours) and brand.

    Only rows with failure = 1 contribute; if they disagree on the model the
    greatest brand is kept.
    """
    return (df.where(F.col("date").isNotNull() & (F.col("failure") == 1))
            .groupBy("date", "serial_number")
            .agg(F.max("smart_9_raw").alias("age_hours"),
                 F.max(brand_of("model")).alias("brand")))


def age_at_failure_by_brand(df: DataFrame) -> DataFrame:
    """Failures per brand with median age (hours) and mean age (days) at failure."""
    events = failure_events(df)
    stats = (events.groupBy("brand")
             .agg(F.count(F.lit(1)).alias("failures"),
                  F.count("age_hours").alias("with_age"),
                  (F.avg("age_hours") / F.lit(24.0)).alias("mean_age_days")))
    median = exact_rank_values(events, ["brand"], "age_hours", {"median_age_hours": (1, 2)})
    return (stats.join(median, "brand", "left")
            .select("brand", "failures", "with_age",
                    F.col("median_age_hours").cast("bigint").alias("median_age_hours"),
                    "mean_age_days"))


def failure_share_by_age(df: DataFrame) -> DataFrame:
    """Each brand's failures split by whole years of power-on time, as shares.

    Failures are failed drive-days (as for the age at failure); those
    without an age form their own band (null ``age_years``). The share
    window runs per brand over at most one row per age band.
    """
    events = failure_events(df).withColumn(
        "age_years", F.floor(F.col("age_hours") / F.lit(8766)).cast("int"))
    per_band = events.groupBy("brand", "age_years").agg(F.count(F.lit(1)).alias("failures"))
    brand_total = F.sum("failures").over(Window.partitionBy("brand"))
    return per_band.withColumn("share", F.col("failures") / brand_total)


def _unpivot_attributes(row: DataFrame, columns: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn one wide row of per-attribute measures into one row per attribute."""
    parts = []
    for c in columns:
        parts.append(F.struct(F.lit(c).alias("attribute"),
                              *[F.col(f"{f}__{c}").alias(f) for f in fields]))
    return row.select(F.explode(F.array(*parts)).alias("a")).select("a.*")


def smart_warning_precursors(df: DataFrame, days_before: int = 30,
                             attributes: Sequence[str] = WARNING_SMART_COLUMNS) -> DataFrame:
    """Share of failed drives whose warning counters were non-zero before failure.

    The window is the drive's rows from its first failure date minus
    ``days_before`` days to that date. The failed-drive list is joined back to
    the records; adaptive execution broadcasts it when its measured size is
    under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    first_failure = (df.where(F.col("date").isNotNull() & (F.col("failure") == 1))
                     .groupBy("serial_number").agg(F.min("date").alias("failed_on")))
    window_rows = (df.select("serial_number", "date", *attributes)
                   .join(first_failure, "serial_number")
                   .where((F.col("date") >= F.date_sub("failed_on", days_before))
                          & (F.col("date") <= F.col("failed_on"))))
    per_drive = (window_rows.groupBy("serial_number")
                 .agg(*[F.max(F.coalesce(F.col(a) > 0, F.lit(False))).alias(a) for a in attributes]))
    flags = (first_failure.join(per_drive, "serial_number", "left")
             .agg(F.count(F.lit(1)).alias("failed_drives"),
                  *[F.count(F.when(F.col(a), 1)).alias(a) for a in attributes]))
    row = flags.select(*[F.col("failed_drives").alias(f"failed_drives__{a}") for a in attributes],
                       *[F.col(a).alias(f"warned__{a}") for a in attributes])
    out = _unpivot_attributes(row, attributes, ["failed_drives", "warned"])
    return out.withColumn("share", F.when(F.col("failed_drives") > 0,
                                          F.col("warned") / F.col("failed_drives")))


def smart_attribute_lift(df: DataFrame,
                         attributes: Sequence[str] = WARNING_SMART_COLUMNS) -> DataFrame:
    """How much more often failed drives show each warning counter than healthy ones."""
    per_drive = (df.groupBy("serial_number")
                 .agg(F.max(_failed()).alias("failed"),
                      *[F.max(F.coalesce(F.col(a) > 0, F.lit(False))).alias(a) for a in attributes]))
    failed, healthy = F.col("failed"), ~F.col("failed")
    wide = per_drive.agg(
        F.count(F.when(failed, 1)).alias("failed_drives"),
        F.count(F.when(healthy, 1)).alias("healthy_drives"),
        *[F.count(F.when(failed & F.col(a), 1)).alias(f"wf__{a}") for a in attributes],
        *[F.count(F.when(healthy & F.col(a), 1)).alias(f"wh__{a}") for a in attributes])
    row = wide.select(
        *[F.col("failed_drives").alias(f"failed_drives__{a}") for a in attributes],
        *[F.col("healthy_drives").alias(f"healthy_drives__{a}") for a in attributes],
        *[F.col(f"wf__{a}").alias(f"wf__{a}") for a in attributes],
        *[F.col(f"wh__{a}").alias(f"wh__{a}") for a in attributes])
    out = _unpivot_attributes(row, attributes, ["failed_drives", "healthy_drives", "wf", "wh"])
    share_failed = F.when(F.col("failed_drives") > 0, F.col("wf") / F.col("failed_drives"))
    share_healthy = F.when(F.col("healthy_drives") > 0, F.col("wh") / F.col("healthy_drives"))
    return (out.withColumn("share_failed", share_failed)
            .withColumn("share_healthy", share_healthy)
            .withColumn("lift", F.when(F.col("share_healthy") > 0,
                                       F.col("share_failed") / F.col("share_healthy")))
            .select("attribute", "failed_drives", "healthy_drives", "share_failed",
                    "share_healthy", "lift"))


# Jobs over a folder of tables.

def temperature_stats_by_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact min, median, 95th percentile, max and mean temperature per model.

    Reads the drive records in ``tables_dir``.
    """
    return temperature_stats_by_model(drive_days(spark, tables_dir))


def age_at_failure_by_brand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per brand with median age (hours) and mean age (days) at failure.

    Reads the drive records in ``tables_dir``.
    """
    return age_at_failure_by_brand(drive_days(spark, tables_dir))


def brand_failure_share_by_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's failures split by whole years of power-on time, over the drive records in ``tables_dir``."""
    return failure_share_by_age(drive_days(spark, tables_dir))


def smart_warning_precursors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of failed drives whose warning counters were non-zero before failure.

    Reads the drive records in ``tables_dir``.
    """
    return smart_warning_precursors(drive_days(spark, tables_dir))


def smart_attribute_lift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more often failed drives show each warning counter than healthy ones.

    Reads the drive records in ``tables_dir``.
    """
    return smart_attribute_lift(drive_days(spark, tables_dir))


# SQL statements of the same views over a ``drive_days`` view.

TEMPERATURE_STATS_BY_MODEL_SQL = """
WITH r AS (
  SELECT model, smart_194_raw AS v,
         row_number() OVER (PARTITION BY model ORDER BY smart_194_raw) AS rn,
         COUNT(*) OVER (PARTITION BY model) AS n
  FROM drive_days WHERE model IS NOT NULL AND smart_194_raw IS NOT NULL),
q AS (
  SELECT model,
         MAX(CASE WHEN rn = (n * 1 + 1) // 2 THEN v END) AS median_temp,
         MAX(CASE WHEN rn = (n * 95 + 99) // 100 THEN v END) AS p95_temp
  FROM r GROUP BY model),
s AS (
  SELECT model, COUNT(smart_194_raw) AS readings, MIN(smart_194_raw) AS min_temp,
         MAX(smart_194_raw) AS max_temp, AVG(smart_194_raw) AS mean_temp
  FROM drive_days WHERE model IS NOT NULL GROUP BY model)
SELECT s.model, s.readings, s.min_temp, q.median_temp, q.p95_temp, s.max_temp, s.mean_temp
FROM s LEFT JOIN q USING (model)
"""

AGE_AT_FAILURE_BY_BRAND_SQL = f"""
WITH e AS (
  SELECT date, serial_number, MAX(smart_9_raw) AS age, MAX({brand_sql()}) AS brand
  FROM drive_days WHERE date IS NOT NULL AND failure = 1 GROUP BY 1, 2),
r AS (SELECT brand, age, row_number() OVER (PARTITION BY brand ORDER BY age) AS rn,
             COUNT(*) OVER (PARTITION BY brand) AS n
      FROM e WHERE age IS NOT NULL)
SELECT e.brand, COUNT(*) AS failures, COUNT(e.age) AS with_age,
       (SELECT MAX(r.age) FROM r WHERE r.brand = e.brand AND r.rn = (r.n + 1) // 2) AS median_age_hours,
       AVG(e.age) / 24.0 AS mean_age_days
FROM e GROUP BY e.brand
"""

BRAND_FAILURE_SHARE_BY_AGE_SQL = f"""
WITH e AS (
  SELECT date, serial_number, MAX(smart_9_raw) AS age, MAX({brand_sql()}) AS brand
  FROM drive_days WHERE date IS NOT NULL AND failure = 1 GROUP BY 1, 2),
b AS (SELECT brand, CAST(floor(age / 8766) AS INTEGER) AS age_years, COUNT(*) AS failures FROM e GROUP BY 1, 2)
SELECT brand, age_years, failures, failures / SUM(failures) OVER (PARTITION BY brand) AS share FROM b
"""

_ATTRS = ("smart_5_raw", "smart_187_raw", "smart_188_raw", "smart_197_raw", "smart_198_raw")

SMART_WARNING_PRECURSORS_SQL = """
WITH f AS (
  SELECT serial_number, MIN(date) AS failed_on FROM drive_days
  WHERE failure = 1 AND date IS NOT NULL GROUP BY 1),
w AS (
  SELECT f.serial_number, """ + ", ".join(
    f"bool_or(coalesce(d.{a} > 0, false)) AS {a}" for a in _ATTRS) + """
  FROM f JOIN drive_days d ON d.serial_number = f.serial_number
   AND d.date BETWEEN f.failed_on - INTERVAL 30 DAY AND f.failed_on
  GROUP BY 1),
t AS (SELECT COUNT(*) AS failed_drives FROM f)
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS attribute, t.failed_drives,
       (SELECT COUNT(*) FROM w WHERE w.{a}) AS warned,
       CASE WHEN t.failed_drives > 0 THEN (SELECT COUNT(*) FROM w WHERE w.{a}) / t.failed_drives END AS share
FROM t""" for a in _ATTRS)

SMART_ATTRIBUTE_LIFT_SQL = """
WITH d AS (
  SELECT serial_number, bool_or(coalesce(failure = 1, false)) AS failed, """ + ", ".join(
    f"bool_or(coalesce({a} > 0, false)) AS {a}" for a in _ATTRS) + """
  FROM drive_days GROUP BY 1),
s AS (
  SELECT COUNT(*) FILTER (WHERE failed) AS fd, COUNT(*) FILTER (WHERE NOT failed) AS hd, """ + ", ".join(
    f"COUNT(*) FILTER (WHERE failed AND {a}) AS wf_{a}, COUNT(*) FILTER (WHERE NOT failed AND {a}) AS wh_{a}"
    for a in _ATTRS) + """
  FROM d)
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS attribute, fd AS failed_drives, hd AS healthy_drives,
       CASE WHEN fd > 0 THEN wf_{a} / fd END AS share_failed,
       CASE WHEN hd > 0 THEN wh_{a} / hd END AS share_healthy,
       CASE WHEN hd > 0 AND wh_{a} > 0 THEN (wf_{a} / fd) / (wh_{a} / hd) END AS lift
FROM s""" for a in _ATTRS)
