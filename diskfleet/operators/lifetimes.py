"""Per-drive histories: lifetimes, reporting gaps, label checks and survival.

Every per-drive view first collapses records to one row per (serial, date).
That aggregate runs map-side before the shuffle, so a drive-day re-delivered
many times costs one row; the second step then works per drive on at most one
row per calendar day. Survival analysis then reduces the fleet to counts per
(brand, duration, event), whose size is bounded by the calendar, before any
per-brand computation.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diskfleet.functions.brands import BRAND_RULES, DEFAULT_BRAND, brand_of, brand_sql
from diskfleet.sources.tables import drive_days


def _failed() -> Column:
    return F.coalesce(F.col("failure") == 1, F.lit(False))


def drive_lifetimes(df: DataFrame) -> DataFrame:
    """One row per serial: first and last report, days reported, model, failure.

    The model is the one on the latest-dated row (then latest loaded, then
    greatest string); a null model is used only when the drive has no other.
    """
    per_day = (df.groupBy("serial_number", "date")
               .agg(F.max(F.struct(F.col("model").isNotNull().alias("has_model"),
                                   "loaded_at", "model")).alias("best"),
                    F.max(_failed()).alias("failed")))
    pick = F.struct(F.col("best.has_model"), F.col("date"), F.col("best.loaded_at"),
                    F.col("best.model").alias("model"))
    return (per_day.groupBy("serial_number")
            .agg(F.max(pick).alias("pick"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date"),
                 F.count("date").alias("days_reported"),
                 F.max("failed").alias("failed"),
                 F.min(F.when(F.col("failed"), F.col("date"))).alias("failure_date"))
            .select("serial_number", F.col("pick.model").alias("model"), "first_date",
                    "last_date", "days_reported", "failed", "failure_date"))


def _dated_drive_days(df: DataFrame) -> DataFrame:
    return (df.where(F.col("date").isNotNull())
            .groupBy("serial_number", "date")
            .agg(F.max(_failed()).alias("failed")))


def reporting_gaps(df: DataFrame) -> DataFrame:
    """Maximal runs of missing days strictly between a drive's first and last report."""
    days = _dated_drive_days(df).select("serial_number", "date")
    w = Window.partitionBy("serial_number").orderBy("date")
    prev = F.lag("date").over(w)
    return (days.withColumn("prev", prev)
            .where(F.datediff("date", "prev") > 1)
            .select("serial_number",
                    F.date_add("prev", 1).alias("gap_start"),
                    F.date_sub("date", 1).alias("gap_end"),
                    (F.datediff("date", "prev") - 1).cast("int").alias("days_missing")))


def resurrected_drives(df: DataFrame) -> DataFrame:
    """Drives with reports dated after their first recorded failure."""
    days = _dated_drive_days(df)
    by_drive = Window.partitionBy("serial_number")
    marked = days.withColumn("failure_date",
                             F.min(F.when(F.col("failed"), F.col("date"))).over(by_drive))
    return (marked.where(F.col("failure_date").isNotNull())
            .groupBy("serial_number")
            .agg(F.first("failure_date").alias("failure_date"),
                 F.count(F.when(F.col("date") > F.col("failure_date"), 1)).alias("reports_after"),
                 F.max("date").alias("last_date"))
            .where(F.col("reports_after") > 0))


def normalized_model(model: Column | str) -> Column:
    """Model string without surrounding white space, upper-cased."""
    model = F.col(model) if isinstance(model, str) else model
    return F.upper(F.regexp_replace(model, r"^\s+|\s+$", ""))


def serial_model_conflicts(df: DataFrame) -> DataFrame:
    """Drives reported under two or more exact model strings.

    ``normalized_models`` counts what remains after trimming and
    upper-casing: 1 means only formatting differs.
    """
    pairs = (df.where(F.col("model").isNotNull())
             .select("serial_number", "model").distinct())
    return (pairs.groupBy("serial_number")
            .agg(F.array_sort(F.collect_list("model")).alias("models"))
            .where(F.size("models") >= 2)
            .withColumn("normalized_models",
                        F.size(F.array_distinct(F.transform("models", normalized_model)))
                        .cast("int")))


def drive_durations(df: DataFrame) -> DataFrame:
    """One row per dated drive: brand at first report, days in service, failure event.

    The brand comes from the model on the earliest-dated row (the smallest
    brand if copies of that row disagree).
    """
    # Day and brand number in one integer: a minimum over a struct would sort all rows.
    brands = sorted({DEFAULT_BRAND, *(brand for _, brand in BRAND_RULES)})
    number = brand_of("model", [(prefixes, brands.index(brand)) for prefixes, brand in BRAND_RULES],
                      brands.index(DEFAULT_BRAND))
    first = F.min(F.unix_date("date").cast("long") * len(brands) + number)
    per_drive = (df.groupBy("serial_number")
                 .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                      F.max(_failed()).alias("event"), first.alias("first")))
    return (per_drive.where(F.col("first_date").isNotNull())
            .select("serial_number", F.get(F.lit(brands), F.pmod("first", F.lit(len(brands))).cast("int")).alias("brand"),
                    (F.datediff("last_date", "first_date") + 1).cast("int").alias("duration"),
                    F.col("event"), "last_date"))


def duration_counts(durations: DataFrame) -> DataFrame:
    """Drives and events per (brand, duration): the sufficient statistics of survival."""
    return (durations.groupBy("brand", "duration")
            .agg(F.count(F.lit(1)).alias("drives"),
                 F.count(F.when(F.col("event"), 1)).alias("events")))


def survival_curve_by_brand(df: DataFrame) -> DataFrame:
    """Kaplan-Meier survival per brand at each duration with an event.

    Drives without a failure are right-censored at their duration. The
    windows run per brand over at most one row per distinct duration.
    """
    counts = duration_counts(drive_durations(df))
    longer = (Window.partitionBy("brand").orderBy(F.desc("duration"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    upto = (Window.partitionBy("brand").orderBy("duration")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    at_risk = counts.withColumn("at_risk", F.sum("drives").over(longer))
    steps = at_risk.where(F.col("events") > 0)
    return steps.select(
        "brand", F.col("duration").alias("t"), F.col("at_risk").cast("bigint").alias("at_risk"),
        F.col("events").cast("bigint").alias("events"),
        F.product(F.lit(1.0) - F.col("events") / F.col("at_risk")).over(upto).alias("survival"))


def fit_censored_weibull(duration: np.ndarray, event: np.ndarray, weight: np.ndarray):
    """Maximum-likelihood Weibull (shape, scale) for right-censored durations.

    For a fixed shape k the best scale has a closed form, leaving the profile
    score ``d/k + sum_events(log t) - d * E_k[log t]`` (with E_k weighting
    each drive by t**k), which decreases in k; the root is found by bisection
    on log k. Returns (nan, nan) where no finite maximum exists: without events,
    or when all events share one duration that no drive exceeds.
    """
    t = np.asarray(duration, dtype=float)
    e = np.asarray(event, dtype=bool)
    w = np.asarray(weight, dtype=float)
    d = w[e].sum()
    if d <= 0 or t[e].min() == t.max():
        return float("nan"), float("nan")
    lt = np.log(t)
    lw = np.log(w)
    s_log = float((w[e] * lt[e]).sum())

    def log_sum_tk(k):
        a = k * lt + lw
        m = a.max()
        return m + np.log(np.exp(a - m).sum())

    def score(k):
        a = k * lt + lw
        p = np.exp(a - a.max())
        return d / k + s_log - d * float((p * lt).sum() / p.sum())

    lo, hi = np.log(1e-4), np.log(1e3)
    while score(np.exp(hi)) > 0:
        hi += 1
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if score(np.exp(mid)) > 0:
            lo = mid
        else:
            hi = mid
    k = float(np.exp(0.5 * (lo + hi)))
    log_theta = log_sum_tk(k) - np.log(d)
    return k, float(np.exp(log_theta / k))


def weibull_log_likelihood(duration, event, weight, shape: float, scale: float) -> float:
    """Right-censored Weibull log-likelihood, for checking fits."""
    t = np.asarray(duration, dtype=float)
    e = np.asarray(event, dtype=bool)
    w = np.asarray(weight, dtype=float)
    z = (t / scale) ** shape
    log_density = np.log(shape / scale) + (shape - 1) * np.log(t / scale) - z
    return float((w[e] * log_density[e]).sum() - (w[~e] * z[~e]).sum())


WEIBULL_SCHEMA = "brand string, drives bigint, events bigint, shape double, scale double"


def _fit_brand(pdf: pd.DataFrame) -> pd.DataFrame:
    events = int(pdf.loc[pdf["event"], "n"].sum())
    if events == 0:
        return pd.DataFrame(columns=["brand", "drives", "events", "shape", "scale"])
    shape, scale = fit_censored_weibull(pdf["duration"].to_numpy(), pdf["event"].to_numpy(),
                                        pdf["n"].to_numpy())
    return pd.DataFrame({"brand": [pdf["brand"].iloc[0]], "drives": [int(pdf["n"].sum())],
                         "events": [events], "shape": [shape], "scale": [scale]})


def weibull_lifetime_fit_by_brand(df: DataFrame) -> DataFrame:
    """Per-brand Weibull lifetime fit with running and removed drives censored.

    The fleet is first reduced to counts per (brand, duration, event) with
    Spark aggregates; each brand's group then has at most two rows per
    distinct duration, so the per-brand numerical fit sees a calendar-sized
    input however large the fleet is.
    """
    return weibull_fit_from_durations(drive_durations(df))


def weibull_fit_from_durations(durations: DataFrame) -> DataFrame:
    """Per-brand Weibull fit from per-drive (brand, duration, event) rows."""
    counts = durations.groupBy("brand", "duration", "event").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("brand").applyInPandas(_fit_brand, WEIBULL_SCHEMA)


def expected_failures_next_period(df: DataFrame, horizon_days: int = 91,
                                  max_silence_days: int = 30) -> DataFrame:
    """Expected failures per brand among drives still running, over the next period.

    A drive still runs if it hasn't failed and its last report is at most
    ``max_silence_days`` older than the fleet's; others were removed.
    Each running drive of age a (days in service) fails within the horizon h
    with probability 1 - S(a + h) / S(a) under its brand's fitted Weibull
    survival S; the expectation is the sum over drives. The fitted
    parameters have one row per brand rule at most, so they are broadcast.
    A brand whose lifetimes have no fit gets a null expectation.
    """
    durations = drive_durations(df).checkpoint(eager=True)
    fits = weibull_fit_from_durations(durations).select("brand", "shape", "scale")
    newest = durations.agg(F.max("last_date")).first()[0]
    recent = F.datediff(F.lit(newest).cast("date"), "last_date") <= max_silence_days
    running = durations.where(~F.col("event") & recent).join(F.broadcast(fits), "brand")
    a = F.col("duration").cast("double") / F.col("scale")
    b = (F.col("duration").cast("double") + F.lit(float(horizon_days))) / F.col("scale")
    p_fail = F.lit(1.0) - F.exp(F.pow(a, F.col("shape")) - F.pow(b, F.col("shape")))
    return (running.groupBy("brand")
            .agg(F.count(F.lit(1)).alias("drives_in_service"),
                 F.sum(p_fail).alias("expected_failures"),
                 F.first("shape").alias("shape"), F.first("scale").alias("scale")))


# Jobs over a folder of tables.

def drive_lifetimes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per serial: first and last report, days reported, model, failure.

    Reads the drive records in ``tables_dir``.
    """
    return drive_lifetimes(drive_days(spark, tables_dir))


def reporting_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of missing days strictly between a drive's first and last report.

    Reads the drive records in ``tables_dir``.
    """
    return reporting_gaps(drive_days(spark, tables_dir))


def resurrected_drives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drives with reports dated after their first recorded failure.

    Reads the drive records in ``tables_dir``.
    """
    return resurrected_drives(drive_days(spark, tables_dir))


def serial_model_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drives reported under two or more exact model strings, over the drive records in ``tables_dir``."""
    return serial_model_conflicts(drive_days(spark, tables_dir))


def survival_curve_by_brand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kaplan-Meier survival per brand at each duration with an event.

    Reads the drive records in ``tables_dir``.
    """
    return survival_curve_by_brand(drive_days(spark, tables_dir))


def expected_failures_next_quarter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected failures per brand among running drives over the next 91 days.

    Reads the drive records in ``tables_dir``.
    """
    return expected_failures_next_period(drive_days(spark, tables_dir), 91)


def weibull_lifetime_fit_by_brand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-brand Weibull lifetime fit with running and removed drives censored.

    Reads the drive records in ``tables_dir``.
    """
    return weibull_lifetime_fit_by_brand(drive_days(spark, tables_dir))


# SQL statements of the same views over a ``drive_days`` view.

DRIVE_LIFETIMES_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
           PARTITION BY serial_number
           ORDER BY (model IS NOT NULL) DESC, date DESC NULLS LAST, loaded_at DESC,
                    model DESC NULLS LAST) AS rn
  FROM drive_days)
SELECT serial_number,
       MAX(CASE WHEN rn = 1 THEN model END) AS model,
       MIN(date) AS first_date, MAX(date) AS last_date,
       COUNT(DISTINCT date) AS days_reported,
       bool_or(coalesce(failure = 1, false)) AS failed,
       MIN(CASE WHEN failure = 1 THEN date END) AS failure_date
FROM r GROUP BY serial_number
"""

REPORTING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT serial_number, date FROM drive_days WHERE date IS NOT NULL),
l AS (SELECT serial_number, date, lag(date) OVER (PARTITION BY serial_number ORDER BY date) AS prev FROM d)
SELECT serial_number, CAST(prev + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end,
       CAST(date - prev - 1 AS INTEGER) AS days_missing
FROM l WHERE date - prev > 1
"""

RESURRECTED_DRIVES_SQL = """
WITH f AS (
  SELECT serial_number, MIN(date) AS failure_date FROM drive_days
  WHERE failure = 1 AND date IS NOT NULL GROUP BY 1)
SELECT f.serial_number, f.failure_date,
       COUNT(DISTINCT CASE WHEN d.date > f.failure_date THEN d.date END) AS reports_after,
       MAX(d.date) AS last_date
FROM f JOIN drive_days d USING (serial_number)
GROUP BY 1, 2
HAVING COUNT(DISTINCT CASE WHEN d.date > f.failure_date THEN d.date END) > 0
"""

SERIAL_MODEL_CONFLICTS_SQL = """
WITH p AS (SELECT DISTINCT serial_number, model FROM drive_days WHERE model IS NOT NULL)
SELECT serial_number, list_sort(list(model)) AS models,
       CAST(COUNT(DISTINCT upper(regexp_replace(model, '^\\s+|\\s+$', '', 'g'))) AS INTEGER)
         AS normalized_models
FROM p GROUP BY serial_number HAVING COUNT(*) >= 2
"""

SURVIVAL_CURVE_BY_BRAND_SQL = f"""
WITH s AS (
  SELECT serial_number, MIN(date) AS first_date, MAX(date) AS last_date,
         bool_or(coalesce(failure = 1, false)) AS event
  FROM drive_days GROUP BY 1),
b AS (
  SELECT serial_number, MIN({brand_sql()}) AS brand FROM drive_days d
  WHERE date = (SELECT first_date FROM s WHERE s.serial_number = d.serial_number)
  GROUP BY 1),
dur AS (
  SELECT b.brand, CAST(s.last_date - s.first_date + 1 AS INTEGER) AS duration, s.event
  FROM s JOIN b USING (serial_number) WHERE s.first_date IS NOT NULL),
c AS (SELECT brand, duration, COUNT(*) AS drives, COUNT(*) FILTER (WHERE event) AS events
      FROM dur GROUP BY 1, 2),
r AS (SELECT *, SUM(drives) OVER (PARTITION BY brand ORDER BY duration DESC) AS at_risk FROM c)
SELECT brand, duration AS t, CAST(at_risk AS BIGINT) AS at_risk, events,
       product(1.0 - events / at_risk) OVER (PARTITION BY brand ORDER BY duration
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
FROM r WHERE events > 0
"""
