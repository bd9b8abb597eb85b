"""Failure rates and fleet size, counting each drive-day once.

A drive-day is a distinct (date, serial_number) pair; re-delivered copies of a
record must not inflate either the exposure or the failure count. Every rate
here is therefore two aggregations: first to the distinct drive-day within the
output group (partial aggregation collapses copies map-side, and the shuffle
hashes on the full key so no single brand or model lands in one task), then a
small regroup to the output grain. Windows only run over already-aggregated
per-day or per-model rows, whose count is bounded by the calendar or by the
number of models, never by the number of records.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from diskfleet.functions.brands import brand_of, brand_sql
from diskfleet.functions.calendar import quarter_label
from diskfleet.sources.tables import drive_days

# Hours in an average calendar year (365.25 days), the unit of drive age.
HOURS_PER_YEAR = 8766


def annualized_rate(failures: Column | str, drive_days: Column | str) -> Column:
    """Annualized failure rate in percent: 100 * failures * 365 / drive_days."""
    failures = F.col(failures) if isinstance(failures, str) else failures
    drive_days = F.col(drive_days) if isinstance(drive_days, str) else drive_days
    return F.when(drive_days > 0,
                  F.lit(100.0) * failures * F.lit(365) / drive_days).cast("double")


def _failed(col: str = "failure") -> Column:
    return F.coalesce(F.col(col) == 1, F.lit(False))


def drive_day_flags(df: DataFrame, *keys: Column | str) -> DataFrame:
    """One row per (keys, date, serial_number) with ``failed``: any copy had failure = 1."""
    return (df.groupBy(*keys, "date", "serial_number")
            .agg(F.max(_failed()).alias("failed")))


def afr_by_model(df: DataFrame) -> DataFrame:
    """Annualized failure rate per exact model string over the whole period."""
    pairs = drive_day_flags(df, "model")
    return (pairs.groupBy("model")
            .agg(F.count("date").alias("drive_days"),
                 F.count(F.when(F.col("failed"), 1)).alias("failures"))
            .withColumn("afr", annualized_rate("failures", "drive_days")))


# Two-sided 95% normal quantile, for Poisson confidence bounds.
Z_95 = 1.959963984540054

# Below this many events Poisson bounds come from an exact table, above it
# from Byar's approximation (relative error under 0.2% from 10 events up).
EXACT_BOUND_EVENTS = 10


def _poisson_cdf(k: int, mean: float) -> float:
    term = total = math.exp(-mean)
    for i in range(1, k + 1):
        term *= mean / i
        total += term
    return total


def exact_poisson_bounds(k: int, tail: float = 0.025) -> tuple[float, float]:
    """Exact two-sided Poisson bounds for a small count, by bisection on the CDF."""
    def solve(too_low, hi):
        lo = 0.0
        for _ in range(200):
            mid = (lo + hi) / 2
            lo, hi = (mid, hi) if too_low(mid) else (lo, mid)
        return (lo + hi) / 2
    lower = 0.0 if k == 0 else solve(lambda m: 1 - _poisson_cdf(k - 1, m) < tail, 10.0 * k + 10)
    upper = solve(lambda m: _poisson_cdf(k, m) > tail, 10.0 * k + 20)
    return lower, upper


def poisson_bounds(events: Column, z: float = Z_95) -> tuple[Column, Column]:
    """Lower and upper 95% confidence bounds of a Poisson count.

    Counts below ``EXACT_BOUND_EVENTS`` take exact bounds from a small table
    computed once by bisection; larger counts use Byar's approximation.
    """
    d = events.cast("double")
    lower = d * F.pow(F.lit(1.0) - F.lit(1.0) / (F.lit(9.0) * d) - F.lit(z) / (F.lit(3.0) * F.sqrt(d)), 3)
    d1 = d + F.lit(1.0)
    upper = d1 * F.pow(F.lit(1.0) - F.lit(1.0) / (F.lit(9.0) * d1) + F.lit(z) / (F.lit(3.0) * F.sqrt(d1)), 3)
    for k in range(EXACT_BOUND_EVENTS):
        lo, hi = exact_poisson_bounds(k)
        lower = F.when(events == k, F.lit(lo)).otherwise(lower)
        upper = F.when(events == k, F.lit(hi)).otherwise(upper)
    return lower, upper


def afr_confidence_by_model(df: DataFrame) -> DataFrame:
    """Annualized failure rate per model with 95% Poisson confidence bounds.

    Failures over exposure are treated as a Poisson count, so a model with
    few drive-days gets a wide interval rather than an extreme point rate.
    """
    base = afr_by_model(df)
    lower, upper = poisson_bounds(F.col("failures"))
    return base.select("model", "drive_days", "failures", "afr",
                       annualized_rate(lower, F.col("drive_days")).alias("afr_low"),
                       annualized_rate(upper, F.col("drive_days")).alias("afr_high"))


def model_failure_rank_change(df: DataFrame) -> DataFrame:
    """Per quarter, each model's failure-rate rank and its move since the previous quarter.

    Models are ranked by annualized failure rate within each calendar
    quarter (1 = highest rate, ties share a rank). ``rank_change`` is the
    previous quarter's rank minus this quarter's: positive when a model
    climbs toward the top, null when it had no drive-days the quarter
    before. Windows run over per-model quarterly rows only.
    """
    dated = df.where(F.col("date").isNotNull() & F.col("model").isNotNull())
    pairs = drive_day_flags(dated, "model")
    per = (pairs.groupBy(F.trunc("date", "quarter").alias("quarter_start"), "model")
           .agg(F.count(F.lit(1)).alias("drive_days"),
                F.count(F.when(F.col("failed"), 1)).alias("failures"))
           .withColumn("afr", annualized_rate("failures", "drive_days")))
    ranked = per.withColumn("rank", F.rank().over(
        Window.partitionBy("quarter_start").orderBy(F.desc("afr"))).cast("int"))
    by_model = Window.partitionBy("model").orderBy("quarter_start")
    prev_rank = F.when(F.lag("quarter_start").over(by_model) == F.add_months("quarter_start", -3),
                       F.lag("rank").over(by_model))
    return (ranked.withColumn("prev_rank", prev_rank.cast("int"))
            .select(quarter_label("quarter_start").alias("quarter"), "model", "drive_days", "failures",
                    "afr", "rank", "prev_rank",
                    (F.col("prev_rank") - F.col("rank")).cast("int").alias("rank_change")))


def afr_by_brand_year(df: DataFrame) -> DataFrame:
    """Annualized failure rate per brand and calendar year; undated rows left out."""
    dated = df.where(F.col("date").isNotNull())
    pairs = drive_day_flags(dated, brand_of("model").alias("brand"))
    return (pairs.groupBy(F.year("date").alias("year"), "brand")
            .agg(F.count(F.lit(1)).alias("drive_days"),
                 F.count(F.when(F.col("failed"), 1)).alias("failures"))
            .withColumn("afr", annualized_rate("failures", "drive_days")))


def fleet_size_daily(df: DataFrame) -> DataFrame:
    """Distinct drives reporting per (date, brand); undated rows left out."""
    return (df.where(F.col("date").isNotNull())
            .groupBy("date", brand_of("model").alias("brand"))
            .agg(F.count_distinct("serial_number").alias("drives")))


def capacity_in_service_daily(df: DataFrame) -> DataFrame:
    """Drives and raw capacity (TB) reporting each day.

    A drive's capacity for the day is its largest non-negative reported value;
    drives with none are counted as unknown. Capacities are summed as
    decimals, which cannot overflow the way a 64-bit sum of bytes would for a
    large fleet.
    """
    per_drive = (df.where(F.col("date").isNotNull())
                 .groupBy("date", "serial_number")
                 .agg(F.max(F.when(F.col("capacity_bytes") >= 0,
                                   F.col("capacity_bytes"))).alias("cap")))
    return (per_drive.groupBy("date")
            .agg(F.count(F.lit(1)).alias("drives"),
                 (F.sum(F.col("cap").cast("decimal(38,0)")).cast("double") / F.lit(1e12))
                 .alias("capacity_tb"),
                 F.count(F.when(F.col("cap").isNull(), 1)).alias("unknown_drives")))


def capacity_class_tb(capacity_bytes: Column | str = "capacity_bytes") -> Column:
    """Capacity of a positive byte count in whole terabytes, rounded half up.

    ``floor((bytes + 0.5 TB) / 1 TB)`` is exact for any count below 2**53 bytes,
    so the half-terabyte boundary never rounds the wrong way.
    """
    c = F.col(capacity_bytes) if isinstance(capacity_bytes, str) else capacity_bytes
    return F.floor((c + F.lit(500_000_000_000)) / F.lit(1_000_000_000_000)).cast("int")


def capacity_mix_by_quarter(df: DataFrame) -> DataFrame:
    """Distinct drives and drive-days per quarter and capacity class."""
    known = df.where(F.col("date").isNotNull() & (F.col("capacity_bytes") > 0))
    per_drive = (known.groupBy(quarter_label("date").alias("quarter"),
                               capacity_class_tb().alias("capacity_tb"), "serial_number")
                 .agg(F.count_distinct("date").alias("days")))
    return (per_drive.groupBy("quarter", "capacity_tb")
            .agg(F.count(F.lit(1)).alias("drives"),
                 F.sum("days").cast("bigint").alias("drive_days")))


def rolling_failure_rate(df: DataFrame, days: int = 30) -> DataFrame:
    """Trailing ``days``-day annualized failure rate per brand for each reporting day.

    Drive-days on different dates are different pairs, so the distinct count in
    a window is the sum of per-day distinct counts; the range window then
    runs over at most one row per brand and day.
    """
    dated = df.where(F.col("date").isNotNull())
    pairs = drive_day_flags(dated, brand_of("model").alias("brand"))
    per_day = (pairs.groupBy("brand", "date")
               .agg(F.count(F.lit(1)).alias("n"),
                    F.count(F.when(F.col("failed"), 1)).alias("f")))
    w = (Window.partitionBy("brand").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), 0))
    return (per_day
            .select("date", "brand",
                    F.sum("n").over(w).cast("bigint").alias("drive_days"),
                    F.sum("f").over(w).cast("bigint").alias("failures"))
            .withColumn(f"afr_{days}d", annualized_rate("failures", "drive_days")))


def top_failing_models_per_year(df: DataFrame, k: int = 5) -> DataFrame:
    """Models with the most failed drive-days per calendar year, ties kept (rank <= k)."""
    failed = df.where(F.col("date").isNotNull() & F.col("model").isNotNull()
                      & (F.col("failure") == 1))
    per_model = (failed.groupBy(F.year("date").alias("year"), "model")
                 .agg(F.count_distinct("date", "serial_number").alias("failures")))
    w = Window.partitionBy("year").orderBy(F.desc("failures"))
    return (per_model.withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= k)
            .select("year", "model", "failures", F.col("rank").cast("int").alias("rank")))


def latest_per_drive_day(df: DataFrame, *columns: str, tiebreak: str | None = None) -> DataFrame:
    """Per dated (date, serial_number): ``columns`` of the row loaded last.

    ``tiebreak`` orders rows loaded at the same instant (largest wins). A
    struct maximum is an ordinary aggregate, so copies combine map-side.
    """
    order = ["loaded_at"] + ([tiebreak] if tiebreak else [])
    payload = [c for c in columns if c not in order]
    best = F.max(F.struct(*order, *payload)).alias("best")
    return (df.where(F.col("date").isNotNull())
            .groupBy("date", "serial_number").agg(best)
            .select("date", "serial_number", *[F.col(f"best.{c}").alias(c) for c in order + payload]))


def afr_by_age_bucket(df: DataFrame) -> DataFrame:
    """Annualized failure rate per brand and whole years of power-on time."""
    ex = latest_per_drive_day(df, "model", "failure", tiebreak="smart_9_raw")
    ex = ex.where(F.col("smart_9_raw").isNotNull())
    return (ex.groupBy(brand_of("model").alias("brand"),
                       F.floor(F.col("smart_9_raw") / HOURS_PER_YEAR).cast("int").alias("age_years"))
            .agg(F.count(F.lit(1)).alias("drive_days"),
                 F.count(F.when(F.col("failure") == 1, 1)).alias("failures"))
            .withColumn("afr", annualized_rate("failures", "drive_days")))


def fleet_age_profile_daily(df: DataFrame) -> DataFrame:
    """Drives in service per day, brand and whole years of power-on time.

    Each dated drive-day counts once, with the age and model of its latest
    delivery (ties: largest power-on hours); drive-days without an age are
    left out. Summed over days, this is the exposure behind
    :func:`afr_by_age_bucket`.
    """
    ex = latest_per_drive_day(df, "model", tiebreak="smart_9_raw").where(F.col("smart_9_raw").isNotNull())
    return (ex.groupBy("date", brand_of("model").alias("brand"),
                       F.floor(F.col("smart_9_raw") / HOURS_PER_YEAR).cast("int").alias("age_years"))
            .agg(F.count(F.lit(1)).alias("drives")))


def failures_by_datacenter_month(df: DataFrame) -> DataFrame:
    """Drive-days, failed drive-days and annualized failure rate per datacenter and month.

    Undated rows are left out; records without a datacenter form their own
    group. Drive-days count each (date, serial) once per datacenter.
    """
    dated = df.where(F.col("date").isNotNull())
    pairs = drive_day_flags(dated, "datacenter")
    return (pairs.groupBy("datacenter", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("drive_days"),
                 F.count(F.when(F.col("failed"), 1)).alias("failures"))
            .withColumn("afr", annualized_rate("failures", "drive_days")))


def monthly_failures_trend(df: DataFrame) -> DataFrame:
    """Failures per brand and calendar month with the change from the month before."""
    monthly = (df.where(F.col("date").isNotNull())
               .groupBy(brand_of("model").alias("brand"), F.trunc("date", "month").alias("month"))
               .agg(F.coalesce(F.sum("failure"), F.lit(0)).cast("bigint").alias("failures")))
    w = Window.partitionBy("brand").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev = F.when(prev_month == F.add_months("month", -1), F.lag("failures").over(w))
    return (monthly.withColumn("prev_failures", prev.cast("bigint"))
            .withColumn("change", F.col("failures") - F.col("prev_failures")))


def shrunk_afr_by_model(df: DataFrame, prior_drive_days: float = 36_500.0) -> DataFrame:
    """Per-model annualized failure rate shrunk toward the model's brand rate.

    Each model's daily failure probability is a beta-binomial posterior mean
    with the brand's pooled rate as prior, worth ``prior_drive_days`` of
    exposure: (failures + m * brand_rate) / (drive_days + m). Models with
    little exposure move toward their brand; well-observed models keep their
    own rate.
    """
    per_model = (afr_by_model(df)
                 .withColumn("brand", brand_of("model")))
    per_brand = (per_model.groupBy("brand")
                 .agg(F.sum("drive_days").alias("brand_drive_days"),
                      F.sum("failures").alias("brand_failures")))
    m = F.lit(float(prior_drive_days))
    brand_rate = F.when(F.col("brand_drive_days") > 0,
                        F.col("brand_failures") / F.col("brand_drive_days")).otherwise(F.lit(0.0))
    shrunk_rate = (F.col("failures") + m * brand_rate) / (F.col("drive_days") + m)
    return (per_model.join(per_brand, "brand")
            .select("model", "brand", "drive_days", "failures", "afr",
                    annualized_rate("brand_failures", "brand_drive_days").alias("brand_afr"),
                    (F.lit(100.0) * F.lit(365) * shrunk_rate).alias("shrunk_afr")))


# Jobs over a folder of tables.

def afr_by_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualized failure rate per exact model string over the whole period.

    Reads the drive records in ``tables_dir``.
    """
    return afr_by_model(drive_days(spark, tables_dir))


def afr_confidence_by_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualized failure rate per model with 95% Poisson confidence bounds.

    Reads the drive records in ``tables_dir``.
    """
    return afr_confidence_by_model(drive_days(spark, tables_dir))


def model_failure_rank_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quarter, each model's failure-rate rank and its move since the previous quarter.

    Reads the drive records in ``tables_dir``.
    """
    return model_failure_rank_change(drive_days(spark, tables_dir))


def afr_by_brand_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualized failure rate per brand and calendar year; undated rows left out.

    Reads the drive records in ``tables_dir``.
    """
    return afr_by_brand_year(drive_days(spark, tables_dir))


def fleet_size_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct drives reporting per (date, brand); undated rows left out.

    Reads the drive records in ``tables_dir``.
    """
    return fleet_size_daily(drive_days(spark, tables_dir))


def capacity_in_service_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drives and raw capacity (TB) reporting each day, over the drive records in ``tables_dir``."""
    return capacity_in_service_daily(drive_days(spark, tables_dir))


def capacity_mix_by_quarter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct drives and drive-days per quarter and capacity class.

    Reads the drive records in ``tables_dir``.
    """
    return capacity_mix_by_quarter(drive_days(spark, tables_dir))


def rolling_30d_failure_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 30-day annualized failure rate per brand for each reporting day.

    Reads the drive records in ``tables_dir``.
    """
    return rolling_failure_rate(drive_days(spark, tables_dir), 30)


def top_failing_models_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five models with the most failed drive-days per calendar year, ties kept.

    Reads the drive records in ``tables_dir``.
    """
    return top_failing_models_per_year(drive_days(spark, tables_dir), 5)


def afr_by_age_bucket_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualized failure rate per brand and whole years of power-on time.

    Reads the drive records in ``tables_dir``.
    """
    return afr_by_age_bucket(drive_days(spark, tables_dir))


def fleet_age_profile_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drives in service per day, brand and age year, over the drive records in ``tables_dir``."""
    return fleet_age_profile_daily(drive_days(spark, tables_dir))


def failures_by_datacenter_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure rates per datacenter and month, over the drive records in ``tables_dir``."""
    return failures_by_datacenter_month(drive_days(spark, tables_dir))


def monthly_failures_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per brand and calendar month with the change from the month before.

    Reads the drive records in ``tables_dir``.
    """
    return monthly_failures_trend(drive_days(spark, tables_dir))


def shrunk_afr_by_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model annualized failure rate shrunk toward the model's brand rate.

    Reads the drive records in ``tables_dir``.
    """
    return shrunk_afr_by_model(drive_days(spark, tables_dir))


# SQL statements of the same rates over a ``drive_days`` view.

_AFR = "CASE WHEN {d} > 0 THEN CAST(100 AS DOUBLE) * {f} * 365 / {d} END"

AFR_BY_MODEL_SQL = f"""
WITH p AS (
  SELECT model, date, serial_number, bool_or(coalesce(failure = 1, false)) AS failed
  FROM drive_days GROUP BY 1, 2, 3)
SELECT model, COUNT(date) AS drive_days, COUNT(*) FILTER (WHERE failed) AS failures,
       {_AFR.format(d='COUNT(date)', f='COUNT(*) FILTER (WHERE failed)')} AS afr
FROM p GROUP BY model
"""

_SMALL_BOUNDS = ", ".join(f"({k}, {lo!r}, {hi!r})" for k, (lo, hi) in
                          ((k, exact_poisson_bounds(k)) for k in range(EXACT_BOUND_EVENTS)))

AFR_CONFIDENCE_BY_MODEL_SQL = f"""
WITH a AS ({AFR_BY_MODEL_SQL}),
t(k, lo, hi) AS (VALUES {_SMALL_BOUNDS}),
b AS (
  SELECT a.*, CAST(failures AS DOUBLE) AS d, t.lo, t.hi FROM a LEFT JOIN t ON a.failures = t.k)
SELECT model, drive_days, failures, afr,
       {_AFR.format(d='drive_days', f='coalesce(lo, d * pow(1 - 1 / (9 * d) - 1.959963984540054 / (3 * sqrt(d)), 3))')} AS afr_low,
       {_AFR.format(d='drive_days', f='coalesce(hi, (d + 1) * pow(1 - 1 / (9 * (d + 1)) + 1.959963984540054 / (3 * sqrt(d + 1)), 3))')} AS afr_high
FROM b
"""

MODEL_FAILURE_RANK_CHANGE_SQL = f"""
WITH p AS (
  SELECT model, CAST(date_trunc('quarter', date) AS DATE) AS q, date, serial_number,
         bool_or(coalesce(failure = 1, false)) AS failed
  FROM drive_days WHERE date IS NOT NULL AND model IS NOT NULL GROUP BY 1, 2, 3, 4),
m AS (
  SELECT q, model, COUNT(*) AS drive_days, COUNT(*) FILTER (WHERE failed) AS failures,
         {_AFR.format(d='COUNT(*)', f='COUNT(*) FILTER (WHERE failed)')} AS afr
  FROM p GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY q ORDER BY afr DESC) AS INTEGER) AS rank FROM m)
SELECT 'Q' || CAST(quarter(a.q) AS VARCHAR) || '_' || CAST(year(a.q) AS VARCHAR) AS quarter,
       a.model, a.drive_days, a.failures, a.afr, a.rank, b.rank AS prev_rank,
       CAST(b.rank - a.rank AS INTEGER) AS rank_change
FROM r a LEFT JOIN r b ON a.model = b.model AND b.q = CAST(a.q - INTERVAL 3 MONTH AS DATE)
"""

AFR_BY_BRAND_YEAR_SQL = f"""
WITH p AS (
  SELECT {brand_sql()} AS brand, date, serial_number,
         bool_or(coalesce(failure = 1, false)) AS failed
  FROM drive_days WHERE date IS NOT NULL GROUP BY 1, 2, 3)
SELECT CAST(year(date) AS INTEGER) AS year, brand, COUNT(*) AS drive_days,
       COUNT(*) FILTER (WHERE failed) AS failures,
       {_AFR.format(d='COUNT(*)', f='COUNT(*) FILTER (WHERE failed)')} AS afr
FROM p GROUP BY 1, 2
"""

FLEET_SIZE_DAILY_SQL = f"""
SELECT date, {brand_sql()} AS brand, COUNT(DISTINCT serial_number) AS drives
FROM drive_days WHERE date IS NOT NULL GROUP BY 1, 2
"""

CAPACITY_IN_SERVICE_DAILY_SQL = """
WITH d AS (
  SELECT date, serial_number, MAX(CASE WHEN capacity_bytes >= 0 THEN capacity_bytes END) AS cap
  FROM drive_days WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT date, COUNT(*) AS drives, CAST(SUM(CAST(cap AS HUGEINT)) AS DOUBLE) / 1e12 AS capacity_tb,
       COUNT(*) FILTER (WHERE cap IS NULL) AS unknown_drives
FROM d GROUP BY date
"""

CAPACITY_MIX_BY_QUARTER_SQL = """
WITH k AS (
  SELECT 'Q' || CAST(quarter(date) AS VARCHAR) || '_' || CAST(year(date) AS VARCHAR) AS quarter,
         CAST((capacity_bytes + 500000000000) // 1000000000000 AS INTEGER) AS capacity_tb,
         serial_number, date
  FROM drive_days WHERE date IS NOT NULL AND capacity_bytes > 0)
SELECT quarter, capacity_tb, COUNT(DISTINCT serial_number) AS drives,
       COUNT(DISTINCT (date, serial_number)) AS drive_days
FROM k GROUP BY 1, 2
"""

ROLLING_30D_FAILURE_RATE_SQL = f"""
WITH p AS (
  SELECT {brand_sql()} AS brand, date, serial_number,
         bool_or(coalesce(failure = 1, false)) AS failed
  FROM drive_days WHERE date IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT brand, date, COUNT(*) AS n, COUNT(*) FILTER (WHERE failed) AS f FROM p GROUP BY 1, 2),
w AS (
  SELECT date, brand,
         CAST(SUM(n) OVER (PARTITION BY brand ORDER BY date
              RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS drive_days,
         CAST(SUM(f) OVER (PARTITION BY brand ORDER BY date
              RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS failures
  FROM d)
SELECT date, brand, drive_days, failures, {_AFR.format(d='drive_days', f='failures')} AS afr_30d FROM w
"""

TOP_FAILING_MODELS_PER_YEAR_SQL = """
WITH m AS (
  SELECT CAST(year(date) AS INTEGER) AS year, model,
         COUNT(DISTINCT (date, serial_number)) AS failures
  FROM drive_days
  WHERE date IS NOT NULL AND model IS NOT NULL AND failure = 1
  GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY failures DESC) AS INTEGER) AS rank FROM m)
SELECT year, model, failures, rank FROM r WHERE rank <= 5
"""

AFR_BY_AGE_BUCKET_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (
           PARTITION BY date, serial_number
           ORDER BY loaded_at DESC, smart_9_raw DESC NULLS LAST,
                    model DESC NULLS LAST, failure DESC NULLS LAST) AS rn
  FROM drive_days WHERE date IS NOT NULL),
e AS (SELECT * FROM r WHERE rn = 1 AND smart_9_raw IS NOT NULL)
SELECT {brand_sql()} AS brand, CAST(floor(smart_9_raw / 8766) AS INTEGER) AS age_years,
       COUNT(*) AS drive_days, COUNT(*) FILTER (WHERE failure = 1) AS failures,
       {_AFR.format(d='COUNT(*)', f='COUNT(*) FILTER (WHERE failure = 1)')} AS afr
FROM e GROUP BY 1, 2
"""

FLEET_AGE_PROFILE_DAILY_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (
           PARTITION BY date, serial_number
           ORDER BY loaded_at DESC, smart_9_raw DESC NULLS LAST, model DESC NULLS LAST) AS rn
  FROM drive_days WHERE date IS NOT NULL)
SELECT date, {brand_sql()} AS brand, CAST(floor(smart_9_raw / 8766) AS INTEGER) AS age_years,
       COUNT(*) AS drives
FROM r WHERE rn = 1 AND smart_9_raw IS NOT NULL GROUP BY 1, 2, 3
"""

FAILURES_BY_DATACENTER_MONTH_SQL = f"""
WITH p AS (
  SELECT datacenter, date, serial_number, bool_or(coalesce(failure = 1, false)) AS failed
  FROM drive_days WHERE date IS NOT NULL GROUP BY 1, 2, 3)
SELECT datacenter, CAST(date_trunc('month', date) AS DATE) AS month, COUNT(*) AS drive_days,
       COUNT(*) FILTER (WHERE failed) AS failures,
       {_AFR.format(d='COUNT(*)', f='COUNT(*) FILTER (WHERE failed)')} AS afr
FROM p GROUP BY 1, 2
"""

MONTHLY_FAILURES_TREND_SQL = f"""
WITH m AS (
  SELECT {brand_sql()} AS brand, CAST(date_trunc('month', date) AS DATE) AS month,
         CAST(COALESCE(SUM(failure), 0) AS BIGINT) AS failures
  FROM drive_days WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT a.brand, a.month, a.failures, b.failures AS prev_failures, a.failures - b.failures AS change
FROM m a LEFT JOIN m b ON a.brand = b.brand AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""
