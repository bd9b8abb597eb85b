"""The published reports and the summaries derived from the same grain.

The daily summary counts records that name a model and sums failures per day;
the yearly report sums failures per calendar year and brand. Both are plain
grouped aggregates: Spark plans a partial aggregate before the shuffle, so a
hot day or brand is combined map-side and only a handful of rows per key and
partition cross the network. Sorting happens after aggregation, on the small
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.functions.brands import brand_of, brand_sql
from diskfleet.functions.calendar import quarter_label
from diskfleet.sources.tables import drive_days


def project_drive_columns(df: DataFrame) -> DataFrame:
    """Keep the three columns both reports are built from."""
    return df.select("date", "model", "failure")


def order_report(df: DataFrame, *keys: str) -> DataFrame:
    """Sort a report ascending by ``keys``, nulls first."""
    return df.orderBy(*[F.asc_nulls_first(k) for k in keys])


def daily_brand_summary(df: DataFrame) -> DataFrame:
    """Records with a model and failures per (date, brand).

    This is the shared grain of both reports (at most one row per brand and
    day), so one scan can feed the daily and yearly reports.
    """
    return (df.groupBy("date", brand_of("model").alias("brand"))
            .agg(F.count("model").alias("count"),
                 F.sum("failure").cast("bigint").alias("failure")))


def daily_summary(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Per date: records with a non-null model, and the sum of failures.

    A null date is its own row; a day whose failures are all null sums to null.
    """
    out = (df.groupBy("date")
           .agg(F.count("model").alias("count"),
                F.sum("failure").cast("bigint").alias("failure")))
    return order_report(out, "date") if ordered else out


def yearly_brand_failures(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Failures per calendar year of ``date`` and brand of ``model``."""
    out = (df.groupBy(F.year("date").alias("year"), brand_of("model").alias("brand"))
           .agg(F.sum("failure").cast("bigint").alias("failure")))
    return order_report(out, "year", "brand") if ordered else out


def daily_from_brand_grain(grain: DataFrame, ordered: bool = True) -> DataFrame:
    """Daily summary summed from :func:`daily_brand_summary` rows."""
    out = (grain.groupBy("date")
           .agg(F.sum("count").cast("bigint").alias("count"),
                F.sum("failure").cast("bigint").alias("failure")))
    return order_report(out, "date") if ordered else out


def yearly_from_brand_grain(grain: DataFrame, ordered: bool = True) -> DataFrame:
    """Yearly brand failures summed from :func:`daily_brand_summary` rows."""
    out = (grain.groupBy(F.year("date").alias("year"), "brand")
           .agg(F.sum("failure").cast("bigint").alias("failure")))
    return order_report(out, "year", "brand") if ordered else out


def model_brands(df: DataFrame) -> DataFrame:
    """Every distinct model string with its brand and record count.

    The brand is classified after aggregation, once per distinct model.
    """
    return (df.groupBy("model").agg(F.count(F.lit(1)).alias("records"))
            .select("model", brand_of("model").alias("brand"), "records"))


def quarterly_brand_failures(df: DataFrame) -> DataFrame:
    """Records and failures per delivery quarter (``Q<n>_<yyyy>``) and brand."""
    return (df.groupBy(quarter_label("date").alias("quarter"), brand_of("model").alias("brand"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("failure").cast("bigint").alias("failures")))


def failures_pivot_brand_year(df: DataFrame, years=(2019, 2020)) -> DataFrame:
    """Yearly brand failures with one ``y<year>`` column per requested year.

    Conditional sums replace ``pivot`` so no extra job is needed to discover
    the pivot values and the whole table is one aggregation.
    """
    dated = df.where(F.col("date").isNotNull())
    year = F.year("date")
    aggs = [F.sum(F.when(year == F.lit(y), F.col("failure"))).cast("bigint").alias(f"y{y}")
            for y in years]
    return dated.groupBy(brand_of("model").alias("brand")).agg(*aggs)


def datacenter_brand_rollup(df: DataFrame) -> DataFrame:
    """Records and failures per (datacenter, brand), per datacenter, and in total.

    ``rollup`` computes the three levels in one aggregation; ``grouping_id``
    tells a subtotal row from a detail row whose datacenter is null.
    """
    out = (df.select("datacenter", brand_of("model").alias("brand"), "failure")
           .rollup("datacenter", "brand")
           .agg(F.count(F.lit(1)).alias("records"),
                F.sum("failure").cast("bigint").alias("failures"),
                F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "detail")
             .when(F.col("gid") == 1, "datacenter")
             .otherwise("total"))
    return out.select(level.alias("level"), "datacenter", "brand", "records", "failures")


def vault_pod_rollup(df: DataFrame) -> DataFrame:
    """Records, distinct drives and failures per vault and pod of the delivery path.

    Day files sit at ``<archive folder>/<vault>/<pod>/<day>.csv``; the vault
    and pod are the second and third path segments (null for other paths).
    """
    parts = F.split("source_file", "/")
    shaped = F.size(parts) == 4
    return (df.groupBy(F.when(shaped, parts.getItem(1)).alias("vault"),
                       F.when(shaped, parts.getItem(2)).alias("pod"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("serial_number").alias("drives"),
                 F.sum("failure").cast("bigint").alias("failures")))


def report_row_counts(reports: dict[str, DataFrame]) -> DataFrame:
    """(report, row_count) for named reports, counted by Spark, one row each."""
    counted = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("report"), "row_count") for name, df in reports.items()]
    out = counted[0]
    for part in counted[1:]:
        out = out.unionByName(part)
    return out


class InconsistentReports(RuntimeError):
    """The daily and yearly reports disagree on the failure total."""


def report_consistency(df: DataFrame) -> DataFrame:
    """One row checking that both reports account for the same failures.

    Both report grains come from one scan: ``GROUPING SETS ((date), (year,
    brand))`` aggregates the daily and the yearly groups together (partial
    aggregation before the shuffle), and a final one-row aggregate sums the
    failures of each report.
    """
    keyed = df.select("date", F.year("date").alias("year"), brand_of("model").alias("brand"), "failure")
    groups = (keyed.groupingSets([["date"], ["year", "brand"]], "date", "year", "brand")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("failure").alias("failure"),
                   F.grouping_id().alias("gid")))
    daily = F.col("gid") == 3
    yearly = F.col("gid") == 4

    def total(which):
        return F.coalesce(F.sum(F.when(which, F.col("failure"))), F.lit(0)).cast("bigint")

    return (groups.agg(F.coalesce(F.sum(F.when(daily, F.col("rows"))), F.lit(0)).cast("bigint").alias("records"),
                       total(daily).alias("daily_failures"), total(yearly).alias("yearly_failures"))
            .withColumn("consistent", F.col("daily_failures") == F.col("yearly_failures")))


def assert_consistent(check: DataFrame) -> None:
    """Raise :class:`InconsistentReports` unless the check row is consistent."""
    row = check.first()
    if row is None or not row["consistent"]:
        raise InconsistentReports(f"daily and yearly failure totals differ: {row}")


# Jobs over a folder of tables.

def daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: records with a non-null model, and the sum of failures.

    Reads the drive records in ``tables_dir``.
    """
    return daily_summary(project_drive_columns(drive_days(spark, tables_dir)))


def yearly_brand_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per calendar year of ``date`` and brand of ``model``.

    Reads the drive records in ``tables_dir``.
    """
    return yearly_brand_failures(project_drive_columns(drive_days(spark, tables_dir)))


def model_brands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct model string with its brand and record count.

    Reads the drive records in ``tables_dir``.
    """
    return model_brands(drive_days(spark, tables_dir))


def daily_brand_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a model and failures per (date, brand), over the drive records in ``tables_dir``."""
    return daily_brand_summary(drive_days(spark, tables_dir))


def quarterly_brand_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and failures per delivery quarter (``Q<n>_<yyyy>``) and brand.

    Reads the drive records in ``tables_dir``.
    """
    return quarterly_brand_failures(drive_days(spark, tables_dir))


def failures_pivot_brand_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly brand failures with one ``y<year>`` column per requested year.

    Reads the drive records in ``tables_dir``.
    """
    return failures_pivot_brand_year(drive_days(spark, tables_dir))


def datacenter_brand_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and failures per (datacenter, brand), per datacenter, and in total.

    Reads the drive records in ``tables_dir``.
    """
    return datacenter_brand_rollup(drive_days(spark, tables_dir))


def project_drive_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three report columns (date, model, failure) of the drive records in ``tables_dir``."""
    return project_drive_columns(drive_days(spark, tables_dir))


def report_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(report, row_count) of the daily and yearly reports.

    Reads the drive records in ``tables_dir``.
    """
    records = project_drive_columns(drive_days(spark, tables_dir))
    return report_row_counts({"daily": daily_summary(records, ordered=False),
                              "yearly": yearly_brand_failures(records, ordered=False)})


def vault_pod_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct drives and failures per vault and pod of the delivery path.

    Reads the drive records in ``tables_dir``.
    """
    return vault_pod_rollup(drive_days(spark, tables_dir))


def report_consistency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row checking that both reports account for the same failures.

    Reads the drive records in ``tables_dir``.
    """
    return report_consistency(drive_days(spark, tables_dir))


# SQL statements of the same reports over a ``drive_days`` view, used to check
# the DataFrame code against an independent engine.

DAILY_SUMMARY_SQL = """
SELECT date, COUNT(model) AS count, CAST(SUM(failure) AS BIGINT) AS failure
FROM drive_days
GROUP BY date
ORDER BY date NULLS FIRST
"""

YEARLY_BRAND_FAILURES_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, {brand_sql()} AS brand,
       CAST(SUM(failure) AS BIGINT) AS failure
FROM drive_days
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2
"""

MODEL_BRANDS_SQL = f"""
SELECT model, {brand_sql()} AS brand, COUNT(*) AS records
FROM drive_days
GROUP BY model
"""

DAILY_BRAND_SUMMARY_SQL = f"""
SELECT date, {brand_sql()} AS brand, COUNT(model) AS count,
       CAST(SUM(failure) AS BIGINT) AS failure
FROM drive_days
GROUP BY 1, 2
"""

QUARTERLY_BRAND_FAILURES_SQL = f"""
SELECT 'Q' || CAST(quarter(date) AS VARCHAR) || '_' || CAST(year(date) AS VARCHAR) AS quarter,
       {brand_sql()} AS brand, COUNT(*) AS records, CAST(SUM(failure) AS BIGINT) AS failures
FROM drive_days
GROUP BY 1, 2
"""

FAILURES_PIVOT_BRAND_YEAR_SQL = f"""
SELECT {brand_sql()} AS brand,
       CAST(SUM(CASE WHEN year(date) = 2019 THEN failure END) AS BIGINT) AS y2019,
       CAST(SUM(CASE WHEN year(date) = 2020 THEN failure END) AS BIGINT) AS y2020
FROM drive_days
WHERE date IS NOT NULL
GROUP BY 1
"""

DATACENTER_BRAND_ROLLUP_SQL = f"""
WITH b AS (SELECT datacenter, {brand_sql()} AS brand, failure FROM drive_days)
SELECT 'detail' AS level, datacenter, brand, COUNT(*) AS records,
       CAST(SUM(failure) AS BIGINT) AS failures
FROM b GROUP BY datacenter, brand
UNION ALL
SELECT 'datacenter', datacenter, CAST(NULL AS VARCHAR), COUNT(*), CAST(SUM(failure) AS BIGINT)
FROM b GROUP BY datacenter
UNION ALL
SELECT 'total', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), COUNT(*), CAST(SUM(failure) AS BIGINT)
FROM b
"""

PROJECT_DRIVE_COLUMNS_SQL = "SELECT date, model, failure FROM drive_days"

REPORT_ROW_COUNTS_SQL = f"""
SELECT 'daily' AS report, (SELECT COUNT(DISTINCT date) + MAX(CASE WHEN date IS NULL THEN 1 ELSE 0 END)
                           FROM drive_days) AS row_count
UNION ALL
SELECT 'yearly', (SELECT COUNT(*) FROM (SELECT DISTINCT year(date), {brand_sql()} FROM drive_days))
"""

VAULT_POD_ROLLUP_SQL = """
SELECT CASE WHEN len(string_split(source_file, '/')) = 4 THEN string_split(source_file, '/')[2] END AS vault,
       CASE WHEN len(string_split(source_file, '/')) = 4 THEN string_split(source_file, '/')[3] END AS pod,
       COUNT(*) AS records, COUNT(DISTINCT serial_number) AS drives,
       CAST(SUM(failure) AS BIGINT) AS failures
FROM drive_days GROUP BY 1, 2
"""

REPORT_CONSISTENCY_SQL = """
SELECT COUNT(*) AS records,
       CAST(COALESCE(SUM(failure), 0) AS BIGINT) AS daily_failures,
       CAST(COALESCE(SUM(failure), 0) AS BIGINT) AS yearly_failures,
       TRUE AS consistent
FROM drive_days
"""
