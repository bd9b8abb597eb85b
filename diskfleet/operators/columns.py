"""Row-level column operators over the records: projection, prefixes, brand, year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from diskfleet.functions.brands import BRAND_RULES, brand_sql, has_prefix, with_brand
from diskfleet.functions.calendar import with_year
from diskfleet.sources.tables import drive_days


def prefix_flags(df: DataFrame) -> DataFrame:
    """Per record: whether its model matches each brand rule's prefixes.

    Shows the case-sensitive, untrimmed prefix tests the brand rules are
    made of, one boolean column per rule.
    """
    flags = [has_prefix("model", prefixes).alias(brand.lower().replace(" ", "_"))
             for prefixes, brand in BRAND_RULES]
    return df.select("model", *flags)


def prefix_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record: whether its model matches each brand rule's prefixes.

    Reads the drive records in ``tables_dir``.
    """
    return prefix_flags(drive_days(spark, tables_dir))


def with_brand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add a ``brand`` column classified from ``model``, over the drive records in ``tables_dir``."""
    return with_brand(drive_days(spark, tables_dir).select("date", "model", "failure"))


def calendar_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the calendar year of ``date`` (null for a null date), over the drive records in ``tables_dir``."""
    return with_year(drive_days(spark, tables_dir).select("date", "model", "failure"))


PREFIX_MATCH_SQL = "SELECT model, " + ", ".join(
    "(" + " OR ".join(f"starts_with(model, '{p}')" for p in prefixes) + ") AS "
    + brand.lower().replace(" ", "_") for prefixes, brand in BRAND_RULES) + " FROM drive_days"

WITH_BRAND_SQL = f"SELECT date, model, failure, {brand_sql()} AS brand FROM drive_days"

CALENDAR_YEAR_SQL = "SELECT date, model, failure, CAST(year(date) AS INTEGER) AS year FROM drive_days"
