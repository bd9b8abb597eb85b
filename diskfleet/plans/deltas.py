"""Both published reports kept current from each day file's own share of them.

The reports are sums, so a file's share is its own small (date, brand) aggregate. A
refresh reads new and re-delivered files only, takes back the shares of withdrawn
ones, and adds up the rest.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.functions.brands import brand_of
from diskfleet.operators.reports import daily_from_brand_grain, yearly_from_brand_grain
from diskfleet.sources.summaries import refresh_summaries

SHARE_SCHEMA = "key string, date date, brand string, count bigint, failure bigint"


def file_shares(records: DataFrame) -> DataFrame:
    """Each file's share of both reports: records with a model and failures per file (``path``), date and brand."""
    return (records.groupBy(F.col("path").alias("key"), "date", brand_of("model").alias("brand"))
            .agg(F.count("model").alias("count"), F.sum("failure").cast("bigint").alias("failure")))


class Refresh(NamedTuple):
    """The reports after a refresh, and how many files it read and took back."""

    daily: DataFrame
    yearly: DataFrame
    read: int
    withdrawn: int


def refresh_reports(spark: SparkSession, lake_root: str, state_root: str) -> Refresh:
    """Bring the file shares stored in ``state_root`` in step with the lake and add up both reports.

    Groups left without records disappear from the reports.
    """
    shares = refresh_summaries(spark, lake_root, state_root, file_shares, SHARE_SCHEMA)
    return Refresh(daily_from_brand_grain(shares.rows), yearly_from_brand_grain(shares.rows), shares.read, shares.withdrawn)


def both_reports(daily: DataFrame, yearly: DataFrame) -> DataFrame:
    """Both reports in one table: ``report``, ``date``, ``year``, ``brand``, ``count``, ``failure``; what a report lacks is null."""
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    return daily.select(F.lit("daily").alias("report"), "date", none("int", "year"), none("string", "brand"), "count", "failure").unionByName(
        yearly.select(F.lit("yearly").alias("report"), none("date", "date"), "year", "brand", none("bigint", "count"), "failure"))
