"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_label(date: Column | str = "date") -> Column:
    """Delivery quarter label ``Q<n>_<yyyy>`` of a date; null for a null date."""
    date = _col(date)
    return F.concat(F.lit("Q"), F.quarter(date).cast("string"), F.lit("_"),
                    F.year(date).cast("string"))


def with_year(df: DataFrame, date: str = "date", name: str = "year") -> DataFrame:
    """Add the calendar year of ``date`` (null for a null date)."""
    return df.withColumn(name, F.year(date))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_micros(date: Column | str, plus_days: int = 0) -> Column:
    """Microseconds since the epoch of 00:00 UTC on ``date + plus_days``."""
    days = F.unix_date(_col(date)) + F.lit(plus_days)
    return days.cast("long") * F.lit(MICROS_PER_DAY)


def loaded_late(date: Column | str, loaded_at: Column | str, days: int = 3) -> Column:
    """True when a record was loaded at or after 00:00 UTC of its date plus ``days``."""
    return F.unix_micros(_col(loaded_at)) >= utc_midnight_micros(date, days)


def delay_days(date: Column | str, loaded_at: Column | str) -> Column:
    """Whole days between a record's date and the UTC date it was loaded."""
    return F.datediff(utc_date(loaded_at), _col(date))
