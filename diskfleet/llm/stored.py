"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from diskfleet.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result is computed once however often it is used, and losing an
    executor costs no recomputation of what came before it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of a few numbers each that every task can hold (about 50 MB).
SMALL_ROWS = 1_000_000


def small_side(df: DataFrame) -> DataFrame:
    """Mark a stored table of numbers for a broadcast join if it has few enough rows, else leave the join to a shuffle."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df
