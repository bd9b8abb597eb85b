"""Columnar tables in a folder, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.

    Parquet keeps column pruning and filter pushdown at the scan, so each job
    reads only the columns it names.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def drive_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily drive records: one row per drive per reported day (with re-deliveries)."""
    return read_table(spark, tables_dir, "drive_days")
