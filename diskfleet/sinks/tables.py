"""Columnar table writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a Parquet table at ``path``.

    With ``partition_by`` and mode ``overwrite`` only the partitions present
    in ``df`` are replaced (dynamic partition overwrite); other partitions of
    an existing table stay as they are.
    """
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df``, even when ``df`` reads that table.

    ``df`` is first materialized as a reliable checkpoint in the shared
    checkpoint folder, which cuts its lineage to the old files; the overwrite
    then cannot read what it is deleting. If the job dies before the
    overwrite starts, the old contents remain.
    """
    snapshot = df.checkpoint(eager=True)
    snapshot.write.mode("overwrite").format("parquet").save(path)
    return df.sparkSession.read.parquet(path)
