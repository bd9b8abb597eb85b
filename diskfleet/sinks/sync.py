"""Bringing a bucket in step with the lake by the content of files.

Two listings are compared by key. A file is uploaded if the bucket lacks it or holds
other bytes under its key; a copy of the same length is told apart by its checksum.
What is already there stays unwritten, so a second run uploads nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskfleet.sources.filesystems import join, read_chunks, write_stream_atomically
from diskfleet.sources.lake import list_all_files

SYNC_SCHEMA = "key string, action string, bytes bigint, error string"


def checksum(path: str) -> bytes:
    """SHA-256 of a file's bytes."""
    digest = hashlib.sha256()
    for chunk in read_chunks(path):
        digest.update(chunk)
    return digest.digest()


def _sync(bucket_root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, path, length, stored, stored_length in zip(*(batch[c] for c in ("key", "path", "length", "stored", "stored_length"))):
                held = None if pd.isna(stored_length) else int(stored_length)
                if pd.isna(path):
                    rows.append((key, "extra", held, None))
                    continue
                try:
                    if held is not None and held == length and checksum(path) == checksum(stored):
                        rows.append((key, "unchanged", held, None))
                        continue
                    size = write_stream_atomically(join(bucket_root, key), read_chunks(path))
                    rows.append((key, "uploaded" if held is None else "replaced", size, None))
                except Exception as exc:  # the other files go on
                    rows.append((key, "failed", held, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(rows, columns=["key", "action", "bytes", "error"])
    return run


def sync_files(files: DataFrame, bucket_root: str) -> DataFrame:
    """Upload those of ``files`` (``path``, ``key``, ``length``) that the bucket lacks or holds with other content.

    Returns a row per key in either place: ``action`` (``uploaded``, ``replaced``,
    ``unchanged``, ``extra`` for an object that ``files`` lacks, which stays, or
    ``failed``), ``bytes`` of the object afterwards, and the ``error`` of a failed upload.
    The work is done once, when this is called.
    """
    spark = files.sparkSession
    stored = list_all_files(spark, bucket_root).select("key", F.col("path").alias("stored"), F.col("length").alias("stored_length"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (files.select("path", "key", "length").join(stored, "key", "full").repartition(tasks)
            .mapInPandas(_sync(bucket_root), SYNC_SCHEMA).checkpoint(eager=True))
