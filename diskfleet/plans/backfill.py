"""Loading quarters of records one by one, with a ledger of what is finished.

A backfill over many archives takes long, and one bad archive must not cost the
others. Every quarter is loaded into a folder of its own. Once all its records are
there, an entry in the ledger names the folder and what the archive looked like. The
record table is what the ledger names, so a quarter shows wholly or not at all. A
run skips quarters whose archive is as it was, loads the rest, and fails at the end if
any of them did.
"""

from __future__ import annotations

import json
import logging
import urllib.request
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.schemas import DAY_FILE_COLUMNS
from diskfleet.sources.archives import FETCH_TIMEOUT_SECONDS, fetch_archives, read_archives
from diskfleet.sources.filesystems import join, read_chunks, resolve, write_stream_atomically
from diskfleet.sources.lake import folder_names

log = logging.getLogger(__name__)

RECORD_SCHEMA = "archive string, member string, " + ", ".join(f"{name} {kind.simpleString()}" for name, kind in DAY_FILE_COLUMNS)
LEDGER_SCHEMA = "quarter string, run int, folder string, archive_state string"


class BackfillFailed(RuntimeError):
    """Some quarters could not be loaded; the others are finished and stay."""


def archive_state(url: str) -> str:
    """What tells a changed archive from an unchanged one without reading it: its length and its time or tag."""
    if url.startswith(("http://", "https://")):
        with urllib.request.urlopen(urllib.request.Request(url, method="HEAD"), timeout=FETCH_TIMEOUT_SECONDS) as reply:
            return json.dumps([reply.headers.get(name) for name in ("Content-Length", "ETag", "Last-Modified")])
    filesystem, path = resolve(url)
    info = filesystem.get_file_info(path)
    return json.dumps([info.size, info.mtime_ns])


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The newest entry of every finished quarter: ``quarter``, ``run``, ``folder`` of its records and ``archive_state``."""
    entries = {}
    for name in folder_names(spark, join(root, "ledger")):
        if not name.startswith("."):
            entry = json.loads(b"".join(read_chunks(join(root, f"ledger/{name}"))))
            if entry["run"] >= entries.get(entry["quarter"], entry)["run"]:
                entries[entry["quarter"]] = entry
    return spark.createDataFrame([tuple(entry[c] for c in ("quarter", "run", "folder", "archive_state")) for entry in entries.values()], LEDGER_SCHEMA)


def read_backfilled(spark: SparkSession, root: str) -> DataFrame:
    """All records of finished quarters, with their ``quarter``."""
    records = spark.createDataFrame([], f"quarter string, {RECORD_SCHEMA}")
    for entry in read_ledger(spark, root).collect():
        own = spark.read.schema(RECORD_SCHEMA).parquet(join(root, f"records/{entry.folder}"))
        records = records.unionByName(own.select(F.lit(entry.quarter).alias("quarter"), "*"))
    return records


def backfill_quarters(archives: DataFrame, root: str, download_root: str) -> list[str]:
    """Load the archives (``quarter``, ``url``, ``archive``) that aren't finished or have changed; returns their quarters.

    Each archive's members are read by many tasks. A changed archive's records
    replace those loaded before. If a quarter fails, the others are still loaded,
    and ``BackfillFailed`` names it. Only one run may work at a time.
    """
    spark = archives.sparkSession
    finished = {entry.quarter: entry for entry in read_ledger(spark, root).collect()}
    run = 1 + len(folder_names(spark, join(root, "runs")))
    write_stream_atomically(join(root, f"runs/{run}"), [b"started"])
    loaded, failed = [], {}
    for row in archives.select("quarter", "url", "archive").orderBy("quarter").collect():
        try:
            state = archive_state(row.url)
            if row.quarter in finished and finished[row.quarter].archive_state == state:
                continue
            folder = uuid.uuid4().hex
            one = spark.createDataFrame([tuple(row)], "quarter string, url string, archive string")
            fetched = fetch_archives(one, join(download_root, folder)).checkpoint(eager=True)
            read_archives(fetched).write.parquet(join(root, f"records/{folder}"))
            entry = {"quarter": row.quarter, "run": run, "folder": folder, "archive_state": state}
            write_stream_atomically(join(root, f"ledger/{row.quarter}-{run}"), [json.dumps(entry).encode()])
            loaded.append(row.quarter)
        except Exception as exc:
            log.warning("quarter %s failed", row.quarter, exc_info=True)
            failed[row.quarter] = exc
    if failed:
        raise BackfillFailed(f"not loaded: {', '.join(failed)}") from next(iter(failed.values()))
    return loaded


def backfill_report(spark: SparkSession, root: str) -> DataFrame:
    """Per finished quarter: the run that loaded it, its ``records`` and the sum of their ``failure`` as ``failures``."""
    sums = read_backfilled(spark, root).groupBy("quarter").agg(F.count(F.lit(1)).alias("records"), F.sum("failure").cast("bigint").alias("failures"))
    return (read_ledger(spark, root).join(sums, "quarter", "left")
            .select("quarter", F.col("run").alias("loaded_in_run"), F.coalesce("records", F.lit(0)).alias("records"), "failures"))
