"""Large archives fetched in byte ranges by many tasks, each checked, then joined.

One download of an archive uses one connection, and one that stalls starts again from
the first byte. Here a table has a row per range, so ranges arrive side by side and a
failed one is requested again alone. Ranges are stored as they arrive. An archive is
joined from ranges that still have their checksums, and gets its name when it is whole.
"""

from __future__ import annotations

import hashlib
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diskfleet.session import work_dir
from diskfleet.sources.archives import FETCH_TIMEOUT_SECONDS, ArchiveFetchError
from diskfleet.sources.filesystems import join, open_seekable, read_chunks, resolve, write_stream_atomically

RANGE_BYTES = 64 << 20
ATTEMPTS = 4
RANGE_SCHEMA = "archive string, range_no bigint, bytes bigint, md5 string, requests int"


def source_size(url: str) -> int:
    """Length of an archive, without reading it."""
    if url.startswith(("http://", "https://")):
        with urllib.request.urlopen(urllib.request.Request(url, method="HEAD"), timeout=FETCH_TIMEOUT_SECONDS) as reply:
            if reply.headers.get("Content-Length") is None:
                raise ArchiveFetchError(f"{url} doesn't tell its length")
            return int(reply.headers["Content-Length"])
    filesystem, path = resolve(url)
    return filesystem.get_file_info(path).size or 0


def read_range(url: str, start: int, length: int) -> Iterator[bytes]:
    """Byte chunks of one range of an archive."""
    if url.startswith(("http://", "https://")):
        wanted = urllib.request.Request(url, headers={"Range": f"bytes={start}-{start + length - 1}"})
        with urllib.request.urlopen(wanted, timeout=FETCH_TIMEOUT_SECONDS) as reply:
            if reply.status != 206:
                raise ArchiveFetchError(f"{url}: HTTP {reply.status} instead of a range")
            while chunk := reply.read(1 << 20):
                yield chunk
        return
    with open_seekable(url) as file:
        file.seek(start)
        while length and (chunk := file.read(min(length, 1 << 20))):
            length -= len(chunk)
            yield chunk


def _sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(size=[source_size(url) for url in batch["url"]])


def _fetch_ranges(parts_root: str, range_bytes: int, read: Callable[[str, int, int], Iterator[bytes]]):
    def fetched(archive: str, url: str, number: int, length: int) -> tuple:
        for request in range(1, ATTEMPTS + 1):
            digest = hashlib.md5()

            def checked() -> Iterator[bytes]:
                arrived = 0
                for chunk in read(url, number * range_bytes, length):
                    digest.update(chunk)
                    arrived += len(chunk)
                    yield chunk
                if arrived != length:
                    raise ArchiveFetchError(f"{arrived} of {length} bytes arrived")
            try:
                write_stream_atomically(join(parts_root, f"{archive}/{number}"), checked())
                return archive, number, length, digest.hexdigest(), request
            except Exception as exc:
                failure = exc
        raise ArchiveFetchError(f"cannot fetch range {number} of {url}: {failure}") from failure

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [fetched(*row) for row in zip(*(batch[c] for c in ("archive", "url", "range_no", "length")))]
            yield pd.DataFrame(rows, columns=["archive", "range_no", "bytes", "md5", "requests"])
    return run


def _join_ranges(parts_root: str, dest_root: str):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("range_no")
        archive = rows["archive"].iloc[0]

        def checked() -> Iterator[bytes]:
            for number, md5 in zip(rows["range_no"], rows["md5"]):
                digest = hashlib.md5()
                for chunk in read_chunks(join(parts_root, f"{archive}/{number}")):
                    digest.update(chunk)
                    yield chunk
                if digest.hexdigest() != md5:
                    raise ArchiveFetchError(f"range {number} of {archive} has changed since it arrived")
        size = write_stream_atomically(join(dest_root, archive), checked())
        if size != rows["bytes"].sum():
            raise ArchiveFetchError(f"{archive} has {size} bytes instead of {rows['bytes'].sum()}")
        return rows
    return run


def fetch_in_ranges(archives: DataFrame, dest_root: str, range_bytes: int = RANGE_BYTES,
                    read: Callable[[str, int, int], Iterator[bytes]] = read_range) -> DataFrame:
    """Fetch every archive (``archive``, ``url``) to ``dest_root/archive``, in ranges of ``range_bytes``.

    Returns a row per range: ``archive``, ``range_no``, ``bytes``, ``md5`` and the number
    of ``requests`` that it took. A range that can't be fetched in 4 requests fails the
    job; the archives that are complete by then stay, the others don't appear. An empty
    archive is one empty range. ``read`` gives a range's bytes from a location.
    """
    spark = archives.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = work_dir(spark, "archive-ranges")
    sized = archives.select("archive", "url").repartition(tasks).mapInPandas(_sizes, "archive string, url string, size bigint")
    last = F.greatest(F.ceil(F.col("size") / range_bytes) - 1, F.lit(0))
    ranges = (sized.select("archive", "url", "size", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("range_no"))
              .withColumn("length", F.least(F.lit(range_bytes), F.col("size") - F.col("range_no") * range_bytes)))
    fetched = ranges.repartition(tasks).mapInPandas(_fetch_ranges(parts, range_bytes, read), RANGE_SCHEMA).checkpoint(eager=True)
    # A task gets an archive's list of ranges, not their bytes, and streams these into one file.
    return fetched.groupBy("archive").applyInPandas(_join_ranges(parts, dest_root), RANGE_SCHEMA).checkpoint(eager=True)
