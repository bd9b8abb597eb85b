"""The data lake of day files: listing, object keys and line-level reading.

A lake can hold millions of small files, so nothing here keeps a list of them in
one place: tasks list the folders, and the files found are rows of a table. Tasks
read the lines of these files too. Long files are cut into ranges, which different
tasks read. Every line comes with its file's header; the typed parse is then the same
Spark SQL as for any other delivery of raw lines.
"""

from __future__ import annotations

import io
import posixpath
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyarrow import fs as pafs

from diskfleet.functions.paths import base_name, is_day_file
from diskfleet.sources.filesystems import open_seekable, resolve
from diskfleet.sources.lines import cut_lines, gathered, range_lines

# Names that Spark's own readers skip, as files and as folders.
_HIDDEN = r"(^|/)(\.|_(?![^/]*=))"


def list_files(spark: SparkSession, root: str, glob: str | None = None,
               recursive: bool = True) -> DataFrame:
    """(path, length, modified) of every file under ``root`` that isn't hidden.

    ``glob`` filters base names as ``pathGlobFilter`` does, e.g. ``2019-01-*.csv``.
    """
    files = _listed(spark, root).where(~F.col("key").rlike(_HIDDEN))
    if not recursive:
        files = files.where(~F.col("key").contains("/"))
    if glob:
        pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.GlobPattern(glob).compiled().pattern()
        files = files.where(base_name("key").rlike(f"^(?:{pattern})$"))
    return files.select(F.concat(F.lit(qualified_root(spark, root) + "/"), "key").alias("path"), "length",
                        F.timestamp_millis("modified").alias("modified"))


def qualified_root(spark: SparkSession, root: str) -> str:
    """``root`` as Spark qualifies it in listed paths (scheme included)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf).makeQualified(hpath).toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if it doesn't exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in system.listStatus(hpath)] if system.exists(hpath) else []


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself, through the cluster's Hadoop file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def with_relative_key(files: DataFrame, qualified: str, path: str = "path") -> DataFrame:
    """Add ``key``: the path relative to the qualified lake root, ``/``-separated."""
    prefix = qualified.rstrip("/") + "/"
    return files.withColumn(
        "key", F.when(F.col(path).startswith(prefix),
                      F.expr(f"substring({path}, {len(prefix) + 1})")))


def lake_day_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Day files under ``root`` with their relative keys (CSV, not hidden or resource forks)."""
    files = with_relative_key(list_files(spark, root, glob), qualified_root(spark, root))
    return files.where(is_day_file(F.col("key")))


ENTRY_SCHEMA = "path string, key string, length long, modified long, is_folder boolean"

# Entries of folders that a task hands on together.
LISTED_TOGETHER = 10_000


def _uri_prefix(root: str) -> str:
    return root.split("://", 1)[0] + "://" if "://" in root and not root.startswith("file:") else ""


def _open_folders(root: str, whole: bool):
    """Replace folders by what lies in them: directly, or by all files below with ``whole``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = resolve(root)
        prefix, columns = _uri_prefix(root), ["path", "key", "length", "modified", "is_folder"]
        rows = []
        for batch in batches:
            yield batch[~batch["is_folder"]]
            waiting = batch.loc[batch["is_folder"], "key"].tolist()
            while waiting:
                key = waiting.pop()
                folder = f"{base.rstrip('/')}/{key}" if key else base
                for info in filesystem.get_file_info(pafs.FileSelector(folder)):
                    own, is_folder = posixpath.join(key, info.base_name), info.type == pafs.FileType.Directory
                    if is_folder and whole:
                        waiting.append(own)
                    elif is_folder or info.type == pafs.FileType.File:
                        rows.append((prefix + info.path, own, info.size or 0, (info.mtime_ns or 0) // 1_000_000, is_folder))
                    if len(rows) == LISTED_TOGETHER:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
        yield pd.DataFrame(rows, columns=columns)
    return run


def _listed(spark: SparkSession, root: str) -> DataFrame:
    """(path, key, length, modified) of every file; two levels of folders are opened before tasks take whole subtrees."""
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries = spark.createDataFrame([("", "", 0, 0, True)], ENTRY_SCHEMA)
    for whole in (False, False, True):
        entries = entries.repartition(tasks).mapInPandas(_open_folders(root, whole), ENTRY_SCHEMA)
    return entries.drop("is_folder")


def list_all_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, key, length) of every file under ``root``, hidden ones included.

    A folder that doesn't exist has none. Tasks list the folders, so the list is
    never in one place.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], "path string, key string, length long")
    return _listed(spark, root).select("path", "key", "length")


HEADER_SCHEMA = "file_path string, key string, length long, header string"

# Largest header table, in measured bytes of text, broadcast to the line-reading tasks.
MAX_HEADER_BROADCAST_BYTES = 64 << 20

# Bytes read at a time from the start of a file until its header line ends.
HEADER_PROBE_BYTES = 1 << 16

# Bytes of a long file that one task reads at a time.
RANGE_BYTES = 64 << 20


def _first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        heads = []
        for path in batch["file_path"]:
            filesystem, local = resolve(path)
            with filesystem.open_input_stream(local) as stream:
                head = chunk = stream.read(HEADER_PROBE_BYTES)
                while chunk and b"\n" not in chunk:
                    chunk = stream.read(HEADER_PROBE_BYTES)
                    head += chunk
            heads.append(head.split(b"\n", 1)[0].decode("utf-8", errors="replace"))
        yield batch.assign(header=heads)


def lake_headers(spark: SparkSession, root: str, glob: str | None = None, only: DataFrame | None = None) -> DataFrame:
    """(file_path, key, length, header) of the lake's day files, or of those whose ``key`` is in the table ``only``.

    The header is a file's first line, read from its first bytes only.
    """
    files = lake_day_files(spark, root, glob)
    if only is not None:
        files = files.join(only.select("key").distinct(), "key", "left_semi")
    return files.select(F.col("path").alias("file_path"), "key", "length").mapInPandas(_first_lines, HEADER_SCHEMA)


def header_kinds(headers: DataFrame, *names: str) -> DataFrame:
    """The different headers of a stored table of files, each once, with ``header_id`` and what else is known of them (``names``).

    Files are many, their headers few. The table is shipped to every task if its text is small enough.
    """
    kinds = headers.groupBy(F.md5("header").alias("header_id")).agg(*(F.first(name).alias(name) for name in ("header", *names))).checkpoint(eager=True)
    # What is worked out from a header takes about as much again.
    held = kinds.agg(F.sum(2 * F.length("header"))).first()[0] or 0
    return F.broadcast(kinds) if held <= MAX_HEADER_BROADCAST_BYTES else kinds


def _file_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def each() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, key, start, length, header_id in zip(*(column.to_pylist() for column in batch.columns)):
                with open_seekable(path) as file, io.BufferedReader(file) as stream:
                    for chunk in range_lines(stream, start, length):
                        lines = cut_lines(chunk)
                        yield pa.RecordBatch.from_arrays([pa.repeat(key, len(lines)), lines, pa.repeat(header_id, len(lines))],
                                                         ["path", "line", "header_id"])
    yield from gathered(each())


def read_lake_lines(spark: SparkSession, root: str, glob: str | None = None,
                    headers: DataFrame | None = None) -> DataFrame:
    """Lines of the lake's day files with each file's header.

    ``headers`` is a stored table like that of :func:`lake_headers`, by default of all
    day files; only the files that it lists are opened. What else it says of a header
    (further columns, the same for equal headers) comes with the lines. The output has
    ``path`` (relative key), ``line`` and ``header``; line numbers are not tracked, and
    the header line itself is recognized by its text.
    """
    if headers is None:
        headers = lake_headers(spark, root, glob).checkpoint(eager=True)
    more = [name for name in headers.columns if name not in ("file_path", "key", "length", "header")]
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(RANGE_BYTES).cast("long"))
    ranges = headers.select("file_path", "key", "length", F.md5("header").alias("header_id"), F.explode(starts).alias("start")).select(
        "file_path", "key", "start", F.least(F.lit(RANGE_BYTES), F.col("length") - F.col("start")).alias("length"), "header_id")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = ranges.repartition(tasks).mapInArrow(_file_lines, "path string, line string, header_id string")
    return lines.join(header_kinds(headers, *more), "header_id").select(
        "path", F.lit(None).cast("int").alias("line_no"), "line", "header", *more)


def file_catalog(spark: SparkSession, root: str, suffix: str | None = ".csv") -> DataFrame:
    """(path, key, length) of all files under ``root`` whose names end in ``suffix``."""
    files = list_all_files(spark, root)
    if suffix:
        files = files.where(F.col("key").endswith(suffix))
    return files


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a folder (or glob) of headed CSV files as one table.

    With ``schema`` the columns are declared (bound by position, header
    checked); without, types are inferred. For day files whose headers vary,
    use :func:`read_drive_stats`, which binds by each file's own header.
    """
    reader = spark.read.option("header", "true")
    reader = reader.schema(schema).option("enforceSchema", "false") if schema else reader.option(
        "inferSchema", "true")
    return reader.csv(path)
