"""WARC archives as a Spark data source, and web pages archived through it.

``spark.read.format("warc").load(folder)`` plans a partition per archive file.
Each record is its own gzip member that states its length, so a task reads a
record's headers first and steps over the payload of every record that the
pushed-down filters on type, URI, id or digest reject. Members by other writers,
which may state no length, are read through instead.

``df.write.format("warc").mode("append").save(folder)`` writes one archive per
task, under a name that a repeated attempt overwrites.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import struct
import zlib
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition,
                                    StringStartsWith, WriterCommitMessage)

from diskfleet.session import work_dir
from diskfleet.sources.filesystems import join, open_seekable, resolve, write_stream_atomically
from diskfleet.sources.tables import read_table

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
#: WARC header of each column that filters can be pushed down to.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
#: The archives of one save share this date, as the pages carry none.
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A gzip header with an extra field: its last two values are the member's and the data's length.
_GZIP = "<4sIBBHccHII"
_READ = 1 << 16


def gzip_member(data: bytes) -> bytes:
    """``data`` as a gzip member whose "sl" extra field states its compressed and plain length."""
    packer = zlib.compressobj(6, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = packer.compress(data) + packer.flush() + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)
    return struct.pack(_GZIP, b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"s", b"l", 8, struct.calcsize(_GZIP) + len(body), len(data) & 0xFFFFFFFF) + body


def format_record(row) -> bytes:
    """A response with its payload, or a revisit that only states the payload's length and digest."""
    body = bytes(row.payload or b"") if row.record_type == "response" else b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    headers = {"WARC-Type": row.record_type, "WARC-Record-ID": f"<{row.record_id}>", "WARC-Date": DATE,
               "WARC-Target-URI": quote(row.target_uri or "", safe="%/:=&?~#+!$,;'@()*[]"),
               "WARC-Payload-Digest": f"sha1:{row.payload_digest}", "Content-Type": "application/http; msgtype=response"}
    if row.record_type == "revisit":
        headers |= {"WARC-Refers-To": f"<{row.refers_to}>", "WARC-Profile": PROFILE, "WARC-Truncated": "length"}
    headers["Content-Length"] = str(len(http) + len(body))
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n").encode() + http + body + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


class ArchiveFile:
    """Records of one archive, headers first."""

    def __init__(self, uri: str):
        self.file = open_seekable(uri)
        self.size = self.file.size()

    def __iter__(self) -> Iterator[Record]:
        at = 0
        while at < self.size:
            record = Record(self.file, at)
            yield record
            at = record.end()
        self.file.close()


class Record:
    """One gzip member; what lies behind the headers is decompressed on demand."""

    def __init__(self, file, at: int):
        self.file, self.at, self.unzip, self.data = file, at, zlib.decompressobj(zlib.MAX_WBITS | 16), b""
        file.seek(at)
        first = file.read(_READ)
        known = len(first) >= struct.calcsize(_GZIP) and first[3] & 4 and first[12:14] == b"sl"
        self.length = struct.unpack_from(_GZIP, first)[8] if known else None
        self.next = at + len(first)
        self.data = self.unzip.decompress(first, 4096)
        while b"\r\n\r\n" not in self.data and self._more():
            pass
        head, _, self.data = self.data.partition(b"\r\n\r\n")
        self.headers = _headers(head)

    def _more(self) -> bool:
        """Decompress another piece, if there is one."""
        if self.unzip.eof:
            return False
        pending = self.unzip.unconsumed_tail
        if not pending:
            self.file.seek(self.next)
            pending = self.file.read(_READ)
            self.next += len(pending)
            if not pending:
                raise EOFError("the archive ends within a record")
        self.data += self.unzip.decompress(pending)
        return True

    def content(self) -> tuple[dict[str, str], bytes]:
        """The HTTP headers and the payload that the record holds."""
        pieces, self.data = [self.data], b""
        while self._more():
            pieces.append(self.data)
            self.data = b""
        head, _, body = b"".join(pieces)[:int(self.headers["content-length"])].partition(b"\r\n\r\n")
        return _headers(head), body

    def end(self) -> int:
        """Where the next record begins."""
        if self.length:
            return self.at + self.length
        while self._more():
            self.data = b""
        return self.next - len(self.unzip.unused_data)


class Archive(InputPartition):
    def __init__(self, uri: str):
        self.uri = uri


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.root, self.payload, self.wanted = options["path"], options.get("payload", "keep"), []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over comparisons of header columns with constants."""
        for f in filters:
            name = getattr(f, "attribute", ("",))[0]
            if name in HEADERS and isinstance(f, (EqualTo, In, StringStartsWith)):
                self.wanted.append((name, f))
            else:
                yield f

    def partitions(self) -> list[Archive]:
        filesystem, path = resolve(self.root)
        scheme = self.root[:len(self.root) - len(path)] if self.root.endswith(path) else ""
        found = filesystem.get_file_info(pafs.FileSelector(path, recursive=True))
        return [Archive(scheme + f.path) for f in sorted(found, key=lambda f: f.path)
                if f.is_file and f.path.endswith(".warc.gz") and not posixpath.basename(f.path).startswith(".")]

    def _accepts(self, values: dict[str, str | None]) -> bool:
        for name, f in self.wanted:
            value = values[name]
            if value is None or not (value.startswith(f.value) if isinstance(f, StringStartsWith)
                                     else value in f.value if isinstance(f, In) else value == f.value):
                return False
        return True

    def read(self, partition: Archive) -> Iterator[tuple]:
        for record in ArchiveFile(partition.uri):
            values = {name: record.headers.get(header.lower()) for name, header in HEADERS.items()}
            values |= {name: value.strip("<>") for name, value in values.items() if value and name in ("record_id", "refers_to")}
            values["payload_digest"] = (values["payload_digest"] or "").removeprefix("sha1:") or None
            if not self._accepts(values):
                continue
            length = payload = None
            if self.payload != "skip":
                http, payload = record.content()
                length = int(http.get("content-length", len(payload)))
                if values["record_type"] == "response" and values["payload_digest"] and sha1_base32(payload) != values["payload_digest"]:
                    raise ValueError(f"{partition.uri}: the payload of {values['record_id']} doesn't match its digest")
                if self.payload == "check" or values["record_type"] == "revisit":
                    payload = None
            yield (*(values[name] for name in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")), length, payload)


class Written(WriterCommitMessage):
    pass


class WarcWriter(DataSourceWriter):
    def __init__(self, options: dict[str, str]):
        self.root = options["path"]

    def write(self, iterator: Iterator) -> WriterCommitMessage:
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        write_stream_atomically(join(self.root, name), (gzip_member(format_record(row)) for row in iterator))
        return Written()


class WarcDataSource(DataSource):
    """Options: ``path``, and for reading ``payload``: ``keep`` (the default), ``check`` (verify its digest, return null)
    or ``skip`` (don't decode it; its length is null)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only written to a new folder, with mode append")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to a session, with filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _base32(digest) -> F.Column:
    """Base32 text of a 160-bit digest given in hex."""
    digits = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    five = lambda part, k: F.substring(digits, F.shiftright(part, 35 - 5 * k).bitwiseAND(31).cast("int") + 1, F.lit(1))
    parts = [F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 10).cast("long") for i in range(4)]
    return F.concat(*(five(part, k) for part in parts for k in range(8)))


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """WARC records of web pages (``page_id``, ``url``, ``html``), a row per row.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest id is a response and the others revisit it. Repeated rows of
    that page are all responses, as are all pages whose group has no id. A null
    html is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"))
    first = rows.groupBy("sha1").agg(F.min("page_id").alias("first_id"))
    revisits = (F.col("payload_bytes") >= least_bytes) & F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    uri = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("")))
    return (rows.join(first, "sha1").withColumn("revisits", revisits)
            .select(uri(F.col("page_id")).alias("record_id"), F.when(F.col("revisits"), "revisit").otherwise("response").alias("record_type"),
                    F.col("url").alias("target_uri"), F.when(F.col("revisits"), uri(F.col("first_id"))).alias("refers_to"),
                    _base32(F.col("sha1")).alias("payload_digest"), "payload_bytes",
                    F.when(~F.col("revisits"), F.col("payload")).alias("payload")))


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages to WARC archives in ``folder`` (a new one) and return their records as read back and verified.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` (the page that a revisit repeats) and ``target_uri``.
    """
    spark = pages.sparkSession
    register(spark)
    page_records(pages).write.format("warc").mode("append").save(folder)
    page = lambda name: F.expr(f"try_cast(substring({name}, {len('urn:page:') + 1}) AS bigint)")
    return (spark.read.format("warc").option("payload", "check").load(folder)
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page("refers_to").alias("refers_to"), "target_uri"))


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and catalogued from them."""
    return archive_pages(read_table(spark, tables_dir, "pages"), work_dir(spark, "warc"))
