"""File-system access from tasks, for any URI scheme pyarrow understands.

Executors read and write lake files, archives and uploads through these
helpers, so the same code runs on a local folder, HDFS or an object store.
Writes go to a temporary name next to the destination and are renamed into
place once complete, so a retried task never exposes a partial file.
"""

from __future__ import annotations

import os
import posixpath
import uuid

from pyarrow import fs as pafs


def split_uri(uri: str) -> tuple[str, str]:
    """A URI's scheme and bucket (or host), and the key behind them as plain text.

    Keys may hold spaces, ``%`` and ``#``, which mean something else in a URI.
    """
    scheme, rest = uri.split("://", 1)
    if scheme in ("s3a", "s3n"):  # Hadoop's names for what pyarrow calls s3
        scheme = "s3"
    bucket, _, key = rest.partition("/")
    return f"{scheme}://{bucket}", key


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and in-filesystem path of a URI or plain local path."""
    if uri.startswith("file:"):
        # Spark lists local files as plain (not percent-encoded) file: paths,
        # so the scheme is stripped as text rather than parsed as a URL.
        path = uri[len("file://"):] if uri.startswith("file://") else uri[len("file:"):]
        return pafs.LocalFileSystem(), path
    if "://" in uri:
        root, key = split_uri(uri)
        filesystem, base = pafs.FileSystem.from_uri(root)
        return filesystem, f"{base.rstrip('/')}/{key}" if key else base
    return pafs.LocalFileSystem(), os.path.abspath(uri)


def join(root: str, relative: str) -> str:
    """``root`` joined with a ``/``-separated relative path."""
    return root.rstrip("/") + "/" + relative.lstrip("/")


def is_inside(relative: str) -> bool:
    """True when a relative path cannot escape the folder it is joined to."""
    if relative.startswith("/") or "\\" in relative:
        return False
    return ".." not in relative.split("/")


def write_stream_atomically(dest_uri: str, chunks) -> int:
    """Write an iterable of byte chunks to ``dest_uri`` via a temporary name.

    Object stores show a file only once it is complete, so there it is written
    under its own name.
    Returns the number of bytes written. Parent folders are created.
    """
    filesystem, path = resolve(dest_uri)
    parent = posixpath.dirname(path)
    if parent:
        filesystem.create_dir(parent, recursive=True)
    direct = filesystem.type_name in ("s3", "gcs", "abfs")
    tmp = path if direct else posixpath.join(parent, f".{posixpath.basename(path)}.{uuid.uuid4().hex}.part")
    written = 0
    try:
        with filesystem.open_output_stream(tmp) as out:
            for chunk in chunks:
                out.write(chunk)
                written += len(chunk)
        if not direct:
            filesystem.move(tmp, path)
    except BaseException:
        try:
            filesystem.delete_file(tmp)
        except OSError:
            pass
        raise
    return written


def read_chunks(uri: str, size: int = 1 << 20):
    """Byte chunks of the file at ``uri``."""
    filesystem, path = resolve(uri)
    with filesystem.open_input_stream(path) as stream:
        while True:
            chunk = stream.read(size)
            if not chunk:
                break
            yield chunk


def open_seekable(uri: str):
    """A seekable binary file for random access (ZIP directories need it)."""
    filesystem, path = resolve(uri)
    return filesystem.open_input_file(path)
