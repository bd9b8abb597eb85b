"""Expressions that classify archive members and lake paths.

Day files are members ending in ``.csv`` (case-sensitive) whose base name does
not start with a dot and that are not under a ``__MACOSX`` folder. A member is
unsafe to expand when it is absolute or has a ``..`` segment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """Last ``/``-separated segment of a path."""
    return F.substring_index(_col(path), "/", -1)


def is_directory_entry(member: Column | str) -> Column:
    return _col(member).endswith("/")


def is_unsafe_path(member: Column | str) -> Column:
    """Absolute paths and paths with a ``..`` segment escape the lake root."""
    member = _col(member)
    return member.startswith("/") | member.rlike(r"(^|/)\.\.(/|$)")


def is_junk_member(member: Column | str) -> Column:
    """Resource-fork folders and hidden files that archivers add."""
    member = _col(member)
    return member.rlike(r"(^|/)__MACOSX(/|$)") | base_name(member).startswith(".")


def has_csv_suffix(path: Column | str) -> Column:
    return _col(path).endswith(".csv")


def is_day_file(path: Column | str) -> Column:
    """A CSV day file: ``.csv`` suffix, not hidden, not under ``__MACOSX/``.

    Readers ask this of every line, so it searches for plain text only.
    """
    path = _col(path)
    return (has_csv_suffix(path)
            & ~base_name(path).startswith(".")
            & ~(path.startswith("__MACOSX/") | path.contains("/__MACOSX/")))


def member_action(member: Column | str) -> Column:
    """What expansion does with an archive member, first rule that applies."""
    member = _col(member)
    return (F.when(is_directory_entry(member), "directory")
            .when(is_unsafe_path(member), "unsafe")
            .when(is_junk_member(member), "junk")
            .when(has_csv_suffix(base_name(member)), "day_file")
            .otherwise("other"))
