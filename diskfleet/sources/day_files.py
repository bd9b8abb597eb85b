"""Typed drive records from the raw lines of CSV day files.

Deliveries drift: files insert a ``datacenter`` column, reorder columns, drop
``failure``, start with a byte-order mark, end lines with carriage returns,
quote fields, repeat the header inside the file, and carry malformed values.
A positional CSV schema silently mis-binds such files, so here every file's
own header (line 1) decides which field is which.

Everything is Spark SQL: lines are split with a quote-aware regular
expression, bound to their file's header by field name, and parsed with
``try_*`` casts so malformed values become nulls instead of failing the job.
The header table (one row per file) is joined to the lines by path; adaptive
execution broadcasts it when it is small and splits a skewed file's lines
across tasks when it is not.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from diskfleet.functions.paths import is_day_file
from diskfleet.schemas import DAY_FILE_COLUMNS, REPORT_INPUT_COLUMNS, REQUIRED_DAY_FILE_COLUMNS
from diskfleet.session import work_dir
from diskfleet.sources.lake import lake_headers, read_lake_lines
from diskfleet.sources.tables import read_table

log = logging.getLogger(__name__)

# A comma and the field after it; commas inside double quotes belong to the field.
_QUOTED_FIELD = r',((?:"[^"]*"|[^",]++|")*+)'
# A whole day string in ISO form, checked before parsing.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# An integer: optional sign and digits, nothing else.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"

# Columns that are parsed from text, with their target types.
TYPED_COLUMNS = tuple((n, t) for n, t in DAY_FILE_COLUMNS if not isinstance(t, T.StringType))


def _unquote(field: Column) -> Column:
    """Remove CSV quoting from one field: outer quotes and doubled inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), r'"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_csv_line(line: Column, fields: Column | int = 0) -> Column:
    """Fields of one CSV line, quotes removed, white space kept.

    Lines without a quote, nearly all, are split at their commas alone. Either
    way the cost grows with the line's length, not with its square. Where only
    the first ``fields`` fields are needed, the rest of such a line stays unread
    (and comes as one more field).
    """
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_QUOTED_FIELD), F.lit(1)), _unquote)
    limit = F.when(fields > 0, fields + 1).otherwise(-1) if isinstance(fields, Column) else fields + 1 if fields else -1
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", limit))


def parse_value(raw: Column, dtype: T.DataType) -> Column:
    """Typed value of a field's text; null when empty or malformed."""
    if isinstance(dtype, T.DateType):
        return F.when(raw.rlike(_DATE_TEXT),
                      F.try_to_timestamp(raw, F.lit("yyyy-MM-dd")).cast("date"))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.when(raw.rlike(_INTEGER_TEXT), raw.try_cast(dtype))
    return F.when(raw != "", raw)


def _clean(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.regexp_replace(line, "\r$", "")).otherwise(line)


def _header_text(raw: Column) -> Column:
    text = _clean(raw)
    return F.when(text.startswith("\ufeff"), F.substring(text, 2, 1 << 30)).otherwise(text)


def day_file_headers(lines: DataFrame) -> DataFrame:
    """One row per day file: its header text and header field names."""
    heads = (lines.where(is_day_file("path") & (F.col("line_no") == 1))
             .select("path", _header_text(F.col("line")).alias("header")))
    return heads.withColumn("fields", split_csv_line(F.col("header")))


def _missing(fields: Column, required: Sequence[str]) -> Column:
    return F.filter(F.array(*[F.lit(c) for c in required]),
                    lambda c: ~F.array_contains(fields, c))


def _binding(fields: Column, required: Sequence[str], columns: Sequence[str]) -> Column:
    """What a header's fields say about its lines, worked out once per header.

    ``accepted`` tells whether every ``required`` column is there, ``places`` has
    each column's place (0 if absent), and ``reach`` is the last of them.
    """
    places = [F.array_position(fields, name).cast("int").alias(name) for name in columns]
    reach = F.greatest(*places, F.lit(0)) if places else F.lit(0)
    return F.struct((F.size(_missing(fields, required)) == 0).alias("accepted"), F.struct(*places).alias("places"), reach.alias("reach"))


def with_binding(headers: DataFrame, columns: Sequence[str] = tuple(n for n, _ in DAY_FILE_COLUMNS)) -> DataFrame:
    """Adds to a table of ``header`` texts what :func:`bound_fields` needs to know of them, so that no line works it out again."""
    fields = split_csv_line(_header_text(F.col("header")))
    return headers.withColumn("binding", _binding(fields, REQUIRED_DAY_FILE_COLUMNS, columns))


def bound_fields(lines: DataFrame, required: Sequence[str] = REQUIRED_DAY_FILE_COLUMNS,
                 columns: Sequence[str] = tuple(n for n, _ in DAY_FILE_COLUMNS),
                 keep: Sequence[str] = ()) -> DataFrame:
    """Data lines of accepted files with each named column's raw text.

    Accepted files have every ``required`` column in their header. Empty
    lines and lines equal to the header are not data. A column the header
    lacks, or a line too short to reach it, gives null text. ``keep`` names
    input columns carried through unchanged (such as the archive name).
    """
    if "header" in lines.columns:
        # Lines read from files carry their file's header: no join needed.
        # The header line itself (with or without its byte-order mark) is
        # recognized by its text, since line numbers may be unknown.
        binding = F.col("binding") if "binding" in lines.columns else _binding(
            split_csv_line(_header_text(F.col("header"))), required, columns)
        joined = (lines.where(is_day_file("path") & F.coalesce(F.col("line_no") > 1, F.lit(True)))
                  .select(*keep, "path", "line_no", _header_text(F.col("line")).alias("text"),
                          _header_text(F.col("header")).alias("header"), binding.alias("binding")))
    else:
        heads = day_file_headers(lines).select("path", "header", _binding(F.col("fields"), required, columns).alias("binding"))
        body = (lines.where(F.col("line_no") > 1)
                .select(*keep, "path", "line_no", _clean(F.col("line")).alias("text")))
        joined = body.join(heads.where("binding.accepted"), "path")
    joined = joined.where(F.col("binding.accepted") & (F.col("text") != "") & (F.col("text") != F.col("header")))
    # Split each line once, as far as needed; the per-column lookups below then read the array.
    split = joined.select(*keep, "path", "line_no", "binding.places",
                          split_csv_line(F.col("text"), F.col("binding.reach")).alias("values"))
    raw = []
    for name in columns:
        place = F.col(f"places.{name}")
        raw.append(F.when(place > 0, F.try_element_at(F.col("values"), place)).alias(name))
    return split.select(*keep, "path", F.col("line_no").cast("int").alias("line_no"), *raw)


def parse_day_files(lines: DataFrame, keep: Sequence[str] = (),
                    columns: Sequence[str] = tuple(n for n, _ in DAY_FILE_COLUMNS)) -> DataFrame:
    """Typed drive records (their ``columns``), one per data line of every accepted day file."""
    raw = bound_fields(lines, columns=columns, keep=keep)
    typed = [parse_value(F.col(n), t).cast(t).alias(n) for n, t in DAY_FILE_COLUMNS if n in columns]
    return raw.select(*keep, "path", "line_no", *typed)


def read_lake_records(spark: SparkSession, lake_root: str, glob: str | None = None,
                      columns: Sequence[str] = tuple(n for n, _ in DAY_FILE_COLUMNS),
                      only: DataFrame | None = None) -> DataFrame:
    """Typed drive records of every day file under ``lake_root`` (optionally by name glob).

    Lines are read no further than the last of ``columns``, so naming few makes wide
    files fast. ``only`` is a table of keys; other files aren't opened.

    Files whose header lacks a required column are quarantined: each is named,
    with the columns it lacks, in a table whose path is logged as a warning.
    """
    headers = with_binding(lake_headers(spark, lake_root, glob, only), columns).checkpoint(eager=True)
    missing = _missing(split_csv_line(_header_text(F.col("header"))), REQUIRED_DAY_FILE_COLUMNS)
    rejected = headers.where("NOT binding.accepted")
    if not rejected.isEmpty():
        path = work_dir(spark, "rejected-day-files")
        rejected.select(F.col("key").alias("path"), missing.alias("missing")).write.parquet(path)
        log.warning("day files without a required column were left out; they are listed in %s", path)
    return parse_day_files(read_lake_lines(spark, lake_root, glob, headers), columns=columns)


def read_drive_stats(spark: SparkSession, lake_root: str, glob: str | None = None) -> DataFrame:
    """The three report columns (date, model, failure) of the lake's day files."""
    return read_lake_records(spark, lake_root, glob, REPORT_INPUT_COLUMNS).select(*REPORT_INPUT_COLUMNS)


def quarantine_day_files(lines: DataFrame) -> DataFrame:
    """What the reader rejects: missing required columns and unparseable values.

    A file missing a required column gives one ``missing_column`` row per
    absent column (line_no null). In accepted files every non-empty field
    that does not parse as its type gives one ``bad_value`` row.
    """
    heads = day_file_headers(lines)
    missing = (heads.select("path", F.explode(_missing(F.col("fields"), REQUIRED_DAY_FILE_COLUMNS))
                            .alias("column_name"))
               .select("path", F.lit(None).cast("int").alias("line_no"),
                       F.lit("missing_column").alias("reason"), "column_name"))
    raw = bound_fields(lines)
    checks = F.array(*[
        F.struct(F.lit(n).alias("column_name"),
                 ((F.col(n) != "") & parse_value(F.col(n), t).isNull()).alias("bad"))
        for n, t in TYPED_COLUMNS])
    bad = (raw.select("path", "line_no", F.explode(checks).alias("c"))
           .where(F.col("c.bad"))
           .select("path", "line_no", F.lit("bad_value").alias("reason"),
                   F.col("c.column_name").alias("column_name")))
    return missing.unionByName(bad)


def header_variants(lines: DataFrame,
                    required: Sequence[str] = REQUIRED_DAY_FILE_COLUMNS) -> DataFrame:
    """Distinct day-file headers, how many files use each, and missing required columns."""
    heads = day_file_headers(lines)
    return (heads.groupBy("header")
            .agg(F.count_distinct("path").alias("files"), F.first("fields").alias("fields"))
            .select("header", "files", _missing(F.col("fields"), required).alias("missing")))


# SQL statements of the same reader over a ``raw_lines`` view. Fields are
# extracted with a match pattern instead of a split, as an independent check.

_SQL_FIELDS = (
    "list_transform(regexp_extract_all({x}, '(?:^|,)(\"(?:[^\"]|\"\")*\"|[^,]*)', 1), "
    "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
    "THEN replace(f[2:-2], '\"\"', '\"') ELSE f END)")

_SQL_FILES = f"""
l AS (
  SELECT path, line_no, regexp_replace(line, '\\r$', '') AS text FROM raw_lines
  WHERE ends_with(path, '.csv') AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
    AND NOT regexp_matches(path, '(^|/)__MACOSX/')),
h AS (
  SELECT path, header, {_SQL_FIELDS.format(x='header')} AS fields
  FROM (SELECT path, regexp_replace(text, '^\\x{{FEFF}}', '') AS header FROM l WHERE line_no = 1)),
acc AS (
  SELECT * FROM h
  WHERE list_contains(fields, 'date') AND list_contains(fields, 'model')
    AND list_contains(fields, 'failure')),
d AS (
  SELECT l.path, l.line_no, acc.fields, {_SQL_FIELDS.format(x='l.text')} AS v
  FROM l JOIN acc USING (path)
  WHERE l.line_no > 1 AND l.text <> '' AND l.text <> acc.header),
b AS (
  SELECT path, line_no, {", ".join(f"v[list_position(fields, '{n}')] AS {n}" for n, _ in DAY_FILE_COLUMNS)}
  FROM d)"""


def _sql_typed(name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.DateType):
        return (f"CASE WHEN regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN CAST(try_strptime({name}, '%Y-%m-%d') AS DATE) END")
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        sql_type = "INTEGER" if isinstance(dtype, T.IntegerType) else "BIGINT"
        return f"CASE WHEN regexp_full_match({name}, '[+-]?[0-9]+') THEN TRY_CAST({name} AS {sql_type}) END"
    return f"NULLIF({name}, '')"


PARSE_DAY_FILES_SQL = f"""
WITH {_SQL_FILES}
SELECT path, CAST(line_no AS INTEGER) AS line_no,
       {", ".join(f"{_sql_typed(n, t)} AS {n}" for n, t in DAY_FILE_COLUMNS)}
FROM b
"""

QUARANTINE_DAY_FILES_SQL = f"""
WITH {_SQL_FILES},
req AS (SELECT unnest(['date', 'model', 'failure']) AS column_name)
SELECT h.path, CAST(NULL AS INTEGER) AS line_no, 'missing_column' AS reason, req.column_name
FROM h, req WHERE NOT list_contains(h.fields, req.column_name)
""" + "".join(f"""UNION ALL
SELECT path, CAST(line_no AS INTEGER), 'bad_value', '{n}' FROM b
WHERE {n} <> '' AND ({_sql_typed(n, t)}) IS NULL
""" for n, t in TYPED_COLUMNS)

HEADER_VARIANTS_SQL = f"""
WITH {_SQL_FILES}
SELECT header, COUNT(DISTINCT path) AS files,
       list_filter(['date', 'model', 'failure'], lambda c: NOT list_contains(first(fields), c)) AS missing
FROM h GROUP BY header
"""


# Jobs over a folder of tables.

def parse_day_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed drive records, one per data line of every accepted day file.

    Reads the raw day-file lines in ``tables_dir``.
    """
    return parse_day_files(read_table(spark, tables_dir, "raw_lines"))


def quarantine_day_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the reader rejects: missing required columns and unparseable values.

    Reads the raw day-file lines in ``tables_dir``.
    """
    return quarantine_day_files(read_table(spark, tables_dir, "raw_lines"))


def header_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct day-file headers, how many files use each, and missing required columns.

    Reads the raw day-file lines in ``tables_dir``.
    """
    return header_variants(read_table(spark, tables_dir, "raw_lines"))
