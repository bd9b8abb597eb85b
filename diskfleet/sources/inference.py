"""Column types inferred from day files, merged over files whose columns differ.

Every value fits a set of types: ``7`` is an INT, a BIGINT and a DOUBLE, while
``2019-01-07`` is a DATE only. Sets are kept as bits, so the types that a whole
column fits are the bitwise AND over its values. Tasks merge their own values
first, and one aggregate gives all columns, however many lines a file has.

Unlike Spark's own inference, columns are told apart by name and not by place, so
a file with an inserted column doesn't turn its neighbours' types into strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.functions.paths import is_day_file
from diskfleet.sources.day_files import split_csv_line
from diskfleet.sources.lake import lake_headers, read_lake_lines
from diskfleet.sources.tables import read_table

#: Types from narrow to wide; a column gets the first that all its values fit.
TYPES = ("INT", "BIGINT", "DOUBLE", "DATE", "STRING")
_BIT = {name: 1 << i for i, name in enumerate(TYPES)}
_ANY = sum(_BIT.values())
_WHOLE, _DECIMAL, _DAY = r"^-?[0-9]+$", r"^-?[0-9]+(\.[0-9]+)?$", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def fitting_types(value: Column) -> Column:
    """Bits of all types that a text fits; white space makes it a STRING."""
    bits = lambda *names: F.lit(sum(_BIT[name] for name in names))
    whole = (F.when(value.try_cast("int").isNotNull(), bits("INT", "BIGINT", "DOUBLE", "STRING"))
             .when(value.try_cast("bigint").isNotNull(), bits("BIGINT", "DOUBLE", "STRING")).otherwise(bits("DOUBLE", "STRING")))
    day = value.rlike(_DAY) & F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).isNotNull()
    return (F.when(value.rlike(_WHOLE), whole).when(value.rlike(_DECIMAL), bits("DOUBLE", "STRING"))
            .when(day, bits("DATE", "STRING")).otherwise(bits("STRING")))


def _fields(line: Column) -> Column:
    """Fields of a line without byte-order marks, carriage returns at its end and quotes."""
    return split_csv_line(F.regexp_replace(line, "^\ufeff+|\r+$", ""))


def infer_types(lines: DataFrame) -> DataFrame:
    """Inferred type of every column that a day file's header names.

    ``lines`` has ``path``, ``line_no`` and ``line``, and ``header`` if the lines carry
    their file's. Returns ``column_name``, ``inferred_type`` (one of ``TYPES``; STRING
    for a column without values), ``filled`` and ``empty``: its values, and the
    records of files with this column that have none. Empty lines and repeated
    headers are no records.
    """
    lines = lines.where(is_day_file("path"))
    if "header" in lines.columns:
        heads = lines.select("header").distinct().select(_fields(F.col("header")).alias("names"))
        records = lines.select(_fields(F.col("header")).alias("names"), _fields(F.col("line")).alias("values"))
    else:
        heads = lines.where("line_no = 1").select("path", _fields(F.col("line")).alias("names"))
        records = lines.where("line_no > 1").select("path", _fields(F.col("line")).alias("values")).join(heads, "path")
    records = records.where((F.col("values") != F.array(F.lit(""))) & (F.col("values") != F.col("names")))
    # The names of a header come once more without a value, for files that hold no record.
    named = heads.select(F.explode("names").alias("column_name"), F.lit(None).cast("string").alias("value"), F.lit(0).alias("records"))
    cells = records.select(F.explode(F.arrays_zip("names", "values")).alias("cell")).where("cell.names IS NOT NULL")
    cells = cells.select(F.col("cell.names").alias("column_name"), F.col("cell.values").alias("value"), F.lit(1).alias("records"))
    filled = F.col("value") != ""
    merged = cells.unionByName(named).groupBy("column_name").agg(
        F.coalesce(F.bit_and(F.when(filled, fitting_types(F.col("value")))), F.lit(_BIT["STRING"])).alias("fits"),
        F.count_if(filled).alias("filled"), F.sum("records").alias("records"))
    first = F.coalesce(*(F.when(F.col("fits").bitwiseAND(_BIT[name]) > 0, F.lit(name)) for name in TYPES))
    return merged.select("column_name", first.alias("inferred_type"), "filled", (F.col("records") - F.col("filled")).alias("empty"))


def read_inferred(spark: SparkSession, lake_root: str, glob: str | None = None) -> DataFrame:
    """All records of a lake's day files with every column of any header, typed as inferred.

    Columns are bound by each file's own header. A column that a file lacks is
    null there. ``path`` has the file's key. The files are read twice, once for the
    types.
    """
    headers = lake_headers(spark, lake_root, glob).checkpoint(eager=True)
    lines = read_lake_lines(spark, lake_root, glob, headers)
    types = infer_types(lines).orderBy("column_name").collect()
    records = lines.select("path", _fields(F.col("header")).alias("names"), _fields(F.col("line")).alias("values"))
    records = records.where((F.col("values") != F.array(F.lit(""))) & (F.col("values") != F.col("names")))
    value = lambda name: F.try_element_at("values", F.nullif(F.array_position("names", name), F.lit(0)).cast("int"))
    return records.select("path", *(F.nullif(value(row.column_name), F.lit("")).cast(row.inferred_type).alias(row.column_name) for row in types))


def csv_inferred_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred types of all columns of the delivery whose raw lines are in ``tables_dir``."""
    return infer_types(read_table(spark, tables_dir, "raw_lines"))


# The same by an independent reading of the lines: each value is tested on its own.
CSV_INFERRED_TYPES_SQL = r"""
WITH l AS (
  SELECT path, line_no, regexp_replace(regexp_replace(line, '\r+$', ''), '^\x{FEFF}+', '') AS text FROM raw_lines
  WHERE ends_with(path, '.csv') AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
    AND NOT regexp_matches(path, '(^|/)__MACOSX/')),
f AS (
  SELECT path, line_no, list_transform(regexp_extract_all(text, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
    lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS v
  FROM l),
h AS (SELECT path, v AS names FROM f WHERE line_no = 1),
n AS (SELECT path, names, unnest(names) AS column_name, generate_subscripts(names, 1) AS place FROM h),
c AS (
  SELECT n.column_name, coalesce(f.v[n.place], '') AS value
  FROM n JOIN f USING (path) WHERE f.line_no > 1 AND f.v <> [''] AND f.v <> n.names)
SELECT column_name,
  CASE WHEN count(value) FILTER (value <> '') = 0 THEN 'STRING'
       WHEN bool_and(regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL) FILTER (value <> '') THEN 'INT'
       WHEN bool_and(regexp_full_match(value, '-?[0-9]+') AND TRY_CAST(value AS BIGINT) IS NOT NULL) FILTER (value <> '') THEN 'BIGINT'
       WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) FILTER (value <> '') THEN 'DOUBLE'
       WHEN bool_and(regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(value, '%Y-%m-%d') IS NOT NULL) FILTER (value <> '') THEN 'DATE'
       ELSE 'STRING' END AS inferred_type,
  count(value) FILTER (value <> '') AS filled, count(value) FILTER (value = '') AS empty
FROM (SELECT column_name, value FROM c UNION ALL SELECT DISTINCT column_name, NULL FROM n)
GROUP BY column_name
"""
