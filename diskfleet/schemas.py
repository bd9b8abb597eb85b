"""Declared schemas of drive records and of the published reports."""

from pyspark.sql import types as T

# The three columns both reports are built from.
REPORT_INPUT_COLUMNS = ("date", "model", "failure")

# Every column of a day file, in delivery order, with its typed form.
DAY_FILE_COLUMNS = (
    ("date", T.DateType()),
    ("serial_number", T.StringType()),
    ("model", T.StringType()),
    ("capacity_bytes", T.LongType()),
    ("failure", T.IntegerType()),
    ("smart_5_raw", T.LongType()),
    ("smart_9_raw", T.LongType()),
    ("smart_187_raw", T.LongType()),
    ("smart_188_raw", T.LongType()),
    ("smart_194_raw", T.LongType()),
    ("smart_197_raw", T.LongType()),
    ("smart_198_raw", T.LongType()),
    ("datacenter", T.StringType()),
)

# Columns a day file must carry to be read at all.
REQUIRED_DAY_FILE_COLUMNS = ("date", "model", "failure")

# SMART counters that warn of media or interface trouble when non-zero.
WARNING_SMART_COLUMNS = (
    "smart_5_raw",
    "smart_187_raw",
    "smart_188_raw",
    "smart_197_raw",
    "smart_198_raw",
)

DRIVE_RECORD = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in DAY_FILE_COLUMNS]
    + [
        T.StructField("source_file", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

DAILY_SUMMARY = T.StructType([
    T.StructField("date", T.DateType(), True),
    T.StructField("count", T.LongType(), True),
    T.StructField("failure", T.LongType(), True),
])

YEARLY_BRAND_FAILURES = T.StructType([
    T.StructField("year", T.IntegerType(), True),
    T.StructField("brand", T.StringType(), True),
    T.StructField("failure", T.LongType(), True),
])
