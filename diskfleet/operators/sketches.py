"""Approximate and sampled views that stay cheap over the whole history.

* distinct drives per (model, quarter) with HyperLogLog++ (``approx_count_distinct``);
* temperature quantiles per model with the Greenwald-Khanna summary of
  ``percentile_approx`` in one pass;
* a per-brand Bernoulli sample whose rate depends on the brand's size;
* heavy-hitter models found with the frequent-items sketch, then counted
  exactly for the few candidates it returns;
* a Bloom filter of failed serials: cut into segments of one row each, whose
  number follows from the number of failed drives, and joined to the serials
  that it screens.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diskfleet.functions.brands import brand_of
from diskfleet.functions.calendar import quarter_label
from diskfleet.sources.tables import drive_days


def approx_distinct_drives(df: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct serials per (model, quarter); the set of groups is exact."""
    return (df.where(F.col("date").isNotNull() & F.col("model").isNotNull())
            .groupBy("model", quarter_label("date").alias("quarter"))
            .agg(F.approx_count_distinct("serial_number", relative_sd).alias("est_drives")))


def approx_temperature_quantiles(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact reading count and approximate median and 95th percentile per model.

    The rank error of each estimate is at most ``readings / accuracy``.
    """
    temp = F.col("smart_194_raw")
    q = F.percentile_approx(temp, [0.5, 0.95], accuracy)
    return (df.where(F.col("model").isNotNull() & temp.isNotNull())
            .groupBy("model")
            .agg(F.count(temp).alias("readings"), q.alias("q"))
            .select("model", "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def stratified_sample_by_brand(df: DataFrame, seed: int = 42, large_brand_rows: int = 1000,
                               large_fraction: float = 0.01, small_fraction: float = 0.1) -> DataFrame:
    """Keep each record independently, at a lower rate for brands with many rows.

    Brand sizes come from one aggregation with at most one row per brand
    rule; the sample itself is a per-row Bernoulli draw with a fixed seed.
    """
    branded = df.withColumn("brand", brand_of("model"))
    sizes = {r["brand"]: r["n"] for r in branded.groupBy("brand").agg(F.count(F.lit(1)).alias("n")).collect()}
    fractions = {b: (large_fraction if n >= large_brand_rows else small_fraction) for b, n in sizes.items()}
    return (branded.sampleBy("brand", fractions, seed)
            .select("brand", "date", "serial_number", "model", "failure", "loaded_at"))


def heavy_hitter_models(df: DataFrame, support: float = 0.04, report_share: float = 0.045) -> DataFrame:
    """Models holding at least ``report_share`` of all rows.

    The frequent-items sketch returns, in bounded memory, a superset of the
    models above ``support`` (at most 1/support candidates); a second pass
    counts just those exactly, so every reported share is exact.
    """
    candidates = df.freqItems(["model"], support).first()[0] or []
    candidates = [m for m in candidates if m is not None]
    if not candidates:
        return df.sparkSession.createDataFrame([], "model string, est_share double")
    counts = df.agg(F.count(F.lit(1)).alias("total"),
                    *[F.count(F.when(F.col("model") == F.lit(m), 1)).alias(f"c{i}")
                      for i, m in enumerate(candidates)])
    rows = F.array(*[F.struct(F.lit(m).alias("model"), (F.col(f"c{i}") / F.col("total")).alias("est_share"))
                     for i, m in enumerate(candidates)])
    return (counts.select(F.explode(rows).alias("r")).select("r.*")
            .where(F.col("est_share") >= report_share))


# 64-bit words in each segment of a Bloom filter.
SEGMENT_WORDS = 256


def bloom_parameters(n: int, false_positive_rate: float) -> tuple[int, int]:
    """Segments and hash count of a Bloom filter for ``n`` items."""
    bits_per_key = -math.log(false_positive_rate) / math.log(2) ** 2
    segments = max(1, math.ceil(n * bits_per_key / (64 * SEGMENT_WORDS)))
    return segments, max(1, round(bits_per_key * math.log(2)))


def bloom_segment(key: Column, segments: int) -> Column:
    """The segment that holds a key's bits."""
    return F.pmod(F.xxhash64(key), F.lit(segments))


def bloom_positions(key: Column, hashes: int) -> Column:
    """Bit positions of a key in its segment, by double hashing; the odd step keeps them distinct."""
    bits = 64 * SEGMENT_WORDS
    start = F.pmod(F.hash(key), F.lit(bits))
    step = F.pmod(F.xxhash64(F.lit("step"), key), F.lit(bits // 2)) * 2 + 1
    return F.array(*[F.pmod(start + i * step, F.lit(bits)).cast("int") for i in range(hashes)])


def build_bloom_filter(keys: DataFrame, column: str, false_positive_rate: float = 0.005) -> tuple[DataFrame, int, int]:
    """Filter rows (``segment``, ``words``), the number of segments and the hash count for the distinct keys.

    Each segment is one row of ``SEGMENT_WORDS`` bit words, so a filter of any
    size stays distributed. A null key counts as a key.
    """
    distinct = keys.select(column).distinct()
    segments, hashes = bloom_parameters(distinct.count(), false_positive_rate)
    words = (distinct.select(bloom_segment(F.col(column), segments).alias("segment"),
                             F.explode(bloom_positions(F.col(column), hashes)).alias("pos"))
             .groupBy("segment", F.expr("pos div 64").cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits")))
    by_word = words.groupBy("segment").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("held"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(SEGMENT_WORDS - 1)),
                        lambda i: F.coalesce(F.try_element_at("held", i), F.lit(0).cast("long")))
    return by_word.select("segment", dense.alias("words")), segments, hashes


def might_contain(words: Column, key: Column, hashes: int) -> Column:
    """Whether all bits of ``key`` are set in its segment's ``words`` (null where no key has that segment)."""
    held = F.forall(bloom_positions(key, hashes),
                    lambda p: F.getbit(F.get(words, F.floor(p / 64).cast("int")), p % 64) == 1)
    return F.coalesce(held, F.lit(False))


def failed_serial_filter(df: DataFrame, false_positive_rate: float = 0.005) -> DataFrame:
    """Per distinct serial: Bloom-filter screen for ever-failed drives, and the exact answer."""
    failed_serials = df.where(F.col("failure") == 1).select("serial_number")
    bloom, segments, hashes = build_bloom_filter(failed_serials, "serial_number", false_positive_rate)
    serial = F.col("serial_number")
    per_serial = (df.groupBy("serial_number")
                  .agg(F.coalesce(F.max(F.col("failure") == 1), F.lit(False)).alias("failed"))
                  .withColumn("segment", bloom_segment(serial, segments)))
    return per_serial.join(bloom, "segment", "left").select(
        "serial_number", might_contain(F.col("words"), serial, hashes).alias("may_have_failed"), "failed")


# Jobs over a folder of tables.

def approx_distinct_drives_by_model_quarter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct serials per (model, quarter); the set of groups is exact.

    Reads the drive records in ``tables_dir``.
    """
    return approx_distinct_drives(drive_days(spark, tables_dir))


def approx_temperature_quantiles_by_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact reading count and approximate median and 95th percentile per model.

    Reads the drive records in ``tables_dir``.
    """
    return approx_temperature_quantiles(drive_days(spark, tables_dir))


def stratified_sample_by_brand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each record independently, at a lower rate for brands with many rows.

    Reads the drive records in ``tables_dir``.
    """
    return stratified_sample_by_brand(drive_days(spark, tables_dir))


def heavy_hitter_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models holding at least ``report_share`` of all rows, over the drive records in ``tables_dir``."""
    return heavy_hitter_models(drive_days(spark, tables_dir))


def failed_serial_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct serial: Bloom-filter screen for ever-failed drives, and the exact answer.

    Reads the drive records in ``tables_dir``.
    """
    return failed_serial_filter(drive_days(spark, tables_dir))
