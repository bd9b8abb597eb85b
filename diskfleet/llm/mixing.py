"""Mixing sources to target weights in exact block quotas.

Each source's documents are put in a random but repeatable order and cut into
blocks of about equal size. A source whose target exceeds its size is passed
through several times, and the last pass stops where the target is met. The
blocks taken from all sources are then divided among output shards by a
splitting tree: every node draws its left half's blocks from its sources as
balls are drawn from an urn, without replacement, so that quotas add up exactly
and every shard is a small random mixture. A shard's documents are shuffled
within the shard.

Which documents are taken, how often and to which shard depends only on a
document's draw (a hash of its id and text) and one row of numbers per source.
Rows that repeat both id and text share their draw and are treated alike.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from diskfleet.llm.stored import stored
from diskfleet.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
SHARDS = 16
#: Blocks that all sources together are cut into.
BLOCKS = 1 << 16
SEED = 20240229
WORD = r"[^\x20\x09-\x0D]+"


class Source(NamedTuple):
    """How a source is taken: ``passes`` whole passes, and documents up to ``last_draw`` (and ``extra_draw``) once more."""

    source: str | None
    source_size: int
    target: float
    blocks: int
    passes: int
    last_draw: int | None
    extra_draw: int | None
    quotas: list[int]


_FIELDS = ("source string, source_size long, target double, blocks long, passes long, last_draw long, extra_draw long, "
           "quotas array<long>")


def find_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, most: int = MAX_PASSES) -> dict[str | None, float]:
    """Each source's share of all sizes by weight, at most ``most`` times its own size.

    Sources take the weights in turn, ordered by code point with null last. What
    a capped source leaves is shared by weight among the others.
    """
    named = sorted(sizes, key=lambda name: (name is None, (name or "").encode("utf-8", "surrogatepass")))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(named)}
    targets, left, shared = {}, float(sum(sizes.values())), dict(weight)
    while shared:
        unit = left / sum(shared.values())
        capped = [name for name in shared if unit * weight[name] > most * sizes[name]]
        if not capped:
            return targets | {name: unit * weight[name] for name in shared}
        for name in capped:
            targets[name] = float(most * sizes[name])
            left -= targets[name]
            del shared[name]
    return targets


def split_blocks(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Divide each source's blocks among shards (rows), whose totals differ by one block at most."""
    if shards == 1:
        return quotas[None]
    left, total = shards // 2, int(quotas.sum())
    drawn = random.multivariate_hypergeometric(quotas, round(total * left / shards), method="marginals")
    return np.concatenate([split_blocks(drawn, left, random), split_blocks(quotas - drawn, shards - left, random)])


def _draw() -> Column:
    return F.xxhash64(F.lit(SEED), "doc_id", "text")


def _block() -> Column:
    """The block of a draw among its source's ``blocks``: draws in ascending order fill blocks in turn."""
    return F.floor((F.shiftright("draw", 32) + F.lit(1 << 31)) * F.col("blocks") / F.lit(1 << 32))


def _with(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join the row of numbers that each source has."""
    return rows.join(F.broadcast(sources.withColumnRenamed("source", "_source")),
                     F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def plan_sources(sized: DataFrame, shards: int = SHARDS) -> list[Source]:
    """Decide how each source is taken; ``sized`` has ``source``, ``draw`` and ``size``.

    Only sums per source reach the driver.
    """
    spark = sized.sparkSession
    sizes = {r.source: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets, total = find_targets(sizes), sum(sizes.values())
    rows = []
    for name, size in sizes.items():
        passes = int(targets[name] // size) if size else 0
        rows.append((name, max(1, size * BLOCKS // max(total, 1)), passes, targets[name] - passes * size))
    goals = spark.createDataFrame(rows, "source string, blocks long, passes long, rest double") if rows else None
    if goals is None:
        return []
    order = Window.partitionBy("source").orderBy("block")
    filled = (_with(sized, goals).withColumn("block", _block()).groupBy("source", "block", "rest").agg(F.sum("size").alias("size"))
              .withColumn("before", F.sum("size").over(order) - F.col("size")))
    opened = filled.where("before <= rest").groupBy("source").agg(
        F.max("block").alias("open_block"), F.max("before").alias("before"))
    last = _with(sized, _with(goals, opened)).withColumn("block", _block())
    step = Window.partitionBy("source").orderBy("draw")
    inside = (last.where("block = open_block").groupBy("source", "draw", "before", "rest").agg(F.sum("size").alias("size"))
              .withColumn("after", F.col("before") + F.sum("size").over(step)).where("after <= rest")
              .groupBy("source").agg(F.max("draw").alias("inside_draw"), F.max("after").alias("after")))
    cut = last.where("block < open_block").groupBy("source").agg(F.max("draw").alias("before_draw"))
    ends = (_with(goals, opened).join(inside.withColumnRenamed("source", "s1"), F.col("source").eqNullSafe(F.col("s1")), "left")
            .join(cut.withColumnRenamed("source", "s2"), F.col("source").eqNullSafe(F.col("s2")), "left")
            .select("source", "blocks", "passes", "open_block", F.coalesce("inside_draw", "before_draw").alias("last_draw"),
                    (F.col("rest") - F.coalesce("after", "before")).alias("gap")))
    ends = stored(ends, "mixing-ends")
    # One more document of each source closes what is left of the gap best.
    extra = (_with(sized, ends).where("last_draw IS NULL OR draw > last_draw").groupBy("source", "draw", "gap").agg(F.sum("size").alias("size"))
             .where(F.abs(F.col("gap") - F.col("size")) < F.col("gap"))
             .groupBy("source").agg(F.min(F.struct(F.abs(F.col("gap") - F.col("size")), "draw")).alias("best")))
    extra_draw = {r.source: r.draw for r in extra.select("source", "best.draw").collect()}
    ended = sorted(ends.collect(), key=lambda r: (r.source is None, r.source or ""))
    taken = np.array([r.passes * r.blocks + r.open_block + 1 for r in ended], np.int64)
    shares = split_blocks(taken, shards, np.random.default_rng(SEED)).cumsum(axis=0)
    return [Source(r.source, sizes[r.source], targets[r.source], r.blocks, r.passes, r.last_draw, extra_draw.get(r.source),
                   [int(x) for x in shares[:, i]]) for i, r in enumerate(ended)]


def _planned(rows: DataFrame, sources: list[Source]) -> DataFrame:
    """Add ``shards``, the output shard of every copy that is taken, to rows with ``source`` and ``draw``."""
    again = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False)) | F.coalesce(F.col("draw") == F.col("extra_draw"), F.lit(False))
    copies = F.col("passes") + again.cast("long")
    shard = lambda k: F.least(F.size(F.filter("quotas", lambda end: end <= k * F.col("blocks") + F.col("block"))),
                              F.size("quotas") - 1)
    table = rows.sparkSession.createDataFrame(sources, _FIELDS)
    return (_with(rows, table).withColumn("block", _block())
            .withColumn("shards", F.when(copies > 0, F.transform(F.sequence(F.lit(0).cast("long"), copies - 1), shard))
                        .otherwise(F.array().cast("array<int>"))))


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", _draw().alias("draw"),
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mix(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The mixture: rows of ``docs`` as often as they are taken, columns unchanged, shard by shard in random order."""
    sources = plan_sources(stored(_sized(docs).drop("doc_id"), "mixing-sizes"), shards)
    rows = docs.select("source", _draw().alias("draw"), F.struct(*docs.columns).alias("row"))
    taken = _planned(rows, sources).select("row", "draw", F.posexplode("shards").alias("copy", "shard"))
    part = F.pmod("draw", F.lit(64))  # a shard is written by many tasks
    return (taken.withColumn("part", part).repartition("shard", "part")
            .sortWithinPartitions("shard", "part", F.xxhash64("draw", "copy")).select("row.*"))


def mixing_plan(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """What the mixture takes of every document, one row per row of ``docs``.

    Returns ``doc_id``, ``size`` (words; none for a null text), ``source_size``,
    ``target`` (both of its source), ``taken`` (words, repeats counted) and
    ``shards`` (where each copy goes).
    """
    sized = stored(_sized(docs), "mixing-sizes")
    return _planned(sized, plan_sources(sized, shards)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mixing_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixing plan of all documents."""
    return mixing_plan(read_table(spark, tables_dir, "documents"))
