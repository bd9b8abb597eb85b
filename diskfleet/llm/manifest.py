"""A Merkle manifest of a dataset: a digest for every row, subset and the whole, and a proof for each row.

Rows are the leaves of one hash tree per group (such as a language), in the
order of their ids; the groups' roots are the leaves of a tree on top. Whoever
knows only the root can check a single row with its proof, without the others.

All levels of a tree are window functions. Places in a group are counted per
range of ids, so no task ever holds a group. Rows are then windowed in blocks of
a few hundred neighbours. On every level, lags and leads by a fixed offset reach
the siblings of a node; its slot among them and the length of their run tell
which of them exist. The first row below each node holds its digest, and the
first child's row hashes the parent. Digests that leave a block are the leaves of
the next, much smaller table.

Digests are lower-case hexadecimal SHA-256 of their inputs' joined text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from diskfleet.llm.stored import small_side, stored
from diskfleet.sources.tables import read_table

FANOUT = 2
#: Most rows that are windowed together.
BLOCK_ROWS = 256
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: of each field ``-`` if null, else its UTF-8 length, a colon and its text."""
    parts = []
    for field in fields:
        text = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each leaf's ``place`` (from 0) in its ``tree`` by ``order``, and the tree's ``size``.

    Leaves are sorted in ranges; only the number of leaves per range and tree
    is added up across them.
    """
    tasks = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = stored(leaves.repartitionByRange(tasks, "tree", *order).sortWithinPartitions("tree", *order)
                    .select("*", F.monotonically_increasing_id().alias("at")), "ranked-leaves")
    part = F.shiftright("at", 33)
    counts = ranked.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    own = Window.partitionBy("tree")
    before = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.select(F.col("tree").alias("_tree"), F.col("part").alias("_part"),
                                  (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                                  F.sum("rows").over(own).alias("size")), "leaf-counts")
    return (ranked.join(small_side(counts), (F.col("tree") == F.col("_tree")) & (part == F.col("_part")))
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "shift", "_tree", "_part"))


def _climb(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Hashes ``levels`` levels above ``nodes`` (``tree``, ``place``, ``size``, ``digest``) inside blocks.

    Adds the ``block``, its ``top`` digest, and ``path``: for every level that has
    several nodes, what the siblings to the left and to the right of a row's
    ancestor contribute to the parent.
    """
    rows = nodes.withColumn("block", F.floor(F.col("place") / fanout ** levels)).withColumn("node", F.col("digest"))
    ordered = Window.partitionBy("tree", "block").orderBy("place")
    for level in range(levels):
        step = fanout ** level
        index, width = F.floor(F.col("place") / step), F.ceil(F.col("size") / step)
        slot = index % fanout
        run = F.least(F.lit(fanout), width - (index - slot))
        lags = [F.when(slot >= j, F.lag("node", j * step).over(ordered)) for j in range(fanout - 1, 0, -1)]
        leads = [F.when(slot + j < run, F.lead("node", j * step).over(ordered)) for j in range(1, fanout)]
        holds = (F.col("place") % step == 0) & (width > 1)
        rows = rows.withColumns({f"left{level}": F.when(holds, F.concat_ws("", *lags)),
                                 f"right{level}": F.when(holds, F.concat_ws("", *leads))})
        parent = F.sha2(F.concat(F.col("node"), F.col(f"right{level}")).cast("binary"), 256)
        rows = rows.withColumn("node", F.when(F.col("place") % (step * fanout) == 0, F.when(width > 1, parent).otherwise(F.col("node"))))
    # What the first row below a node holds goes for all rows below it.
    below = ordered.rowsBetween(Window.unboundedPreceding, 0)
    held = lambda name: F.last(name, ignorenulls=True).over(below)
    rows = rows.withColumns({"top": held("node")} | {f"{side}{k}": held(f"{side}{k}") for k in range(levels) for side in ("left", "right")})
    steps = [F.struct(F.col(f"left{k}").alias("left"), F.col(f"right{k}").alias("right")) for k in range(levels)]
    path = F.filter(F.array(*steps), lambda step: step["left"].isNotNull())
    return rows.select(*nodes.columns, "block", "top", path.alias("path"))


def _prove(nodes: DataFrame, largest: int, fanout: int, above: Callable[[DataFrame], DataFrame] | None) -> DataFrame:
    """Adds to ``nodes`` their ``path`` to the very top and the ``roots`` on the way: of their own tree and of the trees above."""
    levels = max(1, int(math.log(BLOCK_ROWS, fanout) + 1e-9))
    climbed = _climb(nodes, fanout, min(levels, max(1, math.ceil(math.log(max(largest, 1), fanout) - 1e-9))))
    if largest <= fanout ** levels:
        if above is None:
            return climbed.withColumn("roots", F.array("top")).drop("block", "top")
        tops = above(climbed.where("place = 0").select("tree", F.col("top").alias("digest")))
        tops = tops.select(F.col("tree").alias("_tree"), F.lit(0).cast("long").alias("_block"), F.col("path").alias("_path"),
                           F.concat(F.array("digest"), "roots").alias("roots"))
    else:
        climbed = stored(climbed, "tree-blocks")
        parents = climbed.where(F.col("place") % fanout ** levels == 0).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / fanout ** levels).alias("size"), F.col("top").alias("digest"))
        tops = _prove(parents, math.ceil(largest / fanout ** levels), fanout, above).select(
            F.col("tree").alias("_tree"), F.col("place").alias("_block"), F.col("path").alias("_path"), "roots")
    return (climbed.join(tops, (F.col("tree") == F.col("_tree")) & (F.col("block") == F.col("_block")))
            .withColumn("path", F.concat("path", "_path")).drop("block", "top", "_tree", "_block", "_path"))


def build_manifest(leaves: DataFrame, group: str, order: Sequence[str], fanout: int = FANOUT) -> DataFrame:
    """Hash trees over ``leaves`` (a ``digest`` per row and any other columns), one per value of ``group``, and one over their roots.

    Leaves of a group stand by ``order`` (nulls first), groups by the bytes of
    their names (null first). While a level has several nodes, every ``fanout``
    consecutive ones become the digest of their joined digests; the last run of
    a level may be shorter, even a single node. A lone leaf is its own root.

    Returns all columns of ``leaves`` with ``subroot``, ``root`` and ``path``: the
    structs of ``left`` and ``right`` siblings, level by level up to the root.
    Rows that tie in ``order`` stand by their digests. An empty table gives none.
    """
    named = leaves.select(F.struct(*leaves.columns).alias("row"), F.col("digest"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
                          *(F.col(name).alias(f"by_{i}") for i, name in enumerate(order)), F.monotonically_increasing_id().alias("by_row"))
    keys = [f"by_{i}" for i in range(len(order))]
    placed = stored(_placed(stored(named, "leaves"), [*keys, "digest", "by_row"]).drop(*keys, "by_row"), "placed-leaves")

    def over_groups(roots: DataFrame) -> DataFrame:
        roots = stored(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "group-roots")
        found = _prove(_placed(roots, ["name"]), roots.count(), fanout, None)
        return found.withColumn("tree", F.col("name"))

    largest = placed.agg(F.max("size")).first()[0] or 0
    found = _prove(placed, largest, fanout, over_groups)
    return found.select("row.*", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "path")


def fold_path(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]).cast("binary"), 256))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "").cast("binary"), 256)


def audit_documents(docs: DataFrame) -> DataFrame:
    """Build the manifest of ``docs`` by language, then check every document against it as if some had been changed.

    Documents whose id's checksum 7 divides are checked with ``n_chars`` greater
    by one (a null stays). Returns for every row ``doc_id``, ``leaf``, ``subroot``,
    ``root``, ``proof_sha256``, ``folded_root`` (what the checked version leads to)
    and ``verified`` (whether that is the root). Repeated rows are leaves each; a
    null id comes first and is never changed; other columns are ignored.
    """
    fields = {name: F.col(name) for name in FIELDS}
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.lit(False)) & F.col("n_chars").isNotNull()
    other = row_digest([*(fields | {"n_chars": F.col("n_chars").cast("long") + 1}).values()])
    leaves = docs.select("doc_id", "lang", row_digest([*fields.values()]).alias("digest"), F.when(changed, other).alias("changed"))
    found = build_manifest(leaves, "lang", ["doc_id"])
    folded = found.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                          fold_path(F.coalesce("changed", "digest"), F.col("path")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def audit_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of all documents, with every document checked against it."""
    return audit_documents(read_table(spark, tables_dir, "documents"))
