"""Near-duplicate documents: an exact Jaccard join of word shingles by a token-group matrix.

Two documents link when their sets of distinct five-word shingles (A-Z
lower-cased) have a Jaccard similarity of at least 0.75. The join loses no
link and never lists all pairs of a group:

1. Documents with equal sets are one entry from here on.
2. A set can only link if at most a quarter of its shingles occur in no other
   set. Most documents fail this already on the third of the shingles with the
   smallest hashes, so only those are shuffled.
3. The remaining sets are partitioned into groups by their commonest shingle.
   The token-group matrix holds each group's union of shingles as a bitmap. A set
   opens another group only if the union can cover three quarters of the set.
4. Groups are compared in square blocks by matrix products. Each block returns a
   spanning forest of its links, and the forests are joined into components.
   Groups are first compared within, then each component opens a group through
   one of its sets. All other sets open only groups that aren't wholly in their
   component yet, so that many near copies don't open each other's groups one by
   one.

Sets are named by a 64-bit digest and shingles by 64-bit hashes. Documents
without words have an empty set and link with nothing. Repeated rows and
repeated ids are compared by their texts like all others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.window import Window

from diskfleet.llm.stored import small_side, stored
from diskfleet.llm.words import shingle_sets, slices
from diskfleet.sources.tables import read_table

#: A set links only if at least this many percent of its shingles are shared.
MIN_PERCENT = 75
#: Shingles with hashes below this bound (a third of all) decide which sets are looked at further.
FIRST_LOOK = np.uint64((1 << 64) // 3)
#: Sets on one side of a block of comparisons.
BLOCK_SETS = 1024
#: Bits of a group's union of shingles, as many as Spark's bitmap functions hold.
UNION_BITS = 1 << 15
_COLUMNS = 2048


def _needed(size: Column) -> Column:
    """Fewest common shingles that a set of this size has with any set that it links to."""
    return F.ceil(size * MIN_PERCENT / 100)


def _digest(shingles: np.ndarray) -> int:
    return int((shingles * (shingles >> np.uint64(7) | np.uint64(1))).sum().view(np.int64)) if len(shingles) else 0


@F.pandas_udf(T.StructType().add("n_shingles", "long").add("set_id", "long")
              .add("first_look", T.ArrayType(T.LongType())))
def _summary(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for _, part in slices(texts.tolist()):
        values, first = shingle_sets(part)
        for a, b in zip(first[:-1], first[1:]):
            own = values[a:b]
            rows.append((b - a, _digest(own), own[:np.searchsorted(own, FIRST_LOOK)].view(np.int64)))
    return pd.DataFrame(rows, columns=["n_shingles", "set_id", "first_look"])


@F.pandas_udf(T.StructType().add("set_id", "long").add("shingles", T.ArrayType(T.LongType())))
def _whole(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for _, part in slices(texts.tolist()):
        values, first = shingle_sets(part)
        rows += [(_digest(values[a:b]), values[a:b].view(np.int64)) for a, b in zip(first[:-1], first[1:])]
    return pd.DataFrame(rows, columns=["set_id", "shingles"])


def _promising(sets: DataFrame) -> DataFrame:
    """Ids of the sets whose first-look shingles leave a link possible, each with one document."""
    own = Window.partitionBy("shingle")
    found = (sets.select("set_id", F.explode("first_look").alias("shingle"))
             .select("set_id", F.min("set_id").over(own).alias("a"), F.max("set_id").over(own).alias("b"))
             .where("a <> b").groupBy("set_id").agg(F.count("*").alias("found")))
    return (sets.where("n_shingles > 0").groupBy("set_id")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                 F.first("n_shingles").alias("size"), F.first(F.size("first_look")).alias("looked"))
            .join(found, "set_id", "left")
            .where(F.coalesce("found", F.lit(0)) / F.col("copies")
                   >= F.col("looked") - (F.col("size") - _needed(F.col("size"))))
            .select("set_id", "doc_id"))


def _grouped(sets: DataFrame) -> DataFrame:
    """Sets that may link, with their group and their shared shingles from rare to common."""
    postings = sets.select("set_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    return (postings.join(shared, "shingle").groupBy("set_id", "size")
            .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("ranked"))
            .where(F.size("ranked") >= _needed(F.col("size")))
            .select("set_id", "size", F.col("ranked.shingle").alias("shingles"),
                    F.element_at("ranked.shingle", -1).alias("group")))


def _hits(sets: DataFrame) -> DataFrame:
    """Pairs of a set and another group that share one of the shingles of which neither side can lack all.

    All sets rank shingles alike, so the rarest common shingle of two linked sets
    is among these in both. Either set finds the other's group, so a set visits
    only groups with a smaller id than its own.
    """
    rare = F.slice("shingles", 1, (F.size("shingles") - _needed(F.col("size")) + 1).cast("int"))
    sides = sets.select("set_id", "group", F.explode(rare).alias("shingle"))
    return (sides.join(sides.select(F.col("group").alias("other"), "shingle").distinct(), "shingle")
            .where("other < group").select("set_id", "other").distinct())


def _matrix(sets: DataFrame, hits: DataFrame) -> DataFrame:
    """The token-group matrix: each visited group (``other``) with the union of its sets' shingles as a bitmap."""
    return (sets.select(F.col("group").alias("other"), "shingles").join(hits.select("other").distinct(), "other")
            .select("other", F.explode("shingles").alias("shingle"))
            .select("other", F.pmod("shingle", F.lit(UNION_BITS)).alias("bit")).distinct()
            .groupBy("other").agg(F.bitmap_construct_agg("bit").alias("union")))


def _open_hits(hits: DataFrame, sets: DataFrame, roots: DataFrame) -> DataFrame:
    """The hits (with the set's ``root``) whose set and visited group aren't all in one component."""
    members = (sets.select("set_id", "group").join(roots.withColumnRenamed("id", "set_id"), "set_id", "left")
               .withColumn("root", F.coalesce("root", "set_id")))
    groups = members.groupBy(F.col("group").alias("other")).agg(F.min("root").alias("low"), F.max("root").alias("high"))
    return (hits.join(members.select("set_id", "root"), "set_id").join(groups, "other")
            .where("root <> low OR root <> high").select("set_id", "other", "root"))


@F.pandas_udf(T.LongType())
def _covered(shingles: pd.Series, unions: pd.Series) -> pd.Series:
    """The most shingles of each set that a union can hold; different shingles may share a bit."""
    found = []
    for own, union in zip(shingles, unions):
        bits = own & (UNION_BITS - 1)
        found.append(int((np.frombuffer(union, np.uint8)[bits >> 3] >> (bits & 7) & 1).sum()))
    return pd.Series(found, dtype="int64")


def _visits(hits: DataFrame, sets: DataFrame, matrix: DataFrame) -> DataFrame:
    """The hits where the group's union can cover enough of the set."""
    return (hits.select("set_id", "other").join(sets.select("set_id", "size", "shingles"), "set_id").join(matrix, "other")
            .where(_covered("shingles", "union") >= _needed(F.col("size"))).select("set_id", F.col("other").alias("group")))


def _block_links(rows: pd.DataFrame) -> pd.DataFrame:
    """A spanning forest of the links among the sets of one block."""
    rows = rows.drop_duplicates("set_id").sort_values("set_id", ignore_index=True)
    sizes = rows["size"].to_numpy()
    lengths = rows["shingles"].map(len).to_numpy()
    owners = np.repeat(np.arange(len(rows)), lengths)
    terms, columns, seen = np.unique(np.concatenate(rows["shingles"].to_list()), return_inverse=True, return_counts=True)
    useful = np.cumsum(seen > 1) - 1
    owners, columns = owners[seen[columns] > 1], useful[columns[seen[columns] > 1]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    common = np.zeros((len(rows), len(rows)), np.float32)
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, _COLUMNS):
        a, b = np.searchsorted(columns, [at, at + _COLUMNS])
        part = np.zeros((len(rows), _COLUMNS), np.float32)
        part[owners[a:b], columns[a:b] - at] = 1
        common += part @ part.T
    linked = np.empty((len(rows), len(rows)), bool)
    for at in range(0, len(rows), 64):  # whole numbers take much more memory than the matrix
        shared = common[at:at + 64].astype(np.int64)
        linked[at:at + 64] = 100 * shared >= MIN_PERCENT * (sizes[at:at + 64, None] + sizes - shared)
    np.fill_diagonal(linked, True)
    root = np.full(len(rows), -1)
    for i in range(len(rows)):
        if root[i] < 0:
            reached = front = np.arange(len(rows)) == i
            while front.any():
                front = linked[front].any(axis=0) & ~reached
                reached = reached | front
            root[reached] = i
    ids = rows["set_id"].to_numpy()
    joined = root != np.arange(len(rows))
    return pd.DataFrame({"a": ids[joined], "b": ids[root[joined]]})


def _compared(sets: DataFrame, placed: DataFrame) -> DataFrame:
    """Links (a, b) among the sets that are ``placed`` (``set_id``, ``group``) in the same group."""
    sides = placed.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("sides")).where(
        F.count("*") > 1)
    side = F.pmod(F.xxhash64("set_id"), F.col("sides"))
    blocks = F.transform(F.sequence(F.lit(0), F.col("sides") - 1), lambda k: F.struct(
        F.least(k, side).alias("row"), F.greatest(k, side).alias("column")))
    return (placed.join(sides, "group").select("set_id", "group", F.explode(blocks).alias("block"))
            .join(sets.select("set_id", "size", "shingles"), "set_id")
            .groupBy("group", "block").applyInPandas(
                lambda rows: _block_links(rows), "a long, b long"))


def _links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect every two sets that a chain of links connects."""
    own = sets.select("set_id", "group")
    links = stored(_compared(sets, own), "group-links")
    hits = stored(_hits(sets), "group-hits")
    matrix = stored(_matrix(sets, hits), "group-unions")
    for one_each in (True, False):
        still_open = _open_hits(hits, sets, components(links))
        if one_each:
            still_open = stored(still_open.groupBy("root", "other").agg(F.min("set_id").alias("set_id")), "first-visitors")
            hits = hits.join(still_open, ["set_id", "other"], "left_anti")
        visits = stored(_visits(still_open, sets, matrix), "visits")
        if not visits.isEmpty():
            visited = own.join(visits.select("group").distinct(), "group", "left_semi").select("set_id", "group")
            links = links.union(stored(_compared(sets, visited.union(visits)), "visit-links"))
    return links


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Whether two link tables hold the same rows, by count and sum of row hashes."""
    def total(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first())
    return total(a) == total(b)


def components(links: DataFrame) -> DataFrame:
    """The smallest id (``root``) that chains of ``links`` (a, b) reach from each ``id``.

    Every round first joins each id's larger neighbours, then its smaller ones,
    to the smallest of all its neighbours. The number of rounds grows with the
    logarithm of the longest chain. Ids that are their own root are left out.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))
                   .where("id <> root").distinct(), "links")
    while True:
        nearest = (edges.select(F.col("id").alias("root"), F.col("root").alias("low"))
                   .union(edges.select("root", F.col("root").alias("low")))
                   .groupBy("root").agg(F.min("low").alias("low")))
        larger = edges.join(nearest, "root").select("id", F.col("low").alias("root")).distinct()
        least = larger.groupBy("id").agg(F.min("root").alias("low"))
        after = stored(larger.join(least, "id").select(F.col("root").alias("id"), F.col("low").alias("root"))
                       .union(least.select("id", "low")).where("id <> root").distinct(), "links")
        if _same(edges, after):
            return after
        edges = after


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's number of shingles and its group of near duplicates.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per row: ``doc_id``, ``text_hash``, ``n_shingles``, ``set_id`` (equal
    for equal sets), ``root`` (equal for sets that chains of links connect) and
    ``component_id``, the smallest doc_id that they reach. Documents without
    words keep their own id.
    """
    docs = docs.select("doc_id", "text")
    looked = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _summary("text").alias("s"))
                    .select("doc_id", "text_hash", "s.*"), "shingle-summaries")
    chosen = small_side(stored(_promising(looked).withColumnRenamed("doc_id", "chosen_id"), "promising"))
    texts = (docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen_id")))
             .select("set_id", _whole("text").alias("s"))
             # An id can repeat with another text. As a filter, this would be tested on all documents before the join.
             .groupBy("set_id").agg(F.first(F.when(F.col("set_id") == F.col("s.set_id"), F.col("s.shingles")), True).alias("shingles")))
    sets = stored(_grouped(stored(texts, "shingle-sets")), "shingle-groups")
    roots = components(_links(sets))
    members = (looked.drop("first_look").join(roots.withColumnRenamed("id", "set_id"), "set_id", "left")
               .withColumn("root", F.coalesce("root", "set_id")))
    smallest = members.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (members.join(smallest, "root", "left")
            .select("doc_id", "text_hash", "n_shingles", "set_id", "root",
                    F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def keep_one(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the smallest id, columns unchanged.

    Documents without words all stay. Of rows that repeat both id and text one stays.
    """
    found = stored(near_duplicates(docs).where("n_shingles > 0").select("doc_id", "text_hash", "root"), "near-duplicates")
    first = found.groupBy("root").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    rows = found.groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("rows"))
    others = stored(rows.join(first, "root").withColumn("stays", F.struct("doc_id", "text_hash").eqNullSafe(F.col("first")))
                    .where("NOT stays OR rows > 1")
                    .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "stays"), "duplicates")
    named = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    joined = named.join(small_side(others), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    kept = joined.where("stays IS NULL").select("row.*")
    if others.where("stays").isEmpty():
        return kept
    return kept.union(joined.where("stays").dropDuplicates(["doc_id", "text_hash"]).select("row.*"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")
