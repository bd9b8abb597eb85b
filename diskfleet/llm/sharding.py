"""Sharding records evenly by bytes through a fixed number of virtual slots.

Every record hashes into one of 4096 slots. A small versioned map names each
slot's shard, so placing a record needs only its hash and the map. To balance
shards, or to add one, slots move in the map and only their records move with
them.

A record is named by its id, size and checksum. Records that repeat all three
are numbered, so that copies spread over slots as different records do and no
slot gets hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from diskfleet.llm.stored import stored
from diskfleet.sources.tables import read_table

SLOTS = 4096
SHARDS = 40
RECORD_OVERHEAD = 16


def place_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Each document's ``doc_id``, ``size``, ``text_crc32`` and ``virtual_slot``.

    The size is the text's UTF-8 bytes (none for a null text) plus 16.
    """
    text = F.coalesce("text", F.lit(""))
    return (docs.select("doc_id", (F.octet_length(text) + F.lit(RECORD_OVERHEAD)).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
            .groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("copies"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "size", "text_crc32", "copy"), F.lit(slots)).cast("int"))
            .drop("copies"))


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of a slot map: slots dealt to shards in turn."""
    return spark.range(slots).select(F.lit(1).alias("version"), F.col("id").cast("int").alias("virtual_slot"),
                                     (F.col("id") % shards).cast("int").alias("shard"))


def rebalance(slot_map: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """The next version of ``slot_map``, with near equal bytes in shards 0 to ``shards - 1``.

    ``slot_bytes`` has ``virtual_slot`` and ``size``. While it helps, the
    fullest shard gives the emptiest the slot that comes closest to evening
    them out. A shard that is full of one large slot keeps it. Both tables have a row per slot, never more, so the map is edited
    in one place.
    """
    spark = slot_map.sparkSession
    rows = slot_map.join(slot_bytes, "virtual_slot", "left").select(
        "version", "virtual_slot", "shard", F.coalesce("size", F.lit(0)).alias("size")).collect()
    held: dict[int, list[tuple[int, int]]] = {k: [] for k in range(shards)}
    for row in rows:
        held.setdefault(row.shard, []).append((row["size"], row.virtual_slot))
    total = {k: sum(size for size, _ in own) for k, own in held.items()}
    for closed in [k for k in held if k >= shards]:
        for size, slot in sorted(held.pop(closed), reverse=True):
            to = min(range(shards), key=total.__getitem__)
            held[to].append((size, slot))
            total[to] += size
    giving = set(range(shards))
    while giving:
        full, empty = max(giving, key=total.__getitem__), min(range(shards), key=total.__getitem__)
        gap = total[full] - total[empty]
        fitting = [x for x in held[full] if 0 < x[0] < gap]
        if not fitting:  # nor will there be, since the emptiest shard only grows
            giving.remove(full)
            continue
        size, slot = move = min(fitting, key=lambda x: (abs(2 * x[0] - gap), x))
        held[full].remove(move)
        held[empty].append(move)
        total[full], total[empty] = total[full] - size, total[empty] + size
    version = max(row.version for row in rows) + 1
    return spark.createDataFrame([(version, slot, k) for k, own in held.items() for _, slot in own],
                                 "version int, virtual_slot int, shard int")


def store_map(slot_map: DataFrame, root: str) -> None:
    """Keep a version of a slot map in the folder ``root``; older versions stay."""
    version = slot_map.first().version
    slot_map.drop("version").coalesce(1).write.parquet(f"{root.rstrip('/')}/version={version}")


def load_map(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """A stored version of a slot map, by default the newest."""
    maps = spark.read.option("basePath", root).parquet(root)
    version = version or maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version") == version).select(F.col("version").cast("int").alias("version"), "virtual_slot", "shard")


def shard_documents(docs: DataFrame, shards: int = SHARDS, slot_map: DataFrame | None = None) -> DataFrame:
    """Every document's shard and its place there.

    ``slot_map`` is the map in use, such as a stored one. It is edited as little as
    balance allows, so most documents stay where they are; the result names the new
    version. Without one, a first map is made.

    Returns a row per row of ``docs`` (``doc_id`` and ``text``; others are
    ignored): ``doc_id``, ``size``, ``text_crc32``, ``law`` (``bytes``: shards
    have near equal sizes), ``shard``, ``slot`` (its place in the shard, from 0
    without gaps), ``grown_shard`` (null: adding a shard moves slots by their
    bytes), ``virtual_slot`` and ``map_version``.
    """
    records = stored(place_records(docs), "records")
    held = stored(records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("rows")), "slot-bytes")
    slot_map = stored(rebalance(slot_map or first_map(docs.sparkSession, shards), held, shards), "slot-map")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = slot_map.join(held.drop("size"), "virtual_slot").withColumn("before", F.coalesce(F.sum("rows").over(before), F.lit(0)))
    own = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size", "copy")
    return (records.withColumn("place", F.row_number().over(own)).join(F.broadcast(placed), "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("before") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                    "virtual_slot", F.col("version").alias("map_version")))


def shard_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    return shard_documents(read_table(spark, tables_dir, "documents"))
