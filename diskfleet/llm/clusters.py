"""Exact k-means clustering that measures a vector again only when its cluster could have changed.

Components are whole numbers, so distances, sums and centroids are exact and every
run gives the same clusters. After a vector has been measured against all
centroids, the gap between its nearest and second nearest one says how far the
centroids may move before another could be nearer. Each cluster keeps a heap of
its vectors by that gap. Centroids' movements add up to a drift per cluster, and
only vectors whose gap is used up are popped from the heap and measured again.

Vectors and their heaps are stored in blocks that one round reads and the next
one's input is written from. A task returns what its vectors changed in the sums
of the clusters; the driver holds these sums and the centroids, nothing else.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from diskfleet.llm.stored import stored
from diskfleet.session import work_dir
from diskfleet.sources.tables import read_table

CLUSTERS, ROUNDS, DIMENSIONS, SCALE, SEED = 16, 3, 64, 64, 1
BLOCK = 2048
#: Components below this give squared distances that a long holds.
LARGEST = 1 << 27
#: Components below this give squared distances that a double holds exactly.
_EXACT = 1 << 22
#: Taken off every gap, since square roots are rounded.
_SLACK = 1e-6
_STATE = ("ids array<bigint>, vectors binary, width int, clusters binary, keys binary, members binary, "
          "ends array<int>, moved array<bigint>")


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of whole-number vectors (row) from centroids (column)."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < _EXACT:
        x, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((x * x).sum(axis=1)[:, None] + (c * c).sum(axis=1) - 2 * (x @ c.T)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class Block(NamedTuple):
    """Some vectors with their clusters, and a heap of (gap and drift when measured, vector) for each cluster."""

    vectors: np.ndarray
    clusters: np.ndarray
    heaps: list[list[tuple[float, int]]]


def first_block(vectors: np.ndarray, clusters: int) -> Block:
    """Vectors that belong to no cluster yet; all wait in the first heap with no gap left."""
    return Block(vectors, np.full(len(vectors), -1, np.int32), [[(-np.inf, i) for i in range(len(vectors))], *([] for _ in range(clusters - 1))])


def reassign(block: Block, centroids: np.ndarray, drift: list[float]) -> np.ndarray:
    """Measure the vectors of a block whose gap has expired, and return which ones were measured.

    Of several nearest centroids the one with the smallest number counts.
    """
    expired = []
    for heap, passed in zip(block.heaps, drift):
        while heap and heap[0][0] <= passed:
            expired.append(heapq.heappop(heap)[1])
    expired = np.array(expired, np.int64)
    if len(expired):
        squares = squared_distances(block.vectors[expired].astype(np.int64), centroids)
        nearest = squares.argmin(axis=1)
        block.clusters[expired] = nearest
        if len(centroids) > 1:
            two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2].astype(np.float64))
            gaps = two[:, 1] - two[:, 0] - _SLACK
        else:
            gaps = np.full(len(expired), np.inf)
        for vector, cluster, gap in zip(expired.tolist(), nearest.tolist(), gaps.tolist()):
            heapq.heappush(block.heaps[cluster], (gap + drift[cluster], vector))
    return expired


def _pack(ids: list, block: Block) -> dict:
    entries = [entry for heap in block.heaps for entry in heap]
    kind = np.min_scalar_type(-int(np.abs(block.vectors).max(initial=0)) - 1)
    return {"ids": ids, "vectors": block.vectors.astype(kind).tobytes(), "width": kind.itemsize, "clusters": block.clusters.tobytes(),
            "keys": np.array([key for key, _ in entries]).tobytes(), "members": np.array([i for _, i in entries], np.int32).tobytes(),
            "ends": np.cumsum([len(heap) for heap in block.heaps]).tolist(), "moved": None}


def _unpack(row: dict, dimensions: int) -> Block:
    vectors = np.frombuffer(row["vectors"], f"i{row['width']}").reshape(-1, dimensions)
    entries = list(zip(np.frombuffer(row["keys"]).tolist(), np.frombuffer(row["members"], np.int32).tolist()))
    return Block(vectors, np.frombuffer(row["clusters"], np.int32).copy(), [entries[a:b] for a, b in zip([0, *row["ends"]], row["ends"])])


def _whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(scale * vectors.astype(np.float64)).astype(np.int64)


def usable(vector: str, dimensions: int = DIMENSIONS, scale: int = SCALE) -> Column:
    """Whether a vector has all its components, each a number that can be measured exactly."""
    small = lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST)
    return F.coalesce((F.size(vector) == dimensions) & F.forall(vector, small), F.lit(False))


class Clusters(NamedTuple):
    """``members`` has ``id``, ``cluster`` and squared ``distance`` of every vector; ``measured`` counts the vectors that each round measured."""

    members: DataFrame
    centroids: np.ndarray
    measured: list[int]


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE, seed: int = SEED) -> Clusters:
    """Cluster the rows of ``vectors`` (``id`` and ``vector``; whole ids) by Lloyd's method.

    Components are multiplied by ``scale`` and rounded down. Vectors with another
    number of components, a null or non-finite one, or one whose product reaches
    2**27 are left out. The first centroids are the vectors with the smallest
    SHA-256 of ``seed:id``; with fewer vectors than ``clusters`` there are as many
    clusters as vectors. Each round assigns all vectors and moves each centroid to
    its vectors' rounded-down mean; a centroid without vectors stays. Then all
    are assigned once more. Repeated ids and vectors count as often as they occur.
    """
    spark = vectors.sparkSession
    kept = vectors.where(usable("vector", dimensions, scale)).select(F.col("id").cast("long").alias("id"), "vector")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = kept.orderBy(draw, "vector").limit(clusters).collect()
    centroids = _whole(np.array([row.vector for row in first]).reshape(-1, dimensions), scale)
    count = len(centroids)
    if not count:
        return Clusters(spark.createDataFrame([], "id long, cluster int, distance long"), centroids, [])

    def changed(blocks: Iterator[tuple[list, Block]], centroids: np.ndarray, drift: list[float]) -> Iterator[pa.RecordBatch]:
        """All blocks after a round, and at the end how the sums and sizes of clusters changed, with the number of measured vectors."""
        moved, measured = np.zeros((count, dimensions + 1), np.int64), 0
        schema = pa.schema([("ids", pa.list_(pa.int64())), ("vectors", pa.binary()), ("width", pa.int32()), ("clusters", pa.binary()), ("keys", pa.binary()),
                            ("members", pa.binary()), ("ends", pa.list_(pa.int32())), ("moved", pa.list_(pa.int64()))])
        for ids, block in blocks:
            before = block.clusters.copy()
            measured += len(reassign(block, centroids, drift))
            other = np.flatnonzero(before != block.clusters)
            with_one = np.column_stack([block.vectors[other].astype(np.int64), np.ones(len(other), np.int64)])
            np.add.at(moved, block.clusters[other], with_one)
            np.subtract.at(moved, before[other][before[other] >= 0], with_one[before[other] >= 0])
            yield pa.RecordBatch.from_pylist([_pack(ids, block)], schema)
        yield pa.RecordBatch.from_pylist([{"moved": [*moved.ravel().tolist(), measured]}], schema)

    def begun(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, Block]]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                values = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
                yield part.column("id").to_pylist(), first_block(_whole(values, scale), count)

    def resumed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, Block]]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                yield row["ids"], _unpack(row, dimensions)

    def assigned(source: DataFrame, read, centroids: np.ndarray, drift: list[float]) -> DataFrame:
        path = work_dir(spark, "cluster-blocks")
        # Plain pages keep a file's size near that of its blocks in memory.
        (source.mapInArrow(lambda batches: changed(read(batches), centroids, drift), _STATE)
         .write.option("compression", "none").option("parquet.enable.dictionary", "false").parquet(path))
        return spark.read.schema(_STATE).parquet(path)

    drift, table, measured = [0.0] * count, np.zeros((count, dimensions + 1), object), []
    state = assigned(kept, begun, centroids, drift)
    for _ in range(rounds):
        sums = state.where("moved IS NOT NULL").select(F.posexplode("moved")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
        *moved, again = (total for _, total in sums)
        table += np.array(moved, object).reshape(table.shape)
        measured.append(again)
        after = np.array([row[:-1] // row[-1] if row[-1] else old for row, old in zip(table, centroids.astype(object))]).astype(np.int64)
        steps = np.sqrt(((after - centroids).astype(np.float64) ** 2).sum(axis=1))
        # The own centroid may move away while another one comes nearer.
        drift = [d + steps[i] + max(np.delete(steps, i), default=0.0) for i, d in enumerate(drift)]
        centroids = after
        state = assigned(state.where("moved IS NULL"), resumed, centroids, drift)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in resumed(batches):
            own = ((block.vectors - centroids[block.clusters]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(block.clusters, pa.int32()), pa.array(own, pa.int64())], ["id", "cluster", "distance"])

    return Clusters(state.where("moved IS NULL").mapInArrow(listed, "id long, cluster int, distance long"), centroids, measured)


def centroid_digests(centroids: np.ndarray) -> list[str]:
    """SHA-256 of each centroid's components, written as decimal numbers with commas between."""
    return [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]


def cluster_report(vectors: DataFrame) -> DataFrame:
    """Cluster of every vector that can be measured, with how tight the clusters are.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Returns ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances added up over the cluster, and over all) and
    ``centroid_sha256``.
    """
    found = cluster_vectors(vectors.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    members = stored(found.members, "cluster-members")
    inertia = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(k, inertia.get(k, 0), sum(inertia.values()), digest) for k, digest in enumerate(centroid_digests(found.centroids))]
    summary = vectors.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    return (members.join(F.broadcast(summary), "cluster")
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def cluster_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all embeddings."""
    return cluster_report(read_table(spark, tables_dir, "embeddings"))
