"""K-means over embeddings, with the vectors of each cluster in a heap of bounds.

A vector's gap is its distance to the second nearest centroid less that to its
own. Moving centroids can close it by no more than its own centroid's way and
the longest way of another. Each cluster sums these up as its drift, and keeps
its vectors in a heap by gap plus the drift at their entry. So the vectors whose
gap may have closed are at the top: only they are popped and compared with all
centroids again, and only they change the sums that new centroids come from.

Vectors stay in the blocks they were first packed in, each with its heaps, so no
round moves them between machines.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paratime.llm.texts import text_job
from paratime.session import stored
from paratime.sources.tables import read_table

SCALE = 64  # components are compared as whole 64ths
GREATEST = 1 << 27  # greater components count as this, so that a squared distance fits a long
ENTRY = np.dtype([("expires", "f8"), ("row", "i4")])
CHANGES = pa.list_(pa.struct({"cluster": pa.int32(), "vectors": pa.int64(), "sums": pa.list_(pa.int64())}))
STATE = "ids array<{}>, vectors binary, heaps array<binary>, changes array<struct<cluster:int,vectors:bigint,sums:array<bigint>>>"


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -GREATEST, GREATEST).astype(np.int64)


def packed(vectors: np.ndarray) -> bytes:
    """Rows of whole numbers in the fewest bytes that hold them all."""
    top = np.abs(vectors).max(initial=0)
    return vectors.astype(next(t for t in (np.int8, np.int16, np.int32) if top <= np.iinfo(t).max)).tobytes()


def unpacked(data: bytes, rows: int, size: int) -> np.ndarray:
    return np.frombuffer(data, f"i{len(data) // (rows * size)}").reshape(rows, size).astype(np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """From each vector to each centroid, exactly."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def reassign(vectors: np.ndarray, heaps: list[list], centroids: np.ndarray, drift: np.ndarray) -> list[tuple]:
    """Pop the vectors whose gap may have closed, and push each onto the heap of its nearest centroid.

    Returns how the number and the sum of each cluster's vectors change. New
    vectors wait in one more heap, after those of the clusters.
    """
    rows, before = [], []
    for cluster, (heap, gone) in enumerate(zip(heaps, [*drift, math.inf])):
        while heap and heap[0][0] <= gone:
            rows.append(heapq.heappop(heap)[1])
            before.append(cluster)
    if not rows:
        return []
    found = squared_distances(vectors[rows], centroids)
    nearest = found.argmin(axis=1)  # the first of equal ones
    two = np.sqrt(np.partition(np.c_[found.astype(float), np.full(len(rows), math.inf)], 1, axis=1)[:, :2])
    # Rounding must never make a gap look wider.
    expires = two[:, 1] * (1 - 1e-12) - two[:, 0] * (1 + 1e-12) + drift[nearest] * (1 - 1e-12)
    for row, cluster, when in zip(rows, nearest.tolist(), expires.tolist()):
        heapq.heappush(heaps[cluster], (when, row))
    numbers, sums = np.zeros(len(heaps), np.int64), np.zeros((len(heaps), vectors.shape[1]), np.int64)
    for clusters, sign in ((nearest, 1), (np.array(before), -1)):
        np.add.at(numbers, clusters, sign)
        np.add.at(sums, clusters, sign * vectors[rows])
    return [(j, int(numbers[j]), sums[j].tolist()) for j in range(len(centroids)) if numbers[j] or sums[j].any()]


def _blocks(vectors: DataFrame, key: str, column: str, schema: str, clusters: int) -> DataFrame:
    """The vectors in packed blocks, all waiting for their first cluster."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = whole_numbers(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1))
                waiting = np.zeros(batch.num_rows, ENTRY)
                waiting["row"] = np.arange(batch.num_rows)
                ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
                yield pa.record_batch([ids, pa.array([packed(own)]), pa.array([[b""] * clusters + [waiting.tobytes()]]),
                                       pa.array([[]], CHANGES)], ["ids", "vectors", "heaps", "changes"])

    return vectors.select(key, column).mapInArrow(pack, schema)


def _assigned(blocks: DataFrame, schema: str, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """The blocks with every vector in the heap of its nearest centroid."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, data, heaps = (batch.column(k).slice(i, 1) for k in range(3))
                own = unpacked(data[0].as_py(), len(ids[0]), centroids.shape[1])
                lists = [np.frombuffer(h, ENTRY).tolist() for h in heaps[0].as_py()]
                changes = [dict(zip(("cluster", "vectors", "sums"), c)) for c in reassign(own, lists, centroids, drift)]
                yield pa.record_batch([ids, data, pa.array([[np.array(h, ENTRY).tobytes() for h in lists]]), pa.array([changes], CHANGES)],
                                      ["ids", "vectors", "heaps", "changes"])

    return blocks.mapInArrow(assign, schema)


def _members(blocks: DataFrame, key: str, kind: str, centroids: np.ndarray) -> DataFrame:
    """One row per vector: its key, cluster and squared distance."""

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch.column(0)[i].values
                own, cluster = unpacked(batch.column(1)[i].as_py(), len(ids), centroids.shape[1]), np.zeros(len(ids), np.int32)
                for j, heap in enumerate(batch.column(2)[i].as_py()):
                    cluster[np.frombuffer(heap, ENTRY)["row"]] = j
                yield pa.record_batch([ids, pa.array(cluster), pa.array(((own - centroids[cluster]) ** 2).sum(axis=1))], [key, "cluster", "distance"])

    return blocks.mapInArrow(unpack, f"`{key}` {kind}, cluster int, distance bigint")


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", size: int = 64, clusters: int = 16, rounds: int = 3) -> DataFrame:
    """Assign vectors to the nearest of ``clusters`` centroids after ``rounds`` rounds of k-means.

    Vectors count with exactly ``size`` components, none null or non-finite;
    other rows are left out. Components are floored to whole 64ths, and all
    arithmetic on them is exact. The first centroids are the vectors whose keys
    have the smallest hashes; with fewer vectors than ``clusters`` each is one.
    Ties go to the centroid with the smaller number; a centroid without vectors
    stays where it is. Repeated rows are vectors of their own.

    Returns the key, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all; null beyond a
    long) and ``centroid_sha256`` (digest of the final centroid).
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    kept = vectors.select(key, F.col(column).cast("array<double>").alias(column)).where((F.size(column) == size) & F.forall(column, finite))
    order = F.sha2(F.concat(F.lit("1:"), F.col(key).cast("string")), 256)
    starts = kept.orderBy(order.asc_nulls_last(), column).limit(clusters).collect()
    centroids = whole_numbers(np.array([r[column] for r in starts]).reshape(-1, size))
    kind = kept.schema[key].dataType.simpleString()
    schema = STATE.format(kind)
    drift, numbers, sums = np.zeros(len(centroids)), np.zeros(len(centroids), object), np.zeros(centroids.shape, object)
    blocks = stored(_blocks(kept, key, column, schema, len(centroids)), "vectors")
    for number in range(rounds + 1):
        blocks = stored(_assigned(blocks, schema, centroids, drift), "assigned-vectors")
        if number == rounds:
            break
        changes = blocks.select(F.inline("changes"))
        for row in changes.groupBy("cluster").agg(F.sum("vectors").alias("vectors"), *[F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(size)]).collect():
            numbers[row["cluster"]] += row["vectors"]
            sums[row["cluster"]] += np.array(row[2:], object)
        moved = np.array([s // n if n else c for s, n, c in zip(sums, numbers, centroids)], np.int64).reshape(-1, size)
        ways = np.sqrt(((moved - centroids) ** 2).sum(axis=1)) * (1 + 1e-12)
        drift += ways + np.array([np.delete(ways, j).max(initial=0) for j in range(len(ways))])
        centroids = moved
    members = stored(_members(blocks, key, kind, centroids), "cluster-members")
    inertia = {r["cluster"]: r["inertia"] for r in members.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    total = None if None in inertia.values() or sum(inertia.values()) >= 1 << 63 else sum(inertia.values())
    facts = [(j, inertia.get(j), total, sha256(",".join(map(str, c)).encode()).hexdigest()) for j, c in enumerate(centroids.tolist())]
    by_cluster = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return members.join(F.broadcast(by_cluster), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


@text_job
def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's cluster among 16, with how far it is from the centroid and how tight the clusters are."""
    return cluster_vectors(read_table(spark, root, "embeddings"))
