"""Clusters of embeddings by Lloyd's algorithm, sharded by dimension, in exact integer arithmetic.

Vectors are stored as blocks: some thousand vectors by a range of dimensions. In each round a task takes blocks of one range and
computes their part of all distances from the matching slices of the centroids. The parts are added up by key, which gives
every vector's nearest centroid; these go back to the blocks, and each range of dimensions averages its own slice. Only
the centroids ever reach the driver. Blocks stay where they were dealt to: rounds shuffle distances and assignments alone.

Defined results: a vector is left out if it is NULL, has another number of components than asked for, or one that is NULL, NaN or
infinite. Equal rows are clustered alike and all count. With fewer vectors than clusters, each one starts a cluster. An
empty table gives an empty result. Sums are exact while scaled components stay below 2^27.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.sources.tables import read_table
from wharf.sources.workspace import new_area, write_and_read

#: Vectors and dimensions of a block, and blocks in a partition.
ROWS, COLUMNS, BLOCKS = 1 << 13, 32, 4


def kept_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter((F.size("embedding") == dims) & finite)


def in_blocks(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """(chunk, ids, blocks): the vectors of a chunk and, for each range of dimensions, their scaled components."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Partitions number their chunks apart from each other; the result is written before anything refers to them.
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                whole = np.floor(scale * part["embedding"].flatten().to_numpy().reshape(-1, dims)).astype(np.int64)
                cells = whole.astype(np.int32) if np.abs(whole).max() < 1 << 31 else whole
                blocks = [np.ascontiguousarray(cells[:, d:d + COLUMNS]).tobytes() for d in range(0, dims, COLUMNS)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk], pa.int64()), pa.array([part["vec_id"].to_pylist()], pa.list_(pa.int64())), pa.array([blocks], pa.list_(pa.binary()))],
                    names=["chunk", "ids", "blocks"])
                chunk += 1

    return vectors.mapInArrow(cut, "chunk long, ids array<long>, blocks array<binary>")


def first_centroids(vectors: DataFrame, clusters: int, seed: int, scale: int) -> np.ndarray:
    """The scaled vectors whose ids have the smallest hashes."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(rank, "embedding").limit(clusters).collect()
    return np.floor(scale * np.array([r["embedding"] for r in rows])).astype(np.int64)


def nearest(blocks: RDD, centroids: np.ndarray, shards: int) -> RDD:
    """(chunk, (cluster, squared distance) of its vectors): partial distances of each block, added over the dimensions."""

    def partial(item: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
        key, cells = item
        d = key % shards * COLUMNS
        parts = np.column_stack([((cells - c[d:d + COLUMNS]) ** 2).sum(axis=1) for c in centroids])
        return key // shards, parts.astype(np.int32) if parts.max() < 1 << 31 else parts

    def choose(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return distances.argmin(axis=1).astype(np.int16), distances.min(axis=1)

    return blocks.map(partial).reduceByKey(lambda a, b: np.add(a, b, dtype=np.int64), blocks.getNumPartitions()).mapValues(choose)


def next_centroids(blocks: RDD, centroids: np.ndarray, shards: int) -> np.ndarray:
    """Each range of dimensions averages its slice over the vectors nearest to each centroid; an empty cluster stays."""

    def total(item: tuple[int, tuple[np.ndarray, np.ndarray]]) -> tuple[int, np.ndarray]:
        key, (cells, cluster) = item
        sums = np.zeros((len(centroids), cells.shape[1] + 1), np.int64)
        np.add.at(sums, cluster, np.column_stack([cells, np.ones(len(cells), np.int64)]))
        return key % shards, sums

    def average(item: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
        shard, sums = item
        old = centroids[:, shard * COLUMNS:(shard + 1) * COLUMNS]
        return shard, np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), old)

    chosen = nearest(blocks, centroids, shards).flatMap(lambda x: [(x[0] * shards + s, x[1][0]) for s in range(shards)])
    slices = blocks.join(chosen, blocks.getNumPartitions()).map(total).reduceByKey(np.add, shards).map(average).collect()
    return np.hstack([s for _, s in sorted(slices, key=lambda x: x[0])])


def cluster(vectors: DataFrame, clusters: int, rounds: int, dims: int, scale: int, seed: int) -> DataFrame:
    """Per kept vector: vec_id, cluster, distance, inertia of its cluster and of all, and the hash of its centroid."""
    spark = vectors.sparkSession
    vectors = kept_vectors(vectors, dims)
    stored = write_and_read(in_blocks(vectors, dims, scale), new_area(spark, "vector-blocks"))
    shards = -(-dims // COLUMNS)
    schema = "vec_id long, cluster int, distance long"
    chunks = stored.count()
    if not chunks:
        found = spark.createDataFrame([], schema)
        return found.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))])
    centroids = first_centroids(vectors, clusters, seed, scale)

    def blocks_of(row) -> list[tuple[int, np.ndarray]]:
        cells = [np.frombuffer(b, np.int32 if len(b) == 4 * len(row["ids"]) * min(COLUMNS, dims - s * COLUMNS) else np.int64) for s, b in enumerate(row["blocks"])]
        return [(row["chunk"] * shards + s, c.reshape(len(row["ids"]), -1).astype(np.int64)) for s, c in enumerate(cells)]

    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-chunks * shards // BLOCKS))
    blocks = stored.rdd.flatMap(blocks_of).partitionBy(parts)
    for _ in range(rounds):
        centroids = next_centroids(blocks, centroids, shards)
    chosen = nearest(blocks, centroids, shards).map(lambda x: (x[0], bytearray(x[1][0].tobytes()), bytearray(x[1][1].astype(np.int64).tobytes())))
    chosen = spark.createDataFrame(chosen, "chunk long, clusters binary, distances binary")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, cluster, distance in zip(*(batch[c] for c in ("ids", "clusters", "distances"))):
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(np.frombuffer(cluster.as_py(), np.int16).astype(np.int32)), pa.array(np.frombuffer(distance.as_py(), np.int64))],
                    names=["vec_id", "cluster", "distance"])

    found = write_and_read(stored.select("chunk", "ids").join(chosen, "chunk").drop("chunk").mapInArrow(rows, schema), new_area(spark, "clusters"))
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, inertia.get(c, 0), sum(inertia.values()), h) for c, h in enumerate(hashes)]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embeddings with 64 components, after ten rounds."""
    return cluster(read_table(spark, tables_dir, "embeddings"), clusters=8, rounds=10, dims=64, scale=1024, seed=3)
