"""Lloyd's clustering with the dimensions spread over tasks.

Vectors are cut into blocks of columns. A task holds one block of a few thousand vectors and only
its slice of the centroids. It computes exact partial squared distances; these are added over the
blocks of the same vectors, which gives each vector its nearest centroid. Every block then adds up
its own columns by cluster and so updates its own slice. Only centroids pass through the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged

#: Largest component: squared distances over 64 dimensions stay exact in 64 bits.
LARGEST = 1 << 27


def column_blocks(vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """``chunk, block, vec_ids, columns``: each row holds ``width`` columns of up to ``rows``
    vectors, one vector after another. The ids stand in block 0 only."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at : at + rows]
                values = np.stack(part["vector"])
                blocks = range(0, values.shape[1], width)
                yield pd.DataFrame({
                    "chunk": uuid.uuid4().hex,
                    "block": range(len(blocks)),
                    "vec_ids": [part["vec_id"].tolist()] + [None] * (len(blocks) - 1),
                    "columns": [values[:, b : b + width].ravel() for b in blocks],
                })

    return vectors.select("vec_id", "vector").mapInPandas(cut, "chunk string, block int, vec_ids array<bigint>, columns array<bigint>")


def nearest(blocks: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """``chunk, clusters, distances``: for each vector of a chunk, the centroid with the
    smallest squared distance (of equal ones, the first) and that distance."""
    k = len(centroids)

    def partial_distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for block, columns in zip(batch["block"], batch["columns"], strict=True):
                part = centroids[:, block * width : (block + 1) * width]
                values = columns.reshape(-1, part.shape[1])
                found.append(np.stack([((values - c) ** 2).sum(axis=1) for c in part], axis=1).ravel())
            yield pd.DataFrame({"chunk": batch["chunk"], "distances": found})

    def add_blocks(parts: pd.DataFrame) -> pd.DataFrame:
        distances = np.sum(np.stack(parts["distances"]), axis=0).reshape(-1, k)
        return pd.DataFrame({"chunk": parts["chunk"].iloc[:1], "clusters": [distances.argmin(axis=1)], "distances": [distances.min(axis=1)]})

    partial = blocks.select("chunk", "block", "columns").mapInPandas(partial_distances, "chunk string, distances array<bigint>")
    # A group holds one row for each block of columns.
    return partial.groupBy("chunk").applyInPandas(add_blocks, "chunk string, clusters array<int>, distances array<bigint>")


def moved(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """The centroids after each block has replaced its slice by the floor of its clusters'
    means. Those of empty clusters stay."""
    k = len(centroids)

    def add_columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, columns, clusters in zip(batch["block"], batch["columns"], batch["clusters"], strict=True):
                sums = np.zeros((k, len(columns) // len(clusters)), dtype=np.int64)
                np.add.at(sums, clusters, columns.reshape(len(clusters), -1))
                cluster, column = np.indices(sums.shape).reshape(2, -1)
                yield pd.DataFrame({
                    "cluster": cluster, "dimension": block * width + column, "total": sums.ravel(),
                    "members": np.bincount(clusters, minlength=k)[cluster],
                })

    # The blocks are already partitioned by chunk, so only the clusters' numbers move.
    placed = blocks.select("chunk", "block", "columns").join(assigned.select("chunk", "clusters").hint("shuffle_hash"), "chunk")
    sums = (
        placed.mapInPandas(add_columns, "cluster int, dimension int, total bigint, members bigint")
        .groupBy("cluster", "dimension")
        .agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
        .where("members > 0")
        .selectExpr("cluster", "dimension", "(total - pmod(total, members)) div members AS mean")
    )
    updated = centroids.copy()
    for row in sums.collect():  # one number for each centroid and dimension
        updated[row.cluster, row.dimension] = row["mean"]
    return updated


def cluster(vectors: DataFrame, centroids: np.ndarray, rounds: int, width: int = 16, rows: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` (squared) of every row of ``vectors`` after ``rounds`` rounds
    from the given ``centroids``, and the final centroids.

    ``vectors`` holds ``vec_id`` and ``vector``, arrays of integers within ``LARGEST``, as long as
    the centroids. Null ids and repeated rows count like any other. An empty table gives no rows
    and leaves the centroids as they are.
    """
    vectors = vectors.select("vec_id", "vector")
    if not len(centroids):
        return vectors.selectExpr("vec_id", "0 AS cluster", "0L AS distance").where("false"), centroids
    # Chunk names are drawn once; after an executor's loss, the written rows are read again.
    blocks = staged(column_blocks(vectors, width, rows), "column_blocks").repartition("chunk").persist(StorageLevel.MEMORY_AND_DISK)
    for _ in range(rounds):
        centroids = moved(blocks, nearest(blocks, centroids, width), centroids, width)
    ids = blocks.where("block = 0").select("chunk", "vec_ids")
    found = ids.join(nearest(blocks, centroids, width), "chunk").select(F.inline(F.arrays_zip("vec_ids", "clusters", "distances")))
    found = staged(found.toDF("vec_id", "cluster", "distance"), "clusters")
    blocks.unpersist()
    return found, centroids


def integer_vectors(embeddings: DataFrame, scale: int, dimensions: int) -> DataFrame:
    """``vec_id`` and ``vector``: each component x of ``embedding`` as floor(scale x). Vectors that
    are null, of another length than ``dimensions``, or hold nulls, NaN, infinity or scaled
    components beyond ``LARGEST``, go."""
    x = F.col("embedding")
    fits = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double") * scale) < LARGEST))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * F.lit(float(scale))).cast("bigint"))
    return embeddings.where((F.size(x) == dimensions) & fits).select("vec_id", whole.alias("vector"))


def first_by_hash(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors (all, if fewer) with the smallest SHA-256 of ``<seed>:<vec_id>``, in that
    order; repeated ids are ordered by vector."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([row.vector for row in vectors.orderBy(order, "vector").limit(k).collect()], dtype=np.int64)
