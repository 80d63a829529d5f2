"""Exact top-k search by inner product, with MaxScore pruning.

Vectors are read as documents over terms: each position of a vector is a term, and
its posting list holds the rows with a value there. For a query, a term can add at
most its weight times the list's most favourable value. Terms are taken by falling
bound. The leading ones are essential: a row in none of their lists can't reach the
k-th best score found so far. Only their lists are traversed; the other terms are
probed, a few at a time, for rows that are still competitive.

Rows are cut into shards and queries into blocks. Each pair of the two is one
bounded task group, and the shards' best rows are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Terms traversed before the first threshold, and terms probed at a time.
STEP = 8
#: Below any score, with room for a bound to be taken off.
_LEAST = -(1 << 62)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best ids' best rows; equal scores go to the smaller id."""
    order = np.lexsort((ids, -scores))
    first = np.unique(ids[order], return_index=True)[1]
    return order[np.sort(first)[:k]]


class Shard:
    """Posting lists over the rows of one shard, in order of their ids."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.values = ids[order], values[order]
        self.lists = []
        for column in self.values.T:
            rows = np.nonzero(column)[0]
            # A list that holds every row needs no row numbers.
            self.lists.append((slice(None) if len(rows) == len(column) else rows, column[rows]))
        self.most, self.least = self.values.max(axis=0, initial=0), self.values.min(axis=0, initial=0)

    def search(self, query: int, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` ids other than the query's own, with their best scores; equal
        scores go to the smaller id."""
        weights = weights[: self.values.shape[1]]
        bounds = np.maximum(weights * self.most[: len(weights)], weights * self.least[: len(weights)])
        terms = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # what the terms from here on can add
        own = np.nonzero(self.ids == query)[0]
        scores = np.zeros(len(self.ids), dtype=np.int64)
        threshold, done = _LEAST, 0
        while done < len(terms) and rest[done] >= threshold:
            for term in terms[done : done + STEP]:
                rows, values = self.lists[term]
                scores[rows] += weights[term] * values
            done = min(done + STEP, len(terms))
            # The exact scores of the leading rows give a threshold that k ids reach.
            likely = np.argpartition(scores, -min(4 * k, len(scores)))[-4 * k :]
            likely = likely[~np.isin(likely, own)]
            exact = self.values[likely][:, : len(weights)] @ weights
            best = _best(self.ids[likely], exact, k)
            if len(best) == k:
                threshold = max(threshold, exact[best[-1]])
        scores[own] = _LEAST
        rows = np.nonzero(scores >= max(threshold - rest[done], _LEAST + 1))[0]
        scores = scores[rows]
        for at in range(done, len(terms), STEP):
            probed = terms[at : at + STEP]
            scores += self.values[rows][:, probed] @ weights[probed]
            keep = scores + rest[min(at + STEP, len(terms))] >= threshold
            rows, scores = rows[keep], scores[keep]
        best = _best(self.ids[rows], scores, k)
        return self.ids[rows[best]], scores[best]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 8192, query_rows: int = 2048) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` rows of
    ``vectors`` with the largest inner product with each row of ``queries``.

    Both have ``vec_id`` and ``vector``, an array of long integers without nulls; a
    shorter vector counts as if zeros followed. Rows with the query's own id are
    no candidates. Repeated rows count once, and an id with several vectors counts with
    its best score. Rows with a null id or vector take no part.
    """
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    vectors = vectors.select("vec_id", "vector").where(usable)
    queries = queries.select("vec_id", "vector").where(usable)
    shards = vectors.count() // shard_rows + 1
    blocks = queries.count() // query_rows + 1

    def spread(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        return df.withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def search(found: pd.DataFrame, sought: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(found) and len(sought):
            width = max(map(len, found["vector"]))
            shard = Shard(found["vec_id"].to_numpy(), _matrix(found["vector"], width))
            for query, vector in zip(sought["vec_id"], sought["vector"], strict=True):
                ids, scores = shard.search(query, np.asarray(vector, dtype=np.int64), k)
                parts.append(pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores}))
        return pd.concat(parts) if parts else pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "vec_id", "score")})

    best = (
        spread(vectors, "shard", shards, "block", blocks)
        .groupBy("shard", "block")
        .cogroup(spread(queries, "block", blocks, "shard", shards).groupBy("shard", "block"))
        .applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component x of ``embedding`` as
    floor(scale * x). Vectors that are null, or hold nulls, NaN or infinity, go."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return embeddings.where(x.isNotNull() & finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * F.lit(float(scale))).cast("bigint")).alias("vector")
    )
