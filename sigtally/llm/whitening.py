"""Whitening of embeddings from exact, bit-sliced cross-products.

The covariance comes from integers. In each task, every dimension's values are shifted to start
at zero and cut into bit planes, one bit for each row, packed into 64-bit words. The cross-product
of two dimensions is then a sum of popcounts: plane a of one AND plane b of the other, weighted
2^(a+b). Tasks emit one number for each pair of dimensions, and Spark adds them. The sums are
centred as integers, so nothing cancels before the eigendecomposition, whose size depends on the
number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows packed at a time, and the most words that one AND step holds.
BATCH_ROWS = 8192
_STEP_WORDS = 1 << 20
#: Eigenvalues below this share of the total variance count as no variance.
NO_VARIANCE = 1e-12


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bits of non-negative integers (rows x dimensions) as planes x dimensions x words."""
    bits = max(1, int(values.max(initial=0)).bit_length())
    shifts = np.arange(bits, dtype=np.uint64)[:, None, None]
    packed = np.packbits((values.T.astype(np.uint64)[None] >> shifts & np.uint64(1)).astype(np.uint8), axis=-1)
    padding = -packed.shape[-1] % 8
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, 0), (0, padding)))).view(np.uint64)


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact ``values.T @ values`` of non-negative integers, as Python integers."""
    planes = bit_planes(values)
    bits, dims, words = planes.shape
    step = max(1, _STEP_WORDS // max(1, dims * words))
    total = np.zeros((dims, dims), dtype=object)
    for a in range(bits):
        for b in range(a, bits):
            counts = np.concatenate([
                np.bitwise_count(planes[a, at : at + step, None] & planes[b][None]).sum(axis=-1, dtype=np.int64) for at in range(0, dims, step)
            ])
            total += (counts if a == b else counts + counts.T).astype(object) << (a + b)
    return total


def scatter(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of each dimension and of each product of two, of any integers, exactly."""
    low = rows.min(axis=0)
    shifted = rows - low
    part, low = shifted.sum(axis=0, dtype=object), low.astype(object)
    cross = cross_products(shifted) + np.outer(low, part) + np.outer(part, low) + len(rows) * np.outer(low, low)
    return part + len(rows) * low, cross


def _scatter_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each pair of dimensions i <= j; sums stand at j = -1 and the count at i = j = -1."""
    count, sums, cross = 0, 0, 0
    for batch in batches:
        for at in range(0, len(batch), BATCH_ROWS):
            rows = np.stack(batch["vector"].iloc[at : at + BATCH_ROWS])
            part, products = scatter(rows)
            count, sums, cross = count + len(rows), sums + part, cross + products
    if count:
        i, j = np.triu_indices(len(sums))
        values = [count, *sums, *cross[i, j]]
        at_i = np.concatenate([[-1], np.arange(len(sums)), i])
        at_j = np.concatenate([np.full(len(sums) + 1, -1), j])
        yield pd.DataFrame({"i": at_i, "j": at_j, "value": [Decimal(int(v)) for v in values]})


@dataclass(frozen=True)
class Whitening:
    """What whitening needs of the vectors it was fitted on: their number, the sum of each
    dimension, and the leading components with their variances, largest first."""

    count: int
    sums: tuple[int, ...]
    components: np.ndarray  # dimensions x components
    variances: np.ndarray
    explained: np.ndarray
    #: Largest difference between the whitened vectors' covariance and the identity.
    identity_error: float


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Whitening by the distinct arrays in ``vector`` (integers, one length, no nulls), each
    counted once; None without any. At most ``components`` components are kept."""
    distinct = vectors.select("vector").distinct()
    parts = distinct.mapInPandas(_scatter_rows, "i int, j int, value decimal(38,0)")
    # One row for each pair of dimensions, however many vectors there are.
    found = {(r.i, r.j): int(r.value) for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect()}
    if not found:
        return None
    count = found[-1, -1]
    dims = sum(j == -1 for _, j in found) - 1
    sums = tuple(found[i, -1] for i in range(dims))
    covariance = np.zeros((dims, dims))
    for i in range(dims):
        for j in range(i, dims):
            covariance[i, j] = covariance[j, i] = (count * found[i, j] - sums[i] * sums[j]) / count**2
    variances, vectors_ = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    total = float(np.trace(covariance))
    variances = np.where(variances[order] > total * NO_VARIANCE, variances[order], 0.0)
    held = variances > 0
    scaled = vectors_[:, order][:, held] / np.sqrt(variances[held])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(scaled.shape[1])).max(initial=0.0)
    return Whitening(count, sums, vectors_[:, order], variances, variances / total if total else variances, float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, component`` (from 1), ``deviation, whitened`` of every row and component.

    ``deviation`` is the exact sum over dimensions of (count x value - sum)^2, a decimal
    number. A component without variance is 0 for every row.
    """
    count, sums = model.count, np.array(model.sums, dtype=object)
    held = model.variances > 0
    weights = np.where(held, model.components / np.sqrt(np.where(held, model.variances, 1.0)), 0.0)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = weights.shape[1]
        for batch in batches:
            if batch.empty:
                continue
            rows = np.stack(batch["vector"])
            most = max(abs(int(rows.max())), abs(int(rows.min()))) * count + max(abs(s) for s in model.sums)
            exact = np.int64 if most**2 * rows.shape[1] < 1 << 63 else object
            centred = rows.astype(exact) * count - sums.astype(exact)
            whitened = (centred / count).astype(float) @ weights
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].repeat(kept),
                "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows)),
                "deviation": np.repeat([Decimal(int(v)) for v in (centred**2).sum(axis=1)], kept),
                "whitened": whitened.ravel(),
            })

    return vectors.select("vec_id", "vector").mapInPandas(project, "vec_id bigint, component int, deviation decimal(38,0), whitened double")


def integer_vectors(embeddings: DataFrame, scale: int, offset: int) -> DataFrame:
    """``vec_id`` and ``vector``: each entry c of ``embedding`` as floor(scale x c) + offset.

    Vectors go that are null or empty, or hold nulls, NaN, infinity or numbers past 2^53 once
    scaled. Of vectors of several lengths, those of the most frequent one stay (of equally
    frequent ones, the longest). Null ids and repeated rows stay.
    """
    x = F.col("embedding")
    fits = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double") * scale) < float(1 << 53)))
    usable = embeddings.where(x.isNotNull() & (F.size(x) > 0) & fits).select("vec_id", "embedding")
    lengths = usable.groupBy(F.size(x).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * F.lit(float(scale))).cast("bigint") + offset)
    return usable.where(F.size(x) == (lengths.length if lengths else 0)).select("vec_id", whole.alias("vector"))
