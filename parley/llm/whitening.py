"""Whitening of embeddings: exact covariance from bit planes, then principal components of unit variance."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.session import ship_package

#: An entry c is worked on as the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Scaled entries beyond this count as this.
LARGEST = 1 << 60
#: Vectors whose bit planes are held at a time.
BLOCK = 1 << 16
_LIMB = 1 << 60


class Spread(NamedTuple):
    """Exact moments of n whole-number vectors: sums per dimension and sums of products per pair."""
    n: int
    sums: list[int]
    products: np.ndarray


def whole(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of floor(SCALE * c) + SHIFT; every list must have ``width`` finite entries."""
    c = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.clip(np.floor(SCALE * c), -LARGEST, LARGEST).astype(np.int64).reshape(-1, width) + SHIFT


def cross_products(x: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sums per column of ``x`` and the matrix of its columns' exact products, as Python integers.

    Each column is shifted to start at 0 and cut into bit planes; a plane is packed over the rows
    into 64-bit words. Two planes share popcount(a AND b) rows, which counts 2^(i+j) times.
    """
    rows, width = x.shape
    low = x.min(0)
    u = (x - low).view(np.uint64)
    planes, owner, weight = [], [], []
    for d in range(width):
        for bit in range(int(u[:, d].max()).bit_length()):
            packed = np.packbits((u[:, d] >> np.uint64(bit) & np.uint64(1)).astype(bool))
            planes.append(np.pad(packed, (0, -len(packed) % 8)).view(np.uint64))
            owner.append(d)
            weight.append(bit)
    sums = [0] * width
    products = np.zeros((width, width), object)
    if planes:
        planes, owner = np.stack(planes), np.array(owner)
        for p, (d, bit) in enumerate(zip(owner.tolist(), weight)):
            shared = np.bitwise_count(planes[p:] & planes[p]).sum(1, dtype=np.int64).tolist()
            sums[d] += shared[0] << bit
            for q, n in enumerate(shared, p):
                products[d, owner[q]] += (n << bit + weight[q]) * (2 if q > p and owner[q] == d else 1)
        products += np.triu(products, 1).T
    low = np.array(low.tolist(), object)
    shifted = np.array(sums, object)
    products = products + np.outer(low, shifted) + np.outer(shifted, low) + rows * np.outer(low, low)
    return [int(s + rows * m) for s, m in zip(sums, low)], products


def measure(vectors: DataFrame, width: int) -> Spread:
    """Exact moments of the column ``embedding``; only sums per pair of dimensions reach the driver."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(width, object), np.zeros((width, width), object)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                x = whole(batch.column(0).slice(at, BLOCK), width)
                s, p = cross_products(x)
                n, sums, products = n + len(x), sums + s, products + p
        if n:
            i, j = np.triu_indices(width)
            value = [n, *sums, *products[i, j]]
            where = [(-1, -1), *((d, -1) for d in range(width)), *zip(i.tolist(), j.tolist())]
            limbs = ([Decimal(v // _LIMB) for v in value], [Decimal(v % _LIMB) for v in value])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32()) for c in zip(*where)] + [pa.array(c, pa.decimal128(38, 0)) for c in limbs],
                ["i", "j", "high", "low"])

    parts = vectors.select("embedding").mapInArrow(scatter, "i int, j int, high decimal(38,0), low decimal(38,0)")
    found = {(r.i, r.j): int(r.high) * _LIMB + int(r.low)
             for r in parts.groupBy("i", "j").agg(F.sum("high").alias("high"), F.sum("low").alias("low")).collect()}
    products = np.zeros((width, width), object)
    for (i, j), v in found.items():
        if j >= 0:
            products[i, j] = products[j, i] = v
    return Spread(found.get((-1, -1), 0), [found.get((d, -1), 0) for d in range(width)], products)


class Components(NamedTuple):
    """Unit directions (columns) by falling variance; ``scale`` is 1 / deviation, NaN without spread."""
    directions: np.ndarray
    scale: np.ndarray
    explained: np.ndarray


def principal(spread: Spread, count: int) -> Components:
    """The first ``count`` components of the covariance, which is centred in whole numbers before it is rounded."""
    centred = spread.n * spread.products - np.outer(spread.sums, np.array(spread.sums, object))
    covariance = np.array([[v / spread.n ** 2 for v in row] for row in centred.tolist()], float)
    value, vector = np.linalg.eigh(covariance)
    value, vector = value[::-1][:count], vector[:, ::-1][:, :count]
    flat = value <= len(covariance) * np.finfo(float).eps * max(value.max(), 0)
    total = np.trace(covariance)
    with np.errstate(divide="ignore", invalid="ignore"):
        return Components(vector, np.where(flat, np.nan, 1 / np.sqrt(value)),
                          np.where(flat, 0.0, value / total if total else 0.0))


def project(x: np.ndarray, spread: Spread, parts: Components) -> np.ndarray:
    """Whitened coordinates of ``x``; the whole part of the mean is taken off before rounding."""
    whole_mean = np.array([s // spread.n for s in spread.sums], np.int64)
    rest = np.array([s % spread.n / spread.n for s in spread.sums])
    return ((x - whole_mean) - rest) @ parts.directions * parts.scale


def deviations(x: np.ndarray, spread: Spread) -> list[int]:
    """Exact sum over dimensions of (n * x - S)^2 for each row."""
    whole_mean = np.array([s // spread.n for s in spread.sums], np.int64)
    rest = [s % spread.n for s in spread.sums]
    gap = x - whole_mean
    reach = (int(np.abs(gap).max(initial=0)) + 1) * spread.n
    exact = np.int64 if reach ** 2 * x.shape[1] < 1 << 63 else object
    return ((gap.astype(exact) * spread.n - np.array(rest, exact)) ** 2).sum(1).tolist()


def whiten(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """Coordinates of every vector on the principal components, scaled to variance 1.

    Returns a row per vector and component (from 1, by falling variance): vec_id, component, n
    (vectors), deviation (exact squared distance from the mean, times n^2, as decimal), whitened,
    explained (the component's share of all variance) and identity_error (largest entry of the
    whitened vectors' covariance less the identity, measured on the rows).

    Vectors that are null, empty or hold null or non-finite entries are left out, as are those of
    another length than the most common one (the longer on ties). Ids may repeat or be null.
    Components without variance have whitened null and explained 0, and don't count in
    identity_error, which is null if no component has variance. An empty table gives an empty
    result. ``embeddings`` needs vec_id and embedding; other columns are ignored.
    """
    ship_package(embeddings.sparkSession)
    usable = F.expr("coalesce(size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) "
                    "AND abs(x) < double('infinity')), false)")
    rows = embeddings.select("vec_id", "embedding").where(usable)
    common = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common.width if common else 1
    rows = rows.where(F.size("embedding") == width)
    spread = measure(rows, width)
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    shape = (f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
             "identity_error double")
    if not spread.n:
        return embeddings.sparkSession.createDataFrame([], shape)
    parts = principal(spread, min(components, width))
    count = len(parts.scale)

    def gram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, count))
        for batch in batches:
            w = project(whole(batch.column(0), width), spread, parts)
            total += np.vstack([w.T @ w, w.sum(0)])
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())],
                                         ["i", "j", "v"])

    seen = np.zeros((count + 1, count))
    for r in rows.select("embedding").mapInArrow(gram, "i long, j long, v double").groupBy("i", "j").agg(
            F.sum("v").alias("v")).collect():
        seen[r.i, r.j] = r.v / spread.n
    off = np.abs(seen[:count] - np.outer(seen[count], seen[count]) - np.eye(count))
    error = None if np.isnan(off).all() else float(np.nanmax(off))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = whole(batch.column(1), width)
            row = pa.array(np.repeat(np.arange(len(x)), count))
            far = pa.array([Decimal(d) for d in deviations(x, spread)], pa.decimal128(38, 0))
            white = pa.array(project(x, spread, parts).ravel(), from_pandas=True)
            yield pa.RecordBatch.from_arrays(
                [pc.take(batch.column(0), row), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.repeat(pa.scalar(spread.n, pa.int64()), len(row)), far.take(row), white,
                 pa.array(np.tile(parts.explained, len(x))), pa.repeat(pa.scalar(error, pa.float64()), len(row))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(place, shape)
