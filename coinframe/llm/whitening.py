"""Whiten embedding vectors: turn and stretch them so that their covariance is the identity.

Tasks reduce their own centred rows to a small triangular matrix by blockwise QR;
these are joined in two steps, so that no task and not the driver sees more than a
bounded number of them. The last one has the covariance's directions as its right
singular vectors, without ever squaring the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinframe.llm.bidiagonal import EPS, right_singular

STEPS = 64  # entries are counted in steps of 1 / 64 ...
ZERO = 1_000_000  # ... from this one on
LARGEST = 2.0 ** 24  # entries beyond this size count as not finite
COMPONENTS = 32
BLOCK_ROWS = 4096


class Whitening(NamedTuple):
    """What is learned from all vectors."""

    count: int
    totals: np.ndarray  # sum of the steps of each dimension
    directions: np.ndarray  # one column for each component
    values: np.ndarray  # variance along each of them
    explained: np.ndarray  # its share of all variance


def as_steps(vector: str) -> Column:
    """A vector's entries as whole steps; null if it, or any entry, is null or not finite."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS) + ZERO))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of each batch with their column ``steps`` as a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            values = part.column("steps").flatten().to_numpy(zero_copy_only=False)
            yield part, values.reshape(part.num_rows, -1)


def summed(rows: DataFrame, of_block) -> list:
    """Entrywise sum of the arrays that ``of_block`` makes of all blocks; tasks send one array each."""
    def task(batches):
        total = None
        for _, steps in blocks(batches):
            new = of_block(steps)
            total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["total"])

    kind = "bigint" if of_block is column_sums else "double"
    sums = rows.select("steps").mapInArrow(task, f"total array<{kind}>")
    return [r[1] for r in sorted(sums.select(F.posexplode("total").alias("at", "total")).groupBy("at").agg(F.sum("total")).collect())]


def column_sums(steps: np.ndarray) -> np.ndarray:
    """The number of rows, then the sum of each dimension."""
    return np.concatenate([[len(steps)], steps.sum(axis=0)])


def centred(steps: np.ndarray, count: int, totals: np.ndarray) -> np.ndarray:
    """``count`` times each entry's distance from its dimension's mean, exactly."""
    return steps * count - totals


def triangle(rows: DataFrame, count: int, totals: np.ndarray) -> np.ndarray:
    """Triangular factor of all centred rows."""
    d = len(totals)

    def sent(r):
        yield pa.RecordBatch.from_arrays([pa.array([r.ravel()])], names=["r"])

    def first(batches):
        r = np.zeros((0, d))
        for _, steps in blocks(batches):
            r = np.linalg.qr(np.vstack([r, centred(steps, count, totals) / count]), mode="r")
        yield from sent(r)

    def joined(batches):
        r = np.zeros((0, d))
        for batch in batches:
            for row in batch.column("r"):
                r = np.linalg.qr(np.vstack([r, row.values.to_numpy().reshape(-1, d)]), mode="r")
        yield from sent(r)

    parts = rows.select("steps").mapInArrow(first, "r array<double>").where(F.size("r") > 0)
    groups = max(1, math.isqrt(rows.rdd.getNumPartitions()))
    last = parts.repartition(groups).mapInArrow(joined, "r array<double>").where(F.size("r") > 0).coalesce(1).mapInArrow(joined, "r array<double>")
    r = np.array(last.first()[0]).reshape(-1, d)
    return np.vstack([r, np.zeros((d - len(r), d))])


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Directions of the largest variance of the column ``steps``; None without rows.

    Directions along which nothing varies (to rounding) cannot be stretched to
    variance 1 and are left out.
    """
    sums = summed(rows, column_sums)
    if not sums:
        return None
    count, totals = sums[0], np.array(sums[1:], dtype=np.int64)
    values, directions = right_singular(triangle(rows, count, totals))
    values = values / count
    kept = min(components, int(np.sum(values > (len(values) * EPS) * values.sum())))
    return Whitening(count, totals, directions[:, :kept], values[:kept], values[:kept] / max(values.sum(), np.finfo(float).tiny))


def whitened(steps: np.ndarray, model: Whitening) -> np.ndarray:
    return centred(steps, model.count, model.totals) / model.count @ model.directions / np.sqrt(model.values)


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """Largest difference of the whitened vectors' covariance from the identity, measured on all of them."""
    k = len(model.values)
    if not k:
        return 0.0

    def products(steps):
        w = np.column_stack([whitened(steps, model), np.ones(len(steps))])
        return w.T @ w

    means = np.array(summed(rows, products)).reshape(k + 1, k + 1) / model.count
    return float(np.abs(means[:k, :k] - np.outer(means[k, :k], means[k, :k]) - np.eye(k)).max())


def deviations(steps: np.ndarray, model: Whitening) -> pa.Array:
    """Squared length of each centred row, exactly; null where a 64-bit integer cannot hold it."""
    off = centred(steps, model.count, model.totals)
    if len(model.totals) * float(np.abs(off).max(initial=0)) ** 2 < 2.0 ** 62:
        return pa.array((off * off).sum(axis=1))
    exact = (off.astype(object) ** 2).sum(axis=1)
    return pa.array([v if v < 2 ** 63 else None for v in exact], pa.int64())


def whiten(vectors: DataFrame, id_column: str, vector_column: str, components: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component: id, component, n, deviation, whitened, explained, identity_error.

    Vectors that are null, empty, or hold a null or an entry that is not finite are
    left out, as are those of another length than most have (of lengths equally
    common, the longer counts). Equal rows are each kept. Other columns of
    ``vectors`` play no part, whatever their names. Without vectors, or if none
    differ, there are no rows.
    """
    rows = vectors.select(F.col(id_column).alias("id"), as_steps(vector_column).alias("steps")).where(F.size("steps") > 0)
    lengths = rows.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(F.size("steps") == (lengths.length if lengths else 0))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"{id_column} {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    model = fit_whitening(rows, components)
    if model is None or not len(model.values):
        return vectors.sparkSession.createDataFrame([], schema)
    error, k = identity_error(rows, model), len(model.values)

    def task(batches):
        for part, steps in blocks(batches):
            n, each = len(steps), np.repeat(np.arange(len(steps)), k)
            yield pa.RecordBatch.from_arrays([
                part.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)),
                pa.array(np.full(n * k, model.count)), deviations(steps, model).take(pa.array(each)), pa.array(whitened(steps, model).ravel()),
                pa.array(np.tile(model.explained, n)), pa.array(np.full(n * k, error))],
                names=[id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(task, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings along their 32 directions of largest variance, each with variance 1."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id", "embedding")
