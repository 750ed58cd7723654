"""Whitening of embeddings: the leading components of their covariance, each
scaled to unit variance.

Entries are rounded to whole steps, so that counts, sums and products over all
vectors are exact however Spark splits them.  Only these sums, whose number is
the square of the vectors' length, reach the driver, which finds the components
(:mod:`~adspark.llm.spectrum`); the vectors are then projected where they lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adspark.llm.shared import table
from adspark.llm.spectrum import leading_eigenpairs

Batches = Iterator[pa.RecordBatch]

# Steps per unit that entries are rounded down to.
STEPS = 64


def _matrix(batch: pa.RecordBatch, column: str, dims: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _moments(dims: int) -> Callable[[Batches], Batches]:
    """Number, sums and sums of products of a task's vectors, as the products of
    the vectors with a leading one."""

    def add(batches: Batches) -> Batches:
        total = np.zeros((dims + 1, dims + 1), object)
        for batch in batches:
            rows = np.insert(_matrix(batch, "steps", dims), 0, 1, axis=1)
            # Doubles add whole numbers below 2**53 without rounding.
            small = len(rows) * float(np.abs(rows).max(initial=0)) ** 2 < 2**53
            rows = rows.astype(float if small else object)
            product = rows.T @ rows
            total += product.astype(np.int64).astype(object) if small else product
        i, j = np.triu_indices(dims + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))],
            ["i", "j", "total"],
        )

    return add


def _projected(n: int, sums: list[int], weights: np.ndarray) -> Callable[[Batches], Batches]:
    """Each vector's squared distance from the mean, times n squared, and its
    place on every component."""
    dims, each = len(sums), len(weights)
    mean = np.array([s / n for s in sums])

    def project(batches: Batches) -> Batches:
        for batch in batches:
            steps = _matrix(batch, "steps", dims)
            largest = n * float(np.abs(steps).max(initial=0)) + max(map(abs, sums))
            whole = np.int64 if dims * largest**2 < 2**62 else object
            from_mean = steps.astype(whole) * n - np.array(sums, whole)
            deviation = [d if d < 2**63 else None for d in map(int, (from_mean * from_mean).sum(axis=1))]
            row = pa.array(np.repeat(np.arange(len(steps)), each))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(row),
                    pa.array(np.tile(np.arange(1, each + 1, dtype=np.int32), len(steps))),
                    pa.array(deviation, pa.int64()).take(row),
                    pa.array(((steps - mean) @ weights.T).ravel()),
                ],
                ["id", "component", "deviation", "whitened"],
            )

    return project


def whitened(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """One row per vector and leading component, with the vector's place on it.

    Columns: ``id_col``, ``component`` (from 1, by falling variance), ``n`` (the
    different vectors that the mean and covariance are taken over), ``deviation``
    (squared distance from the mean in steps, times n squared; null beyond a
    long), ``whitened`` (the place, in standard deviations), ``explained`` (the
    component's share of all variance) and ``identity_error`` (the largest entry
    by which the covariance of the whitened vectors differs from the identity).

    Copies of a vector weigh once but each get their rows, as do repeated and
    null ids.  Vectors that are null, empty, of another length than most, or hold
    null, infinite or undefined entries are left out.  Components without
    variance do not exist, so a table of equal vectors, or an empty one, gives no rows.
    """
    entry = F.col("vector")
    sound = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        (F.size(entry) > 0) & F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    )
    sound = sound.select("id", F.transform(entry, lambda c: F.floor(c * STEPS)).alias("steps"))
    lengths = sound.groupBy(F.size("steps").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims"))
    id_type = vectors.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, component int, deviation bigint, whitened double"
    dims = next((r.dims for r in lengths.take(1)), 1)
    sound = sound.filter(F.size("steps") == dims)

    moments = sound.select("steps").distinct().mapInArrow(_moments(dims), "i int, j int, total decimal(38,0)")
    products = np.zeros((dims + 1, dims + 1), object)
    for i, j, total in moments.groupBy("i", "j").agg(F.sum("total")).collect():
        products[i, j] = products[j, i] = int(total)
    n, sums = products[0, 0], products[0, 1:].tolist()
    covariance = np.zeros((dims, dims))
    for i, j in np.ndindex(dims, dims):
        covariance[i, j] = (n * products[i + 1, j + 1] - sums[i] * sums[j]) / (n * n) if n else 0.0
    values, axes = leading_eigenpairs(covariance, components)
    if not len(values):
        places = vectors.sparkSession.createDataFrame([], schema)
        explained, error = [0.0], 0.0
    else:
        weights = axes / np.sqrt(values)[:, None]
        places = sound.mapInArrow(_projected(n, sums, weights), schema)
        explained = (values / covariance.trace()).tolist()
        error = float(np.abs(weights @ covariance @ weights.T - np.eye(len(values))).max())
    return places.select(
        F.col("id").alias(id_col),
        "component",
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, explained)), F.col("component")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 leading components of all embeddings."""
    return whitened(table(spark, data_dir, "embeddings"))
