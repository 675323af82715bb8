"""Whitened embeddings, with eigenvalues isolated by spectrum slicing.

The number of negative pivots of LDL^T of the shifted covariance is the number
of eigenvalues below the shift.  Bisection on these counts isolates each
leading eigenvalue, Rayleigh quotient iteration then converges to it, and the
counts on both sides certify which eigenvalue it is.  Only sums per dimension
and the covariance, whose size depends on the vectors' width alone, reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from stormlake.sources.staging import stage

#: Entries become whole 64ths, moved up so that they are rarely negative.
STEPS, SHIFT = 64, 1_000_000
#: Entries of a greater size count as not finite; their squares would not be exact.
LARGEST = 1e9
#: Eigenvalues below this share of the greatest one are taken for zero.
NO_VARIANCE = 1e-12


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie below ``shift``, by the signs of LDL^T pivots."""
    rest = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(matrix).max(), np.finfo(float).tiny)
    below = 0
    for k in range(len(rest)):
        pivot = rest[k, k] if abs(rest[k, k]) > tiny else -tiny
        below += pivot < 0
        column = rest[k + 1:, k]
        rest[k + 1:, k + 1:] -= np.outer(column, column / pivot)
    return int(below)


def _iterate(matrix: np.ndarray, value: float, found: np.ndarray, seed: int) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from an isolated value, orthogonal to the vectors found before."""
    vector = np.random.default_rng(seed).normal(size=len(matrix))
    scale = np.abs(matrix).max()
    for step in range(50):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            value += scale * np.finfo(float).eps
            continue
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector = vector / np.linalg.norm(vector)
        # The first steps keep the shift, until the vector belongs to the isolated value.
        if step > 1:
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= 1e-14 * scale * len(matrix):
                break
    return value, vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` greatest eigenvalues above zero, falling, and their unit eigenvectors as rows.

    Equal eigenvalues get orthogonal vectors of their common space.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max())
    values, vectors = [], np.empty((0, size))
    for k in range(min(count, size)):
        low, high = 0.0, top * (1 + 1e-9)
        if not top or size - eigenvalues_below(matrix, top * NO_VARIANCE) <= k:
            break
        # Narrow the bracket of the k-th greatest value until it is alone in it, then some more.
        for _ in range(200):
            middle = (low + high) / 2
            above = size - eigenvalues_below(matrix, middle)
            low, high = (middle, high) if above > k else (low, middle)
            alone = eigenvalues_below(matrix, high) - eigenvalues_below(matrix, low) == 1
            if high - low <= 1e-13 * top or (alone and high - low <= 1e-4 * high):
                break
        for seed in range(5):
            value, vector = _iterate(matrix, (low + high) / 2, vectors, seed)
            slack = 1e-11 * top
            if size - eigenvalues_below(matrix, value + slack) <= k < size - eigenvalues_below(matrix, value - slack):
                break
        else:
            raise ArithmeticError(f"eigenvalue {k + 1} was not isolated")
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column("x").flatten().to_numpy().reshape(-1, width)


def _totals(points: DataFrame, width: int, centre: np.ndarray | None) -> np.ndarray:
    """Per dimension the sum of the points, or the sums of products of their centred entries."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in _blocks(batches, width):
            centred = x - centre if centre is not None else None
            found = x.sum(axis=0) if centred is None else (centred.T @ centred).ravel()
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "total"])

    kind = "long" if centre is None else "double"
    rows = points.mapInArrow(part, f"place long, total {kind}").groupBy("place").agg(F.sum("total").alias("total")).collect()
    return np.array([r.total for r in sorted(rows)])


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """Every vector's whitened scores on the leading components; one row per vector and component.

    Each entry is rounded down to 64ths.  The covariance is that of the distinct
    rounded vectors, each counted once.  Columns: the id, ``component`` (from 1),
    ``n`` (distinct vectors), ``deviation`` (the exact squared distance from the
    mean, times n squared; NULL beyond a long), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the whitened
    covariance is from the identity).  Vectors that are NULL or empty or hold NULL,
    non-finite or huge entries have no rows, nor have those of another width than most.
    Components without variance are left out, so fewer than two distinct vectors
    give no rows.  Rows with the same id each have a result.
    """
    spark = vectors.sparkSession
    entries = F.col(f"`{vector_col}`")
    sound = F.forall(entries, lambda c: F.coalesce(F.abs(c.cast("double")) <= LARGEST, F.lit(False)))
    rounded = F.transform(entries, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    points = vectors.where(sound & (F.size(entries) > 0)).select(F.col(f"`{id_col}`").alias("id"), rounded.alias("x"))
    schema = StructType([StructField(id_col, vectors.schema[id_col].dataType), *StructType.fromDDL(
        "component int, n long, deviation long, whitened double, explained double, identity_error double")])

    distinct, _ = stage(spark, points.select("x").distinct(), "distinct")
    widths = distinct.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None or widths["count"] < 2:
        return spark.createDataFrame([], schema)
    width, n = widths["width"], widths["count"]
    distinct = distinct.where(F.size("x") == width)
    sums = _totals(distinct, width, None)
    covariance = _totals(distinct, width, sums / n).reshape(width, width) / n
    values, axes = leading_components((covariance + covariance.T) / 2, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)[:, None]
    identity_error = float(np.abs(scaled @ covariance @ scaled.T - np.eye(len(values))).max())
    explained = [float(v) for v in values / np.trace(covariance)]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, width)
            away = n * x - sums
            exact = np.abs(away).max(initial=0) < 2**31 / np.sqrt(width)
            squares = (away * away).sum(axis=1) if exact else [
                s if (s := sum(int(v) ** 2 for v in row)) < 2**63 else None for row in away]
            scores = (x - sums / n) @ scaled.T
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(squares, pa.int64()),
                pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(scaled), scores.ravel())],
                ["id", "deviation", "scores"])

    projected = points.where(F.size("x") == width).mapInArrow(
        project, StructType([StructField("id", schema[id_col].dataType), *StructType.fromDDL("deviation long, scores array<double>")]))
    return projected.select("id", "deviation", F.posexplode("scores").alias("place", "whitened")).select(
        F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, explained)), F.col("place")).alias("explained"), F.lit(identity_error).alias("identity_error"))
