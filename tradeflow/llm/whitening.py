"""Whitening of embedding vectors: centred, projected on their leading components, scaled to unit variance.

Entries are taken in steps of 1/256, so sums are exact.  The cluster counts
each distinct vector once and works out the centred covariance; its size is
the square of the dimension and not of the data, and only that matrix comes to
the driver.  There a Householder reduction, bisection on Sturm counts and
inverse iteration find the leading eigenvalues and their unit vectors, which
go out to the tasks that project all rows.

Rows with a null vector, or with null or non-finite entries, are left out.
Shorter vectors count as ending in zeros.  Components without variance are left
out, so equal vectors alone, like an empty table, give no rows.  A deviation
beyond the range of a long is null.  Columns besides the id and the vector are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.text import materialize

STEPS = 256
COMPONENTS = 4
SLICE_ROWS = 1024
EPS = np.finfo(float).eps


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and Householder vectors of a symmetric matrix."""
    rest, size, mirrors = matrix.astype(float), len(matrix), []
    beside = np.zeros(max(size - 1, 0))
    for k in range(size - 2):
        mirror = rest[k + 1 :, k].copy()
        beside[k] = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= beside[k]
        length = np.linalg.norm(mirror)
        mirror = mirror / length if length else mirror
        inner = rest[k + 1 :, k + 1 :]
        image = inner @ mirror
        image -= mirror * (mirror @ image)
        inner -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        mirrors.append(mirror)
    if size > 1:
        beside[-1] = rest[-1, -2]
    return rest.diagonal().copy(), beside, mirrors


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, by bisection on Sturm counts."""
    reach = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    scale = float((np.abs(diagonal) + reach).max())
    low, high = np.full(count, -scale), np.full(count, scale)
    squares, tiny = np.concatenate([[0.0], beside**2]), max(scale, 1e-200) * EPS**2
    wanted = np.arange(count)
    while True:
        middle = (low + high) / 2
        open_ = (low < middle) & (middle < high) & (high - low > EPS * np.abs(middle))
        if not open_.any():
            return middle
        larger, pivot = np.zeros(count, int), np.ones(count)
        for entry, square in zip(diagonal, squares):
            pivot = entry - middle - square / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            larger += pivot > 0
        above = larger > wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve (T - shift) x = right for a tridiagonal T, with row exchanges."""
    size, right = len(diagonal), right.tolist()
    main, upper, below = (diagonal - shift).tolist(), [*beside.tolist(), 0.0], beside.tolist()
    second = [0.0] * size
    for k in range(size - 1):
        if abs(below[k]) > abs(main[k]):
            main[k], below[k] = below[k], main[k]
            upper[k], main[k + 1] = main[k + 1], upper[k]
            second[k], upper[k + 1] = upper[k + 1], 0.0
            right[k], right[k + 1] = right[k + 1], right[k]
        factor = below[k] / (main[k] or tiny)
        main[k + 1] -= factor * upper[k]
        upper[k + 1] -= factor * second[k]
        right[k + 1] -= factor * right[k]
    found = [0.0] * (size + 2)
    for k in reversed(range(size)):
        pivot = main[k] if abs(main[k]) > tiny else tiny
        found[k] = (right[k] - upper[k] * found[k + 1] - second[k] * found[k + 2]) / pivot
    return np.array(found[:size])


def leading_components(covariance: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` positive eigenvalues, falling, and their unit eigenvectors as rows.

    The largest entry of each vector is positive.  Vectors of eigenvalues that
    lie close together are kept at right angles in every step of the iteration.
    """
    size = len(covariance)
    if not size or not covariance.any():
        return np.zeros(0), np.zeros((0, size))
    diagonal, beside, mirrors = tridiagonalise(covariance)
    values = leading_eigenvalues(diagonal, beside, min(count, size))
    values = values[values > values[0] * size * EPS * 8]
    vectors, draw = np.zeros((len(values), size)), np.random.default_rng(0)
    for k, value in enumerate(values):
        close = vectors[:k][values[:k] - value < 1e-3 * values[0]]
        vector = draw.standard_normal(size)
        for _ in range(5):
            vector -= close.T @ (close @ vector)
            vector = solve_shifted(diagonal, beside, value, vector / np.linalg.norm(vector), values[0] * EPS)
            vector /= np.abs(vector).max()
        vector -= close.T @ (close @ vector)
        vectors[k] = vector / np.linalg.norm(vector)
    for k in reversed(range(len(mirrors))):
        part = vectors[:, k + 1 :]
        part -= 2 * np.outer(part @ mirrors[k], mirrors[k])
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(1)[:, None], 1)
    return values, vectors * np.sign(largest)


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with their vectors (column ``x``) as a matrix, short ones filled with zeros."""
    for batch in batches:
        for first in range(0, len(batch), SLICE_ROWS):
            part = batch.slice(first, SLICE_ROWS)
            column = part.column("x")
            lengths = np.diff(column.offsets.to_numpy())
            matrix = np.zeros((len(part), size), np.int64)
            matrix[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
            yield part, matrix


def stepped(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, x) of every usable row; x are the entries in whole steps, rounded down."""
    entries = F.col(vector_col).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    steps = F.transform(entries, lambda c: F.floor(c * STEPS).cast("long"))
    return vectors.where(entries.isNotNull() & usable).select(F.col(id_col).alias("id"), steps.alias("x"))


def exact_sums(fit: DataFrame, size: int) -> list[int]:
    """Sum of each dimension, exact for entries of any size."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for _, matrix in _slices(batches, size):
            high += (matrix >> 32).sum(0)
            low += (matrix & 0xFFFFFFFF).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(high), pa.array(low)], ["place", "high", "low"])

    wide = [F.sum(F.col(name).cast("decimal(20,0)")).alias(name) for name in ("high", "low")]
    sums = fit.mapInArrow(task, "place long, high long, low long").groupBy("place").agg(*wide)
    return [(int(row["high"]) << 32) + int(row["low"]) for row in sums.orderBy("place").collect()]


def covariance(fit: DataFrame, mean: np.ndarray, count: int, projection: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors, or of their projections, centred before multiplying; divisor ``count``."""
    size = len(mean) if projection is None else projection.shape[1]

    def rows(places: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(places), pa.array(list(matrix), pa.list_(pa.float64()))], ["place", "row"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, matrix in _slices(batches, len(mean)):
            centred = matrix - mean
            centred = centred if projection is None else centred @ projection
            total += centred.T @ centred
        yield rows(np.arange(size), total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for place, row in zip(batch.column("place").to_pylist(), batch.column("row")):
                total[place] = total.get(place, 0) + row.values.to_numpy()
        if total:
            yield rows(np.array(list(total)), np.array(list(total.values())))

    schema = "place long, row array<double>"
    found = fit.mapInArrow(multiply, schema).repartition("place").mapInArrow(add, schema).orderBy("place").collect()
    return np.array([row["row"] for row in found]) / count


def whiten(
    spark: SparkSession, vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """One row per usable vector and component.

    Columns: id, component (from 1, by falling variance), n (distinct
    vectors), deviation (squared distance of n times the vector from the sum of
    all, exact), whitened (the projection over its standard deviation),
    explained (the component's share of the variance), identity_error (how far
    the covariance of the whitened vectors is from the identity, at most).
    """
    rows = stepped(vectors, id_col, vector_col)
    fit = materialize(spark, rows.select("x").distinct(), "vectors")
    count, size = fit.agg(F.count("*"), F.max(F.size("x"))).first()
    schema = f"id {rows.schema['id'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not size:
        return spark.createDataFrame([], schema)
    sums = exact_sums(fit, size)
    mean = np.array([total / count for total in sums])
    spread = covariance(fit, mean, count)
    values, found = leading_components(spread, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    projection = found.T / np.sqrt(values)
    error = float(np.abs(covariance(fit, mean, count, projection) - np.eye(len(values))).max())
    explained = values / np.trace(spread)
    wrapped = np.array([total % (1 << 64) for total in sums], np.uint64).view(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in _slices(batches, size):
            centred = matrix - mean
            # Whole numbers wrap around, so the sum is right wherever it fits a long.
            deviation = ((matrix * np.int64(count) - wrapped) ** 2).sum(1)
            fits = (centred**2).sum(1) * float(count) ** 2 < 2.0**63
            whitened, repeat = centred @ projection, len(values)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(pa.array(np.repeat(np.arange(len(part)), repeat))),
                    pa.array(np.tile(np.arange(1, repeat + 1, dtype=np.int32), len(part))),
                    pa.array(np.full(len(part) * repeat, count)),
                    pa.array(np.repeat(deviation, repeat), mask=np.repeat(~fits, repeat)),
                    pa.array(whitened.ravel()),
                    pa.array(np.tile(explained, len(part))),
                    pa.array(np.full(len(part) * repeat, error)),
                ],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema)


def whitened_embedding_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the four leading components of all distinct embeddings."""
    return whiten(spark, spark.read.parquet(f"{sf_dir}/embeddings.parquet")).withColumnRenamed("id", "vec_id")
