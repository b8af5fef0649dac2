"""Whiten embeddings: centre them and give their leading components unit variance.

Every task sums over its own rows, and only one number per entry of a covariance
matrix reaches the driver, so the vectors themselves are never shuffled.  There the
matrix is brought into tridiagonal form by Householder reflections, its leading
eigenvalues are found by bisection on Sturm counts, and their vectors by inverse
iteration, made orthogonal again within clusters of close eigenvalues.  The
resulting projection goes to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

EPSILON = np.finfo(float).eps
CLUSTER_GAP = 1e-3      # eigenvalues this close, relative to the matrix, form a cluster
BLOCK_ENTRIES = 1_000_000  # of a matrix worked on at once


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and subdiagonal of a symmetric matrix after Householder reflections.

    The reflectors are returned in the order in which they were applied; number k
    leaves the first k + 1 coordinates alone.
    """
    rest, reflectors = matrix.astype(float), []
    for k in range(len(rest) - 2):
        mirror = rest[k + 1:, k].copy()
        length = np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] += length
        mirror /= np.linalg.norm(mirror) or 1.0
        image = rest[k + 1:, k + 1:] @ mirror
        image -= (mirror @ image) * mirror
        rest[k + 1:, k + 1:] -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        rest[k + 1, k] = -length
        reflectors.append(mirror)
    return np.diag(rest).copy(), np.diag(rest, -1).copy(), reflectors


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling.

    All are bisected side by side; the negative pivots of the shifted matrix count
    the eigenvalues below the shift.
    """
    around = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))[:len(diagonal)]
    low, high = np.full(count, (diagonal - around).min()), np.full(count, (diagonal + around).max())
    scale = max(np.abs(low).max(), np.abs(high).max()) or 1.0
    smaller = len(diagonal) - 1 - np.arange(count)
    squares = np.append(0, beside ** 2)
    while (high - low > 2 * EPSILON * np.maximum(np.abs(low + high) / 2, EPSILON * scale)).any():
        middle = (low + high) / 2
        below, pivot = np.zeros(count, int), np.ones(count)
        for entry, square in zip(diagonal, squares):
            pivot = entry - middle - square / pivot
            pivot[np.abs(pivot) < EPSILON ** 2 * scale] = -EPSILON ** 2 * scale
            below += pivot < 0
        if ((middle == low) | (middle == high)).all():
            break
        high, low = np.where(below > smaller, middle, high), np.where(below > smaller, low, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve the tridiagonal system less each shift for its column of ``right``.

    Elimination with row exchanges, for all shifts at once.
    """
    size, right = len(diagonal), right.copy()
    main, next_, third = (np.zeros((size, len(shifts))) for _ in range(3))
    smallest = EPSILON * (max(np.abs(diagonal).max(), np.abs(beside).max(initial=0)) or 1.0)
    upper = np.append(beside, 0)
    here, there = diagonal[0] - shifts, np.full(len(shifts), upper[0])
    for i in range(size - 1):
        below, corner = diagonal[i + 1] - shifts, upper[i + 1]
        swap = np.abs(upper[i]) > np.abs(here)
        main[i] = np.where(swap, upper[i], here)
        main[i][main[i] == 0] = smallest
        next_[i], third[i] = np.where(swap, below, there), np.where(swap, corner, 0)
        factor = np.where(swap, here, upper[i]) / main[i]
        here = np.where(swap, there, below) - factor * next_[i]
        there = np.where(swap, 0, corner) - factor * third[i]
        first, second = np.where(swap, right[i + 1], right[i]), np.where(swap, right[i], right[i + 1])
        right[i], right[i + 1] = first, second - factor * first
    main[-1] = np.where(np.abs(here) < smallest, smallest, here)
    for i in range(size - 1, -1, -1):
        if i + 1 < size:
            right[i] -= next_[i] * right[i + 1]
        if i + 2 < size:
            right[i] -= third[i] * right[i + 2]
        right[i] /= main[i]
    return right


def tridiagonal_vectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, one column per eigenvalue of ``values`` (falling)."""
    scale = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0)) or 1.0
    heads = np.flatnonzero(np.append(True, -np.diff(values) > CLUSTER_GAP * scale))
    first = heads[np.searchsorted(heads, np.arange(len(values)), side="right") - 1]
    found = np.random.default_rng(0).standard_normal((len(diagonal), len(values)))
    for _ in range(5):
        found = _solve(diagonal, beside, values, found / np.linalg.norm(found, axis=0))
        for column, start in enumerate(first.tolist()):
            own, others = found[:, column], found[:, start:column]
            own /= np.linalg.norm(own)
            for _ in range(2):  # once more for what rounding leaves
                own -= others @ (others.T @ own)
                own /= np.linalg.norm(own)
    return found


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    diagonal, beside, reflectors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, min(count, len(matrix)))
    vectors = tridiagonal_vectors(diagonal, beside, values)
    for k in range(len(reflectors) - 1, -1, -1):
        vectors[k + 1:] -= 2 * np.outer(reflectors[k], reflectors[k] @ vectors[k + 1:])
    return values, vectors


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows with their vectors of ``size`` entries as a matrix."""
    rows = max(1, BLOCK_ENTRIES // size)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, part.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _totals(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over the matrices of all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, matrix in _matrices(batches, size):
            found = measure(matrix).ravel()
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)],
                                             ["place", "value"])

    sums = (vectors.select("embedding").mapInArrow(run, f"place int, value {kind}")
            .groupBy("place").agg(F.sum("value").alias("value")).toArrow())
    return sums.column("value").to_numpy()[np.argsort(sums.column("place").to_numpy())]


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project every embedding on the leading components of all, scaled to variance one.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers.  Rows whose
    array is null or holds a null or a non-finite entry are left out, and so are
    arrays of another length than the most frequent one (the longer of two equally
    frequent).  Repeated rows count each time; other columns are ignored.

    Returns per remaining row ``vec_id, n, deviation, whitened, explained,
    identity_error``: the number of rows; the squared distance from their mean
    times n squared, exact for integers and null if a bigint cannot hold it; the
    projections; each component's share of the whole variance; and the largest entry by
    which the covariance of all projections differs from the identity.  Components
    come by falling variance.  Those without variance cannot be scaled and are left
    out, so a table of equal vectors has none.
    """
    spark, element = vectors.sparkSession, vectors.schema["embedding"].dataType.elementType
    whole = isinstance(element, IntegralType) or isinstance(element, DecimalType) and element.scale == 0
    kind = "bigint" if whole else "double"
    bad = F.exists("embedding", lambda c: c.isNull() | ~(F.abs(c.cast("double")) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast(f"array<{kind}>").alias("embedding")).where(
        F.col("embedding").isNotNull() & ~bad)
    ids = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {ids}, deviation {kind}, whitened array<double>"
    length = F.size("embedding").alias("length")
    common = rows.groupBy(length).count().orderBy(F.desc("count"), F.desc("length")).first()
    size = common["length"] if common else 0
    if not size:
        return spark.createDataFrame([], f"vec_id {ids}, n bigint, deviation {kind}, whitened array<double>, "
                                         "explained array<double>, identity_error double")
    rows = rows.where(F.size("embedding") == size)

    number, *sums = _totals(rows, size, lambda m: np.append(m.sum(axis=0), len(m)).astype(m.dtype)[[-1, *range(size)]],
                            kind).tolist()
    n, sums = int(number), np.array(sums)
    mean = sums // n
    rest = sums - n * mean

    def gaps(matrix: np.ndarray) -> np.ndarray:
        """n times the distance from the mean; integers stay small and exact."""
        return n * (matrix - mean) - rest

    def products(matrix: np.ndarray, projection: np.ndarray | None = None) -> np.ndarray:
        centred = gaps(matrix) / n
        if projection is not None:
            centred = centred @ projection
        return centred.T @ centred

    covariance = _totals(rows, size, products, "double").reshape(size, size) / n
    values, axes = leading_components(covariance, components)
    varied = values > size * EPSILON * max(values[0], 0)
    values, axes = values[varied], axes[:, varied]
    projection = axes / np.sqrt(values)
    error = 0.0
    if len(values):
        spread = _totals(rows, size, lambda m: products(m, projection), "double").reshape(len(values), -1) / n
        error = float(np.abs(spread - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in _matrices(batches, size):
            gap = gaps(matrix)
            squared = (gap.astype(float) ** 2).sum(axis=1)
            too_large = squared >= 2.0 ** 63 if whole else np.zeros(len(gap), bool)
            gap_squares = (np.where(too_large[:, None], 0, gap) ** 2).sum(axis=1)
            white = gap / n @ projection
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(gap_squares, mask=too_large),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(white.ravel()))],
                ["vec_id", "deviation", "whitened"])

    shares = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)]).cast("array<double>")
    return rows.mapInArrow(run, schema).select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"),
        F.lit(error).alias("identity_error"))
