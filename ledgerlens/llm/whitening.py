"""Whitening of embedding tables of any number of rows.

The centred rows A are made orthonormal by repeated Cholesky factors of their
Gram matrix (shifted CholeskyQR): A = Q R. One pass over the rows sums the Gram
matrix; its factor orthogonalises the rows of the next pass by triangular solves,
so the small directions that the first matrix blurs become exact in the later
ones. The singular values and right vectors of the composed R are those of A.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSES = 8
# Rows this close to orthonormal are so to double precision after one more factor.
NEARLY = 1e-8
BLOCK_ROWS = 4096


def finite(vector: str) -> Column:
    """Whether a vector is given and all of its entries are numbers."""
    entries = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < float("inf")))
    return F.coalesce(entries, F.lit(False))


def quantised(vector: str, steps: int = 64, zero: int = 1_000_000) -> Column:
    """A vector's entries as whole numbers: `steps` to a unit, with 0 at `zero`."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(zero).cast("long"))


@dataclass(frozen=True)
class Whitening:
    """The fitted centre and components: x is whitened as (x - sums / n) @ components / sqrt(variance)."""

    n: int
    sums: np.ndarray        # exact sum of every dimension
    components: np.ndarray  # one unit column for each component
    variance: np.ndarray    # of the components, falling
    total: float            # variance of all dimensions together

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return _centred(rows, self.n, self.sums) @ (self.components / np.sqrt(self.variance))


def _centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    # Whole numbers up to the last step, so that the centre costs no precision.
    return (rows * n - sums) / n


def _blocks(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            vectors = part.column(column)
            sizes = np.diff(vectors.offsets.to_numpy())
            if (sizes != sizes[0]).any():
                raise ValueError(f"vectors of {sizes.min()} and of {sizes.max()} dimensions in one table")
            yield part, vectors.flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> tuple[int, np.ndarray]:
    """The number of vectors, and the sum of a measure of their blocks, an array of fixed size.

    Each task sends one row per cell of the array, and Spark adds them up by cell.
    """
    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, None
        for _, block in _blocks(batches):
            rows += len(block)
            total = measure(block) if total is None else total + measure(block)
        if total is not None:
            cells = np.arange(total.size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()), pa.array(np.full(total.size, rows))], ["cell", "value", "rows"])
    cells = vectors.mapInArrow(mapper, f"cell int, value {kind}, rows long").groupBy("cell").agg(F.sum("value"), F.sum("rows"))
    found = sorted(cells.collect())
    if len({r[2] for r in found}) > 1:
        raise ValueError("vectors of different dimensions in one table")
    return (found[0][2] if found else 0), np.array([r[1] for r in found])


def _orthogonalised(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    for r in factors:
        rows = np.linalg.solve(r.T, rows.T).T
    return rows


def _factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix, shifted until it has one."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(100 * shift, np.finfo(float).eps * np.trace(gram))


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fits the leading components of a table with one column, arrays of whole numbers (array<long>).

    Components are numbered by falling variance; the largest entry of each is
    positive. Directions without variance, to double precision, are no components,
    so there may be fewer than asked for. None without rows or without variance.
    """
    n, sums = _summed(vectors, lambda block: block.sum(axis=0), "long")
    if not n:
        return None
    size, eps, factors = len(sums), np.finfo(float).eps, []
    for _ in range(PASSES):
        def gram_of(block: np.ndarray) -> np.ndarray:
            rows = _orthogonalised(_centred(block, n, sums), factors)
            return rows.T @ rows
        gram = _summed(vectors, gram_of, "double")[1].reshape(size, size)
        if not gram.any():
            return None
        spread = np.linalg.eigvalsh(gram)
        factors.append(_factor(gram, 11 * size * (size + 1) * eps * np.trace(gram) if len(factors) == 0 else 0.0))
        if ((abs(spread - 1) < NEARLY) | (spread < eps)).all():
            break
    r = np.linalg.multi_dot([*factors[::-1], np.eye(size)])
    _, singular, right = np.linalg.svd(r)
    real = np.flatnonzero(singular > 16 * eps * np.linalg.norm(singular))[:components]
    axes = right[real].T
    axes = axes * np.sign(axes[abs(axes).argmax(axis=0), np.arange(len(real))])
    return Whitening(n, sums, axes, singular[real] ** 2 / n, float((singular**2).sum() / n))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity at most, measured on all of them."""
    def moments(block: np.ndarray) -> np.ndarray:
        rows = fitted.whitened(block)
        rows = np.column_stack([rows, np.ones(len(rows))])
        return rows.T @ rows
    n, found = _summed(vectors, moments, "double")
    k = len(fitted.variance)
    found = found.reshape(k + 1, k + 1) / n
    return float(abs(found[:k, :k] - np.outer(found[k, :k], found[k, :k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """The whitened form of vectors (vec_id, vector array<long>), fitted on all of them.

    Returns (vec_id, n, deviation, whitened, explained, identity_error): the number
    of vectors; n * n times the squared distance from their mean, exact, or null
    where a long can't hold it; the values of up to `components` components, with
    variance 1 and no correlation; the share of the whole variance that each
    component explains; and the largest error of that covariance.

    Rows with a null or empty vector are left out, other columns too; repeated
    rows count each time. Vectors of different lengths are an error. Without any
    variance the result is empty.
    """
    vectors = vectors.select("vec_id", "vector").where(F.size("vector") > 0)
    schema = vectors.select("vec_id").schema
    schema = schema.add("n", "long").add("deviation", "long").add("whitened", T.ArrayType(T.DoubleType()))
    fitted = fit_whitening(vectors.select("vector"), components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumns({"explained": F.col("whitened"), "identity_error": F.lit(0.0)})

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in _blocks(batches, 1):
            apart = block * fitted.n - fitted.sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-12)
            values = fitted.whitened(block)
            lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.full(len(values), fitted.n)), deviation, lists], schema.names)
    explained = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variance])
    return vectors.mapInArrow(mapper, schema).withColumns({"explained": explained, "identity_error": F.lit(identity_error(vectors.select("vector"), fitted))})
