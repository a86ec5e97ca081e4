"""Whiten vectors: turn them to their principal components and scale each to variance 1.

The covariance is summed up by Spark.  It has only as many rows as the vectors have
components, so the driver takes it apart, by spectral divide and conquer: the polar
factor of the matrix less a shift has the value 1 on all components above the shift
and -1 on those below.  That gives the projector to each of the two subspaces, and each is
split again until single components are left.  The polar factor is found by the QDWH
iteration (dynamically weighted Halley steps by QR).  The components then go to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsmith.llm.batches import add_columns

#: Tasks that add up the sums of all others, before the driver adds up theirs.
ADDING_TASKS = 32
#: Rows that are one matrix at the same time.
ROWS_AT_ONCE = 1024
EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix: each eigenvalue is replaced by its sign."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    low = EPS  # a lower bound of the singular values; six steps take even this one to 1
    for _ in range(30):
        square = low * low
        d = (4 * (1 - square) / square**2) ** (1 / 3)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(c) * x, np.eye(size))))
        before, x = x, b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        x = (x + x.T) / 2
        low = min(low * (a + b * square) / (1 + c * square), 1.0)
        if 1 - low < 10 * EPS and np.linalg.norm(x - before) < 100 * size * EPS:
            break
    return x


def subspaces(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the two invariant subspaces above and below a shift; None if none was found."""
    size = len(matrix)
    middle = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - middle * np.eye(size)) / np.sqrt(size)
    # The mean eigenvalue lies between the others; the shift moves on if it hits one.
    for step in (0, 0.05, -0.05, 0.2, -0.2, 0.5, -0.5):
        sign = polar_factor(matrix - (middle + step * spread) * np.eye(size))
        above = round((size + np.trace(sign)) / 2)
        if 0 < above < size and np.linalg.norm(sign @ sign - np.eye(size)) < 1e-10 * size:
            projector = (np.eye(size) + sign) / 2
            # The projector's longest columns start a basis; a second step makes it orthogonal to rounding.
            start = np.argsort(-np.diag(projector), kind="stable")
            basis, _ = np.linalg.qr(np.hstack((projector[:, start[:above]], (np.eye(size) - projector)[:, start[above:]])))
            first, _ = np.linalg.qr(projector @ basis[:, :above])
            basis, _ = np.linalg.qr(np.hstack((first, (np.eye(size) - projector) @ basis[:, above:])))
            return basis[:, :above], basis[:, above:]
    return None


def spectral_components(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors (columns) of a symmetric matrix."""
    whole = np.linalg.norm(matrix)
    done, open_bases = [], [np.eye(len(matrix))] if len(matrix) else []
    while open_bases:
        basis = open_bases.pop()
        part = basis.T @ matrix @ basis
        part = (part + part.T) / 2
        size = len(part)
        equal = np.linalg.norm(part - np.trace(part) / size * np.eye(size)) <= 4 * size * EPS * whole
        halves = None if equal else subspaces(part)
        # Where all eigenvalues are equal, every basis will do.
        if halves is None:
            done.append(basis)
        else:
            open_bases += [basis @ half for half in halves]
    vectors = np.hstack(done) if done else np.eye(0)
    values = np.einsum("ij,ik,kj->j", vectors, matrix, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def as_matrix(values: pa.Array, size: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix; shorter ones end in zeros."""
    counts = values.value_lengths().to_numpy()
    matrix = np.zeros((len(counts), size), np.int64)
    matrix[np.arange(size) < counts[:, None]] = values.flatten().to_numpy()
    return matrix


def add_up(vectors: DataFrame, size: int, measure: Callable[[np.ndarray], np.ndarray], length: int, kind: type) -> np.ndarray:
    """The sum of ``measure`` (``length`` numbers for a matrix of some rows) over the column ``values``."""
    item = "bigint" if kind is np.int64 else "double"

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, kind)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                total += measure(as_matrix(batch.column(0).slice(start, ROWS_AT_ONCE), size))
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["sums"])

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, kind)
        for batch in batches:
            for sums in batch.column(0):
                total += sums.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["sums"])

    schema = f"sums array<{item}>"
    parts = vectors.select("values").mapInArrow(first, schema).repartition(ADDING_TASKS).mapInArrow(second, schema).collect()
    return np.sum([part["sums"] for part in parts], axis=0, dtype=kind)


@dataclass
class Whitening:
    """How to whiten: the rows and their sums, and for each component its axis, variance and share of the whole variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    shares: np.ndarray

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """Rows less their mean; whole numbers are subtracted first, so no digit is lost."""
        near = self.sums // max(self.n, 1)
        return (matrix - near) - (self.sums - self.n * near) / max(self.n, 1)

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        """The whitened components of each row."""
        return self.centred(matrix) @ self.axes / np.sqrt(self.variances)

    def deviations(self, matrix: np.ndarray) -> list[int | None]:
        """The exact sum of (n * value - sum)^2 of each row; None if it doesn't fit 64 bits."""
        largest = self.n * (int(np.abs(matrix).max(initial=0)) + int(np.abs(self.sums).max(initial=0)) // max(self.n, 1) + 1)
        if largest < 2**62:
            scaled = self.n * matrix - self.sums
            if int(np.abs(scaled).max(initial=0)) ** 2 * max(scaled.shape[1], 1) < 2**63:
                return (scaled**2).sum(axis=1).tolist()
        exact = ((self.n * matrix.astype(object) - self.sums.astype(object)) ** 2).sum(axis=1)
        return [int(x) if x < 2**63 else None for x in exact]


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Learn from all rows of ``vectors`` (``values``: array of whole numbers) how to whiten the first ``components``.

    Components without variance, beyond rounding, are left out.
    """
    size = vectors.agg(F.max(F.size("values"))).first()[0] or 0
    n, *sums = add_up(vectors, size, lambda x: np.array([len(x), *x.sum(axis=0)]), size + 1, np.int64).tolist()
    plain = Whitening(n, np.array(sums, np.int64), np.eye(size), np.ones(size), np.ones(size))

    def scatter(x: np.ndarray) -> np.ndarray:
        y = plain.centred(x)
        return (y.T @ y).ravel()

    covariance = add_up(vectors, size, scatter, size * size, np.float64).reshape(size, size) / max(n, 1)
    values, axes = spectral_components((covariance + covariance.T) / 2)
    trace = np.trace(covariance)
    kept = np.flatnonzero(values > size * EPS * trace)[:components]
    return Whitening(n, plain.sums, axes[:, kept], values[kept], values[kept] / trace)


def identity_error(vectors: DataFrame, whitening: Whitening) -> float | None:
    """How far the covariance of the whitened rows is from the identity, at most; None if there are no components."""
    size, count = whitening.axes.shape
    if not count:
        return None

    def moments(x: np.ndarray) -> np.ndarray:
        y = whitening.apply(x)
        return np.concatenate((y.sum(axis=0), (y.T @ y).ravel()))

    total = add_up(vectors, size, moments, count + count * count, np.float64) / whitening.n
    mean, square = total[:count], total[count:].reshape(count, count)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(count)).max())


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """``vectors`` with ``whitened`` (an array with a value for each component) and ``deviation`` in place of ``values``.

    ``deviation`` is the exact sum of (n * value - sum)^2 over the vector, null if that
    doesn't fit a long.  Terms that a vector lacks are 0; ``values`` must not be null; repeated rows stay; an empty table
    gives an empty result.
    """

    def make():
        def work(values):
            matrix = as_matrix(pa.array(values, pa.list_(pa.int64())), len(whitening.sums))
            return whitening.deviations(matrix), whitening.apply(matrix).tolist()

        return work

    return add_columns(vectors, ["values"], "deviation bigint, whitened array<double>", make).drop("values")


def whole_values(vectors: DataFrame, vector_col: str = "embedding", scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """``vectors`` with ``values``: components times ``scale``, rounded down, plus ``offset``, in place of the vector.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    values = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale) + offset)
    others = [name for name in vectors.columns if name not in (vector_col, "values")]
    return vectors.where(F.col(vector_col).isNotNull() & finite).select(*others, values.alias("values"))
