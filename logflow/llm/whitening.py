"""Whitening of embedding vectors along their main directions.

Two passes over the vectors give their exact sums and then the covariance of what is left when the
mean is taken off; tasks send one square matrix each, whose rows are added up by many tasks.  The
directions come from this matrix by contour integration (FEAST): solves of the shifted matrix at
complex points around an interval project a few random vectors onto the directions whose
eigenvalues lie inside it, and a Rayleigh-Ritz step separates them.  The inertia of the shifted
matrix tells beforehand how many there are, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.session import table_path

#: Steps of a whole number into which 1 is divided, and the number that stands for 0.
SCALE, ZERO = 1024, 100_000
#: Entries from here on (either sign) count as not finite: their whole numbers would not add up.
HUGE = 2.0**30
#: Points on the upper half of the contour, and rounds of projection at most.
POINTS, ROUNDS = 8, 60


# ------------------------------------------------------------------ main directions of a matrix

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length > 0:
            v /= length
            a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1) ** 2


def count_above(reduced: tuple[np.ndarray, np.ndarray], level: float) -> int:
    """How many eigenvalues lie above ``level``: the positive pivots of the shifted matrix."""
    diagonal, squares = reduced
    tiny = np.finfo(float).tiny ** 0.5
    found, pivot = 0, 1.0
    for d, s in zip(diagonal, [0.0, *squares], strict=True):
        pivot = d - level - s / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        found += pivot > 0
    return found


def _edge(reduced: tuple[np.ndarray, np.ndarray], most: int, low: float, high: float) -> float:
    """A level between ``low`` and ``high`` with at most ``most`` eigenvalues above, just so."""
    for _ in range(60):
        middle = (low + high) / 2
        if count_above(reduced, middle) > most:
            low = middle
        else:
            high = middle
    return high


def main_directions(matrix: np.ndarray, most: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors."""
    size, top = len(matrix), float(np.abs(matrix).sum(1).max(initial=0))
    most = min(most, size)
    if not top or not most:
        return np.zeros(most), np.eye(size)[:, :most]
    matrix = matrix / top
    reduced = tridiagonal(matrix)
    # The contour crosses the axis in the middle of the gap below the last wanted eigenvalue.
    # Where it has equals, they are wanted too, and the crossing moves on to the next gap.
    wanted = most
    while wanted < size:
        below = _edge(reduced, wanted, -1.1, 1.1)
        above = _edge(reduced, wanted - 1, -1.1, 1.1)
        if above - below > 1e-12:
            low = (above + below) / 2
            break
        wanted += 1
    else:
        low = -1.1
    inside = count_above(reduced, low)
    centre, radius = (low + 1.1) / 2, (1.1 - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = radius * np.exp(0.5j * np.pi * (1 + nodes))
    solves = [np.linalg.inv((centre + t) * np.eye(size) - matrix) for t in turns]
    basis = np.random.default_rng(seed).normal(size=(size, min(size, 2 * inside + 8)))
    for _ in range(ROUNDS):
        projected = sum(w / 2 * (t * (s @ basis)).real
                        for w, t, s in zip(weights, turns, solves, strict=True))
        basis = np.linalg.qr(projected)[0]
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        basis, values = basis @ mixed[:, ::-1], values[::-1]
        rest = matrix @ basis[:, :inside] - basis[:, :inside] * values[:inside]
        if np.abs(rest).max() < 1e-15 * size**0.5:
            break
    if np.abs(rest).max() > 1e-12 or (values > low).sum() != inside:
        raise ArithmeticError(f"{(values > low).sum()} of {inside} directions found")
    return values[:most] * top, basis[:, :most]


# ------------------------------------------------------------------ passes over the vectors

@dataclass
class Whitening:
    """How vectors of one length are whitened; fitted to ``n`` vectors with the given sums."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float | None

    @classmethod
    def fit(cls, n: int, sums: np.ndarray, covariance: np.ndarray, most: int) -> Whitening:
        values, directions = main_directions(covariance, most)
        total = np.trace(covariance)
        spread = values > 1e-12 * total
        values = np.where(spread, values, np.nan)
        explained = np.where(spread, values / (total or 1), 0.0)
        scaled = (directions / np.sqrt(values))[:, spread]
        error = np.abs(scaled.T @ covariance @ scaled - np.eye(spread.sum()))
        return cls(n, sums, values, directions, explained, float(error.max()) if error.size else None)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of ``x`` with variance 1; not a number where the fitted vectors agree."""
        return (x - self.sums / self.n) @ self.directions / np.sqrt(self.values)

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The squared distance of n * x from the sums; nothing where it exceeds 64 bits."""
        reach = np.abs(self.n * x.astype(float) - self.sums.astype(float)).max(initial=0)
        if len(self.sums) * reach**2 < 2**62 and self.n * np.abs(x).max(initial=0) < 2**62:
            return ((self.n * x - self.sums) ** 2).sum(1).tolist()
        exact = ((self.n * x.astype(object) - self.sums.astype(object)) ** 2).sum(1)
        return [v if v < 2**63 else None for v in exact]


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each vector length in ``batch`` and their vectors as whole numbers."""
    widths = pc.list_value_length(batch.column("v")).to_numpy(zero_copy_only=False)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        values = batch.column("v").take(pa.array(rows)).flatten().to_numpy()
        yield rows, np.floor(SCALE * values.reshape(len(rows), width)).astype(np.int64) + ZERO


def _sums(vectors: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """Number and exact sums of the vectors, by length."""
    def add(batches):
        for batch in batches:
            for _, x in _blocks(batch):
                width = x.shape[1]
                yield pa.RecordBatch.from_pydict({
                    "width": pa.array([width] * width, pa.int32()),
                    "place": pa.array(range(width), pa.int32()),
                    "n": pa.array([len(x)] * width, pa.int64()), "s": pa.array(x.sum(0))})

    parts = vectors.select("v").mapInArrow(add, "width int, place int, n bigint, s bigint")
    rows = parts.groupBy("width", "place").agg(
        F.sum("n").alias("n"), F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).collect()
    found: dict = {}
    for r in sorted(rows):
        found.setdefault(r.width, (r.n, []))[1].append(int(r.s))
    return {w: (n, np.array(s)) for w, (n, s) in found.items()}


def _covariances(vectors: DataFrame, sums: dict[int, tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """The covariance matrix of the vectors of each length."""
    means = {w: s / n for w, (n, s) in sums.items()}
    schema = "width int, place int, row binary"

    def batch_of(rows: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "width": pa.array([w for w, _ in rows], pa.int32()),
            "place": pa.array([p for _, p in rows], pa.int32()),
            "row": pa.array([r.tobytes() for r in rows.values()], pa.binary())})

    def multiply(batches):
        products = {}
        for batch in batches:
            for _, x in _blocks(batch):
                centred = x - means[x.shape[1]]
                products[x.shape[1]] = products.get(x.shape[1], 0) + centred.T @ centred
        for width, product in products.items():
            yield batch_of({(width, p): row for p, row in enumerate(product)})

    def add(batches):
        total: dict = {}
        for batch in batches:
            for width, place, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total[width, place] = total.get((width, place), 0) + np.frombuffer(row)
        if total:
            yield batch_of(total)

    parts = vectors.select("v").mapInArrow(multiply, schema)
    found: dict = {}
    for r in sorted(parts.repartition("width", "place").mapInArrow(add, schema).collect()):
        found.setdefault(r.width, []).append(np.frombuffer(r.row))
    return {w: np.array(rows) / sums[w][0] for w, rows in found.items()}


def whiten(vectors: DataFrame, most: int = 8) -> DataFrame:
    """Whiten all vectors (vec_id, embedding) along their ``most`` main directions.

    An entry c counts as the whole number floor(1024 c) + 100000.  Returns for each row: vec_id;
    ``n``, the number of vectors; ``deviation``, the exact squared distance of n times the vector
    from the sum of all (null beyond 64 bits); ``whitened``, its coordinates, which have mean 0
    and variance 1 over the table and no correlation; ``explained``, each direction's share of the
    variance; and ``identity_error``, the largest difference of the covariance of the coordinates
    from the identity.

    Left out are vectors that are null, empty, or hold an entry that is null, not finite or beyond
    2^30, and all other columns.  Equal rows and ids that are null or repeated give a row each.
    Vectors of different lengths are whitened apart.  A direction without any variance has null
    coordinates; so a table of equal vectors has no others.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                          F.col("embedding").cast("array<double>").alias("v"))
    rows = rows.where(f"size(v) > 0 AND forall(v, x -> x IS NOT NULL AND abs(x) < {HUGE}D)")
    sums = _sums(rows)
    matrices = _covariances(rows, sums)
    fitted = {w: Whitening.fit(*sums[w], matrix, most) for w, matrix in matrices.items()}

    def apply(batches):
        for batch in batches:
            for places, x in _blocks(batch):
                model = fitted[x.shape[1]]
                out = model.apply(x)
                bounds = pa.array(np.arange(len(x) + 1) * out.shape[1], pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(a.ravel(), from_pandas=True))
                         for a in (out, np.tile(model.explained, (len(x), 1)))]
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(places)),
                    pa.array([model.n] * len(x), pa.int64()),
                    pa.array(model.deviation(x), pa.int64()), *lists,
                    pa.array([model.identity_error] * len(x), pa.float64()),
                ], ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(apply, "vec_id bigint, n bigint, deviation bigint, whitened array<double>, "
                                  "explained array<double>, identity_error double")


def run_whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten the ``embeddings`` table: a row for each vector and each of eight components."""
    found = whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
    each = F.explode(F.arrays_zip(F.sequence(F.lit(1), F.size("whitened")).alias("component"),
                                  "whitened", "explained")).alias("c")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", "c.component", "n", "deviation", "c.whitened", "c.explained", "identity_error")
