"""Whitening of embeddings along the main components of their covariance.

Each task keeps a spectrum (eigenvalues and eigenvectors of the scatter
around the mean) and updates it by one direction at a time: an update solves
the secular equation, leaving out directions that it doesn't touch. Spectra
of tasks are combined in the same way, a few per task and round. The basis
this gives is refined once by projecting all rows on it and solving the
nearly diagonal rest, which makes the components exact to double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlytics.llm.work import store, without

FAN_IN = 16
_SPECTRUM = "part int, n bigint, mean array<double>, values array<double>, vectors array<double>"
_HALVINGS = 64


def _touched(values: np.ndarray, vectors: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Deflation: turn equal eigenvalues so that ``z`` touches one of them; which remain touched."""
    scale = max(values[-1], float(z @ z), np.finfo(float).tiny)
    for i in range(len(values) - 1):
        if values[i + 1] - values[i] <= 1e-14 * scale and z[i]:
            length = np.hypot(z[i], z[i + 1])
            c, s = z[i + 1] / length, z[i] / length
            left, right = vectors[:, i].copy(), vectors[:, i + 1].copy()
            vectors[:, i], vectors[:, i + 1] = c * left - s * right, s * left + c * right
            z[i], z[i + 1] = 0.0, length
    return np.flatnonzero(z * z > 1e-30 * scale)


def add_direction(values: np.ndarray, vectors: np.ndarray,
                  direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum, ascending, after adding ``direction`` times its own transpose."""
    z = vectors.T @ direction
    vectors = vectors.copy()
    at = _touched(values, vectors, z)
    if not len(at):
        return values, vectors
    old, weight = values[at], z[at] ** 2
    # One new eigenvalue lies in each gap, found as its distance from the gap's lower end.
    low = np.zeros(len(at))
    high = np.append(np.diff(old), weight.sum())
    gaps = old[None, :] - old[:, None]  # [root, pole]
    for _ in range(_HALVINGS):
        middle = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            above = 1 + (weight / (gaps - middle[:, None])).sum(axis=1) >= 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    shift = np.maximum((low + high) / 2, np.finfo(float).tiny)
    distance = gaps - shift[:, None]
    distance[distance == 0] = -np.finfo(float).tiny
    turn = (z[at] / distance).T
    turn /= np.linalg.norm(turn, axis=0)
    values = values.copy()
    values[at], vectors[:, at] = old + shift, vectors[:, at] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Rows seen, their mean, and the eigenvalues and eigenvectors of their scatter around it."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dims: int) -> Spectrum:
        return cls(0, np.zeros(dims), np.zeros(dims), np.eye(dims))

    def merged(self, n: int, mean: np.ndarray, directions: np.ndarray) -> Spectrum:
        """With ``n`` more rows of that mean, whose scatter is the sum of the directions'."""
        if not n:
            return self
        apart = (mean - self.mean) * np.sqrt(self.n * n / (self.n + n))
        values, vectors = self.values, self.vectors
        for direction in (*directions, apart):
            values, vectors = add_direction(values, vectors, direction)
        return Spectrum(self.n + n, self.mean + (mean - self.mean) * (n / (self.n + n)),
                        values, vectors)

    def directions(self) -> np.ndarray:
        return (self.vectors * np.sqrt(np.maximum(self.values, 0))).T

    def row(self, part: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([self.n], pa.int64()),
             *[pa.array([part_.ravel()], pa.list_(pa.float64()))
               for part_ in (self.mean, self.values, self.vectors)]],
            names=["part", "n", "mean", "values", "vectors"])


def _matrix(lists: pa.Array, dims: int) -> np.ndarray:
    """Rows of ``dims`` whole numbers each."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _task_spectra(dims: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        found = Spectrum.empty(dims)
        for batch in batches:
            rows = _matrix(batch.column(0), dims).astype(float)
            if len(rows):
                mean = rows.mean(axis=0)
                # Triangular rows with the same scatter: never more updates than dimensions.
                found = found.merged(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))
        if found.n:
            yield found.row(TaskContext.get().partitionId())
    return run


def _combined(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = None
    for batch in batches:
        for row in batch.to_pylist():
            mean = np.array(row["mean"])
            one = Spectrum(row["n"], mean, np.array(row["values"]),
                           np.array(row["vectors"]).reshape(len(mean), -1))
            found = one if found is None else found.merged(one.n, one.mean, one.directions())
    yield found.row(key[0].as_py())


def _products(basis: np.ndarray, mean: np.ndarray):
    """Per task, the products of all rows' coordinates on ``basis``, summed over the rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1], basis.shape[1]))
        for batch in batches:
            on = (_matrix(batch.column(0), len(mean)) - mean) @ basis
            total += on.T @ on
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])
    return run


def _summed_products(points: DataFrame, basis: np.ndarray, mean: np.ndarray) -> np.ndarray:
    cells = points.mapInArrow(_products(basis, mean), "cell bigint, value double")
    rows = cells.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()
    return np.array([r["value"] for r in rows]).reshape(basis.shape[1], basis.shape[1])


@dataclass
class Whitening:
    """A fitted whitening: ``axes`` holds one unit component per column, largest variance first."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _points(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """Rows with usable vectors, and ``point__``, the entries in steps of 1 / ``scale``."""
    unusable = F.exists(column, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vectors.where(F.col(column).isNotNull() & ~unusable).withColumn(
        "point__", F.transform(column, lambda c: F.floor(c.cast("double") * scale)))


def _padded(points: DataFrame, dims: int) -> DataFrame:
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("point__"))
    return points.withColumn("point__", F.concat("point__", missing))


def fit(vectors: DataFrame, column: str = "embedding", components: int = 4,
        scale: int = 256) -> Whitening | None:
    """Learn the whitening from each distinct vector once, all of them, in steps of 1 / ``scale``.

    Null vectors and those with null or non-finite entries are left out;
    shorter vectors count as ending in zeros. None if no vector is left.
    Components without variance are not returned. The driver and every task
    hold ``dims`` x ``dims`` numbers, whatever the number of rows.
    """
    points = _points(vectors, column, scale).select("point__")
    dims = points.agg(F.max(F.size("point__"))).first()[0]
    if not dims:
        return None
    points = store(_padded(points, dims).distinct(), "distinct_points")
    spectra = store(points.mapInArrow(_task_spectra(dims), _SPECTRUM), "spectra")
    while spectra.count() > 1:
        spectra = store(spectra.withColumn("part", F.expr(f"CAST(part DIV {FAN_IN} AS INT)"))
                        .groupBy("part").applyInArrow(_combined, _SPECTRUM), "spectra")
    found = spectra.first()
    sums = np.array(points.select(F.posexplode("point__")).groupBy("pos").agg(F.sum("col"))
                    .orderBy("pos").toPandas().iloc[:, 1], dtype=np.int64)
    n, mean = found["n"], sums / found["n"]

    basis, _ = np.linalg.qr(np.array(found["vectors"]).reshape(dims, dims))
    variances, turn = np.linalg.eigh(_summed_products(points, basis, mean) / n)
    order = np.argsort(-variances, kind="stable")
    axes, total = (basis @ turn)[:, order], float(variances.sum())
    kept = order[:components][variances[order[:components]] > 1e-12 * total]
    axes, variances = axes[:, :len(kept)], variances[kept]
    white = _summed_products(points, axes / np.sqrt(variances), mean) / n
    error = float(np.abs(white - np.eye(len(kept))).max()) if len(kept) else 0.0
    return Whitening(n, sums, axes, variances, total, error)


def _projected(model: Whitening):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("point__")
            points = _matrix(batch.column(at), len(model.sums))
            away = ((points * model.n - model.sums) ** 2).sum(axis=1)
            white = (points - model.sums / model.n) @ (model.axes / np.sqrt(model.variances))
            names = [name for name in batch.schema.names if name != "point__"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(name) for name in names], pa.array(away),
                 pa.array(list(white), pa.list_(pa.float64()))],
                names=[*names, "deviation", "whitened"])
    return run


def whiten(vectors: DataFrame, model: Whitening | None, column: str = "embedding",
           scale: int = 256) -> DataFrame:
    """``vectors`` with ``whitened``, the coordinates on the fitted components at variance 1.

    ``deviation`` is the squared distance from the mean, times the square of
    the fitted number of vectors, in steps of 1 / ``scale``: a whole number.
    Unusable vectors are left out as in ``fit``; entries beyond the fitted
    dimensions are not looked at. Columns named like the new ones are replaced.
    """
    rest = without(vectors, "deviation", "whitened")
    if model is None:
        return rest.limit(0).select("*", F.lit(None).cast("bigint").alias("deviation"),
                                    F.lit(None).cast("array<double>").alias("whitened"))
    points = _padded(_points(rest, column, scale), len(model.sums)).withColumn(
        "point__", F.slice("point__", 1, len(model.sums)))
    text = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return points.mapInArrow(_projected(model), f"{text}, deviation bigint, whitened array<double>")
