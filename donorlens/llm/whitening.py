"""Whitening embeddings: projections on their main directions, each with variance one.

The eigenpairs of the covariance come from an incremental decomposition.  Every task
updates its own spectrum with one centred term after another, and spectra
are merged in the same way, so no task reads all vectors and none ever forms or decomposes
the full covariance from sums that would cancel.  One more pass over all vectors measures the
covariance in the basis found (Rayleigh-Ritz), which removes the rounding of the updates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.common import written
from donorlens.llm.spectrum import Spectrum
from donorlens.llm.vectors import combined, matrix, read_embeddings, whole_vectors

COMPONENTS = 4
# Vectors per decomposing task, and per block that a task holds as numbers.
TASK_VECTORS = 50_000
LEAST_TASKS = 8
BLOCK = 1024

SPECTRUM = "count long, mean binary, vals binary, basis binary"
WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield matrix(batch["x"].slice(start, BLOCK))


def _packed(spectrum: Spectrum) -> pa.RecordBatch:
    parts = [spectrum.mean, spectrum.values, spectrum.basis]
    return pa.RecordBatch.from_arrays(
        [pa.array([spectrum.count], pa.int64()), *[pa.array([p.tobytes()], pa.binary()) for p in parts]],
        names=["count", "mean", "vals", "basis"],
    )


def _unpacked(row: dict) -> Spectrum:
    mean, values, basis = (np.frombuffer(row[name]) for name in ("mean", "vals", "basis"))
    spectrum = Spectrum(len(mean))
    spectrum.count, spectrum.mean, spectrum.values = row["count"], mean, values
    spectrum.basis = basis.reshape(len(mean), len(values))
    return spectrum


def spectrum_of(vectors: DataFrame) -> Spectrum:
    """Mean and eigenpairs of the scatter of all vectors ``x``, from one spectrum per task."""

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = None
        for block in _blocks(batches):
            spectrum = spectrum or Spectrum(block.shape[1])
            spectrum.add(block.astype(float))
        if spectrum:
            yield _packed(spectrum)

    def merge(table: pa.Table) -> pa.RecordBatch:
        first, *others = (_unpacked(row) for row in table.to_pylist())
        for other in others:
            first.merge(other)
        return _packed(first)

    return _unpacked(combined(vectors.select("x").mapInArrow(decompose, SPECTRUM), merge, "spectra"))


def _second_moments(vectors: DataFrame, origin: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Sums of products of the vectors' projections, taken from ``origin`` on."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((directions.shape[1],) * 2)
        for block in _blocks(batches):
            seen = (block - origin) @ directions
            total += seen.T @ seen
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    def merge(table: pa.Table) -> pa.RecordBatch:
        total = np.sum([np.frombuffer(t) for t in table["total"].to_pylist()], axis=0)
        return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    found = combined(vectors.select("x").mapInArrow(measure, "total binary"), merge, "moments")["total"]
    return np.frombuffer(found).reshape((directions.shape[1],) * 2)


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and their exact sum in each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, 0
        for block in _blocks(batches):
            count, total = count + len(block), total + block.sum(axis=0)
        if count:
            yield pa.RecordBatch.from_arrays([pa.array([count]), pa.array([total])], names=["n", "sums"])

    parts = vectors.select("x").mapInArrow(add, "n long, sums array<long>")
    rows = parts.select("n", F.posexplode("sums").alias("at", "part")).groupBy("at").agg(
        F.sum("n").alias("n"), F.sum("part").alias("total")
    )
    found = rows.orderBy("at").collect()
    return (found[0]["n"], [r["total"] for r in found]) if found else (0, [])


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum over dimensions of ``(n*x - sums)**2``, exact; null where a long can't hold it."""
    reach = n * int(np.abs(x).max(initial=0)) + int(np.abs(sums).max(initial=0))
    if reach**2 * len(sums) < 1 << 63:
        return ((n * x - sums) ** 2).sum(axis=1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(axis=1)
    return [v if v < 1 << 63 else None for v in exact]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable embedding on the main directions of all distinct ones.

    One row per vector and component.  The directions are the unit eigenvectors of the covariance
    of the distinct vectors ``x`` (see ``whole_vectors`` for ``x`` and for the rows left out), numbered
    from 1 by falling eigenvalue.  ``whitened`` is the centred vector's projection over the root of the
    eigenvalue, and ``explained`` the eigenvalue's share of all variance.  ``n`` counts the distinct
    vectors, ``deviation`` tells exactly how far the vector lies from their mean, scaled by ``n``, and
    ``identity_error`` how far the covariance of all whitened distinct vectors is from the identity.

    Repeated vectors count once in the directions and each get their rows.  A direction without
    variance, as with a single distinct vector, has null ``whitened``.  An empty table gives no rows.
    """
    found = written(whole_vectors(embeddings).select(F.col("vec_id").cast("long").alias("vec_id"), "x"), "vectors")
    distinct = written(found.select("x").distinct(), "distinct-vectors")
    n, sums = _sums(distinct)
    if not n:
        return embeddings.sparkSession.createDataFrame([], WHITENED)
    distinct = distinct.repartition(max(-(-n // TASK_VECTORS), min(LEAST_TASKS, n)))
    totals = np.array(sums, np.int64)
    mean = totals / n

    basis, _ = np.linalg.qr(spectrum_of(distinct).basis) if n > 1 else (np.empty((len(mean), 0)), None)
    inside = _second_moments(distinct, mean, basis) / n
    values, turns = np.linalg.eigh(inside)
    order = np.argsort(values)[::-1]
    values, directions = values[order], basis @ turns[:, order]
    variance = float(values.sum())
    full = values[:components] > len(mean) * np.finfo(float).eps * variance
    values, directions = values[:components][full], directions[:, :components][:, full]

    scaled = directions / np.sqrt(values)
    error = float(np.abs(_second_moments(distinct, mean, scaled) / n - np.eye(len(values))).max(initial=0.0))
    count = min(components, len(mean))
    explained = [*(values / variance).tolist(), *[0.0] * (count - len(values))]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                x = matrix(part["x"])
                white = np.full((len(x), count), np.nan)
                white[:, : len(values)] = (x - mean) @ scaled
                repeat = np.repeat(np.arange(len(x)), count)
                flat = white.ravel()
                yield pa.RecordBatch.from_arrays(
                    [
                        part["vec_id"].take(pa.array(repeat)),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(len(flat), n)),
                        pa.array(deviations(x, n, totals), pa.int64()).take(pa.array(repeat)),
                        pa.array(flat, mask=np.isnan(flat)),
                        pa.array(explained * len(x), pa.float64()),
                        pa.array(np.full(len(flat), error)),
                    ],
                    names=WHITENED.replace(",", "").split()[::2],
                )

    return found.mapInArrow(project, WHITENED)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings of a folder of tables on their four main directions."""
    return whiten(read_embeddings(spark, tables_dir))
