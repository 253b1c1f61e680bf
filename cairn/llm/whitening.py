"""Whiten embeddings: turn them into components that are uncorrelated and vary by one.

Vectors are read as whole numbers, so that copies are found and sums and distances are exact. The
covariance is summed inside the tasks, and only its eigenvectors (``cairn.llm.spectrum``) are found
on the driver. What reaches the driver depends on the length of a vector, not on how many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.spectrum import leading_eigenpairs
from cairn.llm.storage import stored
from cairn.llm.words import annotate, text_slices

STEPS = 64
"""Steps from one whole entry to the next."""
ZERO = 1_000_000
"""The whole number that an entry of 0 becomes."""

_LARGEST = float(1 << 52)


def _whole_numbers(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The length of each usable vector (others: 0), and all entries with the row of each."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = pc.fill_null(vectors.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(sizes)), sizes)
    scaled = np.floor(entries * STEPS)
    bad = ~(np.abs(scaled) < _LARGEST)
    sizes[row[bad]] = 0
    return sizes, np.where(bad, 0, scaled).astype(np.int64) + ZERO, row


@dataclass(frozen=True)
class Whitening:
    n: int
    """How many different vectors the components were fitted on."""
    sums: np.ndarray
    """The sum of each dimension over these vectors."""
    variances: np.ndarray
    """The variance along each component, the largest first."""
    directions: np.ndarray
    """The unit vector of each component, as columns."""
    explained: np.ndarray
    """Each component's share of the whole variance."""
    identity_error: float = 0.0
    """The largest entry, in size, of the whitened vectors' covariance minus the identity."""

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distance from the mean. Whole numbers are subtracted, so nothing is lost before the division."""
        return (self.n * x - self.sums) / max(1, self.n)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> pa.Array:
        """The summed squares of ``n * x - sums``, exact, or null where 64 bits don't hold it."""
        apart = self.n * x - self.sums
        fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * 0.999
        return pa.array((apart**2).sum(axis=1), mask=~fits)


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[np.ndarray]:
    """Stored vectors as matrices of about a megabyte."""
    for batch in batches:
        for part in text_slices(batch, "x"):
            yield np.frombuffer(b"".join(part.column("x").to_pylist()), np.int64).reshape(-1, dims)


def _summed_products(fit: DataFrame, dims: int, values: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The products of all pairs of the ``size`` values of a vector, summed over all vectors. Each
    task sums its own; the rows of these matrices are then added up apart, in the order of the tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for x in _blocks(batches, dims):
            v = values(x)
            total += v.T @ v
        task = [TaskContext.get().partitionId()] * size
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(size), pa.int32()), "task": pa.array(task, pa.int32()), "products": [r.tobytes() for r in total]})

    def add(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("task")
        total = sum(np.frombuffer(p, np.float64) for p in rows.column("products").to_pylist())
        return pa.table({"at": rows.column("at")[:1], "products": [total.tobytes()]})

    found = fit.mapInArrow(run, "at int, task int, products binary").groupBy("at").applyInArrow(add, "at int, products binary").collect()
    products = np.zeros((size, size))
    for row in found:
        products[row["at"]] = np.frombuffer(row["products"], np.float64)
    return products


def fit_whitening(rows: DataFrame, most: int = 16, vector: str = "embedding") -> Whitening:
    """Find the up to ``most`` directions along which the vectors vary most.

    An entry c counts as the whole number ``floor(64 * c) + 1000000``, and vectors that are then equal
    count once. Null vectors, empty ones and those with null, infinite or undefined entries are left
    out. So are those of another length than most have (of equally common lengths, the smallest
    counts). Directions without variance are not components: fewer than two different vectors have none.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "vector"):
                sizes, x, row = _whole_numbers(part.column("vector"))
                x = x[sizes[row] > 0]
                ends = np.concatenate(([0], np.cumsum(sizes[sizes > 0]))) * 8
                yield pa.RecordBatch.from_arrays([pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(x)]).cast(pa.binary())], ["x"])

    fit = stored(rows.select(F.col(vector).alias("vector")).mapInArrow(pack, "x binary").distinct(), "vectors")
    usual = fit.groupBy(F.length("x").alias("bytes")).count().orderBy(F.desc("count"), "bytes").first()
    if usual is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    dims, n = usual["bytes"] // 8, usual["count"]
    fit = fit.where(F.length("x") == usual["bytes"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((x.sum(axis=0) for x in _blocks(batches, dims)), np.zeros(dims, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array(total)], ["at", "total"])

    sums = np.zeros(dims, np.int64)
    for row in fit.mapInArrow(add, "at int, total bigint").groupBy("at").agg(F.sum("total").alias("total")).collect():
        sums[row["at"]] = row["total"]
    found = Whitening(n, sums, np.zeros(0), np.zeros((dims, 0)), np.zeros(0))
    covariance = _summed_products(fit, dims, found.centred, dims) / n
    variances, directions = leading_eigenpairs(covariance, most)
    if not len(variances):
        return found
    found = replace(found, variances=variances, directions=directions, explained=variances / np.trace(covariance))
    whitened = _summed_products(fit, dims, found.whiten, len(variances)) / n
    return replace(found, identity_error=float(np.abs(whitened - np.eye(len(variances))).max()))


def whiten_vectors(rows: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Add ``whitened``, one value for each component, and ``deviation``, the exact squared distance
    from the mean times the squared number of fitted vectors.

    Rows whose vector the fit left out for its entries or length are dropped; copies keep their rows.
    A deviation that 64 bits can't hold is null. Input columns of these names are replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        model, (sizes, x, row) = shared.value, _whole_numbers(part.column(vector))
        used = sizes == max(1, len(model.sums))
        x = x[used[row]].reshape(-1, max(1, len(model.sums)))
        k = len(model.variances)
        values = model.whiten(x).ravel() if len(x) and k else np.zeros(0)
        ends = np.concatenate(([0], np.cumsum(used * k)))
        place = pa.array(np.cumsum(used) - 1, mask=~used)
        deviation = model.deviation(x).take(place) if len(x) else pa.nulls(len(used), pa.int64())
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values), mask=pa.array(~used)), deviation]

    return annotate(rows, "whitened array<double>, deviation bigint", lambda: compute, vector).where("whitened is not null")
