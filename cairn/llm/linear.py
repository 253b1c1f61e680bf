"""Linear classifiers over hashed text features, fitted on a bounded sample of labelled rows."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.words import text_slices


def logistic(margin: np.ndarray) -> np.ndarray:
    """Slope of the logistic loss."""
    return -1 / (1 + np.exp(np.clip(margin, -50, 50)))


def squared_hinge(margin: np.ndarray) -> np.ndarray:
    """Slope of the squared hinge loss, which makes the fit a linear support vector machine."""
    return np.minimum(margin - 1, 0) * 2


_COLUMNS = 1024


def fit_linear(x: np.ndarray, positive: np.ndarray, slope: Callable[[np.ndarray], np.ndarray],
               penalty: float = 1e-3, steps: int = 300, rows: np.ndarray | None = None) -> tuple[np.ndarray, float]:
    """Weights and intercept of the classifier with the least loss, both classes weighing the
    same, found by accelerated gradient descent. Deterministic.

    The weights are always a mix of the rows, so the descent runs on one number for each row and
    needs only the products of all pairs of rows. ``rows`` picks the rows of ``x`` to fit on;
    these are read some columns at a time, so ``x`` is never copied.
    """
    rows = np.arange(len(x)) if rows is None else np.flatnonzero(rows)
    positive = positive[rows]
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    products, scales = np.ones((len(rows), len(rows))), []
    for at in range(0, x.shape[1], _COLUMNS):
        z = x[rows, at : at + _COLUMNS]
        scales.append((1 / (np.sqrt((z**2).mean(axis=0)) * np.sqrt(x.shape[1]) + 1e-3)).astype(np.float32))
        z = z * scales[-1]
        products += z @ z.T
    norm, size = 1.0, np.ones(len(rows))
    for _ in range(20):
        size = share * (products @ size)
        norm = np.linalg.norm(size) or 1.0
        size /= norm
    rate = 1 / (2 * norm + penalty)
    parts, ahead = np.zeros(len(rows)), np.zeros(len(rows))
    for k in range(steps):
        step = ahead - rate * (share * sign * slope(sign * (products @ ahead)) + penalty * ahead)
        ahead = step + k / (k + 3) * (step - parts)
        parts = step
    weights = [(parts @ (x[rows, k * _COLUMNS : (k + 1) * _COLUMNS] * scale)) * scale for k, scale in enumerate(scales)]
    return np.concatenate(weights), float(parts.sum())


def sample_features(docs: DataFrame, labels: DataFrame, per_label: int,
                    features: Callable[[pa.Array], np.ndarray], key: str, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``per_label`` rows for each label.

    ``labels`` holds ``key`` and ``label``. The rows are those with the smallest hashes of their keys
    and come in the order of these, whatever the partitioning. The features are those of whole
    texts, so the driver holds a bounded number of vectors of a fixed size. Rows without a key, label
    or text are left out.
    """
    known = (labels.select(F.col(key).alias("key"), F.col("label").cast("string").alias("label"))
             .where(F.col("key").isNotNull() & F.col("label").isNotNull())
             .withColumn("place", F.shiftrightunsigned(F.xxhash64("key"), 1)))
    # A first cut at twice the share that is needed keeps the rows of a frequent label out of one task.
    share = (2 * per_label + 100) / F.count(F.lit(1))
    limits = known.groupBy("label").agg((F.least(F.lit(1.0), share) * float(1 << 63)).alias("limit"))
    at = F.row_number().over(Window.partitionBy("label").orderBy("place", "key"))
    chosen = (known.join(limits, "label").where(F.col("place") <= F.col("limit")).withColumn("at", at)
              .where(F.col("at") <= per_label).select("key", "label", "place").distinct())

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                names, places = part.column("label").to_pylist(), part.column("place").to_pylist()
                for label, place, row in zip(names, places, features(part.column("text")), strict=True):
                    at = np.flatnonzero(row).astype(np.int32)
                    yield pa.RecordBatch.from_pydict(
                        {"label": [label], "place": [place], "at": [at.tobytes()], "value": [row[at].astype(np.float32).tobytes()]})

    found = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.length("text") > 0)
             .join(F.broadcast(chosen), "key").select("label", "place", "text")
             .mapInArrow(run, "label string, place bigint, at binary, value binary").collect())
    found.sort(key=lambda row: (row["place"], row["label"], row["at"], row["value"]))
    x = np.zeros((len(found), features(pa.array([""])).shape[1]), np.float32)
    for row, vector in zip(found, x, strict=True):
        vector[np.frombuffer(row["at"], np.int32)] = np.frombuffer(row["value"], np.float32)
    return x, np.array([row["label"] for row in found], object)


def followed(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The value after each one, or 0 at the end of its text. ``offsets`` are where texts begin."""
    after = np.zeros_like(values)
    after[:-1] = values[1:]
    after[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = 0
    return after


def mean_features(offsets: np.ndarray, at: np.ndarray, slots: np.ndarray, size: int) -> np.ndarray:
    """Share of each text's features that fall into each of ``size`` slots. ``at`` is the byte
    position of each feature and ``offsets`` where texts begin."""
    counts = np.diff(np.searchsorted(at, offsets))
    rows = np.repeat(np.arange(len(counts)), counts)
    x = np.bincount(rows * size + slots, minlength=len(counts) * size).reshape(len(counts), size)
    return x / np.maximum(counts, 1)[:, None]


def mean_scores(offsets: np.ndarray, at: np.ndarray, slots: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``mean_features(...) @ weights`` without building the features. Each text is summed on its
    own, so its score doesn't depend on the texts beside it."""
    counts = np.diff(np.searchsorted(at, offsets))
    rows = np.repeat(np.arange(len(counts)), counts)
    sums = [np.bincount(rows, column[slots], len(counts)) for column in np.ascontiguousarray(weights.T)]
    return np.stack(sums, axis=1) / np.maximum(counts, 1)[:, None] if sums else np.zeros((len(counts), 0))
