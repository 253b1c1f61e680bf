"""How frequent words and word runs are in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.storage import stored
from cairn.llm.words import Words, text_slices

_HELD = 4_000_000
_LEAST = 4
_SEVERAL = 8


class FrequentRuns:
    """A set of run hashes with a fast test for many hashes at once."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)
        self.marks = np.zeros(1 << 22, bool)
        self.marks[self.hashes >> np.uint64(42)] = True

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = self.marks[hashes >> np.uint64(42)]
        at = np.flatnonzero(found)
        if len(at):
            place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
            found[at] = self.hashes[place] == hashes[at]
        return found


def _run_counts(docs: DataFrame, size: int, lower: bool, text: str, counted: int = 0) -> DataFrame:
    """How often runs occur: exact for those that :func:`is_counted` tells, a lower bound for the
    others, which a task reports only when it meets them four times among some millions."""
    def count(held: list[np.ndarray]) -> pa.RecordBatch:
        runs, counts = np.unique(np.concatenate(held), return_counts=True)
        told = (counts >= _LEAST) | is_counted(runs, counted)
        return pa.RecordBatch.from_arrays([pa.array(runs[told].view(np.int64)), pa.array(counts[told])], ["run", "n"])

    def run(batches):
        held, n = [], 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = Words(part.column("text"), lower=lower)
                held.append(words.runs(words.hashes(), size)[1])
                n += len(held[-1])
                if n >= _HELD:
                    yield count(held)
                    held, n = [], 0
        if held:
            yield count(held)

    counts = docs.select(F.col(text).alias("text")).mapInArrow(run, "run bigint, n bigint")
    return counts.groupBy("run").agg(F.sum("n").alias("n"))


def is_counted(runs: np.ndarray, counted: int) -> np.ndarray:
    """Whether runs belong to the ``counted`` parts in 128 of all runs, by the last bits of their hash."""
    return (runs & np.uint64(127)) < np.uint64(counted)


def _most_frequent(counts: DataFrame, most: int) -> FrequentRuns:
    """The runs with the highest counts, at most ``most`` of them. Counts are taken in steps of a
    twelfth, and a step that would exceed the number is left out, so the driver fetches only what it keeps."""
    level = F.floor(F.log2("n") * 8).cast("int")
    counts = stored(counts.select("run", level.alias("level")), "runs")
    least, held = 0, 0
    for row in counts.groupBy("level").count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > most:
            least = row["level"] + 1
            break
    top = counts.where(F.col("level") >= least).select("run").toArrow()
    return FrequentRuns(top.column("run").to_numpy().view(np.uint64))


def frequent_runs(docs: DataFrame, size: int, lower: bool, text: str = "text", most: int = 100_000) -> FrequentRuns:
    """The most frequent runs of ``size`` words, at most ``most`` of them, counted over all documents.

    The counts are lower bounds. They only serve to put frequent runs last in an order of all runs,
    for which any fixed choice gives right results; ``most`` bounds what the driver and the tasks hold.
    """
    return _most_frequent(_run_counts(docs, size, lower, text), most)


def repeated_runs(docs: DataFrame, size: int, lower: bool, counted: int, text: str = "text", most: int = 1_000_000) -> FrequentRuns:
    """Runs of ``size`` words that occur eight times and more, the most frequent ones if over ``most``.

    The ``counted`` parts in 128 of all runs are counted exactly, the others as in :func:`frequent_runs`.
    """
    return _most_frequent(_run_counts(docs, size, lower, text, counted).where(F.col("n") >= _SEVERAL), most)


_BUCKETS = 1 << 16
RAREST = 15


def word_rarity(docs: DataFrame, lower: bool, text: str = "text") -> np.ndarray:
    """How rare words are, 0 to 15, by the first 16 bits of their hash: minus the binary logarithm
    of the share of all words in ``docs`` that the bucket holds. Rare words that share a bucket with
    a frequent one count as frequent, so this serves to order words, not to count them."""
    def run(batches):
        counts = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                hashes = Words(part.column("text"), lower=lower).hashes()
                counts += np.bincount((hashes >> np.uint64(48)).astype(np.int64), minlength=_BUCKETS)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["bucket", "n"])

    found = docs.select(F.col(text).alias("text")).mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.ones(_BUCKETS)
    for row in found.collect():
        counts[row["bucket"]] = row["n"]
    return np.clip(np.log2(counts.sum() / counts), 0, RAREST).astype(np.uint8)
