"""Remove passages of lines that an earlier document, or an earlier part of the same one, holds.

Lines are hashed in overlapping windows of three. A window that occurs more than once anywhere
keeps its first occurrence; the lines of all later ones are removed, so a repeated passage of any
length goes as the union of its windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.storage import stored
from cairn.llm.words import SPACED, annotate, flat_bytes, hash_runs, hash_spans, lists, row_identity, without

WINDOW = 3


def _filled_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, starts and ends of the lines that hold a word, and the text of each."""
    data, offsets = flat_bytes(texts)
    full = offsets[1:] > offsets[:-1]
    starts = np.unique(np.concatenate((np.flatnonzero(data == 0x0A) + 1, offsets[:-1][full])))
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))[: len(starts)]
    of = np.searchsorted(offsets, starts, "right") - 1
    inside = np.concatenate(([0], np.cumsum(SPACED[data])))
    filled = inside[ends] > inside[starts]
    return data, starts[filled], ends[filled], of[filled]


def _windows(texts: pa.Array) -> list[pa.Array]:
    data, starts, ends, of = _filled_lines(texts)
    runs = hash_runs(hash_spans(data, starts, ends - (data[ends - 1] == 0x0A)), WINDOW)
    at = np.flatnonzero(of[: len(runs)] == of[WINDOW - 1 :]) if len(runs) else np.zeros(0, np.int64)
    return [lists(np.bincount(of[at], minlength=len(texts)), pa.array(runs[at].view(np.int64)))]


def _rewrite(texts: pa.Array, gone: pa.Array) -> list[pa.Array]:
    """Drop the lines that the windows starting at the given lines cover."""
    data, starts, ends, of = _filled_lines(texts)
    counts = np.bincount(of, minlength=len(texts))
    first = np.cumsum(counts) - counts
    sizes = gone.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    at = np.repeat(first, sizes) + gone.flatten().to_numpy(zero_copy_only=False)
    covered = np.zeros(len(starts) + 1, bool)
    for k in range(WINDOW):
        covered[at + k] = True
    removed = np.bincount(of[covered[:-1]], minlength=len(texts))
    kept = texts.to_pylist()
    for row in np.flatnonzero(removed).tolist():
        own = slice(first[row], first[row] + counts[row])
        lines = [data[a:b].tobytes() for a, b in zip(starts[own][~covered[:-1][own]], ends[own][~covered[:-1][own]], strict=True)]
        kept[row] = b"".join(lines).decode().removesuffix("\n")
    return [pa.array(kept, pa.string()), pa.array(counts), pa.array(removed)]


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rewrite ``text`` without the lines of repeated three-line windows.

    Only lines that hold a word count, and they are compared as they are. The first occurrence
    of a window is that with the smallest key, then the earliest in the text; it stays, and lines
    that only it covers stay with it. A text with fewer than three such lines has no window and
    never changes. Rows equal in key and text are one document, so they don't remove each other.
    A null key comes before all others. Changed texts lose their blank lines; all others stay
    byte for byte, null or empty ones too.

    Adds ``n_lines`` (lines with a word) and ``n_removed``; input columns of these names are replaced.
    """
    rows = docs.select(row_identity(key, text).alias("row"), F.col(text).alias("text"))
    windows = stored(
        annotate(rows, "windows array<bigint>", lambda: lambda part: _windows(part.column("text")))
        .select("row", F.posexplode("windows").alias("at", "window")), "windows")
    place = F.struct("row", "at")
    repeated = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        F.col("first") != F.col("last")).select("window", "first")
    later = (windows.join(repeated, "window").where(F.struct("row", "at") != F.col("first"))
             .groupBy("row").agg(F.collect_set("at").alias("__gone")))
    base = without(docs, ["n_lines", "n_removed"])
    marked = base.withColumn("__row", row_identity(key, text)).join(
        later.withColumnRenamed("row", "__row"), "__row", "left").drop("__row")
    new = "__text string, n_lines bigint, n_removed bigint"
    done = annotate(marked, new, lambda: lambda part: _rewrite(part.column(text), part.column("__gone")), text)
    return done.select(*[F.col("__text").alias(c) if c == text else F.col(f"`{c}`") for c in base.columns],
                       "n_lines", "n_removed")
