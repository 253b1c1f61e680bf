"""Words of Arrow text columns as flat numpy arrays.

A batch of texts is cut into slices of about a megabyte; each slice is one byte array in which
words are found, lower-cased and hashed for all of its texts at once. A text longer than a
slice stands alone, so memory follows the longest text (about 40 bytes for each of its bytes).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, so that any of their bits can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_BASE = 0x5851F42D4C957F2D
_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse (modulo 2**64), up to ``n`` of them."""
    if len(_tables[0]) < n:
        size = max(n, 2 * SLICE_BYTES)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            np.multiply.accumulate(table, out=table)
            _tables[k] = table
    return _tables[0][:n], _tables[1][:n]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span ``data[start:end]``; equal spans get equal hashes."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def hash_runs(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values; entry i covers i .. i + size - 1."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = values[:n].copy()
    for k in range(1, size):
        total *= np.uint64(_BASE)
        total += values[k : n + k]
    return mix(total)


def _byte_class(kept: Callable[[int], bool]) -> np.ndarray:
    return np.array([kept(b) for b in range(256)])


SPACED = _byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
"""Word bytes where only ASCII white space separates words."""
ALPHANUMERIC = _byte_class(lambda b: b >= 0x80 or chr(b).isalnum())
"""Word bytes where every ASCII character but letters and digits separates words."""
ALPHABETIC = _byte_class(lambda b: b >= 0x80 or chr(b).isalpha())
"""Word bytes where every ASCII character but letters separates words."""

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offset of each text in it (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class Words:
    """All words of a slice of texts. ``starts`` and ``ends`` are byte positions, ``first[t]``
    is the index of text t's first word (``first[-1]``: of all words), ``text`` the text of
    each word."""

    def __init__(self, texts: pa.Array, kind: np.ndarray = SPACED, lower: bool = False):
        self.data, self.offsets = flat_bytes(texts)
        if lower:
            self.data = _LOWER[self.data]
        inside = kind[self.data]
        begins, closes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        full = self.offsets[1:] > self.offsets[:-1]
        edge = self.offsets[:-1][full]
        begins[edge] = inside[edge]
        edge = self.offsets[1:][full] - 1
        closes[edge] = inside[edge]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def runs(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Position and hash of each run of ``size`` words that lies within one text."""
        runs = hash_runs(hashes, size)
        at = np.flatnonzero(self.text[: len(runs)] == self.text[size - 1 :]) if len(runs) else np.zeros(0, np.int64)
        return at, runs[at]


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose texts (or lists of numbers) hold about ``most`` bytes."""
    values = batch.column(column)
    sizes = pc.multiply(pc.list_value_length(values), 8) if pa.types.is_list(values.type) else pc.binary_length(values)
    sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
    filled = np.cumsum(sizes.astype(np.int64) + 64)
    at = 0
    while at < batch.num_rows:
        done = filled[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(filled, done + most, "right")))
        yield batch.slice(at, upto - at)
        at = upto


def per_text(values: np.ndarray, words: Words) -> np.ndarray:
    """Sum a value of each word over each text."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[words.first])


def lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    """A list column in which row i takes the next ``counts[i]`` values."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), values)


def row_identity(key: str, text: str) -> Column:
    """Tells rows apart by key and text; a struct compares null keys as equal."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("hash"))


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns by name, in any case."""
    gone = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in gone])


def annotate(df: DataFrame, added: str, worker: Callable[[], Callable[[pa.RecordBatch], list[pa.Array]]],
             text: str = "text") -> DataFrame:
    """Add columns computed from the text of each row, slice by slice, in Arrow batches.

    ``added`` names the new columns with their types; input columns of the same names are
    replaced. ``worker`` runs once in each task and returns the function that computes the new
    columns of one slice.
    """
    new = T.StructType.fromDDL(added)
    kept = without(df, new.names)
    names = [*kept.columns, *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = worker()
        for batch in batches:
            for part in text_slices(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part)], names=names)

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *new.fields]))
