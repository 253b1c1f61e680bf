"""Remove long passages that an earlier document holds, with an FM-index for each shard of passages.

Two equal windows of words contain the same short runs, so the run that comes first in a fixed
order of all runs, the anchor, is the same in both. Only windows whose anchor occurs in several
documents can repeat; they are sent to the shard of their anchor. Frequent runs come last in the
order, so a window that reaches beyond a common passage has an anchor outside of it and is dropped
right away. Each shard indexes its distinct passages and streams them through a backward search,
which finds for every window the first document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.fm_index import FMIndex
from cairn.llm.runs import FrequentRuns, frequent_runs
from cairn.llm.storage import stored
from cairn.llm.words import Words, annotate, hash_runs, lists, mix, row_identity, without

RUN = 8
_PIECE = 256
_SHARD_WORDS = 400_000


def _anchors(words: Words, hashes: np.ndarray, window: int, frequent: FrequentRuns) -> tuple[np.ndarray, np.ndarray]:
    """Start and anchor of each window of a slice."""
    runs = hash_runs(hashes, min(RUN, window))
    least = (runs >> np.uint64(1)) | (frequent.holds(runs).astype(np.uint64) << np.uint64(63))
    wide, want = 1, window - min(RUN, window) + 1
    while wide < want:
        step = min(wide, want - wide)
        if len(least) <= step:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        least = np.minimum(least[:-step], least[step:])
        wide += step
    at = np.flatnonzero(words.text[: len(least)] == words.text[window - 1 :]) if len(least) else np.zeros(0, np.int64)
    return at, least[at]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _anchor_lists(texts: pa.Array, window: int, frequent: FrequentRuns) -> list[pa.Array]:
    words = Words(texts)
    at, anchors = _anchors(words, words.hashes(), window, frequent)
    of = words.text[at]
    new = _changes(of, anchors)
    return [lists(np.bincount(of[new], minlength=len(texts)), pa.array(anchors[new].view(np.int64)))]


def _passages(texts: pa.Array, shared: pa.Array, window: int, frequent: FrequentRuns) -> list[pa.Array]:
    """The passages of windows with a shared anchor: first word, anchor and 32-bit word hashes."""
    words = Words(texts)
    hashes = words.hashes()
    at, anchors = _anchors(words, hashes, window, frequent)
    of = words.text[at]
    sizes = shared.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    wanted = mix(shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ mix(np.repeat(np.arange(len(texts)), sizes).astype(np.uint64)))
    kept = np.isin(mix(anchors ^ mix(of.astype(np.uint64))), wanted)
    at, anchors, of = at[kept], anchors[kept], of[kept]
    new = _changes(of, anchors, at - np.arange(len(at)))
    counts = np.diff(np.append(new, len(at)))
    pieces = -(-counts // _PIECE)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(new, pieces) + nth * _PIECE
    last = np.minimum(first + _PIECE, np.repeat(new + counts, pieces)) - 1
    small = (hashes >> np.uint64(32)).astype(np.uint32)
    found = pa.StructArray.from_arrays([
        pa.array(at[first] - words.first[of[first]]), pa.array(anchors[first].view(np.int64)),
        pa.array([small[a : b + window].tobytes() for a, b in zip(at[first], at[last], strict=True)], pa.binary()),
    ], ["at", "anchor", "words"])
    return [lists(np.bincount(of[first], minlength=len(texts)), found)]


def _search(rows: list[pa.RecordBatch], window: int) -> pa.RecordBatch:
    """Index one shard and stream its passages through it."""
    table = pa.Table.from_batches(rows).combine_chunks()
    packed = table.column("words").to_pylist()
    sizes = np.array([len(p) // 4 for p in packed])
    texts = np.unique(np.frombuffer(b"".join(packed), np.uint32), return_inverse=True)[1] + 1
    ends = np.cumsum(sizes)
    symbols = np.insert(texts, ends, 0)
    holder = np.repeat(table.column("first").to_numpy(), sizes + 1)
    least = FMIndex(symbols, window).least_holder(texts, ends - sizes, ends, holder)
    return pa.RecordBatch.from_arrays([
        table.column("anchor").combine_chunks(), table.column("digest").combine_chunks(),
        lists(np.array([len(x) for x in least]), pa.array(np.concatenate(least)))], ["anchor", "digest", "holders"])


def _shards(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Cut the sorted passages of a task into shards at changes of the anchor."""
    held: list[pa.RecordBatch] = []
    words = 0
    for batch in batches:
        anchors = batch.column("anchor").to_numpy()
        bounds = [*_changes(anchors).tolist(), len(anchors)] if len(anchors) else []
        sizes = np.concatenate(([0], np.cumsum(pa.compute.binary_length(batch.column("words")).to_numpy() // 4)))
        start = 0
        for bound in bounds[:-1]:
            last = held[-1].column("anchor")[-1].as_py() if held else None
            if words + sizes[bound] - sizes[start] >= _SHARD_WORDS and (bound or last != anchors[0]):
                if bound > start:
                    held.append(batch.slice(start, bound - start))
                yield _search(held, window)
                held, words, start = [], 0, bound
        if len(anchors) > start:
            held.append(batch.slice(start))
            words += int(sizes[-1] - sizes[start])
    if held:
        yield _search(held, window)


def _cut(texts: pa.Array, gone: pa.Array, window: int) -> list[pa.Array]:
    words = Words(texts)
    sizes = gone.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    at = np.repeat(words.first[:-1], sizes) + gone.flatten().to_numpy(zero_copy_only=False)
    edges = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + window, -1)
    kept = np.flatnonzero(np.cumsum(edges)[:-1] == 0)
    of = words.text[kept]
    left = np.bincount(of, minlength=len(texts))
    # a kept word takes the separator after it along, except for the last one of a text
    after = np.concatenate((of[1:] == of[:-1], [False])) if len(of) else np.zeros(0, bool)
    starts, ends = words.starts[kept], words.ends[kept]
    edges = np.zeros(len(words.data) + 2, np.int8)
    edges[starts] += 1
    np.subtract.at(edges, ends + after, 1)
    inside = np.cumsum(edges, dtype=np.int8)[: len(words.data)] > 0
    data = words.data.copy()
    data[ends[after]] = 0x20
    lengths = np.concatenate(([0], np.cumsum(ends - starts + after)))
    offsets = lengths[np.concatenate(([0], np.cumsum(left)))]
    text = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])])
    return [pa.array(words.counts), pa.array(words.counts - left), text.cast(pa.string())]


def remove_repeated_passages(docs: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each word inside a window of ``window`` words that also starts in a document with a smaller key.

    Words are separated by ASCII white space and compared as they are; windows are judged on the
    input. Adds ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one space;
    input columns of these names are replaced.

    A null, empty or short text has no window and keeps its words. Rows that share a key don't
    remove each other. A row without a key takes no part. Words are told apart by 32-bit hashes,
    and windows are equal when all of their words are.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_runs(docs, min(RUN, window), lower=False, text=text))
    rows = docs.select(row_identity(key, text).alias("row"), F.col(text).alias("text")).where("row.key is not null")
    anchors = stored(annotate(rows, "anchors array<bigint>", lambda: lambda part: _anchor_lists(part.column("text"), window, frequent.value))
                     .select("row", F.explode(F.array_distinct("anchors")).alias("anchor")), "anchors")
    several = anchors.groupBy("anchor").agg(F.min("row.key").alias("low"), F.max("row.key").alias("high")).where("low != high")
    shared = anchors.join(several.select("anchor"), "anchor").groupBy("row").agg(F.collect_set("anchor").alias("shared"))
    found = annotate(rows.join(shared, "row"), "passages array<struct<at: bigint, anchor: bigint, words: binary>>",
                     lambda: lambda part: _passages(part.column("text"), part.column("shared"), window, frequent.value))
    passages = stored(found.select("row", F.explode("passages").alias("p")).select("row", "p.*", F.xxhash64("p.words").alias("digest")), "passages")

    distinct = passages.groupBy("anchor", "digest").agg(F.min("row.key").alias("first"), F.first("words").alias("words"))
    holders = distinct.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        lambda batches: _shards(batches, window), "anchor bigint, digest bigint, holders array<bigint>")
    earlier = F.filter(F.transform("holders", lambda h, i: F.when(h < F.col("row.key"), F.col("at") + i)), lambda at: at.isNotNull())
    gone = (passages.select("row", "at", "anchor", "digest").join(holders, ["anchor", "digest"])
            .select("row", earlier.alias("starts")).where(F.size("starts") > 0)
            .groupBy("row").agg(F.flatten(F.collect_list("starts")).alias("__gone")).withColumnRenamed("row", "__row"))
    base = without(docs, ["n_words", "n_removed", "kept"])
    marked = base.withColumn("__row", row_identity(key, text)).join(gone, "__row", "left").drop("__row")
    return annotate(marked, "n_words bigint, n_removed bigint, kept string",
                    lambda: lambda part: _cut(part.column(text), part.column("__gone"), window), text).drop("__gone")
