"""Find test-set passages in documents with a Wu-Manber multi-pattern search over words.

Each test item gives one pattern for every window of consecutive words. The search slides over
a document's words: a shift table indexed by the last two words under the window says how far
it can jump without passing an occurrence. Where it can't jump, the hash of those two words and
of the pattern's first word selects the patterns to test, and a comparison of every word
confirms them. All segments of a slice of documents advance together in numpy.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.storage import stored
from cairn.llm.words import ALPHANUMERIC, Words, annotate, lists, mix, per_text, text_slices

RESULT = "n_words bigint, n_hit bigint, item_ids array<bigint>, hit_spans array<struct<start: bigint, end: bigint>>"
_SEGMENT = 256
_SLOTS = 1 << 24


class WuManber:
    """Search for patterns of ``length`` words; ``at`` says where each begins in an array of word hashes.

    The shift table has at most ``_SLOTS`` bytes. With more blocks than slots it jumps less far, and
    still never past an occurrence.
    """

    def __init__(self, words: np.ndarray, at: np.ndarray, length: int):
        self.length, self.words, self.at = length, words, at.astype(np.int32)
        self.block = min(2, length)
        self.bits = np.uint64(65 - min(_SLOTS, max(1 << 12, 8 * len(at) * length)).bit_length())
        blocks = self._blocks(words)
        slots = (mix(blocks) >> self.bits).astype(np.int32)
        self.shift = np.full(1 << (64 - int(self.bits)), min(255, length - self.block + 1), np.uint8)
        # from the first block of the patterns to the last, so the least shift of a slot stays
        for k in range(self.block - 1, length):
            self.shift[slots[at + k]] = min(255, length - 1 - k)
        keys = self._bucket(blocks[at + length - 1], words[at])
        self.order = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.order]

    def _blocks(self, hashes: np.ndarray) -> np.ndarray:
        """One value for the last words up to each position, as many as a block has."""
        blocks = hashes.copy()
        if self.block == 2:
            blocks[1:] += hashes[:-1] * np.uint64(3)
        return blocks

    @staticmethod
    def _bucket(last: np.ndarray, head: np.ndarray) -> np.ndarray:
        return mix(last ^ mix(head))

    def search(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of each occurrence and the pattern found there; text t is ``first[t]:first[t + 1]``."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        begin, end = first[:-1] + self.length - 1, first[1:]
        begin, end = begin[begin < end], end[begin < end]
        if not len(begin):
            return nothing
        blocks = self._blocks(hashes)
        shift = self.shift[mix(blocks) >> self.bits]
        pieces = -(-(end - begin) // _SEGMENT)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = np.repeat(begin, pieces) + nth * _SEGMENT
        stop = np.minimum(at + _SEGMENT, np.repeat(end, pieces))
        stays = []
        while len(at):
            jump = shift[at]
            stays.append(at[jump == 0])
            at = at + np.maximum(jump, 1).astype(np.int64)
            going = at < stop
            at, stop = at[going], stop[going]
        at = np.concatenate(stays)
        keys = self._bucket(blocks[at], hashes[at - self.length + 1])
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        tests = high - low
        starts = np.repeat(at - self.length + 1, tests)
        found = self.order[np.repeat(low - np.cumsum(tests) + tests, tests) + np.arange(tests.sum())]
        equal = np.ones(len(found), bool)
        for k in range(self.length):
            equal &= self.words[self.at[found] + k] == hashes[starts + k]
        return starts[equal], found[equal]


class ItemWindows:
    """The searchers for a block of items, one for each pattern length, and the item of each pattern.

    ``items`` has the columns ``id`` and ``text``.
    """

    def __init__(self, items: pa.Table, window: int):
        counts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for batch in items.to_batches():
            for part in text_slices(batch, "text"):
                words = Words(part.column("text"), ALPHANUMERIC, lower=True)
                counts.append(words.counts)
                hashes.append(words.hashes())
        count, every = np.concatenate(counts), np.concatenate(hashes)
        first, sizes = np.cumsum(count) - count, np.minimum(count, window)
        self.searchers = []
        for size in np.unique(sizes[sizes > 0]).tolist():
            own = np.flatnonzero(sizes == size)
            windows = count[own] - size + 1
            nth = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            self.searchers.append((WuManber(every, np.repeat(first[own], windows) + nth, size), np.repeat(own, windows).astype(np.int32)))
        ids = items.column("id")
        self.ids = ids.fill_null(-1).to_numpy().astype(np.int64)
        self.named = ids.is_valid().to_numpy()


def _scan(part: pa.RecordBatch, text: str, items: ItemWindows, earlier: bool) -> list[pa.Array]:
    words = Words(part.column(text), ALPHANUMERIC, lower=True)
    hashes, n = words.hashes(), len(words.starts)
    edges = np.zeros(n + 1, np.int64)
    doc_items = [np.zeros((2, 0), np.int64)]
    if earlier:
        counts = part.column("__items").value_lengths().to_numpy()
        doc_items.append(np.stack([np.repeat(np.arange(len(counts)), counts), part.column("__items").flatten().to_numpy()]))
        spans = part.column("__spans")
        base = np.repeat(words.first[:-1], spans.value_lengths().to_numpy())
        np.add.at(edges, base + spans.flatten().field("start").to_numpy(), 1)
        np.add.at(edges, base + spans.flatten().field("end").to_numpy(), -1)
    for searcher, item in items.searchers:
        starts, found = searcher.search(hashes, words.first)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + searcher.length, -1)
        named = items.named[item[found]]
        doc_items.append(np.stack([words.text[starts[named]], items.ids[item[found[named]]]]))
    hit = np.cumsum(edges)[:-1] > 0
    before = np.concatenate(([False], hit[:-1]))
    before[words.first[:-1][words.counts > 0]] = False
    after = np.concatenate((hit[1:], [False]))
    after[words.first[1:][words.counts > 0] - 1] = False
    start, end = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after) + 1
    base = words.first[words.text[start]]
    pairs = np.unique(np.concatenate(doc_items, axis=1), axis=1)
    texts = len(words.counts)
    return [
        pa.array(words.counts), pa.array(per_text(hit, words)),
        lists(np.bincount(pairs[0], minlength=texts), pa.array(pairs[1])),
        lists(np.bincount(words.text[start], minlength=texts),
              pa.StructArray.from_arrays([pa.array(start - base), pa.array(end - base)], ["start", "end"])),
    ]


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                            item_id: str = "item_id", item_text: str = "text", block_bytes: int = 16 << 20) -> DataFrame:
    """Every document with the test items whose passages it holds.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared in lower case. A
    passage is ``window`` consecutive words of an item; an item of fewer words is one passage.
    Adds ``n_words``, ``n_hit`` (words inside any passage), ``item_ids`` (sorted, each once) and
    ``hit_spans`` (word positions, end excluded); input columns of these names are replaced.

    A null or empty text has no words and no hits; an item without words matches nothing; an item
    without an id marks words but is not listed; items that share an id are listed once; an empty
    item table leaves every document clean.

    Items are read in blocks of about ``block_bytes`` of text, each searched for in one pass over
    the documents, so a task holds one block however many items there are. The search tables of a
    block take about five times its text.
    """
    size = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    out = docs
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == k).select(F.col(item_id).alias("id"), F.col(item_text).alias("text"))
        shared = docs.sparkSession.sparkContext.broadcast(ItemWindows(rows.toArrow(), window))
        if k:
            out = out.drop("__items", "__spans").withColumnsRenamed({"item_ids": "__items", "hit_spans": "__spans"})
            out = stored(out, f"block{k}")
        out = annotate(out, RESULT, lambda s=shared, k=k: partial(_scan, text=text, items=s.value, earlier=k > 0), text)
    return out.drop("__items", "__spans")
