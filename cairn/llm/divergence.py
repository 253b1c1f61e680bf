"""How far the word use of each source lies from that of its language and of the other sources.

Terms are counted inside the tasks, packed by length: a term of up to 8 bytes is one 64-bit word
and one of up to 16 bytes is two, so that a radix sort on plain integers brings equal terms
together and counting them is a matter of run lengths. Longer terms are sorted as byte strings, in
buckets of similar length. Only the counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.llm.storage import stored
from cairn.llm.words import ALPHABETIC, Words, text_slices

SMOOTHING = 5
SCALE = 1_000_000_000
"""Shares are whole numbers of this unit."""

_HELD = 2_000_000
_COUNTS = "lang string, source string, term string, n bigint, docs bigint"


def radix_order(keys: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by several unsigned integer columns, the most significant first.

    Numpy sorts 16-bit numbers by radix, so the columns are taken 16 bits at a time from the lowest.
    """
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        for shift in range(0, key.dtype.itemsize * 8, 16):
            digits = (key >> key.dtype.type(shift)).astype(np.uint16)
            if len(digits) and digits.min() != digits.max():
                order = order[np.argsort(digits[order], kind="stable")]
    return order


def _runs(sorted_keys: list[np.ndarray], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where runs of equal keys begin, their lengths, and how many documents each holds. Rows of a
    run are in the order of their documents."""
    new = np.ones(len(docs), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in sorted_keys])
    first = np.flatnonzero(new)
    new_doc = new.copy()
    new_doc[1:] |= docs[1:] != docs[:-1]
    return first, np.diff(np.append(first, len(docs))), np.add.reduceat(new_doc, first, dtype=np.int64)


def _term_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """One row of ``width`` bytes for each term, filled up with zeros (no term holds a zero byte)."""
    padded = np.concatenate((data, np.zeros(width, np.uint8)))
    rows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    rows[np.arange(width) >= lengths[:, None]] = 0
    return rows


def _strings(rows: np.ndarray) -> pa.Array:
    """Zero-filled rows of bytes as strings."""
    filled = rows != 0
    offsets = np.concatenate(([0], np.cumsum(filled.sum(axis=1)))).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(offsets), pa.py_buffer(rows[filled])).cast(pa.string())


class _Counter:
    """Counts the terms of one task, some millions at a time."""

    def __init__(self):
        self.groups: dict[tuple[str, str], int] = {}
        self.seen = self.documents = self.held = 0
        self.short: dict[int, list[tuple[np.ndarray, ...]]] = {1: [], 2: []}

    def add(self, part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names = list(zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), strict=True))
        group = np.array([self.groups.setdefault(name, len(self.groups)) for name in names], np.uint32)
        words = Words(part.column("text"), ALPHABETIC, lower=True)
        lengths = words.ends - words.starts
        doc = words.text.astype(np.uint32) + np.uint32(self.documents)
        self.documents += len(names)
        for packed in (1, 2):
            at = np.flatnonzero((lengths > 8 * packed - 8) & (lengths <= 8 * packed))
            keys = _term_bytes(words.data, words.starts[at], lengths[at], 8 * packed).view(">u8").astype(np.uint64)
            self.short[packed].append((group[words.text[at]], *keys.T, doc[at]))
            self.held += len(at)
        width = 32
        while width // 2 < lengths.max(initial=0):
            at = np.flatnonzero((lengths > width // 2) & (lengths <= width))
            if len(at):
                terms = _term_bytes(words.data, words.starts[at], lengths[at], width).view(f"S{width}")[:, 0]
                order = np.argsort(terms, kind="stable")
                order = order[radix_order([group[words.text[at]][order]])]
                yield self.counts([group[words.text[at]][order], terms[order]], doc[at][order], width)
            width *= 2
        if self.held >= _HELD:
            yield from self.flush()

    def counts(self, keys: list[np.ndarray], docs: np.ndarray, width: int) -> pa.RecordBatch:
        first, n, n_docs = _runs(keys, docs)
        terms = np.stack([k[first] for k in keys[1:]], axis=1)
        terms = (terms.astype(">u8") if terms.dtype == np.uint64 else np.ascontiguousarray(terms)).view(np.uint8).reshape(-1, width)
        langs, sources = (pa.array([name[k] for name in self.groups]).take(pa.array(keys[0][first])) for k in (0, 1))
        return pa.RecordBatch.from_arrays([langs, sources, _strings(terms), pa.array(n), pa.array(n_docs)],
                                          ["lang", "source", "term", "n", "docs"])

    def flush(self) -> Iterator[pa.RecordBatch]:
        """The counts of all terms held, and a row without a term for each group not told yet."""
        for packed, held in self.short.items():
            columns = [np.concatenate(c) for c in zip(*held, strict=True)]
            if columns and len(columns[0]):
                order = radix_order(columns[:-1])
                *keys, docs = (c[order] for c in columns)
                yield self.counts(keys, docs, 8 * packed)
            held.clear()
        names = list(self.groups)[self.seen:]
        self.seen, self.documents, self.held = len(self.groups), 0, 0
        if names:
            none = [None] * len(names)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([n[k] for n in names], pa.string()) for k in (0, 1)), pa.array(none, pa.string()),
                 pa.array([0] * len(names)), pa.array([0] * len(names))], ["lang", "source", "term", "n", "docs"])


def count_terms(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """How often each language and source uses each term (``n``), and in how many of its documents
    (``docs``), in partial counts to be summed. A row without a term stands for each group, so that
    groups without any term are known too. Nulls count as empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter()
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield from counter.add(part)
        yield from counter.flush()

    read = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))]
    return docs.select(*read).mapInArrow(run, _COUNTS)


def _share(n: str, all_terms: str, terms: str) -> Column:
    """The smoothed share of a term, a whole number from 1. Decimals keep the product exact."""
    return F.expr(f"1 + ((cast({n} as decimal(20,0)) + {SMOOTHING}) * {SCALE}) div (cast({all_terms} as decimal(20,0)) + {SMOOTHING} * {terms})")


def _distances(rows: pa.Table) -> pa.Table:
    """The summed differences of all pairs of sources over some terms of a language. The row without
    a term gives a source's share of the terms that it doesn't use."""
    groups, kept = rows.filter(pc.field("term").is_null()).sort_by("source"), rows.filter(pc.field("term").is_valid())
    names, absent = groups.column("source").combine_chunks(), groups.column("share").fill_null(0).to_numpy()
    sums = np.zeros((len(names), len(names)), np.int64)
    source = pc.index_in(kept.column("source"), names).to_numpy()
    term = kept.column("term").combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    order, share = np.argsort(term, kind="stable"), kept.column("share").to_numpy()
    term, most = term[order], max(1, (1 << 20) // max(1, len(names)))
    for begin in range(0, int(term[-1]) + 1 if len(term) else 0, most):
        rows = slice(*np.searchsorted(term, (begin, begin + most)))
        shares = np.tile(absent[:, None], (1, int(term[rows][-1]) - begin + 1))
        shares[source[order[rows]], term[rows] - begin] = share[order[rows]]
        for k in range(len(names)):
            sums[k, k + 1:] += np.abs(shares[k + 1:] - shares[k]).sum(axis=1)
    a, b = np.triu_indices(len(names), 1)
    lang = groups.column("lang").combine_chunks().take(pa.array(np.zeros(len(a), np.int64)))
    return pa.table({"lang": lang, "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "value": sums[a, b]})


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50, lang: str = "lang", source: str = "source",
                      text: str = "text") -> DataFrame:
    """Compare each source of a language with the language's other sources and with the whole of it.

    Terms are runs of letters and other non-ASCII characters, A to Z in lower case. A language keeps
    the terms that at least ``least_docs`` of its documents hold. A group's share of a term is
    smoothed, so unused terms have a share too, and counted in units of one in a billion. Rows with
    part ``pair`` give, for each source and each other one of the language, the sum of the differences
    of all shares. Rows with part ``term`` name the up to ``top`` terms that the source uses more than
    its language does, and by how much. ``rank`` counts from 1 within a source and part, the largest
    value first and equal ones by name.

    Null texts, languages and sources count as empty text. Repeated rows count as documents of their
    own. A language without kept terms has pairs of value 0, and an empty table gives no rows. The
    pairs of a language grow with the square of its number of sources, as does the result.
    """
    spark = docs.sparkSession
    # One shuffle by term serves the sums over a source and over the language.
    counts = (count_terms(docs, lang, source, text).repartition("lang", "term").groupBy("lang", "source", "term")
              .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    term = Window.partitionBy("lang", "term")
    kept = stored(
        counts.select("*", F.sum("docs").over(term).alias("in_docs"), F.sum("n").over(term).alias("all"), F.min("source").over(term).alias("least"))
        .where(F.col("term").isNull() | (F.col("in_docs") >= least_docs))
        .select("lang", "source", "term", "n", "all", (F.col("term").isNotNull() & (F.col("source") == F.col("least"))).cast("long").alias("first")), "terms")

    groups = kept.groupBy("lang", "source").agg(F.sum("n").alias("group_terms"), F.sum("first").alias("first"))
    langs = groups.groupBy("lang").agg(F.sum("group_terms").alias("lang_terms"), F.sum("first").alias("terms"))
    groups = groups.drop("first").join(langs, "lang").withColumn("absent", F.when(F.col("terms") > 0, _share("0", "group_terms", "greatest(terms, 1)")))
    used = (kept.where("term is not null").join(groups, ["lang", "source"])
            .select("lang", "source", "term", _share("n", "group_terms", "terms").alias("share"), _share("all", "lang_terms", "terms").alias("usual")))

    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    absent = groups.select("lang", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), "source",
                           F.lit(None).cast("string").alias("term"), F.col("absent").alias("share"))
    pairs = (used.select("lang", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), "source", "term", "share").unionByName(absent)
             .groupBy("lang", "block").applyInArrow(_distances, "lang string, a string, b string, value bigint")
             .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = pairs.select("lang", both.alias("pair"), "value").select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")
    terms = used.where("share > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(terms.withColumn("rank", rank).where(F.col("rank") <= top))
