"""Operators on a whole corpus: source differences, shards and whitened embeddings."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cairn.llm import queries
from cairn.llm.divergence import source_divergence
from cairn.llm.shards import balanced_shards
from cairn.llm.spectrum import count_below, leading_eigenpairs
from cairn.llm.whitening import fit_whitening, whiten_vectors

LETTERS = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def expected_divergence(rows, least_docs, top):
    """The comparison written out term by term."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = LETTERS.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = Counter()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least_docs]
        groups = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        whole, own = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            used = [(whole[t] - p[t], t.encode()) for t in kept if groups[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(used)[:top])):
                out.update((lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1))
    return out


@pytest.mark.parametrize("least_docs, top", [(1, 10_000), (3, 4)])
def test_divergence_matches_brute_force(spark, docs, rows, least_docs, top):
    # made-up terms of every packed length, up to thousands of bytes, shared by some of the rows
    terms = [c * n for n in (1, 7, 8, 9, 15, 16, 17, 31, 32, 33, 70, 5000) for c in "xYé"]
    added = [(["de", None, ""][k % 3], [None, "a", "b", "c"][k % 4], " 1".join(terms[k % 7:: k % 5 + 1])) for k in range(60)]
    texts = [("en", f"s{k % 5}", row[1]) for k, row in enumerate(rows)] + added + [("fr", "a", None), ("fr", "b", "12 !"), ("fr", "b", "")]
    table = spark.createDataFrame(texts, "lang string, source string, text string").repartition(5)
    found = source_divergence(table, least_docs, top)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert Counter(map(tuple, found.collect())) == expected_divergence(texts, least_docs, top)


def test_divergence_of_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string, term string")).collect() == []


def check_shards(found, shards):
    """Contiguous in size order of their numbers, gapless, and off their share by less than one row."""
    sizes, slots = Counter(), defaultdict(list)
    for row in found:
        assert row["size"] == len((row["text"] or "").encode()) + 16
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    share, largest = sum(sizes.values()) / shards, max((r["size"] for r in found), default=0)
    assert all(abs(sizes[k] - share) <= largest for k in range(shards)) and set(sizes) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.mark.parametrize("shards", [1, 3, 40, 1000])
def test_shards_are_balanced(docs, rows, shards):
    clashing = docs.withColumn("Size", F.lit("old")).withColumn("part", F.lit("own"))
    found = balanced_shards(clashing, shards).collect()
    assert Counter((r["doc_id"], r["text"], r["kept"], r["part"]) for r in found) == Counter((r[0], r[1], r[4], "own") for r in rows)
    check_shards(found, shards)


def test_shards_keep_the_order_of_rows(spark):
    # equal texts made up for the test, a third of all bytes in one row
    texts = [(k, "same text" * (2000 if k == 50 else 5)) for k in range(200)]
    found = balanced_shards(spark.createDataFrame(texts, "id int, text string").coalesce(1), 7).orderBy("shard", "slot").collect()
    assert [r["id"] for r in found] == list(range(200))
    check_shards(found, 7)


def test_shards_of_no_documents(no_docs):
    assert balanced_shards(no_docs, 40).collect() == []


def test_document_shards_job(spark, data_root):
    import zlib

    texts = {r["doc_id"]: (r["text"] or "").encode() for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    found = queries.document_shards(spark, f"{data_root}/odd").collect()
    assert {r["doc_id"] for r in found} == set(texts)
    assert all((r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(texts[r["doc_id"]]) + 16, zlib.crc32(texts[r["doc_id"]]), "bytes", None) for r in found)


@pytest.mark.parametrize("values", [[5.0, 3, 3, 3, 1, 0, 0], [1.0], [0.0, 0], [2.0, 2, -4, -4, 1e-3], list(np.geomspace(1e6, 1e-6, 30))])
def test_eigenpairs(values):
    q, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    matrix = (q * values) @ q.T
    matrix = (matrix + matrix.T) / 2
    assert [count_below(matrix, s) for s in (-5, 0.5, 4)] == [sum(v < s for v in values) for s in (-5, 0.5, 4)]
    found, vectors = leading_eigenpairs(matrix, 5)
    expected = sorted((v for v in values if v > 1e-12), reverse=True)[:5]
    assert np.allclose(found, expected, rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-11 * max(map(abs, values)) if values else 0)


# Vectors made up for the test, with every kind of unusable one.
UNUSABLE = [None, [], [1.0, None, 2.0, 0.0], [float("nan"), 0.0, 0.0, 0.0], [float("inf"), 0.0, 0.0, 0.0], [1e30, 0.0, 0.0, 0.0], [1.0, 2.0]]


def test_whitening_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 4)) * [3, 1, 0.5, 0.1]).tolist() + [[0.25, -0.5, 0.125, 0.0]] * 150 + UNUSABLE
    rows = spark.createDataFrame([(k, v, "old") for k, v in enumerate(vectors)], "vec_id int, embedding array<double>, Whitened string").repartition(4)
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in v] for v in vectors[:450]])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    model = fit_whitening(rows, 3)
    assert model.n == n and model.identity_error < 1e-10
    assert np.allclose(model.explained, values[::-1][:3] / values.sum(), rtol=1e-10)
    found = whiten_vectors(rows, model).orderBy("vec_id").collect()
    assert [r["vec_id"] for r in found] == list(range(450))
    assert [r["deviation"] for r in found] == [sum(int(d) ** 2 for d in n * v - sums) for v in x]
    whitened = ((x - sums / n) @ directions / np.sqrt(values))[:, ::-1][:, :3]
    assert np.allclose(np.abs([r["whitened"] for r in found]), np.abs(whitened), atol=1e-6)


@pytest.mark.parametrize("vectors, components", [([], None), (UNUSABLE[:6], None), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [2.0, 3.0], None], 1)])
def test_whitening_of_few_vectors(spark, vectors, components):
    rows = spark.createDataFrame([(v,) for v in vectors], "embedding array<double>")
    found = whiten_vectors(rows, fit_whitening(rows)).collect()
    assert [len(r["whitened"]) for r in found] == [components] * (0 if components is None else len([v for v in vectors if v]))


def test_whitened_embeddings_job(spark, data_root):
    found = queries.whitened_embeddings(spark, f"{data_root}/odd").toPandas()
    usable = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").where("embedding is not null").count()
    assert len(found) == 16 * usable and set(found.component) == set(range(1, 17))
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-4
    first = found[found.vec_id == found.vec_id[0]].sort_values("component").explained
    assert first.is_monotonic_decreasing and 0 < first.sum() <= 1
