"""Deduplication operators against brute force on small made-up documents."""

import re
from collections import Counter

from cairn.llm.jaccard import similar_documents
from cairn.llm.lines import remove_repeated_lines
from cairn.llm.passages import remove_repeated_passages
from cairn.llm.runs import repeated_runs

WORDS = re.compile("[^\x20\x09-\x0d]+")


def shingles(text, size):
    words = WORDS.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def test_similar_documents_match_all_pairs(docs, rows):
    parts = {r[0]: r[0] for r in rows if r[0] is not None}
    sets = [(r[0], shingles(r[1], 4)) for r in rows]
    for a, x in sets:
        for b, y in sets:
            if a is not None and b is not None and x and y and 100 * len(x & y) >= 85 * len(x | y):
                low, high = sorted((parts[a], parts[b]))
                parts = {k: low if v == high else v for k, v in parts.items()}
    expected = Counter((k, len(s), parts.get(k)) for k, s in sets)
    assert Counter(map(tuple, similar_documents(docs, size=4, percent=85).collect())) == expected


def test_similar_documents_of_nothing(no_docs):
    assert similar_documents(no_docs).collect() == []


def test_repeated_runs_count_across_tasks(spark):
    texts = ["a b"] * 40 + ["c d"] * 8 + ["e f"] * 7
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(20)
    assert len(repeated_runs(docs, 2, True, counted=128).hashes) == 2
    assert len(repeated_runs(docs, 2, True, counted=128, most=1).hashes) == 1


def test_passages_match_brute_force(docs, rows):
    first, window = {}, 50
    for key, text, *_ in rows:
        words = WORDS.findall(text or "")
        for k in range(len(words) - window + 1 if key is not None else 0):
            run = tuple(words[k : k + window])
            first[run] = min(key, first.get(run, key))
    expected = Counter()
    for key, text, *_ in rows:
        words, gone = WORDS.findall(text or ""), set()
        for k in range(len(words) - window + 1 if key is not None else 0):
            if first[tuple(words[k : k + window])] < key:
                gone.update(range(k, k + window))
        expected[key, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    found = remove_repeated_passages(docs)
    assert found.columns == ["doc_id", "text", "lang", "n_words", "n_removed", "kept"]
    assert Counter(map(tuple, found.select("doc_id", "n_words", "n_removed", "kept").collect())) == expected
    assert any(n for _, _, n, _ in expected)


def test_passages_of_nothing(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []


def test_lines_match_brute_force(docs, rows):
    seen, expected = set(), {}
    for key, text in sorted({r[:2] for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0)):
        lines, gone = [line for line in (text or "").split("\n") if WORDS.search(line)], set()
        for k in range(len(lines) - 2):
            run = tuple(lines[k : k + 3])
            gone.update(range(k, k + 3) if run in seen else ())
            seen.add(run)
        kept = "\n".join(line for k, line in enumerate(lines) if k not in gone) if gone else text
        expected[key, text] = (key, len(lines), len(gone), kept)
    found = remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text").collect()
    assert Counter(map(tuple, found)) == Counter(expected[r[:2]] for r in rows)
    assert any(r["n_removed"] for r in found)


def test_lines_of_nothing(no_docs):
    assert remove_repeated_lines(no_docs).collect() == []
