"""Operators that judge or encode each text on its own."""

import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cairn.llm import contamination
from cairn.llm.bpe import decode_ids, encode_text
from cairn.llm.contamination import find_benchmark_passages
from cairn.llm.language import identify_language, train_language_model
from cairn.llm.licences import TEMPLATES, LicenceTemplates, find_licences
from cairn.llm.quality import apply_quality_rules, train_quality_model
from cairn.llm.words import mix
from corpus_pipeline import keep_known_languages

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TOKENS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def test_bpe_equals_the_library(spark, docs, rows):
    # made-up texts with special tokens, case pairs, control characters and repeated letters
    odd = ["Hello WORLD's <|endoftext|>x", "ΣΑΣ İ ẞ é", "a\x1c!b \x00", "aaaaaaaaaaaaaaa 12²", "don't I'LL '''s", "thththththing"]
    texts = docs.select("text").unionByName(spark.createDataFrame([(t,) for t in odd], "text string"))
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for row in decode_ids(encode_text(texts, VOCABULARY), VOCABULARY).collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["token_ids"], row["decoded"]) == (ids, tokenizer.decode(ids, skip_special_tokens=False))


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_contamination_matches_brute_force(spark, docs, rows, block_bytes):
    words = rows[0][1].split()
    items = [(1, " ".join(words[20:35])), (2, "ONE!"), (2, " ".join(words[40:52])), (None, " ".join(words[60:75])), (4, None), (5, "?"), (6, "not in any text")]
    lower = lambda t: TOKENS.findall(re.sub("[A-Z]", lambda c: c[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        own = lower(text)
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[k : k + size]), set()).add(item)
    expected = Counter()
    for key, text, *_ in rows:
        own, hit, found = lower(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(own[k : k + size])]
        expected[key, len(own), len(hit), tuple(sorted(found - {None}))] += 1
    result = find_benchmark_passages(docs, spark.createDataFrame(items, "item_id bigint, text string"), block_bytes=block_bytes)
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"])) for r in result.collect()) == expected


def test_language_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    learnt = F.col("doc_id") % 3 != 1
    model = train_language_model(docs, docs.where(learnt).select("doc_id", F.col("lang").alias("label")))
    found = identify_language(docs.where(~learnt), model).where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert found[0] > 0.97


def test_language_of_odd_texts(docs, no_docs):
    model = train_language_model(docs, docs.select("doc_id", F.col("lang").alias("label")))
    for row in identify_language(docs, model).collect():
        letters = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] == ("en" if letters else "und") and 0 <= row["score"] <= 1
    untrained = train_language_model(no_docs, no_docs.select("doc_id", F.col("lang").alias("label")))
    assert {r["lang_pred"] for r in identify_language(docs, untrained).collect()} == {"und"}


def test_texts_in_no_known_language_are_dropped(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    # texts made up for the test: Finnish, Polish, Russian, program code and random letters
    odd = ["Aamulla tori avataan varhain ja ihmiset tulevat tyhjien kassien kanssa ostamaan leipää, hedelmiä ja juustoa.",
           "Rano targ otwiera się wcześnie, a ludzie przychodzą z pustymi torbami, aby kupić chleb, owoce i ser.",
           "Утром рынок открывается рано, и люди приходят с пустыми сумками, чтобы купить хлеб и сыр.",
           "for (int i = 0; i < xs.size(); i++) { buf[i] = fn(xs[i]) ^ 0xff; } if (!buf) return NULL; #include <stdio.h>",
           "qzx vkjw pfgh xxqj wvbk zzrt jqpl mkwx vvfz hqjk bxcz wqpk jjvx zkqf pxwv gqzj"]
    added = spark.createDataFrame([(-k, t, None, "web", len(t)) for k, t in enumerate(odd, 1)], docs.schema)
    kept = {r["doc_id"] for r in keep_known_languages(spark, docs.unionByName(added), "").select("doc_id").collect()}
    assert not {k for k in kept if k < 0}
    assert len(kept) >= 0.995 * docs.where("text rlike '[a-zA-Z]'").select("doc_id").distinct().count()


def test_quality_on_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    learnt = F.col("doc_id") % 3 != 1
    model = train_quality_model(docs, labels.where(learnt).select("doc_id", F.col("quality").alias("label")))
    found = apply_quality_rules(docs.where(~learnt), model).join(labels, "doc_id").where("not base_failed")
    assert found.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.97


def test_quality_counts(spark, docs):
    model = train_quality_model(docs, docs.select("doc_id", F.lit(None).alias("label")))
    texts = [(1, "a#b é\na#b é\n\n \n"), (2, "x " * 40), (3, None), (4, " ".join(f"w{k}" for k in range(25)))]
    found = apply_quality_rules(spark.createDataFrame(texts, "id int, text string"), model).drop("text", "probability").collect()
    assert sorted(map(tuple, found)) == [
        (1, 4, 8, 2, 1, 0, True, False), (2, 40, 40, 0, 0, 40, True, False), (3, 0, 0, 0, 0, 0, True, False), (4, 25, 65, 0, 0, 0, False, True)]


@pytest.mark.parametrize("length", [1, 2, 3, 10, 300])
def test_search_finds_all_patterns_with_a_full_shift_table(monkeypatch, length):
    monkeypatch.setattr(contamination, "_SLOTS", 1 << 6)
    rng = np.random.default_rng(length)
    items, text = (mix(rng.integers(0, 40, n).astype(np.uint64)) for n in (2000, 3000))
    text[700:1100] = items[500:900]
    at = np.arange(0, len(items) - length, 3)
    starts, found = contamination.WuManber(items, at, length).search(text, np.array([0, 900, 900, 3000]))
    patterns: dict[bytes, list[int]] = {}
    for k, a in enumerate(at):
        patterns.setdefault(items[a : a + length].tobytes(), []).append(k)
    want = [(s, k) for a, b in ((0, 900), (900, 3000)) for s in range(a, b - length + 1) for k in patterns.get(text[s : s + length].tobytes(), [])]
    assert sorted(zip(starts.tolist(), found.tolist(), strict=True)) == want


def test_licences(spark):
    texts = [(1, f"intro text\n{TEMPLATES['MIT'][2]}\nRELEASED under the MIT license"), (2, "All rights, reserved"), (3, None), (4, "All rights"),
             (5, "Licensed under the Apache License Version 2.1"), (6, "")]
    found = {r["id"]: [(m["licence"], m["word"]) for m in r["licences"]] for r in find_licences(spark.createDataFrame(texts, "id int, text string")).collect()}
    assert found == {1: [("MIT", 2)], 2: [("all-rights-reserved", 0)], 3: [], 4: [], 5: [], 6: []}


def test_licences_within_a_line(spark):
    texts = [(1, "Copyright 2020 Acme. All rights reserved."), (2, "A page about stones. Released under the MIT License."), (3, f"x {TEMPLATES['ISC'][0]} y")]
    found = {r["id"]: [tuple(m) for m in r["licences"]] for r in find_licences(spark.createDataFrame(texts, "id int, text string")).collect()}
    assert found == {1: [("all-rights-reserved", 1.0, 3)], 2: [("MIT", 1.0, 4)], 3: [("ISC", 1.0, 1)]}


@pytest.mark.parametrize("notice, licence", [
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("It is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
    ("This work is licensed under a Creative Commons Attribution 3.0 Unported License.", "CC-BY-3.0"),
    ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    ("SPDX-License-Identifier: MPL-2.0", "MPL-2.0"),
    (TEMPLATES["BSD-2-Clause"][0] + " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "BSD-2-Clause"),
    (TEMPLATES["BSD-3-Clause"][0].replace("copyright holder nor", "University nor").replace(": Redis", ": 1. Redis"), "BSD-3-Clause"),
    ("Licensed under the Apache License, Version 1.1.", None),
])
def test_licences_of_one_family_are_told_apart(notice, licence):
    found = LicenceTemplates(TEMPLATES, 0.8).scan(pa.array([f"some words before\n{notice}\nand after"]))[0].to_pylist()
    assert [m["licence"] for m in found[0]] == ([licence] if licence else [])


def test_every_template_finds_its_own_licence():
    texts = [(name, text) for name, texts in TEMPLATES.items() for text in texts]
    found = LicenceTemplates(TEMPLATES, 0.8).scan(pa.array([text for _, text in texts]))[0].to_pylist()
    assert [[(m["licence"], m["score"]) for m in row] for row in found] == [[(name, 1.0)] for name, _ in texts]
