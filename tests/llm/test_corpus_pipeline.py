"""Each stage of the pipeline on small tables, and all of them in a row."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cairn.llm.language import identify_language, train_language_model
from cairn.llm.quality import apply_quality_rules, train_quality_model

# Columns that operators use for their own results.
CLASHING = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, Row string, n_words string, n_removed string"


def table(spark, texts):
    rows = [(k, t, "en", "web", -1, f"s{k}", f"r{k}", f"w{k}", f"d{k}") for k, t in texts.items()]
    return spark.createDataFrame(rows, CLASHING).repartition(3)


def kept(result, docs):
    """The texts that a stage keeps, after a look at the other columns."""
    assert result.columns == docs.columns and [f.dataType for f in result.schema] == [f.dataType for f in docs.schema]
    rows = result.collect()
    assert all((r["score"], r["Row"], r["n_words"], r["n_removed"]) == (f"s{r[0]}", f"r{r[0]}", f"w{r[0]}", f"d{r[0]}") for r in rows)
    return {r["doc_id"]: r["text"] for r in rows}


def test_repeated_lines_go(spark):
    passage = "first line\nsecond line\nthird line"
    docs = table(spark, {1: passage, 2: f"own words\n{passage}\nmore words", 3: passage, 4: "one line", 5: None, 6: ""})
    result = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept(result, docs) == {1: passage, 2: "own words\nmore words", 4: "one line", 5: None, 6: ""}
    assert {r["doc_id"]: r["n_chars"] for r in result.collect()} == {1: 33, 2: 20, 4: 8, 5: None, 6: 0}


def test_one_of_similar_documents_stays(spark):
    base = " ".join(f"w{k}" for k in range(200))
    docs = table(spark, {7: base, 3: base + " end", 9: base.upper(), 4: base[:300], 5: None, 6: "", 8: "", 2: "short text", 10: "short text"})
    assert set(kept(corpus_pipeline.keep_one_of_similar(spark, docs, ""), docs)) == {2, 3, 4, 5, 6, 8}


def test_documents_with_test_passages_go(spark, scratch_folder):
    item = " ".join(f"question{k}" for k in range(12))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch_folder}/benchmark.parquet")
    docs = table(spark, {1: f"before {item} after", 2: item[:60], 3: None, 4: ""})
    assert set(kept(corpus_pipeline.drop_contaminated(spark, docs, scratch_folder), docs)) == {2, 3, 4}


def test_languages_are_told_and_set(spark, data_root):
    sample = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("text is not null and lang is not null")
    docs = table(spark, {}).unionByName(sample.select(
        "doc_id", "text", "lang", "source", "n_chars", *[F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(n)
                                                         for c, n in (("s", "score"), ("r", "Row"), ("w", "n_words"), ("d", "n_removed"))]))
    added = table(spark, {-1: None, -2: "", -3: "123 !"})
    found = kept(corpus_pipeline.keep_known_languages(spark, docs.unionByName(added), ""), docs)
    assert min(found) >= 0 and len(found) >= 0.99 * docs.where("text rlike '[a-z]'").count()


def test_all_stages_in_a_row(spark, data_root):
    result = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert result.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids"]
    assert result.count() > 100 and not result.where("n_tokens != size(token_ids) or lang is null").count()


def test_no_documents(spark, scratch_folder):
    spark.createDataFrame([], "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{scratch_folder}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch_folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_folder).collect() == []


@pytest.mark.parametrize("parts", [1, 7])
def test_classifiers_do_not_depend_on_partitions(spark, data_root, parts):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").select("doc_id", F.col("quality").alias("label"))

    def judged(docs, labels):
        languages = identify_language(docs, train_language_model(docs, docs.select("doc_id", F.col("lang").alias("label")))).select("doc_id", "lang_pred", "score")
        quality = apply_quality_rules(docs, train_quality_model(docs, labels)).select("doc_id", "probability", "kept")
        return sorted(map(tuple, languages.collect())), sorted(map(tuple, quality.collect()))

    assert judged(docs, labels) == judged(docs.repartition(parts, F.rand(parts)), labels.repartition(parts, F.rand(parts)))
