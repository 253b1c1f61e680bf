"""Prepare a corpus for training a language model, stage by stage.

Every stage reads what the one before it kept, from a written table. All but the last return the
columns of ``documents``; the last one returns the tokens to train on.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.bpe import encode_text
from cairn.llm.contamination import find_benchmark_passages
from cairn.llm.jaccard import similar_documents
from cairn.llm.language import (
    UNDETERMINED,
    identify_language,
    train_language_model,
    train_language_profiles,
)
from cairn.llm.lines import remove_repeated_lines
from cairn.llm.queries import corpus_table
from cairn.llm.storage import stored

MIN_LANGUAGE_SCORE = 0.2


def set_aside(docs: DataFrame) -> DataFrame:
    """Ids and texts, with all other columns in one, so that no column an operator adds takes the place of theirs."""
    return docs.select("doc_id", "text", F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("row"))


def restored(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, with new values for some of those that it has."""
    own = {c: F.col("text") if c == "text" else F.col("row")[c] for c in docs.columns}
    return found.select(*[changed.get(c, column).alias(c) for c, column in own.items()])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the labelled languages; set ``lang`` to the prediction.

    A null text has no letters. Without any labelled language all documents are dropped.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    model, profiles = train_language_model(docs, labels), train_language_profiles(docs, labels)
    found = identify_language(set_aside(docs), model, profiles)
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE) & F.col("fits"))
    return restored(kept, docs, lang=F.col("lang_pred"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines of repeated passages, and documents of which nothing remains.

    The document with the smallest id keeps a passage. Texts that were null or empty before stay.
    """
    found = remove_repeated_lines(set_aside(docs)).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines")))
    return restored(found, docs, n_chars=F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and rows without an id.

    Rows that share an id are one document. Texts without words are near copies of nothing.
    """
    groups = similar_documents(docs.select("doc_id", "text"))
    others = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a test item. Null and empty texts hold none."""
    found = find_benchmark_passages(set_aside(docs), corpus_table(spark, sf_dir, "benchmark"))
    return restored(found.where(F.col("n_hit") == 0), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each remaining document. Null and empty texts have none."""
    ids = encode_text(docs.select("doc_id", "lang", "source", "text"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    return ids.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing each one's result before the next."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
