"""One job for each operator: read a corpus, apply the operator with its production settings and
return its result for every row. ``data_dir`` holds the tables as ``<name>.parquet``."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.bpe import decode_ids, encode_text
from cairn.llm.contamination import find_benchmark_passages
from cairn.llm.divergence import source_divergence
from cairn.llm.jaccard import similar_documents
from cairn.llm.language import identify_language, train_language_model
from cairn.llm.licences import find_licences
from cairn.llm.lines import remove_repeated_lines
from cairn.llm.passages import remove_repeated_passages
from cairn.llm.quality import apply_quality_rules, train_quality_model
from cairn.llm.shards import balanced_shards
from cairn.llm.warc import archive_pages, page_key
from cairn.llm.whitening import fit_whitening, whiten_vectors
from cairn.session import configure, new_run_folder


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """True for the third of all documents that language models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from the labels of two thirds of them."""
    docs = corpus_table(spark, data_dir, "documents")
    model = train_language_model(docs, docs.where(~held_out()).select("doc_id", F.col("lang").alias("label")))
    return identify_language(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    docs = corpus_table(spark, data_dir, "documents")
    labels = corpus_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return apply_quality_rules(docs.select("doc_id", "text"), train_quality_model(docs, labels)).drop("text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of test items, how much of each, and of which items."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, corpus_table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again and return digests of both."""
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = encode_text(docs, vocabulary).drop("text")
    return decode_ids(ids, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines of three-line windows seen before."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: at least 85 % of four-word shingles shared."""
    return similar_documents(corpus_table(spark, data_dir, "documents"), size=4, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its passages of 50 words and more that an earlier document holds."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and list the records as they are read back, by their headers alone."""
    folder = new_run_folder(spark, "warc")
    archive_pages(corpus_table(spark, data_dir, "pages"), folder, dt.datetime.now(dt.timezone.utc))
    columns = "record_type string, record_id string, refers_to string, payload_digest string, payload_bytes bigint"
    records = spark.read.format("warc").schema(columns).load(folder).where(F.col("record_type").isin("response", "revisit"))
    return records.select(
        page_key("record_id").alias("page_id"), "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
        page_key("refers_to").alias("refers_to"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences and notices that every document holds, with their scores."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_licences(docs).select("doc_id", F.size("licences").cast("long").alias("n_licences"), "licences")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of every source lies from the other sources of its language, and in which terms."""
    return source_divergence(corpus_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 contiguous shards of nearly equal size."""
    found = balanced_shards(corpus_table(spark, data_dir, "documents"), 40)
    return found.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the 16 components that explain most of the variance."""
    rows = corpus_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(rows)
    found = whiten_vectors(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.get(F.lit(model.explained.tolist()).cast("array<double>"), F.col("at"))
    return found.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                        explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))
