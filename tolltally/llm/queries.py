"""Corpus jobs over a data folder: each reads its tables and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tolltally.llm.decontamination import find_leaks
from tolltally.llm.importance_resampling import resample
from tolltally.llm.line_dedup import dedup_lines
from tolltally.llm.ngram_join import ngram_components
from tolltally.llm.packing import pack_documents
from tolltally.llm.token_counts import count_tokens
from tolltally.llm.token_store import read_tokens, write_token_store
from tolltally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity, training_sample
from tolltally.llm.url_rules import judge_urls
from tolltally.llm.warc import read_warc, write_warc

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and which exceed 2048 tokens."""
    return count_tokens(table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def document_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ids of all documents in binary shards and read each back by its key."""
    docs = table(spark, data_dir, "documents")
    shards = write_token_store(docs, tokenizer_file(WORD_TOKENIZER), end_id=1)
    return read_tokens(docs, shards)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of up to 1024 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by the crawl's allow and block rules."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(table(spark, data_dir, "pages"), rules)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files and read every record back."""
    return read_warc(write_warc(table(spark, data_dir, "pages")))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on it."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def corpus_toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """The model trained on the labelled documents that are not held out."""
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    sample = training_sample(labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")))
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    return train_toxicity(texts.join(F.broadcast(sample), "id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = table(spark, data_dir, "documents")
    scores = score_toxicity(docs, corpus_toxicity_model(spark, docs, data_dir))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that documents contain."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from all documents the lines that repeat an earlier line."""
    return dedup_lines(table(spark, data_dir, "documents").select("doc_id", "text"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles are nine tenths the same."""
    return ngram_components(table(spark, data_dir, "documents"))


def document_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the tenth of the documents whose words are most like those of the benchmark."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
