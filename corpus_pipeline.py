"""Clean and pack a text corpus: the stages that documents pass through.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
the last one their places in training sequences. Every stage reads what the
one before it has written.

Documents with a null or empty text pass all stages, as do those without an id.
Repeated rows share their fate, since decisions are made by id. An empty table
stays empty. Columns beyond ``doc_id`` and ``text`` are handed on as they are,
whatever their names; ``n_chars``, where there is one, follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tolltally.llm import queries
from tolltally.llm.decontamination import find_leaks
from tolltally.llm.line_dedup import dedup_lines
from tolltally.llm.ngram_join import ngram_components
from tolltally.llm.packing import pack_documents
from tolltally.llm.toxicity import score_toxicity
from tolltally.session import stage


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose id is not among ``ids``; those without an id stay."""
    dropped = ids.select("doc_id").distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents scored 0.7 or more for toxicity."""
    scores = score_toxicity(docs, queries.corpus_toxicity_model(spark, docs, data_dir))
    return without(docs, stage(scores.where("predicted = 1"), "toxic"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one, and documents of which nothing is left."""
    cleaned = dedup_lines(docs)
    kept = cleaned.where((F.col("removed_lines") == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        changed = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles are 80 percent the same."""
    groups = ngram_components(docs, size=5, percent=80)
    return without(docs, stage(groups.where("component_id <> doc_id"), "near-copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return without(docs, stage(find_leaks(docs, queries.table(spark, data_dir, "benchmark")), "leaks"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, queries.tokenizer_file(queries.BYTE_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = queries.table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
