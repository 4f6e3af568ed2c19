"""A training corpus from raw documents, in stages that each read what the one before wrote.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)``
and, but for the last, returns documents with the columns it was given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import bpe, decontaminate, jobs, langid, linededup, simhash
from sensorlake.llm.storage import written
from sensorlake.sources import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents whose language can't be told."""
    return langid.keep_identified(docs, "doc_id", "text", declared_col="lang", host_col="source")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deletes lines that an earlier document or place holds."""
    kept = linededup.remove_repeated_runs(docs, "doc_id", "text")
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    return simhash.keep_one_of_each(docs, "doc_id", "text", shingle_words=3, max_bits=3)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.remove_leaked(docs, "doc_id", "text", read_table(spark, data_dir, "benchmark"), "item_id", "text")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left, with the text they decode to."""
    return bpe.encode_texts(docs, "doc_id", "text", jobs.tokenizer_file())


STAGES = [
    ("language identification", identify_language),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of the last stage, applied to all documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
