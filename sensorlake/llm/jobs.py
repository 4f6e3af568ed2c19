"""The operators of this package applied to the tables of a data folder.

Every job reads whole tables from ``data_dir`` and returns one row per
document, page, query or find, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import (
    bpe,
    collocations,
    decontaminate,
    langid,
    licenses,
    linededup,
    maintext,
    passages,
    resample,
    sharding,
    simhash,
    suffixes,
    topk,
)
from sensorlake.sources import read_table

SHARDS = 24
TOKENIZER = "word_bpe_49k.json"


def tokenizer_file() -> str:
    """The tokenizer of the encoding jobs, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or place holds."""
    return linededup.remove_repeated_runs(read_table(spark, data_dir, "documents"), "doc_id", "text")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for every fiftieth embedding."""
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    vectors = read_table(spark, data_dir, "embeddings").where(finite).selectExpr(
        "vec_id AS id", "transform(embedding, x -> bigint(floor(256 * double(x)))) AS vector"
    )
    return topk.nearest(vectors, vectors.where("id % 50 = 0"), k).withColumnRenamed("id", "vec_id")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and its probability for every web page; letter profiles come from labelled documents."""
    profiles = langid.fit_profiles(read_table(spark, data_dir, "documents"), "text", "lang")
    pages = langid.page_evidence(read_table(spark, data_dir, "pages"), "url", "html")
    return langid.identify(pages, profiles).select("row.*", "lang", "confidence")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, with shards of near-equal bytes and equal texts kept together."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), "doc_id", "text", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    encoded = bpe.encode_texts(read_table(spark, data_dir, "documents"), "doc_id", "text", tokenizer_file())
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it was found."""
    items = read_table(spark, data_dir, "benchmark")
    leaks = decontaminate.find_leaks(read_table(spark, data_dir, "documents"), "doc_id", "text", items, "item_id", "text")
    return leaks.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "coverage")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document its near copies lead to."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), "doc_id", "text", shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 35-word passages that stand in more than one place; kept words as a digest."""
    cut = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"), "doc_id", "text", window=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def deduplicated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 400-byte strings that stand in more than one place; kept bytes as a digest."""
    cut = suffixes.remove_repeated_strings(read_table(spark, data_dir, "documents"), "doc_id", "text", length=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    texts = maintext.extract_main_text(read_table(spark, data_dir, "pages"), "html", "text")
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words in each language whose words most often stand together."""
    return collocations.collocations(read_table(spark, data_dir, "documents"), "lang", "text", most_words=3, min_count=10, top=2000)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of all documents of 20 words or more, drawn by how much their words resemble the benchmark's."""
    documents, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    ranks = resample.importance_ranks(documents, "doc_id", "text", benchmark, "text", share_percent=25, min_words=20)
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names, and the share of its words that stand in licence statements."""
    finds = licenses.find_licenses(read_table(spark, data_dir, "documents"), "doc_id", "text")
    labels = "array_join(sort_array(array_distinct({})), ',')".format
    covered = "size(array_distinct(flatten(transform(concat(phrases, statements), x -> sequence(x.start, x.end - 1)))))"
    return finds.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "bigint(array_min(phrases.start)) AS first_word",
        "bigint(array_max(phrases.start)) AS last_word",
        f"{labels('phrases.label')} AS base_labels",
        f"{labels('concat(phrases.label, statements.label)')} AS labels",
        f"if(n_words = 0, 0D, {covered} / double(n_words)) AS score",
    )
