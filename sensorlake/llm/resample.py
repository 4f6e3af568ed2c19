"""A draw of documents whose words resemble a target collection."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlake.llm.storage import written

#: What stands between words: ASCII characters that are neither digits nor small letters. Capitals are lower-cased before.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class FeatureHasher:
    """Hashes the word runs of a text into buckets.

    The pre-tokeniser needs no training: it splits a text, with ASCII
    capitals lower-cased, into words with their offsets. A feature is a run
    of 1 to ``most_words`` neighbouring words joined by one blank; its
    bucket is the CRC-32 of its UTF-8 bytes modulo ``buckets``.
    """

    def __init__(self, most_words: int, buckets: int):
        from tokenizers import Regex, pre_tokenizers

        self.most_words, self.buckets = most_words, buckets
        self.kind = np.min_scalar_type(buckets - 1).newbyteorder("<")
        self.splitter = pre_tokenizers.Split(Regex(BETWEEN_WORDS), "removed")

    def __call__(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of words, and the bucket of every feature."""
        lowered = (text or "").encode().lower().decode()
        words = [word for word, _ in self.splitter.pre_tokenize_str(lowered)] if lowered else []
        joined = " ".join(words).encode()
        ends = (np.cumsum([len(word.encode()) + 1 for word in words], dtype=np.int64) - 1).tolist()
        starts = [0, *[end + 1 for end in ends[:-1]]]
        features = [crc32(joined[start:end]) for n in range(self.most_words) for start, end in zip(starts, ends[n:], strict=False)]
        return len(words), (np.array(features, dtype=np.uint32) % np.uint32(self.buckets)).astype(self.kind)


def _features(rows: DataFrame, hasher_args: tuple[int, int]) -> DataFrame:
    """``id, n_words, features`` for rows of ``id, text``."""

    def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = FeatureHasher(*hasher_args)
        for batch in batches:
            found = [hasher(text) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "n_words": [n for n, _ in found], "features": [x.tobytes() for _, x in found]})

    return rows.mapInPandas(hashed, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, features binary")


def _histogram(features: DataFrame, buckets: int) -> list[int]:
    """How many features each bucket holds; every task adds up its own rows first."""
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for some in batch["features"]:
                total += np.bincount(np.frombuffer(some, kind), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = dict(features.select("features").mapInPandas(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect())
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """For each bucket 1000 times the log of how much likelier the target is to fill it, rounded down.

    One is added to every bucket of both sides, so that none is empty.
    """
    s, t, n = sum(source), sum(target), len(source)
    return [int(np.floor(1000 * log((y + 1.0) * (s + n) / ((x + 1.0) * (t + n))))) for x, y in zip(source, target, strict=True)]


def importance_ranks(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    target: DataFrame,
    target_text_col: str,
    share_percent: int = 25,
    min_words: int = 20,
    most_words: int = 2,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """``id, n_words, n_features, weight, score, rank`` for every row of ``docs``.

    ``weight`` is the mean gain of a document's features (see
    ``bucket_gains``), rounded down, 0 without features. ``score`` adds noise
    that depends on ``seed`` and the id alone: taking the highest scores
    draws documents without replacement in proportion to ``exp(weight / 1000)``.
    ``rank`` numbers the ``share_percent`` percent of documents with at least
    ``min_words`` words that are drawn, from 1; it is null for all others.
    Ties go to the smaller id.

    Ranks need no single sorted list: rows are numbered among those of equal
    score, and the higher scores are counted. The noise spreads even equal
    texts, so a score holds at most about 0.04% of all rows, and there are a
    few ten thousand scores at most. Only one count for each bucket comes to
    the driver.

    Null and empty texts have no words. Rows with a null id are drawn like
    others and come first in ties. Repeated rows count each. Other columns
    are ignored; empty tables give empty results.
    """
    text = F.col(text_col).cast("string").alias("text")
    features = written(_features(docs.select(F.col(id_col).alias("id"), text), (most_words, buckets)), "features")
    wanted = _features(target.select(F.lit(0).alias("id"), F.col(target_text_col).cast("string").alias("text")), (most_words, buckets))
    gains = np.array(bucket_gains(_histogram(features, buckets), _histogram(wanted, buckets)), dtype=np.int64)
    kind = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def weighed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [gains[np.frombuffer(some, kind)] for some in batch.pop("features")]
            yield batch.assign(n_features=[len(x) for x in found], weight=[int(x.sum()) // max(1, len(x)) for x in found])

    weights = features.mapInPandas(weighed, f"id {features.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = written(weights.withColumn("score", F.col("weight") + noise).withColumn("eligible", F.col("n_words") >= min_words), "scores")

    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    scores = (
        scored.where("eligible").groupBy("eligible", "score").agg(F.count("*").alias("rows"))
        .withColumn("higher", F.coalesce(F.sum("rows").over(higher), F.lit(0)))
        .withColumn("drawn", F.floor(F.sum("rows").over(Window.partitionBy()) * share_percent / 100))
    )
    place = F.col("higher") + F.row_number().over(Window.partitionBy("eligible", "score").orderBy("id", "n_features", "weight"))
    ranked = scored.join(scores, ["eligible", "score"], "left").withColumn("rank", F.when(F.col("eligible"), place))
    rank = F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).cast("long").alias("rank")
    return ranked.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", rank)


def resampled(docs: DataFrame, id_col: str, ranks: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``importance_ranks`` has drawn, all columns kept; rows with a null id are left out."""
    drawn = ranks.where("rank IS NOT NULL").select(F.col(id_col).alias("_drawn_id")).distinct()
    return docs.join(drawn, docs[id_col] == drawn["_drawn_id"], "left_semi")
