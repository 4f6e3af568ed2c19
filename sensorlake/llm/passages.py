"""Removal of word passages that stand in more than one place, found through windows of half their length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.rolling import (
    bucket_count,
    covered,
    document_places,
    joined_places,
    repeated_places,
    spans_hashed,
    windows_hashed,
)
from sensorlake.llm.storage import written

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: A fixed random value for each byte, so that word hashes differ in all bits.
_BYTE_VALUES = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_AT_ONCE = 1 << 22


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word of ``text``; words are what ASCII white space separates."""
    data, found, start = np.frombuffer((text or "").encode(), dtype=np.uint8), [np.zeros(0, dtype=np.uint64)], 0
    while start < len(data):
        end = min(start + _AT_ONCE, len(data))
        while end < len(data) and not _SPACE[data[end]]:  # no word is cut in two
            end += 1
        part = data[start:end]
        edges = np.flatnonzero(np.diff(~_SPACE[part], prepend=False, append=False))
        found.append(spans_hashed(_BYTE_VALUES[part], edges[::2], edges[1::2]))
        start = end
    return np.concatenate(found)


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``key, found``: where windows of ``window`` words start that also start elsewhere. ``docs`` has ``key, text``.

    All windows of half that length, rounded up, are compared with each other
    first, by short hashes. A full window can only be repeated if it starts
    and ends with one of those found elsewhere. Only such windows are hashed
    as a whole, in all 64 bits, and compared again: that decides.
    """
    block = (window + 1) // 2
    buckets = bucket_count(docs, "text")

    def probes(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for key, text in zip(batch["key"], batch["text"], strict=True):
            words = word_hashes(text)
            if len(words) >= window:
                hashes = windows_hashed(words, block)
                yield key, np.arange(len(hashes)), hashes

    def grown(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for key, text, found in zip(batch["key"], batch["text"], batch["found"], strict=True):
            places = document_places(found)[0]
            starts = np.intersect1d(places, places - (window - block), assume_unique=True)
            yield key, starts, spans_hashed(word_hashes(text), starts, starts + window)

    halves = repeated_places(docs, probes, buckets, exact=False).select("key", "places")
    anchored = written(joined_places(halves), "anchored-passages")
    return joined_places(repeated_places(docs.join(anchored, "key"), grown, buckets, exact=True).select("key", "places"))


def remove_repeated_passages(docs: DataFrame, id_col: str, text_col: str, window: int = 35) -> DataFrame:
    """``id, n_words, n_removed, kept`` for every row: its words without those in repeated passages.

    A word goes when a window of ``window`` words that covers it also starts
    anywhere else, in the same text or another. All copies go, the first one
    too. Words are taken unchanged between ASCII white space; ``kept`` joins
    them by single blanks. Windows are judged on the texts as given.

    Null and empty texts have no words. Rows equal in id and text are the
    same document, so they don't count as repeats of each other. Null ids are
    kept; other columns are ignored.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(id_col, text, F.lit(1)).alias("key"))
    found = written(repeated_windows(rows.select("key", "text"), window), "repeated-passages")

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, found in zip(batch["text"], batch["found"], strict=True):
                words = (text or "").encode().split()
                if found is None:
                    out.append((len(words), 0, b" ".join(words).decode()))
                    continue
                gone = covered(document_places(found)[0], window, len(words))
                kept = [words[i] for i in np.flatnonzero(~gone)]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.concat([batch[["id"]].reset_index(drop=True), pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])], axis=1)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.join(found, "key", "left").select("id", "text", "found").mapInPandas(
        cut, f"id {kind}, n_words long, n_removed long, kept string"
    ).withColumnRenamed("id", id_col)
