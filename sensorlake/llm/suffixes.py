"""Removal of long byte strings that stand in more than one place, found with run-compressed suffix indexes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.rolling import bucket_count, document_places, joined_places, repeated_places, windows_hashed
from sensorlake.llm.storage import written

#: Equal windows agree on the byte string of this length that has the least hash among those in them.
GRAM = 64
#: Ends every text in an index; no UTF-8 text holds it.
END = b"\xff"
_SEGMENT_BYTES = 8 << 20
_PAIRS = 1 << 15


def _least_places(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every run of ``window`` hashes the place of the least one, the first of equals."""
    n = len(hashes) - window + 1
    values = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    padded = np.full(-(-len(values) // window) * window, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[window - 1 : window - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def segments(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start and key of the stretches in which all ``length``-byte windows share their least gram.

    Windows with equal bytes have equal keys, wherever they stand.
    """
    grams = windows_hashed(np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1), GRAM)
    if len(data) < length:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), grams[:0]
    least = _least_places(grams, length - GRAM + 1)
    first = np.flatnonzero(np.diff(least, prepend=-1))
    return first, np.append(first[1:], len(least)) - 1, grams[least[first]]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in lexicographic order, by doubling the length that is sorted."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    words = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i : i + n]
    order = np.argsort(words, kind="stable")
    new = np.append(True, words[order][1:] != words[order][:-1])
    rank = np.empty(n + 1, dtype=np.int64)
    rank[order], rank[n] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1, 0
    open_ = np.flatnonzero(~(new & np.append(new[1:], True)))  # places in the order that equal a neighbour so far
    length = 8
    while len(open_):
        some = order[open_]
        key = rank[some] * (n + 2) + rank[np.minimum(some + length, n)]
        by_key = np.argsort(key, kind="stable")
        some, key = some[by_key], key[by_key]
        order[open_] = some
        new = np.append(True, key[1:] != key[:-1])
        rank[some] = open_[np.maximum.accumulate(np.where(new, np.arange(len(some)), 0))] + 1
        open_ = open_[~(new & np.append(new[1:], True))]
        length *= 2
    return order


def _common(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, measured for a bounded number of pairs at a time."""
    padded = np.concatenate([text, np.zeros(64, dtype=np.uint8)])
    view = np.lib.stride_tricks.sliding_window_view(padded, 64)
    shared = np.zeros(len(a), dtype=np.int64)
    for start in range(0, len(a), _PAIRS):
        left = np.arange(start, min(start + _PAIRS, len(a)))
        while len(left):
            at_a, at_b = a[left] + shared[left], b[left] + shared[left]
            inside = np.maximum(at_a, at_b) < len(text)
            left, at_a, at_b = left[inside], at_a[inside], at_b[inside]
            differs = view[at_a] != view[at_b]
            some = differs.any(axis=1)
            shared[left] += np.where(some, differs.argmax(axis=1), 64)
            left = left[~some]
    return np.minimum(shared, len(text) - np.maximum(a, b))


def matching_statistics(text: np.ndarray) -> np.ndarray:
    """For every place of ``text`` the length of the longest string there that also starts elsewhere in it.

    The suffix order gives the Burrows-Wheeler transform. Inside one of its
    runs the match with the neighbouring suffix is one byte shorter than at the
    place before, so lengths are only measured at the ends of runs. From these
    samples the rest follow in one pass along the text.
    """
    order = suffix_order(text)
    before = text[order - 1]  # the transform; the first suffix wraps round to the last byte
    change = np.flatnonzero((before[1:] != before[:-1]) | (order[1:] == 0) | (order[:-1] == 0))
    shared = _common(text, order[change], order[change + 1])
    best = np.zeros(len(text), dtype=np.int64)
    for ends in (order[change], order[change + 1]):  # of each run, and starts of each next
        reach = np.zeros(len(text), dtype=np.int64)
        reach[ends] = ends + shared
        best = np.maximum(best, np.maximum.accumulate(reach) - np.arange(len(text)))
    return best


def repeated_starts(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each of several distinct texts, where strings of ``length`` bytes start that also start elsewhere in them."""
    statistics = matching_statistics(np.frombuffer(b"".join(text + END for text in texts), dtype=np.uint8))
    found, at = [], 0
    for text in texts:
        found.append(np.flatnonzero(statistics[at : at + max(0, len(text) - length + 1)] >= length))
        at += len(text) + 1
    return found


def _spans(starts: np.ndarray, length: int) -> np.ndarray:
    """Begin and end of the stretches that windows of ``length`` at sorted ``starts`` cover."""
    if not len(starts):
        return np.zeros((0, 2), dtype=np.int64)
    apart = np.flatnonzero(np.diff(starts) > length)
    return np.stack([starts[np.append(0, apart + 1)], starts[np.append(apart, len(starts) - 1)] + length], axis=1)


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``key, spans``: bytes covered by ``length``-byte strings that also start elsewhere. ``docs`` has ``key, text``.

    Texts are cut into segments in which all windows have one key; equal
    windows have equal keys. Only segments whose key occurs again are sent on,
    to the bucket of their key, each distinct one once from each batch. A
    bucket builds one index over its distinct segments.
    """
    buckets = 4 * bucket_count(docs, "text")

    def keys(batch: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for key, text in zip(batch["key"], batch["text"], strict=True):
            first, _, hashes = segments((text or "").encode(), length)
            yield key, first, hashes

    def send(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[int, bytes], set[tuple[int, int]]] = {}
        size = 0

        def flush() -> pd.DataFrame:
            places = [np.array(sorted(x), dtype="<i8").tobytes() for x in held.values()]
            gram = np.array([gram for gram, _ in held], dtype=np.uint64)
            return pd.DataFrame(
                {"bucket": (gram % np.uint64(buckets)).astype("int32"), "gram": gram.astype("int64"), "segment": [x for _, x in held], "places": places}
            )

        for batch in batches:
            for key, text, found in zip(batch["key"], batch["text"], batch["found"], strict=True):
                data = text.encode()
                wanted = document_places(found)[0]
                for first, last, gram in zip(*(x.tolist() for x in segments(data, length)), strict=True):
                    at = np.searchsorted(wanted, first)
                    if at < len(wanted) and wanted[at] == first:
                        segment = data[first : last + length]
                        held.setdefault((gram, segment), set()).add((key, first))
                        size += len(segment)
                if size >= _SEGMENT_BYTES:
                    yield flush()
                    held, size = {}, 0
        if held:
            yield flush()

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        texts: dict[int, dict[bytes, set[tuple[int, int]]]] = {}
        for gram, segment, places in zip(group["gram"], group["segment"], group["places"], strict=True):
            own = texts.setdefault(gram, {}).setdefault(segment, set())
            own.update(map(tuple, np.frombuffer(places, dtype="<i8").reshape(-1, 2).tolist()))
        mixed = [segment for same in texts.values() if len(same) > 1 for segment in same]
        starts = dict(zip(mixed, repeated_starts(mixed, length), strict=True)) if mixed else {}
        found: dict[int, list[np.ndarray]] = {}
        for same in texts.values():
            for segment, places in same.items():
                own = np.arange(len(segment) - length + 1) if len(places) > 1 else starts.get(segment, np.zeros(0, dtype=np.int64))
                spans = _spans(own, length)
                for key, first in places if len(spans) else ():
                    found.setdefault(key, []).append(spans + first)
        return pd.DataFrame({"key": list(found), "spans": [np.concatenate(x).astype("<i8").tobytes() for x in found.values()]})

    shared = written(joined_places(repeated_places(docs, keys, buckets, exact=False).select("key", "places")), "shared-segments")
    sent = docs.join(shared, "key").mapInPandas(send, "bucket int, gram long, segment binary, places binary")
    found = sent.groupBy("bucket").applyInPandas(compare, "key long, spans binary")
    return found.groupBy("key").agg(F.collect_list("spans").alias("spans"))


def remove_repeated_strings(docs: DataFrame, id_col: str, text_col: str, length: int = 400) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept`` for every row: its UTF-8 bytes without long repeats.

    A byte goes when a string of ``length`` bytes that covers it also starts
    anywhere else, in the same text or another, overlaps included. All copies
    go, the first one too. ``kept`` is binary, since a cut can fall inside a
    character; ``n_spans`` counts the stretches removed.

    Null and empty texts have no bytes. Rows equal in id and text are the
    same document, so they don't count as repeats of each other. Null ids are
    kept; other columns are ignored.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(id_col, text, F.lit(1)).alias("key"))
    found = written(repeated_spans(rows.select("key", "text"), length), "repeated-strings")

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, found in zip(batch["text"], batch["spans"], strict=True):
                data, at, pieces = (text or "").encode(), 0, []
                spans = [] if found is None else sorted(np.concatenate([np.frombuffer(x, "<i8").reshape(-1, 2) for x in found]).tolist())
                merged: list[list[int]] = []
                for start, end in spans:
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                for start, end in merged:
                    pieces.append(data[at:start])
                    at = end
                kept = b"".join([*pieces, data[at:]])
                out.append((len(data), len(data) - len(kept), len(merged), kept))
            columns = ["n_bytes", "n_removed", "n_spans", "kept"]
            yield pd.concat([batch[["id"]].reset_index(drop=True), pd.DataFrame(out, columns=columns)], axis=1)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.join(found, "key", "left").select("id", "text", "spans").mapInPandas(
        cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    ).withColumnRenamed("id", id_col)
