"""Hashes of every window of a sequence, and where in a corpus equal windows stand."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An odd factor has an inverse modulo 2**64, so a window's hash can be cut out of a running sum.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
#: Windows that a task gathers before it sends them on.
AT_ONCE = 1 << 21
#: Text for each group of windows that is compared in one task.
BYTES_PER_BUCKET = 32 << 20
PLACES = "key long, places binary, hashes binary"


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n, factor, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def spans_hashed(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair; equal spans have equal hashes wherever they stand."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(FACTOR, len(values)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(values) + 1)[starts])


def windows_hashed(values: np.ndarray, size: int) -> np.ndarray:
    """The hash of every window of ``size`` neighbouring values."""
    starts = np.arange(max(0, len(values) - size + 1))
    return spans_hashed(values, starts, starts + size)


def _packed(keys: np.ndarray, lengths: np.ndarray, places: np.ndarray, hashes: np.ndarray, bits: int, kind: str, task: int) -> Iterator[dict]:
    """Rows of places by bucket, one place for each hash; places of hashes found twice here go in a row of their own."""
    docs = np.repeat(np.arange(len(keys)), lengths)
    order = np.argsort(hashes)
    first = np.ones(len(order), dtype=bool)
    first[1:] = hashes[order][1:] != hashes[order][:-1]
    alone = first.copy()
    alone[:-1] &= first[1:]

    def row(bucket: int, some: np.ndarray) -> dict:
        new = np.flatnonzero(np.diff(docs[some], prepend=-1))
        return {
            "bucket": bucket,
            "keys": keys[docs[some[new]]].tobytes(),
            "lengths": np.diff(new, append=len(some)).astype("<i4").tobytes(),
            # Byte by byte, because most high bytes are zero and compress to nothing.
            "places": np.ascontiguousarray(places[some].astype("<i4").view(np.uint8).reshape(-1, 4).T).tobytes(),
            "hashes": hashes[some].astype(kind).tobytes(),
        }

    if not alone.all():
        yield row(-1 - task, np.sort(order[~alone]))
    sent = np.sort(order[first])
    buckets = (hashes[sent] >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(sent), dtype=np.int64)
    by_bucket = np.argsort(buckets, kind="stable")
    for some in np.split(sent[by_bucket], np.flatnonzero(np.diff(buckets[by_bucket])) + 1):
        if len(some):
            yield row(int(hashes[some[0]] >> np.uint64(64 - bits)) if bits else 0, some)


def _unpacked(group: pd.DataFrame, kind: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = np.concatenate([np.repeat(np.frombuffer(k, "<i8"), np.frombuffer(n, "<i4")) for k, n in zip(group["keys"], group["lengths"], strict=True)])
    places = np.concatenate([np.frombuffer(p, np.uint8).reshape(4, -1).T for p in group["places"]])
    return keys, np.ascontiguousarray(places).view("<i4").ravel(), np.concatenate([np.frombuffer(h, kind) for h in group["hashes"]])


def _by_document(keys: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> pd.DataFrame:
    order = np.lexsort((places, keys))
    keys, places, hashes = keys[order], places[order], hashes[order]
    cuts = np.flatnonzero(np.diff(keys)) + 1
    starts, ends = [0, *cuts] if len(keys) else [], [*cuts, len(keys)] if len(keys) else []
    return pd.DataFrame(
        {
            "key": keys[starts] if len(keys) else keys,
            "places": [places[a:b].tobytes() for a, b in zip(starts, ends, strict=True)],
            "hashes": [hashes[a:b].tobytes() for a, b in zip(starts, ends, strict=True)],
        }
    )


def repeated_places(
    rows: DataFrame, windows: Callable[[pd.DataFrame], Iterator[tuple[int, np.ndarray, np.ndarray]]], buckets: int, exact: bool
) -> DataFrame:
    """``key, places, hashes`` of all windows that stand in more than one place of the corpus.

    ``windows`` turns a batch of ``rows`` into ``(key, places, hashes)`` of
    one document at a time. Equal hashes meet in one bucket. What a task finds
    more than once itself it reports as repeated at once, and sends only one
    place of it to the bucket. So a window that a third of all documents hold
    reaches its bucket once for each batch, not once for each document. The
    same place of a document given twice counts once. A document may get
    several rows, with its ``places`` as 32-bit integers.

    With ``exact`` all 64 bits of a hash are compared. Otherwise it is the
    bucket's number and 32 bits more: enough to pick candidates for a later
    comparison, at half the volume. ``hashes`` holds what was compared.
    """
    kind = "<u8" if exact else "<u4"
    bits = max(0, (buckets - 1).bit_length())

    def gather(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        size = 0

        def flush() -> pd.DataFrame:
            places, hashes = (np.concatenate(x) for x in zip(*held.values(), strict=True))
            keys = np.array(list(held), dtype="<i8")
            return pd.DataFrame(_packed(keys, np.array([len(x) for x, _ in held.values()]), places, hashes, bits, kind, task))

        for batch in batches:
            for key, places, hashes in windows(batch):
                if len(places) and key not in held:
                    held[key] = places, hashes
                    size += len(places)
                if size >= AT_ONCE:
                    yield flush()
                    held, size = {}, 0
        if held:
            yield flush()

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        keys, places, hashes = _unpacked(group, kind)
        if group["bucket"].iloc[0] >= 0:
            order = np.argsort(hashes, kind="stable")
            keys, places, hashes = keys[order], places[order], hashes[order]
            start = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            run = np.repeat(np.arange(len(start)), np.diff(start, append=len(hashes)))
            differs = (keys != keys[start][run]) | (places != places[start][run])
            repeated = np.bincount(run[differs], minlength=len(start))[run] > 0
            keys, places, hashes = keys[repeated], places[repeated], hashes[repeated]
        return _by_document(keys, places, hashes)

    packed = rows.mapInPandas(gather, "bucket int, keys binary, lengths binary, places binary, hashes binary")
    return packed.groupBy("bucket").applyInPandas(compare, PLACES)


def joined_places(found: DataFrame) -> DataFrame:
    """One row for each document: its key and a list of all it has in ``found``."""
    return found.groupBy("key").agg(F.collect_list(F.struct(*[c for c in found.columns if c != "key"])).alias("found"))


def document_places(found: Iterable) -> tuple[np.ndarray, np.ndarray]:
    """The distinct places of one document in order, and where in ``found`` each was first."""
    return np.unique(np.concatenate([np.frombuffer(x["places"], "<i4") for x in found]), return_index=True)


def bucket_count(docs: DataFrame, text_col: str) -> int:
    """Buckets for ``repeated_places``, in proportion to the corpus."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(64, -(-size // BYTES_PER_BUCKET))


def covered(starts: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which of ``size`` elements lie in a window that starts at one of ``starts``."""
    edges = np.zeros(size + 1, dtype=np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + window, size), -1)
    return np.cumsum(edges[:-1]) > 0
