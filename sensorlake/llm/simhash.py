"""Near-duplicate texts by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import components
from sensorlake.llm.storage import written

HASH_SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLACES = np.arange(8) * 256
_AT_ONCE = 1 << 16


def _shingles(text: str, size: int) -> list[bytes]:
    words = text.encode().lower().split()  # on bytes: A-Z only, and ASCII white space only
    if len(words) <= size:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(size)))))


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer; 0 without words."""
    from xxhash import xxh64_intdigest

    shingles = _shingles(text or "", shingle_words)
    set_bits = np.zeros(64, dtype=np.int64)
    for start in range(0, len(shingles), _AT_ONCE):
        some = shingles[start : start + _AT_ONCE]
        hashes = np.fromiter((xxh64_intdigest(x, HASH_SEED) for x in some), dtype="<u8", count=len(some))
        counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACES).ravel(), minlength=2048)
        set_bits += (counts.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(set_bits * 2 > len(shingles), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, text_col: str, shingle_words: int, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of ``text_col`` as the long column ``name``."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.withColumn(name, fingerprints(F.col(text_col)))


def close_fingerprints(prints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints that differ in 1 to ``max_bits`` bits (at most 3).

    Two fingerprints with at most three differing bits differ in at most one
    bit in one of their halves. Each half is therefore a table key, probed
    with itself and with every value one bit away; full distances are checked
    on the hits. Of two values one bit apart only the one with the clear bit
    probes, so no pair is sought from both sides.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two half-width tables with one-bit probes find distances of 0 to 3 bits")
    distinct = prints.select(F.col(column).alias("print")).where("print IS NOT NULL").distinct()
    halves = distinct.selectExpr(
        "print", "inline(array(struct(0 AS half, print & 4294967295 AS value), struct(1 AS half, shiftrightunsigned(print, 32) AS value)))"
    )
    probes = halves.selectExpr(
        "print AS a",
        "half",
        "explode(concat(array(value), transform(filter(sequence(0, 31), i -> value & shiftleft(1L, i) = 0),"
        " i -> value | shiftleft(1L, i)))) AS value",
        "value AS own",
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    once = (F.col("value") != F.col("own")) | (F.col("a") < F.col("b"))
    return (
        probes.join(halves.withColumnRenamed("print", "b"), ["half", "value"])
        .where(near & once & (F.col("a") != F.col("b")))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )


def near_duplicate_groups(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``id, fingerprint (long), component_id`` for every row of ``docs``.

    Texts link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links reach. Links are sought
    between distinct fingerprints only, so copies, however many, cost one
    fingerprint. Texts without words, nulls among them, share fingerprint 0.
    Repeated rows are kept. A null id never names a component unless all ids
    of the component are null. An empty table gives an empty result. Other
    columns are ignored.
    """
    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = written(with_fingerprints(ids, "text", shingle_words).drop("text"), "fingerprints")
    firsts = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    linked = components(close_fingerprints(firsts, "fingerprint", max_bits), "a", "b")
    members = firsts.join(linked, firsts.fingerprint == linked.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = members.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``docs`` with only the smallest id of each group of near duplicates; all columns are kept.

    Rows that repeat an id stay or go together.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits).withColumnRenamed(id_col, "id")
    others = written(groups.where("NOT id <=> component_id").select("id").distinct(), "near-duplicates")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"))
    return rows.join(others, F.col("own_id").eqNullSafe(F.col("id")), "left_anti").select("row.*")
