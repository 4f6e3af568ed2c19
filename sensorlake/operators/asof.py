"""As-of join: each row with the latest earlier row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.values import MICROS_PER_SECOND


def asof_join(
    rows: DataFrame, others: DataFrame, key: str, time_col: str, tie_col: str, within_seconds: int, chunk_seconds: int = 300, name: str = "match"
) -> DataFrame:
    """``rows`` with ``name``: the latest row of ``others`` with the same ``key`` at or before ``time_col``.

    It lies at most ``within_seconds`` back; at equal times the greatest
    ``tie_col`` wins. Rows without such a match, a key or a time are left
    out. Both tables have columns called ``key`` and ``time_col``; ``name``
    is a struct of all columns of ``others``.

    Both sides are merged in time order inside (key, chunk) groups, so a key
    with very many rows spreads over many tasks. What was latest before a
    chunk is carried into it from one row for each earlier chunk of the key.
    """
    time = F.unix_micros(time_col)
    chunk = F.floor(time / (chunk_seconds * MICROS_PER_SECOND)).alias("_chunk")
    found = F.struct(time.alias("t"), F.col(tie_col).alias("tie"), F.struct("*").alias("row")).alias("_match")
    usable = F.col(key).isNotNull() & F.col(time_col).isNotNull()
    right = others.where(usable).select(F.col(key).alias("_key"), chunk, time.alias("_t"), found)
    left = rows.where(usable).select(F.col(key).alias("_key"), chunk, time.alias("_t"), F.struct("*").alias("_row"))

    # Every chunk with rows on either side, with its own latest match; a running maximum then gives the latest before it.
    chunks = (
        right.select("_key", "_chunk", "_match")
        .unionByName(left.select("_key", "_chunk").distinct(), allowMissingColumns=True)
        .groupBy("_key", "_chunk")
        .agg(F.max("_match").alias("_match"))
    )
    earlier = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.withColumn("_match", F.max("_match").over(earlier)).where(F.col("_match").isNotNull())
    merged = (
        left.unionByName(right, allowMissingColumns=True)
        .unionByName(carried.withColumn("_t", F.col("_match.t")), allowMissingColumns=True)
    )
    up_to = Window.partitionBy("_key", "_chunk").orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    matched = merged.withColumn("_match", F.max("_match").over(up_to)).where(F.col("_row").isNotNull())
    recent = matched.where(F.col("_t") - F.col("_match.t") <= within_seconds * MICROS_PER_SECOND)
    return recent.select("_row.*", F.col("_match.row").alias(name))
