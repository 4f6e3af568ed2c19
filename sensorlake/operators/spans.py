"""Spans: what a series covers, as few long stretches instead of single points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Points of one key are first joined inside chunks of this many times the reach, so a key with very many points spreads over many tasks.
CHUNK = 1 << 16


def merge_spans(spans: DataFrame, keys: Sequence[str], reach: int) -> DataFrame:
    """``*keys, first, last`` with spans of equal keys joined that overlap or lie at most ``reach`` apart."""
    series = Window.partitionBy(*keys).orderBy("first", "last")
    before = F.max("last").over(series.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("first") - before > reach, F.lit(True)).cast("int")
    numbered = spans.withColumn("_new", new).withColumn("_span", F.sum("_new").over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_span")


def spans_of(points: DataFrame, keys: Sequence[str], at: Column, reach: int) -> DataFrame:
    """``*keys, first, last``: the whole numbers ``at`` as spans in which no step is longer than ``reach``.

    Points without ``at`` are ignored. A null key is a key of its own.
    """
    numbered = points.select(*keys, at.alias("_at")).where(F.col("_at").isNotNull())
    # Points in one cell are never more than reach apart, so their first and last say all.
    cells = numbered.groupBy(*keys, F.floor(F.col("_at") / reach).alias("_cell")).agg(F.min("_at").alias("first"), F.max("_at").alias("last"))
    chunks = cells.withColumn("_chunk", F.floor(F.col("_cell") / CHUNK)).drop("_cell")
    return merge_spans(merge_spans(chunks, [*keys, "_chunk"], reach).drop("_chunk"), keys, reach)


def outside_spans(rows: DataFrame, spans: DataFrame, keys: Sequence[str], at: str) -> DataFrame:
    """``rows`` whose ``at`` lies in no span of their keys.

    Spans are cut at chunk borders and joined on keys and chunk, so a row
    meets the few spans near it, however many its key has.
    """
    chunk = F.explode(F.sequence(F.floor(F.col("first") / CHUNK), F.floor(F.col("last") / CHUNK)))
    near = spans.withColumn("_chunk", chunk).groupBy(*keys, "_chunk").agg(F.collect_list(F.struct("first", "last")).alias("_spans"))
    joined = rows.withColumn("_chunk", F.floor(F.col(at) / CHUNK)).join(near, [*keys, "_chunk"], "left")
    inside = F.exists("_spans", lambda span: F.col(at).between(span["first"], span["last"]))
    return joined.where(~F.coalesce(inside, F.lit(False))).select(*rows.columns)


def gaps_between(spans: DataFrame, key: str, reach: int) -> DataFrame:
    """``key, gap_from, gap_to`` of every gap between a key's spans, and of the one after its last span.

    The latter has no ``gap_to`` and counts once it is longer than ``reach``,
    measured up to the largest ``last`` of all spans.
    """
    end = spans.agg(F.max("last")).scalar()
    following = F.lead("first").over(Window.partitionBy(key).orderBy("first"))
    ends = spans.select(key, F.col("last").alias("gap_from"), following.alias("gap_to"), end.alias("_end"))
    return ends.where(F.col("gap_to").isNotNull() | (F.col("_end") - F.col("gap_from") > reach)).drop("_end")
