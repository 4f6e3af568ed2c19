"""Shards of near-equal size that never split a group of equal texts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlake.llm.storage import written


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where to cut ``sizes`` into ``shards`` runs so that the largest run is as small as possible.

    Returns the first index of every run but the first. The smallest capacity
    that a greedy fill can keep is found by binary search. Within that
    capacity each cut then goes as near to its even share as it can.
    """
    ends = [0, *accumulate(sizes)]
    total = ends[-1]

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
        return at == len(sizes)

    low, high = max([-(-total // shards), *sizes]), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)

    earliest = [len(sizes)]  # earliest[k]: first index from which k shards can hold the rest
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - low))
    cuts, at = [], 0
    for k in range(1, shards):
        share = total * k / shards
        near = bisect_left(ends, share)
        if near and share - ends[near - 1] < ends[min(near, len(sizes))] - share:
            near -= 1
        furthest = bisect_right(ends, ends[at] + low) - 1
        at = min(max(near, earliest[shards - k], at), furthest)
        cuts.append(at)
    return cuts


def assign_shards(
    docs: DataFrame, id_col: str, text_col: str, shards: int, overhead: int = 8, units: int = 65536, block_rows: int = 20000
) -> DataFrame:
    """``id, size, text_crc32, shard, slot`` for every row; the largest shard is as small as the groups allow.

    A row's size is the UTF-8 length of its text plus ``overhead``. Rows with
    equal texts form an atomic group. Groups are ordered by the hash of their
    text and summed into at most ``units`` ordered units that hold whole
    groups, so the search for the cuts works on a bounded list whatever the
    number of rows. ``slot`` numbers the rows of a shard from 0 without gaps:
    rows are numbered inside blocks of about ``block_rows`` rows dealt by
    their id, and blocks are offset by the rows before them.

    A null text counts as empty. Null ids and repeated rows are kept, each
    with its own slot. An empty table gives an empty result. Other columns
    are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = written(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(units)).cast("int").alias("unit"),
        ),
        "shard-rows",
    )
    sums = sorted(rows.groupBy("unit").agg(F.sum("size"), F.count("*")).collect())
    cuts = minimax_cuts([size for _, size, _ in sums], shards) if sums else []
    starts = [sums[cut][0] if cut < len(sums) else units for cut in cuts]
    counts = [0] * shards
    for unit, _, count in sums:
        counts[bisect_right(starts, unit)] += count

    shard: Column = F.lit(0)
    for start in starts:
        shard = shard + (F.col("unit") >= start).cast("int")
    blocks = F.array(*[F.lit(max(1, -(-count // block_rows))) for count in counts])
    placed = rows.withColumn("shard", shard).withColumn(
        "block", F.pmod(F.xxhash64("id", "text_crc32"), F.element_at(blocks, F.col("shard") + 1)).cast("int")
    )
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "block")
        .agg(F.count("*").alias("rows"))
        .select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    )
    order = Window.partitionBy("shard", "block").orderBy("id", "text_crc32", "size")
    return placed.join(offsets, ["shard", "block"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.row_number().over(order) - 1).alias("slot")
    )
