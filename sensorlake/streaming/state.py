"""Stateful streaming operators: running aggregates, keyed upserts, windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.values import numeric_value
from sensorlake.operators.timeseries import latest_per_key


def running_mean(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Running mean (and count per group) of the numeric value of everything seen so far.

    The state is one sum and one count per group. Run it in complete mode
    (a live table or snapshots); a late or repeated reading always counts.
    """
    numeric = numeric_value("value")
    if by:
        return readings.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg(numeric).alias("mean_value"))
    return readings.agg(F.avg(numeric).alias("mean_value"))


def latest_state(rows: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Per key, the row greatest by the ``order`` columns, with ``order`` and ``carry`` columns.

    On a stream this is a stateful aggregation: the state store keeps the
    current row per key and, in update mode, each micro-batch emits only the
    keys it changed. Taking the maximum is order-independent, so an older
    reading arriving late leaves a newer row unchanged.
    """
    return latest_per_key(rows, keys, order, [*order, *carry])


def windowed_counts(
    readings: DataFrame,
    time_col: str,
    size: str,
    delay: str,
    by: Sequence[str] = ("capability",),
    slide: str | None = None,
) -> DataFrame:
    """Streaming count and mean value per group and event-time window, with a watermark.

    Readings older than the watermark (the latest reading time seen minus
    ``delay``) are dropped, and the state of windows behind it is released,
    so state stays bounded on an endless stream. Readings without a time are
    ignored.
    """
    window: Column = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (
        readings.where(F.col(time_col).isNotNull())
        .withWatermark(time_col, delay)
        .groupBy(*by, window.alias("_w"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(numeric_value("value")).alias("mean_value"))
        .select(*by, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "n", "mean_value")
    )
