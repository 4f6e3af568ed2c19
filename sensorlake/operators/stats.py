"""Aggregates over readings.

All aggregates here are algebraic (count, sum, mean, variance, min, max), so
Spark computes partial results before the shuffle and a hot resource or
capability never sends its rows to one task: each map task ships one partial
row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.values import as_column, numeric_value


def mean_value(readings: DataFrame, by: Sequence[str] = (), value: str | Column = "value") -> DataFrame:
    """Mean of the numeric value, skipping NULLs; one row, or one per group of ``by``.

    Without ``by`` the mean is global over all capabilities and resources and
    is NULL when no value is numeric.
    """
    mean = F.avg(numeric_value(value)).alias("mean_value")
    if by:
        return readings.groupBy(*by).agg(mean)
    return readings.agg(mean)


def describe(values: Column, names: Sequence[str] = ("n", "mean", "stddev", "min", "max")) -> list[Column]:
    """Count of non-NULL values, mean, sample standard deviation, minimum and maximum.

    The standard deviation is NULL below two values; all but the count are
    NULL without values.
    """
    n, mean, stddev, lo, hi = names
    return [
        F.count(values).alias(n),
        F.avg(values).alias(mean),
        F.stddev_samp(values).alias(stddev),
        F.min(values).alias(lo),
        F.max(values).alias(hi),
    ]


def describe_values(readings: DataFrame, by: Sequence[str] = ("capability",)) -> DataFrame:
    """Per group: n, mean, stddev, min, max of the numeric reading values."""
    return readings.groupBy(*by).agg(*describe(numeric_value("value")))


def describe_column(df: DataFrame, column: str | Column) -> DataFrame:
    """One row: count, mean, stddev, min and max of a numeric column, values as stored."""
    return df.agg(*describe(as_column(column), ("count", "mean", "stddev", "min", "max")))


def capability_counts(readings: DataFrame, min_rows: int = 0) -> DataFrame:
    """Per capability text: rows, numeric rows and mean value, for groups of at least ``min_rows``."""
    numeric = numeric_value("value")
    counts = readings.groupBy("capability").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(numeric).alias("n_numeric"),
        F.avg(numeric).alias("mean_value"),
    )
    return counts.where(F.col("n") >= F.lit(min_rows)) if min_rows else counts


def distinct_resources(readings: DataFrame, by: str = "capability", approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Per group: readings and distinct non-NULL uuids.

    The exact form counts distinct (group, uuid) pairs in two aggregation
    steps, both with partial aggregation. The approximate form keeps one
    HyperLogLog++ sketch per group and is exact for small counts.
    """
    if approximate:
        return readings.groupBy(by).agg(F.approx_count_distinct("uuid", rsd).alias("approx_resources"))
    return readings.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_distinct("uuid").alias("n_resources")
    )


def value_quantiles(readings: DataFrame, by: str = "capability", accuracy: int = 10_000) -> DataFrame:
    """Per group with numeric values: their count and approximate median and 95th percentile.

    ``percentile_approx`` merges mergeable quantile sketches, so no group is
    sorted whole in one task; the rank error is at most 1/accuracy.
    """
    numeric = readings.select(by, numeric_value("value").alias("v")).where(F.col("v").isNotNull())
    quantiles = F.percentile_approx("v", [0.5, 0.95], accuracy)
    return (
        numeric.groupBy(by)
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("_q"))
        .select(by, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def rollup_means(readings: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Counts and mean values for every prefix of ``levels``, with subtotals and a grand total.

    ``level`` is the number of trailing columns rolled up (0 for the full
    grouping, ``len(levels)`` for the grand total), so a NULL in the data can
    be told from a subtotal.
    """
    numeric = numeric_value("value")
    level = sum((F.grouping(c) for c in levels[1:]), F.grouping(levels[0])).cast("int")
    rolled = readings.rollup(*levels).agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("n"),
        F.avg(numeric).alias("mean_value"),
    )
    return rolled.select(*levels, "level", "n", "mean_value")
