"""Reading-time operators: latest values, moving means, sessions, windows, tracks.

One resource may send a large share of all readings, so nothing here
partitions a window by resource alone:

* latest values and hourly means are aggregates with partial aggregation;
* moving means partition by (resource, capability, hour) and add the rows of
  the previous hour, so a task holds at most two hours of one series, and
  running sums keep the work linear in its rows;
* sessions are cut inside (resource, five-minute) chunks first and the fragments,
  whose number grows with the covered time span rather than with the rows,
  are then stitched per resource;
* per-series windows over hourly aggregates hold at most one row per hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.values import (
    MICROS_PER_SECOND,
    numeric_value,
    reading_time,
    utc_day,
    utc_hour,
)


def with_reading_time(readings: DataFrame, source: str = "timestamp", name: str = "reading_time") -> DataFrame:
    """Readings with their parsed reading time added (NULL when the text is not a date-time)."""
    return readings.withColumn(name, reading_time(source))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], carry: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order``, with the ``carry`` columns.

    Implemented as ``max`` over a struct, an aggregate that Spark combines
    map-side, so a hot key costs one partial row per task. Struct ordering
    compares field by field; give ``order`` expressions without NULLs (for
    example ``col.isNotNull()`` before ``coalesce(col, ...)``) when NULL must
    lose a tie. Rows equal on every ordered field resolve to the greater
    carried values.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in order]
    ordered = [f.alias(f"_o{i}") for i, f in enumerate(fields)]
    best = F.max(F.struct(*ordered, *[F.col(c) for c in carry])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in carry])


def moving_mean(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_seconds: int = 3_600,
    name: str = "avg_1h",
) -> DataFrame:
    """For each row at time t: mean of ``value_col`` over rows of the same keys in [t - window, t].

    Both ends are included, as are rows tied at t and repeated rows. Time is
    cut into buckets one window long, and each row also enters the next
    bucket at its time plus one window, both copies from one scan. The window
    of t is then the bucket's own rows up to t and the moved rows from t on,
    so two running sums give it. Their cost grows with the rows of a series,
    not with the rows in a window.
    """
    width = window_seconds * MICROS_PER_SECOND
    copies = (
        df.withColumn("_moved", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("_t", F.unix_micros(F.col(time_col)) + F.when(F.col("_moved"), width).otherwise(0))
        .withColumn("_bucket", F.floor(F.col("_t") / width))
    )
    bucket = Window.partitionBy(*keys, "_bucket")
    up_to = bucket.orderBy("_t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    from_on = bucket.orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own, moved = F.when(~F.col("_moved"), F.col(value_col)), F.when(F.col("_moved"), F.col(value_col))
    total = F.coalesce(F.sum(own).over(up_to), F.lit(0)) + F.coalesce(F.sum(moved).over(from_on), F.lit(0))
    return (
        copies.withColumn(name, F.try_divide(total, F.count(own).over(up_to) + F.count(moved).over(from_on)))
        .where(~F.col("_moved"))
        .drop("_t", "_bucket", "_moved")
    )


def activity_sessions(
    df: DataFrame,
    key: str,
    time_col: str,
    gap_seconds: int = 1_800,
    chunk_seconds: int = 300,
) -> DataFrame:
    """Sessions per key: runs of times where no gap between neighbours exceeds ``gap_seconds``.

    Returns key, session_start, session_end and n (rows, repeats counted).
    Equal times never split a session. Times are first cut into sessions
    inside (key, chunk) groups of ``chunk_seconds``, which bounds a hot
    key's task by its rows per chunk; the fragments, at most a few per
    chunk, are then stitched per key. Any chunk size gives the same result.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    chunk = chunk_seconds * MICROS_PER_SECOND
    # One shuffle by (key, chunk) serves both the collapse of equal times and
    # the in-chunk window: that partitioning also clusters (key, chunk, time).
    points = (
        df.select(key, F.unix_micros(F.col(time_col)).alias("_t"))
        .withColumn("_chunk", F.floor(F.col("_t") / chunk))
        .repartition(key, "_chunk")
        .groupBy(key, "_chunk", "_t")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("_t")
    fragments = (
        points.withColumn("_prev", F.lag("_t").over(in_chunk))
        .withColumn("_cut", (F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap)).cast("int"))
        .withColumn("_frag", F.sum("_cut").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(key, "_chunk", "_frag")
        .agg(F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.sum("_n").alias("_n"))
    )
    across = Window.partitionBy(key).orderBy("_start")
    return (
        fragments.withColumn("_prev_end", F.lag("_end").over(across))
        .withColumn(
            "_cut", (F.col("_prev_end").isNull() | (F.col("_start") - F.col("_prev_end") > gap)).cast("int")
        )
        .withColumn("_session", F.sum("_cut").over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(key, "_session")
        .agg(
            F.timestamp_micros(F.min("_start")).alias("session_start"),
            F.timestamp_micros(F.max("_end")).alias("session_end"),
            F.sum("_n").cast("bigint").alias("n"),
        )
        .drop("_session")
    )


def hourly_change(df: DataFrame, keys: Sequence[str], time_col: str, value_col: str) -> DataFrame:
    """Hourly mean per series, with the previous active hour, its mean and the change.

    Means are aggregated first, so the per-series window sees one row per
    active hour.
    """
    hourly = df.groupBy(*keys, utc_hour(time_col).alias("hour")).agg(F.avg(value_col).alias("mean_value"))
    series = Window.partitionBy(*keys).orderBy("hour")
    return (
        hourly.withColumn("prev_hour", F.lag("hour").over(series))
        .withColumn("prev_mean", F.lag("mean_value").over(series))
        .withColumn("change", F.col("mean_value") - F.col("prev_mean"))
    )


def window_means(
    readings: DataFrame,
    time_col: str,
    size: str = "1 hour",
    slide: str | None = None,
    by: Sequence[str] = ("capability",),
) -> DataFrame:
    """Row count and mean numeric value per group and time window.

    Windows start at whole multiples of ``slide`` (or ``size``) since the
    epoch, so hours are UTC hours. A sliding window adds each row to
    size/slide windows before the partial aggregation.
    """
    window = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    numeric = numeric_value("value")
    return (
        readings.where(F.col(time_col).isNotNull())
        .groupBy(*by, window.alias("_w"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(numeric).alias("mean_value"))
        .select(*by, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "n", "mean_value")
    )


def location_points(readings: DataFrame) -> DataFrame:
    """Latitude and longitude of location values given as JSON objects.

    ``lat`` and ``lon`` are the object's fields of those names when they are
    JSON numbers, each on its own: a missing or non-numeric field gives NULL
    for that field only. Arrays, text and NULL values give NULL for both.
    Every input row is returned.
    """
    text = F.trim(F.col("value"))
    parsed = F.when(text.startswith("{"), F.from_json(text, "lat double, lon double"))
    return (
        readings.withColumn("_loc", parsed)
        .withColumn("lat", F.col("_loc.lat"))
        .withColumn("lon", F.col("_loc.lon"))
        .drop("_loc")
    )


def daily_tracks(points: DataFrame, key: str = "uuid", time_col: str = "reading_time") -> DataFrame:
    """Per key and UTC day: the (t, lat, lon) points ordered by t, lat, lon, and their number.

    The list is the result itself, so each (key, day) list is built in one
    task; partial lists are merged after a map-side collect.
    """
    point = F.struct(F.col(time_col).alias("t"), F.col("lat"), F.col("lon"))
    return (
        points.groupBy(key, utc_day(time_col).alias("day"))
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .withColumn("n_points", F.size("points"))
    )
