"""Episodes: unbroken runs of a series above a limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.values import MICROS_PER_SECOND


def episodes_above(df: DataFrame, key: str, time_col: str, value_col: str, limit: float, chunk_seconds: int = 300) -> DataFrame:
    """``key, episode_start, episode_end, n_points, peak_value`` of every run of points above ``limit``.

    Rows of one key with equal times are one point with their largest value.
    A run is as long as possible, however far apart its points are.

    Points are first cut into runs inside (key, chunk) groups, so a key with
    very many rows spreads over many tasks. Runs inside a chunk are complete.
    Only its first and last run can go on in a neighbouring chunk: these, two
    for each chunk at most, are stitched for each key.
    """
    points = (
        df.select(F.col(key).alias("_key"), F.unix_micros(time_col).alias("_t"), F.col(value_col).alias("_v"))
        .withColumn("_chunk", F.floor(F.col("_t") / (chunk_seconds * MICROS_PER_SECOND)))
        .groupBy("_key", "_chunk", "_t")
        .agg(F.max("_v").alias("_v"))
        .withColumn("_above", F.col("_v") > limit)
    )
    chunk = Window.partitionBy("_key", "_chunk")
    turned = F.coalesce(F.col("_above") != F.lag("_above").over(chunk.orderBy("_t")), F.lit(True))
    runs = (
        points.withColumn("_turned", turned.cast("int"))
        .withColumn("_run", F.sum("_turned").over(chunk.orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("_key", "_chunk", "_run", "_above")
        .agg(F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.count("*").alias("_n"), F.max("_v").alias("_peak"))
        .withColumn("_first", F.col("_run") == 1)
        .withColumn("_last", F.col("_run") == F.max("_run").over(chunk))
    )
    # Runs below the limit stay among those to stitch: they end what comes before them.
    edge = F.col("_first") | F.col("_last")
    series = Window.partitionBy("_key").orderBy("_start")
    goes_on = F.col("_above") & F.col("_first") & F.lag("_above").over(series) & F.lag("_last").over(series)
    stitched = (
        runs.where(edge)
        .withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
        .withColumn("_episode", F.sum("_new").over(series.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where("_above")
        .groupBy("_key", "_episode")
        .agg(F.min("_start").alias("_start"), F.max("_end").alias("_end"), F.sum("_n").alias("_n"), F.max("_peak").alias("_peak"))
    )
    columns = ["_key", "_start", "_end", "_n", "_peak"]
    return runs.where(~edge & F.col("_above")).select(*columns).unionByName(stitched.select(*columns)).select(
        F.col("_key").alias(key),
        F.timestamp_micros("_start").alias("episode_start"),
        F.timestamp_micros("_end").alias("episode_end"),
        F.col("_n").alias("n_points"),
        F.col("_peak").alias("peak_value"),
    )
