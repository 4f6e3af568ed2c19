"""Jobs over reading time: latest values, moving means, hourly changes, windows, sessions, tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.values import numeric_value, reading_time
from sensorlake.operators import timeseries
from sensorlake.operators.readings import evaluate_once
from sensorlake.plans import inputs
from sensorlake.plans.sqltext import numeric
from sensorlake.plans.sqltext import reading_time as sql_reading_time

_TIME = sql_reading_time()
_NUM = numeric()


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.archive(spark, data_dir).withColumn("reading_time", reading_time("timestamp"))


def _timed_numeric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows with uuid, capability, a reading time and a numeric value ``v``.

    The parsed time and value are computed once and then filtered on.
    """
    parsed = inputs.archive(spark, data_dir).where(F.col("uuid").isNotNull() & F.col("capability").isNotNull())
    parsed = parsed.select(
        "uuid", "capability", reading_time("timestamp").alias("reading_time"), numeric_value("value").alias("v")
    )
    return evaluate_once(parsed).where(F.col("reading_time").isNotNull() & F.col("v").isNotNull())


def _timed_rows(spark: SparkSession, data_dir: str, columns: tuple[str, ...], where=None) -> DataFrame:
    """Archive rows with a reading time, keeping ``columns`` plus ``reading_time``.

    ``where`` is applied before parsing (and reaches the Parquet scan); the
    reading time is computed once and then filtered on.
    """
    archive = inputs.archive(spark, data_dir)
    if where is not None:
        archive = archive.where(where)
    parsed = archive.select(*columns, reading_time("timestamp").alias("reading_time"))
    return evaluate_once(parsed).where(F.col("reading_time").isNotNull())


def latest_reading_per_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (uuid, capability): the reading with the latest reading time, ties to the greatest value text."""
    rows = _timed_rows(
        spark, data_dir, ("uuid", "capability", "value"), F.col("uuid").isNotNull() & F.col("capability").isNotNull()
    )
    order = [F.col("reading_time"), F.col("value").isNotNull(), F.coalesce(F.col("value"), F.lit(""))]
    return timeseries.latest_per_key(rows, ["uuid", "capability"], order, ["reading_time", "value"])


LATEST_READING_SQL = f"""
SELECT uuid, capability, t AS reading_time, value FROM (
  SELECT uuid, capability, t, value,
         row_number() OVER (PARTITION BY uuid, capability
                            ORDER BY t DESC, value IS NOT NULL DESC, value DESC) AS rn
  FROM (SELECT uuid, capability, value, {_TIME} AS t FROM reading_archive)
  WHERE uuid IS NOT NULL AND capability IS NOT NULL AND t IS NOT NULL
) WHERE rn = 1
"""


def moving_average_per_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each numeric archived reading: mean of its series over the preceding hour, both ends included."""
    rows = _timed_numeric_series(spark, data_dir).select(
        "uuid", "capability", "reading_time", F.col("v").alias("value")
    )
    return timeseries.moving_mean(rows, ["uuid", "capability"], "reading_time", "value", 3_600)


MOVING_AVERAGE_SQL = f"""
WITH s AS (
  SELECT uuid, capability, {_TIME} AS reading_time, {_NUM} AS value FROM reading_archive
)
SELECT uuid, capability, reading_time, value,
       avg(value) OVER (PARTITION BY uuid, capability ORDER BY reading_time
                        RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS avg_1h
FROM s WHERE uuid IS NOT NULL AND capability IS NOT NULL AND reading_time IS NOT NULL AND value IS NOT NULL
"""


def hourly_value_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly mean per series with the previous active hour's mean and the change."""
    rows = _timed_numeric_series(spark, data_dir)
    return timeseries.hourly_change(rows, ["uuid", "capability"], "reading_time", "v").select(
        "uuid", "capability", "hour", "mean_value", "prev_hour", "prev_mean", "change"
    )


HOURLY_VALUE_CHANGE_SQL = f"""
WITH h AS (
  SELECT uuid, capability, time_bucket(INTERVAL 1 HOUR, t) AS hour, avg(v) AS mean_value
  FROM (SELECT uuid, capability, {_TIME} AS t, {_NUM} AS v FROM reading_archive)
  WHERE uuid IS NOT NULL AND capability IS NOT NULL AND t IS NOT NULL AND v IS NOT NULL
  GROUP BY ALL
)
SELECT uuid, capability, hour, mean_value,
       lag(hour) OVER w AS prev_hour, lag(mean_value) OVER w AS prev_mean,
       mean_value - lag(mean_value) OVER w AS change
FROM h WINDOW w AS (PARTITION BY uuid, capability ORDER BY hour)
"""


def hourly_capability_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumbling UTC hours of reading time: rows and mean value per capability."""
    return timeseries.window_means(_timed(spark, data_dir), "reading_time", "1 hour")


HOURLY_CAPABILITY_MEANS_SQL = f"""
SELECT capability, time_bucket(INTERVAL 1 HOUR, t) AS window_start,
       time_bucket(INTERVAL 1 HOUR, t) + INTERVAL 1 HOUR AS window_end, count(*) AS n, avg(v) AS mean_value
FROM (SELECT capability, {_TIME} AS t, {_NUM} AS v FROM reading_archive) WHERE t IS NOT NULL
GROUP BY ALL
"""


def sliding_window_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour windows starting every 15 minutes: rows and mean value per capability."""
    return timeseries.window_means(_timed(spark, data_dir), "reading_time", "1 hour", "15 minutes")


SLIDING_WINDOW_MEANS_SQL = f"""
WITH r AS (SELECT capability, {_TIME} AS t, {_NUM} AS v FROM reading_archive),
w AS (
  SELECT capability, v, time_bucket(INTERVAL 15 MINUTE, t) - k * INTERVAL 15 MINUTE AS window_start
  FROM r, range(4) AS s(k) WHERE t IS NOT NULL
)
SELECT capability, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n, avg(v) AS mean_value
FROM w GROUP BY ALL
"""


def resource_activity_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1_800) -> DataFrame:
    """Per resource: activity sessions split at gaps over 30 minutes, with start, end and rows."""
    rows = _timed_rows(spark, data_dir, ("uuid",), F.col("uuid").isNotNull())
    return timeseries.activity_sessions(rows, "uuid", "reading_time", gap_seconds).select(
        "uuid", "session_start", "session_end", "n"
    )


RESOURCE_ACTIVITY_SESSIONS_SQL = f"""
WITH p AS (
  SELECT uuid, t, count(*) AS n FROM (SELECT uuid, {_TIME} AS t FROM reading_archive)
  WHERE uuid IS NOT NULL AND t IS NOT NULL GROUP BY uuid, t
),
g AS (
  SELECT uuid, t, n, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS cut
  FROM p WINDOW w AS (PARTITION BY uuid ORDER BY t)
),
s AS (SELECT uuid, t, n, sum(cut) OVER (PARTITION BY uuid ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT uuid, min(t) AS session_start, max(t) AS session_end, CAST(sum(n) AS BIGINT) AS n FROM s GROUP BY uuid, sid
"""


def located_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived location readings with uuid, ``reading_time``, ``lat`` and ``lon``, all of them present."""
    rows = _timed_rows(
        spark, data_dir, ("uuid", "value"), (F.col("capability") == "location") & F.col("uuid").isNotNull()
    )
    return evaluate_once(timeseries.location_points(rows)).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def location_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resource and UTC day: the ordered list of located points and its length."""
    return timeseries.daily_tracks(located_points(spark, data_dir), "uuid", "reading_time").select("uuid", "day", "points", "n_points")
