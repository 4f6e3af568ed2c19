"""Aggregate reports over readings and broker records.

Every aggregate is computed with partial aggregation before the shuffle;
distinct counts shuffle (group, value) pairs after a map-side de-duplication,
and approximate ones merge fixed-size sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.values import numeric_value, reading_time, seconds_between, utc_day
from sensorlake.operators import stats
from sensorlake.operators.readings import evaluate_once
from sensorlake.plans import inputs
from sensorlake.plans.sqltext import numeric


def mean_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global mean of the numeric value of all archived readings; one row."""
    return stats.mean_value(inputs.archive(spark, data_dir))


MEAN_VALUE_SQL = f"SELECT avg({numeric()}) AS mean_value FROM reading_archive"


def describe_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capability text: count, mean, sample standard deviation, minimum and maximum of numeric values."""
    return stats.describe_values(inputs.archive(spark, data_dir))


DESCRIBE_VALUES_SQL = f"""
SELECT capability, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT capability, {numeric()} AS v FROM reading_archive) GROUP BY capability
"""


def capability_counts_having(spark: SparkSession, data_dir: str, min_rows: int = 100) -> DataFrame:
    """Per capability: rows, numeric rows and mean value, for capabilities with at least ``min_rows`` rows."""
    return stats.capability_counts(inputs.archive(spark, data_dir), min_rows)


CAPABILITY_COUNTS_HAVING_SQL = f"""
SELECT capability, count(*) AS n, count(v) AS n_numeric, avg(v) AS mean_value
FROM (SELECT capability, {numeric()} AS v FROM reading_archive) GROUP BY capability HAVING count(*) >= 100
"""


def distinct_resources_per_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decoded capability: readings and exact number of distinct resources."""
    return stats.distinct_resources(inputs.decoded_messages(spark, data_dir))


def approx_distinct_resources(spark: SparkSession, data_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Per decoded capability: estimated number of distinct resources.

    An HLL sketch per group (relative error about 1.6% at the default size);
    the sketch stores small sets exactly, so small counts are exact.
    """
    readings = inputs.decoded_messages(spark, data_dir)
    sketch = F.hll_sketch_agg(F.col("uuid"), lg_config_k)
    return readings.groupBy("capability").agg(F.hll_sketch_estimate(sketch).alias("approx_resources"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capability with numeric values: their count and approximate median and 95th percentile."""
    return stats.value_quantiles(inputs.archive(spark, data_dir))


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker topic and partition: records, redelivered records, offset range, gaps, time range."""
    audit = inputs.messages(spark, data_dir).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("offset").alias("n_distinct"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return audit.select(
        "topic",
        "partition",
        "n_records",
        "n_distinct",
        (F.col("n_records") - F.col("n_distinct")).alias("n_repeated"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("n_distinct")).alias("n_missing"),
        "first_time",
        "last_time",
    )


PARTITION_OFFSET_AUDIT_SQL = """
SELECT topic, "partition", count(*) AS n_records, count(DISTINCT "offset") AS n_distinct,
       count(*) - count(DISTINCT "offset") AS n_repeated, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS n_missing,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM sensor_messages GROUP BY topic, "partition"
"""


def daily_resource_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resource and UTC day of broker arrival: readings and distinct capabilities."""
    decoded = inputs.decoded_messages_with_broker(spark, data_dir).select("uuid", "capability", "broker_time")
    readings = evaluate_once(decoded).where(F.col("uuid").isNotNull())
    return readings.groupBy("uuid", utc_day("broker_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("capability").alias("n_capabilities")
    )


def top_resources_by_readings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` resources with the most broker records, ranked by count, then uuid.

    Counts are aggregated per uuid first; only the top ``k`` rows reach the
    final single-partition ranking.
    """
    counts = (
        evaluate_once(inputs.decoded_messages(spark, data_dir).select("uuid"))
        .where(F.col("uuid").isNotNull())
        .groupBy("uuid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    order = [F.col("n").desc(), F.col("uuid").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "uuid", "n")


def all_sources_capability_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per source (messages, lines, archive) and capability text."""
    sources = (
        inputs.decoded_messages(spark, data_dir).select(F.lit("messages").alias("source"), "capability"),
        inputs.decoded_lines(spark, data_dir).select(F.lit("lines").alias("source"), "capability"),
        inputs.archive(spark, data_dir).select(F.lit("archive").alias("source"), "capability"),
    )
    combined = sources[0].unionByName(sources[1]).unionByName(sources[2])
    return combined.groupBy("source", "capability").agg(F.count(F.lit(1)).alias("n"))


def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decoded capability: readings, readings with a usable time, late and future ones, largest delay."""
    readings = inputs.decoded_messages_with_broker(spark, data_dir)
    lag = seconds_between(F.col("broker_time"), reading_time("timestamp"))
    timed = readings.select("capability", lag.alias("lag"))
    return timed.groupBy("capability").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("lag").alias("n_timed"),
        F.count(F.when(F.col("lag") > 3_600, 1)).alias("n_late"),
        F.count(F.when(F.col("lag") < 0, 1)).alias("n_future"),
        F.max("lag").alias("max_lag_seconds"),
    )


def capability_value_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Per capability with a valid range: numeric values counted in equal-width bins over that range.

    Bin i (0 .. bins-1) covers [min + i*w, min + (i+1)*w) with w = (max - min)
    / bins; the maximum itself falls in the last bin. Values below the range
    go to bin -1 and values above it to bin ``bins``, with NULL edges. The
    capability list is broadcast after a size check; counting is a partial
    aggregation per (capability, bin).
    """
    specs = (
        inputs.specs(spark, data_dir)
        .where(F.col("min_value").isNotNull() & F.col("max_value").isNotNull() & (F.col("max_value") > F.col("min_value")))
        .select(F.col("capability").alias("_spec"), "min_value", "max_value")
    )
    values = inputs.archive(spark, data_dir).select("capability", numeric_value("value").alias("v")).where(F.col("v").isNotNull())
    joined = values.join(specs, values["capability"] == specs["_spec"], "inner")
    lo, hi = F.col("min_value"), F.col("max_value")
    width = (hi - lo) / bins
    position = F.floor((F.col("v") - lo) / (hi - lo) * bins).cast("int")
    bin_index = (
        F.when(F.col("v") < lo, F.lit(-1))
        .when(F.col("v") > hi, F.lit(bins))
        .when(F.col("v") == hi, F.lit(bins - 1))
        .otherwise(position)
    )
    counted = joined.groupBy("capability", "min_value", "max_value", bin_index.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    inside = (F.col("bin") >= 0) & (F.col("bin") < bins)
    return counted.select(
        "capability",
        "bin",
        F.when(inside, lo + F.col("bin") * width).alias("bin_start"),
        F.when(inside, lo + (F.col("bin") + 1) * width).alias("bin_end"),
        "n",
    )


CAPABILITY_VALUE_HISTOGRAM_SQL = f"""
WITH v AS (
  SELECT a.capability, {numeric('a.value')} AS v, s.min_value AS lo, s.max_value AS hi
  FROM reading_archive a JOIN capability_specs s ON a.capability = s.capability
  WHERE s.min_value IS NOT NULL AND s.max_value IS NOT NULL AND s.max_value > s.min_value
),
b AS (
  SELECT capability, lo, hi,
         CASE WHEN v < lo THEN -1 WHEN v > hi THEN 10 WHEN v = hi THEN 9
              ELSE CAST(floor((v - lo) / (hi - lo) * 10) AS INTEGER) END AS bin
  FROM v WHERE v IS NOT NULL
)
SELECT capability, bin,
       CASE WHEN bin BETWEEN 0 AND 9 THEN lo + bin * ((hi - lo) / 10) END AS bin_start,
       CASE WHEN bin BETWEEN 0 AND 9 THEN lo + (bin + 1) * ((hi - lo) / 10) END AS bin_end,
       count(*) AS n
FROM b GROUP BY capability, lo, hi, bin
"""
