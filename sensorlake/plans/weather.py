"""Jobs over the weather document collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.values import utc_iso_text
from sensorlake.operators.stats import describe_column
from sensorlake.plans import inputs
from sensorlake.sources.documents import load_documents
from sensorlake.sources.tables import table_path

# Measured quantities of a weather document, each becoming one reading.
WEATHER_QUANTITIES = ("temperature", "humidity", "pressure")


def weather_describe(spark: SparkSession, data_dir: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of temperature, values as stored.

    The collection is loaded through ``load_documents`` with connector
    options passed through; only the temperature column is read.
    """
    docs = load_documents(spark, fmt, table_path(data_dir, inputs.WEATHER), **options)
    return describe_column(docs.select("temperature"), "temperature")


WEATHER_DESCRIBE_SQL = """
SELECT count(temperature) AS count, avg(temperature) AS mean, stddev_samp(temperature) AS stddev,
       min(temperature) AS min, max(temperature) AS max
FROM weather_docs
"""


def weather_as_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One long-format reading per document and non-NULL quantity, with the document id."""
    docs = inputs.weather(spark, data_dir)
    long = docs.unpivot(
        ["_id", "station", "observed_at"], list(WEATHER_QUANTITIES), "capability", "number"
    ).where(F.col("number").isNotNull())
    return long.select(
        "_id",
        F.col("station").alias("uuid"),
        F.lower("capability").alias("capability"),
        utc_iso_text("observed_at").alias("timestamp"),
        F.col("number").cast("string").alias("value"),
    )


def weather_station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: documents, temperature statistics, latest observation and district.

    Stations are aggregated first; the catalog join then sees one row per station.
    """
    per_station = (
        inputs.weather(spark, data_dir)
        .where(F.col("station").isNotNull())
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.count("temperature").alias("n_temp"),
            F.avg("temperature").alias("mean_temp"),
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
            F.max("observed_at").alias("last_observed"),
        )
    )
    catalog = (
        inputs.resources(spark, data_dir).select(F.col("uuid").alias("station"), "district")
    )
    return per_station.join(catalog, "station", "left")


WEATHER_STATION_STATS_SQL = """
SELECT w.station, count(*) AS n_docs, count(temperature) AS n_temp, avg(temperature) AS mean_temp,
       min(temperature) AS min_temp, max(temperature) AS max_temp, max(observed_at) AS last_observed,
       any_value(r.district) AS district
FROM weather_docs w LEFT JOIN resources r ON w.station = r.uuid
WHERE w.station IS NOT NULL GROUP BY w.station
"""


def weather_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's temperature converted from Celsius to Fahrenheit, no rounding."""
    docs = inputs.weather(spark, data_dir)
    return docs.select("_id", (F.col("temperature") * 9 / 5 + 32).alias("temperature_f"))


WEATHER_FAHRENHEIT_SQL = "SELECT _id, temperature * 9 / 5 + 32 AS temperature_f FROM weather_docs"


def weather_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each tag over all documents' tag lists."""
    tags = inputs.weather(spark, data_dir).select(F.explode("tags").alias("tag")).where(F.col("tag").isNotNull())
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))


WEATHER_TAG_COUNTS_SQL = """
SELECT tag, count(*) AS n FROM (SELECT unnest(tags) AS tag FROM weather_docs) WHERE tag IS NOT NULL GROUP BY tag
"""
