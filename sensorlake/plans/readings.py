"""Jobs that decode, type, filter and project readings, one output row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.values import normalized_name
from sensorlake.operators import decode as decode_ops
from sensorlake.operators import readings as reading_ops
from sensorlake.operators.readings import evaluate_once
from sensorlake.operators.timeseries import location_points
from sensorlake.plans import inputs
from sensorlake.plans.sqltext import numeric
from sensorlake.sources.archive import scan_archive
from sensorlake.sources.tables import table_path


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records as text key and value, one row per record."""
    return decode_ops.decode_records(inputs.messages(spark, data_dir))


def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broker record decoded into one reading; no row is dropped."""
    return inputs.decoded_messages(spark, data_dir)


def decode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gateway line decoded into one reading; keepalive and junk lines give NULLs."""
    return inputs.decoded_lines(spark, data_dir)


def type_readings(spark: SparkSession, data_dir: str, value_type: str = "double") -> DataFrame:
    """The archive in the reading schema with a typed value; unreadable values become NULL."""
    return reading_ops.typed_readings(inputs.archive(spark, data_dir), value_type)


TYPE_READINGS_SQL = f"SELECT uuid, capability, timestamp, {numeric()} AS value FROM reading_archive"


def filter_readings(
    spark: SparkSession,
    data_dir: str,
    predicate: str = reading_ops.DEFAULT_PREDICATE,
    value_type: str | None = "auto",
) -> DataFrame:
    """Archive readings for which the predicate is true, duplicates kept."""
    return reading_ops.filter_readings(inputs.archive(spark, data_dir), predicate, value_type)


FILTER_TEMPERATURE_SQL = (
    "SELECT uuid, capability, timestamp, value FROM reading_archive WHERE capability = 'temperature'"
)


def numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archive reading's value as DOUBLE."""
    return reading_ops.numeric_values(inputs.archive(spark, data_dir))


NUMERIC_VALUES_SQL = f"SELECT {numeric()} AS value FROM reading_archive"


def select_columns(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("station", "temperature")) -> DataFrame:
    """Named columns of the weather document collection."""
    return reading_ops.select_columns(inputs.weather(spark, data_dir), *columns)


SELECT_STATION_TEMPERATURE_SQL = "SELECT station, temperature FROM weather_docs"


def scan_reading_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """A whole archive folder as a table; a missing or empty folder gives no rows."""
    return scan_archive(spark, path or table_path(data_dir, inputs.ARCHIVE))


SCAN_ARCHIVE_SQL = "SELECT uuid, capability, timestamp, value FROM reading_archive"


def location_values_unnested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude and longitude columns of archived location readings."""
    located = inputs.archive(spark, data_dir).where(F.col("capability") == "location")
    return location_points(located).select("uuid", "timestamp", "lat", "lon")


def _json_number(field: str) -> str:
    number_types = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
    return (
        f"CASE WHEN TRY(json_type(value)) = 'OBJECT' AND TRY(json_type(value, '$.{field}')) IN {number_types} "
        f"THEN TRY_CAST(json_extract(value, '$.{field}') AS DOUBLE) END"
    )


LOCATION_VALUES_SQL = (
    f"SELECT uuid, timestamp, {_json_number('lat')} AS lat, {_json_number('lon')} AS lon "
    "FROM reading_archive WHERE capability = 'location'"
)


def capability_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spelling of decoded capability names, its normalised form, whether it is known, and its count.

    Spellings are counted first (partial aggregation), so the join with the
    capability list sees one row per spelling.
    """
    spellings = (
        evaluate_once(inputs.decoded_messages(spark, data_dir).select("capability"))
        .where(F.col("capability").isNotNull())
        .groupBy(F.col("capability").alias("raw_capability"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("normalized", normalized_name("raw_capability"))
    )
    known = inputs.specs(spark, data_dir).select(F.col("capability").alias("_known")).distinct()
    return spellings.join(known, spellings["normalized"] == known["_known"], "left").select(
        "raw_capability", "normalized", F.col("_known").isNotNull().alias("known"), "n"
    )
