"""The tables the named jobs read, as batch DataFrames or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.decode import decode_lines, decode_readings
from sensorlake.sources.archive import READING_COLUMNS, stream_archive
from sensorlake.sources.broker import read_broker_records, stream_broker_records, stream_records
from sensorlake.sources.lines import stream_lines
from sensorlake.sources.tables import read_table, table_path
from sensorlake.streaming import storage

MESSAGES = "sensor_messages"
LINES = "gateway_lines"
ARCHIVE = "reading_archive"
WEATHER = "weather_docs"
RESOURCES = "resources"
SPECS = "capability_specs"

# Broker columns carried next to decoded readings by jobs that need them.
BROKER_META = ("topic", "partition", "offset", "timestamp")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker records of ``sensor_messages`` as a batch table."""
    return read_broker_records(spark, table_path(data_dir, MESSAGES))


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every broker record as a reading (uuid, capability, timestamp, value)."""
    return decode_readings(messages(spark, data_dir))


def decoded_messages_with_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with the broker topic, partition, offset and time (``broker_time``) in front."""
    records = messages(spark, data_dir).withColumnRenamed("timestamp", "broker_time")
    return decode_readings(records, keep=("topic", "partition", "offset", "broker_time"))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gateway text lines of ``gateway_lines``, one row per line."""
    return read_table(spark, data_dir, LINES)


def decoded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gateway line decoded into a reading."""
    return decode_lines(lines(spark, data_dir))


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading archive in reading column order."""
    return read_table(spark, data_dir, ARCHIVE).select(*READING_COLUMNS)


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``weather_docs`` document collection."""
    return read_table(spark, data_dir, WEATHER)


def resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``resources`` catalog."""
    return read_table(spark, data_dir, RESOURCES)


def specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``capability_specs`` list of capabilities, units and valid ranges."""
    return read_table(spark, data_dir, SPECS)


def _stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter that stream one table: its own folder, or its file in ``data_dir``."""
    path = table_path(data_dir, name)
    if storage.is_dir(spark, path):
        return path, None
    return data_dir, f"{name}.parquet"


def message_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker records of ``sensor_messages`` as a stream of arriving files."""
    path, glob = _stream_location(spark, data_dir, MESSAGES)
    return stream_broker_records(spark, path, glob, max_files_per_trigger)


def record_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Key and value records of ``sensor_messages`` as a stream, with the binary record schema."""
    path, glob = _stream_location(spark, data_dir, MESSAGES)
    return stream_records(spark, path, glob, max_files_per_trigger)


def line_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Gateway lines as a stream of arriving files."""
    path, glob = _stream_location(spark, data_dir, LINES)
    return stream_lines(spark, path, fmt="parquet", file_glob=glob, max_files_per_trigger=max_files_per_trigger)


def archive_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The reading archive as a stream of arriving Parquet files (four text columns)."""
    path, glob = _stream_location(spark, data_dir, ARCHIVE)
    return stream_archive(spark, path, glob, max_files_per_trigger)


def stream_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """A stream over an archive folder written by another stream (four text columns)."""
    return stream_archive(spark, path)
