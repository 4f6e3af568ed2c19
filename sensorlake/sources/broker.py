"""Broker records: Kafka topics, or Parquet dumps of them.

A broker record carries ``key`` and ``value`` bytes plus the topic, partition,
offset and append time the broker gave it. The same schema comes from the
Kafka source and from Parquet dumps, so every job downstream runs unchanged
on either. Parquet dumps can be read as a table or as a stream of arriving
files, which is how broker data is replayed and tested without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The record schema of Spark's Kafka source.
BROKER_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Archived key and value records; a stream of them needs this schema given.
RECORD_SCHEMA = StructType([StructField("key", BinaryType()), StructField("value", BinaryType())])


def read_broker_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a Parquet dump of broker records."""
    return spark.read.schema(BROKER_SCHEMA).parquet(path)


def _file_stream(
    spark: SparkSession,
    schema: StructType,
    path: str,
    file_glob: str | None,
    max_files_per_trigger: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_broker_records(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of broker records from Parquet files arriving in a folder.

    ``file_glob`` limits the stream to matching file names, so one table in a
    folder of tables can be streamed; ``max_files_per_trigger`` bounds the
    size of a micro-batch.
    """
    return _file_stream(spark, BROKER_SCHEMA, path, file_glob, max_files_per_trigger)


def stream_records(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of archived ``key, value`` binary records; other stored columns are not read."""
    return _file_stream(spark, RECORD_SCHEMA, path, file_glob, max_files_per_trigger)


def kafka_records(
    spark: SparkSession,
    brokers: str,
    topic: str,
    stream: bool = True,
    **options: str,
) -> DataFrame:
    """Records of a Kafka topic, as a stream (default) or a batch.

    Needs Spark's Kafka connector on the classpath. ``options`` are passed to
    the reader unchanged, for example ``startingOffsets`` or
    ``maxOffsetsPerTrigger`` to bound a micro-batch.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", brokers).option("subscribe", topic)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
