"""Streams of text lines, one row per line with a single ``value`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

LINE_SCHEMA = StructType([StructField("value", StringType())])


def stream_lines(
    spark: SparkSession,
    path: str,
    fmt: str = "text",
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines from files arriving in a folder.

    ``fmt="text"`` reads text files and splits them at line feeds only, so a
    carriage return inside a line is kept as data. ``fmt="parquet"`` reads
    files that already hold one line per row in a ``value`` column.
    """
    reader = spark.readStream
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "text":
        return reader.option("lineSep", "\n").text(path)
    return reader.schema(LINE_SCHEMA).format(fmt).load(path).select("value")


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP socket.

    The socket source runs on the driver and cannot replay after a failure;
    use it for demonstrations only. Production input arrives as files or
    broker records.
    """
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
