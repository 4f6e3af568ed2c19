"""Reading archives: folders of decoded readings, all fields text."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from sensorlake.sources import filesets

READING_COLUMNS = ("uuid", "capability", "timestamp", "value")

# Decoded readings in their usual column order.
READING_SCHEMA = StructType([StructField(c, StringType()) for c in READING_COLUMNS])

# The order archive files store their columns in.
ARCHIVE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("value", "uuid", "timestamp", "capability")]
)


def scan_archive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The whole archive as a batch table with columns uuid, capability, timestamp, value.

    A folder that does not exist or holds no data files gives zero rows with
    the same columns; any other read error is raised. If jobs have rewritten
    the archive, the newest file set says which files count.
    """
    try:
        stored = filesets.read(spark, path, ARCHIVE_SCHEMA, filesets.current(spark, path), fmt)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], READING_SCHEMA)
        raise
    return stored.select(*READING_COLUMNS)


def stream_archive(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Archive files as a stream with the fixed four-text schema, in archive column order."""
    reader = spark.readStream.schema(ARCHIVE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
