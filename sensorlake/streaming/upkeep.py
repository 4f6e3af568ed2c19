"""Upkeep of reading archives: fewer files, missing readings, old readings as hourly summaries.

Every job writes new files first, checks them, and lets them count in one
step (see ``sensorlake.sources.filesets``). A job that is stopped has changed
nothing; run again, it starts over.
"""

from __future__ import annotations

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.values import numeric_value, reading_time, utc_hour
from sensorlake.operators.readings import evaluate_once
from sensorlake.sources import filesets
from sensorlake.sources.archive import ARCHIVE_SCHEMA, READING_COLUMNS, scan_archive

TARGET_BYTES = 128 << 20


class Compaction(NamedTuple):
    """File counts of an archive before and after."""

    files_before: int
    files_after: int


def _fingerprint() -> list[Column]:
    """The number of rows and two sums of row hashes: equal for the same rows in any order, NULLs and repeats included."""
    cells = [*map(F.col, READING_COLUMNS), *(F.isnull(c) for c in READING_COLUMNS)]
    sums = [F.sum(F.xxhash64(F.lit(salt), *cells).cast("decimal(38,0)")).alias(f"sum{salt}") for salt in (1, 2)]
    return [F.count("*").alias("rows"), *sums]


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` written to ``folder`` and read back; fails unless every row came back unchanged."""
    given = Observation()
    rows.select(*ARCHIVE_SCHEMA.names).observe(given, *_fingerprint()).write.parquet(folder)
    stored = rows.sparkSession.read.schema(ARCHIVE_SCHEMA).parquet(folder)
    found = stored.agg(*_fingerprint()).first().asDict()
    if found != given.get:
        raise RuntimeError(f"{folder} holds {found}, not {given.get}")
    return stored


def _total_size(spark: SparkSession, files: list[str]) -> int:
    return spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] if files else 0


def compact_archive(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> Compaction:
    """Store the archive in files of about ``target_bytes``, if it has more files than its size needs.

    A missing or empty archive stays as it is. Rows pass straight from the
    small files into the large ones, without a shuffle.
    """
    old, readings = filesets.current(spark, path), scan_archive(spark, path)
    files = filesets.files_of(readings)
    needed = -(-_total_size(spark, files) // target_bytes)
    if len(files) <= needed + 1:
        return Compaction(len(files), len(files))
    folder = filesets.new_folder(path, "readings")
    stored = _stored(readings.coalesce(needed), folder)
    filesets.publish(spark, path, old, readings=(folder,), replaced=filesets.streamed_names(readings, old))
    return Compaction(len(files), len(stored.inputFiles()))


def missing_readings(spark: SparkSession, path: str, expected: DataFrame) -> DataFrame:
    """Readings that stand in ``expected`` more often than in the archive, as often as they lack.

    Readings are equal if all four texts are, NULL equal to NULL. Both sides
    are counted before they meet.
    """
    counts = expected.groupBy(*READING_COLUMNS).agg(F.count("*").alias("n"))
    held = scan_archive(spark, path).groupBy(*READING_COLUMNS).agg((-F.count("*")).alias("n"))
    lacking = counts.unionByName(held).groupBy(*READING_COLUMNS).agg(F.sum("n").alias("n")).where("n > 0")
    return lacking.select(*READING_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).drop("col")


def append_missing(spark: SparkSession, path: str, expected: DataFrame) -> DataFrame:
    """Append what ``missing_readings`` finds and return it; readings already there stay as they are."""
    old, folder = filesets.current(spark, path), filesets.new_folder(path, "readings")
    appended = _stored(missing_readings(spark, path, expected), folder)
    if not appended.isEmpty():
        filesets.publish(spark, path, old, readings=(*old.readings, folder))
    return appended.select(*READING_COLUMNS)


SUMMARY_SCHEMA = "uuid string, capability string, hour timestamp, n bigint, mean_value double, min_value double, max_value double"


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The hourly summaries that stand for readings taken out of the archive."""
    folders = filesets.current(spark, path).summaries
    return spark.read.schema(SUMMARY_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SUMMARY_SCHEMA)


def retire_readings(spark: SparkSession, path: str, capabilities: DataFrame, before: datetime) -> DataFrame:
    """Replace numeric readings older than ``before`` by a summary for each resource, capability and hour.

    ``capabilities`` lists the names to summarise in its column
    ``capability``. All other rows stay in the archive unchanged. Readings
    that arrive later for a summarised hour join its summary in the next run.
    Returns all summaries. Archive and summaries change in the same step, so
    each reading counts on exactly one side at any moment.
    """
    old = filesets.current(spark, path)
    cutoff = F.timestamp_micros(F.lit(int(before.astimezone(timezone.utc).timestamp() * 1_000_000)))
    named = capabilities.select(F.col("capability").alias("_name")).distinct().withColumn("_named", F.lit(True))
    rows = scan_archive(spark, path)
    parsed = evaluate_once(rows.select("*", reading_time("timestamp").alias("_t"), numeric_value("value").alias("_v")))
    marked = parsed.join(named, F.col("capability") == F.col("_name"), "left").withColumn(
        "_old", F.coalesce(F.col("_named") & F.col("uuid").isNotNull() & F.col("_v").isNotNull() & (F.col("_t") < cutoff), F.lit(False))
    )
    retired = marked.where("_old").groupBy("uuid", "capability", utc_hour("_t").alias("hour")).agg(
        F.count("*").alias("n"), F.avg("_v").alias("mean_value"), F.min("_v").alias("min_value"), F.max("_v").alias("max_value")
    )
    summaries = read_summaries(spark, path)
    merged = summaries.unionByName(retired).groupBy("uuid", "capability", "hour").agg(
        F.sum("n").alias("n"), (F.sum(F.col("mean_value") * F.col("n")) / F.sum("n")).alias("mean_value"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
    )
    known = summaries.agg(F.sum("n")).first()[0] or 0
    target = filesets.new_folder(path, "summaries")
    seen = Observation()
    merged.observe(seen, F.sum("n").alias("n")).write.parquet(target)
    summarised = seen.get["n"] or 0
    if summarised == known:
        return summaries
    kept = filesets.new_folder(path, "readings")
    left = _stored(marked.where("NOT _old"), kept).count()
    if left + summarised - known != rows.count():
        raise RuntimeError(f"{left} readings kept and {summarised - known} summarised are not the {rows.count()} of the archive")
    filesets.publish(spark, path, old, readings=(kept,), summaries=(target,), replaced=filesets.streamed_names(rows, old))
    return read_summaries(spark, path)
