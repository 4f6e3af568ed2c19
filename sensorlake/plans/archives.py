"""Jobs that keep reading archives in order."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.plans import inputs
from sensorlake.plans.sqltext import numeric
from sensorlake.plans.sqltext import reading_time as sql_reading_time
from sensorlake.session import new_run_dir
from sensorlake.sources.archive import scan_archive
from sensorlake.streaming import curation, upkeep

#: Readings before this day are summarised by default.
KEEP_FROM = datetime(2026, 3, 15, tzinfo=timezone.utc)


def curate_reading_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The archive as a table of typed, unrepeated readings stored by day; unusable rows go to a quarantine beside it."""
    path = path or new_run_dir(spark, "curate_reading_archive")
    curation.curate(inputs.archive(spark, data_dir), inputs.specs(spark, data_dir), path)
    return curation.read_curated(spark, path).select("uuid", "capability", "reading_time", "value", "number", "day", "copies")


CURATE_READING_ARCHIVE_SQL = rf"""
WITH r AS (
  SELECT uuid, lower(regexp_replace(capability, '^\s+|\s+$', '', 'g')) AS capability, value, {numeric()} AS number,
         coalesce({sql_reading_time()}, CASE WHEN regexp_full_match(timestamp, '[0-9]{{13}}') THEN make_timestamptz(CAST(timestamp AS BIGINT) * 1000) END) AS t
  FROM reading_archive
)
SELECT uuid, capability, t AS reading_time, value, any_value(number) AS number, CAST(t AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS copies
FROM r WHERE uuid IS NOT NULL AND t IS NOT NULL AND capability IN (SELECT capability FROM capability_specs)
GROUP BY uuid, r.capability, t, value
"""


def compact_archive(spark: SparkSession, path: str, target_bytes: int = upkeep.TARGET_BYTES) -> DataFrame:
    """The readings of the archive in ``path`` after its many small files have become few large ones."""
    upkeep.compact_archive(spark, path, target_bytes)
    return scan_archive(spark, path)


def backfill_archive(spark: SparkSession, path: str, data_dir: str) -> DataFrame:
    """Append the readings of the broker dump that the archive in ``path`` lacks, say after an outage; returns them.

    A redelivered record is one record. The archive is checked against the
    dump afterwards.
    """
    records = inputs.decoded_messages_with_broker(spark, data_dir)
    expected = records.dropDuplicates(["topic", "partition", "offset"]).select("uuid", "capability", "timestamp", "value")
    appended = upkeep.append_missing(spark, path, expected)
    if not upkeep.missing_readings(spark, path, expected).isEmpty():
        raise RuntimeError(f"{path} still lacks readings of the broker dump")
    return appended


def retire_old_readings(spark: SparkSession, path: str, data_dir: str, before: datetime = KEEP_FROM) -> DataFrame:
    """Replace numeric readings older than ``before`` by hourly summaries, which are returned; all else stays raw."""
    numbers = inputs.specs(spark, data_dir).where(F.col("value_type").isin("double", "long"))
    return upkeep.retire_readings(spark, path, numbers, before)
