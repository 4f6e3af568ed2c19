"""Report jobs: SQL over session tables, frames, and delivery to a report channel.

Delivery runs on the executors, one connection per partition, through a
channel factory. These jobs deliver with ``FileChannelFactory`` into their
run folder (a folder every executor mounts) and return the delivered data
frames read back; a service would pass its own factory to ``deliver_frames``.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sensorlake.functions.frames import REPORT_EVENT
from sensorlake.operators.decode import decode_readings
from sensorlake.operators.readings import filter_readings
from sensorlake.plans import inputs
from sensorlake.reports import frames, sql
from sensorlake.reports.delivery import FileChannelFactory, deliver_frames, read_delivered
from sensorlake.reports.outbox import deliver_once, read_outbox
from sensorlake.session import new_run_dir, unique_name
from sensorlake.sources.archive import scan_archive
from sensorlake.sources.tables import table_path
from sensorlake.streaming import sinks, state, storage

# A report over the archive and both catalog tables: per known capability,
# its unit, archived readings, those from registered resources, and distinct
# reporting resources.
DEFAULT_REPORT_SQL = """
SELECT s.capability, s.unit, CAST(coalesce(sum(a.n), 0) AS bigint) AS n_readings,
       CAST(coalesce(sum(CASE WHEN r.uuid IS NOT NULL THEN a.n END), 0) AS bigint) AS n_registered_readings,
       count(DISTINCT a.uuid) AS n_resources
FROM capability_specs s
LEFT JOIN (SELECT capability, uuid, count(*) AS n FROM reading_archive GROUP BY capability, uuid) a ON a.capability = s.capability
LEFT JOIN resources r ON a.uuid = r.uuid
GROUP BY s.capability, s.unit
"""

DEFAULT_FRAMES_SQL = "SELECT capability, count(*) AS n FROM reading_archive GROUP BY capability"


def register_inputs(spark: SparkSession, data_dir: str) -> None:
    """Session views over the archive and the catalog tables, by table name."""
    sql.register_tables(
        spark,
        {
            inputs.ARCHIVE: inputs.archive(spark, data_dir),
            inputs.RESOURCES: inputs.resources(spark, data_dir),
            inputs.SPECS: inputs.specs(spark, data_dir),
        },
    )


def sql_report(
    spark: SparkSession, data_dir: str, query: str = DEFAULT_REPORT_SQL, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Any caller-supplied SQL over the session's tables, returned undelivered."""
    register_inputs(spark, data_dir)
    return sql.sql_report(spark, query, args)


SQL_REPORT_SQL = DEFAULT_REPORT_SQL


def reading_frames(spark: SparkSession, data_dir: str, event: str = REPORT_EVENT) -> DataFrame:
    """One frame per archived reading, the four fields named in the payload."""
    return frames.reading_frames(inputs.archive(spark, data_dir), event)


def query_frames(spark: SparkSession, data_dir: str, result: DataFrame | None = None, event: str = REPORT_EVENT) -> DataFrame:
    """One frame per result row (default: the capability list), the row as a positional array."""
    return frames.query_frames(result if result is not None else inputs.specs(spark, data_dir), event)


def _deliver_and_read(spark: SparkSession, job: str, framed: DataFrame) -> DataFrame:
    outbox = storage.qualified(spark, f"{new_run_dir(spark, job)}/delivered")
    deliver_frames(framed, FileChannelFactory(outbox))
    return read_delivered(spark, outbox)


def archive_report_frames(
    spark: SparkSession, data_dir: str, path: str | None = None, event: str = REPORT_EVENT
) -> DataFrame:
    """Scan the whole archive and deliver one frame per reading; return the delivered frames."""
    readings = scan_archive(spark, path or table_path(data_dir, inputs.ARCHIVE))
    return _deliver_and_read(spark, "archive_report_frames", frames.reading_frames(readings, event))


def sql_report_frames(
    spark: SparkSession,
    data_dir: str,
    query: str = DEFAULT_FRAMES_SQL,
    args: Mapping[str, Any] | None = None,
    event: str = REPORT_EVENT,
) -> DataFrame:
    """Run SQL with bound values and deliver each result row as a positional frame."""
    register_inputs(spark, data_dir)
    result = sql.sql_report(spark, query, args)
    return _deliver_and_read(spark, "sql_report_frames", frames.query_frames(result, event))


def live_mean_report_frames(spark: SparkSession, data_dir: str, event: str = REPORT_EVENT) -> DataFrame:
    """Running mean of the streamed archive in a live table, reported by SQL and delivered as frames."""
    run = new_run_dir(spark, "live_mean_report_frames")
    table = unique_name("live_mean")
    mean = state.running_mean(inputs.archive_stream(spark, data_dir))
    sinks.run_to_end(sinks.live_table(mean, table, f"{run}/checkpoint", snapshots=f"{run}/live"))
    report = sql.sql_report(spark, f"SELECT mean_value FROM {table}")
    outbox = storage.qualified(spark, f"{run}/delivered")
    deliver_frames(frames.query_frames(report, event), FileChannelFactory(outbox))
    return read_delivered(spark, outbox)


def _stream_once(framed: DataFrame, job: str, path: str | None, checkpoint: str | None) -> DataFrame:
    spark = framed.sparkSession
    run = new_run_dir(spark, job)
    outbox = storage.qualified(spark, path or f"{run}/delivered")
    sinks.run_to_end(deliver_once(framed, outbox, checkpoint or f"{run}/checkpoint"))
    return read_outbox(spark, outbox)


def stream_reading_frames(
    spark: SparkSession,
    data_dir: str,
    event: str = REPORT_EVENT,
    max_files_per_trigger: int | None = None,
    path: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Stream the reading archive and deliver one frame per reading, micro-batch by micro-batch.

    Returns the delivered frames, join frames left out.
    """
    readings = inputs.archive_stream(spark, data_dir, max_files_per_trigger)
    return _stream_once(frames.reading_frames(readings, event), "stream_reading_frames", path, checkpoint)


ALERT_RULE = "capability = 'temperature' AND uuid IS NOT NULL AND value > 30"


def stream_alert_frames(
    spark: SparkSession,
    data_dir: str,
    rule: str = ALERT_RULE,
    event: str = REPORT_EVENT,
    max_files_per_trigger: int | None = None,
    path: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Standing alert: every streamed broker record that meets ``rule`` is delivered as a frame, once.

    ``rule`` is a predicate as ``filter_readings`` takes it. With the same
    ``path`` and ``checkpoint`` a later run goes on where the last one
    stopped. Returns all frames delivered so far.
    """
    readings = decode_readings(inputs.message_stream(spark, data_dir, max_files_per_trigger))
    return _stream_once(frames.reading_frames(filter_readings(readings, rule), event), "stream_alert_frames", path, checkpoint)
