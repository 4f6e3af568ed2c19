"""Report frames for readings and for arbitrary query results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorlake.functions.frames import READING_FIELDS, REPORT_EVENT, REPORT_TOPIC, positional_frame, reading_frame


def reading_frames(readings: DataFrame, event: str = REPORT_EVENT, topic: str = REPORT_TOPIC) -> DataFrame:
    """One frame per reading; the payload holds uuid, capability, timestamp and value by name."""
    return readings.select(reading_frame(READING_FIELDS, event, topic).alias("frame"))


def query_frames(result: DataFrame, event: str = REPORT_EVENT, topic: str = REPORT_TOPIC) -> DataFrame:
    """One frame per result row; the payload value is the row as an array in column order."""
    return result.select(positional_frame(result.columns, event, topic).alias("frame"))
