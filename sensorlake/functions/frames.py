"""Column expressions that render report frames.

A report frame is the JSON envelope a report channel receives:
``{"topic": ..., "event": ..., "payload": ..., "ref": null}``. Frames are built
with ``to_json`` on the executors, so no row passes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.values import as_column

# Envelope values of the report channel: the topic every frame is sent on, the
# event of a data frame, and the event of the frame that opens a connection.
REPORT_TOPIC = "alerts:lobby"
REPORT_EVENT = "new_report"
JOIN_EVENT = "phx_join"

READING_FIELDS = ("uuid", "capability", "timestamp", "value")

_KEEP_NULLS = {"ignoreNullFields": "false"}


def frame(payload: Column, event: str = REPORT_EVENT, topic: str = REPORT_TOPIC) -> Column:
    """A frame around a payload struct, as compact JSON text; NULLs are written as null."""
    envelope = F.struct(
        F.lit(topic).alias("topic"),
        F.lit(event).alias("event"),
        payload.alias("payload"),
        F.lit(None).cast("string").alias("ref"),
    )
    return F.to_json(envelope, _KEEP_NULLS)


def join_frame_text(topic: str = REPORT_TOPIC) -> str:
    """The frame that opens a connection to the report channel."""
    return '{"topic":"%s","event":"%s","payload":{},"ref":null}' % (topic, JOIN_EVENT)


def reading_frame(
    fields: Sequence[str] = READING_FIELDS, event: str = REPORT_EVENT, topic: str = REPORT_TOPIC
) -> Column:
    """A frame whose payload holds the named reading fields."""
    payload = F.struct(*[as_column(f).alias(f) for f in fields])
    return frame(payload, event, topic)


def positional_frame(columns: Sequence[str], event: str = REPORT_EVENT, topic: str = REPORT_TOPIC) -> Column:
    """A frame whose payload value is the row as an array, in column order, without names.

    Each column is cast to VARIANT so the array keeps mixed JSON types:
    strings stay strings, numbers stay numbers, NULL becomes null.
    """
    values = F.array(*[as_column(c).cast("variant") for c in columns])
    return frame(F.struct(values.alias("value")), event, topic)
