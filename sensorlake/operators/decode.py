"""Decoding broker records and message text into readings.

A reading message is a JSON object with the fields uuid, capability,
timestamp and value. Decoding is a plain projection: it never drops a row,
and anything that does not hold such an object gives NULL fields.

Field extraction uses ``get_json_object`` per field. It keeps the first of
repeated names, accepts single-quoted objects, ignores text after the first
complete object, returns strings unescaped and nested values as compact JSON,
and gives NULL for malformed, empty, array or non-JSON text. Catalyst drops
the extraction of fields a query does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sensorlake.functions.frames import READING_FIELDS
from sensorlake.functions.values import utf8_text


def message_text(df: DataFrame, column: str = "value") -> Column:
    """The message column as text: bytes are read as UTF-8, text is taken as is."""
    if isinstance(df.schema[column].dataType, BinaryType):
        return utf8_text(column)
    return F.col(column)


def decode_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Broker records as text ``key`` and ``value``; other columns are dropped.

    Invalid UTF-8 byte sequences become U+FFFD; blanks, byte-order marks,
    NUL characters and case are kept. ``keep`` names extra columns to carry.
    """
    return records.select(*keep, message_text(records, "key").alias("key"), message_text(records, "value").alias("value"))


def reading_columns(text: Column, fields: Sequence[str] = READING_FIELDS) -> list[Column]:
    """One text column per reading field, extracted from message text."""
    return [F.get_json_object(text, f"$.{name}").alias(name) for name in fields]


def decode_readings(messages: DataFrame, column: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One reading per message: uuid, capability, timestamp and value as text.

    ``column`` holds the message as bytes or text. ``keep`` names columns of
    the input to carry in front of the reading fields, such as the broker
    topic, partition, offset and timestamp.
    """
    text = message_text(messages, column)
    return messages.select(*keep, *reading_columns(text))


def decode_lines(lines: DataFrame, column: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One reading per text line, by the same rules as ``decode_readings``.

    Blanks and carriage returns around the object do not matter; empty,
    keepalive and junk lines give four NULLs.
    """
    return decode_readings(lines, column, keep)
