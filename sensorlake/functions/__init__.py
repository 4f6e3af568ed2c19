"""Column expressions: typed views of reading text and report frames."""

from sensorlake.functions.frames import (
    JOIN_EVENT,
    READING_FIELDS,
    REPORT_EVENT,
    REPORT_TOPIC,
    join_frame_text,
    positional_frame,
    reading_frame,
)
from sensorlake.functions.values import (
    boolean_value,
    integer_value,
    normalized_name,
    numeric_value,
    reading_time,
    seconds_between,
    utc_day,
    utc_hour,
    utf8_text,
)

__all__ = [
    "JOIN_EVENT",
    "READING_FIELDS",
    "REPORT_EVENT",
    "REPORT_TOPIC",
    "boolean_value",
    "integer_value",
    "join_frame_text",
    "normalized_name",
    "numeric_value",
    "positional_frame",
    "reading_frame",
    "reading_time",
    "seconds_between",
    "utc_day",
    "utc_hour",
    "utf8_text",
]
