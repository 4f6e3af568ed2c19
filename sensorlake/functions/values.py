"""Column expressions that read the text fields of a reading.

Every field of a reading arrives as text. These helpers turn that text into
numbers, instants and days with built-in Spark expressions only, so they stay
inside whole-stage code generation and never fail a job on dirty input: text
that does not read cleanly becomes NULL.

All time arithmetic is done on microseconds since the epoch, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  Checked after trimming blanks.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number, for BIGINT and INT values.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# A calendar date, for DATE values.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# An ISO-8601 date-time: date, 'T' or a blank, hh:mm:ss, optional fraction,
# optional 'Z' or +hh:mm / -hh:mm offset.  No offset means UTC.
DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def as_column(c: str | Column) -> Column:
    """A column given by name or as a Column."""
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: str | Column) -> Column:
    """Bytes or text as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(as_column(c).cast("string"))


def trimmed(c: str | Column) -> Column:
    """Text with surrounding blanks removed."""
    return F.trim(as_column(c))


def finite(number: Column) -> Column:
    """The number, or NULL where it is infinite."""
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def numeric_value(c: str | Column = "value") -> Column:
    """The value text read as a decimal number, as DOUBLE.

    Surrounding blanks are ignored. Anything else (words, JSON, booleans,
    '1,5', '' or NULL) gives NULL instead of an error, as do numbers beyond
    the range of DOUBLE.
    """
    text = trimmed(c)
    return finite(F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def integer_value(c: str | Column = "value") -> Column:
    """The value text read as a whole number, as BIGINT; NULL otherwise."""
    text = trimmed(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def boolean_value(c: str | Column = "value") -> Column:
    """'true' or 'false' (any case, blanks ignored) as BOOLEAN; NULL otherwise."""
    text = F.lower(trimmed(c))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def reading_time(c: str | Column = "timestamp") -> Column:
    """The reading time text as an instant (TIMESTAMP), or NULL.

    Accepts ISO-8601 date-times with 'T' or a blank between date and time, an
    optional fraction and an optional 'Z' or +hh:mm/-hh:mm offset, which is
    applied; without an offset the time is UTC whatever the session time zone.
    Epoch digits, words and impossible dates give NULL.
    """
    text = as_column(c)
    zoned = F.when(text.rlike(OFFSET_PATTERN), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(DATETIME_PATTERN), zoned.try_cast("timestamp"))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    micros = F.unix_micros(as_column(ts))
    return F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int"))


def utc_floor(ts: str | Column, micros_per_unit: int) -> Column:
    """An instant rounded down to a whole multiple of a unit since the epoch."""
    micros = F.unix_micros(as_column(ts))
    return F.timestamp_micros(F.floor(micros / micros_per_unit) * micros_per_unit)


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return utc_floor(ts, MICROS_PER_HOUR)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """later - earlier in seconds, as DOUBLE with microsecond precision."""
    return (F.unix_micros(as_column(later)) - F.unix_micros(as_column(earlier))) / MICROS_PER_SECOND


def normalized_name(c: str | Column) -> Column:
    """Name text with leading and trailing white space removed, lower-cased."""
    return F.lower(F.regexp_replace(as_column(c), r"^\s+|\s+$", ""))


def utc_wall_clock(ts: str | Column) -> Column:
    """An instant as UTC wall-clock time (TIMESTAMP_NTZ), computed from epoch microseconds.

    Exact for every instant and every session time zone, daylight-saving
    changes included.
    """
    micros = F.unix_micros(as_column(ts))
    days = F.floor(micros / MICROS_PER_DAY)
    rest = micros - days * MICROS_PER_DAY
    date = F.date_from_unix_date(days.cast("int"))
    seconds = (rest % (60 * MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)
    return F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        F.floor(rest / MICROS_PER_HOUR).cast("int"),
        F.floor((rest % MICROS_PER_HOUR) / (60 * MICROS_PER_SECOND)).cast("int"),
        seconds.cast("decimal(8,6)"),
    )


def utc_iso_text(ts: str | Column) -> Column:
    """An instant as ISO-8601 UTC text with microseconds, e.g. 2026-03-01T10:00:00.000000Z."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
