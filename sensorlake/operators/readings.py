"""Transforms of reading tables and streams: typing, filtering, projection."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    TimestampType,
)

from sensorlake.functions.frames import READING_FIELDS
from sensorlake.functions.values import (
    DATE_PATTERN,
    boolean_value,
    finite,
    integer_value,
    numeric_value,
    reading_time,
    trimmed,
)

DEFAULT_PREDICATE = "capability = 'temperature'"


def _parse_type(value_type: str | DataType) -> DataType:
    if isinstance(value_type, DataType):
        return value_type
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(value_type)


def typed_value(value: Column, value_type: str | DataType = "double") -> Column:
    """Value text converted to ``value_type``; text not readable as that type gives NULL.

    Numbers must be decimal text (blanks around are ignored), whole numbers
    for integer types, true/false for BOOLEAN, an ISO-8601 date-time for
    TIMESTAMP, yyyy-mm-dd for DATE, a JSON object for struct and map types and
    a JSON array for array types. DECIMAL keeps all digits of the text. Other
    types are refused.
    """
    target = _parse_type(value_type)
    if isinstance(target, StringType):
        return value
    if isinstance(target, DecimalType):
        return F.when(numeric_value(value).isNotNull(), trimmed(value).try_cast(target))
    if isinstance(target, DoubleType):
        return numeric_value(value)
    if isinstance(target, FloatType):
        return finite(numeric_value(value).try_cast(target))
    if isinstance(target, (LongType, IntegerType, ShortType, ByteType)):
        return integer_value(value).try_cast(target)
    if isinstance(target, BooleanType):
        return boolean_value(value)
    if isinstance(target, TimestampType):
        return reading_time(value)
    text = trimmed(value)
    if isinstance(target, DateType):
        return F.when(text.rlike(DATE_PATTERN), text.try_cast(target))
    if not isinstance(target, (StructType, MapType, ArrayType)):
        raise ValueError(f"Reading values can't be typed as {target.simpleString()}")
    opening = "[" if isinstance(target, ArrayType) else "{"
    is_json = text.startswith(opening) & F.get_json_object(text, "$").isNotNull()
    return F.when(is_json, F.from_json(text, target, {"mode": "PERMISSIVE"}))


def typed_readings(readings: DataFrame, value_type: str | DataType = "double") -> DataFrame:
    """Readings in the reading schema with ``value`` of the chosen type.

    uuid, capability and timestamp are copied; no row is dropped and dirty
    values never fail the job.
    """
    return readings.select(
        "uuid", "capability", "timestamp", typed_value(F.col("value"), value_type).alias("value")
    )


#: ``value`` next to a number, as in ``value > 15``, ``15 < value``, ``value IN (1, 2)`` or ``CAST(value AS DOUBLE)``. Quoted text is passed over.
_NUMBER_TEST = re.compile(
    r"""'(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*"
    | (?P<before> [\d.] \s* (?: [<>!=]{1,3} | [-+*/%] ) \s* | \bcast \s* \( \s* (?= value \s+ as \s+ (?: double|float|real|dec|numeric|bigint|int|long|smallint|tinyint ) ) )
      value \b
    | \b value \b (?= \s* (?: [<>!=]{1,3} | [-+*/%] | (?:not\s+)? between \b | (?:not\s+)? in \s* \( ) \s* [-+]? [.]? \d )""",
    re.VERBOSE | re.IGNORECASE,
)


def _compares_numbers(predicate: str) -> str:
    """``predicate`` with ``number`` in place of ``value`` wherever that is compared with a number."""
    return _NUMBER_TEST.sub(lambda m: m[0] if m[0][0] in "'\"" else f"{m['before'] or ''}number", predicate)


def filter_readings(
    readings: DataFrame, predicate: str | Column = DEFAULT_PREDICATE, value_type: str | None = "auto"
) -> DataFrame:
    """Readings for which a predicate is true; false and NULL drop the row.

    Duplicates are kept and the columns are returned unchanged. Text
    comparisons are exact. The predicate may use one more column, ``number``:
    the numeric value of ``value``, NULL for unreadable text, which thereby
    never matches and never fails the job. In SQL, ``value`` next to a number
    (``value > 15``) means the same; inside a function call write ``number``.
    ``value_type="double"`` (or another type) reads ``value`` as that type
    everywhere, and ``None`` evaluates the predicate as it is. Works on tables
    and streams; on Parquet input the predicate reaches the scan.
    """
    is_text = isinstance(readings.schema["value"].dataType, StringType) if "value" in readings.columns else False
    if value_type == "auto" and is_text and "number" not in readings.columns:
        condition = F.expr(_compares_numbers(predicate)) if isinstance(predicate, str) else predicate
        return readings.withColumn("number", numeric_value("value")).where(condition).drop("number")
    condition = F.expr(predicate) if isinstance(predicate, str) else predicate
    if value_type in ("auto", None):
        return readings.where(condition)
    columns = readings.columns
    original = F.struct(*[F.col(c) for c in columns]).alias("_reading")
    typed = readings.select(original, *[c for c in columns if c != "value"], typed_value(F.col("value"), value_type).alias("value"))
    return typed.where(condition).select("_reading.*")


def numeric_values(readings: DataFrame) -> DataFrame:
    """Each reading's value as DOUBLE, unreadable text as NULL; one row per reading."""
    return readings.select(numeric_value("value").alias("value"))


def select_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Named columns only, values unchanged; an unknown name fails the job."""
    return df.select(*columns)


def as_readings(df: DataFrame) -> DataFrame:
    """The four reading columns in their usual order."""
    return df.select(*READING_FIELDS)


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once per row before later filters.

    Catalyst pushes filters below projections and copies the projected
    expressions into the filter, so an expensive column that is both
    filtered on and returned (a JSON field, a parsed reading time) is
    computed twice or more. Passing each row through a one-element ``inline``
    generator keeps later filters above it. It also stops column pruning
    below it, so select only the needed columns first. It pays off when the
    filter keeps most rows (``uuid IS NOT NULL``); for a selective filter
    (one capability) inline evaluation is cheaper, because the other
    columns are then computed only for the rows that pass.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
