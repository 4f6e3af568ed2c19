"""DuckDB expressions that state the value rules of the jobs in plain SQL.

They are the SQL counterparts of ``sensorlake.functions.values`` and are used
to build reference queries that check the Spark jobs on the same tables.
"""

from __future__ import annotations

# Decimal number text after trimming blanks, as in functions.values.DECIMAL_PATTERN.
DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# ISO-8601 date-time text, as in functions.values.DATETIME_PATTERN.
DATETIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
OFFSET_RE = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def numeric(col: str = "value") -> str:
    """DuckDB expression: the column's text, blanks trimmed, as DOUBLE when it is a decimal number, else NULL."""
    return f"(CASE WHEN regexp_full_match(trim({col}), '{DECIMAL_RE}') THEN TRY_CAST(trim({col}) AS DOUBLE) END)"


def reading_time(col: str = "timestamp") -> str:
    """DuckDB expression: the column's ISO-8601 date-time text as TIMESTAMPTZ (no offset means UTC), else NULL."""
    zoned = f"(CASE WHEN regexp_matches({col}, '{OFFSET_RE}') THEN {col} ELSE {col} || 'Z' END)"
    return f"(CASE WHEN regexp_full_match({col}, '{DATETIME_RE}') THEN TRY_CAST({zoned} AS TIMESTAMPTZ) END)"
