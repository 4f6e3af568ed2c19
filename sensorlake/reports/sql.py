"""SQL reports over the tables of a session."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def register_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Make DataFrames queryable by name in this session (temporary views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_report(spark: SparkSession, query: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """The result of a SQL query over session tables, live tables included, undelivered.

    Values are bound as named parameters (``:name`` in the query) rather
    than pasted into the text. The result stays a distributed DataFrame.
    """
    return spark.sql(query, args=dict(args) if args else None)
