"""Document collections: exported or connector-backed collections of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_documents(spark: SparkSession, fmt: str = "json", path: str | None = None, **options: str) -> DataFrame:
    """A document collection with its schema taken from the data.

    ``fmt`` names the data source: ``json`` or ``parquet`` for exports, or a
    document-store connector such as ``mongodb`` where it is installed.
    Connector options (connection, database, collection, partitioner) are
    passed through unchanged.
    """
    reader = spark.read.format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path) if path else reader.load()
