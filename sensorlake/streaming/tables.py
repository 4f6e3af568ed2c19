"""Tables written from micro-batches: snapshots and keyed change logs.

Snapshots (``snapshot_writer``) store each micro-batch's complete result of a
complete-mode aggregate as ``<table>/version=<n>``. A version is complete
once Spark's output committer has written its ``_SUCCESS`` marker; readers
take the newest complete version and never see a half-written one. Writing
version ``n`` overwrites any earlier attempt of the same batch, so a batch
re-run after a restart replaces its own output. Each writer keeps a bounded
number of the versions it wrote in its run and removes older ones.

Keyed tables (``changelog_writer``) hold the result of an update-mode
stateful query, whose state store already merges every micro-batch into
one current row per key. Each micro-batch appends only its changed rows as
``<table>/deltas/batch_id=<n>``, and every ``compact_every`` batches the
newest base and the deltas after it fold into ``<table>/base/version=<n>``.
``read_changelog`` returns, per key, the row of the highest batch: the
current table. Writing costs what the batch changed, not the table size,
and every write is an overwrite of its own batch number, so restarts never
apply a batch twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sensorlake.streaming import storage

VERSION_PREFIX = "version="
DEFAULT_KEEP = 3


def complete_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers of ``table`` that have been fully written, ascending."""
    versions = []
    for name in storage.list_names(spark, table):
        if not name.startswith(VERSION_PREFIX):
            continue
        number = int(name[len(VERSION_PREFIX):])
        if storage.exists(spark, f"{table}/{name}/_SUCCESS"):
            versions.append(number)
    return sorted(versions)


def read_version(spark: SparkSession, table: str, version: int, schema: StructType | None = None) -> DataFrame:
    """One stored version of a versioned table."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table}/{VERSION_PREFIX}{version}")


def read_latest(spark: SparkSession, table: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The newest complete version (older than ``before`` if given); no rows if there is none."""
    versions = [v for v in complete_versions(spark, table) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return read_version(spark, table, versions[-1], schema)


class _VersionWriter:
    def __init__(self, table: str, keep: int):
        if keep < 1:
            raise ValueError("keep must be at least 1")
        self.table = table.rstrip("/")
        self.keep = keep
        self.written: list[int] = []

    def _write(self, result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(f"{self.table}/{VERSION_PREFIX}{batch_id}")
        if batch_id not in self.written:
            self.written.append(batch_id)
        while len(self.written) > self.keep:
            old = self.written.pop(0)
            storage.delete(result.sparkSession, f"{self.table}/{VERSION_PREFIX}{old}")


class snapshot_writer(_VersionWriter):
    """``foreachBatch`` function that stores each micro-batch result as version ``batch_id``."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch, batch_id)


DELTAS = "deltas"
BASE = "base"
BATCH_COLUMN = "batch_id"


def read_changelog(
    spark: SparkSession,
    table: str,
    schema: StructType,
    keys: Sequence[str],
    upto: int | None = None,
    base_before: int | None = None,
) -> DataFrame:
    """The current keyed table: per key, the row written by the highest batch (up to ``upto``).

    ``base_before`` limits the base versions used to those older than it;
    compaction of batch n reads bases before n, so a re-run of batch n never
    reads the folder it is about to overwrite.
    """
    versions = [
        v
        for v in complete_versions(spark, f"{table}/{BASE}")
        if (upto is None or v <= upto) and (base_before is None or v < base_before)
    ]
    base_version = versions[-1] if versions else -1
    parts = []
    if versions:
        base = read_version(spark, f"{table}/{BASE}", base_version, schema)
        parts.append(base.withColumn(BATCH_COLUMN, F.lit(base_version)))
    if storage.exists(spark, f"{table}/{DELTAS}"):
        delta_schema = StructType([*schema.fields, StructField(BATCH_COLUMN, IntegerType())])
        deltas = spark.read.schema(delta_schema).parquet(f"{table}/{DELTAS}").where(F.col(BATCH_COLUMN) > base_version)
        if upto is not None:
            deltas = deltas.where(F.col(BATCH_COLUMN) <= upto)
        parts.append(deltas)
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    others = [f.name for f in schema.fields if f.name not in keys]
    newest = F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(c) for c in others])).alias("_newest")
    return rows.groupBy(*keys).agg(newest).select(*[F.col(f.name) if f.name in keys else F.col(f"_newest.{f.name}") for f in schema.fields])


class changelog_writer:
    """``foreachBatch`` function for update-mode results: append changed rows, compact periodically.

    The micro-batch holds the current row of every key it changed. It is
    written as delta ``batch_id``; every ``compact_every`` batches the base
    and newer deltas fold into a new base version, so reads stay bounded.
    """

    def __init__(self, table: str, keys: Sequence[str], compact_every: int = 10):
        self.table = table.rstrip("/")
        self.keys = tuple(keys)
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.table}/{DELTAS}/{BATCH_COLUMN}={batch_id}")
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            spark = batch.sparkSession
            current = read_changelog(spark, self.table, batch.schema, self.keys, upto=batch_id, base_before=batch_id)
            current.write.mode("overwrite").parquet(f"{self.table}/{BASE}/{VERSION_PREFIX}{batch_id}")
