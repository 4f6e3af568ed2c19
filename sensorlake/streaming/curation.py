"""Curated readings: typed, unrepeated and stored by day, with the rest in quarantine."""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.values import normalized_name, numeric_value, reading_time, utc_day
from sensorlake.operators.readings import evaluate_once
from sensorlake.sources.archive import READING_COLUMNS, READING_SCHEMA
from sensorlake.streaming import storage

EPOCH_MILLIS = r"^[0-9]{13}$"
CURATED_SCHEMA = "uuid string, capability string, reading_time timestamp, value string, number double, copies bigint, day date"
LEDGER = "_ledger"


class Entry(NamedTuple):
    """One run: its name, the rows of the archive, and how many of them are in the table and in quarantine."""

    run: str
    archived: int
    curated: int
    quarantined: int


def any_reading_time(text: str = "timestamp") -> Column:
    """The instant of an ISO-8601 date-time or of 13 digits, which are milliseconds since 1970."""
    millis = F.when(F.col(text).rlike(EPOCH_MILLIS), F.timestamp_millis(F.col(text).try_cast("bigint")))
    return F.coalesce(reading_time(text), millis)


def ledger(spark: SparkSession, table: str) -> Entry | None:
    """The newest complete run of a curated table."""
    runs = [int(name.removesuffix(".json")) for name in storage.list_names(spark, f"{table}/{LEDGER}") if name.endswith(".json")]
    return Entry(**json.loads(storage.read_text(spark, f"{table}/{LEDGER}/{max(runs)}.json"))) if runs else None


def curate(readings: DataFrame, capabilities: DataFrame, table: str) -> Entry:
    """Store ``readings`` as a curated table and a quarantine below ``table``.

    A reading is usable if it has a uuid, a reading time and a capability
    that, without surrounding white space and in lower case, is in
    ``capabilities``. Usable readings equal in uuid, capability, time and
    value text become one row that counts its ``copies``. All others go to
    the quarantine unchanged.

    A run writes folders of its own and enters the ledger only if its counts
    add up to the rows given. Readers follow the ledger, so a run that is
    stopped changes nothing, and one that is repeated gives the same table.
    """
    spark, run = readings.sparkSession, uuid.uuid4().hex[:12]
    names = capabilities.select(F.col("capability").alias("_known")).where(F.col("_known").isNotNull()).distinct()
    parsed = evaluate_once(readings.select(*READING_COLUMNS, normalized_name("capability").alias("_name"), any_reading_time().alias("_t")))
    marked = parsed.join(names, F.col("_name") == F.col("_known"), "left").withColumn(
        "_usable", F.col("uuid").isNotNull() & F.col("_known").isNotNull() & F.col("_t").isNotNull()
    )
    merged = (
        marked.where("_usable")
        .groupBy("uuid", F.col("_name").alias("capability"), F.col("_t").alias("reading_time"), "value")
        .agg(F.count("*").alias("copies"))
        .select("uuid", "capability", "reading_time", "value", numeric_value("value").alias("number"), "copies", utc_day("reading_time").alias("day"))
    )
    curated, refused = Observation(), Observation()
    # Rows of one day meet in a few tasks, so that a day gets few files; a part number spreads large days.
    spread = merged.repartition("day", F.pmod(F.xxhash64("uuid", "capability", "reading_time"), F.lit(16)))
    spread.observe(curated, F.coalesce(F.sum("copies"), F.lit(0)).alias("n")).write.partitionBy("day").parquet(f"{table}/curated/run={run}")
    marked.where("NOT _usable").select(*READING_COLUMNS).observe(refused, F.count("*").alias("n")).write.parquet(f"{table}/quarantine/run={run}")
    entry = Entry(run, readings.count(), curated.get["n"], refused.get["n"])
    if entry.archived != entry.curated + entry.quarantined:
        raise RuntimeError(f"Readings are missing or repeated: {entry}")
    done = [name for name in storage.list_names(spark, f"{table}/{LEDGER}") if name.endswith(".json")]
    storage.publish_text(spark, f"{table}/{LEDGER}/{len(done) + 1}.json", json.dumps(entry._asdict()))
    return entry


def read_curated(spark: SparkSession, table: str) -> DataFrame:
    """The curated table; filters on ``day`` read only the folders of those days."""
    entry = ledger(spark, table)
    return spark.read.schema(CURATED_SCHEMA).parquet(f"{table}/curated/run={entry.run}") if entry else spark.createDataFrame([], CURATED_SCHEMA)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The readings that could not be used, as they were given."""
    entry = ledger(spark, table)
    return spark.read.schema(READING_SCHEMA).parquet(f"{table}/quarantine/run={entry.run}") if entry else spark.createDataFrame([], READING_SCHEMA)
