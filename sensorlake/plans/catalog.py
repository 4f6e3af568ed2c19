"""Jobs that relate readings to the resource catalog and the capability list.

Spark broadcasts a catalog side that is within its byte threshold; otherwise
the joins shuffle and adaptive execution splits hot resource keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.values import normalized_name, numeric_value, reading_time, seconds_between
from sensorlake.operators.joins import attach_resources
from sensorlake.operators.readings import evaluate_once
from sensorlake.operators.stats import rollup_means
from sensorlake.plans import inputs
from sensorlake.plans.sqltext import numeric
from sensorlake.plans.sqltext import reading_time as sql_reading_time


def readings_with_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decoded reading with its resource's catalog number, district and status."""
    return attach_resources(inputs.decoded_messages(spark, data_dir), inputs.resources(spark, data_dir))


def readings_unknown_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per uuid that names no catalog resource."""
    per_uuid = (
        evaluate_once(inputs.decoded_messages(spark, data_dir).select("uuid"))
        .where(F.col("uuid").isNotNull())
        .groupBy("uuid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    known = inputs.resources(spark, data_dir).select("uuid")
    return per_uuid.join(known, "uuid", "left_anti")


def resources_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog resources with no reading in the archive."""
    reporting = inputs.archive(spark, data_dir).where(F.col("uuid").isNotNull()).select("uuid").distinct()
    return inputs.resources(spark, data_dir).select("uuid", "id").join(reporting, "uuid", "left_anti")


RESOURCES_WITHOUT_READINGS_SQL = """
SELECT r.uuid, r.id FROM resources r
WHERE NOT EXISTS (SELECT 1 FROM reading_archive a WHERE a.uuid = r.uuid)
"""


def unreported_capabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared (resource, capability) pairs with no archived reading of that pair."""
    declared = (
        inputs.resources(spark, data_dir)
        .select("uuid", F.explode("capabilities").alias("capability"))
        .where(F.col("capability").isNotNull())
        .distinct()
    )
    reported = inputs.archive(spark, data_dir).select("uuid", "capability").distinct()
    return declared.join(reported, ["uuid", "capability"], "left_anti")


UNREPORTED_CAPABILITIES_SQL = """
SELECT DISTINCT r.uuid, c.capability
FROM resources r, unnest(r.capabilities) AS c(capability)
WHERE c.capability IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reading_archive a WHERE a.uuid = r.uuid AND a.capability = c.capability)
"""


def _spec_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        inputs.specs(spark, data_dir).select(
            F.col("capability").alias("_spec_capability"), "unit", "min_value", "max_value"
        )
    )


def _out_of_range(value, lo, hi):
    return value.isNotNull() & ((value < lo) | (value > hi))


def readings_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived readings whose numeric value lies outside their capability's valid range."""
    specs = _spec_bounds(spark, data_dir)
    readings = inputs.archive(spark, data_dir).withColumn("_v", numeric_value("value"))
    joined = readings.join(specs, readings["capability"] == specs["_spec_capability"], "inner")
    return joined.where(_out_of_range(F.col("_v"), F.col("min_value"), F.col("max_value"))).select(
        "uuid", "capability", "timestamp", F.col("_v").alias("value"), "min_value", "max_value"
    )


READINGS_OUT_OF_RANGE_SQL = f"""
SELECT a.uuid, a.capability, a.timestamp, a.v AS value, s.min_value, s.max_value
FROM (SELECT uuid, capability, timestamp, {numeric()} AS v FROM reading_archive) a
JOIN capability_specs s ON a.capability = s.capability
WHERE a.v IS NOT NULL AND (a.v < s.min_value OR a.v > s.max_value)
"""


def _with_district(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = (
        inputs.resources(spark, data_dir).select(F.col("uuid").alias("_resource_uuid"), "district")
    )
    readings = inputs.archive(spark, data_dir)
    return readings.join(catalog, readings["uuid"] == catalog["_resource_uuid"], "inner").drop("_resource_uuid")


def capability_district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading counts and mean values per (district, capability), per district and in total."""
    return rollup_means(_with_district(spark, data_dir), ["district", "capability"])


CAPABILITY_DISTRICT_ROLLUP_SQL = f"""
SELECT district, capability, CAST(grouping(district) + grouping(capability) AS INTEGER) AS level,
       count(*) AS n, avg(v) AS mean_value
FROM (SELECT r.district, a.capability, {numeric('a.value')} AS v
      FROM reading_archive a JOIN resources r ON a.uuid = r.uuid)
GROUP BY ROLLUP (district, capability)
"""


def capability_report_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per district and known capability: unit, readings, numeric readings, mean and out-of-range count."""
    specs = _spec_bounds(spark, data_dir)
    readings = _with_district(spark, data_dir).withColumn("_v", numeric_value("value"))
    joined = readings.join(specs, readings["capability"] == specs["_spec_capability"], "inner")
    outside = _out_of_range(F.col("_v"), F.col("min_value"), F.col("max_value"))
    return joined.groupBy("district", "capability", "unit").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("_v").alias("n_numeric"),
        F.avg("_v").alias("mean_value"),
        F.count(F.when(outside, 1)).alias("n_out_of_range"),
    )


CAPABILITY_REPORT_JOINED_SQL = f"""
SELECT r.district, a.capability, s.unit, count(*) AS n, count(a.v) AS n_numeric, avg(a.v) AS mean_value,
       count(CASE WHEN a.v IS NOT NULL AND (a.v < s.min_value OR a.v > s.max_value) THEN 1 END) AS n_out_of_range
FROM (SELECT uuid, capability, {numeric()} AS v FROM reading_archive) a
JOIN resources r ON a.uuid = r.uuid
JOIN capability_specs s ON a.capability = s.capability
GROUP BY r.district, a.capability, s.unit
"""


def set_compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources seen on the broker, on gateway lines, or both."""
    broker = evaluate_once(inputs.decoded_messages(spark, data_dir).select("uuid")).where(F.col("uuid").isNotNull())
    gateway = evaluate_once(inputs.decoded_lines(spark, data_dir).select("uuid")).where(F.col("uuid").isNotNull())
    broker, gateway = broker.distinct(), gateway.distinct()
    broker = broker.withColumn("_broker", F.lit(True))
    gateway = gateway.withColumn("_lines", F.lit(True))
    both = broker.join(gateway, "uuid", "full_outer")
    side = (
        F.when(F.col("_broker") & F.col("_lines"), "both")
        .when(F.col("_broker").isNotNull(), "messages_only")
        .otherwise("lines_only")
    )
    return both.select("uuid", side.alias("side"))


def stale_resources(spark: SparkSession, data_dir: str, silent_hours: float = 24.0) -> DataFrame:
    """Per catalog resource: its latest archived reading time and whether it has gone silent.

    ``silent_hours`` is measured back from the newest reading time in the
    whole archive (a scalar subquery, not a join). A resource that never
    reported is stale, with NULL last reading and silence. Readings are
    aggregated per uuid before the catalog join.
    """
    timed = inputs.archive(spark, data_dir).select("uuid", reading_time("timestamp").alias("t"))
    last = timed.groupBy("uuid").agg(F.max("t").alias("last_reading"))
    newest = last.agg(F.max("last_reading").alias("newest")).scalar()
    silence = seconds_between(newest, F.col("last_reading")) / 3_600
    joined = inputs.resources(spark, data_dir).select("uuid", "id", "status").join(last, "uuid", "left")
    return joined.select(
        "uuid",
        "id",
        "status",
        "last_reading",
        silence.alias("silent_hours"),
        (F.col("last_reading").isNull() | (silence > F.lit(silent_hours))).alias("stale"),
    )


STALE_RESOURCES_SQL = f"""
WITH t AS (SELECT uuid, {sql_reading_time()} AS t FROM reading_archive),
last AS (SELECT uuid, max(t) AS last_reading FROM t WHERE t IS NOT NULL GROUP BY uuid),
newest AS (SELECT max(t) AS newest FROM t)
SELECT r.uuid, r.id, r.status, l.last_reading,
       epoch_us(n.newest - l.last_reading) / 3600e6 AS silent_hours,
       l.last_reading IS NULL OR epoch_us(n.newest - l.last_reading) / 3600e6 > 24 AS stale
FROM resources r LEFT JOIN last l ON r.uuid = l.uuid, newest n
"""


def undeclared_capability_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived readings of registered resources whose capability the resource does not declare.

    The capability text is compared after trimming and lower-casing, so
    'Temperature' counts as the declared 'temperature'. One row per (uuid,
    capability text) with the number of such readings. Readings are counted
    per pair before the joins, so the joins see one row per pair.
    """
    pairs = (
        inputs.archive(spark, data_dir)
        .where(F.col("uuid").isNotNull() & F.col("capability").isNotNull())
        .groupBy("uuid", "capability")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    resources = inputs.resources(spark, data_dir)
    declared = (
        resources.select("uuid", F.explode("capabilities").alias("_declared"))
        .where(F.col("_declared").isNotNull())
        .select("uuid", normalized_name("_declared").alias("_norm"))
        .distinct()
    )
    registered = pairs.join(resources.select("uuid"), "uuid", "inner")
    return (
        registered.withColumn("_norm", normalized_name("capability"))
        .join(declared, ["uuid", "_norm"], "left_anti")
        .select("uuid", "capability", "n")
    )


UNDECLARED_CAPABILITY_READINGS_SQL = r"""
SELECT a.uuid, a.capability, count(*) AS n
FROM reading_archive a JOIN resources r ON a.uuid = r.uuid
WHERE a.capability IS NOT NULL
  AND NOT EXISTS (
    SELECT 1 FROM (SELECT uuid, unnest(capabilities) AS c FROM resources) d
    WHERE d.uuid = a.uuid AND d.c IS NOT NULL
      AND lower(regexp_replace(d.c, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(a.capability, '^\s+|\s+$', '', 'g'))
  )
GROUP BY a.uuid, a.capability
"""
