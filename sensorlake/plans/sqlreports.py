"""SQL reports over the session tables.

The report query is the way users ask for anything the named jobs do not
cover: joins, grouping sets, window functions, top-k, set operations and
scalar functions are all plain Spark SQL, run by ``sql_report`` over session
views. Besides the stored tables, the view ``typed_readings`` adds to each
archive row its numeric value (``value_num``), its reading time
(``reading_time``, an instant) and that time as UTC wall-clock time
(``reading_time_utc``), so reports can use the value and time rules without
restating them.

Each report below has its Spark SQL text and a DuckDB statement of the same
result, used to check it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.functions.values import numeric_value, reading_time, utc_wall_clock
from sensorlake.plans import inputs
from sensorlake.plans.sqltext import numeric
from sensorlake.plans.sqltext import reading_time as sql_reading_time
from sensorlake.reports.sql import register_tables, sql_report


def typed_readings_view(archive: DataFrame) -> DataFrame:
    """Archive rows with numeric value, reading time and reading time as UTC wall-clock time."""
    moment = reading_time("timestamp")
    return archive.select(
        "*",
        numeric_value("value").alias("value_num"),
        moment.alias("reading_time"),
        utc_wall_clock(moment).alias("reading_time_utc"),
    )


def register_report_tables(spark: SparkSession, data_dir: str) -> None:
    """Session views: reading_archive, resources, capability_specs and typed_readings."""
    archive = inputs.archive(spark, data_dir)
    register_tables(
        spark,
        {
            inputs.ARCHIVE: archive,
            inputs.RESOURCES: inputs.resources(spark, data_dir),
            inputs.SPECS: inputs.specs(spark, data_dir),
            "typed_readings": typed_readings_view(archive),
        },
    )


def run_report(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Register the session views over ``data_dir`` and run ``query`` on them."""
    register_report_tables(spark, data_dir)
    return sql_report(spark, query)


# The typed_readings view written for DuckDB, put in front of the DuckDB statements.
_DUCK_TYPED = f"""
WITH typed_readings AS (
  SELECT *, {numeric()} AS value_num, {sql_reading_time()} AS reading_time,
         timezone('UTC', {sql_reading_time()}) AS reading_time_utc
  FROM reading_archive
)
"""

# Inner and outer equi-joins: readings and resources per district and status.
READINGS_PER_DISTRICT_STATUS_SQL = """
SELECT r.district, r.status, CAST(coalesce(sum(a.n), 0) AS bigint) AS n_readings, count(DISTINCT r.uuid) AS n_resources
FROM resources r LEFT JOIN (SELECT uuid, count(*) AS n FROM reading_archive GROUP BY uuid) a ON a.uuid = r.uuid
GROUP BY r.district, r.status
"""


def sql_join_equi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and resources per district and status (left outer equi-join)."""
    return run_report(spark, data_dir, READINGS_PER_DISTRICT_STATUS_SQL)


# Existence tests: resources that reported temperature but never humidity.
TEMPERATURE_WITHOUT_HUMIDITY_SQL = """
SELECT r.uuid, r.id, r.status FROM resources r
WHERE EXISTS (SELECT 1 FROM (SELECT DISTINCT uuid FROM reading_archive WHERE capability = 'temperature') t WHERE t.uuid = r.uuid)
  AND NOT EXISTS (SELECT 1 FROM (SELECT DISTINCT uuid FROM reading_archive WHERE capability = 'humidity') h WHERE h.uuid = r.uuid)
"""


def sql_join_semi_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources with temperature readings and no humidity reading (EXISTS and NOT EXISTS)."""
    return run_report(spark, data_dir, TEMPERATURE_WITHOUT_HUMIDITY_SQL)


# Range join: readings whose numeric value lies inside their capability's valid range.
READINGS_IN_RANGE_SQL = """
SELECT s.capability, count(*) AS n_in_range, min(t.value_num) AS lowest, max(t.value_num) AS highest
FROM typed_readings t JOIN capability_specs s
  ON t.capability = s.capability AND t.value_num BETWEEN s.min_value AND s.max_value
GROUP BY s.capability
"""
READINGS_IN_RANGE_DUCKDB_SQL = _DUCK_TYPED + READINGS_IN_RANGE_SQL


def sql_join_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capability, readings inside the valid range (join on capability and a BETWEEN range)."""
    return run_report(spark, data_dir, READINGS_IN_RANGE_SQL)


# Grouped aggregates with HAVING: busy (resource, capability) series.
BUSY_SERIES_SQL = """
SELECT uuid, capability, count(*) AS n, count(value_num) AS n_numeric, avg(value_num) AS mean_value,
       min(value_num) AS min_value, max(value_num) AS max_value
FROM typed_readings WHERE uuid IS NOT NULL
GROUP BY uuid, capability HAVING count(*) >= 20
"""
BUSY_SERIES_DUCKDB_SQL = _DUCK_TYPED + BUSY_SERIES_SQL


def sql_group_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (resource, capability) with at least 20 readings: counts and value statistics."""
    return run_report(spark, data_dir, BUSY_SERIES_SQL)


# Distinct rows and distinct counts per capability.
DISTINCT_READINGS_SQL = """
SELECT capability, count(*) AS n_distinct_rows, count(DISTINCT uuid) AS n_resources,
       count(DISTINCT value) AS n_values
FROM (SELECT DISTINCT uuid, capability, timestamp, value FROM reading_archive)
GROUP BY capability
"""


def sql_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capability: distinct archive rows, distinct resources and distinct value texts."""
    return run_report(spark, data_dir, DISTINCT_READINGS_SQL)


# Grouping sets: readings per (district, capability), per status, and in total.
READING_GROUPING_SETS_SQL = """
SELECT r.district, a.capability, r.status,
       CAST(grouping(r.district) AS INT) AS g_district, CAST(grouping(a.capability) AS INT) AS g_capability,
       CAST(grouping(r.status) AS INT) AS g_status, count(*) AS n
FROM reading_archive a JOIN resources r ON a.uuid = r.uuid
GROUP BY GROUPING SETS ((r.district, a.capability), (r.status), ())
"""


def sql_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading counts for three grouping sets, with grouping flags telling subtotals from NULL keys."""
    return run_report(spark, data_dir, READING_GROUPING_SETS_SQL)


# Ranking functions: resources ranked by readings within each capability.
RESOURCE_RANKS_SQL = """
SELECT capability, uuid, n,
       row_number() OVER w AS row_num, rank() OVER w AS rnk, dense_rank() OVER w AS dense_rnk,
       ntile(4) OVER w AS quartile
FROM (SELECT capability, uuid, count(*) AS n FROM reading_archive WHERE uuid IS NOT NULL GROUP BY capability, uuid)
WINDOW w AS (PARTITION BY capability ORDER BY n DESC, uuid)
"""


def sql_window_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capability, resources ranked by their reading count (row_number, rank, dense_rank, ntile)."""
    return run_report(spark, data_dir, RESOURCE_RANKS_SQL)


# Offsets and moving frames over hourly counts per capability.
HOURLY_FRAMES_SQL = """
WITH h AS (
  SELECT capability, CAST(date_trunc('HOUR', reading_time_utc) AS TIMESTAMP_NTZ) AS hour, count(*) AS n
  FROM typed_readings WHERE reading_time_utc IS NOT NULL
  GROUP BY capability, CAST(date_trunc('HOUR', reading_time_utc) AS TIMESTAMP_NTZ)
)
SELECT capability, hour, n,
       lag(n) OVER (PARTITION BY capability ORDER BY hour) AS prev_n,
       lead(n) OVER (PARTITION BY capability ORDER BY hour) AS next_n,
       sum(n) OVER (PARTITION BY capability ORDER BY hour ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n_last3_rows,
       sum(n) OVER (PARTITION BY capability ORDER BY hour
                    RANGE BETWEEN INTERVAL 3 HOURS PRECEDING AND CURRENT ROW) AS n_last4_hours
FROM h
"""
HOURLY_FRAMES_DUCKDB_SQL = _DUCK_TYPED + HOURLY_FRAMES_SQL.replace("WITH h AS", ", h AS", 1).replace(
    "TIMESTAMP_NTZ", "TIMESTAMP"
)


def sql_window_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts per capability with lag, lead, a three-row frame and a four-hour range frame."""
    return run_report(spark, data_dir, HOURLY_FRAMES_SQL)


# Ordered top-k: the ten loudest noise readings.
LOUDEST_READINGS_SQL = """
SELECT uuid, timestamp, value_num FROM typed_readings
WHERE capability = 'noise_level' AND value_num IS NOT NULL
ORDER BY value_num DESC, uuid, timestamp LIMIT 10
"""
LOUDEST_READINGS_DUCKDB_SQL = _DUCK_TYPED + LOUDEST_READINGS_SQL


def sql_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest noise readings, ordered."""
    return run_report(spark, data_dir, LOUDEST_READINGS_SQL)


# Set operations over resource uuids.
RESOURCE_SETS_SQL = """
SELECT 'temperature_and_humidity' AS set_name, uuid FROM (
  SELECT DISTINCT uuid FROM reading_archive WHERE capability = 'temperature'
  INTERSECT SELECT DISTINCT uuid FROM reading_archive WHERE capability = 'humidity')
UNION ALL
SELECT 'catalog_without_readings' AS set_name, uuid FROM (
  SELECT uuid FROM resources EXCEPT SELECT DISTINCT uuid FROM reading_archive)
UNION ALL
SELECT 'unregistered' AS set_name, uuid FROM (
  SELECT DISTINCT uuid FROM reading_archive EXCEPT SELECT uuid FROM resources)
"""


def sql_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource sets by INTERSECT and EXCEPT, combined with UNION ALL."""
    return run_report(spark, data_dir, RESOURCE_SETS_SQL)


# String functions on reading text.
STRING_FUNCTIONS_SQL = """
SELECT uuid, capability, upper(capability) AS upper_capability, lower(trim(value)) AS value_lower,
       concat(capability, ':', uuid) AS series_key, replace(uuid, '-', '') AS compact_uuid,
       regexp_extract(timestamp, '^([0-9]{4}-[0-9]{2})', 1) AS month_text, length(value) AS value_length,
       value LIKE '%.%' AS has_point, trim(value) RLIKE '^[0-9]+$' AS is_whole_number
FROM reading_archive WHERE capability IS NOT NULL
"""
STRING_FUNCTIONS_DUCKDB_SQL = """
SELECT uuid, capability, upper(capability) AS upper_capability, lower(trim(value)) AS value_lower,
       capability || ':' || uuid AS series_key, replace(uuid, '-', '') AS compact_uuid,
       regexp_extract(timestamp, '^([0-9]{4}-[0-9]{2})', 1) AS month_text, length(value) AS value_length,
       value LIKE '%.%' AS has_point, regexp_matches(trim(value), '^[0-9]+$') AS is_whole_number
FROM reading_archive WHERE capability IS NOT NULL
"""


def sql_string_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text functions over every archived reading with a capability."""
    return run_report(spark, data_dir, STRING_FUNCTIONS_SQL)


# Date and time functions on the reading time.
DAILY_HOURS_SQL = """
SELECT capability, CAST(reading_time_utc AS DATE) AS day, EXTRACT(HOUR FROM reading_time_utc) AS hour_of_day,
       datediff(CAST(reading_time_utc AS DATE), DATE '2026-03-01') AS days_since_start, count(*) AS n
FROM typed_readings WHERE reading_time_utc IS NOT NULL
GROUP BY capability, CAST(reading_time_utc AS DATE), EXTRACT(HOUR FROM reading_time_utc)
"""
DAILY_HOURS_DUCKDB_SQL = _DUCK_TYPED + """
SELECT capability, CAST(reading_time_utc AS DATE) AS day, EXTRACT(HOUR FROM reading_time_utc) AS hour_of_day,
       date_diff('day', DATE '2026-03-01', CAST(reading_time_utc AS DATE)) AS days_since_start, count(*) AS n
FROM typed_readings WHERE reading_time_utc IS NOT NULL
GROUP BY capability, CAST(reading_time_utc AS DATE), EXTRACT(HOUR FROM reading_time_utc)
"""


def sql_date_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per capability, UTC day and hour of day, with days since the start of March 2026."""
    return run_report(spark, data_dir, DAILY_HOURS_SQL)


# Math and conditional functions on temperature values.
TEMPERATURE_MATH_SQL = """
SELECT uuid, timestamp, value_num, abs(value_num) AS abs_value, round(value_num) AS rounded,
       floor(value_num) AS floor_value, ceil(value_num) AS ceil_value, sqrt(abs(value_num)) AS root,
       value_num * 9 / 5 + 32 AS fahrenheit,
       CASE WHEN value_num < 0 THEN 'below_zero' WHEN value_num > 35 THEN 'hot' ELSE 'normal' END AS band,
       coalesce(value_num, -1.0) AS value_or_default
FROM typed_readings WHERE capability = 'temperature'
"""
TEMPERATURE_MATH_DUCKDB_SQL = _DUCK_TYPED + TEMPERATURE_MATH_SQL


def sql_math_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and conditional functions over every temperature reading."""
    return run_report(spark, data_dir, TEMPERATURE_MATH_SQL)


# Array, map and unnesting functions on the resource catalog.
DECLARED_CAPABILITIES_SQL = """
SELECT r.uuid, c.capability, size(r.capabilities) AS n_declared,
       array_contains(r.capabilities, 'location') AS declares_location,
       map('district', r.district, 'status', r.status)['status'] AS status_from_map
FROM resources r LATERAL VIEW explode(r.capabilities) c AS capability
"""
DECLARED_CAPABILITIES_DUCKDB_SQL = """
SELECT r.uuid, c.capability, len(r.capabilities) AS n_declared,
       list_contains(r.capabilities, 'location') AS declares_location, r.status AS status_from_map
FROM resources r, unnest(r.capabilities) AS c(capability)
"""


def sql_nested_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per declared capability of each resource, with array and map functions."""
    return run_report(spark, data_dir, DECLARED_CAPABILITIES_SQL)


# Batch time windows: one-hour windows sliding every 30 minutes.
HALF_HOURLY_WINDOWS_SQL = """
SELECT capability, window.start AS window_start, window.end AS window_end, count(*) AS n,
       avg(value_num) AS mean_value
FROM typed_readings WHERE reading_time IS NOT NULL
GROUP BY capability, window(reading_time, '1 hour', '30 minutes')
"""
HALF_HOURLY_WINDOWS_DUCKDB_SQL = _DUCK_TYPED + """
SELECT capability, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n,
       avg(value_num) AS mean_value
FROM (
  SELECT capability, value_num, time_bucket(INTERVAL 30 MINUTE, reading_time) - k * INTERVAL 30 MINUTE AS window_start
  FROM typed_readings, range(2) AS s(k) WHERE reading_time IS NOT NULL
)
GROUP BY capability, window_start
"""


def sql_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capability, readings and mean value in one-hour windows sliding every 30 minutes."""
    return run_report(spark, data_dir, HALF_HOURLY_WINDOWS_SQL)
