"""Jobs whose result plain SQL can state, checked against DuckDB on the same tables."""

import pytest

from compare import diff, duck_connection, duck_rows, spark_rows
from sensorlake.plans import catalog, readings, reports, streams, summaries, timeline, weather

CASES = {
    "type_readings": (readings.type_readings, readings.TYPE_READINGS_SQL),
    "filter_readings": (readings.filter_readings, readings.FILTER_TEMPERATURE_SQL),
    "numeric_values": (readings.numeric_values, readings.NUMERIC_VALUES_SQL),
    "select_columns": (readings.select_columns, readings.SELECT_STATION_TEMPERATURE_SQL),
    "scan_reading_archive": (readings.scan_reading_archive, readings.SCAN_ARCHIVE_SQL),
    "location_values_unnested": (readings.location_values_unnested, readings.LOCATION_VALUES_SQL),
    "mean_value": (summaries.mean_value, summaries.MEAN_VALUE_SQL),
    "describe_values": (summaries.describe_values, summaries.DESCRIBE_VALUES_SQL),
    "capability_counts_having": (summaries.capability_counts_having, summaries.CAPABILITY_COUNTS_HAVING_SQL),
    "partition_offset_audit": (summaries.partition_offset_audit, summaries.PARTITION_OFFSET_AUDIT_SQL),
    "resources_without_readings": (catalog.resources_without_readings, catalog.RESOURCES_WITHOUT_READINGS_SQL),
    "unreported_capabilities": (catalog.unreported_capabilities, catalog.UNREPORTED_CAPABILITIES_SQL),
    "readings_out_of_range": (catalog.readings_out_of_range, catalog.READINGS_OUT_OF_RANGE_SQL),
    "capability_district_rollup": (catalog.capability_district_rollup, catalog.CAPABILITY_DISTRICT_ROLLUP_SQL),
    "capability_report_joined": (catalog.capability_report_joined, catalog.CAPABILITY_REPORT_JOINED_SQL),
    "latest_reading_per_resource": (timeline.latest_reading_per_resource, timeline.LATEST_READING_SQL),
    "moving_average_per_resource": (timeline.moving_average_per_resource, timeline.MOVING_AVERAGE_SQL),
    "hourly_value_change": (timeline.hourly_value_change, timeline.HOURLY_VALUE_CHANGE_SQL),
    "hourly_capability_means": (timeline.hourly_capability_means, timeline.HOURLY_CAPABILITY_MEANS_SQL),
    "sliding_window_means": (timeline.sliding_window_means, timeline.SLIDING_WINDOW_MEANS_SQL),
    "resource_activity_sessions": (timeline.resource_activity_sessions, timeline.RESOURCE_ACTIVITY_SESSIONS_SQL),
    "weather_describe": (weather.weather_describe, weather.WEATHER_DESCRIBE_SQL),
    "weather_station_stats": (weather.weather_station_stats, weather.WEATHER_STATION_STATS_SQL),
    "weather_fahrenheit": (weather.weather_fahrenheit, weather.WEATHER_FAHRENHEIT_SQL),
    "weather_tag_counts": (weather.weather_tag_counts, weather.WEATHER_TAG_COUNTS_SQL),
    "sql_report": (reports.sql_report, reports.SQL_REPORT_SQL),
    "stale_resources": (catalog.stale_resources, catalog.STALE_RESOURCES_SQL),
    "undeclared_capability_readings": (catalog.undeclared_capability_readings, catalog.UNDECLARED_CAPABILITY_READINGS_SQL),
    "capability_value_histogram": (summaries.capability_value_histogram, summaries.CAPABILITY_VALUE_HISTOGRAM_SQL),
    "archive_running_mean_live": (streams.archive_running_mean_live, summaries.MEAN_VALUE_SQL),
    "running_mean_snapshots": (streams.running_mean_snapshots, summaries.MEAN_VALUE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf_dir, name):
    job, sql = CASES[name]
    problem = diff(spark_rows(job(spark, sf_dir)), duck_rows(duck_connection(sf_dir), sql))
    assert not problem, problem


ODD_CASES = [n for n in sorted(CASES) if not n.startswith(("archive_running", "running_mean"))]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    problem = diff(spark_rows(job(spark, odd_dir)), duck_rows(duck_connection(odd_dir), sql))
    assert not problem, problem


TIME_CASES = [
    "hourly_capability_means",
    "sliding_window_means",
    "latest_reading_per_resource",
    "moving_average_per_resource",
    "hourly_value_change",
    "resource_activity_sessions",
    "partition_offset_audit",
    "weather_station_stats",
]


@pytest.mark.parametrize("name", TIME_CASES)
def test_time_jobs_do_not_depend_on_session_time_zone(spark, sf_dir, name):
    job, sql = CASES[name]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        problem = diff(spark_rows(job(spark, sf_dir)), duck_rows(duck_connection(sf_dir), sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert not problem, problem
