"""SQL reports over session tables, checked against DuckDB statements of the same results."""

import pytest

from compare import diff, duck_connection, duck_rows, spark_rows
from sensorlake.plans import sqlreports as q

CASES = {
    "sql_join_equi": (q.sql_join_equi, q.READINGS_PER_DISTRICT_STATUS_SQL),
    "sql_join_semi_anti": (q.sql_join_semi_anti, q.TEMPERATURE_WITHOUT_HUMIDITY_SQL),
    "sql_join_range": (q.sql_join_range, q.READINGS_IN_RANGE_DUCKDB_SQL),
    "sql_group_by": (q.sql_group_by, q.BUSY_SERIES_DUCKDB_SQL),
    "sql_distinct": (q.sql_distinct, q.DISTINCT_READINGS_SQL),
    "sql_grouping_sets": (q.sql_grouping_sets, q.READING_GROUPING_SETS_SQL),
    "sql_window_rank": (q.sql_window_rank, q.RESOURCE_RANKS_SQL),
    "sql_window_frames": (q.sql_window_frames, q.HOURLY_FRAMES_DUCKDB_SQL),
    "sql_top_k": (q.sql_top_k, q.LOUDEST_READINGS_DUCKDB_SQL),
    "sql_set_ops": (q.sql_set_ops, q.RESOURCE_SETS_SQL),
    "sql_string_functions": (q.sql_string_functions, q.STRING_FUNCTIONS_DUCKDB_SQL),
    "sql_date_functions": (q.sql_date_functions, q.DAILY_HOURS_DUCKDB_SQL),
    "sql_math_functions": (q.sql_math_functions, q.TEMPERATURE_MATH_DUCKDB_SQL),
    "sql_nested_functions": (q.sql_nested_functions, q.DECLARED_CAPABILITIES_DUCKDB_SQL),
    "sql_time_windows": (q.sql_time_windows, q.HALF_HOURLY_WINDOWS_DUCKDB_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_duckdb(spark, sf_dir, name):
    job, sql = CASES[name]
    problem = diff(spark_rows(job(spark, sf_dir)), duck_rows(duck_connection(sf_dir), sql))
    assert not problem, problem


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_duckdb_on_odd_tables(spark, odd_dir, name):
    job, sql = CASES[name]
    problem = diff(spark_rows(job(spark, odd_dir)), duck_rows(duck_connection(odd_dir), sql))
    assert not problem, problem


@pytest.mark.parametrize("name", ["sql_date_functions", "sql_window_frames", "sql_time_windows"])
def test_reports_do_not_depend_on_session_time_zone(spark, sf_dir, name):
    job, sql = CASES[name]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = spark_rows(job(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    problem = diff(shifted, duck_rows(duck_connection(sf_dir), sql))
    assert not problem, problem
