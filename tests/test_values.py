"""Reading text as numbers, instants and typed values."""

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute import numeric, reading_time
from sensorlake.functions import numeric_value, reading_time as reading_time_col, utc_day, utc_hour
from sensorlake.operators import typed_readings


@pytest.mark.parametrize(
    "text,expected",
    [("48.85", 48.85), (" 15 ", 15.0), ("-999", -999.0), ("x", None), ("", None), ("  ", None), ("1,5", None),
     ("true", None), ("n/a", None), ("--", None), ("NaN", None), ("1d", None), ("Infinity", None),
     ('{"lat":1}', None), (None, None), (".5", 0.5), ("+3", 3.0)],
)
def test_numeric_value(spark, text, expected):
    df = spark.createDataFrame([(text,)], "value string")
    assert df.select(numeric_value("value")).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-03-07T01:09:23-03:00", dt.datetime(2026, 3, 7, 4, 9, 23)),
        ("2026-03-02T13:13:03.682Z", dt.datetime(2026, 3, 2, 13, 13, 3, 682000)),
        ("2026-03-04 20:48:20", dt.datetime(2026, 3, 4, 20, 48, 20)),
        ("2026-03-06T04:18:33.477937+00:00", dt.datetime(2026, 3, 6, 4, 18, 33, 477937)),
        ("1772242725851", None),
        ("0000-00-00T00:00:00Z", None),
        ("2026-02-30T00:00:00Z", None),
        ("today", None),
        ("", None),
        ("2026-03-01", None),
        (None, None),
    ],
)
def test_reading_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(reading_time_col("t")).first()[0] == expected


def test_reading_time_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2026-03-04 20:48:20",)], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        micros = df.select(F.unix_micros(reading_time_col("t"))).first()[0]
        day = df.select(utc_day(reading_time_col("t")).cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert micros == int(dt.datetime(2026, 3, 4, 20, 48, 20, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert day == "2026-03-04"


def test_utc_hour(spark):
    df = spark.createDataFrame([("2026-03-04T20:48:20.5Z",)], "t string")
    assert df.select(utc_hour(reading_time_col("t"))).first()[0] == dt.datetime(2026, 3, 4, 20, 0)


def test_archive_values_and_times_match_brute_force(spark, table_dir):
    table = pq.read_table(f"{table_dir}/reading_archive.parquet").to_pydict()
    df = spark.read.parquet(f"{table_dir}/reading_archive.parquet").coalesce(1)
    got = df.select(numeric_value("value"), reading_time_col("timestamp")).collect()
    assert [r[0] for r in got] == [numeric(v) for v in table["value"]]
    assert [r[1] for r in got] == [reading_time(t) for t in table["timestamp"]]


def test_typed_readings_other_types(spark):
    rows = [(" 15 ",), ("1.5",), ("true",), ('{"lat": 1.5, "lon": 2}',), ("x",), (None,)]
    df = spark.createDataFrame([("u", "c", "t", v) for (v,) in rows], "uuid string, capability string, timestamp string, value string")
    assert [r.value for r in typed_readings(df, "bigint").collect()] == [15, None, None, None, None, None]
    assert [r.value for r in typed_readings(df, "boolean").collect()] == [None, None, True, None, None, None]
    located = [r.value for r in typed_readings(df, "struct<lat: double, lon: double>").collect()]
    assert located[3].lat == 1.5 and located[3].lon == 2.0
    assert located[0] is None and located[4] is None
    decimals = [r.value for r in typed_readings(df, "decimal(10,2)").collect()]
    assert decimals[:2] == [Decimal("15.00"), Decimal("1.50")]


def test_utc_wall_clock_in_daylight_saving_fall_back(spark):
    from sensorlake.functions.values import utc_iso_text, utc_wall_clock

    # 05:30 and 06:30 UTC are both 01:30 local time on 2026-11-01 in New York.
    df = spark.createDataFrame([("2026-11-01T05:30:00.25Z",), ("2026-11-01T06:30:00Z",)], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = df.select(utc_wall_clock(reading_time_col("t")).alias("w"), utc_iso_text(reading_time_col("t")).alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.w for r in rows] == [dt.datetime(2026, 11, 1, 5, 30, 0, 250000), dt.datetime(2026, 11, 1, 6, 30)]
    assert [r.s for r in rows] == ["2026-11-01T05:30:00.250000Z", "2026-11-01T06:30:00.000000Z"]


@pytest.mark.parametrize("chunk_seconds", [1, 60, 300, 3_600, 86_400])
def test_sessions_do_not_depend_on_chunk_size(spark, sf_dir, chunk_seconds):
    from sensorlake.operators import activity_sessions

    rows = spark.read.parquet(f"{sf_dir}/reading_archive.parquet").select(
        "uuid", reading_time_col("timestamp").alias("t")).where(F.col("uuid").isNotNull() & F.col("t").isNotNull())
    reference = sorted(map(tuple, activity_sessions(rows, "uuid", "t", 1_800, 3_600).collect()))
    assert sorted(map(tuple, activity_sessions(rows, "uuid", "t", 1_800, chunk_seconds).collect())) == reference
