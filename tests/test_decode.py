"""Decoding of broker records, messages and lines into readings."""

import json
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from brute import decode, same_field, utf8
from sensorlake.operators import decode_lines, decode_readings, decode_records, filter_readings
from sensorlake.plans import readings as reading_jobs


def _messages(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "value string")


def _f1_message(uuid):
    return json.dumps({"uuid": uuid, "capability": "temperature", "timestamp": "today", "value": 15})


def test_filter_keeps_duplicates(spark):
    messages = _messages(spark, [_f1_message(u) for u in ("aaaa", "bbbb", "cccc", "aaaa")])
    kept = filter_readings(decode_readings(messages), "uuid == 'aaaa'").collect()
    assert [tuple(r) for r in kept] == [("aaaa", "temperature", "today", "15")] * 2


def test_decode_one_message_all_fields(spark):
    row = decode_readings(_messages(spark, [_f1_message("abcdef")])).first()
    assert tuple(row) == ("abcdef", "temperature", "today", "15")


# Message text and the (uuid, value) it decodes to; dirty shapes on purpose.
DIRTY = [
    ('{"uuid":"a","value":15}', ("a", "15")),
    ('{"uuid":"a","value":"15"}', ("a", "15")),
    ('{"uuid":"a","value":1.50}', ("a", "1.5")),
    ('{"uuid":"a","value":true}', ("a", "true")),
    ('{"uuid":"a","value":null}', ("a", None)),
    ('{"uuid":"a","value":"null"}', ("a", "null")),
    ('{"uuid":"a"}', ("a", None)),
    ('{"uuid":"a","value":{"lat": 1, "lon": 2}}', ("a", '{"lat":1,"lon":2}')),
    ('{"uuid":"a","value":[1, 2]}', ("a", "[1,2]")),
    ('{"uuid":"a","value":1,"value":2}', ("a", "1")),
    ('{"uuid":"a","Value":1}', ("a", None)),
    ("{'uuid':'a','value':1}", ("a", "1")),
    ('{"uuid":"a","value":1} x', ("a", "1")),
    ('  {"uuid":"a","value":1}\r', ("a", "1")),
    ('{"uuid":"a","value":"\\u00e9t\\u00e9 à"}', ("a", "été à")),
    ('{"uuid":"a","value":1', (None, None)),
    ('[{"uuid":"a","value":1}]', (None, None)),
    ('﻿{"uuid":"a","value":1}', (None, None)),
    ("junk", (None, None)),
    ("PING", (None, None)),
    ("null", (None, None)),
    ("{}", (None, None)),
    ("\x00", (None, None)),
    ("", (None, None)),
    (None, (None, None)),
]


@pytest.mark.parametrize("text,expected", DIRTY)
def test_dirty_message(spark, text, expected):
    row = decode_readings(_messages(spark, [text])).select("uuid", "value").first()
    assert (row.uuid, row.value) == expected


def test_decode_never_drops_rows(spark):
    texts = [t for t, _ in DIRTY]
    assert decode_readings(_messages(spark, texts)).count() == len(texts)


def test_records_become_utf8_text(spark):
    # Made-up broker records: an invalid byte, a NUL, a byte-order mark and a NULL key.
    rows = [(b"k\xff", b"\xef\xbb\xbf{}"), (None, b"a\x00b"), (b"K", None)]
    records = spark.createDataFrame(rows, "key binary, value binary")
    out = [tuple(r) for r in decode_records(records).collect()]
    assert out == [("k�", "﻿{}"), (None, "a\x00b"), ("K", None)]


def test_first_repeated_capability_wins(spark):
    text = '{"uuid":"a","capability":"status","capability":"temperature","value":1}'
    assert decode_readings(_messages(spark, [text])).first().capability == "status"


def test_lines_decode_like_messages(spark):
    lines = _messages(spark, ["", "   ", "# keepalive", "OK", "\r", _f1_message("x") + "\r", "  " + _f1_message("y")])
    out = [tuple(r) for r in decode_lines(lines).collect()]
    assert out[:5] == [(None,) * 4] * 5
    assert out[5][0] == "x" and out[6][0] == "y"


def test_messages_match_brute_force_decoder(spark, table_dir):
    table = pq.read_table(f"{table_dir}/sensor_messages.parquet").to_pydict()
    expected = [decode(utf8(v)) for v in table["value"]]
    got = [tuple(r) for r in reading_jobs.decode_readings(spark, table_dir).coalesce(1).collect()]
    assert len(got) == len(expected)
    bad = [i for i, (g, e) in enumerate(zip(got, expected)) if not all(same_field(a, b) for a, b in zip(g, e))]
    assert not bad, [(got[i], expected[i]) for i in bad[:5]]


def test_lines_match_brute_force_decoder(spark, table_dir):
    table = pq.read_table(f"{table_dir}/gateway_lines.parquet").to_pydict()
    expected = [decode(v) for v in table["value"]]
    got = [tuple(r) for r in reading_jobs.decode_lines(spark, table_dir).coalesce(1).collect()]
    assert len(got) == len(expected)
    bad = [i for i, (g, e) in enumerate(zip(got, expected)) if not all(same_field(a, b) for a, b in zip(g, e))]
    assert not bad, [(got[i], expected[i]) for i in bad[:5]]


def test_record_keys_match_utf8_decoding(spark, table_dir):
    table = pq.read_table(f"{table_dir}/sensor_messages.parquet").to_pydict()
    got = [tuple(r) for r in reading_jobs.decode_records(spark, table_dir).coalesce(1).collect()]
    assert got == [(utf8(k), utf8(v)) for k, v in zip(table["key"], table["value"])]


@pytest.mark.parametrize(
    "predicate,expected",
    [
        ("capability = 'temperature'", ["15.5", "x", "9", None]),
        ("value > 15", ["15.5"]),
        ("value >= 9 AND capability = 'temperature'", ["15.5", "9"]),
        ("capability IS NULL OR value > 10", ["15.5"]),
        ("value = 'x'", ["x"]),
        ("value > '15'", ["15.5", "x", "9"]),
        ("capability = 'temperature' AND uuid IS NOT NULL AND value > 15", ["15.5"]),
        ("value > 15 OR value = 'x'", ["15.5", "x"]),
        ("CASE WHEN value > 15 THEN true ELSE value = 'x' END", ["15.5", "x"]),
        ("value BETWEEN 9 AND 15", ["9"]),
        ("value NOT BETWEEN 9 AND 15 AND capability = 'temperature'", ["15.5"]),
        ("value IN (9, 10)", ["9"]),
        ("CAST(value AS DOUBLE) + 1 > 16", ["15.5"]),
    ],
)
def test_filter_predicates_on_text_and_numbers(spark, predicate, expected):
    rows = [("a", "temperature", "t", v) for v in ("15.5", "x", "9", None)]
    readings = spark.createDataFrame(rows, "uuid string, capability string, timestamp string, value string")
    kept = [r.value for r in filter_readings(readings, predicate).collect()]
    assert kept == expected


def test_numeric_filter_on_dirty_archive_never_fails(spark, sf_dir):
    from sensorlake.functions import numeric_value

    archive = spark.read.parquet(f"{sf_dir}/reading_archive.parquet")
    kept = filter_readings(archive, "value > 100")
    assert kept.count() == archive.where(numeric_value("value") > 100).count()
    assert kept.columns == archive.columns


def test_filter_on_typed_values(spark):
    from sensorlake.operators import typed_readings

    rows = [("a", "temperature", "t", v) for v in ("15.5", "x", "9")]
    readings = spark.createDataFrame(rows, "uuid string, capability string, timestamp string, value string")
    kept = filter_readings(typed_readings(readings), "value > 10")
    assert [r.value for r in kept.collect()] == [15.5]


@pytest.mark.parametrize(
    "value_type, texts, expected",
    [
        ("struct<lat: double>", ['{"lat": 1.5}', '{"lat": 1', "{bad", "[1]", "x", None], [(1.5,), None, None, None, None, None]),
        ("array<int>", ["[1, 2]", "{}", "[1"], [[1, 2], None, None]),
        ("decimal(20,3)", ["12345678901234567.891", " 2 ", "1,5"], [Decimal("12345678901234567.891"), Decimal(2), None]),
        ("date", ["2026-03-01", "2026-02-30", "today"], [date(2026, 3, 1), None, None]),
        ("double", ["1e3", "1e999", "-1e999"], [1000.0, None, None]),
    ],
)
def test_values_of_other_types(spark, value_type, texts, expected):
    from sensorlake.operators import typed_readings

    readings = spark.createDataFrame([("a", "c", "t", v) for v in texts], "uuid string, capability string, timestamp string, value string")
    assert [r.value for r in typed_readings(readings, value_type).collect()] == expected


def test_unsupported_value_type_is_refused_by_name(spark):
    from sensorlake.operators import typed_readings

    readings = spark.createDataFrame([], "uuid string, capability string, timestamp string, value string")
    with pytest.raises(ValueError, match="binary"):
        typed_readings(readings, "binary")
