"""Spans of what a stream has seen, and the outages and unique records made from them."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from streamhelp import GrowingTables, data_dir_with_pieces
from sensorlake.operators import spans
from sensorlake.plans import inputs, streams


@pytest.mark.parametrize(("reach", "chunk"), [(1, 4), (1, 1 << 16), (7, 2)])
def test_spans_cover_all_points_and_no_gap(spark, monkeypatch, reach, chunk):
    monkeypatch.setattr(spans, "CHUNK", chunk)
    rng = random.Random(reach)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, *range(-60, 200)])) for _ in range(150)]
    points = spark.createDataFrame(rows, "k string, n long")
    found = spans.spans_of(points, ["k"], points["n"], reach)
    expected = set()
    for key in ("a", "b", None):
        numbers = sorted({n for k, n in rows if k == key and n is not None})
        starts = [i for i, n in enumerate(numbers) if not i or n - numbers[i - 1] > reach]
        expected |= {(key, numbers[a], numbers[b - 1]) for a, b in zip(starts, [*starts[1:], len(numbers)], strict=True)}
    assert {tuple(r) for r in found.collect()} == expected

    asked = spark.createDataFrame([(k, n) for k in "abc" for n in range(-70, 210)], "k string, n long")
    outside = {tuple(r) for r in spans.outside_spans(asked, found, ["k"], "n").collect()}
    assert outside == {(k, n) for k in "abc" for n in range(-70, 210) if not any(key == k and a <= n <= b for key, a, b in expected)}


def expected_outages(spark, data_dir, hours):
    heard, newest = {}, None
    for r in inputs.decoded_messages_with_broker(spark, data_dir).select("uuid", "broker_time").collect():
        heard.setdefault(r.uuid, set()).add(r.broker_time)
        newest = max(newest or r.broker_time, r.broker_time)
    found = Counter()
    for (uuid,) in inputs.resources(spark, data_dir).select("uuid").collect():
        times = sorted(heard.get(uuid, ()))
        for one, following in zip(times, [*times[1:], None], strict=False):  # no times, no outage
            if (following or newest) - one > timedelta(hours=hours):
                found[uuid, one, following] += 1
    return found


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("hours", [24, 3])
def test_outages(spark, table_dir, hours):
    expected = expected_outages(spark, table_dir, hours)
    assert rows(streams.stream_outage_alerts(spark, table_dir, hours)) == expected
    assert expected or hours == 24


def test_outages_over_arrivals_and_restarts(spark, sf_dir, scratch):
    tables = GrowingTables(sf_dir, f"{scratch}/data", "sensor_messages", 3)
    where = {"path": f"{scratch}/outages", "checkpoint": f"{scratch}/checkpoint"}
    for _ in tables.arrivals():
        result = rows(streams.stream_outage_alerts(spark, tables.data_dir, 3, **where))
        assert result == expected_outages(spark, tables.data_dir, 3)
    assert result == rows(streams.stream_outage_alerts(spark, tables.data_dir, 3, **where))


def test_offsets_are_remembered_as_ranges(spark, sf_dir, scratch):
    """One file at a time, then every file delivered once more under other names."""
    data_dir = data_dir_with_pieces(sf_dir, f"{scratch}/data", "sensor_messages", 3)
    where = {"path": f"{scratch}/unique", "checkpoint": f"{scratch}/checkpoint"}
    first = rows(streams.stream_dedupe_redelivered(spark, data_dir, max_files_per_trigger=1, **where))
    records = inputs.messages(spark, data_dir).cache()
    records.write.mode("append").parquet(f"{data_dir}/sensor_messages.parquet")
    assert rows(streams.stream_dedupe_redelivered(spark, data_dir, **where)) == first
    partitions = records.select("topic", "partition", "offset").distinct().collect()
    offsets = {tuple(r) for r in partitions}
    versions = streams.tables.complete_versions(spark, f"{scratch}/unique/offsets")
    stored = streams.tables.read_version(spark, f"{scratch}/unique/offsets", versions[-1]).count()
    assert stored == sum((topic, partition, offset - 1) not in offsets for topic, partition, offset in offsets)
    assert set(first.values()) == {1} and {key[:3] for key in first} == offsets
