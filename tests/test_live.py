"""The district board and alert frames: any split of the stream, restarts and retries give the same result."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamhelp import GrowingTables, data_dir_with_pieces
from sensorlake.functions.values import numeric_value
from sensorlake.plans import inputs, reports, streams
from sensorlake.reports.outbox import Outbox, read_outbox


def board(df):
    return {(r.district, r.capability): (r.n_resources, r.last_time, r.mean_value and round(r.mean_value, 9)) for r in df.collect()}


def plain_board(spark, data_dir):
    """The board by comparing every record with every other of its series in plain Python."""
    decoded = inputs.decoded_messages_with_broker(spark, data_dir).withColumn("t", streams.reading_time("timestamp")).withColumn("v", numeric_value("value"))
    latest = {}
    for r in decoded.collect():
        if r.uuid is not None and r.capability is not None and r.t is not None:
            order = r.t, r.broker_time, r.partition, r.offset
            if order > latest.get((r.uuid, r.capability), ((r.t.min,),))[0]:
                latest[r.uuid, r.capability] = order, r.v
    districts = dict(inputs.resources(spark, data_dir).select("uuid", "district").collect())
    groups = {}
    for (uuid, capability), (order, value) in latest.items():
        if uuid in districts:
            groups.setdefault((districts[uuid], capability), []).append((order[0], value))
    result = {}
    for key, found in groups.items():
        numbers = [v for _, v in found if v is not None]
        result[key] = len(found), max(t for t, _ in found), round(sum(numbers) / len(numbers), 9) if numbers else None
    return result


def test_board_holds_current_readings_only(spark, table_dir):
    got, expected = board(streams.live_district_board(spark, table_dir)), plain_board(spark, table_dir)
    assert got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key][:2] == row[:2]
        assert got[key][2] == (row[2] if row[2] is None else pytest.approx(row[2], rel=1e-9))


def test_board_follows_arrivals_and_restarts(spark, sf_dir, scratch):
    tables = GrowingTables(sf_dir, f"{scratch}/data", "sensor_messages", 3)
    where = {"path": f"{scratch}/board", "checkpoint": f"{scratch}/checkpoint"}
    for _ in tables.arrivals():
        result = board(streams.live_district_board(spark, tables.data_dir, **where))
    assert result == board(streams.live_district_board(spark, tables.data_dir, table="after_restart", **where))
    assert board(spark.table("after_restart")).keys() == result.keys()
    assert result == board(streams.live_district_board(spark, sf_dir))


def payloads(df):
    return Counter(json.dumps(json.loads(r.frame)["payload"], sort_keys=True) for r in df.collect())


def expected_alerts(spark, data_dir):
    hot = inputs.decoded_messages(spark, data_dir).where("capability = 'temperature' AND uuid IS NOT NULL").where(numeric_value("value") > 30)
    return Counter(json.dumps(r.asDict(), sort_keys=True) for r in hot.collect())


def test_alerts_are_delivered_once(spark, table_dir):
    expected = expected_alerts(spark, table_dir)
    assert payloads(reports.stream_alert_frames(spark, table_dir)) == expected and expected
    assert payloads(reports.stream_alert_frames(spark, table_dir, "30 < value AND uuid IS NOT NULL AND 'temperature' = capability")) == expected


def test_alerts_go_on_after_a_stop(spark, sf_dir, scratch):
    data_dir = data_dir_with_pieces(sf_dir, f"{scratch}/data", "sensor_messages", 3)
    where = {"path": f"{scratch}/outbox", "checkpoint": f"{scratch}/checkpoint"}
    for _ in range(2):
        assert payloads(reports.stream_alert_frames(spark, data_dir, max_files_per_trigger=1, **where)) == expected_alerts(spark, sf_dir)


def test_retried_batch_with_other_partitions_repeats_no_frame(spark, scratch, monkeypatch):
    outbox = Outbox(f"{scratch}/outbox")
    frames = spark.range(40).select(F.concat(F.lit("frame "), F.col("id")).alias("frame"))
    with monkeypatch.context() as patch:
        patch.setattr("sensorlake.streaming.storage.publish_text", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            outbox(frames.repartition(7), 0)
    assert read_outbox(spark, outbox.folder).count() == 0
    for partitions in (2, 5):
        outbox(frames.repartition(partitions), 0)
    assert Counter(r.frame for r in read_outbox(spark, outbox.folder).collect()) == Counter(f"frame {i}" for i in range(40))
