"""Report frames, SQL reports and delivery from the executors."""

import json
import os

import pytest
from pyspark.sql import functions as F

from sensorlake.functions import join_frame_text
from sensorlake.plans import inputs, reports
from sensorlake.reports import FileChannelFactory, deliver_frames, query_frames, read_delivered, reading_frames, sql_report


def test_reading_frame_shape(spark):
    readings = spark.createDataFrame([("abcdef", "temperature", "today", "15")], "uuid string, capability string, timestamp string, value string")
    frame = json.loads(reading_frames(readings).first().frame)
    assert frame == {
        "topic": "alerts:lobby",
        "event": "new_report",
        "payload": {"uuid": "abcdef", "capability": "temperature", "timestamp": "today", "value": "15"},
        "ref": None,
    }


def test_reading_frame_keeps_nulls_and_non_ascii(spark):
    # A made-up display message with non-ASCII text.
    readings = spark.createDataFrame([(None, "display_message", None, "Estação ônibus")], "uuid string, capability string, timestamp string, value string")
    frame = json.loads(reading_frames(readings, event="custom").first().frame)
    assert frame["event"] == "custom"
    assert frame["payload"] == {"uuid": None, "capability": "display_message", "timestamp": None, "value": "Estação ônibus"}


def test_query_frame_is_positional(spark):
    result = spark.createDataFrame([("temperature", 15.0)], "capability string, mean double")
    assert json.loads(query_frames(result).first().frame) == {
        "topic": "alerts:lobby", "event": "new_report", "payload": {"value": ["temperature", 15.0]}, "ref": None,
    }


def test_join_frame():
    assert json.loads(join_frame_text()) == {"topic": "alerts:lobby", "event": "phx_join", "payload": {}, "ref": None}


def test_query_frames_of_capability_list(spark, sf_dir):
    frames = [json.loads(r.frame)["payload"]["value"] for r in reports.query_frames(spark, sf_dir).collect()]
    specs = [list(r) for r in inputs.specs(spark, sf_dir).collect()]
    assert sorted(frames, key=str) == sorted(specs, key=str)


def test_delivery_sends_join_frame_first_on_every_connection(spark, scratch):
    frames = spark.range(0, 50, numPartitions=4).select(F.col("id").cast("string").alias("frame"))
    outbox = os.path.join(scratch, "outbox")
    assert deliver_frames(frames, FileChannelFactory(outbox)) == 50
    files = sorted(f for f in os.listdir(outbox) if f.startswith("part-"))
    assert len(files) == 4
    delivered = []
    for name in files:
        with open(os.path.join(outbox, name), encoding="utf-8") as f:
            lines = f.read().splitlines()
        assert lines[0] == join_frame_text()
        delivered += lines[1:]
    assert sorted(delivered, key=int) == [str(i) for i in range(50)]
    assert sorted(r.frame for r in read_delivered(spark, outbox).collect()) == sorted(delivered)


def test_failed_partition_closes_its_connection_and_publishes_nothing(spark, scratch):
    outbox = os.path.join(scratch, "outbox")
    frames = spark.range(0, 10, numPartitions=1).select(
        F.when(F.col("id") < 5, F.col("id").cast("string")).otherwise(F.raise_error("send failed")).alias("frame")
    )
    with pytest.raises(Exception):
        deliver_frames(frames, FileChannelFactory(outbox))
    leftovers = os.listdir(outbox) if os.path.isdir(outbox) else []
    assert leftovers == []


def test_empty_result_sends_nothing(spark, scratch):
    outbox = os.path.join(scratch, "outbox")
    deliver_frames(spark.createDataFrame([], "frame string"), FileChannelFactory(outbox))
    assert not os.path.exists(outbox) or os.listdir(outbox) == []


def test_archive_report_frames_deliver_one_frame_per_reading(spark, sf_dir):
    delivered = reports.archive_report_frames(spark, sf_dir)
    archive = inputs.archive(spark, sf_dir)
    got = sorted((json.dumps(json.loads(r.frame)["payload"], sort_keys=True) for r in delivered.collect()))
    expected = sorted(json.dumps(r.asDict(), sort_keys=True) for r in archive.collect())
    assert got == expected


def test_archive_report_frames_of_missing_archive_send_nothing(spark, sf_dir, scratch):
    assert reports.archive_report_frames(spark, sf_dir, path=os.path.join(scratch, "none")).count() == 0


def test_sql_report_binds_values(spark, sf_dir):
    reports.register_inputs(spark, sf_dir)
    result = sql_report(spark, "SELECT count(*) AS n FROM reading_archive WHERE capability = :cap", {"cap": "humidity"})
    assert result.first().n == inputs.archive(spark, sf_dir).where(F.col("capability") == "humidity").count()


def test_sql_report_frames_default(spark, sf_dir):
    frames = [json.loads(r.frame)["payload"]["value"] for r in reports.sql_report_frames(spark, sf_dir).collect()]
    counts = {r.capability: r.n for r in inputs.archive(spark, sf_dir).groupBy("capability").count().withColumnRenamed("count", "n").collect()}
    assert {c: n for c, n in frames} == counts


def test_live_mean_report_frame(spark, sf_dir):
    from sensorlake.plans import summaries

    frame = json.loads(reports.live_mean_report_frames(spark, sf_dir).first().frame)
    expected = summaries.mean_value(spark, sf_dir).first().mean_value
    assert frame["payload"]["value"][0] == pytest.approx(expected, rel=1e-9)


def test_ordered_delivery_uses_one_connection_in_order(spark, scratch):
    frames = spark.range(0, 30, numPartitions=3).orderBy(F.col("id").desc()).select(F.col("id").cast("string").alias("frame"))
    outbox = os.path.join(scratch, "outbox")
    deliver_frames(frames, FileChannelFactory(outbox), ordered=True)
    files = [f for f in os.listdir(outbox) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(outbox, files[0]), encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert lines == [join_frame_text()] + [str(i) for i in range(29, -1, -1)]
    assert read_delivered(spark, outbox, include_join=True).count() == 31


def test_delivery_survives_a_task_retry(scratch):
    import subprocess
    import sys

    outbox = os.path.join(scratch, "outbox")
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([os.path.dirname(os.path.dirname(__file__)), os.environ.get("PYTHONPATH", "")]))
    script = os.path.join(os.path.dirname(__file__), "retry_delivery.py")
    result = subprocess.run([sys.executable, script, outbox], capture_output=True, text=True, timeout=300, env=env)
    assert "delivered 40" in result.stdout, result.stderr[-2000:]
    assert os.path.exists(os.path.join(scratch, "failed-once"))
    files = sorted(f for f in os.listdir(outbox))
    assert files == [f"part-{i:05d}.jsonl" for i in range(4)]
    delivered = []
    for name in files:
        with open(os.path.join(outbox, name), encoding="utf-8") as f:
            lines = f.read().splitlines()
        assert lines[0] == join_frame_text()
        delivered += lines[1:]
    assert sorted(delivered, key=int) == [str(i) for i in range(40)]


def test_stream_reading_frames_deliver_every_reading(spark, sf_dir):
    delivered = reports.stream_reading_frames(spark, sf_dir)
    got = sorted(json.dumps(json.loads(r.frame)["payload"], sort_keys=True) for r in delivered.collect())
    expected = sorted(json.dumps(r.asDict(), sort_keys=True) for r in inputs.archive(spark, sf_dir).collect())
    assert got == expected


def test_stream_delivery_over_several_batches(spark, sf_dir, scratch):
    from streamhelp import data_dir_with_pieces

    data_dir = data_dir_with_pieces(sf_dir, os.path.join(scratch, "data"), "reading_archive", 3)
    delivered = reports.stream_reading_frames(spark, data_dir, max_files_per_trigger=1)
    assert delivered.count() == inputs.archive(spark, sf_dir).count()


def test_delivery_to_a_file_address_and_refusal_of_other_stores(spark, scratch):
    outbox = f"file://{scratch}/outbox"
    frames = spark.range(5).select(F.concat(F.lit("frame "), F.col("id")).alias("frame"))
    assert deliver_frames(frames, FileChannelFactory(outbox)) == 5
    assert read_delivered(spark, outbox).count() == 5
    with pytest.raises(Exception, match="nostore"):
        FileChannelFactory("nostore://somewhere/outbox")
    with pytest.raises(Exception, match="nostore"):
        read_delivered(spark, "nostore://somewhere/outbox")
