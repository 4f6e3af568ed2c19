"""Readers and sinks whose connectors or outputs cannot be exercised end to end here."""

import os

import pytest
from pyspark.sql import functions as F

from sensorlake.operators import decode_readings
from sensorlake.plans import inputs
from sensorlake.sources import kafka_records, load_documents, socket_lines
from sensorlake.streaming import check_format_mode, configured_sink, live_table, run_to_end, running_mean


def test_kafka_reader_needs_the_connector(spark):
    with pytest.raises(Exception) as failure:
        kafka_records(spark, "broker:9092", "city.readings", startingOffsets="earliest")
    assert "kafka" in str(failure.value).lower()


def test_socket_reader_has_the_line_schema(spark):
    lines = socket_lines(spark, "localhost", 9999)
    assert lines.isStreaming
    assert [f.name for f in lines.schema.fields] == ["value"]


def test_documents_load_from_json_export(spark, scratch):
    # A made-up weather export for the test.
    path = os.path.join(scratch, "docs.json")
    with open(path, "w", encoding="utf-8") as f:
        for t in ("10.0", "20.0", "30.0", "null"):
            f.write('{"station": "s1", "temperature": %s}\n' % t)
    docs = load_documents(spark, "json", path)
    row = docs.select("temperature").agg(
        F.count("temperature").alias("n"), F.avg("temperature").alias("mean"), F.stddev_samp("temperature").alias("sd"),
        F.min("temperature").alias("lo"), F.max("temperature").alias("hi"),
    ).first()
    assert (row.n, row.mean, row.sd, row.lo, row.hi) == (3, 20.0, 10.0, 10.0, 30.0)


@pytest.mark.parametrize("fmt,mode,ok", [
    ("parquet", "append", True), ("parquet", "complete", False), ("json", "update", False),
    ("memory", "complete", True), ("memory", "append", True), ("console", "complete", True),
])
def test_format_mode_pairs(fmt, mode, ok):
    if ok:
        check_format_mode(fmt, mode)
    else:
        with pytest.raises(ValueError):
            check_format_mode(fmt, mode)


def test_console_sink_prints_rows_in_append_mode(spark, sf_dir, scratch):
    rows = decode_readings(inputs.message_stream(spark, sf_dir)).where(F.col("capability") == "battery")
    query = configured_sink(rows, "console", "append", {"checkpointLocation": os.path.join(scratch, "cp"), "numRows": "3"})
    run_to_end(query)
    assert sum(p["numInputRows"] for p in query.recentProgress) == inputs.messages(spark, sf_dir).count()


def test_live_table_in_snapshots_survives_restart(spark, sf_dir, scratch):
    checkpoint, snapshots = os.path.join(scratch, "cp"), os.path.join(scratch, "live")
    readings = decode_readings(inputs.message_stream(spark, sf_dir))
    run_to_end(live_table(running_mean(readings, ["capability"]), "restart_means", checkpoint, snapshots=snapshots))
    first = sorted(map(tuple, spark.sql("SELECT * FROM restart_means").collect()), key=str)
    spark.catalog.dropTempView("restart_means")
    readings = decode_readings(inputs.message_stream(spark, sf_dir))
    run_to_end(live_table(running_mean(readings, ["capability"]), "restart_means", checkpoint, snapshots=snapshots))
    assert sorted(map(tuple, spark.sql("SELECT * FROM restart_means").collect()), key=str) == first
    assert len(first) > 1


def test_stream_capability_means_after_restart_with_more_input(spark, sf_dir, scratch):
    from streamhelp import split_table
    from sensorlake.plans import streams

    data_dir = os.path.join(scratch, "data")
    table_dir = os.path.join(data_dir, "sensor_messages.parquet")
    os.makedirs(table_dir)
    staged = split_table(os.path.join(sf_dir, "sensor_messages.parquet"), os.path.join(scratch, "staged"), 2)
    checkpoint, snapshots = os.path.join(scratch, "cp"), os.path.join(scratch, "live")
    for piece in staged:
        os.link(piece, os.path.join(table_dir, os.path.basename(piece)))
        after = streams.stream_capability_means(spark, data_dir, checkpoint=checkpoint, snapshots=snapshots)
    whole = {r.capability: (r.n, r.mean_value) for r in streams.stream_capability_means(spark, sf_dir).collect()}
    got = {r.capability: (r.n, r.mean_value) for r in after.collect()}
    assert set(got) == set(whole)
    for capability, (n, mean) in whole.items():
        assert got[capability][0] == n
        assert (got[capability][1] is None and mean is None) or got[capability][1] == pytest.approx(mean, rel=1e-12)


def test_kafka_ingest_job_needs_the_connector(spark, scratch):
    from sensorlake.plans import streams

    with pytest.raises(Exception) as failure:
        streams.kafka_ingest_filter_archive(
            spark, "broker:9092", "city.readings", os.path.join(scratch, "a"), os.path.join(scratch, "c"),
            startingOffsets="earliest",
        )
    assert "kafka" in str(failure.value).lower()
