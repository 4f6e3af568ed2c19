"""Streaming jobs: stream equals batch, restarts neither lose nor repeat rows, outputs are claimed."""

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamhelp import data_dir_with_pieces, split_table
from sensorlake.functions import reading_time
from sensorlake.operators import decode_lines, decode_readings, filter_readings
from sensorlake.plans import inputs, readings, streams, summaries
from sensorlake.sources import stream_archive
from sensorlake.streaming import (
    archive_stream,
    complete_versions,
    configured_sink,
    read_latest,
    run_to_end,
    running_mean,
    snapshot_writer,
)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def pieces_dir(sf_dir, tmp_path_factory):
    """sf0.01 tables with sensor_messages split into four arriving files."""
    return data_dir_with_pieces(sf_dir, str(tmp_path_factory.mktemp("pieces")), "sensor_messages", 4)


def test_ingest_filter_archive_equals_batch_filter(spark, table_dir):
    expected = rows(filter_readings(readings.decode_readings(spark, table_dir), "capability = 'temperature'"))
    assert rows(streams.ingest_filter_archive(spark, table_dir)) == expected


def test_json_archive_equals_parquet_archive(spark, sf_dir):
    parquet = rows(streams.ingest_filter_archive(spark, sf_dir, "capability = 'display_message'"))
    json_rows = rows(streams.ingest_filter_json_archive(spark, sf_dir, "capability = 'display_message'"))
    assert json_rows == parquet
    assert any(any(ord(ch) > 127 for ch in (r[3] or "")) for r in json_rows)


def test_ingest_numeric_predicate_never_fails(spark, sf_dir):
    batch = readings.decode_readings(spark, sf_dir)
    kept = filter_readings(batch, "value > 30", value_type="double")
    assert kept.count() > 0
    assert kept.columns == ["uuid", "capability", "timestamp", "value"]


def test_line_ingest_equals_batch_filter(spark, table_dir):
    expected = rows(filter_readings(decode_lines(inputs.lines(spark, table_dir)), "capability = 'humidity'"))
    assert rows(streams.line_ingest_filter_archive(spark, table_dir)) == expected


def test_text_line_files_stream_like_rows(spark, scratch):
    from sensorlake.sources import stream_lines

    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write('{"uuid":"u1","capability":"humidity","value":1}\r\n\n# keepalive\n{"uuid":"u2","capability":"humidity","value":2}\n')
    decoded = decode_lines(stream_lines(spark, folder))
    query = archive_stream(decoded, os.path.join(scratch, "out"), os.path.join(scratch, "cp"))
    run_to_end(query)
    out = spark.read.parquet(os.path.join(scratch, "out")).select("uuid").collect()
    assert sorted([r.uuid for r in out], key=str) == sorted(["u1", None, None, "u2"], key=str)


def test_record_replay_equals_decode(spark, table_dir):
    assert rows(streams.record_replay_archive(spark, table_dir)) == rows(readings.decode_readings(spark, table_dir))


def test_partitioned_archive_equals_decode_and_prunes(spark, table_dir):
    archived = streams.partitioned_archive_write(spark, table_dir)
    assert rows(archived) == rows(readings.decode_readings(spark, table_dir))
    plan = archived.where(F.col("capability") == "humidity")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(capability" in plan


def test_configurable_sink_default_equals_decode(spark, table_dir):
    assert rows(streams.configurable_sink_write(spark, table_dir)) == rows(readings.decode_readings(spark, table_dir))


def test_configurable_sink_rejects_unservable_mode_before_writing(spark, sf_dir, scratch):
    stream = decode_readings(inputs.message_stream(spark, sf_dir))
    target = os.path.join(scratch, "out")
    with pytest.raises(ValueError):
        configured_sink(stream, "parquet", "complete", {"path": target, "checkpointLocation": os.path.join(scratch, "cp")})
    assert not os.path.exists(target)


def test_second_stream_on_a_claimed_path_is_refused(spark, sf_dir, scratch):
    stream = decode_readings(inputs.message_stream(spark, sf_dir))
    target = os.path.join(scratch, "archive")
    run_to_end(archive_stream(stream, target, os.path.join(scratch, "cp1")))
    with pytest.raises(ValueError):
        archive_stream(stream, target, os.path.join(scratch, "cp2"))
    run_to_end(archive_stream(stream, target, "file:" + os.path.join(scratch, "cp1") + "/"))
    assert spark.read.parquet(target).count() == spark.read.parquet(f"{sf_dir}/sensor_messages.parquet").count()


def test_resume_after_stops_neither_loses_nor_repeats(spark, sf_dir, scratch):
    incoming, archive, checkpoint = (os.path.join(scratch, n) for n in ("incoming", "archive", "checkpoint"))
    staged = split_table(f"{sf_dir}/sensor_messages.parquet", os.path.join(scratch, "staged"), 3)
    os.makedirs(incoming)
    for path in staged:
        os.link(path, os.path.join(incoming, os.path.basename(path)))
        streams.resume_archive(spark, incoming, archive, checkpoint)
    streams.resume_archive(spark, incoming, archive, checkpoint)
    assert rows(streams.read_archive_back(spark, archive)) == rows(readings.decode_readings(spark, sf_dir))


def test_running_mean_live_equals_batch_mean(spark, table_dir):
    batch = readings.decode_readings(spark, table_dir).where(F.col("capability") == "temperature")
    expected = summaries.stats.mean_value(batch).first().mean_value
    assert streams.capability_running_mean_live(spark, table_dir).first().mean_value == pytest.approx(expected, rel=1e-12)


def test_running_mean_live_independent_of_batch_split(spark, sf_dir, pieces_dir):
    whole = streams.capability_running_mean_live(spark, sf_dir).first().mean_value
    split = streams.capability_running_mean_live(spark, pieces_dir, max_files_per_trigger=1).first().mean_value
    assert split == pytest.approx(whole, rel=1e-12)


def test_chained_streams_equal_single_stream(spark, table_dir):
    chained = streams.chained_filter_then_mean(spark, table_dir).first().mean_value
    direct = streams.capability_running_mean_live(spark, table_dir, "humidity").first().mean_value
    assert chained == pytest.approx(direct, rel=1e-12)


def _close(a, b):
    return a == b if a is None or b is None else a == pytest.approx(b, rel=1e-12)


def test_stream_capability_means_equal_batch(spark, sf_dir, pieces_dir):
    batch = readings.decode_readings(spark, sf_dir)
    counts = batch.groupBy("capability").agg(F.count(F.lit(1)).alias("n"))
    means = summaries.stats.mean_value(batch, ["capability"])
    joined = counts.join(means, counts["capability"].eqNullSafe(means["capability"]))
    expected = {r[0]: (r[1], r[2]) for r in joined.select(counts["capability"], "n", "mean_value").collect()}
    for got in (
        streams.stream_capability_means(spark, sf_dir),
        streams.stream_capability_means(spark, pieces_dir, max_files_per_trigger=1),
    ):
        result = {r.capability: (r.n, r.mean_value) for r in got.collect()}
        assert set(result) == set(expected)
        for capability, (n, mean) in expected.items():
            assert result[capability][0] == n
            assert _close(result[capability][1], mean), capability


def _write_values(folder, index, values):
    """Write made-up archive rows for the test."""
    table = pa.table({"value": values, "uuid": ["u"] * len(values), "timestamp": ["t"] * len(values), "capability": ["c"] * len(values)})
    pq.write_table(table, os.path.join(folder, f"part-{index}.parquet"))


def test_snapshots_follow_restarts(spark, scratch):
    incoming, table, checkpoint = (os.path.join(scratch, n) for n in ("incoming", "snapshots", "checkpoint"))
    os.makedirs(incoming)
    runs = [(["10", "20"], 15.0), (["x", None, "60"], 30.0), (["-10"], 20.0), ([], 20.0)]
    schema = None
    for index, (values, expected) in enumerate(runs):
        if values:
            _write_values(incoming, index, values)
        mean = running_mean(stream_archive(spark, incoming))
        schema = mean.schema
        query = (
            mean.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(snapshot_writer(table, keep=2)).trigger(availableNow=True).start()
        )
        run_to_end(query)
        assert read_latest(spark, table, schema).first().mean_value == expected
    assert complete_versions(spark, table) == [0, 1, 2]


def test_running_mean_snapshots_equal_mean_value(spark, table_dir):
    expected = summaries.mean_value(spark, table_dir).first().mean_value
    assert streams.running_mean_snapshots(spark, table_dir).first().mean_value == pytest.approx(expected, rel=1e-12)


def _latest_batch(spark, sf_dir):
    decoded = inputs.decoded_messages_with_broker(spark, sf_dir).withColumn("reading_time", reading_time("timestamp"))
    valid = decoded.where(F.col("uuid").isNotNull() & F.col("capability").isNotNull() & F.col("reading_time").isNotNull())
    best = F.max(F.struct("reading_time", "broker_time", "partition", "offset", "topic", "value")).alias("b")
    return Counter(
        (r.uuid, r.capability, r.b.reading_time, r.b.value)
        for r in valid.groupBy("uuid", "capability").agg(best).collect()
    )


def test_stream_latest_value_independent_of_batch_split(spark, sf_dir, pieces_dir):
    expected = _latest_batch(spark, sf_dir)
    assert rows(streams.stream_latest_value(spark, sf_dir)) == expected
    assert rows(streams.stream_latest_value(spark, pieces_dir, max_files_per_trigger=1)) == expected


def test_stream_dedupe_keeps_each_offset_once(spark, sf_dir, pieces_dir):
    records = inputs.messages(spark, sf_dir)
    distinct = records.select("topic", "partition", "offset").distinct().count()
    for result in (streams.stream_dedupe_redelivered(spark, sf_dir), streams.stream_dedupe_redelivered(spark, pieces_dir, max_files_per_trigger=1)):
        assert result.count() == distinct
        assert result.select("topic", "partition", "offset").distinct().count() == distinct


def test_window_counts_equal_batch_when_nothing_is_late(spark, sf_dir):
    decoded = readings.decode_readings(spark, sf_dir).withColumn("t", reading_time("timestamp")).where(F.col("t").isNotNull())
    expected = Counter(
        (r.capability, r.w.start, r.n)
        for r in decoded.groupBy("capability", F.window("t", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    got = Counter((r.capability, r.window_start, r.n) for r in streams.stream_window_counts_watermark(spark, sf_dir).collect())
    assert got == expected


def test_window_counts_drop_readings_behind_the_watermark(spark, scratch):
    from sensorlake.streaming import windowed_counts

    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    base = {"uuid": ["u"], "capability": ["c"]}
    pq.write_table(pa.table({**base, "timestamp": ["2026-03-01T10:00:00Z"], "value": ["1"]}), os.path.join(folder, "a.parquet"))
    pq.write_table(pa.table({**base, "timestamp": ["2026-03-01T20:00:00Z"], "value": ["1"]}), os.path.join(folder, "b.parquet"))
    pq.write_table(pa.table({**base, "timestamp": ["2026-03-01T10:30:00Z"], "value": ["1"]}), os.path.join(folder, "c.parquet"))
    pq.write_table(pa.table({**base, "timestamp": ["2026-03-01T10:45:00Z"], "value": ["1"]}), os.path.join(folder, "d.parquet"))
    for age, name in ((400, "a"), (300, "b"), (200, "c"), (100, "d")):
        stamp = 1_700_000_000 - age
        os.utime(os.path.join(folder, f"{name}.parquet"), (stamp, stamp))
    stream = stream_archive(spark, folder, max_files_per_trigger=1).withColumn("rt", reading_time("timestamp"))
    counts = windowed_counts(stream, "rt", "1 hour", "1 hour")
    name = "late_window_counts"
    query = counts.writeStream.format("memory").queryName(name).outputMode("update").option(
        "checkpointLocation", os.path.join(scratch, "cp")).trigger(availableNow=True).start()
    run_to_end(query)
    seen = {(r.window_start.hour, r.n) for r in spark.sql(f"SELECT * FROM {name}").collect()}
    # Spark filters late rows against the previous batch's watermark: the
    # first late row still lands, the next one is dropped.
    assert (10, 1) in seen and (20, 1) in seen
    assert (10, 3) not in seen


def test_a_wrong_clock_leaves_the_other_window_counts_unchanged(spark, scratch):
    folder = os.path.join(scratch, "data", "sensor_messages.parquet")
    os.makedirs(folder)
    # Made-up records: the first file holds a reading dated a century ahead.
    for i, times in enumerate([["2126-03-01T10:00:00Z", "2026-03-01T10:00:00Z"], ["2026-03-01T10:10:00Z"], ["2026-03-01T10:20:00Z"]]):
        values = [f'{{"uuid": "u", "capability": "c", "timestamp": "{t}", "value": 1}}' for t in times]
        records = [(b"u", v.encode(), "t", 0, 10 * i + n, dt.datetime(2026, 3, 1, 10, 30, tzinfo=dt.timezone.utc), 0) for n, v in enumerate(values)]
        names = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
        kinds = [pa.binary(), pa.binary(), pa.string(), pa.int32(), pa.int64(), pa.timestamp("us", "UTC"), pa.int32()]
        columns = [pa.array(c, k) for c, k in zip(zip(*records, strict=True), kinds, strict=True)]
        pq.write_table(pa.table(columns, names=names), os.path.join(folder, f"{i}.parquet"))
        os.utime(os.path.join(folder, f"{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    path = os.path.join(scratch, "windows")
    counts = streams.stream_window_counts_watermark(
        spark, os.path.join(scratch, "data"), path=path, checkpoint=os.path.join(scratch, "windows-cp"), max_files_per_trigger=1
    )
    assert [(r.capability, r.n) for r in counts.collect()] == [("c", 3)]
    assert [r.timestamp for r in spark.read.parquet(f"{path}/ahead").collect()] == ["2126-03-01T10:00:00Z"]


def test_quarantine_plus_valid_equals_all_records(spark, table_dir):
    quarantine = streams.validate_quarantine_messages(spark, table_dir)
    decoded = readings.decode_readings(spark, table_dir)
    invalid = decoded.where(F.col("uuid").isNull() | F.col("capability").isNull()).count()
    assert quarantine.count() == invalid
    assert invalid + decoded.where(F.col("uuid").isNotNull() & F.col("capability").isNotNull()).count() == decoded.count()


def test_latest_value_change_log_with_compaction_and_restart(spark, sf_dir, pieces_dir, scratch):
    from sensorlake.streaming import complete_versions

    expected = _latest_batch(spark, sf_dir)
    path, checkpoint = os.path.join(scratch, "latest"), os.path.join(scratch, "cp")
    first = streams.stream_latest_value(
        spark, pieces_dir, path=path, checkpoint=checkpoint, compact_every=2, max_files_per_trigger=1
    )
    assert rows(first) == expected
    assert complete_versions(spark, os.path.join(path, "base")) == [1, 3]
    again = streams.stream_latest_value(spark, pieces_dir, path=path, checkpoint=checkpoint, compact_every=2)
    assert rows(again) == expected


def test_change_log_recovers_from_a_batch_that_died_after_writing(spark, sf_dir, pieces_dir, scratch):
    from sensorlake.streaming import changelog_writer, latest_state, read_changelog

    class DiesOnce(changelog_writer):
        """Fails batch 1 right after its delta is written, as a lost driver would."""

        died = False

        def __call__(self, batch, batch_id):
            super().__call__(batch, batch_id)
            if batch_id == 1 and not DiesOnce.died:
                DiesOnce.died = True
                raise RuntimeError("lost after writing")

    keys = ("uuid", "capability")
    order = ("reading_time", "broker_time", "partition", "offset", "topic")
    table, checkpoint = os.path.join(scratch, "latest"), os.path.join(scratch, "cp")

    def run():
        decoded = streams._decoded_with_broker(inputs.message_stream(spark, pieces_dir, 1))
        readings = decoded.withColumn("reading_time", reading_time("timestamp")).where(
            F.col("uuid").isNotNull() & F.col("capability").isNotNull() & F.col("reading_time").isNotNull()
        )
        latest = latest_state(readings, keys, order, ("value",))
        query = (
            latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(DiesOnce(table, keys, compact_every=2)).trigger(availableNow=True).start()
        )
        run_to_end(query)
        return latest.schema

    with pytest.raises(Exception):
        run()
    schema = run()
    got = Counter((r.uuid, r.capability, r.reading_time, r.value) for r in read_changelog(spark, table, schema, keys).collect())
    assert DiesOnce.died
    assert got == _latest_batch(spark, sf_dir)


RESTART_CASES = {
    "ingest_filter_archive": ("sensor_messages", lambda s, d, p, c: streams.ingest_filter_archive(s, d, path=p, checkpoint=c),
                              lambda s, d: filter_readings(readings.decode_readings(s, d), "capability = 'temperature'")),
    "ingest_filter_json_archive": ("sensor_messages", lambda s, d, p, c: streams.ingest_filter_json_archive(s, d, path=p, checkpoint=c),
                                   lambda s, d: filter_readings(readings.decode_readings(s, d), "capability = 'temperature'")),
    "record_replay_archive": ("sensor_messages", lambda s, d, p, c: streams.record_replay_archive(s, d, path=p, checkpoint=c),
                              lambda s, d: readings.decode_readings(s, d)),
    "partitioned_archive_write": ("sensor_messages", lambda s, d, p, c: streams.partitioned_archive_write(s, d, path=p, checkpoint=c),
                                  lambda s, d: readings.decode_readings(s, d)),
    "line_ingest_filter_archive": ("gateway_lines", lambda s, d, p, c: streams.line_ingest_filter_archive(s, d, path=p, checkpoint=c),
                                   lambda s, d: filter_readings(readings.decode_lines(s, d), "capability = 'humidity'")),
}


@pytest.mark.parametrize("name", sorted(RESTART_CASES))
def test_archive_streams_resume_without_loss_or_repeats(spark, sf_dir, scratch, name):
    from streamhelp import GrowingTables

    table, job, batch = RESTART_CASES[name]
    growing = GrowingTables(sf_dir, os.path.join(scratch, "data"), table, 3)
    path, checkpoint = os.path.join(scratch, "archive"), os.path.join(scratch, "checkpoint")
    for _ in growing.arrivals():
        result = job(spark, growing.data_dir, path, checkpoint)
    again = job(spark, growing.data_dir, path, checkpoint)
    expected = rows(batch(spark, sf_dir))
    assert rows(result) == expected
    assert rows(again) == expected


def test_dedupe_and_quarantine_over_arriving_pieces(spark, sf_dir, scratch):
    from streamhelp import GrowingTables

    growing = GrowingTables(sf_dir, os.path.join(scratch, "data"), "sensor_messages", 3)
    dedupe_path, dedupe_cp = os.path.join(scratch, "dedupe"), os.path.join(scratch, "dedupe-cp")
    root, quarantine_cp = os.path.join(scratch, "routed"), os.path.join(scratch, "routed-cp")
    for _ in growing.arrivals():
        unique = streams.stream_dedupe_redelivered(spark, growing.data_dir, path=dedupe_path, checkpoint=dedupe_cp)
        quarantine = streams.validate_quarantine_messages(spark, growing.data_dir, root=root, checkpoint=quarantine_cp)
    records = inputs.messages(spark, sf_dir)
    assert unique.count() == records.select("topic", "partition", "offset").distinct().count()
    decoded = readings.decode_readings(spark, sf_dir)
    assert quarantine.count() == decoded.where(F.col("uuid").isNull() | F.col("capability").isNull()).count()
    counts = streams.quarantine_counts(spark, root).agg(F.sum("n_valid"), F.sum("n_quarantined")).first()
    assert counts[0] + counts[1] == records.count()
