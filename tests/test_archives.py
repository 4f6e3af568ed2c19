"""Archive upkeep: no reading is lost, repeated or changed, whenever a job stops."""

from collections import Counter
from datetime import datetime, timezone

import pytest

from compare import diff, duck_connection, duck_rows, spark_rows
from streamhelp import GrowingTables
from sensorlake.plans import archives, inputs
from sensorlake.sources import filesets
from sensorlake.sources.archive import scan_archive
from sensorlake.streaming import curation, upkeep
from sensorlake.streaming.sinks import archive_stream, run_to_end


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture()
def streamed(spark, table_dir, scratch):
    """An archive of 20 small files that a stream has written, and the readings in it."""
    readings = inputs.archive_stream(spark, table_dir).repartition(20)
    run_to_end(archive_stream(readings, f"{scratch}/archive", f"{scratch}/checkpoint"))
    return f"{scratch}/archive", rows(inputs.archive(spark, table_dir))


def test_compaction_keeps_every_reading(spark, streamed, monkeypatch):
    path, expected = streamed
    publish = filesets.publish
    monkeypatch.setattr(filesets, "publish", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        upkeep.compact_archive(spark, path)
    assert rows(scan_archive(spark, path)) == expected
    monkeypatch.setattr(filesets, "publish", publish)
    assert upkeep.compact_archive(spark, path) == (20, 1)
    assert rows(scan_archive(spark, path)) == expected == rows(spark.read.parquet(path).select("uuid", "capability", "timestamp", "value"))
    assert upkeep.compact_archive(spark, path) == (1, 1)


def test_readings_streamed_after_a_compaction_are_read(spark, sf_dir, scratch):
    tables = GrowingTables(sf_dir, f"{scratch}/data", "reading_archive", 3)
    path = f"{scratch}/archive"
    for _ in tables.arrivals():
        readings = inputs.archive_stream(spark, tables.data_dir).repartition(4)
        run_to_end(archive_stream(readings, path, f"{scratch}/checkpoint"))
        assert rows(scan_archive(spark, path)) == rows(inputs.archive(spark, tables.data_dir))
        assert upkeep.compact_archive(spark, path).files_after == 1
    assert rows(scan_archive(spark, path)) == rows(inputs.archive(spark, sf_dir))


def test_missing_and_empty_archives_stay_so(spark, scratch):
    assert upkeep.compact_archive(spark, f"{scratch}/none") == (0, 0)
    assert scan_archive(spark, f"{scratch}/none").collect() == []


def test_backfill_appends_each_missing_reading_once(spark, table_dir, scratch):
    records = inputs.decoded_messages_with_broker(spark, table_dir).dropDuplicates(["topic", "partition", "offset"])
    readings = records.select("uuid", "capability", "timestamp", "value")
    records.where("partition != 1").select(*readings.columns).write.parquet(f"{scratch}/archive")
    before = rows(scan_archive(spark, f"{scratch}/archive"))
    appended = rows(archives.backfill_archive(spark, f"{scratch}/archive", table_dir))
    assert appended == rows(readings) - before and appended
    assert rows(scan_archive(spark, f"{scratch}/archive")) == before + appended == rows(readings)
    assert not rows(archives.backfill_archive(spark, f"{scratch}/archive", table_dir))


def test_retired_readings_count_on_one_side(spark, table_dir, scratch, monkeypatch):
    path = f"{scratch}/archive"
    inputs.archive(spark, table_dir).write.parquet(path)
    total = scan_archive(spark, path).count()
    publish = filesets.publish
    monkeypatch.setattr(filesets, "publish", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        archives.retire_old_readings(spark, path, table_dir)
    assert scan_archive(spark, path).count() == total and not upkeep.read_summaries(spark, path).collect()
    monkeypatch.setattr(filesets, "publish", publish)
    early = archives.retire_old_readings(spark, path, table_dir, datetime(2026, 3, 8, 11, 30, tzinfo=timezone.utc))
    assert early.selectExpr("sum(n)").first()[0] + scan_archive(spark, path).count() == total
    result = archives.retire_old_readings(spark, path, table_dir)
    once = f"{scratch}/once"
    inputs.archive(spark, table_dir).write.parquet(once)
    assert not diff(spark_rows(result), spark_rows(archives.retire_old_readings(spark, once, table_dir)))
    assert result.selectExpr("sum(n)").first()[0] + scan_archive(spark, path).count() == total
    assert rows(archives.retire_old_readings(spark, path, table_dir)) == rows(result)


def test_curated_table_matches_reference_sql(spark, table_dir, scratch):
    expected = duck_rows(duck_connection(table_dir), archives.CURATE_READING_ARCHIVE_SQL)
    for _ in range(2):
        problem = diff(spark_rows(archives.curate_reading_archive(spark, table_dir, scratch)), expected)
        assert not problem, problem
    entry = curation.ledger(spark, scratch)
    unusable = curation.read_quarantine(spark, scratch)
    assert entry.archived == inputs.archive(spark, table_dir).count() == entry.curated + unusable.count()
    assert not rows(unusable) - rows(inputs.archive(spark, table_dir))
