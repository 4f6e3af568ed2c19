"""Streaming jobs: ingest and archive, running means in live tables, snapshots, keyed state.

Each job streams its input to the end of what is available (the
available-now trigger), so it can run on a schedule and resume from its
checkpoint, and returns what it wrote, read back as a batch. Checkpoints
and outputs go to a new run folder under the session's shared folder unless
the caller names them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sensorlake.functions.values import MICROS_PER_HOUR, numeric_value, reading_time
from sensorlake.operators.decode import decode_readings, decode_records
from sensorlake.operators.readings import evaluate_once, filter_readings
from sensorlake.operators.spans import gaps_between
from sensorlake.plans import inputs
from sensorlake.session import new_run_dir, unique_name
from sensorlake.sources.archive import READING_COLUMNS, READING_SCHEMA
from sensorlake.sources.broker import kafka_records, stream_records
from sensorlake.streaming import coverage, sinks, state, tables
from sensorlake.streaming.jobs import Pipeline, stage

# Broker columns kept next to decoded readings, with the broker time renamed
# so it does not clash with the reading's own timestamp text.
BROKER_KEYS = ("topic", "partition", "offset", "broker_time")

QUARANTINE_COUNTS = "batch_id bigint, n_valid bigint, n_quarantined bigint"


def _paths(spark: SparkSession, job: str, path: str | None, checkpoint: str | None) -> tuple[str, str, str]:
    run = new_run_dir(spark, job)
    return run, path or f"{run}/archive", checkpoint or f"{run}/checkpoint"


def read_archive_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Readings a file sink committed to ``path``, in reading column order."""
    return spark.read.schema(READING_SCHEMA).format(fmt).load(path).select(*READING_COLUMNS)


def _decoded_message_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return decode_readings(inputs.message_stream(spark, data_dir, max_files_per_trigger))


def ingest_filter_archive(
    spark: SparkSession,
    data_dir: str,
    predicate: str = "capability = 'temperature'",
    path: str | None = None,
    checkpoint: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream broker records, decode, keep readings matching ``predicate`` and append them to an archive."""
    _, path, checkpoint = _paths(spark, "ingest_filter_archive", path, checkpoint)
    pipeline = Pipeline(
        "ingest_filter_archive",
        source=lambda: inputs.message_stream(spark, data_dir, max_files_per_trigger),
        steps=[stage(decode_readings), stage(filter_readings, predicate=predicate)],
        sink=lambda df: sinks.archive_stream(df, path, checkpoint, fmt=fmt, query_name=unique_name("ingest_filter_archive")),
    )
    sinks.run_to_end(pipeline.start())
    return read_archive_back(spark, path, fmt)


def kafka_ingest_filter_archive(
    spark: SparkSession,
    brokers: str,
    topic: str,
    path: str,
    checkpoint: str,
    predicate: str = "capability = 'temperature'",
    fmt: str = "parquet",
    trigger: dict[str, object] | None = None,
    **kafka_options: str,
) -> StreamingQuery:
    """The ingest job on a live Kafka topic: decode, keep matching readings, append to an archive.

    Needs Spark's Kafka connector. ``kafka_options`` go to the reader (for
    example ``startingOffsets`` or ``maxOffsetsPerTrigger`` to bound a
    micro-batch). Returns the running query; the default trigger processes
    what is available and stops, ``{"processingTime": "1 minute"}`` keeps it
    running.
    """
    pipeline = Pipeline(
        "kafka_ingest_filter_archive",
        source=lambda: kafka_records(spark, brokers, topic, **kafka_options),
        steps=[stage(decode_readings), stage(filter_readings, predicate=predicate)],
        sink=lambda df: sinks.archive_stream(df, path, checkpoint, fmt=fmt, trigger=trigger),
    )
    return pipeline.start()


def ingest_filter_json_archive(
    spark: SparkSession,
    data_dir: str,
    predicate: str = "capability = 'temperature'",
    path: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """As ``ingest_filter_archive``, written as JSON Lines; NULL fields are left out of the objects."""
    return ingest_filter_archive(spark, data_dir, predicate, path, checkpoint, fmt="json")


def line_ingest_filter_archive(
    spark: SparkSession,
    data_dir: str,
    predicate: str = "capability = 'humidity'",
    path: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream gateway lines, decode each as a reading, filter, and append to a Parquet archive."""
    _, path, checkpoint = _paths(spark, "line_ingest_filter_archive", path, checkpoint)
    readings = filter_readings(decode_readings(inputs.line_stream(spark, data_dir, max_files_per_trigger)), predicate)
    sinks.run_to_end(sinks.archive_stream(readings, path, checkpoint, query_name=unique_name("line_ingest")))
    return read_archive_back(spark, path)


def replay_records(records: DataFrame) -> DataFrame:
    """Archived key and value records as readings: bytes to UTF-8 text, then decoded."""
    return decode_readings(decode_records(records))


def record_replay_archive(
    spark: SparkSession, data_dir: str, path: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replay archived key/value records as a stream (explicit binary schema) and archive all readings."""
    _, path, checkpoint = _paths(spark, "record_replay_archive", path, checkpoint)
    readings = replay_records(inputs.record_stream(spark, data_dir, max_files_per_trigger))
    sinks.run_to_end(sinks.archive_stream(readings, path, checkpoint))
    return read_archive_back(spark, path)


def resume_archive(spark: SparkSession, incoming: str, path: str, checkpoint: str, file_glob: str | None = None) -> None:
    """One run of the decode-and-archive stream over a growing folder of record files.

    Takes everything that arrived since the last run, appends the decoded
    readings and stops. Repeated runs with the same checkpoint and archive
    neither lose nor repeat a record, wherever a stop falls.
    """
    readings = replay_records(stream_records(spark, incoming, file_glob))
    sinks.run_to_end(sinks.archive_stream(readings, path, checkpoint))


def _report_live_mean(spark: SparkSession, table: str) -> DataFrame:
    return spark.sql(f"SELECT mean_value FROM {table}")


def _live_folder(checkpoint: str) -> str:
    """Where a live table is kept so that a restart with the same checkpoint finds it again."""
    return f"{checkpoint.rstrip('/')}-live"


def archive_running_mean_live(
    spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the reading archive into a global running mean in a live table, then report from it."""
    _, _, checkpoint = _paths(spark, "archive_running_mean_live", None, checkpoint)
    table = table or unique_name("archive_mean")
    mean = state.running_mean(inputs.archive_stream(spark, data_dir, max_files_per_trigger))
    sinks.run_to_end(sinks.live_table(mean, table, checkpoint, snapshots=_live_folder(checkpoint)))
    return _report_live_mean(spark, table)


def capability_running_mean_live(
    spark: SparkSession,
    data_dir: str,
    capability: str = "temperature",
    table: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream broker records, keep one capability (exact text) and keep its running mean in a live table."""
    _, _, checkpoint = _paths(spark, "capability_running_mean_live", None, checkpoint)
    table = table or unique_name("capability_mean")
    kept = _decoded_message_stream(spark, data_dir, max_files_per_trigger).where(
        F.col("capability") == F.lit(capability)
    )
    sinks.run_to_end(sinks.live_table(state.running_mean(kept), table, checkpoint, snapshots=_live_folder(checkpoint)))
    return _report_live_mean(spark, table)


def chained_filter_then_mean(
    spark: SparkSession, data_dir: str, capability: str = "humidity", wait_seconds: float | None = None
) -> DataFrame:
    """Two streams side by side: filter into a Parquet archive, and a running mean over that archive."""
    run = new_run_dir(spark, "chained_filter_then_mean")
    archive, table = f"{run}/archive", unique_name("chained_mean")
    kept = _decoded_message_stream(spark, data_dir).where(F.col("capability") == F.lit(capability))
    first = sinks.archive_stream(kept, archive, f"{run}/checkpoint-filter", query_name=unique_name("chained_filter"))
    second_input = state.running_mean(inputs.stream_archive_folder(spark, archive))
    second = sinks.live_table(second_input, table, f"{run}/checkpoint-mean", trigger={"processingTime": "500 milliseconds"})
    try:
        sinks.run_to_end(first, wait_seconds)
        second.processAllAvailable()
    finally:
        second.stop()
    return _report_live_mean(spark, table)


def running_mean_snapshots(
    spark: SparkSession, data_dir: str, path: str | None = None, checkpoint: str | None = None, keep: int = 3, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running mean of the streamed archive, each micro-batch's result stored as a retry-safe snapshot."""
    _, path, checkpoint = _paths(spark, "running_mean_snapshots", path, checkpoint)
    mean = state.running_mean(inputs.archive_stream(spark, data_dir, max_files_per_trigger))
    sinks.claim_output(mean, path, checkpoint)
    writer = mean.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    query = writer.foreachBatch(tables.snapshot_writer(path, keep)).trigger(availableNow=True).start()
    sinks.run_to_end(query)
    return tables.read_latest(spark, path, mean.schema)


def configurable_sink_write(
    spark: SparkSession,
    data_dir: str,
    fmt: str = "parquet",
    mode: str = "append",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Write the decoded reading stream through a sink of the caller's format, mode and options."""
    run = new_run_dir(spark, "configurable_sink_write")
    opts = {"path": f"{run}/output", "checkpointLocation": f"{run}/checkpoint", **(options or {})}
    readings = _decoded_message_stream(spark, data_dir, max_files_per_trigger)
    sinks.run_to_end(sinks.configured_sink(readings, fmt, mode, opts))
    return read_archive_back(spark, opts["path"], fmt)


def partitioned_archive_write(
    spark: SparkSession, data_dir: str, path: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Archive decoded readings as Parquet partitioned by capability; read it back.

    A filter on ``capability`` over the returned table reads only the
    matching partition folders.
    """
    _, path, checkpoint = _paths(spark, "partitioned_archive_write", path, checkpoint)
    readings = _decoded_message_stream(spark, data_dir, max_files_per_trigger)
    sinks.run_to_end(
        sinks.archive_stream(readings, path, checkpoint, partition_by=["capability"], query_name=unique_name("partitioned_archive"))
    )
    return read_archive_back(spark, path)


def with_numeric_value(readings: DataFrame) -> DataFrame:
    """Default custom step: adds ``number``, the value read as a decimal number."""
    return readings.withColumn("number", numeric_value("value"))


def custom_transform(
    spark: SparkSession,
    data_dir: str,
    fn: Callable[..., DataFrame] = with_numeric_value,
    path: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    **params: object,
) -> DataFrame:
    """Run a caller-supplied whole-table function between decode and an archive sink, as a stream."""
    _, path, checkpoint = _paths(spark, "custom_transform", path, checkpoint)
    pipeline = Pipeline(
        "custom_transform",
        source=lambda: inputs.message_stream(spark, data_dir, max_files_per_trigger),
        steps=[stage(decode_readings), stage(fn, **params)],
        sink=lambda df: sinks.archive_stream(df, path, checkpoint),
    )
    query = pipeline.start()
    sinks.run_to_end(query)
    return spark.read.parquet(path)


def stream_capability_means(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    snapshots: str | None = None,
) -> DataFrame:
    """Streaming count and mean value per decoded capability, in a live table that survives restarts.

    The live table is kept as snapshots on shared storage, so a restart with
    the same checkpoint and snapshot folder shows the full result at once
    and later micro-batches continue from the restored state.
    """
    run, _, checkpoint = _paths(spark, "stream_capability_means", None, checkpoint)
    snapshots = snapshots or f"{run}/live"
    table = table or unique_name("capability_means")
    means = state.running_mean(_decoded_message_stream(spark, data_dir, max_files_per_trigger), by=["capability"])
    sinks.run_to_end(sinks.live_table(means, table, checkpoint, snapshots=snapshots))
    return spark.sql(f"SELECT capability, n, mean_value FROM {table}")


def _decoded_with_broker(stream: DataFrame) -> DataFrame:
    return decode_readings(stream.withColumnRenamed("timestamp", "broker_time"), keep=BROKER_KEYS)


SERIES = ("uuid", "capability")
LATEST_ORDER = ("reading_time", "broker_time", "partition", "offset", "topic")


def latest_readings(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the latest reading of each series, with the columns that tell which one is the latest."""
    decoded = _decoded_with_broker(inputs.message_stream(spark, data_dir, max_files_per_trigger))
    columns = (*SERIES, *LATEST_ORDER, "value")
    readings = evaluate_once(decoded.withColumn("reading_time", reading_time("timestamp")).select(*columns)).where(
        F.col("uuid").isNotNull() & F.col("capability").isNotNull() & F.col("reading_time").isNotNull()
    )
    return state.latest_state(readings, SERIES, LATEST_ORDER, ("value",))


def district_means(current: DataFrame, resources: DataFrame) -> DataFrame:
    """Per district and capability: resources with a current reading, the latest time and the mean value."""
    placed = current.join(resources.select("uuid", "district"), "uuid")
    return placed.groupBy("district", "capability").agg(
        F.count("*").alias("n_resources"), F.max("reading_time").alias("last_time"), F.avg(numeric_value("value")).alias("mean_value")
    )


class _Board:
    """``foreachBatch`` function that takes over changed current readings and publishes the board made from all of them."""

    def __init__(self, spark: SparkSession, path: str, name: str, resources: DataFrame, keep: int):
        self.spark, self.path, self.name, self.resources = spark, path, name, resources
        self.current = tables.changelog_writer(f"{path}/current", SERIES)
        self.boards = tables.snapshot_writer(f"{path}/board", keep)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.current(batch, batch_id)
        board = district_means(tables.read_changelog(self.spark, f"{self.path}/current", batch.schema, SERIES, upto=batch_id), self.resources)
        self.boards(board, batch_id)
        self.show(board)

    def show(self, board: DataFrame) -> None:
        tables.read_latest(self.spark, f"{self.path}/board", board.schema).createOrReplaceTempView(self.name)


def live_district_board(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    path: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    keep: int = 3,
) -> DataFrame:
    """Live table of the current mean value per district and capability, fed by streamed broker records.

    When a resource sends a newer reading, the old one no longer counts. The
    means are made anew from the current readings after each micro-batch,
    never by subtracting, so nothing that has left them can leave a rounding
    error. The cost of a batch grows with the number of series, not with the
    readings streamed. Each board is stored; a restart with the same ``path``
    and ``checkpoint`` shows the last one at once.
    """
    _, path, checkpoint = _paths(spark, "live_district_board", path, checkpoint)
    table = table or unique_name("district_board")
    latest, resources = latest_readings(spark, data_dir, max_files_per_trigger), inputs.resources(spark, data_dir)
    sinks.claim_output(latest, path, checkpoint)
    board = _Board(spark, path, table, resources, keep)
    board.show(district_means(spark.createDataFrame([], latest.schema), resources))
    query = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(board).trigger(availableNow=True).start()
    sinks.run_to_end(query)
    return spark.sql(f"SELECT district, capability, n_resources, last_time, mean_value FROM {table}")


def stream_latest_value(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    checkpoint: str | None = None,
    compact_every: int = 10,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming upsert of the latest reading per (uuid, capability) into a keyed table.

    Readings need a uuid, a capability and a reading time. The newest
    reading time wins; ties go to the later broker time, then the higher
    partition and offset. Older readings leave newer rows unchanged. The
    state store holds the current row per key; each micro-batch appends the
    keys it changed to the table's change log (see ``tables.changelog_writer``).
    """
    _, path, checkpoint = _paths(spark, "stream_latest_value", path, checkpoint)
    latest = latest_readings(spark, data_dir, max_files_per_trigger)
    sinks.claim_output(latest, path, checkpoint)
    query = (
        latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(tables.changelog_writer(path, SERIES, compact_every)).trigger(availableNow=True).start()
    )
    sinks.run_to_end(query)
    table = tables.read_changelog(spark, path, latest.schema, SERIES)
    return table.select("uuid", "capability", "reading_time", "value")


def stream_window_counts_watermark(
    spark: SparkSession,
    data_dir: str,
    size: str = "1 hour",
    delay: str = "2 hours",
    path: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    most_ahead: str = "1 day",
) -> DataFrame:
    """Streaming per-capability counts in event-time windows; readings behind the watermark are dropped.

    Each micro-batch appends its updated windows to a keyed change log, so
    the table also holds windows that are still open. A reading dated more
    than ``most_ahead`` after the broker received it comes from a wrong clock
    and would move the watermark past everybody else's readings. Such
    readings aren't counted but archived under ``<path>/ahead``.
    """
    _, path, checkpoint = _paths(spark, "stream_window_counts_watermark", path, checkpoint)
    decoded = _decoded_with_broker(inputs.message_stream(spark, data_dir, max_files_per_trigger))
    readings = evaluate_once(decoded.withColumn("reading_time", reading_time("timestamp")))
    ahead = F.coalesce(F.col("reading_time") > F.col("broker_time") + F.expr(f"INTERVAL {most_ahead}"), F.lit(False))
    counts = state.windowed_counts(readings.where(~ahead), "reading_time", size, delay)
    keys = ("capability", "window_start")
    sinks.claim_output(counts, path, checkpoint)
    query = (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(tables.changelog_writer(path, keys)).trigger(availableNow=True).start()
    )
    sinks.run_to_end(query)
    sinks.run_to_end(sinks.archive_stream(readings.where(ahead), f"{path}/ahead", f"{checkpoint}-ahead"))
    return tables.read_changelog(spark, path, counts.schema, keys)


def stream_dedupe_redelivered(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming removal of redelivered broker records, each (topic, partition, offset) kept once and decoded.

    Offsets seen are remembered as ranges per partition, so what the stream
    carries along grows with the gaps in them, not with the records.
    """
    _, path, checkpoint = _paths(spark, "stream_dedupe_redelivered", path, checkpoint)
    records = inputs.message_stream(spark, data_dir, max_files_per_trigger)
    sinks.claim_output(records, path, checkpoint)
    writer = coverage.unique_writer(path, [records.schema["topic"], records.schema["partition"]], _decoded_with_broker)
    sinks.run_to_end(records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(writer).trigger(availableNow=True).start())
    schema = _decoded_with_broker(records).schema
    return spark.read.schema(schema).parquet(f"{path}/records").select(*BROKER_KEYS, *READING_COLUMNS)


class _OutageWatch:
    """``foreachBatch`` function that remembers when each resource was heard and publishes all outages so far."""

    def __init__(self, spark: SparkSession, path: str, name: str, resources: DataFrame, silence_micros: int):
        self.spark, self.name, self.resources = spark, name, resources
        self.heard = coverage.Coverage(f"{path}/heard", [StructField("uuid", StringType())], silence_micros)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.heard.add(_decoded_with_broker(batch), F.unix_micros("broker_time"), batch_id)
        self.show()

    def show(self) -> None:
        silent = gaps_between(self.heard.seen(self.spark), "uuid", self.heard.reach).join(self.resources.select("uuid"), "uuid", "left_semi")
        times = F.timestamp_micros("gap_from").alias("silent_from"), F.timestamp_micros("gap_to").alias("back_at")
        silent.select("uuid", *times).createOrReplaceTempView(self.name)


def stream_outage_alerts(
    spark: SparkSession,
    data_dir: str,
    silence_hours: float = 24,
    table: str | None = None,
    path: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Live table of outages: registered resources that sent no record for over ``silence_hours``.

    An outage is listed while it lasts, without ``back_at``, and closed when
    the resource is heard again. Silence is measured in broker time up to the
    newest record of all. Records that arrive late split, shorten or remove
    the outages they fall into. A restart with the same ``path`` and
    ``checkpoint`` goes on where the last run stopped; ``silence_hours`` stays
    the same for them.
    """
    _, path, checkpoint = _paths(spark, "stream_outage_alerts", path, checkpoint)
    table = table or unique_name("outages")
    records = inputs.message_stream(spark, data_dir, max_files_per_trigger)
    sinks.claim_output(records, path, checkpoint)
    watch = _OutageWatch(spark, path, table, inputs.resources(spark, data_dir), round(silence_hours * MICROS_PER_HOUR))
    watch.show()
    sinks.run_to_end(records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(watch).trigger(availableNow=True).start())
    return spark.sql(f"SELECT uuid, silent_from, back_at FROM {table}")


class _QuarantineWriter:
    """``foreachBatch`` function that writes each micro-batch once, valid and other records in folders of their own.

    Each batch overwrites its own number, so a re-run batch replaces its own
    output. Both counts come from the write itself.
    """

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        counted = batch.observe(seen, F.count_if("valid").alias("n_valid"), F.count_if(~F.col("valid")).alias("n_quarantined"))
        counted.write.mode("overwrite").partitionBy("valid").parquet(f"{self.root}/records/batch_id={batch_id}")
        counts = [(batch_id, seen.get["n_valid"], seen.get["n_quarantined"])]
        batch.sparkSession.createDataFrame(counts, QUARANTINE_COUNTS).write.mode("overwrite").parquet(
            f"{self.root}/counts/batch={batch_id}"
        )


def validate_quarantine_messages(
    spark: SparkSession, data_dir: str, root: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Decode broker records; archive valid readings and quarantine records without uuid or capability.

    Returns the quarantine: topic, partition, offset and the raw message text.
    Per-batch counts of both sides are stored next to the outputs.
    """
    run = new_run_dir(spark, "validate_quarantine_messages")
    root = root or f"{run}/output"
    checkpoint = checkpoint or f"{run}/checkpoint"
    records = decode_records(inputs.message_stream(spark, data_dir, max_files_per_trigger), keep=("topic", "partition", "offset"))
    decoded = decode_readings(records.withColumnRenamed("value", "raw"), column="raw", keep=("topic", "partition", "offset", "raw"))
    valid = F.col("uuid").isNotNull() & F.col("capability").isNotNull()
    routed = evaluate_once(decoded).withColumn("valid", valid).withColumn("raw", F.when(~F.col("valid"), F.col("raw")))
    sinks.claim_output(routed, root, checkpoint)
    query = (
        routed.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_QuarantineWriter(root)).trigger(availableNow=True).start()
    )
    sinks.run_to_end(query)
    records = spark.read.schema(StructType([*routed.schema, StructField("batch_id", LongType())])).parquet(f"{root}/records")
    return records.where(~F.col("valid")).select("topic", "partition", "offset", "raw")


def quarantine_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid and quarantined record counts per micro-batch of a ``validate_quarantine_messages`` run."""
    return spark.read.schema(QUARANTINE_COUNTS).parquet(f"{root}/counts/batch=*")
