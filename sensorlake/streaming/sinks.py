"""Streaming sinks: resumable file archives, live tables and caller-configured sinks.

File archives append with a checkpoint, so a restarted stream continues from
its committed offsets without losing or repeating rows. Each archive folder
is claimed by exactly one checkpoint: a marker in the folder names it, and a
stream with another checkpoint is refused before it writes, because two
streams sharing a folder silently lose rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensorlake.streaming import storage, tables

OWNER_MARKER = "_sensorlake_checkpoint"
FILE_FORMATS = frozenset({"parquet", "json", "csv", "orc", "text"})

# Output modes each sink format can serve. File sinks only append; the
# memory and console sinks and foreachBatch serve every mode.
SUPPORTED_MODES: dict[str, frozenset[str]] = {
    **{fmt: frozenset({"append"}) for fmt in FILE_FORMATS},
    "memory": frozenset({"append", "complete", "update"}),
    "console": frozenset({"append", "complete", "update"}),
    "kafka": frozenset({"append", "complete", "update"}),
    "noop": frozenset({"append", "complete", "update"}),
}


def check_format_mode(fmt: str, mode: str) -> None:
    """Refuse a format and output-mode pair no sink can serve, before anything runs."""
    modes = SUPPORTED_MODES.get(fmt)
    if modes is None:
        return
    if mode not in modes:
        raise ValueError(f"The {fmt} sink cannot write in {mode} mode; it supports {sorted(modes)}.")


def claim_output(df: DataFrame, path: str, checkpoint: str) -> None:
    """Mark ``path`` as written by ``checkpoint``; refuse it if another stream owns it."""
    spark = df.sparkSession
    marker = f"{path.rstrip('/')}/{OWNER_MARKER}"
    owner_wanted = storage.qualified(spark, checkpoint)
    if storage.exists(spark, marker):
        owner = storage.read_text(spark, marker).strip()
        if owner != owner_wanted:
            raise ValueError(f"{path} is already the output of the stream with checkpoint {owner}.")
        return
    if storage.exists(spark, f"{path.rstrip('/')}/_spark_metadata"):
        raise ValueError(f"{path} already holds the output of another stream.")
    if storage.list_names(spark, path):
        raise ValueError(f"{path} already holds files that no stream wrote; readers of a streamed archive would not see them.")
    storage.write_text(spark, marker, owner_wanted)


def _apply_trigger(writer, trigger: Mapping[str, object] | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(**trigger)


def archive_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    trigger: Mapping[str, object] | None = None,
    query_name: str | None = None,
    **options: str,
) -> StreamingQuery:
    """Append a stream to an archive folder of ``fmt`` files, resumable from ``checkpoint``.

    ``partition_by`` writes one sub-folder per value (NULL goes to Spark's
    default partition), so readers filtering on those columns read only the
    matching folders. The default trigger takes everything available and
    stops; pass e.g. ``{"processingTime": "1 minute"}`` to keep running.
    """
    check_format_mode(fmt, "append")
    claim_output(df, path, checkpoint)
    writer = df.writeStream.format(fmt).outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in options.items():
        writer = writer.option(key, value)
    if query_name:
        writer = writer.queryName(query_name)
    return _apply_trigger(writer, trigger).start()


def live_table(
    df: DataFrame,
    name: str,
    checkpoint: str | None = None,
    mode: str = "complete",
    trigger: Mapping[str, object] | None = None,
    snapshots: str | None = None,
    keep: int = 3,
) -> StreamingQuery:
    """Publish a stream as a table queryable by ``name``, replaced after each micro-batch.

    Without ``snapshots`` the table lives in driver memory (the memory sink):
    use it for small results such as a running mean; after a restart it is
    empty until the next micro-batch. With ``snapshots`` (a folder on shared
    storage, requires ``checkpoint``) each micro-batch's complete result is
    stored as a snapshot version and ``name`` becomes a view of the newest
    one; on start the view is restored from the newest complete snapshot, so
    the table survives restarts and stays off the driver.
    """
    if snapshots is None:
        check_format_mode("memory", mode)
        writer = df.writeStream.format("memory").queryName(name).outputMode(mode)
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return _apply_trigger(writer, trigger).start()
    if not checkpoint:
        raise ValueError("A live table kept in snapshots needs a checkpoint.")
    spark = df.sparkSession
    claim_output(df, snapshots, checkpoint)
    store = tables.snapshot_writer(snapshots, keep)

    def publish(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        tables.read_version(spark, snapshots, batch_id, batch.schema).createOrReplaceTempView(name)

    tables.read_latest(spark, snapshots, df.schema).createOrReplaceTempView(name)
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _apply_trigger(writer, trigger).start()


def configured_sink(
    df: DataFrame,
    fmt: str = "parquet",
    mode: str = "append",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    trigger: Mapping[str, object] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Write a stream with the caller's format, output mode and writer options.

    ``options`` may hold ``path``, ``checkpointLocation`` and any option of
    the chosen format. A pair of format and mode that cannot be served is
    refused before anything is written; a file output is claimed for its
    checkpoint as in ``archive_stream``.
    """
    opts = dict(options or {})
    check_format_mode(fmt, mode)
    if fmt in FILE_FORMATS:
        if "path" not in opts or "checkpointLocation" not in opts:
            raise ValueError("File sinks need the options path and checkpointLocation.")
        claim_output(df, opts["path"], opts["checkpointLocation"])
    writer = df.writeStream.format(fmt).outputMode(mode).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _apply_trigger(writer, trigger).start()


def run_to_end(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for a stream started with the available-now trigger to finish; re-raise its failure.

    Without ``timeout_seconds`` it waits as long as the input takes. With
    it, a stream still running after that many seconds is stopped and a
    ``TimeoutError`` raised.
    """
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"Stream {query.name or query.id} did not finish within {timeout_seconds} s.")
    error = query.exception()
    if error is not None:
        raise error
