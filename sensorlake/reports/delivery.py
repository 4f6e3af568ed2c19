"""Delivery of report frames to a report channel, from the executors.

Each partition opens its own connection, sends the join frame, then its
frames in partition order, and closes the connection also when a send fails.
Frames reach the Python worker as Arrow record batches.
A partition without rows opens no connection. Delivery is at least once:
a retried task sends its partition again.

A channel is anything with ``send(text)`` and ``close(ok)``, made by a
factory called as ``factory(partition_id, attempt)`` on the executor. The
factory must be picklable. ``FileChannelFactory`` delivers into a folder
that every executor can write: a mounted shared file system, HDFS or an
object store that Arrow can open. Any other store is refused. It writes one
file per partition, made visible only when the partition completes, so a
retried partition replaces its earlier attempt instead of doubling it.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from sensorlake.functions.frames import REPORT_TOPIC, join_frame_text
from sensorlake.streaming import storage


# The per-partition sender and the file channel run on executors. They are
# shipped with the task by value, so workers need only PySpark installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Channel(Protocol):
    """A connection to a report channel, opened on an executor for one partition."""

    def send(self, text: str) -> None:
        """Send one frame."""

    def close(self, ok: bool) -> None:
        """Close the connection; ``ok`` is False when the partition failed."""


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it; fails for a store that can't be written."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder if "://" in folder else os.path.abspath(folder))


class FileChannel:
    """A report channel that writes frames as lines of one file per partition."""

    def __init__(self, folder: str, partition_id: int, attempt: int):
        self._store, path = open_store(folder)
        self._store.create_dir(path, recursive=True)
        self.final_path = f"{path}/part-{partition_id:05d}.jsonl"
        self.temp_path = f"{path}/.part-{partition_id:05d}.attempt-{attempt}.tmp"
        self._file = self._store.open_output_stream(self.temp_path, buffer_size=1 << 20)

    def send(self, text: str) -> None:
        self._file.write(f"{text}\n".encode())

    def close(self, ok: bool) -> None:
        self._file.close()
        if ok:
            self._store.move(self.temp_path, self.final_path)
        else:
            self._store.delete_file(self.temp_path)


class FileChannelFactory:
    """Makes ``FileChannel`` objects writing into ``folder``, a path or the address of a shared store."""

    def __init__(self, folder: str):
        open_store(folder)
        self.folder = folder

    def __call__(self, partition_id: int, attempt: int) -> FileChannel:
        return FileChannel(self.folder, partition_id, attempt)


def _arrow_sender(connect: Callable[[int, int], Channel], column: str, join_frame: str):
    """The per-partition delivery function, fed Arrow record batches of frames."""

    def send_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        channel = None
        ok = False
        sent = 0
        try:
            for batch in batches:
                for text in batch.column(batch.schema.get_field_index(column)).to_pylist():
                    if channel is None:
                        channel = connect(context.partitionId(), context.attemptNumber())
                        channel.send(join_frame)
                    channel.send(text)
                    sent += 1
            ok = True
        finally:
            if channel is not None:
                channel.close(ok)
        yield pa.RecordBatch.from_pydict(
            {"partition": [context.partitionId()], "frames": [sent]},
            schema=pa.schema([("partition", pa.int32()), ("frames", pa.int64())]),
        )

    return send_partition


def deliver_frames(
    frames: DataFrame,
    connect: Callable[[int, int], Channel],
    column: str = "frame",
    topic: str = REPORT_TOPIC,
    ordered: bool = False,
) -> int:
    """Send every frame of ``frames[column]`` through channels opened on the executors.

    Frames reach Python as Arrow batches (``mapInArrow``), not as pickled
    rows. Returns the number of frames sent by the successful task attempts.
    With ``ordered=True`` the frames go through one connection in the order
    of the DataFrame; use it only for small reports.
    """
    selected = frames.select(column)
    if ordered:
        selected = selected.coalesce(1)
    sender = _arrow_sender(connect, column, join_frame_text(topic))
    counts = selected.mapInArrow(sender, "partition int, frames bigint")
    total = counts.agg(F.sum("frames").alias("frames")).first().frames
    return int(total or 0)


def deliver_stream(
    frames: DataFrame,
    connect_for_batch: Callable[[int], Callable[[int, int], Channel]],
    checkpoint: str,
    column: str = "frame",
    topic: str = REPORT_TOPIC,
    trigger: dict[str, object] | None = None,
) -> StreamingQuery:
    """Deliver the frames of every micro-batch of a stream from the executors.

    ``connect_for_batch(batch_id)`` gives the channel factory for one
    micro-batch; a re-run batch gets the same factory, so a channel that is
    idempotent per batch (like ``FileChannelFactory`` on a per-batch folder)
    replaces its earlier delivery. The default trigger processes what is
    available and stops.
    """

    def send_batch(batch: DataFrame, batch_id: int) -> None:
        deliver_frames(batch, connect_for_batch(batch_id), column, topic)

    writer = frames.writeStream.option("checkpointLocation", checkpoint).foreachBatch(send_batch)
    writer = writer.trigger(**trigger) if trigger else writer.trigger(availableNow=True)
    return writer.start()


def read_delivered(spark: SparkSession, folder: str | Sequence[str], topic: str = REPORT_TOPIC, include_join: bool = False) -> DataFrame:
    """Frames a ``FileChannelFactory`` delivered into ``folder`` or folders (or their sub-folders), column ``frame``.

    Join frames are left out unless ``include_join``. A folder with nothing
    delivered gives zero rows.
    """
    folders = [folder] if isinstance(folder, str) else list(folder)
    if not folders or (isinstance(folder, str) and not storage.is_dir(spark, folder)):
        return spark.createDataFrame([], "frame string")
    reader = spark.read.option("pathGlobFilter", "part-*.jsonl").option("recursiveFileLookup", "true")
    frames = reader.text(folders).select(F.col("value").alias("frame"))
    if include_join:
        return frames
    return frames.where(F.col("frame") != F.lit(join_frame_text(topic)))
