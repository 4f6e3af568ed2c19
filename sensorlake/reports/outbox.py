"""Frames of a stream delivered into a shared folder, each exactly once.

Every attempt at a micro-batch writes into a folder of its own. Once all its
partitions are through, a receipt that names the folder appears in one step.
Readers follow the receipts. A batch that is tried again after a failure,
perhaps with other partitions, thus never adds to what an earlier attempt left
behind; one that already has its receipt is not sent again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.frames import REPORT_TOPIC
from sensorlake.reports.delivery import FileChannelFactory, deliver_frames, read_delivered
from sensorlake.streaming import sinks, storage

RECEIPTS = "_receipts"


class Outbox:
    """``foreachBatch`` function that delivers each micro-batch into ``folder`` once."""

    def __init__(self, folder: str, column: str = "frame", topic: str = REPORT_TOPIC):
        FileChannelFactory(folder)  # refuses a store that can't be written
        self.folder, self.column, self.topic = folder.rstrip("/"), column, topic

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        receipt = f"{self.folder}/{RECEIPTS}/{batch_id}.json"
        if storage.exists(batch.sparkSession, receipt):
            return
        attempt = f"batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"
        sent = deliver_frames(batch, FileChannelFactory(f"{self.folder}/{attempt}"), self.column, self.topic)
        storage.publish_text(batch.sparkSession, receipt, json.dumps({"attempt": attempt, "frames": sent}))


def deliver_once(frames: DataFrame, folder: str, checkpoint: str, topic: str = REPORT_TOPIC, trigger: Mapping[str, object] | None = None) -> StreamingQuery:
    """Deliver the column ``frame`` of a stream into ``folder``, which belongs to ``checkpoint`` from then on."""
    outbox = Outbox(folder, topic=topic)
    sinks.claim_output(frames, folder, checkpoint)
    writer = frames.writeStream.option("checkpointLocation", checkpoint).foreachBatch(outbox)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_outbox(spark: SparkSession, folder: str, topic: str = REPORT_TOPIC, include_join: bool = False) -> DataFrame:
    """The frames that ``deliver_once`` has delivered; join frames are left out unless ``include_join``."""
    receipts = f"{folder.rstrip('/')}/{RECEIPTS}"
    found = spark.read.json(receipts, schema="attempt string, frames bigint").where("frames > 0").collect() if storage.list_names(spark, receipts) else []
    return read_delivered(spark, [f"{folder.rstrip('/')}/{row.attempt}" for row in found], topic, include_join)
