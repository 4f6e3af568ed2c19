"""What a stream has seen, kept as spans per key instead of single points."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from sensorlake.operators.spans import merge_spans, outside_spans, spans_of
from sensorlake.streaming import tables


class Coverage:
    """Spans of everything seen up to each micro-batch, stored as versions of ``table``.

    ``reach`` is the longest step inside a span; it stays the same for the
    life of the table. Spans only grow or join, so the table grows with the
    number of gaps, not with what is streamed, and neither the order of
    arrival nor repeats change it. A micro-batch that runs again reads the
    version before its own and replaces its own.
    """

    def __init__(self, table: str, keys: Sequence[StructField], reach: int):
        self.table, self.reach = table, reach
        self.keys = [field.name for field in keys]
        self.schema = StructType([*keys, StructField("first", LongType()), StructField("last", LongType())])
        self.store = tables.snapshot_writer(table, tables.DEFAULT_KEEP)

    def seen(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The spans after the last micro-batch, or after the last one before ``before``."""
        return tables.read_latest(spark, self.table, self.schema, before)

    def add(self, points: DataFrame, at: Column, batch_id: int) -> None:
        """Store the spans that include ``points`` of micro-batch ``batch_id``."""
        new = spans_of(points, self.keys, at, self.reach)
        self.store(merge_spans(self.seen(points.sparkSession, batch_id).unionByName(new), self.keys, self.reach), batch_id)


class unique_writer:
    """``foreachBatch`` function that archives each broker record once, whatever is delivered again.

    A record is known by topic, partition and offset, all present. It is
    kept the first time it arrives, however late that is. Offsets seen are
    remembered as ranges per partition. ``decode`` turns the new records into
    the rows to archive.
    """

    def __init__(self, path: str, keys: Sequence[StructField], decode: Callable[[DataFrame], DataFrame], offset: str = "offset"):
        self.path, self.decode, self.offset = path.rstrip("/"), decode, offset
        self.offsets = Coverage(f"{self.path}/offsets", keys, reach=1)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        keys = self.offsets.keys
        seen = self.offsets.seen(batch.sparkSession, batch_id)
        new = outside_spans(batch.dropDuplicates([*keys, self.offset]), seen, keys, self.offset)
        self.decode(new).write.mode("overwrite").parquet(f"{self.path}/records/batch_id={batch_id}")
        self.offsets.add(batch, batch[self.offset], batch_id)
