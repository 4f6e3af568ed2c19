"""Reports: SQL over session tables, rendered as frames and delivered from executors."""

from sensorlake.reports.delivery import FileChannel, FileChannelFactory, deliver_frames, deliver_stream, read_delivered
from sensorlake.reports.frames import query_frames, reading_frames
from sensorlake.reports.sql import register_tables, sql_report

__all__ = [
    "FileChannel",
    "FileChannelFactory",
    "deliver_frames",
    "deliver_stream",
    "query_frames",
    "read_delivered",
    "reading_frames",
    "register_tables",
    "sql_report",
]
