"""Readers for broker records, text lines, reading archives, documents and tables."""

from sensorlake.sources.archive import ARCHIVE_SCHEMA, READING_SCHEMA, scan_archive, stream_archive
from sensorlake.sources.broker import (
    BROKER_SCHEMA,
    RECORD_SCHEMA,
    kafka_records,
    read_broker_records,
    stream_broker_records,
    stream_records,
)
from sensorlake.sources.documents import load_documents
from sensorlake.sources.lines import socket_lines, stream_lines
from sensorlake.sources.tables import read_table, table_path

__all__ = [
    "ARCHIVE_SCHEMA",
    "BROKER_SCHEMA",
    "READING_SCHEMA",
    "RECORD_SCHEMA",
    "kafka_records",
    "load_documents",
    "read_broker_records",
    "read_table",
    "scan_archive",
    "socket_lines",
    "stream_archive",
    "stream_broker_records",
    "stream_lines",
    "stream_records",
    "table_path",
]
