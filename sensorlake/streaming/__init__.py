"""Structured Streaming: sinks, versioned tables, stateful operators and pipelines."""

from sensorlake.streaming.jobs import Pipeline, Stage, custom_transform, stage
from sensorlake.streaming.sinks import (
    archive_stream,
    check_format_mode,
    claim_output,
    configured_sink,
    live_table,
    run_to_end,
)
from sensorlake.streaming.state import (
    latest_state,
    running_mean,
    windowed_counts,
)
from sensorlake.streaming.tables import (
    changelog_writer,
    complete_versions,
    read_changelog,
    read_latest,
    snapshot_writer,
)

__all__ = [
    "Pipeline",
    "Stage",
    "archive_stream",
    "changelog_writer",
    "check_format_mode",
    "claim_output",
    "complete_versions",
    "configured_sink",
    "custom_transform",
    "latest_state",
    "live_table",
    "read_changelog",
    "read_latest",
    "run_to_end",
    "running_mean",
    "snapshot_writer",
    "stage",
    "windowed_counts",
]
