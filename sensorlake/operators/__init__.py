"""DataFrame operators over broker records, readings and catalog tables.

Each operator takes and returns DataFrames and works the same on batch
tables and on streams wherever Spark allows the operation on a stream.
"""

from sensorlake.operators.decode import decode_lines, decode_readings, decode_records
from sensorlake.operators.joins import attach_resources, unknown_resource_readings
from sensorlake.operators.readings import (
    evaluate_once,
    filter_readings,
    numeric_values,
    select_columns,
    typed_readings,
    typed_value,
)
from sensorlake.operators.stats import (
    capability_counts,
    describe_column,
    describe_values,
    distinct_resources,
    mean_value,
    rollup_means,
    value_quantiles,
)
from sensorlake.operators.timeseries import (
    activity_sessions,
    daily_tracks,
    hourly_change,
    latest_per_key,
    location_points,
    moving_mean,
    window_means,
    with_reading_time,
)

__all__ = [
    "activity_sessions",
    "attach_resources",
    "capability_counts",
    "daily_tracks",
    "decode_lines",
    "decode_readings",
    "decode_records",
    "describe_column",
    "describe_values",
    "distinct_resources",
    "evaluate_once",
    "filter_readings",
    "hourly_change",
    "latest_per_key",
    "location_points",
    "mean_value",
    "moving_mean",
    "numeric_values",
    "rollup_means",
    "select_columns",
    "typed_readings",
    "typed_value",
    "unknown_resource_readings",
    "value_quantiles",
    "window_means",
    "with_reading_time",
]
