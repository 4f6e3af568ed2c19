"""sensorlake: Spark jobs for streams and tables of sensor readings.

Broker records, text lines and Parquet archives are decoded into readings
(uuid, capability, timestamp, value), filtered with SQL predicates,
aggregated in batch and as running streams, archived resumably, joined with
the resource catalog, and rendered as report frames delivered from the
executors. Everything is built from DataFrame, SQL and Structured Streaming
operations.
"""

__version__ = "0.1.0"
