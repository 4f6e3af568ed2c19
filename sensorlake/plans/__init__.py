"""Named jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per name (``sensor_messages``,
``gateway_lines``, ``reading_archive``, ``weather_docs``, ``resources``,
``capability_specs``). Batch jobs return lazy DataFrames. Streaming jobs run
their streams to the end of the available input, writing checkpoints and
outputs under the session's shared folder, and return what they wrote, read
back as a batch DataFrame.
"""
