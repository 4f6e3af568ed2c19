"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame

from sensorlake.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps read the files, so an executor lost after the write costs no
    recomputation, and a table used several times is computed once. Retention
    of that folder removes the files, as it does for checkpoints.

    Spark deletes the shuffle files behind ``df`` once the driver's JVM has
    collected the plan that made them. That is asked for here, since they can
    take more room than the input; it works if the caller keeps no reference.
    The first collection still finds the plan in Spark's event queue.
    """
    spark, schema = df.sparkSession, df.schema
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    del df
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    time.sleep(0.2)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(schema).parquet(path)
