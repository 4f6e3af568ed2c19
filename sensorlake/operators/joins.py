"""Joins of readings with catalog tables.

Catalog tables (resources, capability specs) are small next to readings, but
they also grow. Spark broadcasts a side that is within its byte threshold;
otherwise the join is a shuffle join, and adaptive execution splits the
partitions of hot keys (one resource may send a third of all readings) so no
task gets a whole hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def attach_resources(readings: DataFrame, resources: DataFrame) -> DataFrame:
    """Readings with the catalog number, district and status of their resource.

    A left join on exact uuid text: every reading is kept, and readings with
    a NULL or unregistered uuid get NULL catalog columns.
    """
    catalog = resources.select(
        F.col("uuid").alias("_resource_uuid"),
        F.col("id").alias("resource_id"),
        "district",
        "status",
    )
    joined = readings.join(catalog, readings["uuid"] == catalog["_resource_uuid"], "left")
    return joined.drop("_resource_uuid")


def unknown_resource_readings(readings: DataFrame, resources: DataFrame) -> DataFrame:
    """Readings whose uuid is not NULL and names no catalog resource (a left anti join)."""
    known = resources.select("uuid").distinct()
    return readings.where(F.col("uuid").isNotNull()).join(known, "uuid", "left_anti")
