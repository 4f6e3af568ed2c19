"""Jobs that set readings against the places where they were taken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.values import utc_hour
from sensorlake.operators.asof import asof_join
from sensorlake.operators.nearest import nearest_others, valid_position
from sensorlake.plans import inputs
from sensorlake.plans.analysis import RANGED_NUMBERS_SQL, ranged_numbers
from sensorlake.plans.sqltext import reading_time as sql_reading_time
from sensorlake.plans.timeline import located_points
from sensorlake.session import new_run_dir


def sensor_neighbour_check(spark: SparkSession, data_dir: str, neighbours: int = 3) -> DataFrame:
    """How far each resource's hourly means lie from those of the nearest resources that measure the same quantity.

    Points to sensors out of line with their surroundings. The hourly means
    are stored first, since they are read three times: they say who measures
    what, and are compared on both sides.
    """
    placed = inputs.resources(spark, data_dir).where(valid_position()).select("uuid", "lat", "lon")
    hourly = (
        ranged_numbers(spark, data_dir).join(placed.select("uuid"), "uuid", "left_semi")
        .groupBy("uuid", "capability", utc_hour("t").alias("hour")).agg(F.avg("v").alias("mean_value"))
    )
    folder = f"{new_run_dir(spark, 'sensor_neighbour_check')}/hourly"
    hourly.write.parquet(folder)
    means = spark.read.schema(hourly.schema).parquet(folder)

    measuring = means.select("uuid", "capability").distinct().join(placed, "uuid")
    near = nearest_others(measuring, "uuid", neighbours, by=["capability"]).select("capability", "uuid", "other")
    theirs = means.select(F.col("uuid").alias("other"), "capability", "hour", F.col("mean_value").alias("other_mean"))
    # The hour is part of the join key, so a sensor that is many others' neighbour spreads over many tasks.
    compared = means.join(near, ["uuid", "capability"], "left").join(theirs, ["other", "capability", "hour"], "left")
    hours = compared.groupBy("uuid", "capability", "hour").agg((F.first("mean_value") - F.avg("other_mean")).alias("difference"))
    return hours.groupBy("uuid", "capability").agg(F.count("difference").alias("n_hours"), F.avg("difference").alias("mean_diff"))


SENSOR_NEIGHBOUR_CHECK_SQL = f"""
WITH p AS (SELECT uuid, lat, lon FROM resources WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
h AS (SELECT uuid, capability, time_bucket(INTERVAL 1 HOUR, t) AS hour, avg(v) AS m FROM ({RANGED_NUMBERS_SQL}) WHERE uuid IN (SELECT uuid FROM p) GROUP BY ALL),
s AS (SELECT DISTINCT h.uuid, h.capability, p.lat, p.lon FROM h JOIN p ON p.uuid = h.uuid),
d AS (
  SELECT a.capability, a.uuid, b.uuid AS other, 2 * 6371 * asin(sqrt(least(1,
           pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS km
  FROM s a JOIN s b ON a.capability = b.capability AND a.uuid != b.uuid
),
n AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY capability, uuid ORDER BY round(km, 9), other) <= 3),
c AS (
  SELECT h.uuid, h.capability, h.hour, any_value(h.m) - avg(o.m) AS diff
  FROM h LEFT JOIN n ON n.uuid = h.uuid AND n.capability = h.capability
  LEFT JOIN h o ON o.uuid = n.other AND o.capability = h.capability AND o.hour = h.hour
  GROUP BY ALL
)
SELECT uuid, capability, count(diff) AS n_hours, avg(diff) AS mean_diff FROM c GROUP BY ALL
"""


def map_tile(zoom: int, lat: Column, lon: Column) -> tuple[Column, Column]:
    """Column ``x`` and row ``y`` of the web map tile that holds a position."""
    x = 2**zoom * (lon + 180) / 360
    y = 2**zoom * (1 - F.asinh(F.tan(F.radians(lat))) / F.pi()) / 2
    return F.floor(x).cast("int"), F.floor(y).cast("int")


def city_map_tiles(spark: SparkSession, data_dir: str, lowest: int = 10, deepest: int = 16, within_hours: int = 1) -> DataFrame:
    """Mean value of each quantity per map tile, for zoom levels ``lowest`` to ``deepest``.

    Readings of a resource that reports locations lie where it was last
    seen, up to ``within_hours`` before; others where the catalog puts the
    resource. These are summed for each resource before they are placed.
    Tiles of the deepest level are summed up to the others.
    """
    readings = ranged_numbers(spark, data_dir)
    seen = located_points(spark, data_dir).select("uuid", F.col("reading_time").alias("t"), F.struct("lat", "lon").alias("place"))
    movers = seen.select("uuid").distinct()
    moving = asof_join(readings.join(movers, "uuid", "left_semi"), seen, "uuid", "t", "place", within_hours * 3600)
    moving = moving.select("capability", "match.place.lat", "match.place.lon", F.col("v").alias("total"), F.lit(1).cast("long").alias("n"))
    fixed = readings.join(movers, "uuid", "left_anti").groupBy("uuid", "capability").agg(F.sum("v").alias("total"), F.count("*").alias("n"))
    fixed = fixed.join(inputs.resources(spark, data_dir).select("uuid", "lat", "lon"), "uuid").drop("uuid")

    on_map = F.col("lat").between(-85, 85) & (F.col("lon") >= -180) & (F.col("lon") < 180)
    x, y = map_tile(deepest, F.col("lat"), F.col("lon"))
    sums = F.sum("total").alias("total"), F.sum("n").alias("n")
    tiles = moving.unionByName(fixed).where(on_map).groupBy("capability", x.alias("x"), y.alias("y")).agg(*sums)
    levels = tiles.withColumn("z", F.explode(F.sequence(F.lit(lowest), F.lit(deepest))))
    outer = [F.expr(f"shiftright({axis}, {deepest} - z)").alias(axis) for axis in ("x", "y")]
    summed = levels.groupBy("capability", "z", *outer).agg(*sums)
    return summed.select("capability", "z", "x", "y", "n", (F.col("total") / F.col("n")).alias("mean_value"))


CITY_MAP_TILES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS i FROM ({RANGED_NUMBERS_SQL})),
j AS (
  SELECT uuid, {sql_reading_time()} AS t, json_extract(value, '$.lat') AS lat, json_extract(value, '$.lon') AS lon
  FROM reading_archive WHERE capability = 'location' AND uuid IS NOT NULL AND json_valid(value)
),
l AS (
  SELECT uuid, t, lat::DOUBLE AS lat, lon::DOUBLE AS lon FROM j
  WHERE t IS NOT NULL AND json_type(lat) IN ('DOUBLE', 'UBIGINT', 'BIGINT') AND json_type(lon) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
),
placed AS (
  SELECT * FROM (
    SELECT r.capability, r.v, l.lat, l.lon FROM r JOIN l ON l.uuid = r.uuid AND l.t BETWEEN r.t - INTERVAL 1 HOUR AND r.t
    QUALIFY row_number() OVER (PARTITION BY r.i ORDER BY l.t DESC, l.lat DESC, l.lon DESC) = 1
  )
  UNION ALL
  SELECT r.capability, r.v, c.lat, c.lon FROM r JOIN resources c ON c.uuid = r.uuid WHERE r.uuid NOT IN (SELECT uuid FROM l)
)
SELECT capability, z::INT AS z, floor(pow(2, z) * (lon + 180) / 360)::INT AS x,
       floor(pow(2, z) * (1 - asinh(tan(radians(lat))) / pi()) / 2)::INT AS y, count(*) AS n, avg(v) AS mean_value
FROM placed, range(10, 17) AS levels(z)
WHERE lat BETWEEN -85 AND 85 AND lon >= -180 AND lon < 180
GROUP BY ALL
"""
