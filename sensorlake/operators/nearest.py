"""Nearest neighbours on the globe, found through a tree of cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: Cells of the last level are about 50 m wide; each level divides the sides of a cell by eight.
LEVELS = 6
#: Positions that one task searches for. They take little room themselves, but more with the cells they meet.
POSITIONS_PER_TASK = 4000
_AXES = ("x", "y", "z")


def valid_position(lat: str | Column = "lat", lon: str | Column = "lon") -> Column:
    """True for a latitude of -90 to 90 with a longitude of -180 to 180."""
    lat, lon = (F.col(c) if isinstance(c, str) else c for c in (lat, lon))
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance of two positions on a sphere, in kilometres."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    chord = F.sin(half_lat) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(half_lon) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _on_sphere(df: DataFrame) -> DataFrame:
    """Positions as points of the unit sphere, where neither poles nor the date line are special."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(halvings: int | Column) -> Column:
    """The cube that holds a point once the sides of the whole are halved so often, as one number."""
    cell, side = F.lit(0), F.pow(F.lit(2.0), halvings)
    for axis in _AXES:
        cell = cell * (1 << 20) + F.least(F.floor((F.col(axis) + 1) / 2 * side), side.cast("long") - 1)
    return cell


def nearest(queries: DataFrame, places: DataFrame, place_col: str, k: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """``*by, lat, lon, place, distance_km`` for every distinct position of ``queries``: the ``k`` nearest of ``places``.

    Both tables have valid ``lat`` and ``lon``. With ``by``, only places that
    are equal in these columns count. At equal distance (to a thousandth of a
    millimetre) the first ``place_col`` in byte order wins.

    Cells are searched from large to small. A cell knows how many places it
    has and the box around them, which bounds how near and how far they can
    be. A cell is given up only if its nearest corner is farther than the
    farthest one of other cells with ``k`` places, so no nearer place is ever
    skipped. A position keeps few cells at each level, wherever it lies, and
    equal positions are searched once.

    The smallest cube around a position that holds ``k`` places says from the
    start how far they can be, so in crowded areas most cells are never met.
    """
    spot = [*by, "lat", "lon"]
    # Of the places at one spot, no more than k can be among the k nearest.
    first = places.select(*spot, F.col(place_col).alias("place")).withColumn("order", F.row_number().over(Window.partitionBy(*spot).orderBy("place")))
    sites = _on_sphere(first.where(F.col("order") <= k).drop("order"))
    sites = sites.withColumns({f"cell{level}": _cell(3 * level) for level in range(1, LEVELS + 1)}).withColumn("cell0", F.lit(0))
    box = [f(axis).alias(f"{side}_{axis}") for axis in _AXES for side, f in (("low", F.min), ("high", F.max))]
    near, far = F.lit(0.0), F.lit(0.0)
    for axis in _AXES:
        below, above = F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}")
        near = near + F.greatest(below, above, F.lit(0.0)) ** 2
        far = far + F.greatest(F.abs(below), F.abs(above)) ** 2

    positions = queries.select(*spot).distinct()
    tasks = positions.count() // POSITIONS_PER_TASK + 1
    halvings = F.explode(F.sequence(F.lit(1), F.lit(3 * LEVELS))).alias("halvings")
    cubes = sites.select(*by, *_AXES, halvings).groupBy(*by, "halvings", _cell(F.col("halvings")).alias("cell")).agg(*box, F.count("*").alias("n"))
    around = _on_sphere(positions).select("*", halvings).withColumn("cell", _cell(F.col("halvings")))
    around = around.join(cubes.where(F.col("n") >= k), [*by, "halvings", "cell"], "left")
    held = around.groupBy(*spot).agg(F.coalesce(F.min(far), F.lit(float("inf"))).alias("reach"))
    held = _on_sphere(held).withColumns({"cell": F.lit(0), "deal": F.hash(*spot)})

    spot = ["deal", *spot]
    own = Window.partitionBy(*spot)
    for level in range(1, LEVELS + 1):
        cells = sites.groupBy(*by, F.col(f"cell{level - 1}").alias("cell"), F.col(f"cell{level}").alias("inner")).agg(*box, F.count("*").alias("n"))
        bounded = held.join(cells, [*by, "cell"]).select(*spot, *_AXES, "reach", F.col("inner").alias("cell"), "n", near.alias("near"), far.alias("far"))
        bounded = bounded.where("near <= reach + 1e-15")
        if level == 1:  # That join brings all positions of a kind together; the windows keep what is dealt out here.
            bounded = bounded.repartition(tasks, "deal")
        counted = bounded.withColumn("within", F.sum("n").over(own.orderBy("far")))
        reach = F.least("reach", F.min(F.when(F.col("within") >= k, F.col("far"))).over(own))
        held = counted.withColumn("reach", reach).where("near <= reach + 1e-15").select(*spot, *_AXES, "reach", "cell")

    candidates = sites.select(*by, F.col(f"cell{LEVELS}").alias("cell"), "place", F.col("lat").alias("place_lat"), F.col("lon").alias("place_lon"))
    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("place_lat"), F.col("place_lon"))
    measured = held.join(candidates, [*by, "cell"]).select(*spot, "place", distance.alias("distance_km"))
    order = F.row_number().over(own.orderBy(F.round("distance_km", 9), "place"))
    return measured.withColumn("order", order).where(F.col("order") <= k).drop("order", "deal")


def nearest_others(places: DataFrame, place_col: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    """``*by, place_col, other, distance_km``: for every place the ``k`` nearest other ones, or all if there are fewer.

    ``places`` has valid positions and each place once for each ``by``.
    """
    found = nearest(places, places, place_col, k + 1, by).withColumnRenamed("place", "other")
    others = places.join(found, [*by, "lat", "lon"]).where(F.col(place_col) != F.col("other"))
    order = F.row_number().over(Window.partitionBy(*by, place_col).orderBy(F.round("distance_km", 9), "other"))
    return others.withColumn("order", order).where(F.col("order") <= k).select(*by, place_col, "other", "distance_km")


def attach_nearest(df: DataFrame, places: DataFrame, id_col: str, place_col: str) -> DataFrame:
    """``id_col, place_col, distance_km`` for every row of ``df``; NULL without a valid position or any place."""
    found = nearest(df.where(valid_position()), places.where(valid_position()), place_col)
    same = (df["lat"] == found["lat"]) & (df["lon"] == found["lon"])
    return df.join(found, same, "left").select(df[id_col], F.col("place").alias(place_col), "distance_km")
