"""As-of joins, episodes, nearest places and correlations against reference SQL and plain Python."""

import math
import random

import pytest
from pyspark.sql import functions as F

from compare import diff, duck_connection, duck_rows, spark_rows
from sensorlake.operators import nearest as search
from sensorlake.operators.asof import asof_join
from sensorlake.operators.episodes import episodes_above
from sensorlake.operators.nearest import attach_nearest, nearest_others
from sensorlake.plans import places



@pytest.mark.parametrize("chunk_seconds", [1, 7, 10_000])
def test_asof_join_takes_the_latest_earlier_row(spark, chunk_seconds):
    rng = random.Random(chunk_seconds)
    left = [(rng.choice(["a", "b", None]), rng.choice([None, *range(60)]), i) for i in range(200)]
    right = [(rng.choice(["a", "b", "c", None]), rng.randrange(60), i) for i in range(25)]
    frames = [spark.createDataFrame(rows, "k string, s int, n int").selectExpr("k", "timestamp_seconds(s) AS t", "s", "n") for rows in (left, right)]
    got = sorted((r.k, r.s, r.n, r.match.s, r.match.n) for r in asof_join(*frames, "k", "t", "n", 20, chunk_seconds).collect())
    expected = []
    for k, s, n in left:
        found = [(t, m) for key, t, m in right if k is not None and s is not None and key == k and s - 20 <= t <= s]
        expected += [(k, s, n, *max(found))] if found else []
    assert got == sorted(expected) and expected


@pytest.mark.parametrize("chunk_seconds", [1, 5, 10_000])
def test_episodes_do_not_depend_on_chunks(spark, chunk_seconds):
    rng = random.Random(chunk_seconds)
    rows = [(rng.choice("ab"), rng.randrange(400), float(rng.choice([1, 5, 5, 6, 9]))) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, s int, v double").selectExpr("k", "timestamp_seconds(s) AS t", "v")
    result = episodes_above(df, "k", "t", "v", 4.0, chunk_seconds)
    got = {tuple(r) for r in result.selectExpr("k", "unix_seconds(episode_start)", "unix_seconds(episode_end)", "n_points", "peak_value").collect()}
    expected = set()
    for key in "ab":
        points = {}
        for k, s, v in rows:
            if k == key:
                points[s] = max(v, points.get(s, v))
        run = []
        for s in [*sorted(points), None]:
            if s is not None and points[s] > 4:
                run.append(s)
            elif run:
                expected.add((key, run[0], run[-1], len(run), max(points[x] for x in run)))
                run = []
    assert got == expected


SPOTS = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.1, -180.0), (-23.5, -46.6), (51.0, 0.0)]


def spread_positions(rng):
    """Made-up positions: crowded ones, lone ones, both sides of the date line, and near the poles."""
    return [(max(-90.0, min(90.0, lat + rng.gauss(0, s))), (lon + rng.gauss(0, s) + 180) % 360 - 180) for lat, lon in SPOTS for s in (0.001, 0.1, 9) for _ in range(8)]


def km(a, b):
    la, lb = math.radians(a[0]), math.radians(b[0])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_place_anywhere_on_the_globe(spark):
    spread = spread_positions(random.Random(3))
    sites = [(f"p{i:03d}", *p) for i, p in enumerate([*spread[::3], *SPOTS, *SPOTS])]
    queries = [(i, *p) for i, p in enumerate([*spread, *SPOTS, (None, 1.0), (91.0, 0.0), (0.0, 181.0), (float("nan"), 0.0)])]

    found = attach_nearest(
        spark.createDataFrame(queries, "id int, lat double, lon double"), spark.createDataFrame(sites, "place string, lat double, lon double"), "id", "place"
    )
    got = {r.id: (r.place, r.distance_km) for r in found.collect()}
    assert len(got) == len(queries)
    for i, lat, lon in queries:
        if i >= len(queries) - 4:
            assert got[i] == (None, None)
            continue
        distance, place = min((round(km((lat, lon), p[1:]), 9), p[0]) for p in sites)
        assert got[i][0] == place and got[i][1] == pytest.approx(distance, abs=1e-7)


def test_no_places_give_no_neighbour(spark):
    queries = spark.createDataFrame([(1, 0.0, 0.0)], "id int, lat double, lon double")
    assert [tuple(r) for r in attach_nearest(queries, queries.where("id = 2").withColumnRenamed("id", "place"), "id", "place").collect()] == [(1, None, None)]


def test_nearest_others_of_each_kind(spark):
    """Many places share one spot, and one kind has fewer places than are asked for."""
    rng = random.Random(5)
    spots = [*spread_positions(rng), *SPOTS, *[SPOTS[4]] * 9]
    rows = [(f"p{i:03d}", rng.choice("ab"), *spot) for i, spot in enumerate(spots)] + [("x", "c", 1.0, 1.0), ("y", "c", -1.0, 179.0), ("z", "d", 0.0, 0.0)]
    found = nearest_others(spark.createDataFrame(rows, "id string, kind string, lat double, lon double"), "id", 3, by=["kind"])
    got = {}
    for r in found.collect():
        got.setdefault(r.id, set()).add(r.other)
    for name, kind, *spot in rows:
        others = sorted((round(km(spot, r[2:]), 9), r[0]) for r in rows if r[1] == kind and r[0] != name)
        assert got.get(name, set()) == {other for _, other in others[:3]}


def test_positions_of_one_kind_are_searched_in_many_tasks(spark, monkeypatch):
    """However many positions there are, one task searches for few of them."""
    monkeypatch.setattr(search, "POSITIONS_PER_TASK", 50, raising=False)
    rng = random.Random(7)
    rows = [(f"p{i:03d}", "a", -23.5 + rng.gauss(0, 0.1), -46.6 + rng.gauss(0, 0.1)) for i in range(600)]
    places = spark.createDataFrame(rows, "id string, kind string, lat double, lon double")
    found = search.nearest(places, places, "id", 3, by=["kind"]).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 3 * len(rows)
    held = {task: len({(r.lat, r.lon) for r in found if r.task == task}) for task in {r.task for r in found}}
    assert max(held.values()) <= 150
