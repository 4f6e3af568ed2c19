"""Aggregate and join jobs over decoded readings, checked against plain-Python computations."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict
from functools import lru_cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from brute import decode, numeric, reading_time, utf8
from sensorlake.plans import catalog, quality, readings, summaries, timeline, weather


@lru_cache(maxsize=4)
def _tables(sf_dir):
    messages = pq.read_table(f"{sf_dir}/sensor_messages.parquet").to_pylist()
    for m in messages:
        m["decoded"] = decode(utf8(m["value"]))
        ts = m["timestamp"]
        m["broker"] = ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
    lines = [decode(v) for v in pq.read_table(f"{sf_dir}/gateway_lines.parquet").column("value").to_pylist()]
    archive = pq.read_table(f"{sf_dir}/reading_archive.parquet").to_pylist()
    resources = pq.read_table(f"{sf_dir}/resources.parquet").to_pylist()
    specs = pq.read_table(f"{sf_dir}/capability_specs.parquet").to_pylist()
    return messages, lines, archive, resources, specs


def _text(v):
    return v if v is None or isinstance(v, str) else str(v)


def test_distinct_resources_per_capability(spark, table_dir):
    messages = _tables(table_dir)[0]
    groups = defaultdict(list)
    for m in messages:
        groups[m["decoded"][1]].append(m["decoded"][0])
    expected = {c: (len(us), len({u for u in us if u is not None})) for c, us in groups.items()}
    got = {r.capability: (r.n_readings, r.n_resources) for r in summaries.distinct_resources_per_capability(spark, table_dir).collect()}
    assert got == expected


def test_approx_distinct_resources_within_bounds(spark, table_dir):
    exact = {r.capability: r.n_resources for r in summaries.distinct_resources_per_capability(spark, table_dir).collect()}
    approx = {r.capability: r.approx_resources for r in summaries.approx_distinct_resources(spark, table_dir).collect()}
    assert set(approx) == set(exact)
    for capability, n in exact.items():
        if n <= 10:
            assert approx[capability] == n, capability
        else:
            assert abs(approx[capability] - n) <= 0.1 * n, capability


def test_approx_value_quantiles_within_rank_bounds(spark, table_dir):
    archive = _tables(table_dir)[2]
    values = defaultdict(list)
    for row in archive:
        v = numeric(row["value"])
        if v is not None:
            values[row["capability"]].append(v)
    got = {r.capability: r for r in summaries.approx_value_quantiles(spark, table_dir).collect()}
    assert set(got) == set(values)
    for capability, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[capability]
        assert row.n == n
        for q, lo, hi, value in ((0.5, 0.49, 0.51, row.p50), (0.95, 0.94, 0.96, row.p95)):
            low = vs[max(0, math.ceil(lo * n) - 1)]
            high = vs[min(n - 1, math.ceil(hi * n) - 1)]
            assert low <= value <= high and value in vs, (capability, q)


def test_daily_resource_activity(spark, table_dir):
    messages = _tables(table_dir)[0]
    counts, caps = Counter(), defaultdict(set)
    for m in messages:
        uuid, capability = m["decoded"][0], m["decoded"][1]
        if uuid is None:
            continue
        key = (uuid, m["broker"].date())
        counts[key] += 1
        if capability is not None:
            caps[key].add(capability)
    expected = {k: (n, len(caps[k])) for k, n in counts.items()}
    got = {(r.uuid, r.day): (r.n, r.n_capabilities) for r in summaries.daily_resource_activity(spark, table_dir).collect()}
    assert got == expected


def test_top_resources_by_readings(spark, table_dir):
    messages = _tables(table_dir)[0]
    counts = Counter(m["decoded"][0] for m in messages if m["decoded"][0] is not None)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    got = [(r.rank, r.uuid, r.n) for r in summaries.top_resources_by_readings(spark, table_dir).orderBy("rank").collect()]
    assert got == [(i + 1, u, n) for i, (u, n) in enumerate(ranked)]


def test_all_sources_capability_counts(spark, table_dir):
    messages, lines, archive, _, _ = _tables(table_dir)
    expected = Counter()
    expected.update(("messages", m["decoded"][1]) for m in messages)
    expected.update(("lines", d[1]) for d in lines)
    expected.update(("archive", a["capability"]) for a in archive)
    got = {(r.source, r.capability): r.n for r in summaries.all_sources_capability_counts(spark, table_dir).collect()}
    assert got == dict(expected)


def test_late_reading_report(spark, table_dir):
    messages = _tables(table_dir)[0]
    groups = defaultdict(list)
    for m in messages:
        t = reading_time(_text(m["decoded"][2]))
        lag = None if t is None else (m["broker"] - t).total_seconds()
        groups[m["decoded"][1]].append(lag)
    got = {r.capability: r for r in summaries.late_reading_report(spark, table_dir).collect()}
    assert set(got) == set(groups)
    for capability, lags in groups.items():
        timed = [x for x in lags if x is not None]
        row = got[capability]
        assert (row.n, row.n_timed) == (len(lags), len(timed))
        assert row.n_late == sum(1 for x in timed if x > 3600)
        assert row.n_future == sum(1 for x in timed if x < 0)
        assert row.max_lag_seconds == pytest.approx(max(timed) if timed else None)


def test_capability_spelling_variants(spark, table_dir):
    messages, _, _, _, specs = _tables(table_dir)
    known = {s["capability"] for s in specs}
    counts = Counter(m["decoded"][1] for m in messages if m["decoded"][1] is not None)
    expected = {raw: (raw.strip().lower(), raw.strip().lower() in known, n) for raw, n in counts.items()}
    got = {r.raw_capability: (r.normalized, r.known, r.n) for r in readings.capability_spelling_variants(spark, table_dir).collect()}
    assert got == expected


def test_readings_with_resource_keeps_every_record(spark, table_dir):
    messages, _, _, resources, _ = _tables(table_dir)
    catalog_by_uuid = {r["uuid"]: (r["id"], r["district"], r["status"]) for r in resources}
    expected = Counter(
        (*(_text(x) for x in m["decoded"][:2]), *catalog_by_uuid.get(m["decoded"][0], (None, None, None)))
        for m in messages
    )
    got = Counter(
        (r.uuid, r.capability, r.resource_id, r.district, r.status)
        for r in catalog.readings_with_resource(spark, table_dir).collect()
    )
    assert got == expected


def test_readings_unknown_resource(spark, table_dir):
    messages, _, _, resources, _ = _tables(table_dir)
    known = {r["uuid"] for r in resources}
    expected = Counter(m["decoded"][0] for m in messages if m["decoded"][0] is not None and m["decoded"][0] not in known)
    got = {r.uuid: r.n for r in catalog.readings_unknown_resource(spark, table_dir).collect()}
    assert got == dict(expected)


def test_set_compare_sources(spark, table_dir):
    messages, lines, _, _, _ = _tables(table_dir)
    broker = {m["decoded"][0] for m in messages} - {None}
    gateway = {d[0] for d in lines} - {None}
    expected = {u: "both" for u in broker & gateway}
    expected.update({u: "messages_only" for u in broker - gateway})
    expected.update({u: "lines_only" for u in gateway - broker})
    got = {r.uuid: r.side for r in catalog.set_compare_sources(spark, table_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_weather_as_readings(spark, sf_dir, zone):
    docs = pq.read_table(f"{sf_dir}/weather_docs.parquet").to_pylist()
    expected = {}
    for d in docs:
        for q in weather.WEATHER_QUANTITIES:
            if d[q] is not None:
                t = d["observed_at"]
                expected[(d["_id"], q)] = (d["station"], None if t is None else t.astimezone(dt.timezone.utc), d[q])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        rows = weather.weather_as_readings(spark, sf_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert all(r.timestamp is None or r.timestamp.endswith("Z") for r in rows)
    got = {}
    for r in rows:
        t = None if r.timestamp is None else dt.datetime.fromisoformat(r.timestamp).astimezone(dt.timezone.utc)
        got[(r._id, r.capability)] = (r.uuid, t, float(r.value))
    assert got == expected


def test_location_tracks(spark, table_dir):
    archive = _tables(table_dir)[2]
    tracks = defaultdict(list)
    for a in archive:
        if a["capability"] != "location" or a["uuid"] is None:
            continue
        t = reading_time(a["timestamp"])
        text = (a["value"] or "").strip()
        if t is None or not text.startswith("{"):
            continue
        obj = json.loads(text)
        lat, lon = obj.get("lat"), obj.get("lon")
        if isinstance(lat, (int, float)) and isinstance(lon, (int, float)) and not isinstance(lat, bool):
            tracks[(a["uuid"], t.date())].append((t, float(lat), float(lon)))
    got = {
        (r.uuid, r.day): [(p.t, p.lat, p.lon) for p in r.points]
        for r in timeline.location_tracks(spark, table_dir).collect()
    }
    assert got == {k: sorted(v) for k, v in tracks.items()}


def test_detect_bad_values_flags_every_row_once(spark, sf_dir):
    archive = _tables(sf_dir)[2]
    flagged = quality.detect_bad_values(spark, sf_dir)
    rows = flagged.collect()
    assert len(rows) == len(archive)
    reasons = Counter(r.reason for r in rows)
    assert reasons["missing"] == sum(1 for a in archive if a["value"] is None)
    assert all(r.is_bad == (r.reason is not None) for r in rows)
    assert reasons["out_of_range"] > 0 and reasons["not_numeric"] > 0


def test_undeclared_capability_readings_on_built_tables(spark, scratch):
    import pyarrow as pa

    # Made-up catalog and archive rows for the test.
    resources = pa.table({
        "uuid": ["r1", "r2"], "id": [1, 2], "capabilities": [["temperature", None], ["humidity"]],
        "status": ["active", "active"], "district": ["A", None],
    })
    archive = pa.table({
        "value": ["1", "2", "3", "4", "5", "6"],
        "uuid": ["r1", "r1", "r1", "r2", "r3", None],
        "timestamp": ["t"] * 6,
        "capability": ["temperature", " Temperature", "humidity", "humidity", "humidity", "pm25"],
    })
    pq.write_table(resources, f"{scratch}/resources.parquet")
    pq.write_table(archive, f"{scratch}/reading_archive.parquet")
    got = sorted(tuple(r) for r in catalog.undeclared_capability_readings(spark, scratch).collect())
    assert got == [("r1", "humidity", 1)]


def test_moving_mean_of_a_dense_series_matches_brute_force(spark):
    from sensorlake.operators import moving_mean

    rows = [("a", (i * 7919) % 9000, float(i % 13)) for i in range(600)] + [("a", 3600, None), ("a", 0, 4.0), ("a", 7200, 1.0)]
    df = spark.createDataFrame(rows, "k string, s bigint, v double").withColumn("t", F.timestamp_seconds("s"))
    for row in moving_mean(df, ["k"], "t", "v").collect():
        inside = [v for _, s, v in rows if v is not None and row.s - 3600 <= s <= row.s]
        assert row.avg_1h == pytest.approx(sum(inside) / len(inside))
