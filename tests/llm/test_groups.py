"""Fingerprints, near-duplicate groups, shards and nearest vectors against plain Python."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from sensorlake.llm import sharding, simhash, topk
from sensorlake.llm.components import components

from .texts import SCHEMA, odd_documents


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(x, seed=42).intdigest() for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    least = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_near_duplicate_groups_equal_all_pairs(spark):
    rows = odd_documents()
    prints = [plain_fingerprint(row[1]) for row in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    group = plain_components(range(len(rows)), links)
    smallest = defaultdict(list)
    for i, row in enumerate(rows):
        smallest[group[i]] += [row[0]] if row[0] is not None else []
    expected = Counter((row[0], prints[i], min(smallest[group[i]])) for i, row in enumerate(rows))
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", 3, 3).collect()
    assert Counter((r.doc_id, r.fingerprint & (2**64 - 1), r.component_id) for r in found) == expected


def test_close_fingerprints_finds_every_pair_up_to_three_bits(spark):
    rng = random.Random(2)
    prints = {0, -1, 1 << 63 - 1}
    for _ in range(60):
        centre = rng.getrandbits(64)
        for bits in range(5):
            value = centre
            for bit in rng.sample(range(64), bits):
                value ^= 1 << bit
            prints.add(value - (1 << 64) if value >> 63 else value)
    table = spark.createDataFrame([(x,) for x in prints] + [(None,)], "p long")
    found = {(r.a, r.b) for r in simhash.close_fingerprints(table, "p", 3).collect()}
    assert found == {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_components_of_long_and_hot_graphs(spark):
    rng = random.Random(4)
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 400)]
    loose = [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    links = [*chain, *star, *loose]
    nodes = {x for link in links if link[0] != link[1] for x in link}
    expected = {node: low for node, low in plain_components({x for link in links for x in link}, links).items() if node in nodes}
    found = components(spark.createDataFrame([*links, (None, 3)], "a long, b long"), "a", "b")
    assert {(r.node, r.component) for r in found.collect() if r.node != r.component} == {(n, c) for n, c in expected.items() if n != c}
    assert components(spark.createDataFrame([], "a long, b long"), "a", "b").collect() == []


@pytest.mark.parametrize("sizes,shards", [([5, 1, 1, 1, 5, 2], 3), ([1] * 10, 4), ([7], 3), ([0, 0, 9, 0], 2), (list(range(1, 14)), 5)])
def test_cuts_are_minimax(sizes, shards):
    def largest(cuts):
        edges = [0, *cuts, len(sizes)]
        return max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:], strict=False))

    def best(start, left):
        if left == 1:
            return sum(sizes[start:])
        return min(max(sum(sizes[start:cut]), best(cut, left - 1)) for cut in range(start, len(sizes) + 1))

    cuts = sharding.minimax_cuts(sizes, shards)
    assert len(cuts) == shards - 1 and cuts == sorted(cuts)
    assert largest(cuts) == best(0, shards)


def test_shards_keep_copies_together_and_number_rows(spark):
    rows = odd_documents()
    found = sharding.assign_shards(spark.createDataFrame(rows, SCHEMA), "doc_id", "text", 4, block_rows=3).collect()
    data = Counter((row[0], len((row[1] or "").encode()) + 8, zlib.crc32((row[1] or "").encode())) for row in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == data
    shards, slots = defaultdict(set), defaultdict(list)
    for r in found:
        shards[r.text_crc32, r["size"]].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(x) == 1 for x in shards.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sharding.assign_shards(spark.createDataFrame([], SCHEMA), "doc_id", "text", 4).collect() == []


def test_nearest_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "DATA_ROWS", 50)
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    rng = random.Random(8)
    rows = [(i, [rng.randrange(-40, 40) for _ in range(6)]) for i in range(300)]
    rows += [(i, [9, 9, 9, 9, 9, 9]) for i in range(300, 500)]  # one hot vector
    table = spark.createDataFrame([*rows, (999, None), (None, [1] * 6)], "id long, vector array<long>")
    found = topk.nearest(table, table.where("id % 20 = 0"), 5, pivots=8)
    expected = set()
    for query, a in rows[::20]:
        scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in rows if i != query)
        expected |= {(query, n, i, -score) for n, (score, i) in enumerate(scores[:5], start=1)}
    assert {tuple(r) for r in found.collect()} == expected
    few = spark.createDataFrame(rows[:3], "id long, vector array<long>")
    assert topk.nearest(few, few, 5).count() == 6
    assert topk.nearest(few.limit(0), few, 5).count() == 0


def test_highest_scores_of_each_line():
    """Equal scores keep their order, a query's own rows do not count, and there may be fewer others than asked for."""
    rng = np.random.default_rng(2)
    for columns, k in ((1, 5), (4, 5), (40, 1), (300, 5)):
        scores = rng.integers(-3, 4, (30, columns))
        own = rng.random(scores.shape) < 0.2
        expected = [
            (line, column)
            for line in range(30)
            for column in sorted(np.flatnonzero(~own[line]).tolist(), key=lambda c: (-scores[line, c], c))[:k]
        ]
        assert list(zip(*(x.tolist() for x in topk.highest(scores, own, k)), strict=True)) == expected


def test_nearest_with_repeated_ids(spark):
    """Each row of a repeated id is a candidate, and a repeated query is asked again, but never finds its own id."""
    rng = random.Random(9)
    rows = [(i % 40, [rng.randrange(-5, 5) for _ in range(3)]) for i in range(60)]
    table = spark.createDataFrame([*rows, (None, [1, 1, 1]), (7, None)], "id long, vector array<long>")
    queries = table.where("id = 30")
    (_, asked), *_ = [row for row in rows if row[0] == 30]
    scores = sorted((-sum(x * y for x, y in zip(asked, b, strict=True)), i) for i, b in rows if i != 30)
    assert [tuple(r) for r in topk.nearest(table, queries, 9, pivots=4).orderBy("rank").collect()] == [(30, n, i, -score) for n, (score, i) in enumerate(scores[:9], start=1)]
    twice = topk.nearest(table, table.where("id = 3"), 4, pivots=4).collect()
    assert len(twice) == 4 and all(r.id != 3 for r in twice)


def test_queries_are_routed_once(spark):
    """Cells of a query are read twice and its pivot before that, so all of them come from one stored table."""
    table = spark.createDataFrame([(i, [i % 7, i % 5]) for i in range(50)], "id long, vector array<long>")
    for met in topk.meetings(table, table.where("id < 9"), 3, pivots=4):
        assert "MapInPandas" not in met._jdf.queryExecution().executedPlan().toString()


def test_vectors_are_copied_only_where_a_query_needs_them(spark, monkeypatch):
    """Five bundles of vectors at right angles: each query's best lie in its own, so every vector goes to its bundle's queries only."""
    monkeypatch.setattr(topk, "QUERY_ROWS", 20)
    rng = random.Random(4)
    for size in (100, 400):
        rows = [(i, [1000 * (axis == i % 5) + rng.randrange(5) for axis in range(5)]) for i in range(size)]
        table = spark.createDataFrame(rows, "id long, vector array<long>")
        queries = table.where("id < 100")
        _, copies = topk.meetings(table, queries, 3, pivots=40)
        assert copies.groupBy("id").count().agg({"count": "max"}).first()[0] <= 2
