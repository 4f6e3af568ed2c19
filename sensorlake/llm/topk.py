"""Exact nearest vectors by inner product, with whole cells of data ruled out by bounds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sensorlake.llm.storage import written

#: Rows of one cell that are compared in one task with this many queries at most.
DATA_ROWS, QUERY_ROWS = 8192, 2048
#: Queries whose scores are held at once.
SCORED_QUERIES = 256
EXACT = float(1 << 53)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.int64)


def _scores(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Integer inner products: through floating point where that is exact."""
    bound = float(np.abs(queries).max()) * float(np.abs(data).max()) * queries.shape[1]
    return (queries.astype(float) @ data.T.astype(float)).astype(np.int64) if bound < EXACT else queries @ data.T


def highest(scores: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines and columns of the ``k`` highest scores of each line where ``own`` is false, first columns first among equals."""
    order = -scores
    order[own] = np.iinfo(np.int64).max
    last = min(k, order.shape[1]) - 1
    line, column = np.nonzero((order <= np.partition(order, last, axis=1)[:, last : last + 1]) & ~own)
    ranked = np.lexsort((order[line, column], line))
    line, column = line[ranked], column[ranked]
    best = np.arange(len(line)) - np.searchsorted(line, line) < k
    return line[best], column[best]


def query_groups(centres: np.ndarray, counts: dict[int, int]) -> dict[int, tuple[int, int]]:
    """For each pivot with queries its first group and its number of groups, of about ``QUERY_ROWS`` queries each.

    Each pivot is followed by the nearest of those left, so pivots that share
    a group are near each other. A pivot with more queries than fit is spread
    over several groups.
    """
    groups, group, held = {}, 0, 0
    left, last = set(counts), min(counts, default=0)
    while left:
        home = last = min(left, key=lambda other: (((centres[other] - centres[last]) ** 2).sum(), other))
        left.remove(home)
        if held and held + counts[home] > QUERY_ROWS:
            group, held = group + 1, 0
        parts = -(-counts[home] // QUERY_ROWS)
        groups[home] = group, parts
        group, held = group + parts - 1, held + counts[home]
    return groups


def meetings(data: DataFrame, queries: DataFrame, k: int, pivots: int) -> tuple[DataFrame, DataFrame] | None:
    """Both tables of ``nearest``, copied to the blocks (cell, block, part) in which they meet; None if either is empty.

    A bounded set of data vectors serves as pivots. Every row belongs to the
    cell of its nearest pivot, and a summary of each cell (size and radius)
    bounds the inner product of a query with any of its rows from both sides.
    A query goes only to cells whose upper bound reaches the score that the
    lower bounds of other cells already guarantee for ``k`` rows. Queries are
    grouped by their own pivots, neighbouring pivots together, and a cell's
    rows are copied only to groups with a query that needs the cell. Cells are
    split into blocks of bounded size, whatever share of the data they hold.
    """
    data = data.select("id", "vector").where("id IS NOT NULL AND vector IS NOT NULL")
    chosen = data.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    if not chosen:
        return None
    centres = np.unique(np.array([row.vector for row in chosen], dtype=np.float64), axis=0)

    def nearest_pivot(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        squares = (rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1)
        pivot = squares.argmin(1)
        return pivot.astype("int32"), np.sqrt(np.maximum(squares[np.arange(len(rows)), pivot], 0))

    def cells(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cell, distance = nearest_pivot(_matrix(batch["vector"]).astype(float))
                yield batch.assign(cell=cell, distance=distance)

    placed = written(data.mapInPandas(cells, "id long, vector array<long>, cell int, distance double"), "vector-cells")
    summary = sorted(placed.groupBy("cell").agg(F.count("*"), F.max("distance")).collect())
    cell_ids, sizes, radii = (np.array(x) for x in zip(*summary, strict=True))
    own = centres[cell_ids]

    def routes(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            rows = _matrix(batch["vector"]).astype(float)
            middle, spread = rows @ own.T, np.sqrt((rows**2).sum(1))[:, None] * radii
            slack = 1e-6 * (1 + np.abs(middle) + spread)  # for rounding
            low, high = middle - spread - slack, middle + spread + slack
            order = np.argsort(-low, axis=1)
            held = np.cumsum(sizes[order], axis=1) > k  # one more than k: the query itself may be among them
            enough = np.where(held.any(1), held.argmax(1), len(sizes) - 1)
            sure = np.where(held.any(1), np.take_along_axis(low, order[np.arange(len(rows)), enough][:, None], 1)[:, 0], -np.inf)
            yield batch.assign(home=nearest_pivot(rows)[0], cells=[cell_ids[needed] for needed in high >= sure[:, None]])

    # Stored with one row a query, since its pivot is counted before its cells are read, and these are read twice.
    asked = queries.select("id", "vector").where("id IS NOT NULL AND vector IS NOT NULL")
    homes = written(asked.mapInPandas(routes, "id long, vector array<long>, home int, cells array<int>"), "vector-queries")
    groups = query_groups(centres, dict(homes.groupBy("home").count().collect()))
    if not groups:
        return None
    first, parts = (F.create_map(*[F.lit(int(x)) for home, group in groups.items() for x in (home, group[i])]) for i in (0, 1))
    part = F.element_at(first, F.col("home")) + F.pmod(F.xxhash64("id"), F.element_at(parts, F.col("home")))
    routed = homes.select("id", "vector", part.cast("int").alias("part"), F.explode("cells").alias("cell"))
    blocks = F.create_map(*[F.lit(int(x)) for cell, size in zip(cell_ids, sizes, strict=True) for x in (cell, -(-size // DATA_ROWS))])
    needed = routed.select("cell", F.col("part").alias("needed_by")).distinct()
    spread_data = placed.join(needed, "cell").select(
        "id", "vector", "cell", F.pmod(F.xxhash64("id"), F.element_at(blocks, F.col("cell"))).cast("int").alias("block"),
        F.col("needed_by").alias("part"),
    )
    spread_queries = routed.select(
        "id", "vector", "cell", F.explode(F.sequence(F.lit(0), (F.element_at(blocks, F.col("cell")) - 1).cast("int"))).alias("block"), "part"
    )
    return spread_queries, spread_data


def nearest(data: DataFrame, queries: DataFrame, k: int, pivots: int = 64) -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``k`` rows of ``data`` with the highest inner product.

    Both tables have a long ``id`` and an integer array ``vector``, all of one
    length. Ties go to the smaller id; a query's own id is no candidate. With
    fewer than ``k`` candidates all are returned. Each block of ``meetings``
    returns its own ``k`` best for a final ranking.

    Null vectors, repeated ids and other columns: rows with a null id or
    vector take no part, rows with equal ids are candidates each, other
    columns are ignored. An empty table on either side gives an empty result.
    """
    met = meetings(data, queries, k, pivots)
    if met is None:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")

    def compare(some: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if some.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        rows = rows.sort_values("id")
        ids, data, found = rows["id"].to_numpy(), _matrix(rows["vector"]), []
        for start in range(0, len(some), SCORED_QUERIES):
            part = some.iloc[start : start + SCORED_QUERIES]
            queries, scores = part["id"].to_numpy(), _scores(_matrix(part["vector"]), data)
            line, column = highest(scores, queries[:, None] == ids, k)
            found.append(pd.DataFrame({"query_id": queries[line], "id": ids[column], "score": scores[line, column]}))
        return pd.concat(found)

    keys = ["cell", "block", "part"]
    best = met[0].groupBy(*keys).cogroup(met[1].groupBy(*keys)).applyInPandas(compare, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
