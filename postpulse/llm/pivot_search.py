"""Exact search for the vectors with the largest inner product, over a pivot-distance index.

Inner products are turned into distances: every vector gets one more
coordinate that brings it to the length of the longest, and every query gets
0 there. The larger the inner product with a query, the smaller the distance.

The index keys each vector by its nearest pivot and its distance to it, and
lies in that order, cut into blocks of about ``block_rows``. By the triangle
inequality, a ring of distances around a pivot holds nothing closer to a query
than the gap between the ring and the query's own distance to the pivot. Nor
is anything in a pivot's cell closer than half of what the query lies farther
from that pivot than from its own.

A query first searches the block it lies in, which gives it k hits to beat.
Then it is sent only to blocks that may hold better ones. Within a block it
takes the rings from the nearest on, and stops at the first that can't help.
A block meets its queries in groups of bounded size, so neither a frequent
vector nor the number of queries decides how much one task holds.
"""

from typing import Iterator, List, NamedTuple, Optional, Tuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.vectors import finite_vectors
from postpulse.sources.store import stored

SCALE = 256
PIVOTS, PIVOT_SAMPLE = 32, 2048
BLOCK_ROWS, QUERY_GROUP = 32_768, 32_768
RING_ROWS, QUERY_BATCH = 1024, 1024
# Entries from here on, in magnitude, count as non-finite: products would not fit into a long.
MAX_ENTRY = 2.0**18
# Id that null stands for while hits are ranked: the largest, so ties go to rows with an id.
NO_ID = 2**63 - 1
# Below every score.
NO_FLOOR = -(2**62)


class Space(NamedTuple):
    """Pivots, with what is needed to measure distances to them."""

    pivots: np.ndarray
    longest: float
    """Squared length that every vector is brought to."""

    def distances(self, x: np.ndarray, query: bool) -> np.ndarray:
        """Distance of each row to each pivot, with the added coordinate."""
        own, other = (x * x).sum(axis=1), (self.pivots * self.pivots).sum(axis=1)
        lift = np.zeros(len(x)) if query else np.sqrt(np.maximum(self.longest - own, 0))
        lifted = np.sqrt(np.maximum(self.longest - other, 0))
        squares = own[:, None] + other - 2 * x @ self.pivots.T + (lift[:, None] - lifted) ** 2
        return np.sqrt(np.maximum(squares, 0))


def _integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, matrix in finite_vectors(batch.column(2), bound=MAX_ENTRY):
            x = np.floor(SCALE * matrix).astype(np.int32)
            ends = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                 pa.ListArray.from_arrays(ends, x.ravel()), pa.array((x.astype(float) ** 2).sum(axis=1))],
                ["vec_id", "asks", "x", "square"],
            )


def _matrix(column) -> np.ndarray:
    """Rows of a list column as doubles, which hold the integers exactly."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows far from each other: each next one is the farthest from those before."""
    chosen, gaps = [0], ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < count and gaps.max() > 0:
        chosen.append(int(gaps.argmax()))
        gaps = np.minimum(gaps, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def highest_product(space: Space, squares, gap):
    """Largest inner product at a distance of at least ``gap``, with room for rounding."""
    return (squares + space.longest - np.maximum(gap, 0) ** 2) / 2 + _slack(space, squares)


def farthest_useful(space: Space, squares, floor):
    """The distance beyond which no inner product reaches ``floor``."""
    return np.sqrt(np.maximum(squares + space.longest - 2 * (floor - _slack(space, squares)), 0))


def _slack(space: Space, squares):
    return 1e-9 * (squares + space.longest) + 1e-6


def _keyed(space: Space):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                gaps = space.distances(_matrix(batch.column("x")), query=False)
                nearest = gaps.argmin(axis=1)
                own = gaps[np.arange(len(gaps)), nearest]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(nearest.astype(np.int32)), pa.array(own)], [*batch.schema.names, "pivot", "gap"]
                )

    return run


def best_hits(hits: List[np.ndarray], k: int) -> List[np.ndarray]:
    """The k best for each query of (query, score, id) columns, ties to the smaller id."""
    query, score, vec_id = hits
    order = np.lexsort((vec_id, -score, query))
    query = query[order]
    first = np.flatnonzero(np.concatenate(([True], query[1:] != query[:-1])))
    rank = np.arange(len(query)) - np.repeat(first, np.diff(np.concatenate((first, [len(query)]))))
    return [x[order][rank < k] for x in hits]


class Rings:
    """One block of the index: per pivot, rings of rows by rising distance."""

    def __init__(self, space: Space, block: pa.Table):
        pivot, gap = block["pivot"].to_numpy(), block["gap"].to_numpy()
        order = np.lexsort((gap, pivot))
        self.space = space
        self.x = _matrix(block["x"])[order]
        self.ids, self.rows = (block[name].to_numpy()[order] for name in ("vec_id", "row"))
        pivot, gap = pivot[order], gap[order]
        edges = [0]
        for cell in np.append(np.flatnonzero(np.diff(pivot)) + 1, len(pivot)).tolist():
            edges += [*range(edges[-1] + RING_ROWS, cell, RING_ROWS), cell]
        self.edges = list(zip(edges[:-1], edges[1:]))
        starts, ends = np.array(self.edges).T
        self.pivot, self.inner, self.outer = pivot[starts], gap[starts], gap[ends - 1]

    def ceilings(self, x: np.ndarray) -> np.ndarray:
        """The highest inner product with each query that each ring may hold."""
        reach = self.space.distances(x, query=True)
        own = reach.min(axis=1)
        reach = reach[:, self.pivot]
        gap = np.maximum(np.maximum(reach - self.outer, self.inner - reach), (reach - own[:, None]) / 2)
        return highest_product(self.space, (x * x).sum(axis=1)[:, None], gap)

    def scores(self, x: np.ndarray, low: int, high: int) -> np.ndarray:
        # No sum of products exceeds the longest vector's square; up to 2^53 doubles hold it exactly.
        if self.space.longest < 2**53:
            return (x @ self.x[low:high].T).astype(np.int64)
        return x.astype(np.int64) @ self.x[low:high].astype(np.int64).T

    def search(self, x: np.ndarray, rows: np.ndarray, floor: np.ndarray, k: int) -> List[np.ndarray]:
        """Up to k best (query number, score, id) of each query that score at least its ``floor``."""
        ceilings, floor = self.ceilings(x), floor.copy()
        turn = np.argsort(-ceilings, axis=1, kind="stable")
        hits, active = [np.empty(0, np.int64)] * 3, np.arange(len(x))
        for step in range(len(self.edges)):
            ring = turn[active, step]
            # Rings come by falling ceiling: a query that can gain nothing here is done.
            going = ceilings[active, ring] >= floor[active]
            active, ring = active[going], ring[going]
            if not len(active):
                break
            found = [hits]
            for r in np.unique(ring):
                asking, (low, high) = active[ring == r], self.edges[r]
                scores = self.scores(x[asking], low, high)
                q, at = np.nonzero((scores >= floor[asking][:, None]) & (self.rows[low:high] != rows[asking][:, None]))
                found.append(best_hits([asking[q], scores[q, at], self.ids[low + at]], k) if len(q) else [q, q, q])
            hits = best_hits([np.concatenate(x) for x in zip(*found)], k)
            # With k hits, a query's floor is the least of them.
            query, count = np.unique(hits[0], return_counts=True)
            last = np.cumsum(count) - 1
            full = count == k
            floor[query[full]] = np.maximum(floor[query[full]], hits[1][last[full]])
        return hits


def highest_product(space: Space, squares, gap):
    """Largest inner product at a distance of at least ``gap``, with room for rounding."""
    slack = 1e-9 * (squares + space.longest) + 1e-6
    return (squares + space.longest - np.maximum(gap, 0) ** 2) / 2 + slack


HITS = "query_row long, query_id long, vec_id long, score long"


def _searched(space: Space, index: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """Hits of the queries in ``asked`` (block, group, row, vec_id, x, floor) within their blocks."""

    def run(block: pa.Table, queries: pa.Table) -> pa.Table:
        parts = []
        if block.num_rows and queries.num_rows:
            rings = Rings(space, block)
            x, rows, ids = _matrix(queries["x"]), queries["row"].to_numpy(), queries["vec_id"].to_numpy()
            floor = queries["floor"].to_numpy()
            for at in range(0, len(x), QUERY_BATCH):
                here = slice(at, at + QUERY_BATCH)
                query, score, vec_id = rings.search(x[here], rows[here], floor[here], k)
                parts.append([rows[here][query], ids[here][query], vec_id, score])
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, np.int64)] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_row", "query_id", "vec_id", "score"])

    # The queries are rows of the index themselves: new columns tell them from it.
    asked = asked.select(*[F.col(name).alias(name) for name in ("block", "group", "row", "vec_id", "x", "floor")])
    meetings = asked.groupBy(F.col("block").alias("met"), F.col("group").alias("group")).agg(F.count(F.lit(1)))
    blocks = index.join(meetings, index["block"] == meetings["met"]).select("met", "group", "row", "vec_id", "x", "pivot", "gap")
    return blocks.groupBy("met", "group").cogroup(asked.groupBy("block", "group")).applyInArrow(run, HITS)


def _useful_gaps(space: Space):
    """For each query and pivot, the distances to the pivot at which better hits than ``floor`` may lie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, floor = _matrix(batch.column("x")), batch.column("floor").to_numpy()
                reach = space.distances(x, query=True)
                radius = farthest_useful(space, (x * x).sum(axis=1), floor)[:, None]
                query, pivot = np.nonzero((reach - reach.min(axis=1)[:, None]) / 2 <= radius)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(query)), pa.array(pivot.astype(np.int32)),
                     pa.array((reach - radius)[query, pivot]), pa.array((reach + radius)[query, pivot])],
                    ["row", "pivot", "low", "high"],
                )

    return run


def pivot_index(vectors: DataFrame, asks: Column, pivots: int, block_rows: int) -> Optional[Tuple[Space, DataFrame]]:
    """The pivots and the stored index (row, vec_id, asks, x, square, pivot, gap, block); None without usable vectors."""
    usable = stored(
        vectors.select(
            F.coalesce(F.col("vec_id").cast("long"), F.lit(NO_ID)).alias("vec_id"), F.coalesce(asks, F.lit(False)).alias("asks"), "embedding"
        ).mapInArrow(_integers, "vec_id long, asks boolean, x array<int>, square double"),
        "vectors",
    )
    lengths = usable.groupBy(F.size("x").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.max("square").alias("longest"))
    commonest = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if commonest is None:
        return None
    usable = usable.filter(F.size("x") == commonest["length"])
    sample = usable.select("x").orderBy(F.xxhash64("x"), "x").limit(PIVOT_SAMPLE).collect()
    space = Space(choose_pivots(np.array([r["x"] for r in sample], dtype=float), pivots), commonest["longest"])
    keyed = usable.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        _keyed(space), "vec_id long, asks boolean, x array<int>, square double, row long, pivot int, gap double"
    )
    # The row number parts even equal vectors, so a frequent one spreads over blocks.
    ranged = keyed.repartitionByRange(-(-commonest["n"] // block_rows), "pivot", "gap", "row")
    return space, stored(ranged.withColumn("block", F.spark_partition_id()), "pivot_index")


def top_products(
    vectors: DataFrame, asks: Column, k: int = 5, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS,
    query_group: int = QUERY_GROUP,
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``asks`` holds, the ``k`` others with the largest inner product.

    ``vectors`` has (vec_id, embedding). Entries are scaled by 256 and rounded
    down first, so scores are integers. Ties go to the smaller vec_id, a null
    one last. A row is never its own hit, but rows repeated under one vec_id
    are hits of each other, and each repeated query is answered. Null vectors
    and those with null or non-finite entries take no part, and of vectors of
    different lengths only the commonest length does (the longest, if equally
    common). Other columns are ignored.

    The pivots are chosen from ``PIVOT_SAMPLE`` rows. They decide how much is
    skipped, never what is found.
    """
    built = pivot_index(vectors, asks, pivots, block_rows)
    if built is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    space, index = built
    queries = index.filter("asks").select("block", "row", "vec_id", "x")
    near = stored(
        _searched(space, index, queries.withColumn("group", F.lit(0)).withColumn("floor", F.lit(NO_FLOOR)), k), "near_hits"
    )
    to_beat = near.groupBy(F.col("query_row").alias("row")).agg(
        F.when(F.count(F.lit(1)) == k, F.min("score")).alias("floor")
    )
    queries = queries.join(to_beat, "row", "left").withColumn("floor", F.coalesce("floor", F.lit(NO_FLOOR)))
    rings = index.groupBy("block", "pivot").agg(F.min("gap").alias("inner"), F.max("gap").alias("outer"))
    useful = queries.select("row", "x", "floor").mapInArrow(_useful_gaps(space), "row long, pivot int, low double, high double")
    visits = (
        useful.join(rings, "pivot").filter((F.col("outer") >= F.col("low")) & (F.col("inner") <= F.col("high")))
        .select("row", F.col("block").alias("visited")).distinct()
    )
    groups = -(-queries.count() // query_group) or 1
    asked = queries.join(visits, "row").filter(F.col("visited") != F.col("block")).select(
        F.col("visited").alias("block"), F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int").alias("group"), "row", "vec_id", "x", "floor"
    )
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    hits = near.unionByName(_searched(space, index, asked, k)).withColumn("rank", F.row_number().over(best))
    return hits.filter(F.col("rank") <= k).select("query_id", "rank", F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), "score")
