"""Nearest neighbours by inner product with multiprobe p-stable hashing.

Vectors are lifted to one more dimension that makes their lengths equal, so the
largest inner product is the smallest distance. Each table cuts a few random
projections into slots; a cell is one slot of each. A query visits the cells of
every table in the order of its chance to find a neighbour there, and all
vectors met are ranked by their exact inner product.

Projections are added as the table grows, so cells keep their size. Cells that
share their last slots lie in one of a few parts, which a query reaches as one row
with the list of its cells there. Queries wait in memory, vectors pass by, and only
the best of a whole part are returned, however large it is. A bounded sample fixes how far neighbours stray along
a projection and how many cells a query must visit; every vector is indexed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.storage import stored
from fleetlens.llm.vectors import matrix, usable

TABLES, SLOTS = 2, 3
PARTS = SLOTS**2  # of each table
IN_CELL = 64  # vectors expected in a cell
MOST_PROJECTIONS = 10  # so that every task can know the sizes of all cells; beyond 3.8 million vectors cells grow
SAMPLE_ROWS, SAMPLE_QUERIES = 4096, 256
RECALL = 0.95
QUERY_BLOCK, VECTOR_BLOCK = 2048, 2**18  # that meet in a task
PASSING = 2048  # vectors compared at once


@dataclass(frozen=True)
class CellIndex:
    """Random projections, their slots, and what a sample says about neighbours."""

    length: float  # of the longest vector
    lines: np.ndarray  # (dimensions + 1, tables * projections)
    edges: np.ndarray  # (tables * projections, SLOTS - 1)
    follow: float = 1.0  # share of a query's projection that its neighbours keep
    stray: float = 1.0  # their deviation from that
    visits: int = 1
    wanted: int = 0  # vectors that the cells visited in the first table must hold
    sizes: np.ndarray | None = None  # of the first table's cells

    @property
    def cells_per_table(self) -> int:
        return SLOTS ** (self.lines.shape[1] // TABLES)

    def projected(self, vectors: np.ndarray, lifted: bool) -> np.ndarray:
        extra = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0)) if lifted else np.zeros(len(vectors))
        return np.column_stack([vectors, extra]) @ self.lines

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        slots = (self.projected(vectors, True)[:, :, None] >= self.edges).sum(axis=2).reshape(len(vectors), TABLES, -1)
        return slots @ SLOTS ** np.arange(slots.shape[2])

    def in_order(self, queries: np.ndarray) -> np.ndarray:
        """For each query the cells of each table, those likeliest to hold a neighbour first."""
        middle = self.projected(queries, False) * (self.length / np.linalg.norm(queries, axis=1, keepdims=True)) * self.follow
        below = _normal((self.edges - middle[:, :, None]) / self.stray)
        chance = np.diff(below, axis=2, prepend=0.0, append=1.0)
        chance = np.log(np.maximum(chance, 1e-12)).reshape(len(queries), TABLES, -1, SLOTS)
        total = np.zeros((len(queries), TABLES, 1))
        for i in range(chance.shape[2]):
            total = (chance[:, :, i, :, None] + total[:, :, None, :]).reshape(len(queries), TABLES, -1)
        return np.argsort(-total, axis=2, kind="stable")

    def visited(self, queries: np.ndarray) -> np.ndarray:
        """Which cells of each table each query visits."""
        order = self.in_order(queries)
        enough = (np.cumsum(self.sizes[order[:, 0]], axis=1) < self.wanted).sum(axis=1) + 1
        turn = np.arange(self.cells_per_table)
        found = np.zeros(order.shape, bool)
        np.put_along_axis(found, order, turn < np.maximum(enough, self.visits)[:, None, None], axis=2)
        return found


_normal = np.vectorize(lambda x: 0.5 * (1 + math.erf(x / math.sqrt(2))), otypes=[float])


def fit_index(sample: np.ndarray, length: float, k: int, rows: int) -> CellIndex:
    """Fit the cells for a table of ``rows`` vectors to a sample of it.

    As many cells are visited as find RECALL of the sample's own neighbours.
    """
    random = np.random.default_rng(11)
    projections = min(MOST_PROJECTIONS, max(3, round(math.log(rows / IN_CELL, SLOTS))))
    lines = random.standard_normal((sample.shape[1] + 1, TABLES * projections))
    index = CellIndex(length, lines, np.zeros((lines.shape[1], SLOTS - 1)))
    placed = index.projected(sample, True)
    # One slot width for a projection, laid around the middle of the data.
    width = 0.87 * placed.std(axis=0)
    index = replace(index, edges=np.median(placed, axis=0)[:, None] + width[:, None] * (np.arange(SLOTS - 1) - (SLOTS - 2) / 2))
    if len(sample) < 2:
        return index
    queries = sample[:SAMPLE_QUERIES]
    product = queries @ sample.T
    product[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    near = np.argsort(-product, axis=1, kind="stable")[:, : min(k, len(sample) - 1)]
    own = (index.projected(queries, False) * (length / np.linalg.norm(queries, axis=1, keepdims=True)))[:, None, :]
    theirs = placed[near]
    follow = float((own * theirs).sum() / (own**2 * np.ones((1, near.shape[1], 1))).sum())
    index = replace(index, follow=follow, stray=float((theirs - follow * own).std()) + 1e-9)
    cells, turns = index.cells(sample), []
    for i, query in enumerate(queries):
        place = np.argsort(index.in_order(query[None])[0], axis=1)
        turns.append(np.take_along_axis(place, cells[near[i]].T, axis=1).min(axis=0))
    return replace(index, visits=int(np.quantile(turns, RECALL, method="higher")) + 1)


_PLACED = "vec_id long, embedding array<float>, part long, cells binary"


def _place(batches: Iterator[pa.RecordBatch], index: CellIndex, queries: bool) -> Iterator[pa.RecordBatch]:
    """One row for each part that a vector lies in or a query visits, with its cells there as bits."""
    inner = index.cells_per_table // PARTS
    at_once = max(1, 2**21 // index.cells_per_table) if queries else PASSING
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            rows = batch.slice(start, at_once)
            vectors = matrix(rows.column(1))
            if queries:
                visited = index.visited(vectors).reshape(len(vectors), -1, inner)
                row, part = np.nonzero(visited.any(axis=2))
                bits = np.packbits(visited[row, part], axis=1)
            else:
                cells = (index.cells(vectors) + np.arange(TABLES) * index.cells_per_table).ravel()
                row, part = np.arange(len(cells)) // TABLES, cells // inner
                bits = np.packbits(np.arange(inner) == (cells % inner)[:, None], axis=1)
            taken = rows.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(part), pa.array([x.tobytes() for x in bits], pa.binary())], ["vec_id", "embedding", "part", "cells"])


def _bits(column: pa.Array) -> np.ndarray:
    """Which cells of its part each row names."""
    return np.unpackbits(np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1), axis=1).astype(bool)


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """In each part the queries come first; vectors then pass by in the order of their cells."""
    current, asked, queries, best = None, [], None, None

    def found() -> pa.RecordBatch:
        row, ids, score = best
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (queries[0][row], ids, score)], ["query_id", "vec_id", "score"])

    for batch in batches:
        part, passing = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        change = np.flatnonzero((part[1:] != part[:-1]) | (passing[1:] != passing[:-1])) + 1
        start = 0
        for end in [*change, len(part)] if len(part) else []:
            rows = batch.slice(start, end - start)
            if part[start] != current:
                if best:
                    yield found()
                current, asked, queries, best = part[start], [], None, None
            if not passing[start]:
                asked.append(rows)
            elif asked:
                if queries is None:
                    table = pa.Table.from_batches(asked).combine_chunks()
                    queries = table["vec_id"].to_numpy(), matrix(table["embedding"].combine_chunks()), _bits(table["cells"].combine_chunks())
                for low in range(0, rows.num_rows, PASSING):
                    better = _nearest(queries, rows.slice(low, PASSING), k)
                    if best:
                        both = [np.concatenate(x) for x in zip(best, better)]
                        kept = _first(*both, k)
                        better = tuple(x[kept] for x in both)
                    best = better
            start = end
    if best:
        yield found()


def _first(row: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` greatest scores of each row stand, ties by id."""
    order = np.lexsort((ids, -score, row))
    row = row[order]
    return order[np.arange(len(row)) - np.searchsorted(row, row) < k]


def _nearest(queries: tuple[np.ndarray, np.ndarray, np.ndarray], rows: pa.RecordBatch, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the best ``k`` of some vectors in cells that it visits: the query's place, the vector's id and the score."""
    query_ids, asked, visited = queries
    ids, vectors, cells = rows.column(2).to_numpy(), matrix(rows.column(3)), _bits(rows.column(4)).argmax(axis=1)
    # Matrix products may differ in the last digits between equal vectors; rounding keeps all that tie with the last one.
    scale = np.abs(asked).sum(axis=1, keepdims=True) * np.abs(vectors).max() + 1e-300
    product = np.full((len(asked), len(ids)), -np.inf)
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(cells)]):
        here = np.flatnonzero(visited[:, cells[start]])
        product[here, start:end] = np.round(asked[here] @ vectors[start:end].T / scale[here], 13)
    product[query_ids[:, None] == ids] = -np.inf
    least = -np.partition(-product, k - 1, axis=1)[:, k - 1 : k] if len(ids) > k else -np.inf
    row, column = np.nonzero((product >= least) & (product > -np.inf))
    kept = _first(row, ids[column], product[row, column], k)
    row, column = row[kept], column[kept]
    return row, ids[column], (asked[row] * vectors[column]).sum(axis=1)


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` other vectors with the largest inner product, for every row where ``is_query`` holds.

    Reads ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``, and a query has
    fewer rows if there are fewer vectors. Vectors that are null, empty, zero or
    hold a null or non-finite component take no part, nor do those whose length
    is not the table's most frequent one. Rows that repeat a ``vec_id`` are one
    vector, the smallest. An empty table gives an empty result.
    """
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("asks"))
    rows = stored(
        rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("asks").alias("asks")).withColumn("size", F.size("embedding")),
        "search-vectors",
    )
    common = rows.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    size, total = common or (0, 0)
    rows = rows.filter(F.col("size") == size)
    length = rows.agg(F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") ** 2)))).first()[0] or 1.0
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(sample):
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    index = fit_index(matrix(sample), length, k, total)

    indexed = rows.select("vec_id", F.col("embedding").cast("array<float>")).mapInArrow(lambda b: _place(b, index, False), _PLACED)
    counts = stored(indexed.groupBy("part", "cells").count(), "cell-sizes")
    first = counts.filter(F.col("part") < PARTS).toArrow()
    sizes = np.zeros(index.cells_per_table, np.int64)
    sizes[first["part"].to_numpy() * (index.cells_per_table // PARTS) + _bits(first["cells"].combine_chunks()).argmax(axis=1)] = first["count"].to_numpy()
    # A query meets k others in the first table alone, or all there are.
    index = replace(index, sizes=sizes, wanted=k + 1)
    asked = rows.filter("asks").select("vec_id", F.col("embedding").cast("array<float>")).mapInArrow(lambda b: _place(b, index, True), _PLACED)
    # There are TABLES * PARTS parts, so their sizes can go to every task.
    blocks = F.broadcast(counts.groupBy("part").agg(F.ceil(F.sum("count") / VECTOR_BLOCK).alias("blocks")))
    groups = F.lit(max(1, -(-rows.filter("asks").count() // QUERY_BLOCK)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1))
    indexed = indexed.join(blocks, "part").withColumn("block", own(F.col("blocks"))).withColumn("group", every(groups))
    asked = asked.join(blocks, "part").withColumn("group", own(groups)).withColumn("block", every(F.col("blocks")))
    part = ((F.col("group") * 2**24 + F.col("block")) * (TABLES * PARTS) + F.col("part")).alias("part")
    met = asked.select(part, F.lit(False).alias("passing"), "vec_id", "embedding", "cells").union(
        indexed.select(part, F.lit(True).alias("passing"), "vec_id", "embedding", "cells")
    )
    found = met.repartition("part").sortWithinPartitions("part", "passing", "cells", "vec_id").mapInArrow(
        lambda b: _search(b, k), "query_id long, vec_id long, score double"
    )
    # A vector can be met once in each table.
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k * TABLES).select("query_id", "vec_id", "score").distinct()
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
