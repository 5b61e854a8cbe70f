"""Approximate nearest neighbours by multiprobe p-stable hashing.

Gaussian projections cut the space into cells. The difference of two vectors'
projections is normal with their distance as deviation, so for a query the
chance that a neighbour lies in a cell is known; each query visits cells from
the likeliest on, until the chances add up to the wanted recall. The cells'
vectors are then ranked by their exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.llm.common import stored

TABLES = 2
#: Cells along a projection; the outer ones reach to infinity.
CELLS = 4
#: Vectors in a cell on average, and vectors that a query block is compared with at a time.
CELL_ROWS, BLOCK_ROWS = 1500, 4096
#: Chance, for each table, that a neighbour lies in a visited cell.
REACH = 0.95
#: Vectors that the cells' borders and each query's distance to its neighbours are estimated on.
SAMPLE = 2000


def _normal(x: np.ndarray) -> np.ndarray:
    """The normal distribution function."""
    return 0.5 * (1 + np.vectorize(math.erf, otypes=[float])(x / math.sqrt(2)))


class Hashing:
    """Projections and borders of the cells, fitted on a sample of vectors."""

    def __init__(self, sample: np.ndarray, rows: int, k: int, seed: int = 3):
        size = max(1, math.ceil(math.log(max(rows / CELL_ROWS, 1), CELLS)))
        self.planes = np.random.default_rng(seed).standard_normal((TABLES, size, sample.shape[1]))
        shares = np.arange(1, CELLS) / CELLS
        self.borders = np.stack([np.quantile(sample @ p.T, shares, axis=0).T for p in self.planes])
        self.sample = sample
        # the nth nearest of the sample is farther than the k-th nearest of all rows, but for a chance of 1 - REACH
        share = min(1.0, len(sample) / rows)
        fewer = np.cumsum([math.comb(k, i) * share**i * (1 - share) ** (k - i) for i in range(k + 1)])
        self.nth = min(int(np.searchsorted(fewer, REACH)) + 1, len(sample))
        self.powers = CELLS ** np.arange(size)

    def cells(self, vectors: np.ndarray, table: int) -> np.ndarray:
        places = vectors @ self.planes[table].T
        return sum(np.searchsorted(self.borders[table, j], places[:, j], side="right") * self.powers[j] for j in range(len(self.powers)))

    def radius(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector, about how far its k-th neighbour is at most, by its own distances to the sample."""
        out, squares = np.empty(len(vectors)), (self.sample**2).sum(1)
        for i in range(0, len(vectors), 512):
            some = vectors[i: i + 512]
            sums = (some**2).sum(1)[:, None] + squares
            far = sums - 2 * some @ self.sample.T
            far[far <= 1e-12 * sums] = np.inf  # the vector itself
            far.sort(axis=1)
            known = np.isfinite(far).sum(1)
            out[i: i + 512] = np.where(known > 0, far[np.arange(len(far)), np.clip(known, 1, self.nth) - 1], 0)
        return np.maximum(np.sqrt(out), 1e-6)

    def chances(self, vectors: np.ndarray, radius: np.ndarray, table: int) -> np.ndarray:
        """For each vector and cell, the chance that a vector at distance ``radius`` lies there."""
        places, out = vectors @ self.planes[table].T, np.ones((len(vectors), 1))
        for j in range(len(self.powers)):
            below = _normal((self.borders[table, j] - places[:, j: j + 1]) / radius[:, None])
            share = np.diff(np.hstack([np.zeros((len(below), 1)), below, np.ones((len(below), 1))]))
            out = (share[:, :, None] * out[:, None, :]).reshape(len(vectors), -1)
        return out


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector): the rows with an id whose vector is not NULL, not zero, and finite in every component."""
    wide = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    fine = "vec_id is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    return wide.where(fine)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: str = "vec_id % 100 = 0", k: int = 10, reach: float = REACH) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that meets ``queries``, its ``k`` nearest other rows found.

    ``score`` is the Euclidean distance; ties go to the smaller vec_id. Equal
    vectors are indexed once with their k + 1 smallest ids, which is all that
    can enter a result. A query visits cells until they hold more than k rows,
    so it finds k neighbours wherever there are as many. Vectors that are NULL,
    zero or not finite take no part; all others must have one length. An id
    that occurs with several vectors counts as several rows.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors), "vectors").withColumn("same", F.xxhash64("vector"))
    # smallest ids of equal vectors: first within slices, so that no task sees all copies of one vector
    sliced = Window.partitionBy("same", F.pmod(F.hash("vec_id"), F.lit(64))).orderBy("vec_id")
    few = rows.withColumn("n", F.row_number().over(sliced)).where(F.col("n") <= k + 1)
    few = few.withColumn("n", F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))).where(F.col("n") <= k + 1)
    index = stored(few.groupBy("same").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("vec_id")).alias("ids")), "vector-index")
    total = index.count()
    result = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], result)
    sample = np.array([r.vector for r in index.orderBy("same").select("vector").limit(SAMPLE).collect()])
    hashing = Hashing(sample, total, k)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = _matrix(batch.column("vector"))
            for table in range(TABLES if len(data) else 0):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(data), table), pa.int32()), pa.array(hashing.cells(data, table).astype(np.int64)), batch.column("vector"), batch.column("ids")], ["tab", "cell", "vector", "ids"])

    placed = stored(index.select("vector", "ids").mapInArrow(place, "tab int, cell long, vector array<double>, ids array<long>"), "vector-cells")
    sizes = placed.groupBy("tab", "cell").agg(F.count("*").alias("n"), F.sum(F.size("ids")).alias("rows"))
    held = {(r.tab, r.cell): (r.n, r.rows) for r in sizes.collect()}  # one for each cell: rows / CELL_ROWS * CELLS at most
    blocks = {c: -(-n // BLOCK_ROWS) for c, (n, _) in held.items()}

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = _matrix(batch.column("vector"))
            radius = hashing.radius(data) if len(data) else None
            for table in range(TABLES if len(data) else 0):
                own = np.array(sorted(c for t, c in held if t == table))
                counts = np.array([held[table, c][1] for c in own])
                chance = hashing.chances(data, radius, table)
                chance = chance[:, own] / 1.0
                order = np.argsort(-chance, axis=1, kind="stable")
                before = np.cumsum(np.take_along_axis(chance, order, 1), axis=1) - np.take_along_axis(chance, order, 1)
                seen = np.cumsum(counts[order], axis=1) - counts[order]
                query, nth = np.nonzero((before < reach) | (seen <= k))
                cells = own[order[query, nth]]
                parts = np.array([blocks[table, c] for c in cells])
                at = np.repeat(np.arange(len(cells)), parts)
                block = np.arange(len(at)) - np.repeat(np.cumsum(parts) - parts, parts)
                for i in range(0, len(at), 4096):
                    j = at[i: i + 4096]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(j), table), pa.int32()), pa.array(cells[j]), pa.array(block[i: i + 4096].astype(np.int64)),
                                                      batch.column("vec_id").take(pa.array(query[j])), batch.column("vector").take(pa.array(query[j]))], ["tab", "cell", "block", "query_id", "query"])

    asked = rows.where(queries).select("vec_id", "vector").mapInArrow(visit, "tab int, cell long, block long, query_id long, query array<double>")
    split = spark.createDataFrame([(t, c, n) for (t, c), n in blocks.items()], "tab int, cell long, blocks long")
    dealt = placed.join(split, ["tab", "cell"]).withColumn("block", F.pmod(F.xxhash64("vector"), F.col("blocks"))).drop("blocks")

    def rank(_: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if left.num_rows and right.num_rows:
            data, ids = _matrix(left.column("vector")), left.column("ids").to_pylist()
            for query_id, query in zip(left_ids(right), _matrix(right.column("query")), strict=True):
                far = np.sqrt(((data - query) ** 2).sum(1))
                near = np.flatnonzero(far <= np.partition(far, min(k, len(far) - 1))[min(k, len(far) - 1)])
                found = sorted((far[i], v) for i in near for v in ids[i] if v != query_id)[:k]
                out += [(query_id, v, d) for d, v in found]
        columns = list(zip(*out, strict=True)) or [()] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    def left_ids(table: pa.Table) -> list[int]:
        return table.column("query_id").to_pylist()

    cell = ["tab", "cell", "block"]
    found = dealt.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(rank, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
