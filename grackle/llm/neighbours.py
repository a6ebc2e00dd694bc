"""Nearest neighbours through an inverted multi-index.

Each vector is cut into two halves, and each half is assigned to the nearest
of K centroids of its own.  A vector's cell is the pair of its centroids.  A
query visits the cells in order of the summed distance of its halves to both
centroids until they hold enough vectors, and ranks those exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grackle.session import cut_lineage

#: Rows that the centroids are fitted on, at most; every row is indexed.
FIT_ROWS = 20_000

#: Rows searched by brute force to learn how many vectors a query must visit.
PROBE_ROWS = 256

#: Share of the true neighbours that those rows must find.
RECALL = 0.97

#: Vectors, and queries, that are compared at a time.
BLOCK = 256


def usable(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """id and vector of the rows that can be compared.

    Left out are null vectors, zero vectors, vectors with null or non-finite
    components, and vectors of another length than most.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<float>").alias("vector")).where(
        v.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(v, lambda x: x != 0)
    )
    common = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.where(F.size("vector") == (common["length"] if common else 0))


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of a to each row of b, for comparisons only."""
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T


def centroids(x: np.ndarray, k: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """k-means centroids of the rows of x."""
    rng = np.random.default_rng(seed)
    c = x[rng.choice(len(x), min(k, len(x)), replace=False)]
    for _ in range(rounds):
        near = squared(x, c).argmin(1)
        sums = np.zeros_like(c)
        np.add.at(sums, near, x)
        sizes = np.bincount(near, minlength=len(c))
        c = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], c)
    return c


@dataclass
class MultiIndex:
    """Centroids of both halves, the number of vectors in each cell, and how many to visit."""

    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray
    visit: int = 0

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell of each row."""
        half = x.shape[1] // 2
        return squared(x[:, :half], self.left).argmin(1) * len(self.right) + squared(x[:, half:], self.right).argmin(1)

    def walk(self, q: np.ndarray) -> Iterator[int]:
        """Cells in order of the summed distance of q's halves to their centroids."""
        half = len(q) // 2
        a, b = ((self.left - q[:half]) ** 2).sum(1), ((self.right - q[half:]) ** 2).sum(1)
        by_a, by_b = a.argsort(kind="stable"), b.argsort(kind="stable")
        a, b = a[by_a], b[by_b]
        waiting = [(a[0] + b[0], 0, 0)]
        while waiting:
            _, i, j = heapq.heappop(waiting)
            yield int(by_a[i]) * len(b) + int(by_b[j])
            if j + 1 < len(b):
                heapq.heappush(waiting, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(waiting, (a[i + 1] + b[0], i + 1, 0))

    def visited(self, q: np.ndarray) -> list[int]:
        """The nearest non-empty cells that together hold ``visit`` vectors."""
        found, held = [], 0
        for cell in self.walk(q):
            if self.sizes[cell]:
                found.append(cell)
                held += int(self.sizes[cell])
                if held >= self.visit:
                    break
        return found


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest(q: np.ndarray, own: int, ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of the k rows of x nearest to q, ties to the smaller id; q's own row is left out."""
    distance = np.sqrt(((x - q) ** 2).sum(1))
    distance[ids == own] = np.inf
    some = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1]) if len(ids) > k else np.arange(len(ids))
    some = some[distance[some] < np.inf]
    order = some[np.lexsort((ids[some], distance[some]))][:k]
    return ids[order], distance[order]


def build_index(vectors: DataFrame, k: int) -> tuple[DataFrame, MultiIndex]:
    """All vectors (id, vector, cell) and the fitted index.

    With N vectors each half has about N ** (1/4) centroids, so a cell holds
    about the square root of N vectors.
    """
    total = vectors.count()
    fit = np.array(
        [r["vector"] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).collect()], np.float64
    )
    half = fit.shape[1] // 2
    count = int(np.ceil(total**0.25))
    index = MultiIndex(centroids(fit[:, :half], count), centroids(fit[:, half:], count), np.zeros(0, np.int64))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = index.cells(matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype(np.int64))], ["id", "vector", "cell"])

    placed = cut_lineage(vectors.mapInArrow(place, "id long, vector array<float>, cell long"))
    sizes = np.zeros(len(index.left) * len(index.right), np.int64)
    for row in placed.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    index.sizes = sizes
    index.visit = enough(placed, index, fit[:PROBE_ROWS], k)
    return placed, index


def enough(placed: DataFrame, index: MultiIndex, queries: np.ndarray, k: int) -> int:
    """How many vectors a query must visit so that RECALL of the true neighbours are among them.

    A brute-force search of a few indexed rows against all vectors gives
    their true neighbours and the cells of these.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, cells = matrix(batch.column("vector")), batch.column("cell").to_numpy()
            for n, q in enumerate(queries):
                places, distances = nearest(q, -1, np.arange(len(x)), x, k + 1)
                yield pa.RecordBatch.from_pydict({
                    "query": np.full(len(places), n), "distance": distances, "cell": cells[places]
                })

    found = placed.mapInArrow(search, "query long, distance double, cell long")
    place = F.row_number().over(Window.partitionBy("query").orderBy("distance", "cell"))
    needed = []
    true = {}
    for row in found.withColumn("place", place).where(F.col("place").between(2, k + 1)).collect():
        true.setdefault(row["query"], []).append(row["cell"])
    for query, cells in true.items():
        held, reached = 0, {}
        for cell in index.walk(queries[query]):
            held += int(index.sizes[cell])
            reached[cell] = held
        needed += [reached[c] for c in cells]
    return int(np.quantile(needed, RECALL, method="higher")) if needed else int(index.sizes.sum())


def search_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest vectors found for each query.

    Both inputs have id and vector, as ``usable`` returns them; a vector whose
    id is the query's own is no neighbour.  Fewer than k vectors give fewer
    rows, and an empty table gives none.  The vectors of a cell, and the
    queries that visit it, meet in blocks, so a crowded cell is many small tasks.
    """
    schema = "query_id long, vec_id long, score double"
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    placed, index = build_index(vectors, k)
    sizes = index.sizes

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, q in enumerate(matrix(batch.column("vector")) if batch.num_rows else []):
                cells = index.visited(q)
                row = batch.slice(n, 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([c] * len(cells)) for c in row.columns] + [pa.array(cells, pa.int64())],
                    ["id", "vector", "cell"],
                )

    visiting = queries.select("id", "vector").mapInArrow(visits, "id long, vector array<float>, cell long")
    many = queries.count()
    asked = visiting.groupBy("cell", F.pmod(F.xxhash64("id"), F.lit(many // BLOCK + 1)).alias("part")).agg(
        F.collect_list("id").alias("query_ids"), F.collect_list("vector").alias("queries")
    )
    parts = F.lit(int(sizes.max()) // BLOCK + 1)
    held = placed.groupBy("cell", F.pmod(F.xxhash64("id"), parts).alias("part")).agg(
        F.collect_list("id").alias("ids"), F.collect_list("vector").alias("vectors")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
            for n in range(batch.num_rows):
                query_ids, ids = (batch.column(c)[n].values.to_numpy() for c in ("query_ids", "ids"))
                asked, x = (matrix(batch.column(c)[n].values) for c in ("queries", "vectors"))
                for own, q in zip(query_ids.tolist(), asked):
                    best.setdefault(own, []).append(nearest(q, own, ids, x, k))
            for own, found in best.items():
                ids, distances = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((ids, distances))[:k]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.full(len(order), own), "vec_id": ids[order], "score": distances[order]
                })

    pairs = asked.drop("part").join(held.drop("part"), "cell").drop("cell").mapInArrow(compare, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
