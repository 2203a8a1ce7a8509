"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised by its own small codebook, so K centroids per half make
K x K cells. For a query, cells are visited in the order of the summed distances of their
two centroids, found with a heap, until enough vectors have been seen; those are ranked by
their true distance.

Vectors that are equal in every component are indexed once, with the smallest ids they
have: no other copy can be among the nearest, as ties go to smaller ids. So copies make no
cell larger.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfeeds.operators.graph import materialize

#: Vectors the codebooks are learnt from, and centroids of each half.
MOST_TRAINING_ROWS = 20_000
CENTROIDS = 32
#: Share of all distinct vectors that a query looks at, and the least number.
VISITED_SHARE, LEAST_VISITED = 0.5, 2000
#: Vectors that are ranked together; a cell with more is split.
BLOCK = 2048
_COPY_PARTS = 64


def usable(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, vector) without vectors that are NULL, all zero or have NULL or non-finite components."""
    vector = F.col(vector_column).cast("array<double>")
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (
        vectors.where(F.col(vector_column).isNotNull() & ~F.coalesce(bad, F.lit(True)))
        .where(F.exists(vector, lambda v: v != 0))
        .select(F.col(id_column).cast("bigint").alias("id"), vector.alias("vector"))
    )


def distinct_vectors(rows: DataFrame, copies: int) -> DataFrame:
    """(vector, ids): every different vector once, with its ``copies`` smallest different ids.

    Copies are first cut down within parts of their ids, so a vector that makes up much of
    the table is not one task's work.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(_COPY_PARTS)).alias("part")
    keyed = rows.select("id", "vector", F.xxhash64("vector").alias("key"), part).dropDuplicates(["key", "vector", "id"])
    order = F.row_number().over(Window.partitionBy("key", "vector", "part").orderBy("id"))
    few = keyed.withColumn("at", order).where(F.col("at") <= copies)
    return few.groupBy("key", "vector").agg(F.slice(F.array_sort(F.collect_list("id")), 1, copies).alias("ids")).select("vector", "ids")


def learn_codebook(x: np.ndarray, count: int, steps: int = 15) -> np.ndarray:
    """Centroids by Lloyd's steps from a spread-out start; at most one per different row."""
    if not len(x):
        return np.zeros((1, x.shape[1]))
    random = np.random.Generator(np.random.PCG64(5))
    centroids = x[random.integers(len(x))][None]
    while len(centroids) < count:
        far = _squares(x, centroids).min(axis=1)
        if far.sum() <= 0:
            break
        centroids = np.vstack([centroids, x[random.choice(len(x), p=far / far.sum())]])
    for _ in range(steps):
        nearest = _squares(x, centroids).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, x)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ y.T + (y * y).sum(1)[None], 0)


def cells_by_distance(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells in the order of first[i] + second[j] until they hold ``enough`` vectors.

    ``first`` and ``second`` are a query's distances to the centroids of each half. The heap
    holds the next candidates: from a pair of ranks only its two successors can follow.
    """
    by_first, by_second = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, pushed, visited, seen = [(first[by_first[0]] + second[by_second[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and seen < enough:
        _, a, b = heapq.heappop(heap)
        cell = int(by_first[a]) * len(second) + int(by_second[b])
        if sizes[cell]:
            visited.append(cell)
            seen += int(sizes[cell])
        for c, d in ((a + 1, b), (a, b + 1)):
            if c < len(first) and d < len(second) and (c, d) not in pushed:
                pushed.add((c, d))
                heapq.heappush(heap, (first[by_first[c]] + second[by_second[d]], c, d))
    return visited


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    flat = column.flatten() if isinstance(column, pa.ListArray) else column
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, share: float = VISITED_SHARE) -> DataFrame:
    """(query_id, rank, id, distance): the ``k`` nearest found for every query, nearest first.

    Both frames have (id, vector) as ``usable`` gives them, with vectors of one length. A
    query's own id is no candidate of it. Distances are Euclidean, in double precision, on
    the vectors as given; ties go to the smaller id. A query gets fewer neighbours only if
    there are fewer. Rows that repeat an id and vector count once.
    """
    schema = "query_id bigint, rank int, id bigint, distance double"
    spark = vectors.sparkSession
    index = materialize(distinct_vectors(vectors, k + 1))
    sample = index.orderBy(F.xxhash64("vector"), "vector").limit(MOST_TRAINING_ROWS).select("vector").collect()
    if not sample:
        return spark.createDataFrame([], schema)
    width = len(sample[0].vector)
    half = width // 2 or width
    x = np.array([r.vector for r in sample], float)
    books = (learn_codebook(x[:, :half], CENTROIDS), learn_codebook(x[:, half:], CENTROIDS))
    n_second = len(books[1])

    def place(batches):
        for batch in batches:
            v = _matrix(batch.column(0), width)
            cell = _squares(v[:, :half], books[0]).argmin(1) * n_second + _squares(v[:, half:], books[1]).argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], ["vector", "ids", "cell"])

    placed = materialize(index.mapInArrow(place, "vector array<double>, ids array<bigint>, cell int"))
    sizes = np.zeros(len(books[0]) * n_second, np.int64)
    for cell, count in placed.groupBy("cell").count().collect():
        sizes[cell] = count
    enough = max(LEAST_VISITED, int(share * sizes.sum()))
    blocks = np.maximum(1, -(-sizes // BLOCK))

    def probe(batches):
        for batch in batches:
            v = _matrix(batch.column(0), width)
            first, second = _squares(v[:, :half], books[0]), _squares(v[:, half:], books[1])
            visited = [cells_by_distance(a, b, sizes, enough) for a, b in zip(first, second)]
            spread = [[(c, b) for c in cells for b in range(blocks[c])] for cells in visited]
            rows = np.repeat(np.arange(len(v)), [len(s) for s in spread])
            flat = np.array([p for s in spread for p in s], np.int32).reshape(-1, 2)
            for low in range(0, len(rows), 10_000):
                part = slice(low, low + 10_000)
                taken = batch.take(pa.array(rows[part]))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(flat[part, 0]), pa.array(flat[part, 1])], ["vector", "query", "cell", "block"]
                )

    # Equal query vectors are searched once; the query ids are joined to the result.
    wanted = queries.select("id", "vector", F.xxhash64("vector").alias("query")).distinct()
    asked = wanted.groupBy("query", "vector").agg(F.count(F.lit(1)).alias("n")).select("vector", "query")
    probes = asked.mapInArrow(probe, "vector array<double>, query bigint, cell int, block int")
    n_blocks = F.element_at(F.array(*(F.lit(int(b)) for b in blocks)), F.col("cell") + 1)
    members = placed.withColumn("block", F.pmod(F.xxhash64("vector"), n_blocks).cast("int"))

    def rank(key, asked_rows: pa.Table, held: pa.Table) -> pa.Table:
        """The best k + 1 ids of one block for each query that visits it."""
        out = ([], [], [])
        if asked_rows.num_rows and held.num_rows:
            v = _matrix(held.column("vector").combine_chunks(), width)
            ids = held.column("ids").to_pylist()
            queries_here = asked_rows.column("query").to_pylist()
            q = _matrix(asked_rows.column("vector").combine_chunks(), width)
            for low in range(0, len(q), 256):
                rough = _squares(q[low : low + 256], v)
                for row, name in enumerate(queries_here[low : low + 256]):
                    # Rounding may reorder near ties, so a margin is ranked exactly.
                    cut = np.partition(rough[row], min(k, len(v) - 1))[min(k, len(v) - 1)]
                    close = np.flatnonzero(rough[row] <= cut * (1 + 1e-9) + 1e-9)
                    exact = np.sqrt(((v[close] - q[low + row]) ** 2).sum(axis=1))
                    best = heapq.nsmallest(k + 1, ((d, i) for d, c in zip(exact.tolist(), close) for i in ids[c]))
                    out[0].extend([name] * len(best))
                    out[1].extend(i for _, i in best)
                    out[2].extend(d for d, _ in best)
        return pa.table([pa.array(o, t) for o, t in zip(out, (pa.int64(), pa.int64(), pa.float64()))], ["query", "id", "distance"])

    found = (
        probes.groupBy("cell", "block")
        .cogroup(members.groupBy("cell", "block"))
        .applyInArrow(rank, "query bigint, id bigint, distance double")
    )
    # The best k + 1 for each different query, then the best k without the query's own id.
    order = Window.partitionBy("query").orderBy("distance", "id")
    best = materialize(found.withColumn("at", F.row_number().over(order)).where(F.col("at") <= k + 1))
    own = Window.partitionBy("query_id", "query").orderBy("distance", "id")
    return (
        best.join(wanted.select(F.col("id").alias("query_id"), "query"), "query")
        .where(F.col("id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(own))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "distance")
    )
