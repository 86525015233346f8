"""Exact search for the vectors with the highest inner products, as a Voronoi join.

Inner products become distances: with one more component, sqrt(M^2 - |x|^2) for data and 0 for
queries, all data vectors have the norm M, and |q - x|^2 = |q|^2 + M^2 - 2 q.x. So the nearest
data vectors are those with the highest products. The join then runs in four steps:

1. a bounded sample of data vectors serves as pivots; each vector belongs to its nearest pivot;
2. summaries (per pivot: radius of its queries, distances of its nearest data vectors) bound how
   far the k-th neighbour of any query of a group can be;
3. a data vector goes only to those query groups whose bound it can meet, by the triangle
   inequality. A group is dealt into blocks, as many as the data it receives ask for, and
   large groups of queries into slices, so no task gets a whole group;
4. each block is solved with one matrix product, and the best of all blocks are merged.

Components are whole numbers, and products are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from charseq.session import materialize

MAX_PIVOTS = 512
GROUP_QUERIES = 1024
"""Queries that a group has, about, as long as there are pivots enough."""

SLICE_QUERIES = 8192
"""Queries that a task solves together, at most about."""

BLOCK_ROWS = 16_384
"""Data vectors that a task solves together, about."""


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """Rows ``id``, ``v``: each vector with its components as floor(``scale`` * x).

    Leaves out vectors that are null or hold null, NaN or infinite components.
    """
    x = F.transform(F.col(vector_col), lambda c: c.cast("double"))
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col(id_col).alias("id"), F.transform(x, lambda c: F.floor(c * scale)).alias("v"))


def _matrix(column: pa.Array | pd.Series, dim: int) -> np.ndarray:
    """Lists of numbers as rows, shorter ones filled up with zeros."""
    rows = column if isinstance(column, pd.Series) else column.to_pandas()
    out = np.zeros((len(rows), dim))
    for i, r in enumerate(rows):
        out[i, :len(r)] = r
    return out


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row; of equal ones the first columns."""
    if scores.shape[1] <= k:
        rows, cols = np.indices(scores.shape)
        return rows.ravel(), cols.ravel()
    edge = np.partition(scores, -k, axis=1)[:, -k][:, None]
    above, equal = scores > edge, scores == edge
    room = k - above.sum(1, keepdims=True)
    return np.nonzero(above | (equal & (np.cumsum(equal, axis=1) <= room)))


def top_products(vectors: DataFrame, is_query, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
                 scale: int = 256, seed: int = 0) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row of ``vectors`` where ``is_query``
    (a condition on the column ``id``) holds.

    Every sound row but the query itself is a candidate; see :func:`whole_vectors` for the
    components. Equal scores go to the smaller id. Returns ``query_id``, ``rank`` (from 1),
    ``id_col`` and ``score``.

    Rows with a null id or an unsound vector take no part. Shorter vectors count as filled up
    with zeros. Rows that repeat an id are each candidates, but never for their own id. A repeated id is
    searched for once, by the smallest of its vectors. With
    fewer than ``k`` candidates all are returned; an empty table gives an empty result.
    Products beyond 2 ** 53 lose their last digits and raise an error instead.
    """
    spark = vectors.sparkSession
    data = materialize(whole_vectors(vectors, id_col, vector_col, scale).where("id is not null"), "whole_vectors")
    square = F.aggregate("v", F.lit(0.0), lambda acc, c: acc + c.cast("double") * c)
    dim, largest, n_data, n_queries = data.agg(
        F.max(F.size("v")), F.max(square), F.count("*"), F.count(F.when(is_query, 1))).first()
    result = f"query_id long, rank int, {id_col} long, score long"
    if not n_queries:
        return spark.createDataFrame([], result)
    if largest >= 2 ** 53:
        raise OverflowError("components are too large for exact products")

    n_pivots = int(min(MAX_PIVOTS, max(1, n_data ** 0.5)))
    chosen = data.orderBy(F.xxhash64("v", F.lit(seed)), "id").select("v").limit(n_pivots).toPandas()["v"]
    norm = float(np.sqrt(largest))

    def lifted(v: np.ndarray) -> np.ndarray:
        return np.hstack([v, np.sqrt(np.maximum(largest - (v * v).sum(1), 0))[:, None]])

    pivots = np.unique(lifted(_matrix(chosen, dim)), axis=0)
    shared = spark.sparkContext.broadcast(pivots)  # at most MAX_PIVOTS vectors

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(1), dim)
            query = batch.column(2).to_numpy(zero_copy_only=False)
            for kind, points in ((False, lifted(v)), (True, np.hstack([v[query], np.zeros((query.sum(), 1))]))):
                d = _distances(points, shared.value)
                of = batch.filter(pa.array(query)) if kind else batch
                yield pa.RecordBatch.from_arrays(
                    [of.column(0), of.column(1), pa.array([kind] * len(points), pa.bool_()),
                     pa.array(d.argmin(1).astype(np.int32)), pa.array(d.min(1, initial=np.inf))],
                    ["id", "v", "query", "pivot", "distance"])

    assigned = materialize(data.select("id", "v", F.coalesce(is_query, F.lit(False)).alias("query")).mapInArrow(
        nearest, "id long, v array<long>, query boolean, pivot int, distance double"), "voronoi_cells")

    # Summaries: one row for each pivot, and for data the distances of its k + 1 nearest vectors.
    candidates = assigned.where("not query")
    queries = assigned.where("query").groupBy("id").agg(F.min(F.struct("v", "pivot", "distance")).alias("q")).select("id", "q.*")
    cells = queries.groupBy("pivot").agg(F.max("distance"), F.count("*")).toPandas().to_numpy()
    order = Window.partitionBy("pivot", "part").orderBy("distance")
    parts = candidates.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)))
    near = (parts.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
            .withColumn("n", F.row_number().over(Window.partitionBy("pivot").orderBy("distance")))
            .where(F.col("n") <= k + 1).select("pivot", "distance").toPandas())

    between = _distances(pivots, pivots)
    n_groups = int(max(1, min(len(cells), n_queries // GROUP_QUERIES)))
    group_of = _grouped(cells, between, n_groups)
    # For each group and data pivot: how far from its pivot a vector must lie, at least, to matter.
    reach = np.full((n_groups, len(pivots)), np.inf)
    slack = 1e-6 * (1 + norm)
    for pivot, radius, _ in cells:
        p = int(pivot)
        upper = np.sort(between[p, near["pivot"]] + radius + near["distance"])
        bound = upper[k] if len(upper) > k else np.inf  # the query itself may be among them
        reach[group_of[p]] = np.minimum(reach[group_of[p]], between[p] - radius - bound - slack)

    group_col = F.element_at(F.create_map(*(F.lit(x) for kv in group_of.items() for x in kv)), F.col("pivot"))
    limits = spark.createDataFrame(
        [(p, g, float(reach[g, p])) for p in range(len(pivots)) for g in range(n_groups) if reach[g, p] < np.inf],
        "pivot int, group int, least double")
    sizes = [0] * n_groups
    for p, _, n in cells:
        sizes[group_of[int(p)]] += n
    slices = {g: int(-(-n // SLICE_QUERIES)) for g, n in enumerate(sizes)}
    received = _received(candidates, limits).groupBy("group").count().collect()  # a row for each group
    shares = spark.createDataFrame([(r["group"], -(-r["count"] // BLOCK_ROWS), slices[r["group"]]) for r in received],
                                   "group int, blocks int, slices int")
    to_groups = _received(candidates, limits).join(F.broadcast(shares), "group").select(
        "group", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "id", "v")
    to_blocks = queries.withColumn("group", group_col).join(F.broadcast(shares), "group").select(
        "group", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("id"), "slices").cast("int").alias("slice"), F.col("id").alias("query_id"), F.col("v").alias("query"))

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        right = right.sort_values("id")
        ids, data_ids = left["query_id"].to_numpy(), right["id"].to_numpy()
        v, found = _matrix(right["v"], dim), []
        for at in range(0, len(ids), 256):
            some = ids[at:at + 256]
            scores = _matrix(left["query"].iloc[at:at + 256], dim) @ v.T
            scores[some[:, None] == data_ids[None, :]] = -np.inf
            rows, cols = _best(scores, k)
            real = scores[rows, cols] > -np.inf
            found.append(pd.DataFrame({"query_id": some[rows[real]], "id": data_ids[cols[real]],
                                       "score": scores[rows, cols][real].astype(np.int64)}))
        return pd.concat(found)

    solved = to_blocks.groupBy("group", "block", "slice").cogroup(to_groups.groupBy("group", "block", "slice")).applyInPandas(
        solve, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (solved.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _received(candidates: DataFrame, limits: DataFrame) -> DataFrame:
    """Each data vector once for every group of queries that it may matter to."""
    return candidates.join(F.broadcast(limits), "pivot").where(F.col("distance") >= F.col("least"))


def _grouped(cells: np.ndarray, between: np.ndarray, n_groups: int) -> dict[int, int]:
    """Query cells dealt into groups of near equal size, neighbours together."""
    group_of, left, want = {}, {int(p): n for p, _, n in cells}, sum(cells[:, 2]) / n_groups
    for group in range(n_groups):
        if not left:
            break
        start, size = max(left, key=left.get), 0.0
        for p in sorted(left, key=lambda q: between[start, q]):
            if size and size + left[p] / 2 > want and group < n_groups - 1:
                break
            size += left.pop(p)
            group_of[p] = group
    return group_of
