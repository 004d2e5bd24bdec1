"""Nearest neighbours by inner product along several shifted Hilbert curves.

Every curve orders all vectors by a Hilbert key of their projections onto a few random
directions, shifted anew for each curve.  A query meets the vectors of its own and the
neighbouring key windows on each curve; merged and reranked, these give good neighbours at
once.  Their k-th score then bounds a full pass over the first curve, which skips every run
of neighbouring keys that cannot hold a better vector, so that nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtable import session
from flowtable.llm.scratch import saved, small_batches

DIRECTIONS, BITS = 8, 7
WINDOWS, RUN = 64, 1024


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of grid cells (rows of coordinates below ``2 ** bits``)."""
    x = cells.T.astype(np.int64).copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:  # undo the rotations and reflections of each level
        for i in range(n):
            flip = (x[i] & q) > 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            keys = keys << 1 | (x[i] >> bit & 1)
    return keys


def curve_keys(vectors: np.ndarray, curves: int, seed: int = 0) -> np.ndarray:
    """One Hilbert key for each vector and curve."""
    random = np.random.default_rng(seed)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = []
    for _ in range(curves):
        directions = random.standard_normal((vectors.shape[1], DIRECTIONS))
        spread = unit @ directions / 4 + random.random(DIRECTIONS)  # most lie between -1 and 2
        out.append(hilbert_keys(np.clip((spread + 1) / 3 * 2 ** BITS, 0, 2 ** BITS - 1), BITS))
    return np.stack(out, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(found: list[np.ndarray], queries: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best of the proposed (query, vector) places, scored the same way everywhere."""
    q, v = np.concatenate(found, axis=1)
    scores = (queries[q] * vectors[v]).sum(axis=1)
    order = np.lexsort((ids[v], -scores, q))
    q, v, scores = q[order], v[order], scores[order]
    first = np.searchsorted(q, q)
    top = np.arange(len(q)) - first < k
    return pa.RecordBatch.from_arrays([pa.array(query_ids[q[top]]), pa.array(ids[v[top]]), pa.array(scores[top])],
                                      ["query_id", "vec_id", "score"])


def _search(block, curve: int, bounds: np.ndarray, k: int, least):
    """Candidates for a block of queries among vectors sorted by their key on ``curve``: those
    of neighbouring windows, or with ``least`` scores all that reach them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, query_keys = block.value
        window = np.searchsorted(bounds, query_keys[:, curve])
        norms = np.linalg.norm(queries, axis=1)
        # Matrix products and sums differ by rounding, in proportion to the vectors' lengths.
        for batch in batches:
            ids, vectors = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
            keys = _matrix(batch.column("keys"))[:, curve].astype(np.int64)
            for start in range(0, len(ids), RUN):
                own, x, near = ids[start:start + RUN], vectors[start:start + RUN], keys[start:start + RUN]
                slack = 1e-9 * norms * np.linalg.norm(x, axis=1).max()
                if least is None:
                    low, high = np.searchsorted(bounds, [near.min(), near.max()])
                    asked = np.flatnonzero((window >= low - 1) & (window <= high + 1))
                else:
                    centre = x.mean(axis=0)
                    reach = np.linalg.norm(x - centre, axis=1).max()
                    asked = np.flatnonzero(queries @ centre + norms * reach >= least.value - slack)
                if not len(asked):
                    continue
                scores = queries[asked] @ x.T
                scores[query_ids[asked][:, None] == own] = -np.inf
                floor = least.value[asked] if least is not None else np.full(len(asked), -np.inf)
                if len(own) > k:
                    floor = np.maximum(floor, np.partition(scores, -k, axis=1)[:, -k])
                q, v = np.nonzero((scores >= (floor - slack[asked])[:, None]) & (scores > -np.inf))
                if len(q):
                    yield _best([np.stack([asked[q], v])], queries, x, query_ids, own, k)
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, curves: int = 3, id_column: str = "vec_id",
                       vector_column: str = "embedding", block_queries: int = 8192) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row of ``queries``.

    Both tables have integer ids and vectors; a query never finds rows with its own id.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (in double precision);
    ties go to the smaller id.  Queries are sent to all tasks in blocks of ``block_queries``,
    each of which passes over the vectors once a curve.

    Vectors that are null, zero, of another length than most, or hold nulls or non-finite
    components take no part, nor do rows without an id.  An id that is repeated counts once,
    with the last of its vectors in array order.
    """
    spark = vectors.sparkSession
    small_batches(spark)

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where(
            "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) "
            "AND exists(vector, x -> x <> 0)")
        return rows.groupBy("id").agg(F.max("vector").alias("vector"))

    result = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    length = usable(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return result

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = curve_keys(_matrix(batch.column("vector")), curves)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))], ["id", "vector", "keys"])

    same = F.size("vector") == length["n"]
    schema = usable(vectors).withColumn("keys", F.lit(None).cast("array<long>")).schema
    index = saved(usable(vectors).where(same).mapInArrow(keyed, schema), "curve-keys")
    asked = usable(queries).where(same).mapInArrow(keyed, schema)
    shares = [i / WINDOWS for i in range(1, WINDOWS)]
    bounds = [np.unique(b) for b in index.agg(*[F.percentile_approx(F.col("keys")[c], shares) for c in range(curves)]).first()]
    orders = [saved(index.repartitionByRange(F.col("keys")[c], "id").sortWithinPartitions(F.col("keys")[c], "id"), "curve-order")
              for c in range(curves)]

    candidate = "query_id long, vec_id long, score double"
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = lambda found: found.distinct().withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    path, rows, block = session.work_dir(spark, "neighbours"), asked.toLocalIterator(), []
    while True:
        row = next(rows, None)
        if row is not None:
            block.append(row)
        if block and (row is None or len(block) == block_queries):
            ids = np.array([r["id"] for r in block])
            sent = spark.sparkContext.broadcast(
                (ids, np.array([r["vector"] for r in block], np.float64), np.array([r["keys"] for r in block])))
            near = None
            for c in range(curves):
                found = orders[c].mapInArrow(_search(sent, c, bounds[c], k, None), candidate)
                near = found if near is None else near.unionAll(found)
            reached = dict(best(near).where(F.col("rank") == k).select("query_id", "score").collect())
            least = spark.sparkContext.broadcast(np.array([reached.get(i, -np.inf) for i in ids.tolist()]))
            full = orders[0].mapInArrow(_search(sent, 0, bounds[0], k, least), candidate)
            best(full).select(result.columns).write.mode("append").parquet(path)
            block, result = [], spark.read.schema(result.schema).parquet(path)
        if row is None:
            return result
