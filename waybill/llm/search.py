"""Exact top-k maximum inner product search, using one ball tree per shard.

Based on Ram and Gray, "Maximum Inner-Product Search Using Cone Trees" (2012). The score of any
vector in a ball is at most ``query . centre + |query| * radius``. Nodes are visited best-first by
this upper bound, and each query prunes nodes whose bound is below its current kth score.

Shards are searched in waves of increasing size. Each query's kth score from earlier waves is
passed to later shards as a pruning threshold, so they return only viable top-k candidates.
Each task holds one shard and one query block, both bounded in size. Nothing is broadcast.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
)

from waybill.llm.arrays import concat_ranges
from waybill.operators.groups import top_per_group
from waybill.workspace import Scratch, materialize

_SEARCH_RESULT_SCHEMA = "query long, query_id long, vec_id long, score long"
_LOWEST = np.iinfo(np.int64).min + 1
_HIGHEST = np.iinfo(np.int64).max
_WAVE_GROWTH = 8
_QUERIES_PER_TRAVERSAL = 2048


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it does not fit in an int64."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < float(_HIGHEST), floor(scaled))

    return transform(vector, quantize_component)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_components: int = 1 << 21,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return the top ``k`` matches per query row as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Vectors with the same id as the query are excluded. Both inputs hold integer vectors (see
    :func:`quantize`), so scores are exact unless they overflow 64 bits, in which case they are
    clamped. Ties go to the smaller id, and duplicate rows count separately. Shorter vectors are
    zero-padded. Rows with a null id, vector or component are ignored. Each shard and query block
    holds at most about ``shard_components`` values.
    """
    spark = vectors.sparkSession
    with Scratch(spark) as scratch:
        vectors, queries = (
            scratch.store(_prepare_vectors(df, id_column, vector_column))
            for df in (vectors, queries)
        )
        (num_vectors, width), (num_queries, query_width) = (
            df.agg(F.count("*"), F.max(size("vector"))).first()
            for df in (vectors, queries)
        )
        width = max(width or 1, query_width or 1)
        min_shards = min(
            spark.sparkContext.defaultParallelism, num_vectors // leaf_rows
        )
        num_shards = max(
            math.ceil(num_vectors * width / shard_components), min_shards, 1
        )
        num_blocks = max(math.ceil(num_queries * max(width, k) / shard_components), 1)

        def explode_range(values: range) -> Column:
            return explode(sequence(lit(values[0]), lit(values[-1])))

        def hash_bucket(num_buckets: int) -> Column:
            return pmod(F.hash("serial"), lit(num_buckets))

        search = partial(_search_shard, k=k, width=width, leaf_rows=leaf_rows)
        best = (
            spark.createDataFrame([], _SEARCH_RESULT_SCHEMA)
            .limit(0)
            .withColumn("rank", lit(0))
        )
        for wave in _iter_shard_waves(num_shards):
            shards = vectors.withColumn("shard", hash_bucket(num_shards))
            shards = shards.filter(col("shard").between(wave[0], wave[-1]))
            thresholds = best.filter(col("rank") == k).selectExpr(
                "query serial", "score floor"
            )
            blocks = queries.join(thresholds, "serial", "left").withColumn(
                "block", hash_bucket(num_blocks)
            )
            candidates = (
                shards.withColumn("block", explode_range(range(num_blocks)))
                .groupBy("shard", "block")
                .cogroup(
                    blocks.withColumn("shard", explode_range(wave)).groupBy(
                        "shard", "block"
                    )
                )
                .applyInArrow(
                    lambda shard, block: search(shard, block), _SEARCH_RESULT_SCHEMA
                )
            )
            merged, order = candidates.union(best.drop("rank")), [
                desc("score"),
                "vec_id",
            ]
            best = scratch.store(top_per_group(merged, ["query"], order, k, "rank"))
        return materialize(best.select("query_id", "rank", "vec_id", "score"))


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Drop rows with nulls and add a unique id, so duplicates spread evenly across partitions."""
    return (
        df.select(
            col(id_column).cast("long").alias("vec_id"),
            col(vector_column).cast("array<long>").alias("vector"),
        )
        .filter(col("vec_id").isNotNull() & ~exists("vector", isnull))
        .withColumn("serial", monotonically_increasing_id())
    )


def _iter_shard_waves(num_shards: int) -> Iterator[range]:
    start = 0
    while start < num_shards:
        stop = min(start + max(start * _WAVE_GROWTH, 1), num_shards)
        yield range(start, stop)
        start = stop


@dataclass(frozen=True)
class Ball:
    """A ball tree node. Leaves hold indices in ``rows``; other nodes two children in ``halves``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray | None
    halves: tuple["Ball", ...]

    @classmethod
    def around(cls, points: np.ndarray, rows: np.ndarray, leaf_rows: int) -> "Ball":
        """Build a tree by splitting at the median along the axis between two distant points."""
        node_points = points[rows].astype(float)
        centre = node_points.mean(0)
        distances = np.linalg.norm(node_points - centre, axis=1)
        # Pad the radius so that rounding error never makes an upper bound too low.
        radius = distances.max() + 1e-9 * (distances.max() + np.linalg.norm(centre))
        if len(rows) <= leaf_rows:
            return cls(centre, radius, rows, ())
        pivot_a = node_points[distances.argmax()]
        pivot_b = node_points[np.linalg.norm(node_points - pivot_a, axis=1).argmax()]
        halves = np.array_split(
            rows[np.argsort(node_points @ (pivot_a - pivot_b), kind="stable")], 2
        )
        return cls(
            centre,
            radius,
            None,
            tuple(cls.around(points, h, leaf_rows) for h in halves),
        )

    def promising_leaves(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and active query indices of each leaf, highest upper bound first.

        A query is active if the leaf's bound meets its threshold. The caller raises ``thresholds``
        in place as it finds better scores.
        """
        queries = queries.astype(float)
        norms = np.linalg.norm(queries, axis=1)
        counter = count()
        heap = [
            (
                0.0,
                next(counter),
                self,
                np.arange(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= thresholds[active]]
            if not len(active):
                continue
            if not node.halves:
                yield node.rows, active
            for child in node.halves:
                bounds = queries[active] @ child.centre + norms[active] * child.radius
                bounds = np.maximum(bounds, _LOWEST)
                heapq.heappush(
                    heap, (-bounds.max(), next(counter), child, active, bounds)
                )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, width: int, leaf_rows: int
) -> pa.Table:
    points = _to_matrix(shard, width)
    queries = _to_matrix(block, width)
    ids = shard["vec_id"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    thresholds = block["floor"].fill_null(_LOWEST + 1).to_numpy().copy()
    best_scores = np.full((len(queries), k), _LOWEST)
    best_ids = np.full((len(queries), k), _HIGHEST)

    tree = (
        Ball.around(points, np.arange(len(points)), leaf_rows) if len(points) else None
    )
    for start in range(0, len(queries) if tree else 0, _QUERIES_PER_TRAVERSAL):
        batch = slice(start, start + _QUERIES_PER_TRAVERSAL)
        for rows, active in tree.promising_leaves(queries[batch], thresholds[batch]):
            active = active + start
            scores = _exact_dot_products(queries[active], points[rows])
            is_candidate = (scores >= thresholds[active, None]) & (
                ids[rows] != query_ids[active, None]
            )
            has_candidate = is_candidate.any(1)
            active = active[has_candidate]
            scores = np.where(is_candidate, scores, _LOWEST)[has_candidate]
            all_ids = np.hstack(
                [best_ids[active], np.broadcast_to(ids[rows], scores.shape)]
            )
            all_scores = np.hstack([best_scores[active], scores])
            top = np.lexsort((all_ids, -all_scores))[:, :k]
            best_ids[active] = np.take_along_axis(all_ids, top, 1)
            best_scores[active] = np.take_along_axis(all_scores, top, 1)
            thresholds[active] = np.maximum(thresholds[active], best_scores[active, -1])

    matches = np.nonzero(best_scores > _LOWEST)
    return pa.table(
        {
            "query": block["serial"].take(matches[0]),
            "query_id": query_ids[matches[0]],
            "vec_id": best_ids[matches],
            "score": best_scores[matches],
        }
    )


def _exact_dot_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise integer dot products, clamping on overflow.

    Uses floating point when no partial sum can reach 2^53, as it is much faster and still exact.
    """
    float_queries = queries.astype(float)
    float_points = points.astype(float)
    float_scores = float_queries @ float_points.T
    if (
        np.abs(float_queries).max() * np.abs(float_points).max() * float_points.shape[1]
        < 1 << 53
    ):
        return float_scores.astype(np.int64)
    clamped = np.where(float_scores > 0, _HIGHEST, _LOWEST + 1)
    return np.where(np.abs(float_scores) < _HIGHEST, queries @ points.T, clamped)


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros(len(vectors) * width, np.int64)
    matrix[concat_ranges(np.arange(len(vectors)) * width, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix.reshape(len(vectors), width)
