import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_results_equal, collect_rows, run_sql
from waybill.expected import load_expected_sql
from waybill.llm.queries import nearest_embeddings
from waybill.llm.search import Ball, quantize, top_k

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})


def brute_force_top_k(vectors, queries, k):
    return sorted(
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in queries
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in vectors
                if vec_id != query_id
            )[:k],
            1,
        )
    )


def search(spark, vectors, queries, **options):
    input_dfs = (
        with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA))
        for rows in (vectors, queries)
    )
    return collect_rows(top_k(*input_dfs, **options))


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    expected = run_sql(
        sample_dir, load_expected_sql("llm", "nearest_embeddings"), ["embeddings"]
    )
    assert_results_equal(nearest_embeddings(spark, sample_dir), expected)


def test_sharded_search_with_ties_and_edge_cases_matches_brute_force(spark):
    rng = random.Random(12)
    vectors = [(n, [rng.randint(-4, 4) for _ in range(4)]) for n in range(400)]
    vectors += [(n, [3, 3, 3, 3]) for n in range(400, 600)]
    vectors += [(7, [4, 4, -4, 4])] * 2 + [(600, [0] * 4), (601, [9]), (602, [])]
    vectors += [(603, [2**30 + 1, 1]), (604, [2**30 + 1, 2]), (605, [2**30 + 1, 3])]
    queries = vectors[::9] + vectors[-8:]
    vectors.append((606, [0, 0, 0, 2**55 + 1]))
    invalid_rows = [(700, None), (701, [9, None]), (None, [9, 9])]
    actual = search(
        spark,
        vectors + invalid_rows,
        queries + invalid_rows,
        k=5,
        shard_components=200,
        leaf_rows=4,
    )
    assert actual == brute_force_top_k(vectors, queries, 5)


def test_fewer_than_k_candidates(spark):
    vectors = [(1, [1, -2]), (2, [3, 4])]
    assert search(spark, vectors, vectors) == [(1, 1, 2, -5), (2, 1, 1, -5)]
    assert search(spark, [], vectors) == search(spark, vectors, []) == []


def test_scores_beyond_64_bits_are_clamped(spark):
    vectors = [(1, [2**40]), (2, [2**40]), (3, [-(2**40)])]
    assert search(spark, vectors, vectors[:1]) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 3, 2 - 2**63),
    ]


def test_quantize_floors_values_and_nulls_non_finite_or_out_of_range(spark):
    vector = lit([0.5, -0.0001, math.nan, math.inf, -math.inf, 1e300])
    assert spark.range(1).select(quantize(vector)).first()[0] == [512, -1, *[None] * 4]


def test_score_threshold_prunes_most_leaves_without_losing_top_k():
    rng = np.random.default_rng(13)
    points = np.repeat(rng.normal(0, 100, (20, 8)), 100, axis=0) + rng.normal(
        0, 2, (2000, 8)
    )
    scores = points @ points[0]
    threshold = np.sort(scores)[-10]
    tree = Ball.around(points, np.arange(2000), leaf_rows=16)
    leaves = tree.promising_leaves(points[:1], np.array([threshold]))
    candidates = np.concatenate([rows for rows, _ in leaves])
    assert (
        set(np.flatnonzero(scores >= threshold)) <= set(candidates)
        and len(candidates) < 600
    )
