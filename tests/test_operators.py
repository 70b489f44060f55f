"""Tests comparing the generic operators with brute-force implementations on skewed data."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.support import physical_plan, collect_rows
from waybill.operators import groups
from waybill.operators.graphs import (
    connected_components,
    shortest_paths,
    to_undirected_edges,
)
from waybill.operators.ordered import (
    exact_percentiles,
    running_max,
    latest,
    total,
    with_running_aggregates,
    with_slices,
)


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(5)
    return [
        (
            rng.choice(["hot", None, f"k{rng.randrange(400)}"]),
            rng.randrange(3),
            n,
            value,
        )
        for n in range(3_000)
        for value in [rng.randrange(-50, 50) if rng.random() < 0.02 else None]
    ]


@pytest.fixture(scope="module")
def rows(spark, skewed):
    return spark.createDataFrame(skewed, "key string, tick int, id int, value int")


def test_running_aggregates_match_sequential_computation(rows, skewed):
    expected = []
    values_by_key = defaultdict(list)
    gaps = Counter()
    for key, _, row_id, value in sorted(skewed, key=lambda row: row[1:3]):
        preceding = values_by_key[key]
        last = preceding[-1] if preceding else None
        expected.append(
            (row_id, sum(preceding), max(preceding, default=None), last, gaps[key])
        )
        gaps[key] += last is None
        preceding += [] if value is None else [value]

    result = with_running_aggregates(
        rows,
        ["key"],
        ["tick", "id"],
        {"sum": total("value"), "max": running_max("value"), "last": latest("value")},
        {"gaps": total(col("last").isNull().cast("int"))},
    )
    assert result.columns == [*rows.columns, "sum", "max", "last", "gaps"]
    assert collect_rows(result, "id", "sum", "max", "last", "gaps") == sorted(expected)


def test_hot_keys_are_sliced_despite_tied_timestamps(rows):
    sizes = Counter(
        collect_rows(with_slices(rows, ["key"], ["tick", "id"]), "key", "_slice")
    )
    assert max(sizes.values()) < 200
    assert {key for key, slice_id in sizes if slice_id} == {"hot", None}


def test_exact_percentiles_use_nearest_rank(rows, skewed):
    scores_by_key = defaultdict(list)
    for key, tick, row_id, _ in skewed:
        scores_by_key[key].append(tick + row_id // 100)
    expected = {
        (
            key,
            len(scores),
            *(
                sorted(scores)[math.ceil(len(scores) * p / 100) - 1]
                for p in (1, 50, 100)
            ),
        )
        for key, scores in scores_by_key.items()
    }
    scored = rows.withColumn("score", expr("tick + id div 100"))
    result = exact_percentiles(
        scored, ["key"], "score", ["id"], {"low": 1, "mid": 50, "top": 100}
    )
    assert set(collect_rows(result, "key", "size", "low", "mid", "top")) == expected


def test_group_totals_are_added_to_all_rows_including_null_keys(rows, skewed):
    sizes = Counter(key for key, *_ in skewed)
    max_ids = {key: row_id for key, _, row_id, _ in skewed}
    result = groups.with_group_totals(
        rows, ["key"], ["id"], n=(F.sum, lit(1)), top=(F.max, "id")
    )
    assert collect_rows(result, "id", "n", "top") == [
        (n, sizes[k], max_ids[k]) for k, _, n, _ in skewed
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_join_uses_salting_above_broadcast_threshold(
    spark, rows, monkeypatch, how
):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("k1", 2), ("unused", 3)], "key string, code int"
    )
    broadcast = groups.lookup_join(rows, lookup_df, ["key"], ["id"], how)
    monkeypatch.setattr(groups, "BROADCAST_ROWS", 2)
    salted = groups.lookup_join(rows, lookup_df, ["key"], ["id"], how)
    assert "Broadcast" in physical_plan(broadcast) and "Broadcast" not in physical_plan(
        salted
    )
    assert (
        collect_rows(salted)
        == collect_rows(broadcast)
        == collect_rows(rows.join(lookup_df, "key", how))
    )


def test_top_per_group_limits_rows_before_shuffle(rows):
    plan = physical_plan(groups.top_per_group(rows, ["key"], ["id"], 3, "place"))
    assert plan.rindex("WindowGroupLimit") > plan.index("Exchange")


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((450, n) for n in range(300, 600))]
    edges += [(rng.randrange(600, 800), rng.randrange(600, 800)) for _ in range(130)]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))

    edges_df = spark.createDataFrame(
        [*edges, (None, 1), (900, 900)], "one int, other int"
    )
    assert collect_rows(
        connected_components(to_undirected_edges(edges_df, "one", "other"))
    ) == sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )


def test_shortest_paths_match_floyd_warshall_with_zero_cost_edges_and_ties(spark):
    rng = random.Random(7)
    nodes = range(16)
    edges = {tuple(rng.sample(nodes, 2)): rng.choice([0, 1, 2, 9]) for _ in range(34)}
    shortest = {pair: (cost, 1) for pair, cost in edges.items()}
    for via in nodes:
        for a, b in ((a, b) for a in nodes for b in nodes if a != b):
            if (a, via) in shortest and (via, b) in shortest:
                candidate = tuple(map(sum, zip(shortest[a, via], shortest[via, b])))
                shortest[a, b] = min(shortest.get((a, b), candidate), candidate)

    edge_rows = [(*pair, cost) for pair, cost in edges.items()]
    paths = shortest_paths(
        spark.createDataFrame(edge_rows, "origin int, target int, cost long")
    )
    assert collect_rows(paths) == sorted(
        (*pair, *route) for pair, route in shortest.items()
    )
