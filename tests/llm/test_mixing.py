import random
import re
import statistics
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    documents,
    generate_edge_case_rows,
    prose,
    stored,
    split_words,
)
from tests.support import physical_plan, collect_rows
from waybill.llm import mixing
from waybill.llm.mixing import cycling_weights, mix_sources, named_weights, split_quotas
from waybill.llm.queries import source_mix
from waybill.operators import groups


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[n % 3] for n, name in enumerate(sources)}
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in uncapped if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def check_report(report, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = expected_targets(sizes)
    assert Counter(collect_rows(report, "doc_id", "size")) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    for row in report.to_pylist():
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_query_meets_all_targets_without_python_udfs(spark, sample_dir):
    report_df = source_mix(spark, sample_dir)
    assert not any(
        keyword in physical_plan(report_df) for keyword in ("Python", "Arrow", "Pandas")
    )
    assert not re.search(r"BroadcastHashJoin \[[^\]]*slot", physical_plan(report_df))
    check_report(
        report_df.toArrow(), stored(sample_dir, "documents", "doc_id", "text", "source")
    )


def test_shards_are_independent_of_partitioning_with_edge_cases_and_skew(spark):
    rng = random.Random(2)
    sources = ["hot"] * 4 + ["é", "Z", "a", None]
    rows = generate_edge_case_rows(rng) + [(1, None, None, "silent")]
    rows += [
        (n, prose(rng, rng.randint(1, 200)), None, rng.choice(sources))
        for n in range(500)
    ]

    def build_mix(partitions):
        docs = documents(spark, rows, partitions)
        return mix_sources(
            docs, cycling_weights(3, 1, 2), 1.5, 2, block_words=300, shard_blocks=70
        )

    mix = build_mix(3)
    check_report(
        mix.report().toArrow(), [(n, text, source) for n, text, _, source in rows]
    )
    columns = ("shard", "position", "source", "block", "doc_id", "taken")
    draws = collect_rows(mix.draws, *columns)
    assert draws == collect_rows(build_mix(1).draws, *columns)

    shards_by_block = defaultdict(set)
    positions_by_shard = defaultdict(list)
    for shard, position, source, block, *_ in draws:
        shards_by_block[source, block].add(shard)
        positions_by_shard[shard].append(position)
    assert all(len(shards) == 1 for shards in shards_by_block.values())
    assert len(positions_by_shard) > 4
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_split_quotas_meets_all_quotas_with_hypergeometric_variance(spark):
    quotas = [12_000, 6_000, 1_999, 1, 0]
    sources_df = spark.createDataFrame(enumerate(quotas), "source_rank int, quota long")
    allocations = collect_rows(
        split_quotas(sources_df, 50, seed=3), "source_rank", "first", "quota", "shard"
    )

    slots = defaultdict(list)
    counts_by_shard = defaultdict(Counter)
    for source, first_slot, quota, shard in allocations:
        slots[source].extend(range(first_slot, first_slot + quota))
        counts_by_shard[shard][source] = quota
    assert [slots[source] for source in range(5)] == [
        list(range(quota)) for quota in quotas
    ]
    assert [counts.total() for counts in counts_by_shard.values()] == [50] * 400
    for source, share in ((0, 0.6), (1, 0.3), (2, 0.1)):
        variance = statistics.variance(
            counts[source] for counts in counts_by_shard.values()
        )
        assert variance == pytest.approx(50 * share * (1 - share), rel=0.25)


def test_mix_upsamples_and_downsamples_whole_rows(spark):
    rows = [(n, "one two three four", "en", "abc"[n // 10]) for n in range(30)]
    docs = documents(spark, rows)
    mixed_df = mix_sources(docs, named_weights({"a": 4, "b": 1}), 5 / 6, 3).documents()
    assert mixed_df.dtypes == docs.dtypes
    row_counts = Counter(collect_rows(mixed_df, "doc_id", "text", "lang", "source"))
    assert set(row_counts) <= set(rows)
    assert Counter((row[3], count) for row, count in row_counts.items()) == {
        ("a", 2): 10,
        ("b", 1): 5,
    }


def test_multiple_split_trees_meet_all_quotas_and_balance_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUNDLE_SOURCES", 7)
    rng = random.Random(4)
    quotas = [2_000, *(rng.choice([0, 1, 1, 2, 30]) for _ in range(300))]
    sources_df = spark.createDataFrame(enumerate(quotas), "source_rank int, quota long")
    allocations = collect_rows(
        split_quotas(sources_df, 40, seed=5), "source_rank", "first", "quota", "shard"
    )

    slots = defaultdict(list)
    blocks_per_shard = Counter()
    for source, first_slot, quota, shard in allocations:
        slots[source].extend(range(first_slot, first_slot + quota))
        blocks_per_shard[shard] += quota
    assert [slots[source] for source in range(301)] == [
        list(range(quota)) for quota in quotas
    ]
    assert sorted(blocks_per_shard) == list(range(-(-sum(quotas) // 40)))
    assert set(blocks_per_shard.values()) <= {39, 40}


def test_meets_targets_when_source_count_exceeds_broadcast_and_tree_limits(
    spark, monkeypatch
):
    monkeypatch.setattr(groups, "BROADCAST_ROWS", 100)
    rng = random.Random(6)
    sources = [*(f"site {n}" for n in range(2_500)), *["hot"] * 1_200, "", None]
    rows = [
        (n, prose(rng, rng.randint(0, 30)), None, source)
        for n, source in enumerate(sources)
    ]
    report_df = mix_sources(
        documents(spark, rows), cycling_weights(3, 1, 2), 1.5, 2
    ).report()
    check_report(
        report_df.toArrow(), [(n, text, source) for n, text, _, source in rows]
    )


def test_budget_above_all_caps_samples_weighted_sources_for_max_epochs(spark):
    docs = documents(
        spark, [(1, "a b", None, "x"), (2, "c", None, "y"), (3, "d", None, "z")]
    )
    report_df = mix_sources(
        docs, named_weights({"x": 1, "y": 5}), budget=9, max_epochs=2
    ).report()
    assert collect_rows(report_df, "doc_id", "target", "taken") == [
        (1, 4, 4),
        (2, 2, 2),
        (3, 0, 0),
    ]
