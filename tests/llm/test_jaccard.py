import random
import string
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    documents,
    generate_edge_case_rows,
    prose,
    stored,
    split_words,
)
from tests.support import collect_rows
from waybill.llm import jaccard
from waybill.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from waybill.llm.queries import near_duplicates

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "group_size")
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_groups(rows, width, threshold):
    def build_shingles(text):
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        return {
            tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
        } - {()}

    shingle_sets = [build_shingles(row[1]) for row in rows]
    min_jaccard = Fraction(str(threshold))
    groups = [{i} for i in range(len(rows))]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            is_candidate = (
                left and 0.99 * threshold <= len(right) / len(left) <= 1.01 / threshold
            )
            if (
                is_candidate
                and j not in groups[i]
                and len(left & right) >= min_jaccard * len(left | right)
            ):
                merged = groups[i] | groups[j]
                for member in merged:
                    groups[member] = merged
    ids_by_group = [
        [rows[i][0] for i in group if rows[i][0] is not None] for group in groups
    ]
    return Counter(
        (row[0], len(shingles), min(doc_ids, default=None), len(group))
        for row, shingles, doc_ids, group in zip(
            rows, shingle_sets, ids_by_group, groups
        )
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_groups(
        stored(sample_dir, "documents", "doc_id", "text"), 3, 0.9
    )
    assert (
        Counter(collect_rows(near_duplicates(spark, sample_dir), *RESULT_COLUMNS))
        == expected
    )


@pytest.mark.parametrize(("width", "threshold"), [(1, 0.75), (3, 0.9), (5, 0.8)])
def test_clusters_chains_and_edge_cases_match_brute_force(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard, "SALT_MEMBERS", 16)
    rng = random.Random(width)
    original = prose(rng, 120)
    edit_chain = [prose(rng, 100)]
    while len(edit_chain) < 60:
        edit_chain.append(
            apply_random_edits(rng, edit_chain[-1], rng.choice([1, 1, 1, 2, 9]))
        )
    texts = edit_chain + [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(200)
    ]
    texts += [
        " ".join(rng.choices("abcdefghijkl", k=rng.randint(1, 9))) for _ in range(300)
    ]
    texts += [
        "Two WORDS",
        "two\t\x0bwords\n",
        "twowords",
        "É",
        "é",
        "a\x00",
        "a b",
        "a b",
    ]
    rng.shuffle(texts)
    rows = generate_edge_case_rows(rng) + list(enumerate(texts, 1))

    groups = find_near_duplicate_groups(
        documents(spark, rows), width, threshold
    ).toArrow()
    assert Counter(collect_rows(groups, *RESULT_COLUMNS)) == brute_force_groups(
        rows, width, threshold
    )
    representatives = [row for row in groups.to_pylist() if row["kept"]]
    assert all(row["doc_id"] == row["component_id"] for row in representatives)
    assert sum(row["group_size"] for row in representatives) == len(rows)


def test_large_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    original_verify = jaccard._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    rng = random.Random(17)
    original = prose(rng, 200)
    texts = [original] * 500 + [
        apply_random_edits(rng, original, rng.randint(1, 3)) for _ in range(1000)
    ]
    groups_df = find_near_duplicate_groups(documents(spark, enumerate(texts)))
    assert set(collect_rows(groups_df, "component_id", "group_size")) == {(0, 1500)}
    assert sum(pair_counts) < 5_000


def test_threshold_is_inclusive_and_all_columns_are_preserved(spark):
    rows = [
        (2, "a b c d e", "en"),
        (1, "a b c d", "de"),
        (1, "a b c d", "de"),
        (3, "a b c"),
    ]
    docs = documents(spark, [*rows, (4, None), (4, None)])
    deduplicated_df = drop_near_duplicates(docs, shingle_words=1, threshold=0.8)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_rows(deduplicated_df, "doc_id", "lang") == [
        (1, "de"),
        (3, None),
        (4, None),
        (4, None),
    ]


def test_link_counts_match_brute_force(spark):
    rng = random.Random(22)
    original = prose(rng, 30)
    texts = [
        apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(80)
    ] + ["", "", "alone"]
    word_sets = [set(text.split()) for text in texts]
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(texts)), 1, 0.8, count_links=True
    )
    assert [
        num_links for _, num_links in collect_rows(groups_df, "doc_id", "n_links")
    ] == [
        (
            sum(5 * len(left & right) >= 4 * len(left | right) for right in word_sets)
            - 1
            if left
            else 0
        )
        for left in word_sets
    ]
