import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, generate_edge_case_rows, prose, stored
from tests.support import collect_rows
from waybill.llm.arrays import flatten_bytes
from waybill.llm.queries import repeated_passages
from waybill.llm.repeats import remove_repeats
from waybill.llm.suffix_arrays import (
    build_lcp_array,
    find_cross_run_matches,
    build_suffix_array,
)


def brute_force_remove_repeats(rows, length):
    def get_ngrams(body):
        return [body[n : n + length] for n in range(len(body) - length + 1)]

    bodies = [(row[1] or "").encode() for row in rows]
    counts = Counter(ngram for body in bodies for ngram in get_ngrams(body))
    for row, body in zip(rows, bodies):
        repeat_mask = bytearray(len(body))
        for start, ngram in enumerate(get_ngrams(body)):
            if counts[ngram] > 1:
                repeat_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", repeat_mask))
        yield row[0], len(body), spans, bytes(
            byte for byte, masked in zip(body, repeat_mask) if not masked
        )


def run_remove_repeats(spark, rows, **options):
    return Counter(
        (doc_id, size, tuple(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in remove_repeats(
            documents(spark, rows), **options
        ).collect()
    )


def test_suffix_and_lcp_arrays_match_naive_sort():
    rng = random.Random(18)
    for _ in range(60):
        alphabet = rng.choice([b"\x00", b"\x00\xff", b"abc"])
        texts = [
            bytes(rng.choices(alphabet, k=rng.choice([0, 1, 9, 150]))) for _ in range(4)
        ] * 2
        suffixes = [text[n:] for text in texts for n in range(len(text))]
        data, offsets = flatten_bytes(pa.array(texts))
        suffix_array = build_suffix_array(data, offsets)
        assert suffix_array.tolist() == sorted(
            range(len(suffixes)), key=suffixes.__getitem__
        )
        sorted_suffixes = sorted(suffixes)
        assert build_lcp_array(data, offsets, suffix_array, 20).tolist() == [
            min(len(os.path.commonprefix(pair)), 20)
            for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
        ]


def test_finds_strings_shared_across_sorted_runs():
    rng = random.Random(19)
    entries = [
        (group, run, text)
        for group in range(60)
        for run in range(rng.randint(1, 11))
        for text in sorted({bytes(rng.choices(b"\x00 a\xff", k=3)) for _ in range(6)})
    ]
    groups, runs, texts = zip(*entries)
    data = np.frombuffer(b"".join(texts), np.uint8)
    positions = 3 * np.arange(len(texts))
    match_mask = find_cross_run_matches(
        data, positions, np.array(groups), np.array(runs), 3
    )
    counts = Counter(zip(groups, texts))
    assert match_mask[positions].tolist() == [
        counts[entry] > 1 for entry in zip(groups, texts)
    ]


def test_repeated_passages_matches_brute_force(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text")
    assert collect_rows(repeated_passages(spark, sample_dir)) == sorted(
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_remove_repeats(rows, 200)
    )


@pytest.mark.parametrize(
    "options",
    [
        {"length": 200},
        {"length": 200, "shard_bytes": 1_000, "route_segments": 12},
        {"length": 9, "shard_bytes": 300, "route_segments": 3},
    ],
)
def test_injected_repeats_and_edge_cases_match_brute_force(spark, options):
    rng = random.Random(20)
    passage = prose(rng, 70)
    source_text = prose(rng, 600, "abcé茶")
    texts = [f"{prose(rng, 9)}{passage}{prose(rng, 9)}" for _ in range(40)]
    texts += [
        source_text[(n := rng.randrange(len(source_text))) : n + rng.randint(90, 300)]
        for _ in range(40)
    ]
    for size in (199, 200, 201):
        boundary_text = prose(rng, 90)[:size]
        texts += [f"<{boundary_text}>", f"[{boundary_text}]"]
    split_text = prose(rng, 90)[:300]
    repeated_text = prose(rng, 50)
    texts += [
        split_text[:150],
        split_text[150:],
        split_text,
        f"{repeated_text}|{repeated_text}",
    ]
    texts += ["x" * 200, "y" * 201, "\x00" * 5_000, "ha" * 20_000, "abcdefg" * 40]
    rows = generate_edge_case_rows(rng) + list(enumerate(texts, 1))
    assert run_remove_repeats(spark, rows, **options) == Counter(
        brute_force_remove_repeats(rows, options["length"])
    )


def test_input_without_repeats(spark):
    assert run_remove_repeats(spark, []) == Counter()
    rows = [(n, f"{n}" * 150) for n in range(9)]
    assert run_remove_repeats(spark, rows) == Counter(
        brute_force_remove_repeats(rows, 200)
    )
