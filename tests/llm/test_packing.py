import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, generate_edge_case_rows, prose, stored
from tests.support import physical_plan
from waybill.llm import packing, tokens
from waybill.llm.packing import Piece, fill_tiers, pack_documents
from waybill.llm.queries import TOKENIZER_FILE, packed_pieces
from waybill.llm.tokens import WordCachingEncoder


@pytest.fixture(scope="module")
def path():
    return str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def sequence_lengths(pieces):
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        sequence_key = piece["sequence_id"], piece["context_size"]
        assert piece["offset"] == lengths[sequence_key] and piece["length"] > 0
        lengths[sequence_key] += piece["length"]
    assert all(length <= size for (_, size), length in lengths.items())
    return lengths


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(path, name, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 60_000)
    rng = random.Random(10)
    tokenizer_file = Path(path).with_name(name)
    alphabet = [*"ab1.é×茶📦\n\t\x00\x1f\x85  　", "'s", "<|endoftext|>", *" " * 8]
    encoder = WordCachingEncoder(tokenizer_file.read_text(encoding="utf-8"))
    for _ in range(5):
        texts = [
            "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 30])))
            for _ in range(400)
        ]
        encoded = encoder.encode(pa.array(texts).cast(pa.binary()))
        assert [ids.tolist() for ids in encoded] == reference_token_ids(
            str(tokenizer_file), texts
        )
    assert [len(ids) for ids in encoder.encode(pa.array([None, b""]))] == [0, 0]


def test_gaps_in_long_windows_are_filled_with_unsplit_short_documents():
    sizes = {1: 21, 2: 11, 3: 13, 4: 3, 5: 2, 6: 2, 7: 1}
    pieces = [Piece(doc_id, size, 0, np.arange(size)) for doc_id, size in sizes.items()]
    full_windows, remainder = fill_tiers(pieces, [16, 4])

    def get_layout(window):
        return [(piece.doc_id, piece.start, len(piece)) for piece in window]

    assert sorted(map(get_layout, full_windows[16])) == [
        [(1, 0, 16)],
        [(2, 0, 11), (1, 16, 5)],
        [(3, 0, 13), (4, 0, 3)],
    ]
    assert list(map(get_layout, full_windows[4])) == [[(5, 0, 2), (6, 0, 2)]]
    assert get_layout(remainder) == [(7, 0, 1)]


def test_query_packs_each_token_once_into_full_balanced_sequences(
    spark, sample_dir, path
):
    doc_ids, texts = zip(*stored(sample_dir, "documents", "doc_id", "text"))
    tokens_by_doc = {
        n: np.array([*ids, 1], "<u4")
        for n, ids in zip(doc_ids, reference_token_ids(path, list(texts)))
    }
    packed_df = packed_pieces(spark, sample_dir)
    assert "Exchange" not in physical_plan(packed_df)
    pieces = packed_df.toArrow().to_pylist()

    packed_counts = Counter()
    step_costs = defaultdict(Counter)
    step_tokens = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        doc_id, start, length = piece["doc_id"], piece["start"], piece["length"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            tokens_by_doc[doc_id][start : start + length]
        )
        packed_counts[doc_id] += length
        step_costs[piece["step_id"]][piece["rank"]] += length**2
        step_tokens[piece["step_id"]][piece["rank"]] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}

    lengths = sequence_lengths(pieces)
    assert sum(length != size for (_, size), length in lengths.items()) <= 1
    assert (
        sum(list(by_rank.values()) != [2048] * 8 for by_rank in step_tokens.values())
        <= 3
    )
    total_cost = sum(by_rank.total() for by_rank in step_costs.values())
    assert total_cost > 0.95 * sum(
        8 * max(by_rank.values()) for by_rank in step_costs.values()
    )


def test_edge_case_rows_round_trip_across_pools(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "POOL_BYTES", 3_000)
    rng = random.Random(11)
    rows = generate_edge_case_rows(rng) + [
        (n, prose(rng, rng.choice([1, 2, 9, 50]))) for n in range(1, 400)
    ]
    packed_df = pack_documents(
        documents(spark, rows), path, 7, tiers=(16, 64, 256), ranks=2
    )
    pieces = packed_df.toArrow().to_pylist()

    actual = Counter(
        (piece["doc_id"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["token_ids"], "<u4"), piece["start"]
        )
    )
    expected_ids = reference_token_ids(path, [row[1] or "" for row in rows])
    assert actual == Counter(
        (row[0], *entry)
        for row, ids in zip(rows, expected_ids)
        for entry in enumerate([*ids, 7])
    )
    lengths = sequence_lengths(pieces)
    assert {size for _, size in lengths} == {16, 64, 256}
    assert sum(length != size for (_, size), length in lengths.items()) <= 3
    assert pack_documents(documents(spark, []), path, 7).count() == 0
