import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from tests.llm.corpus import documents, prose, stored
from tests.support import physical_plan, collect_rows
from waybill.llm.language import (
    WINDOW_SIZE,
    ByteNetwork,
    fit_network,
    filter_by_language_score,
)
from waybill.llm.language import predict_language as predicted
from waybill.llm.queries import document_languages

# Alphabets for three synthetic languages.
ALPHABETS = {"aa": "abcdefg", "kk": "klmnopq", "zh": "茶碗水山火"}


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(3)
    rows = [
        (1, prose(rng, 30, alphabet), lang)
        for lang, alphabet in [*ALPHABETS.items()] * 20
    ]
    unusable_rows = [(2, None, "xx"), (3, "123", "yy"), (4, "abc", None)]
    return fit_network(documents(spark, rows + unusable_rows), steps=200)


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels = dict(stored(sample_dir, "documents", "doc_id", "lang"))
    result_df = document_languages(spark, sample_dir)
    assert physical_plan(result_df).count("predict(") == 1
    assert "Exchange" not in physical_plan(result_df)
    rows = collect_rows(result_df)
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 3 == 1) for doc_id in sorted(labels)
    ]
    is_correct = [
        lang == labels[doc_id] for doc_id, held_out, lang, _ in rows if held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
    assert all(0 <= score <= 1 for *_, score in rows)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    base_model = ByteNetwork.untrained(["a", "b", "c"], rng)
    weights = [
        array.astype(float)
        for array in (*base_model.banks, base_model.dense, base_model.bias)
    ]
    model = ByteNetwork(base_model.languages, weights[:-2], *weights[-2:])
    windows = rng.integers(256, size=(WINDOW_SIZE, 4))
    labels = np.array([0, 1, 2, 1])

    def compute_loss():
        return -np.log(model.probabilities(windows)[np.arange(4), labels]).mean()

    for weight, grad in zip(weights, model.gradients(windows, labels)):
        max_index = np.abs(grad).argmax()
        base_loss = compute_loss()
        weight.flat[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            grad.flat[max_index], rel=1e-3
        )


def test_scores_full_text_and_marks_letterless_texts_undetermined(spark, network):
    rng = random.Random(4)
    mostly_kk_text = prose(rng, 5_000, ALPHABETS["aa"]) + prose(
        rng, 45_000, ALPHABETS["kk"]
    )
    rows = [
        (None, "bad cafe"),
        (1, None),
        (2, ""),
        (3, "12 + 📦"),
        (4, "茶"),
        (4, "茶"),
    ]
    docs = documents(spark, [*rows, (5, mostly_kk_text)])
    actual = collect_rows(docs.select("doc_id", inline(F.array(predicted(network)))))
    assert network.languages == sorted(ALPHABETS)
    assert [lang for _, lang, _ in actual] == [
        "aa",
        "und",
        "und",
        "und",
        "zh",
        "zh",
        "kk",
    ]
    assert [score for _, lang, score in actual if lang == "und"] == [0, 0, 0]
    assert actual[-1][2] == pytest.approx(0.9, abs=0.02)


def test_filter_drops_letterless_and_evenly_mixed_texts(spark, network):
    rng = random.Random(5)
    parts = [
        prose(rng, 2_000, alphabet).encode()[:6_000] for alphabet in ALPHABETS.values()
    ]
    mixed_text = " ".join(part.decode(errors="ignore") for part in parts)
    docs = documents(
        spark, [(1, "bad cafe"), (1, "bad cafe"), (2, None), (3, "42"), (4, mixed_text)]
    )
    filtered_df = filter_by_language_score(docs, network)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_rows(filtered_df, "doc_id") == [(1,), (1,)]


def test_without_labels_predicts_undetermined_and_drops_only_letterless_texts(spark):
    docs = documents(spark, [(1, "some words"), (2, "42")])
    untrained_model = fit_network(docs)
    assert collect_rows(docs.select(predicted(untrained_model)["lang"])) == [
        ("und",),
        ("und",),
    ]
    assert collect_rows(filter_by_language_score(docs, untrained_model), "doc_id") == [
        (1,)
    ]
