"""Model tests on held-out sample data and small synthetic datasets with known results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product
from statistics import mean, median
from string import ascii_lowercase

import pytest

from tests.support import (
    timestamp_at,
    collect_column,
    event,
    create_events_df,
    collect_rows,
    run_sql,
)
from waybill.expected import load_expected_sql
from waybill.functions.times import DAY, HOUR
from waybill.learning import dispatch, forecast, linear, payload_families, status
from waybill.model import STATUSES
from waybill.sources import dataset


def transits(data_dir, outcome_col):
    table = run_sql(data_dir, load_expected_sql("plans", "transits"))
    return collect_rows(table, "tracking_id", "shipped_at", outcome_col)


def test_status_model_beats_majority_class_baseline(spark, sample_dir):
    predictions = status.predict_missing_status(spark, sample_dir).filter(
        "known_status IS NOT NULL"
    )
    pairs = collect_rows(predictions, "known_status", "predicted_status")
    baseline_accuracy = max(Counter(actual for actual, _ in pairs).values()) / len(
        pairs
    )
    assert (
        mean(actual == predicted for actual, predicted in pairs)
        > baseline_accuracy + 0.25
    )


def test_predicts_valid_status_for_all_tracked_events_outside_training_set(
    spark, awkward_dir
):
    key = ("topic", "partition_id", "kafka_offset")
    events = dataset.events(spark, awkward_dir).filter("tracking_id IS NOT NULL")
    expected = [
        tuple(record_key)
        for *record_key, sent_at, label in collect_rows(
            events, *key, "kafka_timestamp", "shipment_status"
        )
        if not (label in STATUSES and sent_at and sent_at < status.TRAIN_BEFORE)
    ]
    predictions = collect_rows(status.predict_missing_status(spark, awkward_dir))
    assert [row[:3] for row in predictions] == expected
    assert all(row[4] in STATUSES and 0 <= row[5] <= 1 for row in predictions)


@pytest.mark.parametrize("taught", [[], ["Shipped"], ["Shipped", "Returned_to_sender"]])
def test_status_model_handles_few_training_classes(spark, taught):
    rows = [
        event(n, event_message=label, shipment_status=label)
        for n, label in enumerate(taught)
    ]
    messages = enumerate([*taught, None], start=10)
    rows += [
        event(n, tracking_id="TRAB1", event_message=message) for n, message in messages
    ]
    predictions = status.predict_statuses(
        create_events_df(spark, rows), timestamp_at(1)
    )
    *seen, unseen = (
        row[1] for row in collect_rows(predictions, "kafka_offset", "predicted_status")
    )
    assert seen == taught and unseen in STATUSES


def test_return_risk_auc_exceeds_threshold(spark, sample_dir):
    scored = collect_rows(dispatch.predict_return_risk(spark, sample_dir))
    assert [row[:3] for row in scored] == [
        (tracking_id, shipped_at, end_status and end_status == "Returned_to_sender")
        for tracking_id, shipped_at, end_status in transits(sample_dir, "end_status")
        if shipped_at >= dispatch.TRAIN_BEFORE
    ]
    negatives = sorted(risk for *_, returned, risk in scored if returned is False)
    ranks = [
        bisect_left(negatives, r) + bisect_right(negatives, r)
        for *_, returned, r in scored
        if returned
    ]
    assert mean(ranks) / (2 * len(negatives)) > 0.75


def test_transit_estimates_beat_training_median(spark, sample_dir):
    actuals = transits(sample_dir, "hours")
    baseline = median(
        h for _, start, h in actuals if h and start + h * HOUR < dispatch.TRAIN_BEFORE
    )
    estimates = collect_rows(dispatch.predict_transit_hours(spark, sample_dir))
    held_out = [row for row in actuals if row[1] >= dispatch.TRAIN_BEFORE]
    assert [row[:3] for row in estimates] == held_out
    delivered = [
        (actual, estimate) for *_, actual, estimate in estimates if actual is not None
    ]
    assert sum(abs(a - e) for a, e in delivered) < 0.8 * sum(
        abs(a - baseline) for a, _ in delivered
    )


@pytest.mark.parametrize("days", [-30_000, 4, 14])
def test_dispatch_models_handle_little_or_no_training_data(spark, awkward_dir, days):
    events = dataset.events(spark, awkward_dir)
    cutoff = timestamp_at(24 * days)
    risks = collect_column(dispatch.score_return_risk(events, cutoff), "risk")
    hours = collect_column(
        dispatch.estimate_transit_hours(events, cutoff), "predicted_hours"
    )
    assert risks and all(0 <= risk <= 1 for risk in risks)
    assert hours and all(0 <= estimate < math.inf for estimate in hours)


def test_rare_token_in_large_vocabulary_affects_all_models(spark):
    common = [
        ([f"word{n}" for n in range(k, 70_000, 20)], k % 2 == 0) for k in range(20)
    ] * 3
    train_df = spark.createDataFrame(
        [*common, (["rare"], True)], "tokens array<string>, y boolean"
    )
    test_df = spark.createDataFrame([([],), (["rare"],)], "tokens array<string>")
    for scored_df, column in (
        (
            linear.with_probability(train_df.selectExpr("*", "y label"), test_df, 0.5),
            "probability",
        ),
        (
            linear.with_estimate(
                train_df.selectExpr("*", "double(y) label"), test_df, 0.5
            ),
            "estimate",
        ),
    ):
        (_, baseline_score), (_, rare_score) = collect_rows(scored_df, "tokens", column)
        assert rare_score > baseline_score
    labeled_df = train_df.selectExpr("*", "string(y) label")
    prediction = linear.with_predicted_class(
        labeled_df, test_df.filter("size(tokens) = 1"), ["false", "true"]
    ).first()
    assert prediction.likeliest == "true" and prediction.probability > 0.55


def test_discriminative_vocabulary_has_no_size_limit(spark):
    words = ["".join(letters) for letters in product(ascii_lowercase[:18], repeat=3)]
    rows = [event(n, raw_message=" ".join(words)) for n in range(5)]
    assert (
        collect_column(
            payload_families.find_discriminative_words(create_events_df(spark, rows)),
            "word",
        )
        == words
    )


def test_forecast_uses_months_of_history(spark):
    hours = [24 * day + (9 if day >= -35 else 15) for day in range(-140, 0)]
    forecast_df = forecast.forecast_week(
        create_events_df(spark, [event(0, n) for n in hours]), timestamp_at(0)
    )
    by_hour = dict(collect_rows(forecast_df, "hour_start", "forecast"))
    assert by_hour[timestamp_at(9)] + by_hour[timestamp_at(15)] == pytest.approx(1)
    assert 35 / 140 < by_hour[timestamp_at(9)] < by_hour[timestamp_at(15)]


def test_forecast_for_busiest_topic_beats_mean_baseline(spark, sample_dir):
    start = forecast.FORECAST_FROM
    events = collect_rows(dataset.events(spark, sample_dir), "topic", "kafka_timestamp")
    recent_counts = Counter(
        topic for topic, ts in events if ts and start - 28 * DAY <= ts < start
    )
    ((busiest, count),) = recent_counts.most_common(1)

    rows = collect_rows(forecast.forecast_topic_volume(spark, sample_dir))
    expected_keys = [
        (topic, start + n * HOUR) for topic in sorted(recent_counts) for n in range(168)
    ]
    assert [row[:2] for row in rows] == expected_keys
    pairs = [
        (actual, predicted) for topic, _, actual, predicted in rows if topic == busiest
    ]
    assert sum(abs(a - p) for a, p in pairs) < 0.7 * sum(
        abs(a - count / 672) for a, _ in pairs
    )


def test_forecast_ignores_outages_outlier_timestamps_and_future_events(spark):
    mornings = [24 * day + 9 for day in range(-28, 0) if day != -7] * 3
    rows = [event(n, hours) for n, hours in enumerate([*mornings, -400_000, *[2] * 50])]
    rows += [
        event(0, -15, topic="new"),
        event(0, -400_000, topic="old"),
        event(0, topic="unborn"),
    ]
    forecast_df = forecast.forecast_week(create_events_df(spark, rows), timestamp_at(0))
    assert forecast_df.count() == 3 * 168
    assert collect_rows(
        forecast_df.filter("forecast > 0"), "topic", "hour_start", "forecast"
    ) == [
        (topic, timestamp_at(24 * day + 9), volume)
        for topic, volume in [("new", 1), ("scans", 3)]
        for day in range(7)
    ]
    assert collect_rows(forecast_df.filter("actual > 0"), "hour_start", "actual") == [
        (timestamp_at(2), 50)
    ]


def test_recovers_synthetic_payload_families_and_templates(spark):
    rng = random.Random(8)

    def make_payload(carrier, status_text):
        message = rng.choice(["Sorted", "On belt 7"])
        item = rng.choice(["Oak desk", "Red lamp"])
        return f"TRAB{rng.randrange(10**6)}|{message}|{carrier}|{item}|{status_text}"

    parsed_fields = {
        "tracking_id": "TRAB1",
        "carrier": "DHL",
        "shipment_status": "Shipped",
    }
    fields = [
        parsed_fields | {"raw_message": make_payload("DHL", "Shipped")}
        for _ in range(200)
    ]
    fields += [
        {"raw_message": make_payload("QUICKBOAT", rng.choice(STATUSES))}
        for _ in range(40)
    ]
    fields += [
        {"raw_message": make_payload(rng.choice(["DHL", "COR"]), "Held")}
        for _ in range(30)
    ]
    fields += [{"raw_message": f"fan speed={rng.randrange(999)}\n"} for _ in range(20)]
    fields += [{"raw_message": text} for text in ["", "📦", "once only"]]
    events = create_events_df(spark, [event(n, **row) for n, row in enumerate(fields)])
    assert collect_rows(
        payload_families.summarize_payload_families(events), "events", "template"
    ) == [
        (3, "<*>"),
        (20, "fan speed=<n><control>"),
        (30, "<id><*><carrier><*>Held"),
        (40, "<id><*>QUICKBOAT<*><status>"),
    ]


def test_each_unparsed_event_belongs_to_one_family(spark, data_dir):
    families = payload_families.cluster_unparsed_payloads(spark, data_dir).toArrow()
    unparsed_df = dataset.events(spark, data_dir).filter(
        "tracking_id || carrier || shipment_status IS NULL"
    )
    assert sum(collect_column(families, "events")) == unparsed_df.count()
    assert sum(collect_column(families, "share")) == pytest.approx(1)
