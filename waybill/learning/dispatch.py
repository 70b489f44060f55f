"""Predict a shipment's outcome at dispatch, using only its first Shipped event.

Both models train on shipments that ended before a cutoff and score those that start at or after
it, so the actual outcomes returned with the predictions never leak into training.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    regexp_extract,
    upper,
)

from waybill.functions.times import HOUR, elapsed, utc_day, utc_hour_of_day
from waybill.learning.linear import (
    category_tokens,
    with_estimate,
    with_probability,
    word_tokens,
)
from waybill.model import DELIVERED, TERMINAL_STATUSES, RETURNED
from waybill.plans.timeline import build_journeys
from waybill.sources import dataset
from waybill.workspace import materialize

TRAIN_BEFORE = datetime(2025, 2, 24, tzinfo=UTC)

# Longer transit times are treated as clock errors and excluded from training.
MAX_TRANSIT_HOURS = 60 * 24


def score_return_risk(events: DataFrame, train_before: datetime) -> DataFrame:
    """Predict return probability from topic, carrier, sender, items, depot and weekday."""
    tokens = concat(
        category_tokens(
            topic="topic",
            carrier="carrier",
            depot="destination_code",
            weekday=F.weekday(utc_day("shipped_at")),
            sender=_extract_sender(),
        ),
        word_tokens("item_list"),
    )
    shipments = _build_shipment_features(events, TERMINAL_STATUSES).withColumns(
        {"tokens": tokens, "label": col("end_status") == RETURNED}
    )
    train_df, test_df = _train_test_split(shipments, train_before)
    return with_probability(train_df, test_df, prior_spread=0.4).select(
        "tracking_id",
        "shipped_at",
        col("label").alias("was_returned"),
        col("probability").alias("risk"),
    )


def estimate_transit_hours(events: DataFrame, train_before: datetime) -> DataFrame:
    """Predict the hours until delivery from carrier, topic, depot, sender and time of week.

    The target is log-transformed. This makes effects such as a slow carrier and a remote depot
    multiplicative, and yields a typical transit time that is robust to outliers.
    """
    weekday = F.weekday(utc_day("shipped_at"))
    shift = floor(utc_hour_of_day("shipped_at") / 4)
    tokens = category_tokens(
        topic="topic",
        carrier="carrier",
        depot="destination_code",
        sender=_extract_sender(),
        weekday=weekday,
        shift=shift,
        shift_of_week=array(weekday, shift),
        carrier_on_weekday=concat_ws("/", "carrier", weekday),
    )
    shipments = (
        _build_shipment_features(events, [DELIVERED])
        .withColumn("actual_hours", elapsed("shipped_at", "ended_at", HOUR))
        .withColumns({"tokens": tokens, "label": log1p("actual_hours")})
    )
    train_df, test_df = _train_test_split(shipments, train_before)
    valid_train_df = train_df.filter(col("actual_hours") <= MAX_TRANSIT_HOURS)
    return with_estimate(valid_train_df, test_df, prior_spread=0.5).select(
        "tracking_id",
        "shipped_at",
        "actual_hours",
        greatest(expm1("estimate"), lit(0.0)).alias("predicted_hours"),
    )


def _extract_sender() -> Column:
    return upper(regexp_extract("tracking_id", "^[A-Za-z]*", 0))


def _build_shipment_features(
    events: DataFrame, end_statuses: Sequence[str]
) -> DataFrame:
    dispatch_columns = ("carrier", "item_list", "destination_code")
    return materialize(
        build_journeys(
            events, end_statuses, [*dispatch_columns, "shipment_status"]
        ).select(
            "tracking_id",
            *(f"start.{name}" for name in ("topic", *dispatch_columns)),
            col("start.kafka_timestamp").alias("shipped_at"),
            col("end.kafka_timestamp").alias("ended_at"),
            col("end.shipment_status").alias("end_status"),
        )
    )


def _train_test_split(
    shipments: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    return (
        shipments.filter(col("ended_at") < lit(cutoff)),
        shipments.filter(col("shipped_at") >= lit(cutoff)),
    )


def predict_return_risk(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict each new shipment's return probability, alongside the actual outcome."""
    return score_return_risk(dataset.events(spark, data_dir), train_before)


def predict_transit_hours(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict each new shipment's transit time, alongside the actual transit time."""
    return estimate_transit_hours(dataset.events(spark, data_dir), train_before)
