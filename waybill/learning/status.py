"""Predict a status for events whose payload is missing one."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, when

from waybill.learning.linear import category_tokens, with_predicted_class, word_tokens
from waybill.model import RECORD_KEY, STATUSES
from waybill.sources import dataset

TRAIN_BEFORE = datetime(2025, 3, 3, tzinfo=UTC)


def predict_statuses(events: DataFrame, train_before: datetime) -> DataFrame:
    """Train on valid statuses before the cutoff; score all other events that have a tracking id.

    The scan note is the strongest feature, and the stop distinguishes hubs from depots. Items are
    excluded: they repeat on every event of a shipment, so they carry no signal about its progress,
    and they are only extracted when a status was. For the latter reason, a missing stop is not
    used as a feature either.
    """
    status = col("shipment_status")
    stop_tokens = category_tokens(stop="destination_code")
    features_df = events.withColumns(
        {
            "label": when(status.isin(*STATUSES), status),
            "tokens": concat(
                word_tokens("event_message"),
                category_tokens(
                    carrier="carrier", has_note=col("event_message").isNotNull()
                ),
                when(col("destination_code").isNotNull(), stop_tokens).otherwise(
                    array()
                ),
            ),
        }
    )
    is_train = col("label").isNotNull() & (col("kafka_timestamp") < lit(train_before))
    inference_df = features_df.filter(
        ~is_train.eqNullSafe(True) & col("tracking_id").isNotNull()
    )
    return with_predicted_class(
        features_df.filter(is_train), inference_df, STATUSES
    ).select(
        *RECORD_KEY,
        col("label").alias("known_status"),
        col("likeliest").alias("predicted_status"),
        col("probability").alias("confidence"),
    )


def predict_missing_status(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict event statuses from their other fields, alongside the known status for comparison."""
    return predict_statuses(dataset.events(spark, data_dir), train_before)
