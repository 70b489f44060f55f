"""Seasonal forecast of each topic's traffic, for pipeline capacity planning."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    lit,
    percentile,
    pmod,
    sequence,
    try_divide,
    when,
)

from waybill.functions.times import HOUR, period_number, period_start
from waybill.plans.volume import hourly_counts
from waybill.sources import dataset
from waybill.workspace import materialize

FORECAST_FROM = datetime(2025, 3, 10, tzinfo=UTC)

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7

# Scale factor for the weighted median, which requires integer weights.
_FULL_WEIGHT = 1e15


def forecast_week(
    events: DataFrame, start: datetime, half_life_days: float = 56
) -> DataFrame:
    """Return the forecast and actual count per topic for each of the 168 hours from ``start``.

    The forecast is the weekday's typical volume times the hour's typical share of a day. Typical
    volume is a median, so a single outage or spike does not carry into the forecast. The full
    history is used, with weights that decay exponentially and halve every ``half_life_days``.
    The decay also suppresses outlier days that clock errors place far in the past.
    """
    start_hour = period_number(lit(start), HOUR)
    counts = hourly_counts(events, "kafka_timestamp").withColumn(
        "hour", col("hour") - start_hour
    )
    day, hour = col("day"), col("hour")
    weight = when(day < 0, F.pow(lit(2), day / half_life_days))
    # From here on there is at most one row per topic and calendar hour, regardless of volume.
    dense_counts = _fill_missing_hours(materialize(counts))

    topic_window = Window.partitionBy("topic")
    day_window = Window.partitionBy("topic", "day")
    weekday_window = Window.partitionBy("topic", pmod(day, lit(DAYS_PER_WEEK)))
    hour_of_day_window = Window.partitionBy("topic", pmod(hour, lit(HOURS_PER_DAY)))

    median = percentile("day_total", 0.5, (weight * _FULL_WEIGHT).cast("long"))
    day_volume = coalesce(median.over(weekday_window), median.over(topic_window))
    weighted_events = F.sum(weight * col("events"))
    hour_share = try_divide(
        weighted_events.over(hour_of_day_window), col("topic_total")
    )
    return (
        dense_counts.withColumn("topic_total", weighted_events.over(topic_window))
        .withColumn("day_total", F.sum("events").over(day_window))
        .withColumn("forecast", coalesce(F.round(day_volume * hour_share, 6), lit(0.0)))
        .filter(day >= 0)
        .select(
            "topic",
            period_start(hour + start_hour, HOUR).alias("hour_start"),
            col("events").alias("actual"),
            "forecast",
        )
    )


def _fill_missing_hours(counts: DataFrame) -> DataFrame:
    """Zero-fill the hourly counts over the forecast week and each topic's active days.

    A topic is active for a week after each day with a record, and during the week before hour 0
    if it existed by then. Longer gaps are excluded because they do not reflect typical volume.
    """
    day = col("day")
    active = counts.select("topic", floor(col("hour") / HOURS_PER_DAY).alias("day"))
    following_week = sequence(day, day + DAYS_PER_WEEK - 1)
    days_around_start = sequence(
        greatest(day, lit(-DAYS_PER_WEEK)), lit(DAYS_PER_WEEK - 1)
    )
    hours_of_day = sequence(day * HOURS_PER_DAY, (day + 1) * HOURS_PER_DAY - 1)
    return (
        active.filter(day < 0)
        .select(
            "topic", explode(concat(following_week, days_around_start)).alias("day")
        )
        .distinct()
        .withColumn("hour", explode(hours_of_day))
        .join(counts, ["topic", "hour"], "left")
        .fillna({"events": 0})
    )


def forecast_topic_volume(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_FROM
) -> DataFrame:
    """Forecast hourly record counts for the coming week, alongside the actual counts."""
    return forecast_week(dataset.events(spark, data_dir), start)
