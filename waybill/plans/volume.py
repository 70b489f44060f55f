"""Topic volume reports: event counts over time, payload sizes and anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    grouping_id,
    length,
    lit,
    sequence,
    sort_array,
    try_divide,
    when,
)

from waybill.functions.columns import first_matching_label
from waybill.functions.times import HOUR, period_number, period_start, utc_day
from waybill.model import PARTITION_KEY
from waybill.sources import dataset
from waybill.sources.table import publish_table
from waybill.workspace import new_scratch_path

BASELINE_DAYS = 7


def get_top_events_by_offset(events: DataFrame, limit: int = 20) -> DataFrame:
    """Return the events with the highest offsets. Offsets are per partition, not a time order."""
    return events.orderBy(desc("kafka_offset"), *PARTITION_KEY).limit(limit)


def build_volume_cube(events: DataFrame) -> DataFrame:
    """Aggregate events, distinct shipments and size by day, carrier and status, with subtotals.

    ``level`` is the grouping id, which distinguishes a subtotal from a null value: it adds 4 if
    the day is rolled up, 2 for the carrier and 1 for the status. Events are pre-aggregated per
    shipment to reduce the number of rows that the cube expands.
    """
    dimensions = ("event_day", "carrier", "shipment_status")
    return (
        events.withColumn("event_day", utc_day("kafka_timestamp"))
        .groupBy(*dimensions, "tracking_id")
        .agg(count("*").alias("events"), F.sum("message_size_bytes").alias("size"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("events").alias("events"),
            count_distinct("tracking_id").alias("shipments"),
            coalesce(F.sum("size"), lit(0)).alias("total_size"),
        )
        .select("level", *dimensions, "events", "shipments", "total_size")
    )


def profile_payload_sizes(events: DataFrame) -> DataFrame:
    """Bucket payload sizes by powers of two, with each bucket's share of its topic's bytes."""
    size = col("message_size_bytes")
    power_of_two = F.pow(lit(2), length(F.bin(size)) - 1).cast("bigint")
    size_floor = when(size >= 1, power_of_two).when(size < 1, 0)
    topic_size = F.sum("total_size").over(Window.partitionBy("topic"))
    return (
        events.groupBy("topic", size_floor.alias("size_floor"))
        .agg(
            count("*").alias("events"),
            F.sum(size).alias("total_size"),
            F.max(size).alias("max_size"),
            count_if(col("tracking_id").isNull()).alias("unparsed"),
        )
        .withColumn("size_share", try_divide("total_size", topic_size))
    )


def hourly_counts(events: DataFrame, timestamp_column: str) -> DataFrame:
    """Count ``events`` per topic and ``hour`` of a timestamp column, in hours since the epoch."""
    return (
        events.filter(col(timestamp_column).isNotNull())
        .groupBy("topic", period_number(timestamp_column, HOUR).alias("hour"))
        .agg(count("*").alias("events"))
    )


def find_volume_anomalies(events: DataFrame, factor: int = 4) -> DataFrame:
    """Find hours whose ingestion volume is over ``factor`` times above or below the baseline.

    The baseline is the median of the same hour on the previous seven days. Add-one smoothing on
    both sides keeps a few events after an empty week from being flagged as a spike. Each hourly
    count is exploded to the same hour of the following days. Any hour still missing has a zero
    count and a zero baseline, so no gap filling is needed, even if bad timestamps span decades.
    """
    counts = hourly_counts(events, "ingested_at")
    evaluation_bounds = counts.groupBy("topic").agg(
        (F.min("hour") + 24 * BASELINE_DAYS).alias("first"), F.max("hour").alias("last")
    )
    days_later = col("days_later")
    prior_counts = sort_array(
        collect_list(when(days_later > 0, col("events"))), asc=False
    )
    actual = col("events") + 1
    expected = col("baseline") + 1
    kind = first_matching_label(
        {"spike": actual > factor * expected, "drop": expected > factor * actual}
    )
    return (
        counts.withColumn("days_later", explode(sequence(lit(0), lit(BASELINE_DAYS))))
        .groupBy("topic", (col("hour") + 24 * days_later).alias("hour"))
        .agg(
            F.max(when(days_later == 0, col("events")).otherwise(0)).alias("events"),
            coalesce(get(prior_counts, BASELINE_DAYS // 2), lit(0)).alias("baseline"),
        )
        .join(evaluation_bounds, "topic")
        .filter(col("hour").between(col("first"), col("last")) & kind.isNotNull())
        .withColumn("hour_start", period_start(col("hour"), HOUR))
        .select("topic", "hour_start", "events", "baseline", kind.alias("kind"))
    )


def latest_events_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 events with the highest offsets, as a quick check that data is loading."""
    return get_top_events_by_offset(dataset.events(spark, data_dir))


def daily_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a pre-aggregated cube over day, carrier and status for dashboards."""
    cube = build_volume_cube(dataset.events(spark, data_dir))
    return publish_table(cube, new_scratch_path(spark, "daily-volume"))


def payload_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of payload sizes per topic to break down storage usage."""
    return profile_payload_sizes(dataset.events(spark, data_dir))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages and spikes: hours with volume over four times below or above baseline."""
    return find_volume_anomalies(dataset.events(spark, data_dir))
