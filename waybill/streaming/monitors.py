"""Windowed streaming aggregations for monitoring.

The aggregations run in update mode and upsert their running totals into a keyed table, so open
windows are visible, late records update past windows, and replaying a batch is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.columns import all_not_null
from waybill.functions.extraction import parse_records
from waybill.functions.times import WEEK, period_number
from waybill.model import REQUIRED_FIELDS, EVENT_ORDER
from waybill.sources import dataset
from waybill.sources.table import VersionedTable
from waybill.streaming.redeliveries import drop_redeliveries
from waybill.streaming.runner import CONTINUOUS, replay, start_foreach_batch


def count_statuses_hourly(
    records: DataFrame,
    output: str,
    checkpoint: str,
    mode: str = CONTINUOUS,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain a table of event counts by UTC hour of event time, carrier and status."""
    parsed = parse_records(
        records.filter(col("message_value").isNotNull()), REQUIRED_FIELDS
    )
    key = ("hour_start", "carrier", "shipment_status")
    counts = (
        drop_redeliveries(parsed.select(*EVENT_ORDER, *REQUIRED_FIELDS))
        .withColumn("hour_start", window("kafka_timestamp", "1 hour").start)
        .groupBy(*key)
        .agg(count("*").alias("events"), count("tracking_id").alias("tracked_events"))
    )
    table = _weekly_table(records.sparkSession, output, key, "hour_start")
    return start_foreach_batch(counts, table.upsert, checkpoint, mode, state_partitions)


def watch_parse_failures(
    records: DataFrame,
    output: str,
    checkpoint: str,
    mode: str = CONTINUOUS,
    alert_records: int = 20,
    alert_rate: float = 0.25,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Track each topic's parse failure rate over six-hour windows that slide hourly.

    A window triggers an alert when it has at least ``alert_records`` records and the fraction
    missing a tracking ID, carrier or status exceeds ``alert_rate``.
    """
    parsed = parse_records(records, REQUIRED_FIELDS).select(
        *EVENT_ORDER, all_not_null(REQUIRED_FIELDS).alias("usable")
    )
    key = ("topic", "window_start")
    failure_rate = col("failed") / col("records")
    window_stats = (
        drop_redeliveries(parsed)
        .withColumn(
            "window_start", window("kafka_timestamp", "6 hours", "1 hour").start
        )
        .groupBy(*key)
        .agg(count("*").alias("records"), count_if(~col("usable")).alias("failed"))
        .withColumn("failure_rate", failure_rate)
        .withColumn(
            "alert", (col("records") >= alert_records) & (failure_rate > alert_rate)
        )
    )
    table = _weekly_table(records.sparkSession, output, key, "window_start")
    return start_foreach_batch(
        window_stats, table.upsert, checkpoint, mode, state_partitions
    )


def _weekly_table(
    spark: SparkSession, path: str, key: Sequence[str], time_col: str
) -> VersionedTable:
    return VersionedTable(spark, path, key, {time_col: period_number(time_col, WEEK)})


def stream_hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the broker records and return the hourly counts by carrier and status."""
    output = replay(count_statuses_hourly, dataset.records(spark, data_dir))
    return VersionedTable(spark, output).read()


def stream_parse_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the broker records and return the sliding-window failure rates and alert flags."""
    output = replay(watch_parse_failures, dataset.records(spark, data_dir))
    return VersionedTable(spark, output).read()
