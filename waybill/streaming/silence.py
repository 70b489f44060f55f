"""Raise inactivity alerts for in-transit shipments and correct them as late events arrive.

Event time is bucketed into periods the length of the inactivity timeout (``patience``). A longer
gap cannot fit within one period, so only the first and last event per shipment and period are
stored. State is a few rows per shipment, bounded by elapsed time rather than event count. Merging
uses only min and max, so it is idempotent under redeliveries and replayed batches. Each micro-batch
updates alerts for the shipments it contains and for those that time out as it advances event time.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lead,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.times import HOUR, to_micros, period_number, add_duration
from waybill.model import EVENT_ORDER, IN_TRANSIT_STATUSES
from waybill.sources import dataset
from waybill.streaming.runner import CONTINUOUS, replay, start_foreach_batch
from waybill.streaming.shipment_state import (
    last_revisions,
    upsert_shipments,
    read_shipment_rows,
    shipment_table,
    parse_status_events,
)
from waybill.workspace import cached


def alert_on_silence(
    records: DataFrame,
    output: str,
    checkpoint: str,
    mode: str = CONTINUOUS,
    patience: timedelta = 48 * HOUR,
) -> StreamingQuery:
    """Maintain one alert per gap longer than ``patience`` in an in-transit shipment's status events.

    The job's clock is the maximum event time across all records seen so far. An alert is closed by
    setting ``resumed_at`` on the shipment's next event, and retracted if a late event fills the gap.
    """
    spark = records.sparkSession
    periods_table = shipment_table(spark, f"{output}/periods", period=col("period"))
    alerts_table = shipment_table(spark, f"{output}/alerts")

    def get_cutoff(clock: int | None) -> Column:
        return add_duration(timestamp_micros(lit(clock)), -patience)

    def find_newly_overdue(prev_clock: int, clock: int) -> DataFrame:
        first, last = (
            micros // to_micros(patience) - 1 for micros in (prev_clock, clock)
        )
        candidates = periods_table.read(
            near=spark.range(first, last + 1, numPartitions=1).toDF("period")
        )
        last_event_at = col("last.kafka_timestamp")
        return candidates.filter(
            last_event_at.between(get_cutoff(prev_clock), get_cutoff(clock))
        )

    def process_batch(batch: DataFrame) -> None:
        prev_clock = alerts_table.progress().get("clock")
        max_event_time = F.max(unix_micros("kafka_timestamp"))
        (clock,) = batch.agg(greatest(max_event_time, lit(prev_clock))).first()

        with cached(
            _merge_periods(_to_periods(parse_status_events(batch), patience))
        ) as batch_periods:
            periods_table.append(batch_periods, _merge_periods)
            affected_ids = batch_periods.select("tracking_id")
            if prev_clock is not None and clock > prev_clock:
                affected_ids = affected_ids.union(
                    find_newly_overdue(prev_clock, clock).select("tracking_id")
                )
            with cached(affected_ids.distinct()) as shipments:
                shipment_periods = _merge_periods(
                    read_shipment_rows(periods_table, shipments)
                )
                alerts = _build_silence_alerts(
                    shipment_periods, patience, get_cutoff(clock)
                )
                upsert_shipments(alerts_table, alerts, clock=clock)

    return start_foreach_batch(records, process_batch, checkpoint, mode)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current output of :func:`alert_on_silence`, with one row per alert."""
    current = last_revisions(shipment_table(spark, f"{output}/alerts").read())
    return current.select("tracking_id", inline("alerts"))


def _to_periods(events: DataFrame, patience: timedelta) -> DataFrame:
    return events.select(
        "tracking_id",
        period_number("kafka_timestamp", patience).alias("period"),
        col("kafka_timestamp").alias("first_at"),
        struct(*EVENT_ORDER, "shipment_status").alias("last"),
    )


def _merge_periods(periods: DataFrame) -> DataFrame:
    return periods.groupBy("tracking_id", "period").agg(
        F.min("first_at").alias("first_at"), F.max("last").alias("last")
    )


def _build_silence_alerts(
    periods: DataFrame, patience: timedelta, cutoff: Column
) -> DataFrame:
    """Return one row per shipment with an ``alerts`` array, which is empty if it has no alerts."""
    next_event_at = lead("first_at").over(
        Window.partitionBy("tracking_id").orderBy("period")
    )
    gaps = periods.select(
        "tracking_id",
        col("last.kafka_timestamp").alias("silent_since"),
        "last.shipment_status",
        add_duration("last.kafka_timestamp", patience).alias("due_at"),
        next_event_at.alias("resumed_at"),
    )
    exceeds_timeout = coalesce(
        col("resumed_at") > col("due_at"), col("silent_since") < cutoff
    )
    is_alert = col("shipment_status").isin(*IN_TRANSIT_STATUSES) & exceeds_timeout
    alert = when(is_alert, struct(*gaps.columns[1:]))
    return gaps.groupBy("tracking_id").agg(collect_list(alert).alias("alerts"))


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the broker records and return the open and closed 48-hour inactivity alerts."""
    return read_alerts(
        spark, replay(alert_on_silence, dataset.records(spark, data_dir))
    )
