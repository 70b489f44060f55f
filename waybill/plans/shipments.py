"""Shipment-level reports: current state, status history, stalls and sequence anomalies."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    max_by,
    min_by,
    when,
)

from waybill.functions.columns import all_matching_labels
from waybill.functions.times import HOUR, elapsed, add_duration
from waybill.model import (
    DELIVERED,
    EN_ROUTE,
    TERMINAL_STATUSES,
    EVENT_ORDER,
    RECORD_KEY,
    RETURNED,
    SHIPPED,
    IN_TRANSIT_STATUSES,
)
from waybill.operators.ordered import running_max, latest, with_slices
from waybill.plans.timeline import (
    last_known,
    build_timeline,
    with_prior_event_aggregates,
)
from waybill.sources import dataset
from waybill.sources.table import publish_table
from waybill.workspace import materialize, new_scratch_path

_SLICE_KEY = ["tracking_id", "_slice"]


def get_current_state(events: DataFrame) -> DataFrame:
    """Return one row per shipment with the latest non-null value of each field."""
    event_time = col("kafka_timestamp")
    return (
        build_timeline(events)
        .groupBy("tracking_id")
        .agg(
            last_known("shipment_status"),
            F.max(when(col("shipment_status").isNotNull(), event_time)).alias(
                "status_at"
            ),
            *map(
                last_known,
                ("carrier", "destination_code", "item_list", "event_message"),
            ),
            F.min(event_time).alias("first_seen"),
            F.max(event_time).alias("last_seen"),
            count("*").alias("events"),
        )
    )


def find_stalled_shipments(
    events: DataFrame, max_idle_time: timedelta = 72 * HOUR
) -> DataFrame:
    """Find in-transit shipments with no events for over ``max_idle_time`` at the latest ingest."""
    return (
        get_current_state(events)
        .filter(col("shipment_status").isin(*IN_TRANSIT_STATUSES))
        .withColumn("as_of", events.agg(F.max("ingested_at")).scalar())
        .filter(add_duration("last_seen", max_idle_time) < col("as_of"))
        .select(
            "tracking_id",
            "shipment_status",
            "carrier",
            "destination_code",
            "last_seen",
            elapsed("last_seen", "as_of", HOUR).alias("silent_hours"),
        )
    )


def build_status_periods(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of a shipment's consecutive equal statuses.

    Each run is valid until the next one starts. A single shuffle reduces the events to runs; only
    the few shipments large enough to be split into slices need their runs merged afterwards.
    """
    sliced = with_slices(
        build_timeline(events, "shipment_status"), ["tracking_id"], EVENT_ORDER
    )
    slice_window = Window.partitionBy(*_SLICE_KEY)
    ordered_window = slice_window.orderBy(*EVENT_ORDER)
    is_run_start = ~col("shipment_status").eqNullSafe(
        lag("shipment_status").over(ordered_window)
    )
    runs = materialize(
        sliced.withColumn("opens", is_run_start)
        .withColumn("version", count_if("opens").over(ordered_window))
        .groupBy(*_SLICE_KEY, "version", "shipment_status")
        .agg(F.min("kafka_timestamp").alias("valid_from"), count("*").alias("events"))
        .withColumn(
            "valid_to", lead("valid_from").over(slice_window.orderBy("version"))
        )
    )
    unsliced_runs = runs.filter(col("_slice") == 0).drop("_slice")
    return unsliced_runs.unionByName(
        _merge_runs_across_slices(runs.filter(col("_slice") > 0))
    ).select(
        "tracking_id",
        "version",
        "shipment_status",
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        "events",
    )


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    """Renumber runs across slices and merge those that span a slice boundary."""
    shipment_window = Window.partitionBy("tracking_id").orderBy("_slice")
    continues_prev_run = (
        col("first").eqNullSafe(lag("last").over(shipment_window)).cast("int")
    )
    slices = (
        runs.groupBy(*_SLICE_KEY)
        .agg(
            min_by("shipment_status", "version").alias("first"),
            max_by("shipment_status", "version").alias("last"),
            F.min("valid_from").alias("start"),
            count("*").alias("runs"),
        )
        .withColumn("new_runs", col("runs") - continues_prev_run)
        .select(
            *_SLICE_KEY,
            (F.sum("new_runs").over(shipment_window) - col("runs")).alias("shift"),
            lead("start").over(shipment_window).alias("end"),
        )
    )
    # Safe to broadcast: the number of slices is bounded regardless of table size.
    return (
        runs.join(broadcast(slices), _SLICE_KEY)
        .withColumn("version", col("version") + col("shift"))
        .groupBy("tracking_id", "version", "shipment_status")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("events").alias("events"),
            max_by(coalesce("valid_to", "end"), "_slice").alias("valid_to"),
        )
    )


def find_sequence_anomalies(events: DataFrame) -> DataFrame:
    """Check each event against its shipment's earlier events and return one row per anomaly."""
    status = col("shipment_status")
    history = with_prior_event_aggregates(
        build_timeline(events),
        {
            "was_shipped": running_max(status == SHIPPED),
            "was_en_route": running_max(status == EN_ROUTE),
            "was_delivered": running_max(status == DELIVERED),
            "was_returned": running_max(status == RETURNED),
            "carrier_before": latest("carrier"),
        },
    )
    anomalies = all_matching_labels(
        {
            "after_end": (col("was_delivered") & (status != DELIVERED))
            | (col("was_returned") & (status != RETURNED)),
            "end_without_start": status.isin(*TERMINAL_STATUSES)
            & ~col("was_shipped").eqNullSafe(True),
            "step_back": (status == SHIPPED) & col("was_en_route"),
            "carrier_change": col("carrier") != col("carrier_before"),
        }
    )
    return history.select(
        *RECORD_KEY, explode(anomalies).alias("anomaly"), "tracking_id"
    )


def shipment_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current state of each shipment, one row per shipment."""
    shipments = get_current_state(dataset.events(spark, data_dir))
    return publish_table(shipments, new_scratch_path(spark, "shipments"))


def shipment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the validity period of each shipment status for point-in-time joins."""
    periods = build_status_periods(dataset.events(spark, data_dir))
    return publish_table(periods, new_scratch_path(spark, "status-history"))


def stalled_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List in-transit shipments that have had no events for over 72 hours and need follow-up."""
    return find_stalled_shipments(dataset.events(spark, data_dir))


def shipment_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events that are inconsistent with their shipment's earlier events."""
    return find_sequence_anomalies(dataset.events(spark, data_dir))
