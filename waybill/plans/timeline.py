"""Shipment timelines: the events of each shipment, ordered by send time.

Unreadable labels share one placeholder tracking id, so the data can be heavily skewed towards a
single key. Timelines are therefore only reduced with map-side aggregation or processed in
slices; they are never collected into a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, when

from waybill.functions.columns import all_not_null
from waybill.model import EVENT_ORDER, SHIPPED
from waybill.operators.ordered import Measure, running_max, with_running_aggregates


def build_timeline(events: DataFrame, *required_columns: str) -> DataFrame:
    """Filter to events whose tracking id, send time and ``required_columns`` are non-null."""
    return events.filter(
        all_not_null(["tracking_id", "kafka_timestamp", *required_columns])
    )


def with_prior_event_aggregates(
    events: DataFrame, *steps: Mapping[str, Measure]
) -> DataFrame:
    """Add running aggregates over the preceding events of the same shipment to a timeline."""
    return with_running_aggregates(events, ["tracking_id"], EVENT_ORDER, *steps)


def first_non_null(name: str) -> Column:
    """Return an aggregate for the column's first non-null value in event order."""
    return min_by(name, _event_order_if_not_null(name)).alias(name)


def last_known(name: str) -> Column:
    """Return an aggregate for the column's last non-null value in event order."""
    return max_by(name, _event_order_if_not_null(name)).alias(name)


def build_journeys(
    events: DataFrame, end_statuses: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row per dispatched shipment, with its start and end events as structs.

    ``start`` is the first Shipped event. ``end`` is the first later event whose status is in
    ``end_statuses``, or null. Both contain the send time, the record key and the given fields.
    """
    is_dispatch = col("shipment_status") == SHIPPED
    event = struct(*EVENT_ORDER, *fields)
    milestones = build_timeline(events).filter(
        col("shipment_status").isin(SHIPPED, *end_statuses)
    )
    return (
        with_prior_event_aggregates(
            milestones, {"dispatched": running_max(is_dispatch)}
        )
        .filter(is_dispatch | col("dispatched"))
        .groupBy("tracking_id")
        .agg(
            F.min(when(is_dispatch, event)).alias("start"),
            F.min(when(~is_dispatch, event)).alias("end"),
        )
    )


def _event_order_if_not_null(name: str) -> Column:
    return when(col(name).isNotNull(), struct(*EVENT_ORDER))
