"""Match each shipment's dispatch to its delivery, regardless of arrival order.

A stream-stream join would pair every dispatch of a shipment with every delivery, and could not
retract a match when an earlier dispatch arrives late. Instead, a small state table stores only the
match candidates for each shipment: the earliest dispatch, the first delivery at or after it, and
any earlier deliveries, which are retained in case an earlier dispatch arrives. Each micro-batch
appends its candidates and upserts matches only for the shipments it contains.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.times import DAY, HOUR, elapsed, add_duration
from waybill.model import DELIVERED, EVENT_ORDER, SHIPPED
from waybill.operators.groups import with_group_totals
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


def match_deliveries(
    records: DataFrame,
    output: str,
    checkpoint: str,
    mode: str = CONTINUOUS,
    longest_transit: timedelta = 14 * DAY,
) -> StreamingQuery:
    """Maintain one row per dispatched shipment, with its delivery if within ``longest_transit``."""
    spark = records.sparkSession
    candidates_table = shipment_table(spark, f"{output}/candidates")
    matches_table = shipment_table(spark, f"{output}/matches")

    status = col("shipment_status")
    scans = (
        parse_status_events(records, ["carrier"])
        .filter(status.isin(SHIPPED, DELIVERED))
        .select(
            "tracking_id",
            when(status == SHIPPED, struct(*EVENT_ORDER, "carrier")).alias("dispatch"),
            when(status == DELIVERED, col("kafka_timestamp")).alias("delivered_at"),
        )
    )

    def process_batch(batch: DataFrame) -> None:
        with cached(batch.distinct()) as new_scans:
            candidates_table.append(still_decisive(new_scans), still_decisive)
            candidates = still_decisive(read_shipment_rows(candidates_table, new_scans))
            upsert_shipments(matches_table, _build_matches(candidates, longest_transit))

    return start_foreach_batch(scans, process_batch, checkpoint, mode)


def read_matches(spark: SparkSession, output: str) -> DataFrame:
    """Read the current matches written by :func:`match_deliveries`."""
    return last_revisions(shipment_table(spark, f"{output}/matches").read()).drop(
        "revision"
    )


def still_decisive(scans: DataFrame) -> DataFrame:
    """Reduce scans to the candidates that can still affect each shipment's match.

    Returns one row for the earliest dispatch and its next delivery, plus one row for each delivery
    that has no preceding dispatch yet.
    """
    with_first_dispatch = with_group_totals(
        scans, ["tracking_id"], ["dispatch", "delivered_at"], first=(F.min, "dispatch")
    )
    delivered_at = col("delivered_at")
    is_unmatched = col("first").isNull() | (delivered_at < col("first.kafka_timestamp"))
    return (
        with_first_dispatch.withColumn("waiting", when(is_unmatched, delivered_at))
        .withColumn("dispatch", when(col("waiting").isNull(), col("first")))
        .groupBy("tracking_id", "dispatch", "waiting")
        .agg(F.min(delivered_at).alias("delivered_at"))
        .drop("waiting")
    )


def _build_matches(candidates: DataFrame, longest_transit: timedelta) -> DataFrame:
    shipped_at = col("dispatch.kafka_timestamp")
    delivered_at = col("delivered_at")
    matched_delivered_at = when(
        delivered_at <= add_duration(shipped_at, longest_transit), delivered_at
    )
    return candidates.filter(col("dispatch").isNotNull()).select(
        "tracking_id",
        "dispatch.carrier",
        shipped_at.alias("shipped_at"),
        matched_delivered_at.alias("delivered_at"),
        elapsed(shipped_at, matched_delivered_at, HOUR).alias("transit_hours"),
    )


def stream_shipped_delivered_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the broker records and return each dispatch with its delivery and transit time."""
    return read_matches(
        spark, replay(match_deliveries, dataset.records(spark, data_dir))
    )
