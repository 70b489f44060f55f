"""Graph analysis of events: cross-referenced shipments and routes between stops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, regexp_extract_all

from waybill.functions.times import SECOND, micros_between, floor_to_units
from waybill.model import TRACKING_ID_PATTERN
from waybill.operators.graphs import (
    symmetrize_edges,
    connected_components,
    shortest_paths,
    to_undirected_edges,
)
from waybill.operators.groups import with_group_totals
from waybill.operators.ordered import exact_percentiles, latest
from waybill.plans.timeline import build_timeline, with_prior_event_aggregates
from waybill.sources import dataset
from waybill.workspace import materialize


def group_linked_shipments(events: DataFrame) -> DataFrame:
    """Group tracking ids that reference or are referenced by another into connected components."""
    mentioned_id = explode(
        regexp_extract_all("event_message", lit(TRACKING_ID_PATTERN), 0)
    )
    mentions = events.select("tracking_id", mentioned_id.alias("named"))
    edges = materialize(to_undirected_edges(mentions, "tracking_id", "named"))

    degrees = (
        symmetrize_edges(edges).groupBy("node").agg(count("*").alias("neighbours"))
    )
    components = with_group_totals(
        connected_components(edges), ["component"], ["node"], group_size=(F.sum, lit(1))
    )
    return components.join(degrees, "node").select(
        col("node").alias("tracking_id"),
        col("component").alias("group_id"),
        "group_size",
        "neighbours",
    )


def build_stop_edges(events: DataFrame, min_shipments: int = 3) -> DataFrame:
    """Build stop-to-stop edges with at least ``min_shipments``, using median seconds as ``cost``.

    Only each shipment's fastest leg per edge counts, so a placeholder id cannot skew the median.
    """
    legs = with_prior_event_aggregates(
        build_timeline(events, "destination_code"),
        {"origin": latest("destination_code"), "left_at": latest("kafka_timestamp")},
    ).filter(col("origin") != col("destination_code"))
    fastest_legs = legs.groupBy(
        "origin", col("destination_code").alias("target"), "tracking_id"
    ).agg(
        F.min(
            floor_to_units(micros_between("left_at", "kafka_timestamp"), SECOND)
        ).alias("seconds")
    )
    medians = exact_percentiles(
        materialize(fastest_legs),
        ["origin", "target"],
        "seconds",
        ["tracking_id"],
        {"cost": 50},
    )
    return medians.filter(col("size") >= min_shipments).select(
        "origin", "target", "cost"
    )


def find_fastest_routes(events: DataFrame) -> DataFrame:
    """Find shortest paths between all connected stops, weighted by median travel time."""
    return shortest_paths(build_stop_edges(events)).withColumnsRenamed(
        {
            "origin": "from_code",
            "target": "to_code",
            "cost": "travel_seconds",
            "hops": "legs",
        }
    )


def linked_shipment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shipments linked directly or transitively by tracking ids in their event messages."""
    return group_linked_shipments(dataset.events(spark, data_dir))


def fastest_routes_between_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a travel-time table between all stops from the median times of observed legs."""
    return find_fastest_routes(dataset.events(spark, data_dir))
