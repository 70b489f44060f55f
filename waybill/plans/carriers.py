"""Carrier performance metrics: shipment outcomes, transit times, backlog and top destinations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    try_divide,
    when,
)

from waybill.functions.times import HOUR, elapsed, utc_day, utc_week
from waybill.model import DELIVERED, TERMINAL_STATUSES, RETURNED
from waybill.operators.groups import join_null_safe, top_per_group
from waybill.operators.ordered import exact_percentiles, latest
from waybill.plans.timeline import (
    first_non_null,
    build_journeys,
    last_known,
    build_timeline,
    with_prior_event_aggregates,
)
from waybill.sources import dataset
from waybill.workspace import materialize


def compute_status_transitions(events: DataFrame) -> DataFrame:
    """Compute status transition counts and durations, attributed to the later event's carrier."""
    transitions = with_prior_event_aggregates(
        build_timeline(events, "shipment_status"),
        {
            "from_status": latest("shipment_status"),
            "left_at": latest("kafka_timestamp"),
        },
    ).filter(col("from_status").isNotNull())
    hours = elapsed("left_at", "kafka_timestamp", HOUR)
    # The window runs after aggregation, so each partition has one row per target status.
    from_status_window = Window.partitionBy("carrier", "from_status")
    return transitions.groupBy(
        "carrier", "from_status", col("shipment_status").alias("to_status")
    ).agg(
        count("*").alias("moves"),
        (count("*") / F.sum(count("*")).over(from_status_window)).alias("share"),
        avg(hours).alias("mean_hours"),
        F.max(hours).alias("max_hours"),
    )


def build_scorecard(events: DataFrame) -> DataFrame:
    """Summarize current shipment outcomes by first carrier and week of the first event."""
    shipments = (
        build_timeline(events)
        .groupBy("tracking_id")
        .agg(
            first_non_null("carrier"),
            last_known("shipment_status"),
            utc_week(F.min("kafka_timestamp")).alias("week_start"),
            (F.min("carrier") != F.max("carrier")).alias("changed_hands"),
        )
    )
    delivered_count = count_if(col("shipment_status") == DELIVERED)
    returned_count = count_if(col("shipment_status") == RETURNED)
    return shipments.groupBy("carrier", "week_start").agg(
        count("*").alias("shipments"),
        delivered_count.alias("delivered"),
        returned_count.alias("returned"),
        (count("*") - delivered_count - returned_count).alias("still_open"),
        count_if("changed_hands").alias("handed_over"),
        try_divide(returned_count, delivered_count + returned_count).alias(
            "return_rate"
        ),
    )


def compute_transit_times(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of transit hours by delivering carrier and destination."""
    group_keys = ("carrier", "destination_code")
    transit_times = (
        build_journeys(events, [DELIVERED], group_keys)
        .filter(col("end").isNotNull())
        .select(
            "end.carrier",
            "end.destination_code",
            "tracking_id",
            elapsed("start.kafka_timestamp", "end.kafka_timestamp", HOUR).alias(
                "hours"
            ),
        )
    )
    return exact_percentiles(
        materialize(transit_times),
        group_keys,
        "hours",
        ["tracking_id"],
        {"p50_hours": 50, "p90_hours": 90},
    ).withColumnsRenamed({"size": "shipments", "mean": "mean_hours"})


def compute_daily_backlog(events: DataFrame) -> DataFrame:
    """Count opened, closed and still-open shipments by first carrier and day."""
    ended_at = when(
        col("shipment_status").isin(*TERMINAL_STATUSES), col("kafka_timestamp")
    )
    changes = (
        build_timeline(events)
        .groupBy("tracking_id")
        .agg(
            first_non_null("carrier"),
            utc_day(F.min("kafka_timestamp")).alias("opened"),
            utc_day(F.min(ended_at)).alias("closed"),
        )
        .unpivot("carrier", ["opened", "closed"], "change", "event_day")
        .filter(col("event_day").isNotNull())
    )
    # The window runs after aggregation, so each partition has one row per day.
    cumulative_window = Window.partitionBy("carrier").orderBy("event_day")
    return (
        changes.groupBy("carrier", "event_day")
        .agg(
            *(
                count_if(col("change") == name).alias(name)
                for name in ("opened", "closed")
            )
        )
        .withColumn(
            "open_at_end", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
    )


def get_top_destinations(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each carrier's top delivery destinations per week, ranked by distinct shipments."""
    group_keys = ("carrier", "week_start")
    destinations = (
        build_timeline(events, "carrier", "destination_code")
        .filter(col("shipment_status") == DELIVERED)
        .groupBy(
            "carrier",
            utc_week("kafka_timestamp").alias("week_start"),
            "destination_code",
        )
        .agg(count_distinct("tracking_id").alias("shipments"))
    )
    totals = destinations.groupBy(*group_keys).agg(F.sum("shipments").alias("total"))
    sort_order = [desc("shipments"), "destination_code"]
    top_destinations = top_per_group(
        destinations, group_keys, sort_order, top_n, "place"
    )
    share = col("shipments") / col("total")
    return join_null_safe(top_destinations, totals, group_keys, "inner").select(
        *group_keys, "place", "destination_code", "shipments", share.alias("share")
    )


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's status transitions and their durations in hours."""
    return compute_status_transitions(dataset.events(spark, data_dir))


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipment outcomes by weekly cohort to compare carriers."""
    return build_scorecard(dataset.events(spark, data_dir))


def transit_time_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean, median and 90th percentile of transit time per carrier and destination."""
    return compute_transit_times(dataset.events(spark, data_dir))


def open_shipments_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's daily opened and closed shipments to detect a growing backlog."""
    return compute_daily_backlog(dataset.events(spark, data_dir))


def top_destinations_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's top ten destinations per week by delivered shipments."""
    return get_top_destinations(dataset.events(spark, data_dir))
