"""Approximate aggregations that use fixed-size sketches to avoid shuffling the full table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    trunc,
    when,
    xxhash64,
)

from waybill.functions.times import SECOND, elapsed, utc_day
from waybill.plans.timeline import build_timeline
from waybill.sources import dataset
from waybill.sources.table import publish_table
from waybill.workspace import new_scratch_path

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
TRAFFIC_FIELDS = ("tracking_id", "destination_code", "event_message", "item_list")


def build_daily_shipment_sketches(events: DataFrame) -> DataFrame:
    """Count events and build a HyperLogLog sketch of tracking ids per carrier and day."""
    # Hash the id first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("tracking_id"), SKETCH_PRECISION)
    return (
        build_timeline(events)
        .groupBy("carrier", utc_day("kafka_timestamp").alias("day"))
        .agg(count("*").alias("events"), sketch.alias("sketch"))
    )


def estimate_distinct_shipments(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct shipments per carrier by day, week and overall."""
    period_starts = {"week": trunc("day", "week"), "all": lit(None).cast("date")}
    return (
        sketches.withColumns(period_starts)
        .unpivot(
            ["carrier", "events", "sketch"],
            ["day", *period_starts],
            "grain",
            "period_start",
        )
        .groupBy("carrier", "grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("shipments"),
        )
    )


def estimate_latency_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate ingest and load latency percentiles per topic, in seconds."""
    latencies = {
        "ingest": elapsed("kafka_timestamp", "ingested_at", SECOND),
        "load": elapsed("ingested_at", "loaded_at", SECOND),
    }
    quantiles = percentile_approx(
        "wait", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "quantiles"))
    return (
        events.withColumns(latencies)
        .unpivot("topic", list(latencies), "stage", "wait")
        .filter(col("wait").isNotNull())
        .groupBy("topic", "stage")
        .agg(count("*").alias("events"), quantiles.alias("quantiles"))
        .select("*", by_percentile.alias("percentile", "wait_seconds"))
        .select("topic", "stage", "percentile", "events", "wait_seconds")
    )


def find_heavy_hitters(
    events: DataFrame,
    fields: Sequence[str] = TRAFFIC_FIELDS,
    inverse_support: int = 100,
) -> DataFrame:
    """Find values that account for at least ``1 / inverse_support`` of a field's non-null rows.

    A Misra-Gries pass yields at most ``2 * inverse_support`` candidates per field with no false
    negatives. A second pass counts only the candidates, giving exact counts without shuffling the
    many rare values.
    """
    candidates = events.freqItems(list(fields), support=0.5 / inverse_support).first()

    def candidate_or_null(field: str) -> Column:
        return when(col(field).isin(candidates[f"{field}_freqItems"]), col(field))

    field_structs = (
        struct(
            lit(field).alias("field"),
            candidate_or_null(field).alias("field_value"),
            col(field).isNotNull().alias("present"),
        )
        for field in fields
    )
    return (
        events.select(inline(array(*field_structs)))
        .filter("present")
        .groupBy("field", "field_value")
        .agg(count("*").alias("events"))
        .withColumn("total", F.sum("events").over(Window.partitionBy("field")))
        .filter(
            col("field_value").isNotNull()
            & (col("events") * inverse_support >= col("total"))
        )
    )


def approx_distinct_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct shipments by day, week and overall from stored HyperLogLog sketches."""
    sketches = build_daily_shipment_sketches(dataset.events(spark, data_dir))
    return estimate_distinct_shipments(
        publish_table(sketches, new_scratch_path(spark, "shipment-sketches"))
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile latency of each pipeline stage."""
    return estimate_latency_quantiles(dataset.events(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hot keys that cause skew: values in at least 1% of a field's non-null rows."""
    return find_heavy_hitters(dataset.events(spark, data_dir))
