"""Tests that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from tests.support import collect_column, collect_rows, run_sql
from waybill.expected import load_expected_sql
from waybill.plans import sketches
from waybill.sources import dataset


def test_approx_distinct_shipments_are_within_three_percent(spark, data_dir):
    exact = collect_rows(
        run_sql(data_dir, load_expected_sql("plans", "exact_distinct_shipments"))
    )
    estimated = collect_rows(sketches.approx_distinct_shipments(spark, data_dir))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert all(
        abs(e[-1] - x[-1]) <= max(0.03 * x[-1], 1) for e, x in zip(estimated, exact)
    )


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    events_df = spark.range(300_000).select(
        col("id").cast("string").alias("tracking_id"),
        lit("DHL").alias("carrier"),
        timestamp_seconds(lit(0)).alias("kafka_timestamp"),
    )
    sketches_df = sketches.build_daily_shipment_sketches(events_df)
    assert len(collect_column(sketches_df, "sketch")[0]) < 17_000
    estimates = collect_column(
        sketches.estimate_distinct_shipments(sketches_df), "shipments"
    )
    assert all(abs(estimate - 300_000) < 9_000 for estimate in estimates)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    latencies = defaultdict(list)
    timestamp_columns = ("kafka_timestamp", "ingested_at", "loaded_at")
    for topic, sent_at, ingested_at, loaded_at in collect_rows(
        dataset.events(spark, data_dir), "topic", *timestamp_columns
    ):
        for stage, start, end in (
            ("ingest", sent_at, ingested_at),
            ("load", ingested_at, loaded_at),
        ):
            if start and end:
                latencies[topic, stage].append((end - start).total_seconds())

    quantiles = collect_rows(sketches.approx_latency_quantiles(spark, data_dir))
    assert [row[:3] for row in quantiles] == sorted(
        (*k, p) for k in latencies for p in (50, 90, 99)
    )
    for topic, stage, percentile, count, seconds in quantiles:
        sorted_latencies = sorted(latencies[topic, stage])
        assert count == len(sorted_latencies)
        assert (
            bisect_left(sorted_latencies, seconds) <= (percentile + 0.5) / 100 * count
        )
        assert (
            bisect_right(sorted_latencies, seconds) >= (percentile - 0.5) / 100 * count
        )


def test_finds_heavy_hitter_in_mostly_null_column(spark):
    value = when(col("id") % 5_000 == 0, "hot").when(col("id") % 50 == 0, F.hex("id"))
    events_df = spark.range(500_000, numPartitions=7).select(value.alias("note"))
    assert collect_rows(sketches.find_heavy_hitters(events_df, ["note"])) == [
        ("note", "hot", 100, 10_000)
    ]
