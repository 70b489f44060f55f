"""Kafka offset audits: consumer lag, offset gaps, out-of-order records and reconciliation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    struct,
    when,
)

from waybill.functions.times import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    to_micros,
    micros_between,
    floor_to_units,
)
from waybill.jobs.validate import accepted_records, judge_lines
from waybill.model import PARTITION_KEY, RECORD_KEY
from waybill.operators.groups import lookup_join
from waybill.operators.ordered import running_max, latest, with_running_aggregates
from waybill.sources import dataset
from waybill.sources.topics import get_committed_offsets, with_pending_flag
from waybill.workspace import materialize


def compute_consumer_lag(
    records: DataFrame, checkpoint_offsets: DataFrame
) -> DataFrame:
    """Compute consumer lag per partition in offsets, records, bytes and time."""
    committed_offsets = materialize(get_committed_offsets(checkpoint_offsets))
    record_sizes = records.select(
        *RECORD_KEY, "kafka_timestamp", octet_length("message_value").alias("size")
    ).distinct()
    is_pending = col("pending")
    partition_stats = (
        with_pending_flag(record_sizes, committed_offsets)
        .groupBy(*PARTITION_KEY)
        .agg(
            F.min("kafka_offset").alias("log_start"),
            (F.max("kafka_offset") + 1).alias("log_end"),
            count_if(is_pending).alias("pending_records"),
            F.sum(when(is_pending, col("size"))).alias("pending_bytes"),
            F.min(when(is_pending, col("kafka_timestamp"))).alias("oldest_pending"),
        )
    )
    lag = greatest(col("log_end") - coalesce("next_offset", "log_start"), lit(0))
    return (
        partition_stats.join(committed_offsets, list(PARTITION_KEY), "full")
        .fillna(0, ["pending_records", "pending_bytes"])
        .select(
            *PARTITION_KEY,
            "next_offset",
            "log_start",
            "log_end",
            lag.alias("offset_lag"),
            "pending_records",
            "pending_bytes",
            "oldest_pending",
        )
    )


def find_offset_gaps(events: DataFrame) -> DataFrame:
    """Find missing offset ranges between stored records, with the timestamps on either side."""
    offset = col("kafka_offset")
    prev_offset = col("before.kafka_offset")
    events_with_prev = with_running_aggregates(
        events.select(*RECORD_KEY, "kafka_timestamp"),
        PARTITION_KEY,
        ["kafka_offset"],
        {"before": latest(struct("kafka_offset", "kafka_timestamp"))},
    )
    return events_with_prev.filter(offset - 1 > prev_offset).select(
        *PARTITION_KEY,
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_offsets"),
        col("before.kafka_timestamp").alias("sent_before"),
        col("kafka_timestamp").alias("sent_after"),
    )


def profile_lateness(records: DataFrame) -> DataFrame:
    """Count records timestamped before one at a lower offset, and their lateness, per partition."""
    timestamps = materialize(records.select(*RECORD_KEY, "kafka_timestamp").distinct())
    timestamps_with_max = with_running_aggregates(
        timestamps,
        PARTITION_KEY,
        ["kafka_offset"],
        {"clock": running_max("kafka_timestamp")},
    )
    lateness = greatest(micros_between("kafka_timestamp", "clock"), lit(0))
    return timestamps_with_max.groupBy(*PARTITION_KEY).agg(
        count("*").alias("records"),
        count_if(lateness > 0).alias("late_records"),
        count_if(lateness > to_micros(MINUTE)).alias("over_minute"),
        count_if(lateness > to_micros(HOUR)).alias("over_hour"),
        count_if(lateness > to_micros(DAY)).alias("over_day"),
        floor_to_units(F.max(lateness), MILLISECOND).alias("max_late_ms"),
    )


def reconcile_stages(**stages: DataFrame) -> DataFrame:
    """Count each partition's records by the stages that contain them, with one flag per stage.

    Uses a union and aggregation to avoid a chain of outer joins.
    """
    stage_keys = reduce(
        DataFrame.union,
        (
            df.select(*RECORD_KEY, lit(name).alias("stage"))
            for name, df in stages.items()
        ),
    )
    return (
        stage_keys.groupBy(*RECORD_KEY)
        .agg(*(bool_or(col("stage") == name).alias(name) for name in stages))
        .groupBy(*PARTITION_KEY, *stages)
        .agg(
            count("*").alias("records"),
            F.min("kafka_offset").alias("first_offset"),
            F.max("kafka_offset").alias("last_offset"),
        )
    )


def audit_batches(
    checkpoint_offsets: DataFrame, commits: DataFrame, lines: DataFrame
) -> DataFrame:
    """Reconcile landed offsets with the checkpointed offset range per batch and partition.

    A range runs from the end offset of the partition's previous batch to its own end offset. All
    lines of a batch that is missing from the checkpoint count as out of range.
    """
    batch_key = ["batch_id", *PARTITION_KEY]
    start = col("start_offset")
    end = col("end_offset")
    offset = col("kafka_offset")
    start_offset_agg = {"start_offset": latest("end_offset")}
    batch_ranges = materialize(
        with_running_aggregates(
            checkpoint_offsets, PARTITION_KEY, ["batch_id"], start_offset_agg
        )
    )

    batch_ids = commits.select("file_name", "batch_id")
    committed_lines = lookup_join(lines, batch_ids, ["file_name"], ["line_no"], "inner")
    in_range_count = when(
        (start.isNull() | (offset >= start)) & (offset < end), col("count")
    )
    landed_counts = (
        accepted_records(judge_lines(committed_lines))
        .groupBy(*batch_key, "kafka_offset")
        .count()
        .transform(
            lambda offsets: lookup_join(
                offsets, batch_ranges, batch_key, ["kafka_offset"]
            )
        )
        .groupBy(*batch_key)
        .agg(
            count(in_range_count).alias("landed_records"),
            F.sum(in_range_count - 1).alias("repeated_lines"),
            F.sum(when(in_range_count.isNull(), col("count"))).alias("outside_lines"),
        )
    )
    count_columns = ["landed_records", "repeated_lines", "outside_lines"]
    missing_count = greatest(end, start) - start - col("landed_records")
    return (
        batch_ranges.join(landed_counts, batch_key, "full")
        .fillna(0, count_columns)
        .select(
            *batch_key,
            start,
            end,
            "is_committed",
            *count_columns,
            missing_count.alias("missing_offsets"),
        )
    )


def checkpoint_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each micro-batch landed the offsets it read, to find any that need a replay."""
    return audit_batches(
        dataset.checkpoint_offsets(spark, data_dir),
        dataset.landing_commits(spark, data_dir),
        dataset.landing_lines(spark, data_dir),
    )


def consumer_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per partition to show whether ingestion is keeping up."""
    return compute_consumer_lag(
        dataset.records(spark, data_dir), dataset.checkpoint_offsets(spark, data_dir)
    )


def event_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each partition's stored offsets, which indicate records never loaded."""
    return find_offset_gaps(dataset.events(spark, data_dir))


def out_of_order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile out-of-order producer timestamps to estimate what a watermark would drop."""
    return profile_lateness(dataset.records(spark, data_dir))


def reconcile_broker_landing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the broker, landing zone and table by record key to find where records stalled."""
    return reconcile_stages(
        on_broker=dataset.records(spark, data_dir),
        landed=accepted_records(judge_lines(dataset.landing_lines(spark, data_dir))),
        loaded=dataset.events(spark, data_dir),
    )
