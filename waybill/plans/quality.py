"""Data quality checks and extraction coverage reports for stored events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    regexp_replace,
    sha2,
    split,
    struct,
    trim,
    when,
)

from waybill.functions.columns import all_matching_labels, all_null, all_not_null
from waybill.functions.text import UNPRINTABLE_PATTERN, digest, is_full_match
from waybill.functions.times import utc_day
from waybill.model import (
    BUSINESS_FIELDS,
    CARRIERS,
    DESTINATION_PATTERN,
    RECORD_KEY,
    STATUSES,
    TRACKING_ID_PATTERN,
)
from waybill.operators.groups import top_per_group, with_group_totals
from waybill.sources import dataset
from waybill.sources.table import publish_table
from waybill.workspace import materialize, new_scratch_path

COVERAGE_COLUMNS = {
    "with_tracking_id": "tracking_id",
    "with_message": "event_message",
    "with_carrier": "carrier",
    "with_items": "item_list",
    "with_destination": "destination_code",
    "with_status": "shipment_status",
}


def failure_conditions() -> dict[str, Column]:
    """Map each quality check to its failure condition. A null result counts as a pass."""
    return {
        "null_tracking_id": col("tracking_id").isNull(),
        "null_carrier": col("carrier").isNull(),
        "null_status": col("shipment_status").isNull(),
        "invalid_tracking_id": ~is_full_match("tracking_id", TRACKING_ID_PATTERN),
        "invalid_carrier": ~col("carrier").isin(*CARRIERS),
        "invalid_status": ~col("shipment_status").isin(*STATUSES),
        "invalid_destination": ~is_full_match("destination_code", DESTINATION_PATTERN),
        "null_timestamp": ~all_not_null(["kafka_timestamp", "ingested_at"]),
        "sent_after_ingest": col("kafka_timestamp") > col("ingested_at"),
    }


def check_quality(events: DataFrame, failures_path: str) -> DataFrame:
    """Write the key of each failing event with its ``failed_checks``; return totals per topic."""
    checks = failure_conditions()
    failed_events = events.filter(greatest(*checks.values()))
    publish_table(
        failed_events.select(
            *RECORD_KEY, all_matching_labels(checks).alias("failed_checks")
        ),
        failures_path,
    )
    return (
        events.groupBy("topic")
        .agg(
            count("*").alias("checked_rows"),
            *(count_if(condition).alias(name) for name, condition in checks.items()),
        )
        .unpivot(["topic", "checked_rows"], list(checks), "check_name", "failed_rows")
        .select("topic", "check_name", "checked_rows", "failed_rows")
        .withColumn("failed_share", col("failed_rows") / col("checked_rows"))
    )


def compute_field_coverage(events: DataFrame) -> DataFrame:
    """Count events with each, all or none of the business fields, per topic and ingestion day."""
    return (
        events.groupBy("topic", utc_day("ingested_at").alias("ingest_day"))
        .agg(
            count("*").alias("events"),
            *(count(field).alias(name) for name, field in COVERAGE_COLUMNS.items()),
            count_if(all_not_null(BUSINESS_FIELDS)).alias("complete"),
            count_if(all_null(BUSINESS_FIELDS)).alias("unparsed"),
        )
        .withColumn("complete_share", col("complete") / col("events"))
    )


def find_unrecognized_statuses(events: DataFrame) -> DataFrame:
    """Group events with a tracking id but no status by the last text token of their payload."""
    tokens = F.filter(
        split("raw_message", "[^A-Za-z_ ]+"), lambda token: token.rlike("[A-Za-z]")
    )
    return (
        events.filter(col("tracking_id").isNotNull() & col("shipment_status").isNull())
        .withColumn("last_run", explode(F.slice(tokens, -1, 1)))
        .withColumn("ending", trim("last_run"))
        .groupBy("ending", col("ending").isin(*STATUSES).alias("is_known"))
        .agg(
            count("*").alias("events"),
            count_distinct("tracking_id").alias("shipments"),
            F.min("kafka_timestamp").alias("first_seen"),
            F.max("kafka_timestamp").alias("last_seen"),
        )
    )


def group_unparsed_by_shape(events: DataFrame) -> DataFrame:
    """Group payloads with no extracted fields by character pattern, such as ``a a=9 a=9``."""
    shape = col("raw_message")
    for pattern, symbol in (
        ("[A-Za-z]+", "a"),
        ("[0-9]+", "9"),
        (f"{UNPRINTABLE_PATTERN}+", "|"),
    ):
        shape = regexp_replace(shape, pattern, symbol)
    unparsed = events.filter(all_null(BUSINESS_FIELDS))
    share = col("events") / unparsed.agg(count("*")).scalar()
    return (
        unparsed.groupBy(shape.alias("shape"))
        .agg(
            count("*").alias("events"),
            count_distinct("topic").alias("topics"),
            F.min("raw_message").alias("example"),
        )
        .select("shape", "events", "topics", share.alias("share"), "example")
    )


def sample_by_parse_outcome(events: DataFrame, sample_size: int = 25) -> DataFrame:
    """Sample the events with the lowest key hashes, stratified by which fields are null.

    The sample depends only on the keys, so it is deterministic, and appending rows never causes a
    previously excluded event to be selected.
    """
    presence_mask = concat(
        *(when(col(name).isNull(), "0").otherwise("1") for name in BUSINESS_FIELDS)
    )
    key_hash = sha2(concat_ws(":", *RECORD_KEY), 256)
    candidates = events.withColumns({"pattern": presence_mask, "ticket": key_hash})
    sampled = top_per_group(
        candidates, ["pattern"], ["ticket", *RECORD_KEY], sample_size, "draw_no"
    )
    return sampled.select("pattern", "draw_no", *RECORD_KEY, "raw_message")


def find_producer_retries(events: DataFrame) -> DataFrame:
    """Find events that duplicate an earlier event's topic, timestamp and text at another offset.

    Messages are compared by SHA-256 digest, so the text is read once and never shuffled.
    """
    position = struct("partition_id", "kafka_offset")
    messages = events.filter(col("kafka_timestamp").isNotNull()).select(
        *RECORD_KEY, "kafka_timestamp", digest("raw_message").alias("digest")
    )
    duplicates = with_group_totals(
        materialize(messages),
        ["topic", "kafka_timestamp", "digest"],
        RECORD_KEY,
        having=col("copies") > 1,
        original=(F.min, position),
        copies=(F.sum, lit(1)),
    )
    return duplicates.filter(position != col("original")).select(
        *RECORD_KEY,
        col("original.partition_id").alias("original_partition_id"),
        col("original.kafka_offset").alias("original_offset"),
        "copies",
    )


def event_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine quality checks, write per-event failures and report failure counts by topic."""
    return check_quality(
        dataset.events(spark, data_dir), new_scratch_path(spark, "failed-checks")
    )


def parse_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily coverage of each extraction rule; a drop suggests a producer change."""
    return compute_field_coverage(dataset.events(spark, data_dir))


def unrecognized_status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trailing text tokens of events without a status as candidates for new statuses."""
    return find_unrecognized_statuses(dataset.events(spark, data_dir))


def unparsed_payload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile unparsed payloads by character pattern to find other message types on the topics."""
    return group_unparsed_by_shape(dataset.events(spark, data_dir))


def parse_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample 25 events per combination of missing fields for manual review."""
    return sample_by_parse_outcome(dataset.events(spark, data_dir))


def producer_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each producer retry to its original; a retry has its own offset, so both were loaded."""
    return find_producer_retries(dataset.events(spark, data_dir))
