"""Streaming jobs that upsert events, deduplicate messages and route records by data quality."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.columns import all_null, all_not_null, first_matching_label
from waybill.functions.extraction import parse_records
from waybill.functions.text import digest
from waybill.functions.times import DAY, now, period_number
from waybill.jobs.ingest import to_envelopes
from waybill.jobs.load import to_events
from waybill.model import (
    BUSINESS_FIELDS,
    CONTENT_COLUMNS,
    ENVELOPE_TO_RECORD_KEY,
    REQUIRED_FIELDS,
    PARTITION_KEY,
    RECORD_COLUMNS,
    RECORD_KEY,
    to_ddl,
)
from waybill.operators.groups import keep_last
from waybill.sources import dataset
from waybill.sources.record_tables import event_table, read_events, record_table
from waybill.sources.table import VersionedTable
from waybill.streaming.runner import (
    CONTINUOUS,
    replay,
    start_foreach_batch,
    start_query,
)
from waybill.workspace import cached

MESSAGE_DEDUP_KEY = ("topic", "kafka_timestamp", "message_key", "message_value")


def upsert_events(
    records: DataFrame, output: str, checkpoint: str, mode: str = CONTINUOUS
) -> StreamingQuery:
    """Parse each micro-batch and upsert it into the event table at ``<output>/events``.

    Produces the same rows as running the ingest job followed by the load job. Unchanged records
    are skipped, so redeliveries and replayed batches rewrite nothing and the query is stateless.
    Records without a payload are written to ``<output>/quarantine``.
    """
    spark = records.sparkSession
    target = event_table(spark, f"{output}/events")
    quarantine = record_table(spark, f"{output}/quarantine")
    has_payload = col("message_value").isNotNull()

    def process_batch(envelopes: DataFrame) -> None:
        deduplicated = keep_last(
            envelopes, RECORD_KEY, [has_payload, "kafka_timestamp"]
        )
        with cached(deduplicated) as batch:
            payload_count, null_count = batch.agg(
                count_if(has_payload), count_if(~has_payload)
            ).first()
            if null_count:
                quarantine.insert_missing(batch.filter(~has_payload))
            if payload_count:
                target.upsert_changed(
                    to_events(batch.filter(has_payload), now()), CONTENT_COLUMNS
                )

    envelopes = to_envelopes(records).withColumnsRenamed(ENVELOPE_TO_RECORD_KEY)
    return start_foreach_batch(envelopes, process_batch, checkpoint, mode)


def pass_messages_once(
    records: DataFrame,
    output: str,
    checkpoint: str,
    mode: str = CONTINUOUS,
    segment_span: timedelta = DAY,
) -> StreamingQuery:
    """Deduplicate messages regardless of offset and append them to the table at ``output``.

    The output table serves as the deduplication state, so keys never expire and executors hold no
    state. Each batch is first deduplicated with map-side aggregation, which also limits skew from
    a producer stuck retrying. It is then checked against the stored digests in every event-time
    segment from the batch's earliest timestamp to its latest. The segment length,
    ``segment_span``, must not change for the lifetime of the table.
    """
    target = deduplicated_message_table(records.sparkSession, output, segment_span)
    # JSON preserves field boundaries and distinguishes nulls from empty values.
    content = to_json(struct("topic", "message_key", "message_value"))

    def process_batch(batch: DataFrame) -> None:
        first_occurrence = F.min(struct("partition_id", "kafka_offset")).alias(
            "first_copy"
        )
        messages = batch.groupBy(*MESSAGE_DEDUP_KEY).agg(first_occurrence)
        target.insert_missing(
            messages.select(
                *MESSAGE_DEDUP_KEY, "first_copy.*", digest(content).alias("digest")
            )
        )

    return start_foreach_batch(records, process_batch, checkpoint, mode)


def deduplicated_message_table(
    spark: SparkSession, path: str, span: timedelta = DAY
) -> VersionedTable:
    """Return the output table of :func:`pass_messages_once`, sorted and segmented by event time."""
    time_col = "kafka_timestamp"
    return VersionedTable(
        spark,
        path,
        [time_col, "digest"],
        {time_col: period_number(time_col, span)},
        time_col,
    )


def with_route(records: DataFrame) -> DataFrame:
    """Add a ``route`` column based on payload quality, leaving the raw bytes unchanged."""
    route = first_matching_label(
        {
            "no_payload": col("message_value").isNull(),
            "unparsed": all_null(BUSINESS_FIELDS),
            "usable": all_not_null(REQUIRED_FIELDS),
        },
        otherwise="incomplete",
    )
    return parse_records(records).select(*RECORD_COLUMNS, route.alias("route"))


def route_records(
    records: DataFrame, output: str, checkpoint: str, mode: str = CONTINUOUS
) -> StreamingQuery:
    """Write each record to ``<output>/route=<route>`` unmodified so that it can be replayed.

    All four routes share one file sink, so they are committed atomically and exactly once.
    """
    writer = with_route(records).writeStream.format("parquet").partitionBy("route")
    return start_query(
        records.sparkSession, writer.option("path", output), checkpoint, mode
    )


def read_routed(spark: SparkSession, output: str) -> DataFrame:
    """Read the committed records of all routes. Filtering on ``route`` prunes partitions."""
    return spark.read.schema(to_ddl(RECORD_COLUMNS | {"route": "string"})).parquet(
        output
    )


def compute_route_totals(routed: DataFrame) -> DataFrame:
    """Count rows, distinct records and payload bytes per route and topic partition."""
    return routed.groupBy("route", *PARTITION_KEY).agg(
        count("*").alias("routed_rows"),
        count_distinct("kafka_offset").alias("records"),
        coalesce(F.sum(octet_length("message_value")), lit(0)).alias("payload_bytes"),
    )


def stream_upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the broker records directly into a new event table and return its rows."""
    output = replay(upsert_events, dataset.records(spark, data_dir), runs=3)
    return read_events(event_table(spark, f"{output}/events"))


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the broker records and return them without redeliveries or producer retries."""
    output = replay(pass_messages_once, dataset.records(spark, data_dir))
    return deduplicated_message_table(spark, output).read().drop("digest")


def stream_route_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the broker records to usable, incomplete and dead-letter routes and return totals."""
    output = replay(route_records, dataset.records(spark, data_dir))
    return compute_route_totals(read_routed(spark, output))
