"""Track the latest status of each shipment from the event stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, regexp_extract, struct
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.columns import all_not_null
from waybill.functions.extraction import parse_records
from waybill.model import EVENT_ORDER
from waybill.operators.groups import keep_last
from waybill.sources import dataset
from waybill.sources.table import VersionedTable
from waybill.streaming.redeliveries import drop_redeliveries
from waybill.streaming.runner import CONTINUOUS, query_id, replay, start_query

_REPORTED_FIELDS = ("shipment_status", "carrier", "destination_code")


def shipment_table(
    spark: SparkSession, path: str, **extra_segment_by: Column
) -> VersionedTable:
    """Return a table keyed by tracking ID, to which each micro-batch appends only its shipments.

    Tracking IDs are sequential, so shipments in transit at the same time share a prefix.
    Segmenting by all but the last six digits lets a micro-batch skip segments of old shipments.
    """
    id_prefix = regexp_extract("tracking_id", "^[^0-9]*([0-9]+)[0-9]{6}", 1).try_cast(
        "long"
    )
    segment_by = {"tracking_id": id_prefix} | extra_segment_by
    return VersionedTable(
        spark, path, ["tracking_id"], segment_by, range_by="tracking_id"
    )


def upsert_shipments(table: VersionedTable, rows: DataFrame, **progress: int) -> None:
    """Upsert one row per shipment by appending a revision that supersedes the stored ones."""
    table.append(
        rows.withColumn("revision", lit(table.version())), last_revisions, **progress
    )


def last_revisions(rows: DataFrame) -> DataFrame:
    """Return each shipment's latest revision among rows written by :func:`upsert_shipments`."""
    return keep_last(rows, ["tracking_id"], ["revision"])


def read_shipment_rows(table: VersionedTable, shipments: DataFrame) -> DataFrame:
    """Read the stored rows whose tracking ID appears in ``shipments``."""
    tracking_ids = shipments.select("tracking_id")
    return table.read(near=tracking_ids).join(tracking_ids, "tracking_id", "left_semi")


def parse_status_events(
    records: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse records, including any ``extra_fields``, and keep those with a tracking ID and status."""
    required = ("tracking_id", "shipment_status")
    parsed = parse_records(records, [*required, *extra_fields]).filter(
        all_not_null(required)
    )
    return parsed.select(*EVENT_ORDER, *required, *extra_fields)


def track_shipments(
    records: DataFrame,
    output: str,
    checkpoint: str,
    mode: str = CONTINUOUS,
    history: DataFrame | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain each shipment's state at ``output``, bootstrapping from the events in ``history``.

    Each batch appends one summary per shipment it contains, and summaries are merged on read. The
    status comes from the latest event by event time, so a late event never reverts it. The batch
    ID is committed together with the summaries, so a replayed batch is not double-counted.
    """
    spark = records.sparkSession
    table = shipment_table(spark, output)
    if history is not None and not table.exists():
        valid_history = history.filter(
            all_not_null(["tracking_id", "shipment_status", "kafka_timestamp"])
        )
        table.replace(_summarize_events(valid_history, streamed=False))

    def process_batch(events: DataFrame, batch_id: int) -> None:
        progress_key = f"batch_of_{query_id(spark, checkpoint)}"
        if table.progress().get(progress_key, -1) < batch_id:
            table.append(
                _summarize_events(events, streamed=True),
                _merge_summaries,
                **{progress_key: batch_id},
            )
        else:
            # Consume the replayed batch anyway: the state store is updated only for rows read.
            events.write.format("noop").mode("append").save()

    events = drop_redeliveries(
        parse_status_events(records, ["carrier", "destination_code"])
    )
    writer = events.writeStream.foreachBatch(process_batch)
    return start_query(spark, writer, checkpoint, mode, state_partitions)


def read_shipment_state(spark: SparkSession, output: str) -> DataFrame:
    """Read the state written by :func:`track_shipments`, merged into one row per shipment."""
    return _merge_summaries(shipment_table(spark, output).read()).select(
        "tracking_id",
        *(f"last.{name}" for name in _REPORTED_FIELDS),
        col("last.kafka_timestamp").alias("status_at"),
        "first_seen",
        "events",
        "streamed_events",
    )


def _summarize_events(events: DataFrame, streamed: bool) -> DataFrame:
    event = struct(*EVENT_ORDER, lit(streamed).alias("streamed"), *_REPORTED_FIELDS)
    return events.groupBy("tracking_id").agg(
        F.max(event).alias("last"),
        F.min("kafka_timestamp").alias("first_seen"),
        count("*").alias("events"),
        count_if(lit(streamed)).alias("streamed_events"),
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("tracking_id").agg(
        F.max("last").alias("last"),
        F.min("first_seen").alias("first_seen"),
        F.sum("events").alias("events"),
        F.sum("streamed_events").alias("streamed_events"),
    )


def stream_shipment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap from the event table, stream the broker records and return the shipment states."""
    history = dataset.events(spark, data_dir)
    output = replay(track_shipments, dataset.records(spark, data_dir), history=history)
    return read_shipment_state(spark, output)
