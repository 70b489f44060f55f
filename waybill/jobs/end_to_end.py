"""Run the pipeline end to end as one schedulable job: drain the topic, then load what landed."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from waybill.functions.json_objects import with_json_fields
from waybill.jobs.batch_loads import load_new_batches
from waybill.jobs.ingest import drain, summarize_landed_partitions
from waybill.jobs.load import LoadReport, Target, load_lines
from waybill.jobs.publish import publish_probes
from waybill.model import (
    ENVELOPE_TO_RECORD_KEY,
    PARTITION_KEY,
    PROBE_COLUMNS,
    RECORD_KEY,
)
from waybill.settings import require_settings
from waybill.sources import dataset
from waybill.sources.landing import FileLedger, LandingFolder
from waybill.sources.record_tables import event_table, import_events, read_events
from waybill.sources.table import VersionedTable
from waybill.sources.topics import (
    EARLIEST,
    EARLIEST_OFFSET,
    LATEST,
    FolderTopic,
    StartPosition,
    Topic,
    get_committed_offsets,
    get_end_offsets,
)
from waybill.workspace import materialize, new_scratch_path

# Two readers that share one topic. Whitespace, empty entries and duplicates are ignored.
SUBSCRIPTIONS = (
    "parcel_scans, kiosk_scans",
    "freight_scans,kiosk_scans,,freight_scans",
)


def drain_and_load(
    topic: Topic,
    landing: LandingFolder,
    checkpoint: str,
    target: Target,
    quarantine: str,
    start: StartPosition = LATEST,
) -> LoadReport:
    """Land the topic's backlog and, only if that succeeds, load the landing folder.

    A failed run is safe to retry: the checkpoint prevents records from landing twice, uncommitted
    files are ignored, and the load is an upsert. Records without a payload are quarantined. Files
    may be deleted once they are loaded; a file that goes missing before it is loaded fails the
    run.
    """
    require_settings(target=target, quarantine=quarantine)
    drain(topic, landing.path, checkpoint, start)
    commits = materialize(landing.commits())
    ledger = FileLedger(landing.spark, f"{checkpoint}/loaded_files")
    lines = landing.remaining_lines(commits)
    new_commits = ledger.unseen(commits)
    landing.check_present(new_commits)
    report = load_lines(lines, target, quarantine)
    ledger.record(new_commits)
    return report


def drain_and_load_new(
    topic: Topic,
    landing: LandingFolder,
    checkpoint: str,
    target: VersionedTable,
    quarantine: str,
    start: StartPosition = LATEST,
) -> LoadReport:
    """Like :func:`drain_and_load`, but load only the data that arrived since the last run."""
    require_settings(target=target, quarantine=quarantine)
    drain(topic, landing.path, checkpoint, start)
    return load_new_batches(landing, target, quarantine)


def get_offsets_before(
    records: DataFrame, checkpoint_offsets: DataFrame, timestamp: str
) -> str:
    """Return the last offsets committed before a timestamp, as starting offsets JSON.

    A partition starts from the earliest offset if it had no committed offset, or if its offsets
    have since been reset. The result has one entry per partition.
    """
    prior_offsets = checkpoint_offsets.filter(
        col("batch_time") < lit(timestamp).cast("timestamp")
    )
    end_offsets = get_end_offsets(records).withColumnRenamed("next_offset", "end")
    next_offset = col("next_offset")
    start_offset = when(next_offset.between(0, col("end")), next_offset).otherwise(
        EARLIEST_OFFSET
    )
    positions = end_offsets.join(
        get_committed_offsets(prior_offsets), list(PARTITION_KEY), "left"
    )
    offsets: dict[str, dict[int, int]] = {}
    for topic, partition, offset in positions.select(
        *PARTITION_KEY, start_offset
    ).collect():
        offsets.setdefault(topic, {})[partition] = offset
    return json.dumps(offsets, sort_keys=True)


def ingest_then_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the recorded topic and load it into a copy of the event table; return that table."""
    folder = new_scratch_path(spark, "drain-and-load")
    target = import_events(dataset.events(spark, data_dir), f"{folder}/events")
    _run_pipeline(spark, folder, dataset.open_recorded_topic(spark, data_dir), target)
    return read_events(target)


def replay_from_explicit_offsets(
    spark: SparkSession, data_dir: str, rewind_to: str = "2025-04-03T00:00:00Z"
) -> DataFrame:
    """Replay the records since a past checkpoint into a copy of the event table, and return it."""
    folder = new_scratch_path(spark, "replay")
    topic = dataset.open_recorded_topic(spark, data_dir)
    start = get_offsets_before(
        topic.read(), dataset.checkpoint_offsets(spark, data_dir), rewind_to
    )
    target = import_events(dataset.events(spark, data_dir), f"{folder}/events")
    _run_pipeline(spark, folder, topic, target, start)
    return read_events(target)


def ingest_topic_lists(
    spark: SparkSession, data_dir: str, subscriptions: Sequence[str] = SUBSCRIPTIONS
) -> DataFrame:
    """Load several subscriptions into one new table and return counts per reader and partition."""
    folder = new_scratch_path(spark, "readers")
    target = event_table(spark, f"{folder}/events")
    reports = []
    for reader_id, topics in enumerate(subscriptions, 1):
        existing_events = read_events(target)
        topic = dataset.open_recorded_topic(spark, data_dir, topics)
        landing = _run_pipeline(spark, f"{folder}/reader-{reader_id}", topic, target)
        summary = _summarize_load(landing.envelopes(), existing_events)
        reports.append(summary.withColumn("reader", lit(reader_id)))
    row_counts = (
        read_events(target).groupBy(*PARTITION_KEY).agg(count("*").alias("table_rows"))
    )
    count_columns = ["inserted", "updated", "table_rows"]
    return (
        reduce(DataFrame.unionByName, reports)
        .join(row_counts, list(PARTITION_KEY), "left")
        .fillna(0, count_columns)
        .select(
            "reader",
            *PARTITION_KEY,
            "landed_lines",
            "first_offset",
            "last_offset",
            *count_columns,
        )
    )


def publish_ingest_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, ingest and load the outbound events, then parse them back from the event table."""
    folder = new_scratch_path(spark, "route-check")
    topic = FolderTopic(spark, f"{folder}/probes")
    target = event_table(spark, f"{folder}/events")
    publish_probes(dataset.outbound_events(spark, data_dir), topic)
    _run_pipeline(spark, folder, topic, target)
    return with_json_fields(
        read_events(target), col("raw_message"), PROBE_COLUMNS
    ).select(
        "partition_id",
        "kafka_offset",
        "event_id",
        col("source").alias("source_name"),
        "message",
        "sent_at",
        "tracking_id",
        "shipment_status",
    )


def _summarize_load(envelopes: DataFrame, existing_events: DataFrame) -> DataFrame:
    """Summarize landed envelopes per partition, with counts of inserted and updated records."""
    existing_keys = existing_events.select(*RECORD_KEY, lit(True).alias("known"))
    upsert_counts = (
        envelopes.filter(col("message_value").isNotNull())
        .withColumnsRenamed(ENVELOPE_TO_RECORD_KEY)
        .select(*RECORD_KEY)
        .distinct()
        .join(existing_keys, list(RECORD_KEY), "left")
        .groupBy(*PARTITION_KEY)
        .agg(
            count_if(isnull("known")).alias("inserted"), count("known").alias("updated")
        )
    )
    return summarize_landed_partitions(envelopes).join(
        upsert_counts, list(PARTITION_KEY), "left"
    )


def _run_pipeline(
    spark: SparkSession,
    folder: str,
    topic: Topic,
    target: Target,
    start: StartPosition = EARLIEST,
) -> LandingFolder:
    landing = LandingFolder(spark, f"{folder}/landing")
    drain_and_load(
        topic, landing, f"{folder}/checkpoint", target, f"{folder}/quarantine", start
    )
    return landing
