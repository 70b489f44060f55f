"""Tests for streaming jobs: late records, redeliveries, restarts and micro-batch replays.

All records are synthetic, including those with corrupted bytes.
"""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    timestamp_at,
    collect_column,
    event,
    create_events_df,
    payload,
    physical_plan,
    record,
    create_records_df,
    collect_rows,
)
from waybill.model import EVENT_ORDER, RECORD_COLUMNS
from waybill.sources import dataset
from waybill.sources.table import VersionedTable
from waybill.sources.topics import FolderTopic
from waybill.streaming import (
    deliveries,
    events,
    monitors,
    runner,
    shipment_state,
    silence,
)
from waybill.streaming.redeliveries import drop_redeliveries
from waybill.streaming.runner import ONCE, STATE_DEFAULTS, start_query
from waybill.workspace import session_defaults


class StreamReplayHarness:
    """Runs a job twice per input batch, the second time simulating a crash before the commit."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.output = f"{folder}/output"
        self.topic = FolderTopic(spark, f"{folder}/topic")
        self.runs = 0

    def deliver(self, job, *records, **job_kwargs):
        self.topic.append(create_records_df(self.spark, records))
        checkpoint, replay_checkpoint = (
            self.folder / f"checkpoint-{run}" for run in (self.runs, self.runs + 1)
        )
        existing_commits = {path.name for path in checkpoint.glob("commits/*")}
        last_batch_id = self.run(job, checkpoint, job_kwargs).lastProgress.batchId

        def ignore_new_commits(folder, names):
            return set(names) - existing_commits if folder.endswith("commits") else ()

        shutil.copytree(checkpoint, replay_checkpoint, ignore=ignore_new_commits)
        self.runs += 1
        query = self.run(job, replay_checkpoint, job_kwargs)
        assert query.recentProgress[0].batchId == last_batch_id
        return query

    def run(self, job, checkpoint, job_kwargs):
        query = job(
            self.topic.stream(), self.output, str(checkpoint), ONCE, **job_kwargs
        )
        query.awaitTermination()
        return query

    def rows_written(self):
        files = self.folder.glob("output/**/*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    def table(self, name=""):
        return VersionedTable(self.spark, f"{self.output}/{name}")


@pytest.fixture
def stream(spark, tmp_path):
    return StreamReplayHarness(spark, tmp_path)


def scan_record(offset, hours, status, tracking_id="TRAB1"):
    return record(offset, payload(tracking_id, status), hours)


def test_upsert_quarantines_null_payloads_and_ignores_redeliveries(stream):
    stream.deliver(events.upsert_events, record(0, None))
    assert not stream.table("events").exists()
    stream.deliver(events.upsert_events, record(0, None), record(1), record(1))
    files_before = set(stream.table("events").read().inputFiles())
    stream.deliver(events.upsert_events, record(1), record(2))
    assert files_before < set(stream.table("events").read().inputFiles())
    assert stream.rows_written() == 3
    assert collect_column(stream.table("events").read(), "kafka_offset") == [1, 2]
    assert collect_column(stream.table("quarantine").read(), "kafka_offset") == [0]


def test_dedup_removes_duplicates_and_distinguishes_null_from_empty(stream):
    variants = [
        (None, None),
        (b"", None),
        (None, b""),
        (b"a", b"b"),
        (b"", b"ab"),
        (b"\xff", None),
    ]
    for start_offset in (0, 100):
        duplicates = [
            record(start_offset + n, value, key=key)
            for n, (key, value) in enumerate(variants * 2)
        ]
        stream.deliver(events.pass_messages_once, *duplicates)
    stream.deliver(events.pass_messages_once, record(200, None, hours=1 / 3600e6))
    assert collect_column(stream.table().read(), "kafka_offset") == [
        *range(len(variants)),
        200,
    ]


def test_digest_scan_is_pruned_to_batch_time_range(spark, stream):
    stream.deliver(events.pass_messages_once, *(record(n, hours=n) for n in range(48)))
    batch_df = create_records_df(spark, [record(0, hours=3), record(0, hours=5)])
    with session_defaults(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pruned_df = events.deduplicated_message_table(spark, stream.output).read(
            near=batch_df
        )
        assert "LessThanOrEqual(kafka_timestamp" in physical_plan(pruned_df)
    assert collect_column(pruned_df, "kafka_offset") == [3, 4, 5]
    (file,) = pruned_df.inputFiles()
    column_metadata = (
        pq.read_metadata(file.removeprefix("file://")).row_group(0).column(1)
    )
    assert (
        column_metadata.path_in_schema == "kafka_timestamp"
        and column_metadata.statistics.has_min_max
    )


def test_replay_splits_duplicate_records_across_batches(spark, sample_dir):
    records = dataset.records(spark, sample_dir)
    first_batch, second_batch = (
        collect_rows(batch_df, *EVENT_ORDER)
        for batch_df in runner.deliveries(records, 2)
    )
    assert sorted(first_batch + second_batch) == collect_rows(records, *EVENT_ORDER)
    assert set(first_batch) & set(second_batch)


def test_dedup_keeps_one_source_record_per_message(spark, data_dir):
    deduplicated_df = events.stream_dedup_messages(spark, data_dir)
    records = dataset.records(spark, data_dir)
    distinct_keys_df = records.select(*events.MESSAGE_DEDUP_KEY).distinct()
    assert collect_rows(deduplicated_df, *events.MESSAGE_DEDUP_KEY) == collect_rows(
        distinct_keys_df
    )
    assert set(collect_rows(deduplicated_df, *RECORD_COLUMNS)) <= set(
        collect_rows(records)
    )


def test_dead_letter_records_preserve_raw_bytes(spark, stream):
    corrupt_record = record(0, b"\xff\x00?", key=b"\x80")
    stream.deliver(events.route_records, corrupt_record, record(1))
    dead_letter_df = events.read_routed(spark, stream.output).filter(
        "route = 'unparsed'"
    )
    assert collect_rows(dead_letter_df, *RECORD_COLUMNS) == [
        tuple(corrupt_record.values())
    ]


def first_deliveries(records, output, checkpoint, mode):
    writer = drop_redeliveries(records.select(*EVENT_ORDER)).writeStream.option(
        "path", output
    )
    return start_query(records.sparkSession, writer, checkpoint, mode)


def test_redeliveries_are_dropped_across_offset_blocks_and_restarts(spark, stream):
    boundary_offsets = [-65_537, -1, 0, 65_535, 65_536, 2**40, 2**63 - 1]
    # Both timestamps are 01:30 in the session time zone, on the night DST ends.
    dst_overlap_records = [record(7, hours=5164), record(7, hours=5165, partition=1)]
    records = [*map(record, boundary_offsets), *dst_overlap_records]
    stream.deliver(first_deliveries, *records[::2] * 2)
    stream.deliver(first_deliveries, *records)
    deduplicated_df = spark.read.parquet(stream.output)
    assert collect_rows(deduplicated_df) == collect_rows(
        create_records_df(spark, records), *EVENT_ORDER
    )


def test_dedup_state_uses_one_row_per_offset_block(spark, stream):
    offsets = expr("explode(sequence(0L, 199999L) || array_repeat(5L, 100000))")
    stream.topic.append(
        create_records_df(spark, [record(0)]).withColumn("kafka_offset", offsets)
    )
    query = stream.run(first_deliveries, stream.folder / "checkpoint", {})
    assert spark.read.parquet(stream.output).count() == 200_000
    assert query.lastProgress.stateOperators[0].numRowsTotal == 4


def test_hourly_counts_include_late_records_and_ignore_redeliveries(spark, stream):
    job = monitors.count_statuses_hourly
    stream.deliver(job, record(0), record(1, hours=900))
    query = stream.deliver(job, record(0), record(2, hours=0.9))
    assert collect_rows(stream.table().read(), "hour_start", "events") == [
        (timestamp_at(0), 2),
        (timestamp_at(900), 1),
    ]
    assert "rocksdb" in query.lastProgress.json
    assert all(spark.conf.get(name, None) is None for name in STATE_DEFAULTS)


def test_alerts_when_parse_failures_exceed_a_quarter_of_twenty_records(stream):
    job = monitors.watch_parse_failures
    stream.deliver(job, *(record(n, None if n < 5 else payload()) for n in range(20)))
    assert collect_column(stream.table().read(), "alert") == [False] * 6
    stream.deliver(job, record(20, "noise", hours=5))
    assert collect_column(stream.table().read().filter("alert"), "window_start") == [
        timestamp_at(0)
    ]


def test_late_events_do_not_regress_shipment_status(spark, stream):
    history_df = create_events_df(
        spark, [event(0, 10, tracking_id="TRAB1", shipment_status="En Route")]
    )

    def deliver_and_read_state(*records):
        stream.deliver(shipment_state.track_shipments, *records, history=history_df)
        state_df = shipment_state.read_shipment_state(spark, stream.output)
        return collect_rows(
            state_df.drop("tracking_id", "destination_code", "status_at")
        )

    late_record = scan_record(1, 5, "Shipped")
    assert deliver_and_read_state(late_record) == [
        ("En Route", None, timestamp_at(5), 2, 1)
    ]
    assert deliver_and_read_state(late_record, scan_record(0, 10, "Delivered")) == [
        ("Delivered", "DHL", timestamp_at(5), 3, 2)
    ]


def test_delivery_matches_update_when_earlier_dispatches_arrive(spark, stream):
    def deliver_and_read_matches(*records):
        stream.deliver(deliveries.match_deliveries, *records)
        return collect_rows(
            deliveries.read_matches(spark, stream.output), "shipped_at", "transit_hours"
        )

    assert (
        deliver_and_read_matches(
            scan_record(0, 336, "Delivered"), scan_record(1, 400, "Delivered")
        )
        == []
    )
    assert deliver_and_read_matches(
        scan_record(2, 390, "Shipped"), scan_record(3, 410, "Delivered")
    ) == [(timestamp_at(390), 10)]
    assert deliver_and_read_matches(scan_record(4, 0, "Shipped")) == [
        (timestamp_at(0), 336)
    ]
    assert deliver_and_read_matches(scan_record(5, -1, "Shipped")) == [
        (timestamp_at(-1), None)
    ]
    assert deliveries.still_decisive(stream.table("candidates").read()).count() == 1


def test_silence_alerts_are_raised_closed_and_retracted(spark, stream):
    def deliver_and_read_alerts(*records):
        stream.deliver(silence.alert_on_silence, *records)
        return collect_rows(
            silence.read_alerts(spark, stream.output), "silent_since", "resumed_at"
        )

    assert (
        deliver_and_read_alerts(scan_record(0, 0, "Shipped"), record(1, None, hours=48))
        == []
    )
    assert deliver_and_read_alerts(record(2, None, hours=49)) == [
        (timestamp_at(0), None)
    ]
    assert deliver_and_read_alerts(scan_record(3, 90, "Delivered")) == [
        (timestamp_at(0), timestamp_at(90))
    ]
    assert deliver_and_read_alerts(scan_record(4, 48, "En Route")) == []


@pytest.mark.parametrize(
    "job",
    [
        shipment_state.track_shipments,
        deliveries.match_deliveries,
        silence.alert_on_silence,
    ],
)
def test_updating_one_of_many_shipments_writes_at_most_two_rows(spark, stream, job):
    dispatches = [scan_record(n, 0, "Shipped", f"TRAB{n}") for n in range(10_000)]
    row_counts = []
    for batch in (dispatches, [scan_record(-1, 1, "Delivered")]):
        stream.topic.append(create_records_df(spark, batch))
        stream.run(job, stream.folder / "checkpoint", {})
        row_counts.append(stream.rows_written())
    assert 10_000 <= row_counts[0] < row_counts[1] <= row_counts[0] + 2
