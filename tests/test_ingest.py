"""Test publishing, ingestion and the end-to-end pipeline using folder-backed topics."""

import json
import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import collect_column, record, create_records_df, collect_rows
from waybill.jobs.batch_loads import load_new_batches
from waybill.jobs.compact import compact, read_archive
from waybill.jobs.end_to_end import (
    drain_and_load,
    drain_and_load_new,
    publish_ingest_load_roundtrip,
)
from waybill.jobs.ingest import drain, secured_broker_subscription, start_ingest
from waybill.model import OUTBOUND_COLUMNS
from waybill.settings import SettingsError
from waybill.sources import dataset
from waybill.sources.landing import LandingFolder, LostFilesError
from waybill.sources.record_tables import event_table
from waybill.sources.topics import EARLIEST, LATEST, FolderTopic
from waybill.workspace import session_defaults


@pytest.fixture
def topic(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    topic.append(create_records_df(spark, [record(0), record(1, None)]))
    return topic


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, f"{tmp_path}/landing")


@pytest.fixture
def checkpoint(tmp_path):
    return f"{tmp_path}/nested/checkpoint"


def test_landing_json_omits_nulls_and_uses_utc_milliseconds(
    topic, landing, checkpoint, tmp_path
):
    drain(topic, landing.path, checkpoint, EARLIEST)
    text = "".join(
        path.read_text() for path in (tmp_path / "landing").glob("part-*.json")
    )
    with_value, without_value = sorted(
        map(json.loads, text.splitlines()), key=lambda line: line["offset"]
    )
    assert list(without_value) == [
        "topic",
        "partition",
        "offset",
        "kafka_timestamp",
        "ingested_at",
    ]
    assert list(with_value) == [*without_value, "message_value", "message_size_bytes"]
    assert with_value["kafka_timestamp"] == "2025-04-01T00:00:00.000Z"
    assert with_value["ingested_at"] == without_value["ingested_at"]


@pytest.mark.parametrize(
    ("first", "later", "landed"),
    [(EARLIEST, LATEST, [0, 1, 2]), (LATEST, EARLIEST, [2])],
)
def test_checkpoint_overrides_starting_offsets(
    spark, topic, landing, checkpoint, first, later, landed
):
    drain(topic, landing.path, checkpoint, first)
    topic.append(create_records_df(spark, [record(2)]))
    for _ in range(2):
        drain(topic, landing.path, checkpoint, later)
        assert collect_column(landing.envelopes(), "offset") == landed


def test_ingest_skips_backlog_and_keeps_running_by_default(
    spark, topic, landing, checkpoint
):
    query = start_ingest(topic, landing.path, checkpoint)
    try:
        query.processAllAvailable()
        assert not query.awaitTermination(1)
        topic.append(create_records_df(spark, [record(2), record(0, partition=1)]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(landing.envelopes(), "partition", "offset") == [(0, 2), (1, 0)]


@pytest.mark.parametrize(
    "wrong",
    [{"output": ""}, {"checkpoint": None}, {"mode": "twice"}]
    + [
        {"start": text}
        for text in ("yesterday", "[1]", '{"a": {"0": -3}}', '{"a": {"x": 1}}')
    ],
)
def test_invalid_settings_fail_before_creating_files(spark, tmp_path, wrong):
    settings = {
        "output": f"{tmp_path}/landing",
        "checkpoint": f"{tmp_path}/checkpoint",
    } | wrong
    with pytest.raises(SettingsError):
        start_ingest(FolderTopic(spark, f"{tmp_path}/topic"), **settings)
    assert not list(tmp_path.iterdir())


def test_nothing_is_loaded_after_a_failed_drain(
    spark, topic, landing, checkpoint, tmp_path
):
    drain(topic, landing.path, checkpoint, EARLIEST)
    # Write an invalid Parquet file to force the streaming query to fail.
    (tmp_path / "topic" / "broken.parquet").write_text("not Parquet")
    target = event_table(spark, f"{tmp_path}/events")
    with pytest.raises(StreamingQueryException):
        drain_and_load(topic, landing, checkpoint, target, f"{tmp_path}/quarantine")
    assert not target.exists()


def test_incremental_loads_handle_sink_log_compaction(spark, landing, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic", max_files_per_batch=1)
    target = event_table(spark, f"{tmp_path}/events")
    for offsets in (range(8), range(8, 11)):
        for offset in offsets:
            topic.append(create_records_df(spark, [record(offset)]))
        drain(topic, landing.path, f"{tmp_path}/checkpoint", EARLIEST)
        assert load_new_batches(
            landing, target, f"{tmp_path}/quarantine"
        ).records == len(offsets)
    assert collect_column(landing.commits(), "batch_id") == list(range(11))
    assert collect_column(target.read(), "kafka_offset") == list(range(11))


def remove_data_files(tmp_path):
    for path in (tmp_path / "landing").glob("part-*.json"):
        path.unlink()


def test_jobs_succeed_after_archived_files_are_deleted(
    spark, topic, landing, checkpoint, tmp_path
):
    target = event_table(spark, f"{tmp_path}/events")
    archive = f"{tmp_path}/archive"
    drain_and_load(
        topic, landing, checkpoint, target, f"{tmp_path}/quarantine", EARLIEST
    )
    compact(landing, archive)
    remove_data_files(tmp_path)

    topic.append(create_records_df(spark, [record(2)]))
    assert (
        drain_and_load(
            topic, landing, checkpoint, target, f"{tmp_path}/quarantine"
        ).records
        == 1
    )
    compact(landing, archive)
    assert collect_column(target.read(), "kafka_offset") == [0, 2]
    assert collect_column(read_archive(spark, archive), "offset") == [0, 2]


def test_missing_unprocessed_file_fails_jobs_until_skipped(
    spark, topic, landing, checkpoint, tmp_path, caplog
):
    target = event_table(spark, f"{tmp_path}/events")
    quarantine = f"{tmp_path}/quarantine"
    drain(topic, landing.path, checkpoint, EARLIEST)
    remove_data_files(tmp_path)
    topic.append(create_records_df(spark, [record(2)]))
    for job in (
        lambda: drain_and_load(topic, landing, checkpoint, target, quarantine),
        lambda: load_new_batches(landing, target, quarantine),
        lambda: compact(landing, f"{tmp_path}/archive"),
    ):
        with pytest.raises(LostFilesError, match="first part-"):
            job()
    assert not target.exists()

    lenient_landing = LandingFolder(spark, landing.path, skip_lost=True)
    assert load_new_batches(lenient_landing, target, quarantine).records == 1
    assert "committed files are gone" in caplog.text
    assert load_new_batches(landing, target, quarantine).records == 0


def test_incremental_loads_handle_multiple_and_recreated_landing_folders(
    spark, tmp_path
):
    target = event_table(spark, f"{tmp_path}/events")
    for offset, name in enumerate(["one", "two", "one"]):
        shutil.rmtree(tmp_path / name, ignore_errors=True)
        topic = FolderTopic(spark, f"{tmp_path}/topic-{offset}")
        topic.append(create_records_df(spark, [record(offset)]))
        folders = (
            LandingFolder(spark, f"{tmp_path}/{name}"),
            f"{tmp_path}/checkpoint-{offset}",
        )
        drain_and_load_new(topic, *folders, target, f"{tmp_path}/quarantine", EARLIEST)
    assert collect_column(target.read(), "kafka_offset") == [0, 1, 2]


def test_reads_only_new_files_after_sink_log_cleanup(
    spark, topic, landing, checkpoint, tmp_path
):
    target = event_table(spark, f"{tmp_path}/events")
    archive = f"{tmp_path}/archive"
    cleanup_conf = {"compactInterval": "2", "cleanupDelay": "0"}
    settings = {
        f"spark.sql.streaming.fileSink.log.{name}": value
        for name, value in cleanup_conf.items()
    }
    with session_defaults(
        spark, settings | {"spark.sql.streaming.minBatchesToRetain": "1"}
    ):
        drain_and_load_new(
            topic, landing, checkpoint, target, f"{tmp_path}/quarantine", EARLIEST
        )
        compact(landing, archive)
        # Corrupt the processed files so that rereading one would raise a checksum error.
        for path in (tmp_path / "landing").glob("part-*.json"):
            file_stat = path.stat()
            path.write_bytes(b"x" * file_stat.st_size)
            os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns - 10**9))
        for offset in range(2, 6):
            topic.append(create_records_df(spark, [record(offset)]))
            drain(topic, landing.path, checkpoint)
    assert not (tmp_path / "landing/_spark_metadata/0").exists()

    assert load_new_batches(landing, target, f"{tmp_path}/quarantine").records == 4
    compact(landing, archive)
    assert collect_column(read_archive(spark, archive), "offset") == [0, 2, 3, 4, 5]


def test_reads_subscribed_topics_from_explicit_offsets(
    spark, landing, checkpoint, tmp_path
):
    topic = FolderTopic(spark, f"{tmp_path}/topics", " b,a,,b, unknown")
    rows = [
        record(offset, partition=partition) for partition in (0, 1) for offset in (4, 5)
    ]
    topic.append(
        create_records_df(
            spark, [row | {"topic": name} for row in rows for name in "abA"]
        )
    )
    with pytest.raises(SettingsError, match="omit partition 1 of b"):
        drain(
            topic, landing.path, checkpoint, '{"a": {"0": 5, "1": -2}, "b": {"0": -1}}'
        )

    drain(
        topic,
        landing.path,
        checkpoint,
        '{"a": {"0": 5, "1": -2}, "b": {"0": -1, "1": 0}}',
    )
    drain(topic, landing.path, checkpoint, EARLIEST)
    assert collect_rows(landing.envelopes(), "topic", "partition", "offset") == [
        ("a", 0, 5),
        ("a", 1, 4),
        ("a", 1, 5),
        ("b", 1, 4),
        ("b", 1, 5),
    ]


def test_probes_round_trip_to_event_table(spark, data_dir):
    loaded = publish_ingest_load_roundtrip(spark, data_dir).toArrow()
    assert collect_rows(loaded, *OUTBOUND_COLUMNS) == collect_rows(
        dataset.outbound_events(spark, data_dir)
    )
    assert set(collect_column(loaded, "shipment_status")) == {None}
