"""Tests for loading landing folders. All input lines, including malformed ones, are synthetic."""

import pytest

from tests.support import (
    timestamp_at,
    collect_column,
    envelope,
    event,
    create_events_df,
    frame,
    create_lines_df,
    payload,
    record,
    create_records_df,
    collect_rows,
)
from waybill.jobs.backfill import backfill
from waybill.jobs.batch_loads import load_batches_strictly
from waybill.jobs.items import item_table, load_items
from waybill.model import COMMIT_COLUMNS, EVENT_COLUMNS
from waybill.plans.quality import check_quality
from waybill.sources.landing import LandingExport, LandingFolder, with_line_numbers
from waybill.sources.record_tables import event_table, import_events
from waybill.sources.table import VersionedTable
from waybill.workspace import materialize

VALIDATION_CASES = [
    (f" {envelope(1, '', trace={'hop': 1})}\r", "accepted"),
    (envelope(1, message_key=5, message_size_bytes=2**31), "accepted"),
    (envelope(1).replace("{", '{"offset": "repeated", ', 1), "accepted"),
    (" \t\x0b\x0c\r", "blank"),
    (" ", "malformed"),
    (envelope(1)[:-1], "malformed"),
    (envelope(1) + envelope(2), "malformed"),
    (f"{envelope(1)},{envelope(2)}", "malformed"),
    (f"{envelope(1)}]", "malformed"),
    (f"[{envelope(1)}]", "malformed"),
    (envelope(1, "x").replace('"', "'"), "malformed"),
    (envelope(1, extra=float("nan")), "malformed"),
    ("null", "malformed"),
    ("7", "malformed"),
    ('""', "malformed"),
    ("{}", "bad_topic"),
    (envelope(1).replace("topic", "Topic"), "bad_topic"),
    (envelope(1, topic=7, partition=None), "bad_topic"),
    (envelope(1, partition="0"), "bad_partition"),
    (envelope(1, partition=True), "bad_partition"),
    (envelope(1.0), "bad_offset"),
    (envelope(2**63), "bad_offset"),
    (envelope(1, kafka_timestamp=1743465600), "bad_kafka_timestamp"),
    (envelope(1, kafka_timestamp="2025-04-01T00:00:00"), "bad_kafka_timestamp"),
    (envelope(1, ingested_at="2025-02-30T00:00:00Z"), "bad_ingested_at"),
    (envelope(1, None), "bad_message_value"),
    (envelope(1, message_value={"a": 1}), "bad_message_value"),
]


@pytest.fixture
def target(spark, tmp_path):
    return event_table(spark, f"{tmp_path}/events")


@pytest.fixture
def quarantine(tmp_path):
    return f"{tmp_path}/quarantine"


@pytest.fixture
def folder(spark, tmp_path):
    def write_files(files):
        for name, lines in files.items():
            path = tmp_path / "landing" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
        return LandingFolder(spark, f"{tmp_path}/landing")

    return write_files


def create_landing_export(spark, *batches):
    files = {
        f"part-{9 - batch_id}.json": lines for batch_id, lines in enumerate(batches)
    }
    commits = [
        (name, n, len("".join(files[name])), timestamp_at(0))
        for n, name in enumerate(files)
    ]
    files["part-uncommitted.json"] = [envelope(99)]
    return LandingExport(
        create_lines_df(spark, files), frame(spark, commits, COMMIT_COLUMNS)
    )


def test_line_numbers_are_preserved_across_file_splits(spark, folder):
    files = {
        f"part-{name}.json": [f"{name}{n}" * (n % 4) for n in range(400)]
        for name in "aé"
    }
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    try:
        lines = materialize(folder(files).lines())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_rows(with_line_numbers(lines, lines)) == collect_rows(
        create_lines_df(spark, files)
    )


def test_strict_load_writes_only_valid_batches_in_order(spark, target):
    landing = create_landing_export(
        spark,
        [""],
        [envelope(1, "early")],
        [envelope(2), "torn"],
        [envelope(1, "late"), envelope(3, "")],
    )
    assert collect_rows(load_batches_strictly(landing, target)) == [
        (0, "empty", 0, None, None, 0),
        (1, "loaded", 1, None, None, 1),
        (2, "aborted", 0, "part-7.json", 2, 1),
        (3, "loaded", 2, None, None, 2),
    ]
    assert collect_rows(target.read(), "kafka_offset", "raw_message") == [
        (1, "late"),
        (3, ""),
    ]


def test_strict_load_does_not_create_table_until_a_batch_succeeds(spark, target):
    load_batches_strictly(create_landing_export(spark, [envelope(1), "torn"]), target)
    assert not target.exists()


def test_backfill_updates_loaded_at_only_for_changed_rows_and_is_idempotent(
    spark, tmp_path
):
    rows = [
        event(1, raw_message="TRAB1", tracking_id="TRAB1"),
        event(2, carrier="by hand"),
    ]
    table = import_events(create_events_df(spark, rows), str(tmp_path))
    assert collect_column(backfill(table, timestamp_at(5)), "changed_columns") == [
        ["carrier"]
    ]
    assert collect_rows(table.read(), "kafka_offset", "carrier", "loaded_at") == [
        (1, None, timestamp_at(0)),
        (2, None, timestamp_at(5)),
    ]
    assert backfill(table).isEmpty()


def test_reloading_record_replaces_its_items(spark, tmp_path):
    table = item_table(spark, str(tmp_path))
    initial_records = [
        record(offset, payload(items="Cup\x02Jar")) for offset in range(3)
    ]
    load_items(create_records_df(spark, initial_records), table)
    load_items(
        create_records_df(spark, [record(1, payload(items="Pen")), record(2, "noise")]),
        table,
    )
    assert collect_rows(table.read(), "kafka_offset", "item_no", "item") == [
        (0, 1, "Cup"),
        (0, 2, "Jar"),
        (1, 1, "Pen"),
    ]


def test_rows_failing_quality_checks_are_quarantined(spark, tmp_path):
    valid = {"tracking_id": "TRAB1", "carrier": "DHL", "shipment_status": "Shipped"}
    rows = [
        event(1, **valid),
        event(2, **valid | {"tracking_id": "TRAB1\n", "carrier": None}),
    ]
    check_quality(create_events_df(spark, rows), str(tmp_path))
    assert collect_rows(VersionedTable(spark, str(tmp_path)).read()) == [
        ("scans", 0, 2, ["null_carrier", "invalid_tracking_id"])
    ]
