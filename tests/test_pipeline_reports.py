"""Tests for the offset, landing file and data quality reports against hand-computed results.

All payloads and input lines, including malformed ones, are synthetic.
"""

import hashlib
from datetime import date

from tests.support import (
    timestamp_at,
    envelope,
    event,
    create_events_df,
    frame,
    create_lines_df,
    record,
    create_records_df,
    collect_rows,
)
from waybill.jobs.lost_offsets import find_lost_offset_ranges
from waybill.model import BUSINESS_FIELDS, CHECKPOINT_COLUMNS, COMMIT_COLUMNS
from waybill.plans import landing_audit, offsets, payloads, quality
from waybill.sources.topics import get_committed_offsets


def checkpoint(spark, *rows):
    """Build a checkpoint DataFrame from (batch, partition, end offset, committed) tuples."""
    entries = [
        (batch, "scans", partition, end, timestamp_at(0), committed)
        for batch, partition, end, committed in rows
    ]
    return frame(spark, entries, CHECKPOINT_COLUMNS)


def commits(spark, *rows):
    return frame(spark, [(*row, timestamp_at(0)) for row in rows], COMMIT_COLUMNS)


def stored(spark, *rows):
    return create_events_df(
        spark, [event(n, **fields) for n, fields in enumerate(rows)]
    )


def test_lost_offsets_are_expired_only_if_broker_retains_no_older_offsets(spark):
    def make_records(offsets_by_partition):
        rows = [
            record(n, partition=p)
            for p, values in enumerate(offsets_by_partition)
            for n in values
        ]
        return create_records_df(spark, rows)

    checkpoint_df = checkpoint(
        spark, (0, 0, 5, True), (1, 0, 9, False), (0, 1, 5, True)
    )
    landed = make_records([[8, 8, 9, 11], [7], [3, 4]])
    retained = make_records([[8, 9, 11], [2, 7], [3, 4]])
    assert collect_rows(
        find_lost_offset_ranges(landed, get_committed_offsets(checkpoint_df), retained)
    ) == [
        ("scans", 0, 5, 7, 3, "expired"),
        ("scans", 0, 10, 10, 1, "hole"),
        ("scans", 1, 5, 6, 2, "hole"),
    ]


def test_consumer_lag_is_non_negative_and_deduplicates_redeliveries(spark):
    rows = [record(4, "old"), *[record(5, "é", 2)] * 2, record(8, None, 1)]
    rows += [record(3, "abc", partition=1), record(3, "abc", partition=2)]
    checkpoint_df = checkpoint(
        spark, (0, 0, 5, True), (1, 0, 9, False), (0, 1, 50, True), (0, 3, 7, True)
    )
    assert collect_rows(
        offsets.compute_consumer_lag(create_records_df(spark, rows), checkpoint_df)
    ) == [
        ("scans", 0, 5, 4, 9, 4, 2, 2, timestamp_at(1)),
        ("scans", 1, 50, 3, 4, 0, 0, 0, None),
        ("scans", 2, None, 3, 4, 1, 1, 3, timestamp_at(0)),
        ("scans", 3, 7, None, None, 0, 0, 0, None),
    ]


def test_offset_gaps_are_detected_per_partition(spark):
    rows = [event(3), event(4, kafka_timestamp=None), event(6, 2), event(2**32, 3)]
    events = create_events_df(spark, [*rows, event(5, partition_id=1)])
    assert collect_rows(offsets.find_offset_gaps(events)) == [
        ("scans", 0, 5, 5, 1, None, timestamp_at(2)),
        ("scans", 0, 7, 2**32 - 1, 2**32 - 7, timestamp_at(2), timestamp_at(3)),
    ]


def test_lateness_thresholds_are_exclusive(spark):
    rows = [
        record(n, hours=hours) for n, hours in enumerate([0, 0, -1 / 60, -1, -24, 5])
    ]
    assert collect_rows(
        offsets.profile_lateness(create_records_df(spark, rows * 2))
    ) == [("scans", 0, 6, 3, 2, 1, 0, 86_400_000)]


def test_each_record_is_reconciled_once(spark):
    stages = {"on_broker": [1, 2, 2, 3, 9], "landed": [2, 3], "loaded": [0, 3]}
    stage_dfs = {
        name: create_records_df(spark, map(record, values))
        for name, values in stages.items()
    }
    assert collect_rows(offsets.reconcile_stages(**stage_dfs)) == [
        ("scans", 0, False, False, True, 1, 0, 0),
        ("scans", 0, True, False, False, 2, 1, 9),
        ("scans", 0, True, True, False, 1, 2, 2),
        ("scans", 0, True, True, True, 1, 3, 3),
    ]


def test_batch_audit_includes_start_offset_and_excludes_end_offset(spark):
    checkpoint_df = checkpoint(
        spark, (0, 0, 5, True), (1, 0, 9, True), (2, 0, 3, False)
    )
    landed_offsets = [[1, 4], [4, 5, 5, 8, 9], [4], [7], [6]]
    files = {
        f"part-{n}.json": [*map(envelope, batch), "torn"]
        for n, batch in enumerate(landed_offsets)
    }
    commit_log = commits(spark, *((f"part-{n}.json", n, 1) for n in range(4)))
    assert collect_rows(
        offsets.audit_batches(checkpoint_df, commit_log, create_lines_df(spark, files))
    ) == [
        (0, "scans", 0, None, 5, True, 2, 0, 0, None),
        (1, "scans", 0, 5, 9, True, 2, 1, 2, 2),
        (2, "scans", 0, 9, 3, False, 0, 0, 1, 0),
        (3, "scans", 0, None, None, None, 0, 0, 1, None),
    ]


def test_file_audit_reports_all_landing_file_states(spark):
    files = {"old/part-a.json": ["x"], "part-b.json": ["x"], "part-e.json": ["é"]}
    sizes = {"old/part-a.json": 2, "part-c.json": 0, "part-d.json": 9, "part-e.json": 2}
    lines = create_lines_df(spark, files | {"part-f.json": ["é", ""]})
    commit_log = commits(
        spark, *((name, 7, n) for name, n in (sizes | {"part-f.json": 4}).items())
    )
    assert collect_rows(landing_audit.audit_files(lines, commit_log)) == [
        ("old/part-a.json", "stray", 7, 1, 2, 2),
        ("part-b.json", "orphan", None, 1, 2, None),
        ("part-c.json", "empty", 7, 0, 0, 0),
        ("part-d.json", "missing", 7, 0, 0, 9),
        ("part-e.json", "damaged", 7, 1, 3, 2),
        ("part-f.json", "sound", 7, 2, 4, 4),
    ]


def test_retained_record_is_stale_only_if_latest_payloads_differ(spark):
    later = {"ingested_at": "2025-04-01T02:00:00Z"}
    files = {
        "part-a.json": [
            envelope(1, "new", **later),
            envelope(2, "same", **later),
            envelope(3),
        ],
        "part-b.json": [envelope(1, "old"), envelope(2, "other"), envelope(2, "same")],
    }
    assert collect_rows(
        landing_audit.find_replay_conflicts(create_lines_df(spark, files))
    ) == [
        ("scans", 0, 1, 2, 2, 2, timestamp_at(1), timestamp_at(2), "part-b.json", True),
        (
            "scans",
            0,
            2,
            3,
            2,
            2,
            timestamp_at(1),
            timestamp_at(2),
            "part-b.json",
            False,
        ),
    ]


def test_nulls_pass_validity_checks_and_empty_strings_count_as_present(spark, tmp_path):
    valid = dict(zip(BUSINESS_FIELDS, ["TRAB1", "ok", "DHL", "Box", "NY", "Shipped"]))
    sent_after_ingest = {"carrier": " DHL", "kafka_timestamp": timestamp_at(1)}
    events = stored(
        spark,
        valid,
        dict.fromkeys(BUSINESS_FIELDS, ""),
        sent_after_ingest,
        {"ingested_at": None},
    )
    checks = quality.check_quality(events, str(tmp_path))
    assert collect_rows(checks, "check_name", "failed_rows", "failed_share") == [
        ("invalid_carrier", 2, 0.5),
        ("invalid_destination", 1, 0.25),
        ("invalid_status", 1, 0.25),
        ("invalid_tracking_id", 1, 0.25),
        ("null_carrier", 1, 0.25),
        ("null_status", 2, 0.5),
        ("null_timestamp", 1, 0.25),
        ("null_tracking_id", 2, 0.5),
        ("sent_after_ingest", 1, 0.25),
    ]
    assert collect_rows(quality.compute_field_coverage(events)) == [
        ("scans", None, 1, 0, 0, 0, 0, 0, 0, 0, 1, 0.0),
        ("scans", date(2025, 4, 1), 3, 2, 2, 3, 2, 2, 2, 2, 0, 2 / 3),
    ]


def test_unrecognized_statuses_are_extracted_from_trailing_payload_words(spark):
    texts = ["x|En Route\n", "x| Held  up 7_", "Held  up", "123"]
    rows = [
        {"tracking_id": "A", "raw_message": text, "hours": n}
        for n, text in enumerate(texts)
    ]
    assert collect_rows(
        quality.find_unrecognized_statuses(stored(spark, *rows, {"raw_message": "x"}))
    ) == [
        ("En Route", True, 1, 1, timestamp_at(0), timestamp_at(0)),
        ("Held  up", False, 2, 1, timestamp_at(1), timestamp_at(2)),
    ]


def test_groups_fully_unparsed_payloads_by_shape(spark):
    rows = [{"raw_message": text} for text in ["fan=12", "", "é\x01a 1"]]
    rows += [
        {"raw_message": "Z=7", "topic": "other"},
        {"raw_message": "a=1", "carrier": ""},
    ]
    assert collect_rows(quality.group_unparsed_by_shape(stored(spark, *rows))) == [
        ("", 1, 1, 0.25, ""),
        ("a=9", 2, 2, 0.5, "Z=7"),
        ("|a 9", 1, 1, 0.25, "é\x01a 1"),
    ]


def test_review_sample_selects_lowest_hashes_per_pattern(spark):
    events = stored(spark, *[{}] * 30, {"carrier": "", "shipment_status": "Shipped"})
    hash_order = sorted(
        range(30), key=lambda n: hashlib.sha256(f"scans:0:{n}".encode()).hexdigest()
    )
    assert collect_rows(
        quality.sample_by_parse_outcome(events), "pattern", "draw_no", "kafka_offset"
    ) == [
        *(("000000", rank, offset) for rank, offset in enumerate(hash_order[:25], 1)),
        ("001001", 1, 30),
    ]


def test_producer_retries_match_on_topic_timestamp_and_payload(spark):
    duplicates = [{"partition_id": 1}, {}, {}]
    others = [
        {"raw_message": " "},
        {"hours": 1},
        {"topic": "b"},
        *[{"kafka_timestamp": None}] * 2,
    ]
    assert collect_rows(
        quality.find_producer_retries(stored(spark, *duplicates, *others))
    ) == [
        ("scans", 0, 2, 0, 1, 3),
        ("scans", 1, 0, 0, 1, 3),
    ]


def test_text_views_count_code_points_and_bytes_separately(spark):
    values = ["a\x00📦\n", b"\xff", "", None]
    records = create_records_df(
        spark, [record(n, value) for n, value in enumerate(values)] * 2
    )
    assert [row[3:] for row in collect_rows(payloads.build_text_views(records))] == [
        ("a|||", "a📦\n", 4, 7, 1, True),
        ("|", "\ufffd", 1, 1, 0, False),
        ("", "", 0, 0, 0, True),
    ]


def test_key_agreement_reports_all_match_categories(spark):
    pairs = [(b"TRAB1", value) for value in ("TRAB1", "TRAB10", "TRAB2", "trab1", None)]
    pairs += [(b"TRAB2", "TRAB2"), (b"TRAB1\n", "TRAB1"), (None, "")]
    rows = [record(n, value, key=key) for n, (key, value) in enumerate(pairs)]
    assert collect_rows(
        payloads.measure_key_agreement(create_records_df(spark, rows * 2))
    ) == [
        ("scans", "different", 1, 1),
        ("scans", "equal", 2, 2),
        ("scans", "extra_digits", 1, 1),
        ("scans", "key_only", 1, 1),
        ("scans", "neither", 1, 0),
        ("scans", "payload_only", 1, 0),
    ]
