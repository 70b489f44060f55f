"""End-to-end CLI tests, from ingesting a topic folder to writing a report."""

import pytest

from tests.support import record, create_records_df, collect_rows
from waybill import cli
from waybill.catalog import discover_queries
from waybill.model import EVENT_COLUMNS
from waybill.sources.landing import LandingFolder
from waybill.sources.topics import FolderTopic
from waybill.streaming.shipment_state import read_shipment_state


@pytest.fixture
def waybill(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(command, status=0):
        assert cli.main(command.replace("~", str(tmp_path)).split()) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_pipeline_commands_end_to_end(spark, tmp_path, awkward_dir, waybill):
    backlog_df = create_records_df(spark, [record(0), record(1, None)])
    FolderTopic(spark, f"{tmp_path}/scans").append(backlog_df)
    source_args = "--topic-folder ~/scans --landing ~/landing --checkpoint ~/checkpoint"
    target_args = "--table ~/events --quarantine ~/quarantine"

    assert "Loaded 1 records" in waybill(
        f"run {source_args} {target_args} --start earliest"
    )
    assert "TRAB1" in waybill("latest --table ~/events")
    assert "bad_message_value" in waybill(
        "load --landing ~/landing --table ~/events --strict", 1
    )

    waybill(
        f"publish --topic-folder ~/scans --input {awkward_dir}/outbound_events.parquet"
    )
    waybill(f"ingest {source_args} --mode once")
    assert "Loaded 46 records" in waybill(
        f"load --landing ~/landing {target_args} --incremental"
    )
    assert "Loaded 0 records" in waybill(
        f"run {source_args} {target_args} --incremental"
    )
    assert "Repaired 0 events" in waybill("backfill --table ~/events")
    waybill("compact --landing ~/landing --archive ~/archive")

    waybill(
        "stream shipment-state --topic-folder ~/scans --checkpoint ~/state-checkpoint"
        " --output ~/state --history ~/events --start earliest --mode once --state-partitions 3"
    )
    assert len(list(tmp_path.glob("state-checkpoint/state/0/[0-9]"))) == 3
    assert collect_rows(read_shipment_state(spark, f"{tmp_path}/state"), "events") == [
        (2,)
    ]

    waybill(f"export {source_args} --table ~/events --output ~/dataset")
    exported_df = spark.read.parquet(f"{tmp_path}/dataset/shipment_events.parquet")
    assert exported_df.columns == list(EVENT_COLUMNS)
    assert "message_value" not in waybill("latest --table ~/events")
    waybill("query reconcile_broker_landing_table ~/dataset --output ~/report")
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert collect_rows(report_df, "landed", "loaded", "records") == [
        (False, False, 1),
        (True, True, 46),
    ]


def test_ingest_respects_topics_and_start_options(spark, tmp_path, waybill):
    rows = [record(offset) | {"topic": name} for name in "abc" for offset in (0, 1)]
    FolderTopic(spark, f"{tmp_path}/scans").append(create_records_df(spark, rows))
    waybill(
        "ingest --topic-folder ~/scans --landing ~/landing --checkpoint ~/checkpoint --mode once"
        ' --topics a,b --start {"a":{"0":1},"b":{"0":-2}}'
    )
    envelopes_df = LandingFolder(spark, f"{tmp_path}/landing").envelopes()
    assert collect_rows(envelopes_df, "topic", "offset") == [
        ("a", 1),
        ("b", 0),
        ("b", 1),
    ]


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (
            "ingest --topic-folder ~/t --topics , --landing ~/l --checkpoint ~/c",
            "topics is empty",
        ),
        (
            "ingest --landing ~/landing --checkpoint ~/checkpoint",
            "WAYBILL_KAFKA_SERVERS",
        ),
        ("load --landing ~/landing --database --strict", "WAYBILL_DB_URL"),
        ("load --landing ~/landing --table ~/events", "quarantine"),
        (
            "stream route --output ~/out --checkpoint ~/checkpoint --history ~/old",
            "does not apply",
        ),
        ("latest --table ~/events", "No table"),
    ],
)
def test_missing_or_invalid_settings_report_error(waybill, tmp_path, command, message):
    assert message in waybill(command, status=1)
    assert not list(tmp_path.iterdir())


def test_list_shows_every_query_with_description(waybill):
    descriptions = dict(line.split(": ", 1) for line in waybill("list").splitlines())
    assert list(descriptions) == list(discover_queries())
    assert all(description.endswith(".") for description in descriptions.values())
