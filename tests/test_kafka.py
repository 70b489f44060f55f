"""Tests for the Kafka source using a fake Spark connector; no broker is contacted.

Hosts, credentials and the certificate are dummy test values.
"""

import json
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.support import START, collect_rows
from waybill.jobs.ingest import secured_broker_subscription
from waybill.settings import SettingsError
from waybill.sources.checkpoints import read_checkpoint
from waybill.sources.kafka import BrokerSettings, KafkaTopic
from waybill.sources.topics import LATEST, get_committed_offsets

CERTIFICATE = "-----BEGIN CERTIFICATE-----\nmade up\n-----END CERTIFICATE-----"
SETTINGS = BrokerSettings(
    "broker.invalid:9093", "scans", "reader", "made-up", CERTIFICATE
)
SECURITY_OPTIONS = {
    "kafka.security.protocol": "SASL_SSL",
    "kafka.sasl.mechanism": "PLAIN",
    "kafka.ssl.truststore.type": "PEM",
    "kafka.ssl.truststore.certificates": CERTIFICATE,
}

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeKafkaDataSource(DataSource):
    """Serves two records and saves its options to the directory set as the bootstrap server."""

    @classmethod
    def name(cls):
        return "stand_in"

    def schema(self):
        return (
            "key binary, value binary, topic string, partition int, offset long, "
            "timestamp timestamp"
        )

    def simpleStreamReader(self, schema):
        self.note_options()
        return FakeKafkaStreamReader()

    def writer(self, schema, overwrite):
        assert schema.simpleString() == "struct<key:binary,value:binary>"
        self.note_options()
        return FakeKafkaWriter()

    def note_options(self):
        output_dir = Path(self.options["kafka.bootstrap.servers"])
        (output_dir / "options.json").write_text(json.dumps(dict(self.options)))


class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"next": 7}

    def read(self, start):
        return self.readBetweenOffsets(start, {"next": 9}), {"next": 9}

    def readBetweenOffsets(self, start, end):
        offsets = range(start["next"], end["next"])
        return iter([(None, b"abc", "scans", 3, offset, START) for offset in offsets])


class FakeKafkaWriter(DataSourceWriter):
    def write(self, iterator):
        assert all(row.key.startswith(b"event-") for row in iterator)
        return WriterCommitMessage()


@pytest.fixture
def connected(spark, tmp_path, monkeypatch):
    (tmp_path / "ca.pem").write_text(f"{CERTIFICATE}\n")
    env_vars = {
        "SERVERS": tmp_path,
        "TOPIC": "scans",
        "USER": "reader",
        "PASSWORD": "made-up",
    }
    for name, value in (env_vars | {"CA_FILE": tmp_path / "ca.pem"}).items():
        monkeypatch.setenv(f"WAYBILL_KAFKA_{name}", str(value))
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr("waybill.sources.kafka.CONNECTOR", FakeKafkaDataSource.name())
    return lambda: json.loads((tmp_path / "options.json").read_text())


@pytest.fixture
def broker(spark, connected):
    return KafkaTopic(spark, BrokerSettings.from_environment())


def test_subscription_uses_sasl_ssl_and_tolerates_data_loss(
    spark, connected, broker, awkward_dir
):
    summary_df = secured_broker_subscription(spark, awkward_dir, broker)
    assert collect_rows(summary_df) == [("SASL_SSL", "scans", 3, 2, 2, 7, 8, 0, 6)]
    expected = {
        "subscribe": "scans",
        "startingoffsets": "earliest",
        "failondataloss": "false",
    }
    assert connected().items() >= (SECURITY_OPTIONS | expected).items()


@pytest.mark.parametrize("query", [secured_broker_subscription])
def test_env_vars_alone_do_not_connect_to_broker(spark, connected, awkward_dir, query):
    assert set(collect_rows(query(spark, awkward_dir), "transport")) == {("folder",)}
    with pytest.raises(FileNotFoundError):
        connected()


def test_multiple_topics_support_explicit_offsets_but_reject_writes(spark):
    multi_topic = KafkaTopic(spark, replace(SETTINGS, topic="scans, freight,,scans"))
    offsets = {"scans": {"0": 23, "1": -2}, "freight": {"0": -1}}
    options = multi_topic.reader_options(json.dumps(offsets | {"other": {"0": 1}}))
    assert options["subscribe"] == "freight,scans"
    assert json.loads(options["startingOffsets"]) == offsets
    with pytest.raises(SettingsError, match="omit freight"):
        multi_topic.reader_options('{"scans": {"0": 23}}')
    with pytest.raises(SettingsError, match="one topic"):
        multi_topic.writer_options()


def test_password_is_escaped_in_jaas_config_and_hidden_from_repr():
    settings = replace(SETTINGS, password='a"; x="\\')
    jaas = settings.connection_options()["kafka.sasl.jaas.config"]
    assert jaas.endswith(
        'PlainLoginModule required username="reader" password="a\\"; x=\\"\\\\";'
    )
    assert SETTINGS.password not in repr(SETTINGS)


@pytest.mark.parametrize(
    "change",
    [
        {"servers": " "},
        {"user": None},
        {"topic": "two words"},
        {"ca_certificate": "ca.pem"},
    ],
)
def test_invalid_settings_fail_fast(change):
    with pytest.raises(SettingsError):
        replace(SETTINGS, **change)


def test_error_lists_all_missing_env_vars():
    with pytest.raises(
        SettingsError, match="WAYBILL_KAFKA_SERVERS, WAYBILL_KAFKA_USER"
    ):
        BrokerSettings.from_environment({"WAYBILL_KAFKA_TOPIC": "scans"})


def test_max_offsets_per_trigger_is_set_only_when_configured(spark):
    rate_limited = KafkaTopic(spark, replace(SETTINGS, max_records_per_batch=500))
    assert rate_limited.reader_options(LATEST)["maxOffsetsPerTrigger"] == "500"
    assert "maxOffsetsPerTrigger" not in KafkaTopic(spark, SETTINGS).reader_options(
        LATEST
    )


def test_new_reader_resumes_from_committed_checkpoint_offsets(spark, tmp_path):
    header = (
        'v1\n{"batchWatermarkMs":0,"batchTimestampMs":1,"conf":{"some.setting":"2"}}\n'
    )
    files = {
        "offsets/0": header + '{"scans":{"0":5,"2":5000000000},"other":{"1":3}}',
        "offsets/1": header + '{"scans":{"0":9,"1":4}}',
        "commits/0": "v1\n{}",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    committed_offsets = get_committed_offsets(read_checkpoint(spark, str(tmp_path)))

    options = KafkaTopic(spark, replace(SETTINGS, partitions=3)).reader_options(
        committed_offsets
    )
    offsets = json.loads(options["startingOffsets"])
    assert offsets == {"scans": {"0": 5, "1": -2, "2": 5_000_000_000}}
    with pytest.raises(SettingsError, match="partitions"):
        KafkaTopic(spark, SETTINGS).reader_options(committed_offsets)
