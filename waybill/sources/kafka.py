"""Kafka source and sink, connected over TLS with username and password authentication.

Requires Spark's Kafka connector, ``org.apache.spark:spark-sql-kafka-0-10_2.13``, on the classpath.
"""

import json
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from waybill.settings import SettingsError, require_settings
from waybill.sources.topics import (
    EARLIEST,
    EARLIEST_OFFSET,
    StartPosition,
    parse_explicit_offsets,
    parse_topic_names,
)

CONNECTOR = "kafka"
SECURITY_PROTOCOL = "SASL_SSL"

_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


@dataclass(frozen=True)
class BrokerSettings:
    """Connection settings for one or more comma-separated topics. ``repr`` omits the secrets.

    ``ca_certificate`` is PEM text, so executors need no certificate file. ``partitions`` is the
    partition count of each topic, required only to resume from a table of offsets.
    ``max_records_per_batch`` splits a large backlog into separately committed micro-batches.
    """

    servers: str
    topic: str
    user: str
    password: str = field(repr=False)
    ca_certificate: str = field(repr=False)
    partitions: int | None = None
    max_records_per_batch: int | None = None

    def __post_init__(self) -> None:
        require_settings(
            servers=self.servers,
            topic=self.topic,
            user=self.user,
            password=self.password,
            ca_certificate=self.ca_certificate,
        )
        for name in parse_topic_names(self.topic):
            if not re.fullmatch(r"[A-Za-z0-9._-]{1,249}", name):
                raise SettingsError(f"Not a valid topic name: {name!r}")
        if "BEGIN CERTIFICATE" not in self.ca_certificate:
            raise SettingsError("ca_certificate must be a certificate in PEM form")

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "BrokerSettings":
        """Read the ``WAYBILL_KAFKA_*`` variables, which keep secrets off the command line."""
        names = ("SERVERS", "TOPIC", "USER", "PASSWORD", "CA_FILE")
        values = {
            f"WAYBILL_KAFKA_{n}": environment.get(f"WAYBILL_KAFKA_{n}") for n in names
        }
        require_settings(**values)
        servers, topic, user, password, ca_file = values.values()
        partitions, max_records = (
            int(environment.get(f"WAYBILL_KAFKA_{name}") or 0) or None
            for name in ("PARTITIONS", "MAX_RECORDS_PER_BATCH")
        )
        certificate = Path(ca_file).read_text(encoding="utf-8")
        return cls(servers, topic, user, password, certificate, partitions, max_records)

    def connection_options(self) -> dict[str, str]:
        """Return the connector options shared by readers and writers."""
        login = f"username={_quote_jaas_value(self.user)} password={_quote_jaas_value(self.password)}"
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": SECURITY_PROTOCOL,
            "kafka.ssl.truststore.type": "PEM",
            "kafka.ssl.truststore.certificates": self.ca_certificate.strip(),
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": f"{_LOGIN_MODULE} required {login};",
        }


class KafkaTopic:
    """Topics on a broker. ``records_per_task`` splits a hot partition across several tasks."""

    transport = SECURITY_PROTOCOL

    def __init__(
        self,
        spark: SparkSession,
        settings: BrokerSettings,
        records_per_task: int = 1_000_000,
    ):
        self.spark = spark
        self.settings = settings
        self.topics = parse_topic_names(settings.topic)
        self.records_per_task = records_per_task

    def read(self) -> DataFrame:
        """Read all records currently in the topic as a batch."""
        reader = self.spark.read.format(CONNECTOR).options(
            **self.reader_options(EARLIEST)
        )
        return _to_records(reader.load())

    def subscribe(self, start: StartPosition, checkpoint: str) -> DataFrame:
        """Stream the topic's records, skipping expired offsets instead of failing.

        The connector gives the offsets in the query's checkpoint precedence over ``start``.
        """
        reader = self.spark.readStream.format(CONNECTOR).options(
            **self.reader_options(start)
        )
        return _to_records(reader.load())

    def publish(self, messages: DataFrame) -> None:
        """Send every row and wait for all in-sync replicas; task retries can send duplicates."""
        writer = messages.select("key", "value").write.format(CONNECTOR).mode("append")
        writer.options(**self.writer_options()).save()

    def reader_options(self, start: StartPosition) -> dict[str, str]:
        """Return the connector options for reading from the starting position."""
        options = self.settings.connection_options() | {
            "subscribe": ",".join(self.topics),
            "startingOffsets": self._starting_offsets(start),
            "failOnDataLoss": "false",
            "maxRecordsPerPartition": str(self.records_per_task),
        }
        if self.settings.max_records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.settings.max_records_per_batch)
        return options

    def writer_options(self) -> dict[str, str]:
        """Return the connector options for an idempotent producer with ``acks=all``."""
        if len(self.topics) > 1:
            raise SettingsError("Messages are published to one topic, not to a list")
        return self.settings.connection_options() | {
            "topic": self.topics[0],
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
        }

    def _starting_offsets(self, start: StartPosition) -> str:
        """Format ``startingOffsets``. The connector fails up front if a partition is omitted."""
        if isinstance(start, DataFrame):
            return json.dumps(self._completed(start))
        offsets = parse_explicit_offsets(start)
        if offsets is None:
            return start
        if missing_topics := [topic for topic in self.topics if not offsets.get(topic)]:
            raise SettingsError(
                f"The starting offsets omit {', '.join(missing_topics)}"
            )
        return json.dumps({topic: offsets[topic] for topic in self.topics})

    def _completed(self, positions: DataFrame) -> dict[str, dict[int, int]]:
        """Return a starting offset for every partition, defaulting to the earliest offset."""
        partitions = self.settings.partitions
        require_settings(partitions=partitions)
        offsets = {
            name: dict.fromkeys(range(partitions), EARLIEST_OFFSET)
            for name in self.topics
        }
        is_subscribed = col("topic").isin(self.topics) & (
            col("partition_id") < partitions
        )
        for row in positions.filter(
            is_subscribed & col("next_offset").isNotNull()
        ).collect():
            offsets[row.topic][row.partition_id] = row.next_offset
        return offsets


def _to_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("kafka_offset"),
        col("timestamp").alias("kafka_timestamp"),
        col("key").alias("message_key"),
        col("value").alias("message_value"),
    )


def _quote_jaas_value(value: str) -> str:
    """Quote a JAAS config value, escaping characters that would terminate the string early."""
    escapes = {"\\": "\\\\", '"': '\\"', "\n": "\\n", "\r": "\\r"}
    return f'"{value.translate(str.maketrans(escapes))}"'
