"""Topic interface, offset helpers and a Parquet-backed topic implementation."""

import json
import re
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    from_json,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from waybill.model import PARTITION_KEY, RECORD_COLUMNS, to_ddl
from waybill.operators.groups import lookup_join
from waybill.settings import SettingsError, require_settings
from waybill.sources.files import HadoopFolder
from waybill.sources.table import VersionedTable

EARLIEST = "earliest"
LATEST = "latest"

# Sentinel values for earliest and latest in per-partition offsets.
EARLIEST_OFFSET = -2
LATEST_OFFSET = -1

# Starting position for a consumer with no checkpoint: "earliest" or "latest"; JSON offsets such as
# {"scans": {"0": 23, "1": -2}}, which must list every partition; or a DataFrame of topic,
# partition_id and next_offset, where unlisted partitions are read from the beginning.
StartPosition = str | DataFrame

_ROW_IN_TASK_MASK = (1 << 33) - 1


class Topic(Protocol):
    """Broker interface used by the ingest and publish jobs."""

    transport: str

    def read(self) -> DataFrame:
        """Read all records currently in the topic as a batch."""

    def subscribe(self, start: StartPosition, checkpoint: str) -> DataFrame:
        """Return a stream of records. ``start`` applies only to a new checkpoint."""

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's binary ``key`` and ``value``, blocking until all are stored."""


def parse_topic_names(topics: str | None) -> list[str]:
    """Parse a comma-separated list into sorted, distinct, trimmed topic names."""
    names = sorted({name.strip(" ") for name in (topics or "").split(",")} - {""})
    if not names:
        raise SettingsError("The list of topics is empty")
    return names


def parse_explicit_offsets(start: StartPosition) -> dict[str, dict[str, int]] | None:
    """Parse JSON offsets by topic and partition, or return None for other start positions.

    Raises ``SettingsError`` if the offsets are malformed.
    """
    if isinstance(start, DataFrame) or start in (EARLIEST, LATEST):
        return None
    try:
        offsets = json.loads(start)
        entries = [
            entry for partitions in offsets.values() for entry in partitions.items()
        ]
    except (TypeError, ValueError, AttributeError):
        raise SettingsError(
            f"The starting position must be {EARLIEST}, {LATEST} or offsets in JSON, not {start!r}"
        ) from None
    for partition, offset in entries:
        is_valid_offset = type(offset) is int and EARLIEST_OFFSET <= offset < 1 << 63
        if not (is_valid_offset and re.fullmatch(r"0|[1-9][0-9]{0,17}", partition)):
            raise SettingsError(
                f"Not a partition and its starting offset: {partition}: {offset!r}"
            )
    return offsets


def get_end_offsets(records: DataFrame) -> DataFrame:
    """Return each partition's end offset (highest offset + 1)."""
    return records.groupBy(*PARTITION_KEY).agg(
        (F.max("kafka_offset") + 1).alias("next_offset")
    )


def get_offsets_for_timestamp(records: DataFrame, timestamp: Column) -> DataFrame:
    """Return each partition's first offset at or after ``timestamp``, or its end offset if none."""
    first_offset = F.min(when(col("kafka_timestamp") >= timestamp, col("kafka_offset")))
    return records.groupBy(*PARTITION_KEY).agg(
        coalesce(first_offset, F.max("kafka_offset") + 1).alias("next_offset")
    )


def get_committed_offsets(checkpoint_offsets: DataFrame) -> DataFrame:
    """Return the end offset of each partition's last committed batch, or null if it has none."""
    committed_batch = when(col("is_committed"), col("batch_id"))
    return checkpoint_offsets.groupBy(*PARTITION_KEY).agg(
        max_by("end_offset", committed_batch).alias("next_offset")
    )


def with_pending_flag(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Add a ``pending`` flag marking records that a consumer at ``positions`` has not yet read."""
    is_pending = col("kafka_offset") >= col("next_offset")
    return (
        lookup_join(records, positions, PARTITION_KEY, spread_by=["kafka_offset"])
        .withColumn("pending", coalesce(is_pending, lit(True)))
        .drop("next_offset")
    )


class FolderTopic:
    """A topic backed by Parquet files, for replays, backfills and runs without a broker.

    ``topics`` is an optional comma-separated list of topic names to filter reads by.
    """

    transport = "folder"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        topics: str | None = None,
        max_files_per_batch: int | None = None,
    ):
        require_settings(topic_folder=path)
        self.spark = spark
        self.path = path
        self.topics = None if topics is None else parse_topic_names(topics)
        self.max_files_per_batch = max_files_per_batch

    def read(self) -> DataFrame:
        """Read all records currently in the topic as a batch."""
        return self._subscribed(
            self.spark.read.schema(to_ddl(RECORD_COLUMNS)).parquet(self.path)
        )

    def stream(self) -> DataFrame:
        """Return a stream of all existing and newly arriving records."""
        reader = self.spark.readStream.schema(to_ddl(RECORD_COLUMNS))
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return self._subscribed(reader.parquet(self.path))

    def subscribe(self, start: StartPosition, checkpoint: str) -> DataFrame:
        """Return a stream of records beginning at ``start``.

        The position is resolved to offsets once and saved in the checkpoint, so a restart reuses
        the original starting offsets even if ``start`` has changed.
        """
        offsets = parse_explicit_offsets(start)
        positions = VersionedTable(self.spark, f"{checkpoint}/starting_offsets")
        is_new = not positions.exists() and not HadoopFolder(
            self.spark, checkpoint
        ).has("metadata")
        if is_new and isinstance(start, DataFrame):
            positions.replace(start.select(*PARTITION_KEY, "next_offset"))
        elif is_new and start == LATEST:
            positions.replace(get_end_offsets(self.read()))
        elif is_new and offsets is not None:
            positions.replace(self._positions(offsets))
        if not positions.exists():
            return self.stream()
        return (
            with_pending_flag(self.stream(), positions.read())
            .filter("pending")
            .drop("pending")
        )

    def append(self, records: DataFrame) -> None:
        """Append records that already have a partition, offset and timestamp."""
        records.select(*RECORD_COLUMNS).write.mode("append").parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append messages as new records, using the folder name as the topic name.

        Each write task maps to its own topic partition and assigns offsets above the current
        maximum, so no shuffle is needed and a retried task cannot collide with another task.
        """
        HadoopFolder(self.spark, self.path).create()
        (first_offset,) = (
            self.read().agg(coalesce(F.max("kafka_offset") + 1, lit(0))).first()
        )
        row_in_task = monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK)
        self.append(
            messages.select(
                lit(self.path.rstrip("/").rpartition("/")[2]).alias("topic"),
                spark_partition_id().cast("bigint").alias("partition_id"),
                (row_in_task + first_offset).alias("kafka_offset"),
                current_timestamp().alias("kafka_timestamp"),
                col("key").alias("message_key"),
                col("value").alias("message_value"),
            )
        )

    def _subscribed(self, records: DataFrame) -> DataFrame:
        return (
            records.filter(col("topic").isin(self.topics)) if self.topics else records
        )

    def _positions(self, offsets: dict[str, dict[str, int]]) -> DataFrame:
        offsets_by_topic = from_json(
            lit(json.dumps(offsets)), "map<string, map<string, bigint>>"
        )
        offset = offsets_by_topic[col("topic")][col("partition_id").cast("string")]
        end_offsets = get_end_offsets(self.read())
        if (
            missing := end_offsets.filter(offset.isNull())
            .orderBy(*PARTITION_KEY)
            .first()
        ):
            raise SettingsError(
                f"The starting offsets omit partition {missing.partition_id} of {missing.topic}"
            )
        start = when(offset == LATEST_OFFSET, col("next_offset")).when(
            offset >= 0, offset
        )
        return end_offsets.withColumn("next_offset", start)
