"""Helpers for starting streaming queries and replaying stored broker records through them."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from waybill.model import RECORD_KEY
from waybill.session import PARQUET_DEFAULTS
from waybill.settings import require_settings, require_choice
from waybill.sources.files import HadoopFolder
from waybill.sources.topics import FolderTopic
from waybill.workspace import new_scratch_path, session_defaults

ONCE = "once"
CONTINUOUS = "continuous"
MODES = (ONCE, CONTINUOUS)

# Use RocksDB to keep state on disk and off-heap, unless the session overrides these settings.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # RocksDB would otherwise preallocate megabytes of disk for every partition, however small.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

StreamJob = Callable[..., StreamingQuery]


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    mode: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that drains the backlog (``once``) or runs until stopped (``continuous``).

    ``state_partitions`` sets the number of state store partitions for a stateful query and
    defaults to the session's shuffle partition count. Every store commits on every batch, so use
    no more than the stream needs. The number cannot change once it is checkpointed.
    """
    require_settings(checkpoint=checkpoint)
    require_choice("mode", mode, MODES)
    writer = writer.option("checkpointLocation", checkpoint)
    if mode == ONCE:
        writer = writer.trigger(availableNow=True)

    # A query copies the session config at startup, so the overrides can be reverted afterwards.
    shuffle_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
    spark.conf.set(_SHUFFLE_PARTITIONS_CONF, state_partitions or shuffle_partitions)
    try:
        with session_defaults(spark, STATE_DEFAULTS | PARQUET_DEFAULTS):
            return writer.start()
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF, shuffle_partitions)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint: str,
    mode: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch's new or updated rows.

    A batch is reprocessed if the query stopped before committing it, so ``process_batch`` must be
    idempotent.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda df, _: process_batch(df)
    )
    return start_query(stream.sparkSession, writer, checkpoint, mode, state_partitions)


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """Read the query ID, which persists across restarts. Batch IDs are unique only per query."""
    return json.loads(HadoopFolder(spark, checkpoint).read_text("metadata"))["id"]


def deliveries(records: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split records read from Parquet by hash, ignoring timestamp and offset order.

    Each row is assigned independently, so duplicates of a record can land in different splits.
    """
    split_id = pmod(xxhash64(*RECORD_KEY, "_metadata.row_index"), lit(num_splits))
    return [records.filter(split_id == i) for i in range(num_splits)]


def replay(
    job: StreamJob, records: DataFrame, runs: int = 2, **job_kwargs: object
) -> str:
    """Replay stored records through a job and return its output path on shared storage.

    The records are divided into ``runs`` splits. The job processes one split and stops, so every
    run after the first resumes from the checkpoint, as a scheduled job would.
    """
    spark = records.sparkSession
    scratch_path = new_scratch_path(spark, job.__name__)
    topic = FolderTopic(spark, f"{scratch_path}/topic")
    output = f"{scratch_path}/output"
    checkpoint = f"{scratch_path}/checkpoint"
    for split in deliveries(records, runs):
        topic.append(split)
        job(
            topic.stream(), output, checkpoint, mode=ONCE, **job_kwargs
        ).awaitTermination()
    return output
