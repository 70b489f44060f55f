"""Land a topic's records as JSON lines, exactly once and without validation.

Landing before parsing preserves unparseable payloads so they can be reprocessed when the extraction
rules change. The stream is a stateless projection with no shuffle and no filtering.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    date_trunc,
    length,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.text import decode_utf8
from waybill.jobs.lost_offsets import find_lost_offset_ranges
from waybill.model import ENVELOPE_TO_RECORD_KEY, PARTITION_KEY
from waybill.settings import require_settings, require_choice
from waybill.sources import dataset
from waybill.sources.landing import LandingFolder
from waybill.sources.topics import (
    EARLIEST,
    LATEST,
    FolderTopic,
    StartPosition,
    Topic,
    get_committed_offsets,
    get_offsets_for_timestamp,
    with_pending_flag,
)
from waybill.streaming.runner import CONTINUOUS, MODES, ONCE, deliveries, start_query
from waybill.workspace import materialize, new_scratch_path


def to_envelopes(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert batch or streaming records to landing envelopes, keeping ``extra_columns``.

    Timestamps are truncated to milliseconds to match the JSON lines, so jobs that bypass the landing
    folder store the same values. ``message_size_bytes`` counts code points, despite its name.
    """
    return records.select(
        "topic",
        col("partition_id").alias("partition"),
        col("kafka_offset").alias("offset"),
        date_trunc("millisecond", "kafka_timestamp").alias("kafka_timestamp"),
        date_trunc("millisecond", current_timestamp()).alias("ingested_at"),
        decode_utf8("message_key").alias("message_key"),
        decode_utf8("message_value").alias("message_value"),
        *extra_columns,
    ).withColumn("message_size_bytes", length("message_value"))


def start_ingest(
    topic: Topic,
    output: str,
    checkpoint: str,
    mode: str = CONTINUOUS,
    start: StartPosition = LATEST,
) -> StreamingQuery:
    """Start landing a topic in the folder ``output`` and return the running query.

    ``start`` only applies to a new checkpoint. The default skips records already in the topic;
    pass ``"earliest"`` to include them.
    """
    require_settings(topic=topic, output=output, checkpoint=checkpoint)
    require_choice("mode", mode, MODES)
    records = topic.subscribe(start, checkpoint)
    spark = records.sparkSession
    writer = LandingFolder(spark, output).writer(to_envelopes(records))
    return start_query(spark, writer, checkpoint, mode)


def drain(
    topic: Topic, output: str, checkpoint: str, start: StartPosition = LATEST
) -> None:
    """Land all available records after the checkpoint, then return. Raises if the query fails."""
    start_ingest(topic, output, checkpoint, ONCE, start).awaitTermination()


def summarize_landed_partitions(envelopes: DataFrame) -> DataFrame:
    """Summarize the landed lines, offsets and payload characters per partition."""
    return envelopes.groupBy("topic", col("partition").alias("partition_id")).agg(
        count("*").alias("landed_lines"),
        count_distinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        count_if(col("message_value").isNull()).alias("null_payloads"),
        coalesce(F.sum("message_size_bytes"), lit(0)).alias("payload_chars"),
    )


def ingest_drain_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the entire recorded topic and read the envelopes back from the landing folder."""
    return _drain_to_new_folder(
        spark, dataset.open_recorded_topic(spark, data_dir), EARLIEST
    )


def ingest_resume_from_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from another reader's committed offsets without skipping or duplicating records."""
    committed_offsets = get_committed_offsets(
        dataset.checkpoint_offsets(spark, data_dir)
    )
    return _drain_to_new_folder(
        spark, dataset.open_recorded_topic(spark, data_dir), committed_offsets
    )


def ingest_past_lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a reader despite data loss on the broker and return the lost offset ranges."""
    topic = dataset.open_recorded_topic(spark, data_dir)
    committed_offsets = get_committed_offsets(
        dataset.checkpoint_offsets(spark, data_dir)
    )
    landed = _drain_to_new_folder(spark, topic, committed_offsets)
    return find_lost_offset_ranges(
        landed.withColumnsRenamed(ENVELOPE_TO_RECORD_KEY),
        committed_offsets,
        topic.read(),
    )


def ingest_continuous_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land records that arrive while the job runs and while it is down, and count them."""
    folder = new_scratch_path(spark, "ingest")
    topic = FolderTopic(spark, f"{folder}/topic")
    landing = f"{folder}/landing"
    checkpoint = f"{folder}/checkpoint"
    backlog, live_records, downtime_records = deliveries(
        dataset.records(spark, data_dir), 3
    )

    topic.append(backlog)
    with _stop_on_exit(
        start_ingest(topic, landing, checkpoint, start=EARLIEST)
    ) as query:
        query.processAllAvailable()
        topic.append(live_records)
        query.processAllAvailable()
    topic.append(downtime_records)
    with _stop_on_exit(start_ingest(topic, landing, checkpoint)) as query:
        query.processAllAvailable()
    return summarize_landed_partitions(LandingFolder(spark, landing).envelopes())


def ingest_starting_position(
    spark: SparkSession, data_dir: str, reader_starts_at: str = "2025-04-14T00:00:00Z"
) -> DataFrame:
    """Compare what a new reader lands and skips when starting at the earliest or latest offsets.

    The recorded topic is rewound to ``reader_starts_at``, and the rest is appended afterwards.
    """
    records = dataset.records(spark, data_dir)
    offsets_at_start = materialize(
        get_offsets_for_timestamp(records, lit(reader_starts_at).cast("timestamp"))
    )
    flagged = with_pending_flag(records, offsets_at_start)

    folder = new_scratch_path(spark, "ingest")
    topic = FolderTopic(spark, f"{folder}/topic")
    for batch in (flagged.filter(~col("pending")), flagged.filter("pending")):
        topic.append(batch)
        for start in (EARLIEST, LATEST):
            drain(
                topic,
                f"{folder}/{start}/landing",
                f"{folder}/{start}/checkpoint",
                start,
            )

    source_counts = records.groupBy(*PARTITION_KEY).agg(count("*").alias("offered"))
    landed_lines = coalesce("landed_lines", lit(0))

    def summarize_run(start: str) -> DataFrame:
        landed = summarize_landed_partitions(
            LandingFolder(spark, f"{folder}/{start}/landing").envelopes()
        )
        return source_counts.join(landed, list(PARTITION_KEY), "left").select(
            lit(start).alias("starting_position"),
            *PARTITION_KEY,
            landed_lines.alias("landed_lines"),
            (col("offered") - landed_lines).alias("skipped_lines"),
            "first_offset",
        )

    return summarize_run(EARLIEST).unionByName(summarize_run(LATEST))


def secured_broker_subscription(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Drain the given topic, or the recorded topic by default, and count the landed lines.

    Pass a ``KafkaTopic`` to read a broker over SASL and TLS; environment variables are ignored. The
    recorded topic uses no broker or encryption. ``transport`` shows which was used.
    """
    topic = topic or dataset.open_recorded_topic(spark, data_dir)
    landed = summarize_landed_partitions(_drain_to_new_folder(spark, topic, EARLIEST))
    return landed.select(lit(topic.transport).alias("transport"), "*")


def _drain_to_new_folder(
    spark: SparkSession, topic: Topic, start: StartPosition
) -> DataFrame:
    folder = new_scratch_path(spark, "ingest")
    drain(topic, f"{folder}/landing", f"{folder}/checkpoint", start)
    return LandingFolder(spark, f"{folder}/landing").envelopes()


@contextmanager
def _stop_on_exit(query: StreamingQuery) -> Iterator[StreamingQuery]:
    try:
        yield query
    finally:
        query.stop()
