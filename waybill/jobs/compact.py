"""Compact small JSON landing files into a few Parquet files for long-term storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length

from waybill.functions.times import utc_day
from waybill.jobs.validate import is_accepted, judge_lines, quarantine_rejected
from waybill.model import ENVELOPE_COLUMNS, to_ddl
from waybill.operators.groups import join_null_safe
from waybill.settings import require_settings
from waybill.sources import dataset
from waybill.sources.files import HadoopFolder
from waybill.sources.landing import CommittedLanding, FileLedger, LandingExport
from waybill.workspace import cached, materialize, new_scratch_path

PARTITION_COLUMNS = ("topic", "ingest_day")


def compact(landing: CommittedLanding, archive: str) -> None:
    """Append new committed files to the archive without modifying the landing zone.

    Envelopes go to ``<archive>/envelopes/topic=.../ingest_day=...`` as plain Parquet and rejected
    lines to ``<archive>/rejected``. Archived files are tracked in ``<archive>/files`` and not read
    again. Envelopes are deduplicated on all fields, so a failed run is safe to retry.
    """
    require_settings(archive=archive)
    commits = landing.commits()
    spark = commits.sparkSession
    ledger = FileLedger(spark, f"{archive}/files")
    commits = materialize(ledger.unseen(commits))
    with cached(judge_lines(landing.lines_of(commits))) as validated:
        quarantine_rejected(validated, f"{archive}/rejected")
        landed = validated.filter(is_accepted()).select(
            *ENVELOPE_COLUMNS, utc_day("ingested_at").alias("ingest_day")
        )
        new_envelopes = landed.distinct()
        if HadoopFolder(spark, archive).has("envelopes"):
            min_day, max_day = landed.agg(
                F.min("ingest_day"), F.max("ingest_day")
            ).first()
            stored = read_archive(spark, archive).filter(
                col("ingest_day").between(min_day, max_day)
            )
            new_envelopes = join_null_safe(
                new_envelopes, stored, new_envelopes.columns, "left_anti"
            )
        writer = new_envelopes.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(
            *PARTITION_COLUMNS
        )
        writer.mode("append").parquet(f"{archive}/envelopes")
    ledger.record(commits)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived envelopes. Filters on ``topic`` and ``ingest_day`` prune partitions."""
    columns = ENVELOPE_COLUMNS | {"ingest_day": "date"}
    stored = spark.read.schema(to_ddl(columns)).parquet(f"{archive}/envelopes")
    # Empty partition values are read back as null. Topics are never null, so restore them.
    return stored.fillna({"topic": ""}).select(*columns)


def summarize_archive(envelopes: DataFrame) -> DataFrame:
    """Summarize the archived envelopes by topic and day."""
    return envelopes.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("envelopes"),
        count_distinct("partition", "offset").alias("records"),
        F.sum(length("message_value")).alias("payload_chars"),
        F.min("kafka_timestamp").alias("first_sent"),
        F.max("kafka_timestamp").alias("last_sent"),
    )


def compact_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the committed landing lines and return a summary by topic and day."""
    landing = LandingExport(
        dataset.landing_lines(spark, data_dir), dataset.landing_commits(spark, data_dir)
    )
    archive = new_scratch_path(spark, "archive")
    compact(landing, archive)
    return summarize_archive(read_archive(spark, archive))
