"""Read-only landing zone audits and dry runs of the load job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    octet_length,
    size,
    struct,
)

from waybill.functions.columns import all_matching_labels, first_matching_label
from waybill.functions.text import digest
from waybill.functions.times import now
from waybill.jobs.load import count_lines, last_in_file_order, to_events
from waybill.jobs.validate import LINE_KEY, accepted_records, judge_lines
from waybill.model import CONTENT_COLUMNS, RECORD_KEY
from waybill.sources import dataset
from waybill.sources.landing import is_data_file
from waybill.workspace import materialize


def audit_files(lines: DataFrame, commits: DataFrame) -> DataFrame:
    """Reconcile landing files with the commit log and assign each file a ``state``."""
    file_stats = lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        F.sum(octet_length("line_text") + 1).alias("found_bytes"),
    )
    committed_files = commits.select(
        "file_name", "batch_id", col("size_bytes").alias("committed_bytes")
    )
    has_no_lines = col("line_count") == 0
    state = first_matching_label(
        {
            "stray": ~is_data_file(),
            "orphan": col("batch_id").isNull(),
            "empty": has_no_lines & (col("committed_bytes") == 0),
            "missing": has_no_lines,
            "damaged": col("found_bytes") != col("committed_bytes"),
        },
        otherwise="sound",
    )
    return (
        file_stats.join(committed_files, "file_name", "full")
        .fillna(0, ["line_count", "found_bytes"])
        .withColumn("state", state)
        .select(
            "file_name",
            "state",
            "batch_id",
            "line_count",
            "found_bytes",
            "committed_bytes",
        )
    )


def summarize_load(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row of dry-run counts: lines read and rows inserted, updated and untouched."""
    validated_lines = materialize(
        judge_lines(lines).select(
            "file_name", "verdict", "topic", "partition", "offset"
        )
    )
    in_source = col("landed")
    in_target = col("stored")
    upsert_counts = (
        accepted_records(validated_lines)
        .select(*RECORD_KEY, lit(True).alias("is_line"))
        .union(events.select(*RECORD_KEY, lit(False)))
        .groupBy(*RECORD_KEY)
        .agg(
            bool_or("is_line").alias("landed"), bool_or(~col("is_line")).alias("stored")
        )
        .agg(
            count_if(~in_target).alias("inserted"),
            count_if(in_source & in_target).alias("updated"),
            count_if(~in_source).alias("untouched"),
            count("*").alias("target_rows"),
        )
    )
    all_counts = count_lines(validated_lines).unionByName(
        upsert_counts, allowMissingColumns=True
    )
    return all_counts.agg(*(F.max(name).alias(name) for name in all_counts.columns))


def build_change_feed(incoming: DataFrame, events: DataFrame) -> DataFrame:
    """Classify each incoming event as an insert, an update or unchanged.

    An upsert also overwrites with nulls; ``erased_columns`` lists columns that would lose a value.
    """
    existing = events.select(*RECORD_KEY, struct(*CONTENT_COLUMNS).alias("stored"))
    old_row = col("stored")
    changed_flags = {
        n: old_row.isNotNull() & ~col(n).eqNullSafe(old_row[n]) for n in CONTENT_COLUMNS
    }
    erased_flags = {
        n: old_row[n].isNotNull() & col(n).isNull() for n in CONTENT_COLUMNS
    }
    change_type = first_matching_label(
        {"insert": old_row.isNull(), "update": size("changed_columns") > 0},
        otherwise="unchanged",
    )
    return (
        incoming.join(existing, list(RECORD_KEY), "left")
        .withColumns(
            {
                "changed_columns": all_matching_labels(changed_flags),
                "erased_columns": all_matching_labels(erased_flags),
            }
        )
        .select(
            *RECORD_KEY,
            change_type.alias("change"),
            "changed_columns",
            "erased_columns",
        )
    )


def find_replay_conflicts(lines: DataFrame) -> DataFrame:
    """Find records that landed more than once and flag those a full load would leave stale.

    File names are random, so the last line in file order is not necessarily the latest. Duplicates
    are pre-aggregated per payload version, and SHA-256 digests are shuffled instead of payloads.
    """
    versions = materialize(
        accepted_records(judge_lines(lines))
        .groupBy(*RECORD_KEY, "file_name", digest("message_value").alias("payload"))
        .agg(
            count("*").alias("copies"),
            F.min("ingested_at").alias("first_at"),
            F.max("ingested_at").alias("last_at"),
            F.max("line_no").alias("line_no"),
        )
    )
    record_stats = versions.groupBy(*RECORD_KEY).agg(
        F.sum("copies").alias("copies"),
        count_distinct("file_name").alias("files"),
        F.min("first_at").alias("first_ingested_at"),
        F.max("last_at").alias("last_ingested_at"),
        F.max("file_name").alias("winning_file"),
    )
    payload_stats = (
        versions.groupBy(*RECORD_KEY, "payload")
        .agg(
            F.max("last_at").alias("last_at"),
            F.max(struct(*LINE_KEY)).alias("last_line"),
        )
        .groupBy(*RECORD_KEY)
        .agg(
            count("*").alias("payload_versions"),
            max_by("last_at", "last_line").alias("winner_last_at"),
        )
    )
    return (
        record_stats.filter(col("copies") > 1)
        .join(payload_stats, list(RECORD_KEY))
        .select(
            *RECORD_KEY,
            "copies",
            "files",
            "payload_versions",
            "first_ingested_at",
            "last_ingested_at",
            "winning_file",
            (col("winner_last_at") < col("last_ingested_at")).alias("stale_winner"),
        )
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's state to verify that the directory matches the commit log."""
    return audit_files(
        dataset.landing_lines(spark, data_dir), dataset.landing_commits(spark, data_dir)
    )


def load_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize in one row the lines a load would read and the event rows it would affect."""
    return summarize_load(
        dataset.landing_lines(spark, data_dir), dataset.events(spark, data_dir)
    )


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load's changes per key before the upsert permanently overwrites stored values."""
    deduplicated = last_in_file_order(
        judge_lines(dataset.landing_lines(spark, data_dir))
    )
    return build_change_feed(
        to_events(deduplicated, now()), dataset.events(spark, data_dir)
    )


def replayed_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records with multiple landing lines, flagging those a full load would leave stale."""
    return find_replay_conflicts(dataset.landing_lines(spark, data_dir))
