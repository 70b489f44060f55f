"""Batch loads driven by the landing writer's commit log instead of a full folder scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, unix_micros, when

from waybill.functions.columns import first_matching_label
from waybill.functions.times import now
from waybill.jobs.load import (
    LoadReport,
    Target,
    first_rejected_line,
    screen_lines,
    to_events,
)
from waybill.jobs.validate import (
    LINE_KEY,
    accepted_records,
    judge_lines,
    rejected_lines,
)
from waybill.model import RECORD_KEY
from waybill.operators.groups import keep_last, lookup_join
from waybill.operators.ordered import total, with_running_aggregates
from waybill.settings import require_settings
from waybill.sources import dataset
from waybill.sources.landing import CommittedLanding, FileLedger, LandingExport
from waybill.sources.record_tables import event_table, read_events
from waybill.sources.table import VersionedTable
from waybill.workspace import cached, materialize, new_scratch_path


def load_new_batches(
    landing: CommittedLanding, target: VersionedTable, quarantine: str
) -> LoadReport:
    """Incrementally load new committed files, keeping the latest version of each record.

    Versions are ordered by ``ingested_at``, then ``kafka_timestamp``, payload and size, so the
    result does not depend on how batches are grouped into runs. To compare payloads exactly across
    runs, the table stores each one, including NULs, in an extra ``message_value`` column.

    Loaded files are tracked individually, so any number of landing folders can feed the table.
    Files are recorded after their rows are written; a run that fails in between is safe to retry.
    """
    require_settings(quarantine=quarantine)
    ledger = FileLedger(target.spark, f"{target.path}/_loaded_files")
    commits = materialize(ledger.unseen(landing.commits()))
    if commits.isEmpty():
        return LoadReport(0, 0, 0, 0, 0)

    with cached(judge_lines(landing.lines_of(commits))) as validated:
        report = screen_lines(validated, quarantine)
        if report.records:
            new_events = to_events(accepted_records(validated), now(), "message_value")
            target.merge(new_events, _deduplicate_events)
    ledger.record(commits)
    return report


def _deduplicate_events(events: DataFrame) -> DataFrame:
    # Rows from a full load have no message_value. On a tie, keep the existing row.
    payload = coalesce("message_value", "raw_message")
    loaded_at_desc = -unix_micros("loaded_at")
    order_by = [
        "ingested_at",
        "kafka_timestamp",
        payload,
        "message_size_bytes",
        loaded_at_desc,
    ]
    return keep_last(events, RECORD_KEY, order_by)


def load_batches_strictly(landing: CommittedLanding, target: Target) -> DataFrame:
    """Load each committed batch all-or-nothing and return one report row per batch.

    A rejected line aborts only its own batch. Because batches are independent, all are validated
    in one pass and the valid ones are written in a single upsert, with later batches overwriting
    earlier ones. ``target_rows`` is the cumulative count of distinct records loaded up to and
    including each batch.
    """
    commits = materialize(landing.commits())
    batch_ids = commits.select("file_name", "batch_id")
    lines = lookup_join(
        landing.lines_of(commits), batch_ids, ["file_name"], ["line_no"], "inner"
    )
    validated = materialize(judge_lines(lines))
    batches = materialize(_batch_outcomes(validated, commits))

    valid_batches = batches.filter(col("outcome") == "loaded").select("batch_id")
    records = lookup_join(
        accepted_records(validated), valid_batches, ["batch_id"], LINE_KEY, "left_semi"
    )
    if not valid_batches.isEmpty():
        target.upsert(
            to_events(keep_last(records, RECORD_KEY, ["batch_id", *LINE_KEY]), now())
        )

    first_batches = records.groupBy(*RECORD_KEY).agg(
        F.min("batch_id").alias("batch_id")
    )
    insert_counts = first_batches.groupBy("batch_id").agg(count("*").alias("inserted"))
    report = materialize(
        batches.join(insert_counts, "batch_id", "left").fillna({"inserted": 0})
    )
    return with_running_aggregates(
        report, [], ["batch_id"], {"rows_before": total("inserted")}
    ).select(
        *batches.columns, (col("rows_before") + col("inserted")).alias("target_rows")
    )


def _batch_outcomes(validated: DataFrame, commits: DataFrame) -> DataFrame:
    accepted_counts = (
        accepted_records(validated)
        .groupBy("batch_id")
        .agg(count("*").alias("accepted"))
    )
    first_rejections = (
        rejected_lines(validated)
        .groupBy("batch_id")
        .agg(first_rejected_line().alias("bad"))
    )
    outcome = first_matching_label(
        {"aborted": col("bad").isNotNull(), "loaded": col("accepted") > 0},
        otherwise="empty",
    )
    return (
        commits.select("batch_id")
        .distinct()
        .join(accepted_counts, "batch_id", "left")
        .join(first_rejections, "batch_id", "left")
        .select(
            "batch_id",
            outcome.alias("outcome"),
            when(outcome == "loaded", col("accepted")).otherwise(0).alias("records"),
            col("bad.file_name").alias("bad_file"),
            col("bad.line_no").alias("bad_line"),
        )
    )


def incremental_load_committed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an event table in two incremental runs: the first half of the batches, then the rest."""
    lines = dataset.landing_lines(spark, data_dir)
    commits = dataset.landing_commits(spark, data_dir)
    (midpoint,) = commits.agg(avg("batch_id")).first()

    folder = new_scratch_path(spark, "incremental-load")
    target = event_table(spark, f"{folder}/events")
    for visible_commits in (commits.filter(col("batch_id") <= lit(midpoint)), commits):
        load_new_batches(
            LandingExport(lines, visible_commits), target, f"{folder}/quarantine"
        )
    return read_events(target)


def strict_load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each committed batch all-or-nothing into a new event table and return the outcomes."""
    landing = LandingExport(
        dataset.landing_lines(spark, data_dir), dataset.landing_commits(spark, data_dir)
    )
    return load_batches_strictly(
        landing, event_table(spark, new_scratch_path(spark, "strict-load"))
    )
