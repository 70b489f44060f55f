"""Backfill stored events using the current extraction rules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from waybill.functions.columns import all_matching_labels
from waybill.functions.extraction import with_business_fields
from waybill.functions.times import now
from waybill.model import BUSINESS_FIELDS, RECORD_KEY
from waybill.sources import dataset
from waybill.sources.record_tables import import_events
from waybill.sources.table import VersionedTable
from waybill.workspace import materialize, new_scratch_path


def find_events_to_repair(events: DataFrame) -> DataFrame:
    """Reparse raw messages and return the events whose fields changed, with the new values.

    ``changed_columns`` lists the fields that differ. Manual edits count as differences.
    """
    stored = events.withColumn("_stored", struct(*BUSINESS_FIELDS)).drop(
        *BUSINESS_FIELDS
    )
    change_flags = {
        name: ~col(name).eqNullSafe(col("_stored")[name]) for name in BUSINESS_FIELDS
    }
    return (
        with_business_fields(stored, "raw_message")
        .filter(struct(*BUSINESS_FIELDS) != col("_stored"))
        .select(
            *events.columns, all_matching_labels(change_flags).alias("changed_columns")
        )
    )


def backfill(table: VersionedTable, loaded_at: datetime | None = None) -> DataFrame:
    """Upsert repaired events in one commit and return them. Other rows keep their ``loaded_at``."""
    repairs = find_events_to_repair(table.read()).withColumn(
        "loaded_at", lit(loaded_at or now())
    )
    repairs = materialize(repairs)
    if not repairs.isEmpty():
        table.upsert(repairs.drop("changed_columns"))
    return repairs.select(*RECORD_KEY, *BUSINESS_FIELDS, "changed_columns")


def reparse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the event table and return the rows that changed."""
    return backfill(
        import_events(
            dataset.events(spark, data_dir), new_scratch_path(spark, "backfill")
        )
    )
