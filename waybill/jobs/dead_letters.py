"""Replay dead-letter records by decoding the payloads that the extraction rules could not parse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, date_trunc, lit, nullif

from waybill.functions.columns import first_matching_label
from waybill.functions.formats import SHIPMENT_FORMATS, with_decoded_payload
from waybill.functions.text import is_full_match
from waybill.functions.times import now
from waybill.jobs.ingest import to_envelopes
from waybill.jobs.load import as_event_rows
from waybill.model import (
    BUSINESS_FIELDS,
    ENVELOPE_TO_RECORD_KEY,
    RECORD_COLUMNS,
    RECORD_KEY,
    TRACKING_ID_PATTERN,
)
from waybill.sources import dataset
from waybill.sources.record_tables import import_events, read_events, record_table
from waybill.sources.table import VersionedTable
from waybill.streaming.events import read_routed, route_records
from waybill.streaming.runner import ONCE
from waybill.workspace import materialize, new_scratch_path

REPLAYED_ROUTES = ("incomplete", "unparsed")
RECOVERED = "recovered"


def classify_dead_letters(routed: DataFrame) -> DataFrame:
    """Deduplicate records in ``REPLAYED_ROUTES`` and add decoded business fields and ``outcome``.

    The outcome is ``foreign`` if the payload is not a shipment message, ``damaged`` if it does not
    fully decode, ``unidentified`` if it has no valid tracking id, and otherwise ``recovered``.
    """
    outcome = first_matching_label(
        {
            "foreign": ~col("format").isin(*SHIPMENT_FORMATS),
            "damaged": ~col("complete"),
            RECOVERED: is_full_match("tracking_id", TRACKING_ID_PATTERN),
        },
        otherwise="unidentified",
    )
    return (
        with_decoded_payload(
            routed.filter(col("route").isin(*REPLAYED_ROUTES)).distinct()
        )
        .withColumn("item_list", array_join("items", " "))
        .select(
            *RECORD_COLUMNS,
            "route",
            outcome.alias("outcome"),
            *(nullif(col(name), lit("")).alias(name) for name in BUSINESS_FIELDS),
        )
    )


def replay_dead_letters(
    routed: DataFrame, target: VersionedTable, unrecovered_path: str
) -> DataFrame:
    """Upsert recovered records with their fields as sent, and return all classified records.

    The rest are stored with their raw bytes and outcome in the table at ``unrecovered_path``.
    """
    classified = materialize(classify_dead_letters(routed))
    is_recovered = col("outcome") == RECOVERED
    record_table(target.spark, unrecovered_path).upsert(
        classified.filter(~is_recovered).drop(*BUSINESS_FIELDS)
    )
    envelopes = to_envelopes(classified.filter(is_recovered), *BUSINESS_FIELDS)
    if not envelopes.isEmpty():
        loaded_at = now()
        timestamped = envelopes.withColumn(
            "ingested_at", date_trunc("millisecond", lit(loaded_at))
        )
        target.upsert(
            as_event_rows(
                timestamped.withColumnsRenamed(ENVELOPE_TO_RECORD_KEY), loaded_at
            )
        )
    return classified


def recover_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the broker records, load the recoverable dead letters, and report every outcome."""
    folder = new_scratch_path(spark, "dead-letters")
    records = dataset.open_recorded_topic(spark, data_dir).stream()
    route_records(
        records, f"{folder}/routes", f"{folder}/checkpoint", ONCE
    ).awaitTermination()
    target = import_events(dataset.events(spark, data_dir), f"{folder}/events")
    classified = replay_dead_letters(
        read_routed(spark, f"{folder}/routes"), target, f"{folder}/remaining"
    )
    stored = read_events(target).withColumn("outcome", lit(RECOVERED))
    return (
        classified.select(*RECORD_KEY, "route", "outcome")
        .join(stored, [*RECORD_KEY, "outcome"], "left")
        .select(*RECORD_KEY, "route", "outcome", *BUSINESS_FIELDS)
    )
