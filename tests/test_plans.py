"""Tests that physical plans retain the optimizations needed for large tables."""

import re

import pytest

from tests.support import physical_plan
from waybill.jobs.ingest import to_envelopes
from waybill.model import EVENT_ORDER
from waybill.plans import carriers, offsets, quality, shipments, volume
from waybill.sources import dataset

TIMELINE_COLUMNS = {"tracking_id", "shipment_status", *EVENT_ORDER}


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (offsets.event_offset_gaps, set(EVENT_ORDER)),
        (carriers.status_transition_times, {*TIMELINE_COLUMNS, "carrier"}),
        (shipments.shipment_sequence_anomalies, {*TIMELINE_COLUMNS, "carrier"}),
        (
            shipments.stalled_shipments,
            {*TIMELINE_COLUMNS, "carrier", "destination_code", "ingested_at"},
        ),
        (volume.hourly_volume_anomalies, {"topic", "ingested_at"}),
    ],
)
def test_reports_prune_unused_columns(spark, sample_dir, query, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", physical_plan(query(spark, sample_dir))
    )
    assert set(re.findall(r"(\w+)#", " ".join(scans))) == columns


def test_filters_are_pushed_down(spark, sample_dir):
    plan = physical_plan(quality.unrecognized_status_values(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(tracking_id), IsNull(shipment_status)]" in plan


def test_envelope_conversion_avoids_shuffle(spark, sample_dir):
    assert "Exchange" not in physical_plan(
        to_envelopes(dataset.records(spark, sample_dir))
    )


def test_top_offsets_query_avoids_global_sort(spark, sample_dir):
    plan = physical_plan(volume.latest_events_top20(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_timeline_shuffle_key_includes_slice(spark, sample_dir):
    plan = physical_plan(shipments.shipment_sequence_anomalies(spark, sample_dir))
    probe_side = plan[: plan.index("BroadcastExchange")]
    (partitioning,) = re.findall(r"Exchange hashpartitioning\((.*?)\)", probe_side)
    assert "_slice" in partitioning
