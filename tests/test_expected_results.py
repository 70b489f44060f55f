"""Compare queries with their reference SQL on the sample and edge-case datasets."""

from datetime import UTC, datetime
from importlib.resources import files

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_results_equal, run_sql
from waybill.catalog import discover_queries
from waybill.expected import load_expected_sql
from waybill.model import ENVELOPE_COLUMNS, EVENT_COLUMNS

QUERIES = discover_queries()
PACKAGES = {name: query.__module__.split(".")[1] for name, query in QUERIES.items()}
QUERIES_WITH_SQL = [
    name
    for name, package in PACKAGES.items()
    if (files("waybill") / package / "sql" / f"{name}.sql").is_file()
]

# Queries that add processing timestamps, mapped to (SQL for the other columns, timestamp columns).
TIMESTAMPED_QUERIES = {
    "ingest_drain_to_landing": ("envelopes", ["ingested_at"]),
    "ingest_resume_from_checkpoint": ("resumed_envelopes", ["ingested_at"]),
    "incremental_load_committed_batches": ("newest_committed_events", ["loaded_at"]),
    "ingest_then_load": ("table_after_ingest", ["ingested_at", "loaded_at"]),
    "replay_from_explicit_offsets": (
        "table_after_replay",
        ["ingested_at", "loaded_at"],
    ),
    "stream_upsert_events": ("broker_events", ["ingested_at", "loaded_at"]),
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(data_dir, load_expected_sql(PACKAGES[name], name))
    assert expected.num_rows > 0
    assert_results_equal(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", TIMESTAMPED_QUERIES)
def test_query_matches_reference_sql_excluding_processing_timestamps(
    spark, data_dir, name
):
    sql_name, timestamp_cols = TIMESTAMPED_QUERIES[name]
    start_time = datetime.now(UTC).replace(microsecond=0)
    result_df = QUERIES[name](spark, data_dir)

    assert result_df.dtypes in (
        list(ENVELOPE_COLUMNS.items()),
        list(EVENT_COLUMNS.items()),
    )
    assert_results_equal(
        result_df.drop(*timestamp_cols),
        run_sql(data_dir, load_expected_sql("jobs", sql_name)),
    )
    first_ts = col(timestamp_cols[0])
    last_ts = col(timestamp_cols[-1])
    is_current_run = last_ts >= lit(start_time)
    is_ordered = first_ts.between(lit(start_time), last_ts).eqNullSafe(True)
    assert not result_df.filter(is_current_run).isEmpty()
    assert result_df.filter(last_ts.isNull() | (is_current_run & ~is_ordered)).isEmpty()
