"""Test data builders and order-independent result comparison helpers."""

import json
import math
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from waybill import model

TABLE_SCHEMAS = {
    "shipment_events": model.EVENT_COLUMNS,
    "broker_records": model.RECORD_COLUMNS,
    "landing_lines": model.LINE_COLUMNS,
    "landing_commits": model.COMMIT_COLUMNS,
    "checkpoint_offsets": model.CHECKPOINT_COLUMNS,
    "outbound_events": model.OUTBOUND_COLUMNS,
}
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
START = datetime(2025, 4, 1, tzinfo=UTC)


def timestamp_at(hours):
    return START + timedelta(hours=hours)


def payload(tracking_id="TRAB1", status="Shipped", carrier="DHL", items="Box"):
    return f"\x00{tracking_id}\x02ok\x06{carrier}\x04{items}\x00LON\x0e{status}"


def record(offset, value=payload(), hours=0, partition=0, key=None):
    value_bytes = value.encode() if isinstance(value, str) else value
    return dict(
        zip(
            model.RECORD_COLUMNS,
            ("scans", partition, offset, timestamp_at(hours), key, value_bytes),
        )
    )


def event(offset, hours=0, **fields):
    return {
        "topic": "scans",
        "partition_id": 0,
        "kafka_offset": offset,
        "kafka_timestamp": timestamp_at(hours),
        "ingested_at": timestamp_at(hours),
        "raw_message": "",
        "loaded_at": timestamp_at(hours),
    } | fields


def envelope(offset, value=payload(), **fields):
    defaults = {
        "topic": "scans",
        "partition": 0,
        "offset": offset,
        "kafka_timestamp": "2025-04-01T00:00:00.000Z",
        "ingested_at": "2025-04-01T01:00:00.000Z",
        "message_value": value,
        "message_size_bytes": len(value or ""),
    }
    return json.dumps(defaults | fields)


def arrow_table(rows, columns):
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def frame(spark, rows, columns):
    return spark.createDataFrame(arrow_table(rows, columns), model.to_ddl(columns))


def create_records_df(spark, rows):
    return frame(spark, rows, model.RECORD_COLUMNS)


def create_events_df(spark, rows):
    return frame(spark, rows, model.EVENT_COLUMNS)


def create_lines_df(spark, files):
    rows = [
        (name, n, text)
        for name, lines in files.items()
        for n, text in enumerate(lines, 1)
    ]
    return frame(spark, rows, model.LINE_COLUMNS)


def run_sql(data_dir, sql, tables=TABLE_SCHEMAS):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=_sort_key)


def collect_column(result, name):
    return [value for (value,) in collect_rows(result, name)]


def assert_results_equal(actual, expected):
    """Assert that column names, types and rows match, with a small tolerance for floats."""
    actual = actual.toArrow()
    assert _column_types(actual) == _column_types(expected)
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row):
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, type(value).__name__, value) for value in floats_last]


def _column_types(table):
    return [
        (
            field.name,
            (
                f"{field.type.value_type}[]"
                if pa.types.is_list(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
