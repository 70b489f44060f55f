"""Readers for a dataset: a folder with a Parquet export of each pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from waybill import model
from waybill.sources.topics import FolderTopic


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event table written by previous loads, one row per record."""
    return _read_table(spark, data_dir, "shipment_events", model.EVENT_COLUMNS)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the consumed broker records; rows with the same record key are redeliveries."""
    return _read_table(spark, data_dir, "broker_records", model.RECORD_COLUMNS)


def open_recorded_topic(
    spark: SparkSession, data_dir: str, topics: str | None = None
) -> FolderTopic:
    """Open the broker records for streaming in place, optionally filtered to ``topics``."""
    # A file stream needs a folder or a glob, and the export may be a single file.
    return FolderTopic(spark, f"{data_dir}/{{broker_records.parquet}}", topics)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing folder export, one row per line of each file."""
    return _read_table(spark, data_dir, "landing_lines", model.LINE_COLUMNS)


def landing_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing writer's commit log, one row per committed file."""
    return _read_table(spark, data_dir, "landing_commits", model.COMMIT_COLUMNS)


def checkpoint_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a consumer's checkpoint offsets, one row per planned batch and partition."""
    return _read_table(spark, data_dir, "checkpoint_offsets", model.CHECKPOINT_COLUMNS)


def outbound_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the probe messages waiting to be published."""
    return _read_table(spark, data_dir, "outbound_events", model.OUTBOUND_COLUMNS)


def _read_table(
    spark: SparkSession, data_dir: str, table: str, columns: dict[str, str]
) -> DataFrame:
    return spark.read.schema(model.to_ddl(columns)).parquet(
        f"{data_dir}/{table}.parquet"
    )
