"""Spark session setup for running the jobs from the command line."""

from pyspark.sql import SparkSession

# Unlike Spark's default encoding, this one has statistics, so time filters skip row groups.
PARQUET_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

SESSION_DEFAULTS = {"spark.sql.session.timeZone": "UTC"} | PARQUET_DEFAULTS


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a UTC session. Resource sizing is left to ``spark-submit`` and the cluster."""
    builder = SparkSession.builder.appName("waybill").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
