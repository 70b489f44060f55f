"""Tables keyed by broker record, primarily the event table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, shiftright

from waybill.model import EVENT_COLUMNS, RECORD_KEY, to_ddl
from waybill.sources.table import VersionedTable

# A segment covers about four million consecutive offsets of a partition. New records have the
# highest offsets, so a load scans only the latest segments of each partition and skips the rest.
SEGMENT_OFFSET_BITS = 22


def record_table(spark: SparkSession, path: str, *sub_key: str) -> VersionedTable:
    """Return a table keyed by the record key plus ``sub_key``, segmented by offset range."""
    segment_by = {
        "topic": crc32("topic"),
        "partition_id": col("partition_id"),
        "kafka_offset": shiftright(col("kafka_offset"), SEGMENT_OFFSET_BITS),
    }
    key = (*RECORD_KEY, *sub_key)
    return VersionedTable(
        spark, path, key, segment_by, "kafka_offset", mostly_new_keys=True
    )


def event_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the event table at ``path``. It is created by the first non-empty load."""
    return record_table(spark, path)


def import_events(events: DataFrame, path: str) -> VersionedTable:
    """Create or overwrite the event table at ``path`` from exported event rows."""
    table = event_table(events.sparkSession, path)
    table.replace(
        events.select(*(col(c).cast(dtype) for c, dtype in EVENT_COLUMNS.items()))
    )
    return table


def read_events(table: VersionedTable) -> DataFrame:
    """Read the event columns, or return an empty DataFrame if the table does not exist yet."""
    if not table.exists():
        return table.spark.createDataFrame([], to_ddl(EVENT_COLUMNS))
    return table.read().select(*EVENT_COLUMNS)
