"""Build a child table with one row per item, since ``item_list`` loses item boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from waybill.functions.extraction import parse_records
from waybill.model import RECORD_KEY
from waybill.sources import dataset
from waybill.sources.record_tables import record_table
from waybill.sources.table import VersionedTable
from waybill.workspace import new_scratch_path


def explode_items(records: DataFrame) -> DataFrame:
    """Return one row per item of each record, numbered from 1 in payload order."""
    payloads = records.select(*RECORD_KEY, "message_value").distinct()
    return (
        parse_records(payloads, ["tracking_id", "items"])
        .select(*RECORD_KEY, "tracking_id", posexplode("items").alias("index", "item"))
        .select(*RECORD_KEY, (col("index") + 1).alias("item_no"), "tracking_id", "item")
    )


def item_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the child table at ``path``, keyed by record key and item number."""
    return record_table(spark, path, "item_no")


def load_items(records: DataFrame, table: VersionedTable) -> None:
    """Replace the items of the given records, clearing them for records that now have none."""
    table.replace_groups(records.select(*RECORD_KEY).distinct(), explode_items(records))


def shipment_items_child_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the items of all broker records into a new child table and return it."""
    table = item_table(spark, new_scratch_path(spark, "items"))
    load_items(dataset.records(spark, data_dir), table)
    return table.read()
