"""Find the items that are often shipped together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    lit,
    min_by,
    size,
    sort_array,
    struct,
)

from waybill.functions.extraction import parse_records
from waybill.model import EVENT_ORDER
from waybill.sources import dataset
from waybill.workspace import materialize


def build_shipment_baskets(records: DataFrame) -> DataFrame:
    """Return the distinct ``items`` of each tracking id's earliest record that has items."""
    return (
        parse_records(records, ["tracking_id", "items"])
        .filter(col("tracking_id").isNotNull() & (size("items") > 0))
        .groupBy("tracking_id")
        .agg(array_distinct(min_by("items", struct(*EVENT_ORDER))).alias("items"))
    )


def mine_frequent_itemsets(
    baskets: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Mine frequent itemsets of two or more items with parallel FP-growth."""
    baskets = materialize(baskets.select("items"))
    num_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(min_support * num_baskets))
    if min_count > num_baskets:
        itemsets = baskets.limit(0).withColumn("freq", lit(0).cast("bigint"))
    else:
        # FP-growth uses ceil(minSupport * count); subtract 0.5 to guard against float rounding.
        fp_growth = FPGrowth(minSupport=(min_count - 0.5) / num_baskets)
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter(size("items") >= 2).select(
        sort_array("items").alias("item_set"),
        col("freq").alias("baskets"),
        (col("freq") / num_baskets).alias("support"),
    )


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine the itemsets that occur in at least five shipments and have at least 0.2% support."""
    return mine_frequent_itemsets(
        build_shipment_baskets(dataset.records(spark, data_dir))
    )
