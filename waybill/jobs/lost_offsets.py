"""Detect records that were removed from the broker before a reader consumed them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from waybill.model import PARTITION_KEY, RECORD_KEY
from waybill.operators.groups import lookup_join
from waybill.operators.ordered import running_max, with_running_aggregates
from waybill.workspace import materialize


def find_lost_offset_ranges(
    landed: DataFrame, start_offsets: DataFrame, retained: DataFrame
) -> DataFrame:
    """Return the offset ranges a reader resuming at ``start_offsets`` expected but did not land.

    ``landed`` and ``retained`` (the records still on the broker) must both have the record key. A
    range is ``expired`` if the broker retains nothing older in its partition, otherwise a ``hole``.
    """
    offset = col("kafka_offset")
    offsets = materialize(landed.select(*RECORD_KEY).distinct())
    expected_offset = coalesce(col("previous") + 1, "next_offset")
    gaps = with_running_aggregates(
        offsets, PARTITION_KEY, ["kafka_offset"], {"previous": running_max(offset)}
    )
    gaps = gaps.filter(~col("previous").eqNullSafe(offset - 1))

    partitions = (
        retained.groupBy(*PARTITION_KEY)
        .agg(F.min(offset).alias("log_start"))
        .join(start_offsets, list(PARTITION_KEY), "left")
    )
    return (
        lookup_join(gaps, materialize(partitions), PARTITION_KEY, ["kafka_offset"])
        .filter(offset > expected_offset)
        .select(
            *PARTITION_KEY,
            expected_offset.alias("first_lost"),
            (offset - 1).alias("last_lost"),
            (offset - expected_offset).alias("lost_offsets"),
            when(col("log_start") < expected_offset, "hole")
            .otherwise("expired")
            .alias("kind"),
        )
    )
