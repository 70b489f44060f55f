"""Running aggregates over a group's preceding rows, even if the group is too large for one task.

A window sends each group to a single task, which fails for hot keys such as a placeholder tracking
id or a busy broker partition. This module detects such groups by sampling and range-partitions
them into slices of similar size. The window runs per slice, and the contribution of preceding
slices is computed from one summary row per slice and joined back. Small groups are not split, the
rows are shuffled once, and the result is exact: sampling only determines the slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    from_json,
    get,
    greatest,
    last,
    lit,
    max_by,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from waybill.functions.columns import (
    ColumnOrName,
    as_column,
    with_columns_evaluated_once,
)
from waybill.operators.groups import join_null_safe, get_shuffle_partitions

MAX_SLICES = 16_384
SLICES_PER_TASK = 16
SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class Measure:
    """An aggregate over preceding rows that can be merged from per-slice partial results."""

    value: Column
    running: Callable[[Column], Column]
    per_slice: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: ColumnOrName) -> Measure:
    """Return a measure for the sum over preceding rows, or 0 if there are none."""
    return Measure(
        as_column(value),
        running=F.sum,
        per_slice=lambda sort_key: F.sum(value),
        combine=lambda local, carry: coalesce(local, lit(0)) + coalesce(carry, lit(0)),
    )


def running_max(value: ColumnOrName) -> Measure:
    """Return a measure for the maximum over preceding rows, or null if there are none."""
    return Measure(
        as_column(value),
        running=F.max,
        per_slice=lambda sort_key: F.max(value),
        combine=greatest,
    )


def latest(value: ColumnOrName) -> Measure:
    """Return a measure for the last non-null value in preceding rows, or null if there is none."""
    column = as_column(value)
    return Measure(
        column,
        running=lambda values: last(values, ignorenulls=True),
        per_slice=lambda sort_key: max_by(column, when(column.isNotNull(), sort_key)),
        combine=coalesce,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *steps: Mapping[str, Measure],
) -> DataFrame:
    """Add one column per measure, aggregated over the preceding rows of the same group.

    ``order`` must be unique within each group. A step may reference columns added by earlier
    steps. The input is scanned several times, so materialize it first if it is costly to compute.
    """
    sliced = with_slices(df, keys, order)
    for measures in steps:
        sliced = _aggregate_preceding(sliced, keys, order, measures)
    return sliced.drop("_slice")


def with_slices(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``_slice``: 0 in small groups, a positive id increasing with ``order`` in large ones."""
    sort_key = struct(*keys, *order)
    group_hash = xxhash64(lit(0), *keys)
    boundaries = _sample_slice_boundaries(
        df.select(group_hash.alias("group"), sort_key.alias("position"))
    )
    if not boundaries:
        return df.withColumn("_slice", lit(0))

    # Count the boundaries at or before each row by binary search, one bit per projection.
    # Unlike a loop in a higher-order function, projections benefit from code generation.
    pivots_type = ArrayType(df.select(*keys, *order).schema)
    is_large = group_hash.isin(sorted({row["group"] for row in boundaries}))
    index = col("_passed")
    search_df = df.withColumns({"_passed": when(is_large, 0), "_position": sort_key})
    for bit in reversed(range(len(boundaries).bit_length())):
        stride = 1 << bit
        pivots = ",".join(
            row["position"] for row in boundaries[stride - 1 :: 2 * stride]
        )
        go_right = get(from_json(lit(f"[{pivots}]"), pivots_type), index) <= col(
            "_position"
        )
        search_df = search_df.withColumn(
            "_passed", 2 * index + when(go_right, 1).otherwise(0)
        )
    sliced = with_columns_evaluated_once(
        search_df, {"_slice": coalesce(index + 1, lit(0))}
    )
    return sliced.drop("_passed", "_position")


def _sample_slice_boundaries(sort_keys: DataFrame) -> list[Row]:
    """Return every nth sampled sort key per group, in order, as JSON. Small groups have none."""
    num_slices = min(SLICES_PER_TASK * get_shuffle_partitions(sort_keys), MAX_SLICES)
    fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / max(sort_keys.count(), 1))
    rank = row_number().over(Window.partitionBy("group").orderBy("position"))
    return (
        sort_keys.sample(fraction, seed=0)
        .withColumn("rank", rank)
        .filter(col("rank") % SAMPLES_PER_SLICE == 0)
        .orderBy("position")
        .withColumn("position", to_json("position"))
        .take(2 * MAX_SLICES)
    )


def _aggregate_preceding(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    slice_key = [*keys, "_slice"]
    frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    row_window = frame.partitionBy(*slice_key).orderBy(*order)
    slice_window = frame.partitionBy(*keys).orderBy("_slice")
    aliases = {name: f"_far_{name}" for name in measures}

    summaries = (
        sliced.filter(col("_slice") > 0)
        .groupBy(*slice_key)
        .agg(
            *(
                m.per_slice(struct(*order)).alias(aliases[name])
                for name, m in measures.items()
            )
        )
    )
    carry_aggregates = summaries.withColumns(
        {
            aliases[n]: m.running(col(aliases[n])).over(slice_window)
            for n, m in measures.items()
        }
    )
    local_aggregates = sliced.withColumns(
        {name: m.running(m.value).over(row_window) for name, m in measures.items()}
    )
    # Each boundary adds at most two slices, so the broadcast side does not grow with the data.
    return (
        join_null_safe(local_aggregates, broadcast(carry_aggregates), slice_key, "left")
        .withColumns(
            {
                name: m.combine(col(name), col(aliases[name]))
                for name, m in measures.items()
            }
        )
        .drop(*aliases.values())
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    tie_breakers: Sequence[str],
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's ``size``, ``mean`` and the values at rank ceil(size * percentile / 100).

    Spark's exact ``percentile`` collects a group's values in one task; this ranks them across
    tasks. ``tie_breakers`` must uniquely order the rows of a group that have equal values.
    """
    ranked = with_running_aggregates(
        df, keys, [value, *tie_breakers], {"_below": total(lit(1))}
    )
    stats = df.groupBy(*keys).agg(count("*").alias("size"), avg(value).alias("mean"))
    ranks = {
        name: call_function("div", col("size") * percentile - 1, lit(100))
        for name, percentile in percentiles.items()
    }
    targets = stats.withColumn(
        "_below", explode(array_distinct(array(*ranks.values())))
    )
    return (
        join_null_safe(ranked, targets, [*keys, "_below"], "inner")
        .groupBy(*keys)
        .agg(
            F.max("size").alias("size"),
            F.max("mean").alias("mean"),
            *(
                F.max(when(col("_below") == rank, col(value))).alias(name)
                for name, rank in ranks.items()
            ),
        )
    )
