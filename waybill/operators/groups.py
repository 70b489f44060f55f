"""Skew-resistant deduplication, ranking, aggregation and joins that spread hot keys over tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from waybill.functions.columns import ColumnOrName, all_of

# At this row count, a lookup table with a few short columns takes tens of megabytes.
BROADCAST_ROWS = 500_000
LOOKUP_SALTS = 64

Aggregate = Callable[[ColumnOrName], Column]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the last row in the given order (nulls sort first).

    Partial aggregation keeps one row per key in each task, dropping duplicates before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    last_row = max_by(struct(*value_columns), struct(*order)).alias("_last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_last.*").select(*df.columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    having: Column | None = None,
    **aggregations: tuple[Aggregate, ColumnOrName],
) -> DataFrame:
    """Add group-level aggregates to every row, like a window partitioned by ``keys``.

    Each aggregation pairs ``F.min``, ``F.max`` or ``F.sum`` with its input. Groups are salted by
    ``spread_by``, columns that vary within a group. The only window runs over one subtotal per
    salt, and the results are joined back on key and salt, so a hot key is spread over as many
    tasks as there are salts. Groups that fail ``having`` are filtered out before that join.
    """
    salt = pmod(xxhash64(*spread_by), lit(4 * get_shuffle_partitions(df)))
    salted = df.withColumn("_salt", salt)
    subtotals = salted.groupBy(*keys, "_salt").agg(
        *(
            aggregate(value).alias(name)
            for name, (aggregate, value) in aggregations.items()
        )
    )
    window = Window.partitionBy(*keys)
    group_totals = subtotals.withColumns(
        {
            name: aggregate(name).over(window)
            for name, (aggregate, _) in aggregations.items()
        }
    )
    if having is not None:
        group_totals = group_totals.filter(having)
    return join_null_safe(salted, group_totals, [*keys, "_salt"], "inner")


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    table_row_count: int | None = None,
) -> DataFrame:
    """Join a batch or streaming DataFrame to a narrow lookup table with few rows per key.

    The table is counted unless ``table_row_count`` is given, and broadcast if it is small.
    Otherwise it is replicated once per salt and ``df`` is salted by ``spread_by``. ``how`` must
    be a join type that drops unmatched rows of the lookup table.
    """
    if (
        table.count() if table_row_count is None else table_row_count
    ) <= BROADCAST_ROWS:
        return df.join(broadcast(table), list(keys), how)
    salted = df.withColumn("_salt", pmod(F.hash(*spread_by), lit(LOOKUP_SALTS)))
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0), lit(LOOKUP_SALTS - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    size: int,
    rank: str,
) -> DataFrame:
    """Return the top ``size`` rows per group, numbered from 1 in the column named by ``rank``.

    Spark applies the limit inside each task before the shuffle as long as ``size`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).filter(col(rank) <= size)
