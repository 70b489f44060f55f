"""Helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, struct, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return whether all of the named columns are non-null."""
    return all_of(col(name).isNotNull() for name in column_names)


def all_null(column_names: Iterable[str]) -> Column:
    """Return whether all of the named columns are null."""
    return all_of(col(name).isNull() for name in column_names)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if there is none."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as a non-null array, in the given order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns that are evaluated once per row, regardless of downstream use.

    Predicate pushdown through ``withColumns`` inlines the expressions into the filter, which
    repeats every regular expression or JSON parse for each reference. A generator acts as an
    optimizer barrier, and a single-row generator has negligible overhead.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(columns_struct)))
