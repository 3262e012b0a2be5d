"""General-purpose column expression helpers."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``expr`` once, no matter how often ``func`` references it."""
    return transform(array(expr), func)[0]


def once(expr: Column) -> Column:
    """Wrap an expensive ``expr`` in a generator so that downstream filters reuse its result.

    Predicate pushdown through a projection duplicates the expressions that the filter references.
    The optimizer cannot push such a filter through a generator.
    """
    return explode(array(expr))


def is_finite(column: ColumnOrName) -> Column:
    """True for finite numbers, false for NaN and +/-infinity, and null for null input.

    Spark sorts NaN above infinity, so two comparisons suffice. Both push down to the file scan.
    """
    value = as_column(column)
    return (value > float("-inf")) & (value < float("inf"))


def is_positive(column: ColumnOrName) -> Column:
    """True for finite positive numbers, such as valid prices and rates."""
    value = as_column(column)
    return (value > 0) & (value < float("inf"))


def is_nonnegative(column: ColumnOrName) -> Column:
    """True for finite non-negative numbers, such as valid volumes."""
    value = as_column(column)
    return (value >= 0) & (value < float("inf"))


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(column), as_column(column))


def clamp(value: Column, low: float, high: float) -> Column:
    return greatest(lit(low), least(lit(high), value))
