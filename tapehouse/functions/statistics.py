"""Statistical expressions that return null instead of failing when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    get,
    shiftright,
    sort_array,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tapehouse.functions.columns import ColumnOrName, evaluate_once


def is_non_constant(column: ColumnOrName) -> Column:
    """Aggregate: whether the column has more than one distinct value.

    Compares min and max because merging a constant's partial variances may not yield exactly 0.
    """
    return F.min(column) < F.max(column)


def slope(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Aggregate: the least-squares slope of ``y`` on ``x``, null if ``x`` is constant."""
    return when(is_non_constant(x), try_divide(covar_pop(y, x), var_pop(x)))


def correlation(y: ColumnOrName, x: ColumnOrName) -> Column:
    """Aggregate: Pearson's correlation, null if either column is constant."""
    stddev_product = sqrt(var_pop(y)) * sqrt(var_pop(x))
    return when(
        is_non_constant(x) & is_non_constant(y),
        try_divide(covar_pop(y, x), stddev_product),
    )


def array_median(values: Column) -> Column:
    """Return the median of an array, averaging the two middle values if its length is even."""

    def compute_median(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower = get(sorted_values, shiftright(size - 1, 1))
        return (lower + get(sorted_values, shiftright(size, 1))) / 2

    return evaluate_once(sort_array(values), compute_median)
