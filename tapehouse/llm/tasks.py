"""Helpers for applying vectorized Python functions to a column with bounded memory usage."""

from collections.abc import Callable, Hashable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapehouse.sources.workspace import ship_library

# Amount of data processed at once, in bytes of text or list elements.
SLICE_SIZE = 4_000_000

Fields = Mapping[str, Any]


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Fields],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute_fn`` to slices of ``input_col``.

    ``compute_fn`` is broadcast, so a bound method ships its model to each Python worker only once,
    and the model's cached state persists across tasks. No shuffle is required.
    """
    ship_library(df.sparkSession)
    broadcast_fn = df.sparkSession.sparkContext.broadcast(compute_fn)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for values in slices(batch):
                results = broadcast_fn.value(values)
                columns = [
                    pa.array(results[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)

    # The inline generator blocks predicate pushdown, which would evaluate the UDF again.
    return df.drop(*schema.names).select("*", inline(array(compute_udf(input_col))))


def filter_documents(
    docs: DataFrame, annotate_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents on columns added by ``annotate_fn``, leaving the original columns intact."""
    wrapped_df = docs.select(struct("*").alias("document"), "text")
    return annotate_fn(wrapped_df).where(condition).select("document.*")


def _get_value_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_struct(values.type):
        return sum(map(_get_value_sizes, values.flatten()))
    if pa.types.is_primitive(values.type):
        return np.ones(len(values), np.int64)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


class BoundedCache(dict):
    """Memoization cache that evicts all entries once its capacity is exceeded.

    Each entry costs its key length plus a fixed overhead, so long keys cannot exhaust memory.
    """

    ENTRY_COST = 32

    def __init__(self, function: Callable[[Any], Any], capacity: int = 16_000_000):
        self._function = function
        self._capacity = capacity
        self._used = 0

    def __missing__(self, key: Hashable) -> Any:
        if self._used > self._capacity:
            self.clear()
            self._used = 0
        self._used += self.ENTRY_COST + len(key)
        value = self[key] = self._function(key)
        return value


def slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized value gets its own."""
    cumulative_sizes = np.cumsum(_get_value_sizes(values), dtype=np.int64)
    start = 0
    while start < len(values):
        offset = cumulative_sizes[start - 1] if start else 0
        end = max(
            int(np.searchsorted(cumulative_sizes, offset + max_size, "right")),
            start + 1,
        )
        yield values[start:end]
        start = end
    # Idle Python workers stay alive, and Arrow's memory pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()
