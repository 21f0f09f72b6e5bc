"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    inline,
    transform,
    unix_micros,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from musterbook.llm.ragged import bounded_slices

# Approximate number of text bytes or list elements a task processes at a time. A larger value gets its own block.
BLOCK_SIZE = 2**20

# Spark's default buffers up to 64 MB of text off-heap per task, and the same again in its Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * BLOCK_SIZE

# Broadcast a join side only if its row count times its fixed row size is within this threshold.
MAX_BROADCAST_BYTES = 2**25


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except those in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def expand_struct(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Expand a struct with the given ``field_names`` into top-level columns, replacing any with the same names.

    Using a generator stops the optimizer from duplicating an expensive expression in each filter and field that
    references it.
    """
    return df.select(*columns_except(df, field_names), inline(F.array(struct)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def broadcast_if_small(df: DataFrame, row_count: int, row_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` fixed-size rows fit within the threshold. Larger inputs are shuffled."""
    return broadcast(df) if row_count * row_bytes <= MAX_BROADCAST_BYTES else df


def iter_block_slices(*arrays: pa.Array) -> Iterator[slice]:
    """Split parallel text or list arrays into row slices of bounded total size."""
    lengths = (
        pc.list_value_length(a) if pa.types.is_list(a.type) else pc.binary_length(a)
        for a in arrays
    )
    return bounded_slices(
        sum(length.fill_null(0).to_numpy().astype(np.int64) + 1 for length in lengths),
        BLOCK_SIZE,
    )


def derive(
    df: DataFrame,
    inputs: Sequence[Column],
    schema_ddl: str,
    compute: Callable[..., Sequence[np.ndarray | pa.Array]],
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to blocks of the inputs, without a shuffle.

    Only the input columns are sent to Python. Each task gets its own copy of ``compute`` and the objects it
    references. If the session has no Arrow batch size configured, this sets a small one.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for block in iter_block_slices(*arrays):
                results = compute(*(array[block] for array in arrays))
                outputs = [
                    _as_arrow(result).cast(field.type)
                    for result, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(outputs, fields=fields)
            # Workers are reused across tasks, and Arrow's allocator would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    input_struct = F.struct(
        *(expr.alias(f"input_{index}") for index, expr in enumerate(inputs))
    )
    return expand_struct(df, process_batches(input_struct), schema.names)


def _as_arrow(values: np.ndarray | pa.Array) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def text_column(name: str) -> Column:
    """Return a text column cast to string, since an all-null column may have ``NullType``."""
    return column(name).cast("string")


def filter_with_evaluator(
    df: DataFrame,
    input_cols: Sequence[str],
    evaluator: Callable[[DataFrame], DataFrame],
    condition: Column,
) -> DataFrame:
    """Return the original rows that satisfy ``condition`` after ``evaluator`` has added its columns.

    Only ``input_cols`` are exposed to the evaluator. The rest are packed into a struct so it cannot overwrite them.
    """
    packed_df = df.select(
        F.struct(*columns_except(df, input_cols)).alias("_others"),
        *map(column, input_cols),
    )
    input_names = {name.lower() for name in input_cols}
    original_cols = (
        column(name) if name.lower() in input_names else col("_others")[name]
        for name in df.columns
    )
    return (
        evaluator(packed_df).filter(condition).select(*original_cols).toDF(*df.columns)
    )


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp, date or string to epoch microseconds, or null if it cannot be parsed.

    Values without a time zone are interpreted in the session time zone.
    """
    return unix_micros(timestamp.try_cast("timestamp"))
