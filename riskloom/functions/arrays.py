"""Column expressions and executor-side numpy conversions for fixed-width arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sized

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_position, arrow_udf, expr


def elements(col_name: str, width: int) -> list[Column]:
    """Return one column per array element. Unlike higher-order functions, these support codegen."""
    return [expr(f"get(`{col_name}`, {index})") for index in range(width)]


def array_argmax(values: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of an array's maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def take_unchecked(values: np.ndarray, idx: slice | np.ndarray) -> np.ndarray:
    """Return ``values[idx]`` without the cost of bounds checking. Indices must be in range."""
    return (
        values[idx] if isinstance(idx, slice) else values.take(idx, axis=0, mode="wrap")
    )


def map_column_batches(func: Callable[[pa.Array], np.ndarray], col_name: str) -> Column:
    """Apply ``func`` to each Arrow batch of a column and return a double column."""

    @arrow_udf("double")
    def computed(batch: pa.Array) -> pa.Array:
        return pa.array(func(batch))

    return computed(col_name)


def group_batches(batches: Iterable[Sized], min_rows: int) -> Iterator[list]:
    """Group consecutive batches into lists of at least ``min_rows`` rows; the last may be short."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            yield buffer
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield buffer
