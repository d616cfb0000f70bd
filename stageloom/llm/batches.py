"""Helpers for processing text with NumPy in size-bounded chunks and returning the results as columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Intermediate arrays use roughly 20x the memory of the input text.
_CHUNK_BYTES = 2 << 20


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices that split a string or list array into chunks, each exceeding the size limit by at most one row."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = (
        (pc.list_value_length if is_list else pc.binary_length)(values)
        .fill_null(0)
        .to_numpy()
    )
    chunk_ids = sizes_to_offsets(sizes)[:-1] // _CHUNK_BYTES
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(values)]
    ):
        yield slice(start, end)


def map_chunks(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to the columns as an Arrow UDF, in chunks sized by the first column."""

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(array[chunk] for array in arrays))
                for chunk in iter_chunk_slices(arrays[0])
            ]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(*columns)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column."""
    alias = f"record_{uuid4().hex}"
    temp_df = df.withColumn(alias, struct_col)
    return temp_df.withColumns(
        {name: F.col(alias)[name] for name in temp_df.schema[alias].dataType.names}
    ).drop(alias)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
