"""Helpers for running vectorized NumPy and Arrow code on size-bounded batches in Spark tasks."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.llm.arrays import run_offsets
from emberline.llm.steps import unique_column_name
from emberline.session import register_pickle_by_value, temporary_settings
from emberline.sources.scratch import materialize

# Takes a record batch and returns a mapping of output column names to NumPy or Arrow arrays.
BatchFunction = Callable[[pa.RecordBatch], Mapping[str, object]]

# Intermediate arrays are tens of times larger than the input text; this keeps them in CPU cache.
SLICE_SIZE = 2**18

# Without this, Spark checks the batch size after every row, doubling transfer cost for narrow rows.
_ROW_BASED_BATCHING_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1}

register_pickle_by_value(__package__)


class SelfContainedPickle:
    """A wrapper that unpickles to its value without this package installed, as broadcasts need."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `SLICE_SIZE` first-column bytes or elements.

    Rows are never split, so every slice has at least one row.
    """
    for batch in filter(len, batches):
        values = batch.column(0)
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        cumulative_size = np.cumsum(length_fn(values).fill_null(0).to_numpy() + 1)
        for start, end in pairwise(run_offsets(cumulative_size // SLICE_SIZE)):
            yield batch.slice(start, end - start)


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str | Column],
    batch_fn: BatchFunction,
    schema: str,
) -> DataFrame:
    """Add the `schema` columns without a shuffle. `batch_fn` must return one row per input row."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slices(map(pa.RecordBatch.from_struct_array, batches)):
            yield pa.RecordBatch.from_pydict(
                batch_fn(batch), arrow_schema
            ).to_struct_array()

    temp_col = unique_column_name(df)
    output_cols = {field: F.col(temp_col)[field] for field in spark_schema.names}
    return (
        df.withColumn(temp_col, compute_columns(F.struct(*input_cols)))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def map_slices(df: DataFrame, batch_fn: BatchFunction, schema: str) -> DataFrame:
    """Map each slice to any number of output rows. The first column of `df` must be text."""
    return _map_in_arrow(df, slices, batch_fn, schema)


def map_cells(df: DataFrame, batch_fn: BatchFunction, schema: str) -> DataFrame:
    """Repartition by `cell`, apply `batch_fn` to batches of whole cells and materialize the result.

    The caller must bound both cell size and row width.
    """
    partitioned = df.repartition("cell").sortWithinPartitions("cell")
    with temporary_settings(df.sparkSession, _ROW_BASED_BATCHING_CONF):
        return materialize(
            _map_in_arrow(partitioned, _rebatch_by_cell, batch_fn, schema)
        )


def to_list_array(
    values: object, offsets: np.ndarray, null_mask: pa.Array | None = None
) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of `data`."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset :][
        : len(column) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _map_in_arrow(
    df: DataFrame, rebatch_fn: Callable, batch_fn: BatchFunction, schema: str
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_fn(batches):
            yield pa.RecordBatch.from_pydict(batch_fn(batch), arrow_schema)

    return df.mapInArrow(map_batches, spark_schema)


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        cells = batch["cell"].to_numpy()
        if last_cell_start := int(np.searchsorted(cells, cells[-1])):
            yield pa.concat_batches([*pending, batch.slice(0, last_cell_start)])
            pending = []
        pending.append(batch.slice(last_cell_start))
    if pending:
        yield pa.concat_batches(pending)
