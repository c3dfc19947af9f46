"""Utilities for running NumPy and Arrow code on size-bounded batches of a DataFrame."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Built = TypeVar("Built")

# Maps column names to lists, NumPy arrays or Arrow arrays of equal length.
Columns = Mapping[str, Sequence]

# Target bytes of text per slice. Temporary arrays use tens of times this much memory.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def add_computed_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to slices of ``column``.

    Existing columns with the same names are replaced. Other columns are unchanged and never leave the JVM.
    """
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield from (
                _to_record_batch(func(values[span]), arrow_schema).to_struct_array()
                for span in _slice_by_bytes(values)
            )

    # Mark the UDF nondeterministic so that a downstream filter on its result does not evaluate it twice.
    result = F.arrow_udf(process_batches, spark_schema).asNondeterministic()(column)
    temp_col = f"result_{uuid.uuid4().hex}"
    return (
        df.withColumn(temp_col, result)
        .drop(*spark_schema.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to each partition, sliced by the size of ``column``, to produce any number of ``schema`` rows."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return func(
            batch[span] for batch in batches for span in _slice_by_bytes(batch[column])
        )

    return _map_in_arrow(df, apply_to_slices, schema)


def map_groups(
    partitioned_df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each group of rows sharing an integer ``key``. The input must be partitioned by that key.

    The caller must bound the group sizes. Unlike ``applyInArrow``, this sends many small groups in one batch.
    """

    def split_by_key(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        keys = batch[key].to_numpy()
        return ((keys[span.start], batch[span]) for span in find_equal_runs(keys))

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, group in groupby(
            chain.from_iterable(map(split_by_key, batches)), itemgetter(0)
        ):
            chunks = [chunk for _, chunk in group]
            yield func(chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks))

    return _map_in_arrow(
        partitioned_df.sortWithinPartitions(key, *order_by), apply_to_groups, schema
    )


def broadcast_factory(
    spark: SparkSession, build: Callable[..., Built], *data: object
) -> Callable[[], Built]:
    """Broadcast plain ``data`` and return a getter for tasks that computes ``build(*data)`` once per worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(*cache["data"])
        return cache["built"]

    return get_or_build


def find_equal_runs(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return [slice(start, end) for start, end in pairwise(boundaries) if start < end]


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def unpack_binary(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack strings or binary values into a flat numeric array and offsets. Nulls are treated as empty."""
    binary = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    flat_values = np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return flat_values, (offsets - offsets[0]) // flat_values.itemsize


def pack_binary(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``flat_values`` at ``offsets``. The inverse of ``unpack_binary``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat_values.itemsize),
        pa.py_buffer(flat_values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(flat_values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``flat_values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat_values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more numeric lists of equal length to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``SLICE_BYTES`` unless already configured, since Spark holds several copies of each."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)


def _slice_by_bytes(values: pa.Array) -> list[slice]:
    """Return slices that exceed ``SLICE_BYTES`` by at most one value. Individual values are never split."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return find_equal_runs(
        lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // SLICE_BYTES
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in arrow_schema],
        schema=arrow_schema,
    )


def _map_in_arrow(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for columns in func(batches):
            pending.append(_to_record_batch(columns, arrow_schema))
            pending_bytes += pending[-1].get_total_buffer_size() + 1024
            if pending_bytes >= SLICE_BYTES:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
        if pending:
            yield pa.concat_batches(pending)

    return df.mapInArrow(process_batches, spark_schema)
