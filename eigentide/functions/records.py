"""Apply numpy functions to DataFrame rows containing vectors and matrices.

Each row is exposed as a ``Record`` with one attribute per column. Numeric arrays become numpy vectors and nested
numeric arrays become matrices, both zero-copy. Structs become records and other arrays become lists.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import attrgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = SimpleNamespace

_BATCH_BYTES = 16 << 20
_MAX_BUFFERED_KEYS = 16


def extend(record: Record, **fields) -> Record:
    """Return a copy of ``record`` with fields added or replaced."""
    return Record(**{**vars(record), **fields})


def get_schema_ddl(df: DataFrame, columns: Iterable[str]) -> str:
    """Return the DDL schema string for the given columns of ``df``."""
    dtypes = dict(df.dtypes)
    return ", ".join(f"{column} {dtypes[column]}" for column in columns)


def map_records(
    df: DataFrame, func: Callable[[Record], Record | None], schema: str
) -> DataFrame:
    """Map each row to a row of ``schema``, dropping rows for which ``func`` returns None."""
    return _map_record_partitions(df, lambda records: map(func, records), schema)


def combine_records(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Record], Record],
    combine: Callable[[Record, Record], Record],
    schema: str,
) -> DataFrame:
    """Map the rows and apply a map-side combine by key to reduce shuffle volume."""
    get_key = attrgetter(*keys)

    def combine_partition(records: Iterator[Record]) -> Iterator[Record]:
        partials = {}
        for result in map(func, records):
            acc = partials.pop(get_key(result), None)
            partials[get_key(result)] = combine(acc, result) if acc else result
            if len(partials) > _MAX_BUFFERED_KEYS:
                yield partials.pop(next(iter(partials)))
        yield from partials.values()

    return _map_record_partitions(df, combine_partition, schema)


def fold_records(
    df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[Record, Record], Record],
    finalise: Callable[[Record], Record | None],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Reduce each key's rows with ``combine``, without materialising the group, then apply ``finalise``."""
    return scan_records(
        df, keys, lambda group: [finalise(reduce(combine, group))], schema, order_by
    )


def scan_records(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[Record]], Iterable[Record | None]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Stream each key's rows in sorted order through ``func``, which may emit any number of rows."""
    get_key = attrgetter(*keys)

    def scan_partition(records: Iterator[Record]) -> Iterator[Record | None]:
        return (
            result for _, group in groupby(records, get_key) for result in func(group)
        )

    return _map_record_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        scan_partition,
        schema,
    )


def _map_record_partitions(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(fields))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for result in func(
            record for batch in batches for record in _decode(batch.to_struct_array())
        ):
            if result is None:
                continue
            buffer.append(result)
            buffer_bytes += _estimate_bytes(result)
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(_encode(buffer, row_type))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(_encode(buffer, row_type))

    return df.mapInArrow(process_partition, fields)


def _estimate_bytes(value) -> int:
    if isinstance(value, Record):
        return sum(map(_estimate_bytes, vars(value).values()))
    if isinstance(value, list):
        return sum(map(_estimate_bytes, value))
    return getattr(value, "nbytes", 8)


def _get_numeric_ndim(data_type: pa.DataType) -> int | None:
    """Return 0 for a numeric scalar, 1 for a vector, 2 for a matrix, or None for non-numeric types."""
    if pa.types.is_list(data_type):
        element_ndim = _get_numeric_ndim(data_type.value_type)
        return None if element_ndim is None else element_ndim + 1
    return (
        0 if pa.types.is_integer(data_type) or pa.types.is_floating(data_type) else None
    )


def _get_list_offsets(array: pa.ListArray) -> list[int]:
    offsets = array.offsets.to_numpy()
    return (offsets - offsets[0]).tolist()


def _decode(array: pa.Array) -> list:
    data_type = array.type
    if not len(array):
        return []
    if pa.types.is_struct(data_type):
        names = [field.name for field in data_type]
        rows = zip(*map(_decode, array.flatten()))
        validity = array.is_valid().to_pylist()
        return [
            Record(**dict(zip(names, row))) if is_valid else None
            for row, is_valid in zip(rows, validity)
        ]
    if not pa.types.is_list(data_type):
        return array.to_pylist()
    items = array.flatten()
    spans = pairwise(_get_list_offsets(array))
    if _get_numeric_ndim(data_type) == 2:
        values, row_offsets = items.flatten().to_numpy(
            zero_copy_only=False
        ), _get_list_offsets(items)
        flat_matrices = (
            (values[row_offsets[start] : row_offsets[end]], end - start)
            for start, end in spans
        )
        return [
            flat_values.reshape(n_rows, -1 if n_rows else 0)
            for flat_values, n_rows in flat_matrices
        ]
    values = (
        items.to_numpy(zero_copy_only=False)
        if _get_numeric_ndim(data_type) == 1
        else _decode(items)
    )
    return [values[start:end] for start, end in spans]


def _to_list_array(lengths: Sequence[int], items: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), items
    )


def _encode(values: list, data_type: pa.DataType) -> pa.Array:
    if not values or not pa.types.is_nested(data_type):
        return pa.array(values, data_type)
    if pa.types.is_struct(data_type):
        columns = [
            _encode([getattr(value, field.name) for value in values], field.type)
            for field in data_type
        ]
        return pa.StructArray.from_arrays(columns, fields=list(data_type))
    lengths = [len(value) for value in values]
    if _get_numeric_ndim(data_type) == 2:
        flat_values = pa.array(
            np.concatenate([value.ravel() for value in values]),
            data_type.value_type.value_type,
        )
        items = _to_list_array(
            np.repeat([value.shape[1] for value in values], lengths), flat_values
        )
    elif _get_numeric_ndim(data_type) == 1:
        items = pa.array(np.concatenate(values), data_type.value_type)
    else:
        items = _encode(
            [item for value in values for item in value], data_type.value_type
        )
    return _to_list_array(lengths, items)
