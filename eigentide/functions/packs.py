"""Shuffle points as packs: rows that each hold a task's buffered points (cells) for one key.

With one row per point, keys are repeated in every shuffle, and hash tables and sorts quickly spill. A pack stores
its keys once and compresses each column losslessly with ``pack_bytes``. Spark joins, partitions and sorts the
packs; numpy processes their cells in bounded batches.

A cell's ``val`` is a nullable double. Its other columns are non-null integers.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eigentide.functions.pack_bytes import decode, encode
from eigentide.functions.records import get_schema_ddl
from eigentide.settings import BUCKET_MILLIS

# Parallel column arrays, sorted by ``group`` (the key's integer id) and then by the other integer columns in order.
Cells = dict[str, np.ndarray]
CellFunction = Callable[[Cells], Cells]

_CELLS_AT_ONCE = 1 << 18
_CELLS_PER_ROW = 1 << 15
_BUCKETS_PER_MERGE_WINDOW = 8

# Null sentinel: the bit pattern of a non-canonical NaN.
_NULL_BITS = 0x7FF8000000000001


def pack(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    combine: CellFunction = dict,
) -> DataFrame:
    """Pack ``columns`` by ``keys`` without a shuffle, applying ``combine`` as a map-side combiner first.

    A key may span several packs, each with its own ``n_cells``. Other columns come from the pack's first cell.
    """
    passthrough_cols = [column for column in rows.columns if column not in columns]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _buffer_batches(batches, len):
            cells = {
                "group": _compute_group_ids(table, keys),
                **{name: _to_numpy(table[name]) for name in columns},
            }
            cells = combine(
                _sort_cells({**cells, "row": np.arange(len(table))}, columns)
            )
            bounds = _row_bounds(cells, _CELLS_PER_ROW)
            packs = (
                table.select(passthrough_cols)
                .take(cells["row"][bounds[:-1]])
                .append_column("n_cells", [np.diff(bounds)])
            )
            for name in columns:
                packs = packs.append_column(f"{name}_pack", encode(cells[name], bounds))
            yield from packs.to_batches()

    packed_ddl = ", ".join(f"{name}_pack binary" for name in columns)
    return rows.mapInArrow(
        pack_partition,
        f"{get_schema_ddl(rows, passthrough_cols)}, n_cells bigint, {packed_ddl}",
    )


def unpack(packs: DataFrame, schema: str) -> DataFrame:
    """Expand packs to one row per cell. ``schema`` declares the packed columns."""
    columns = StructType.fromDDL(schema).names

    def decode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Table, Cells]]:
        for table in _buffer_batches(batches, _count_cells):
            yield from _iter_decoded_groups(table, np.arange(len(table)), columns)

    return _explode_cells(
        _map_packs_to_arrays(packs, columns, decode_batches, schema, _CELLS_PER_ROW)
    )


def merge(
    packs: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    finalise: CellFunction,
    schema: str,
) -> DataFrame:
    """Group cells by key, apply ``finalise``, and return the results as rows of ``schema``.

    If a column in ``columns`` is not packed, its value is repeated for every cell in the pack.
    """
    return _explode_cells(
        _shuffle_and_merge(packs, keys, columns, finalise, schema, _CELLS_PER_ROW)
    )


def merge_to_arrays(
    packs: DataFrame,
    keys: Sequence[str],
    schema: str,
    finalise: CellFunction = dict,
    headers_df: DataFrame | None = None,
) -> DataFrame:
    """Like ``merge``, but return one row per key with the columns of ``schema`` as parallel, sorted arrays.

    A key's row in ``headers_df`` supplies its remaining columns. That row is added as an empty pack, so it sorts first.
    """
    columns = StructType.fromDDL(schema).names
    if headers_df is not None:
        empty_cols = {
            f"{name}_pack": F.lit(b"")
            for name in columns
            if f"{name}_pack" in packs.columns
        }
        packs = packs.unionByName(
            headers_df.withColumns({"n_cells": F.expr("0L"), **empty_cols}),
            allowMissingColumns=True,
        )
    merged_df = _shuffle_and_merge(packs, keys, columns, finalise, schema, None)
    return merged_df.selectExpr(
        "* EXCEPT (cells)", *(f"cells.{name} AS {name}" for name in columns)
    )


def get_merge_window_ms(rows: DataFrame) -> int:
    """Return the merge window length, which bounds how many timestamps of a series are merged at once."""
    return _BUCKETS_PER_MERGE_WINDOW * BUCKET_MILLIS.get(rows.sparkSession)


def reduce_by_time(
    rows: DataFrame,
    keys: Sequence[str],
    combine: CellFunction,
    finalise: CellFunction | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Aggregate the other columns by ``keys`` and ts. ``combine`` runs before the shuffle, and by default after it."""
    columns = [
        "ts",
        *(column for column in rows.columns if column not in (*keys, "ts")),
    ]
    windowed_df = rows.withColumn(
        "stretch", F.expr(f"ts div {get_merge_window_ms(rows)}")
    ).fillna(0, "ts")
    group_keys = [*keys, "stretch"]
    packs = pack(windowed_df, group_keys, columns, combine)
    merged_df = merge(
        packs,
        group_keys,
        columns,
        finalise or combine,
        schema or get_schema_ddl(rows, columns),
    )
    return merged_df.withColumn("ts", F.expr("if(stretch IS NULL, NULL, ts)")).drop(
        "stretch"
    )


def runs(cells: Cells, *columns: str) -> np.ndarray:
    """Return the start offset of each run of cells with equal group and ``columns``, followed by the end offset."""
    is_boundary = np.ones(len(cells["group"]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [cells[name][1:] != cells[name][:-1] for name in ("group", *columns)]
    )
    return np.flatnonzero(is_boundary)


def pick(cells: Cells, selection: np.ndarray) -> Cells:
    return {name: values[selection] for name, values in cells.items()}


def latest(cells: Cells) -> Cells:
    """Deduplicate each group's cells by ``ts`` and, if present, ``pos``, keeping the highest write id."""
    return pick(cells, runs(cells, *cells.keys() & {"pos", "ts"})[1:] - 1)


def _shuffle_and_merge(
    packs: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    finalise: CellFunction,
    schema: str,
    most: int | None,
) -> DataFrame:
    def iter_complete_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Table, Cells]]:
        carryover = []
        for table in _buffer_batches(batches, _count_cells):
            table = pa.concat_tables([*carryover, table])
            group_ids = _compute_group_ids(table, keys)
            last_group_start = runs({"group": group_ids})[-2]
            yield from _iter_decoded_groups(
                table[:last_group_start], group_ids[:last_group_start], columns
            )
            carryover = [table[last_group_start:]]
        for table in carryover:
            yield from _iter_decoded_groups(table, np.zeros(len(table), int), columns)

    def finalise_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Table, Cells]]:
        return (
            (table, finalise(_sort_cells(cells, columns)))
            for table, cells in iter_complete_groups(batches)
        )

    return _map_packs_to_arrays(
        packs.repartition(*keys).sortWithinPartitions(*keys, "n_cells"),
        columns,
        finalise_groups,
        schema,
        most,
    )


def _map_packs_to_arrays(
    packs: DataFrame,
    columns: Sequence[str],
    source: Callable,
    schema: str,
    most: int | None,
) -> DataFrame:
    """Apply ``source`` to the packs and return rows whose ``cells`` array holds up to ``most`` cells of one group."""
    passthrough_cols = packs.drop(
        "n_cells", *columns, *(f"{name}_pack" for name in columns)
    ).columns
    fields = list(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, cells in source(batches):
            bounds = _row_bounds(cells, most)
            arrays = [_to_arrow(cells[field.name], field.type) for field in fields]
            cell_lists = pa.ListArray.from_arrays(
                bounds.astype(np.int32),
                pa.StructArray.from_arrays(arrays, fields=fields),
            )
            passthrough_table = table.select(passthrough_cols).take(
                cells["group"][bounds[:-1]]
            )
            yield from passthrough_table.append_column("cells", cell_lists).to_batches()

    return packs.mapInArrow(
        process_partition,
        f"{get_schema_ddl(packs, passthrough_cols)}, cells array<struct<{schema}>>",
    )


def _explode_cells(nested_df: DataFrame) -> DataFrame:
    return nested_df.selectExpr("* EXCEPT (cells)", "inline(cells)")


def _iter_decoded_groups(
    table: pa.Table, group_ids: np.ndarray, columns: Sequence[str]
) -> Iterator[tuple[pa.Table, Cells]]:
    """Yield (packs, cells) in chunks of complete groups. ``group`` is the row index of the group's first pack."""
    sizes = table["n_cells"].to_numpy()
    bounds = runs({"group": group_ids})
    group_starts = np.repeat(bounds[:-1], np.diff(bounds))
    for start, end in pairwise(
        runs({"group": (np.cumsum(sizes) - sizes)[group_starts] // _CELLS_AT_ONCE})
    ):
        chunk = table[start:end]
        cells = {
            name: _decode_column(chunk, name, sizes[start:end]) for name in columns
        }
        yield chunk, {
            "group": np.repeat(group_starts[start:end] - start, sizes[start:end]),
            **cells,
        }


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], get_size: Callable[[pa.RecordBatch], int]
) -> Iterator[pa.Table]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += get_size(batch)
        if size >= _CELLS_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if size:
        yield pa.Table.from_batches(buffer)


def _count_cells(packs: pa.RecordBatch) -> int:
    return int(packs["n_cells"].to_numpy().sum())


def _compute_group_ids(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    group_ids = np.zeros(len(table), np.int64)
    for key in keys:
        codes = pc.dictionary_encode(
            table[key].combine_chunks(), null_encoding="encode"
        ).indices.to_numpy()
        group_ids = (
            pa.array(group_ids * len(table) + codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return group_ids


def _sort_cells(cells: Cells, columns: Sequence[str]) -> Cells:
    return pick(
        cells,
        np.lexsort(
            [cells[name] for name in reversed(["group", *columns]) if name != "val"]
        ),
    )


def _row_bounds(cells: Cells, most: int | None) -> np.ndarray:
    return (
        np.union1d(runs(cells), np.arange(0, len(cells["group"]), most))
        if most
        else runs(cells)
    )


def _to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    if not pa.types.is_floating(column.type):
        return column.cast(pa.int64()).fill_null(-(2**63)).to_numpy()
    values = column.cast(pa.float64()).to_numpy()
    values = np.where(np.isnan(values), np.nan, values)
    values.view(np.int64)[column.is_null().to_numpy()] = _NULL_BITS
    return values


def _to_arrow(values: np.ndarray | pa.Array, kind: pa.DataType) -> pa.Array:
    if pa.types.is_floating(kind):
        return pa.array(values, mask=values.view(np.int64) == _NULL_BITS).cast(kind)
    return pa.array(values).cast(kind)


def _decode_column(packs: pa.Table, name: str, sizes: np.ndarray) -> np.ndarray:
    if f"{name}_pack" not in packs.column_names:
        return np.repeat(_to_numpy(packs[name]), sizes)
    return decode(packs[f"{name}_pack"], sizes, whole=name != "val")
