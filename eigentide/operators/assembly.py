"""Assemble points into matrix blocks, choosing the number of blocks per group from its measured size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import exprs
from eigentide.functions.packs import (
    CellFunction,
    latest,
    merge_to_arrays,
    pack,
    unpack,
)
from eigentide.functions.records import Record, extend, get_schema_ddl
from eigentide.operators.blocks import (
    CELL_COLUMNS,
    BlockFunction,
    Blocks,
    pivot_to_matrices,
)
from eigentide.operators.joins import (
    Measured,
    attach,
    attach_to_points,
    join_aggregates,
    measure,
)
from eigentide.operators.lists import explode_list_entries
from eigentide.settings import BLOCK_CELLS
from eigentide.sources.scratch import checkpoint

# Maps a mask of a matrix's finite cells to a mask of the rows to keep.
RowSelector = Callable[[np.ndarray], np.ndarray]

# Extra per-group columns, such as a model. They are added during the cell shuffle to avoid shuffling the blocks again.
Lookup = Measured | None

# Predicates on ``join_entry_counts``: whether a list can have complete rows, and whether a point can belong to one.
HAS_TIME_OVERLAP = "n_written = width AND shared_from <= shared_to"
IN_TIME_OVERLAP = "ts BETWEEN shared_from AND shared_to"

# Cells are packed in series order, with each point's writes in ascending write_id order.
_CELL_ORDER = ("pos", "ts", "write_id", "first_view", "val")


def complete_rows(present: np.ndarray) -> np.ndarray:
    return present.all(axis=1)


@dataclass(frozen=True)
class Layout:
    """Partitioning plan with the number of ``slices`` per group, chosen to keep blocks within ``block_cells``."""

    groups: Measured
    block_cells: int

    @classmethod
    def of(
        cls, groups: DataFrame, block_cells: int | None = None, share: str = "1"
    ) -> "Layout":
        """Build a layout from ``n_cells``, an upper bound on each group's size. ``share`` is the fraction used."""
        block_cells = block_cells or BLOCK_CELLS.get(groups.sparkSession)
        slices = f"if(n_cells * {share} <= {block_cells}, 1, ceil(4 * n_cells * {share} / {block_cells})) AS slices"
        measured = measure(groups.selectExpr("*", slices), most="max(slices)")
        return cls(
            measured.select(*measured.frame.drop("n_cells").columns), block_cells
        )

    @property
    def most_slices(self) -> int:
        return self.groups.figures["most"] or 1

    def gather(
        self,
        keys: Sequence[str],
        cells: DataFrame,
        pivot: BlockFunction,
        combine: CellFunction = dict,
        lookup: Lookup = None,
    ) -> Blocks:
        """Build blocks from cells that have a ``slices`` column, with one scan and one shuffle of packed cells.

        ``combine`` reduces the cells before and after the shuffle. Non-cell columns must be determined by the keys.
        """
        columns = [name for name in _CELL_ORDER if name in cells.columns]
        packs = pack(self._sliced(cells), [*keys, "slice"], columns, combine)
        schema = get_schema_ddl(cells, columns)
        headers = self._heads(packs, lookup)
        return self.blocks(
            keys,
            merge_to_arrays(packs, [*keys, "slice"], schema, combine, headers),
            pivot,
        )

    def current_cells(
        self, keys: Sequence[str], packs: DataFrame, lookup: Lookup = None
    ) -> DataFrame:
        """Merge packs of writes, each for a single ``pos``, into one row per block with its latest writes as arrays.

        Each cell inherits its pack's ``fresh`` flag. Only multi-block groups are repacked.
        """
        block_keys = [*keys, "slice"]
        columns = ["ts", "write_id", "val"]
        packs = self.with_slices(keys, packs)
        sliced_packs = packs.where("slices = 1").withColumn("slice", F.expr("0L"))
        if self.most_slices > 1:
            cells = self._sliced(
                unpack(
                    packs.where("slices > 1"), "ts bigint, write_id bigint, val double"
                )
            )
            sliced_packs = sliced_packs.unionByName(
                pack(cells, [*block_keys, "pos", "fresh"], columns, latest)
            )
        schema = "pos int, ts bigint, write_id bigint, fresh int, val double"
        return merge_to_arrays(
            sliced_packs, block_keys, schema, latest, self._heads(sliced_packs, lookup)
        )

    def blocks(
        self, keys: Sequence[str], cell_arrays: DataFrame, pivot: BlockFunction
    ) -> Blocks:
        """Build blocks from a DataFrame with one row of cell arrays per group and ``slice``."""
        if self.most_slices == 1:
            return Blocks(tuple(keys), cell_arrays.drop("slices"), pivot, None, 1)
        matrices = checkpoint(pivot_to_matrices(cell_arrays, pivot))
        whole, split = (
            matrices.where(condition).drop("slices")
            for condition in ("slices = 1", "slices > 1")
        )
        # Checkpoint the multi-block groups separately, because every pass of a fit rereads them.
        return Blocks(tuple(keys), whole, None, checkpoint(split), self.most_slices)

    def with_slices(self, keys: Sequence[str], df: DataFrame) -> DataFrame:
        """Add each group's ``slices`` to its rows. Requires a layout with one row per group."""
        if self.most_slices == 1:
            return df.withColumn("slices", F.expr("1L"))
        split_groups = self.groups.frame.where("slices > 1").select(*keys, "slices")
        return attach(df, split_groups, keys, "left").fillna(1, "slices")

    def _heads(self, packs: DataFrame, lookup: Lookup) -> DataFrame | None:
        """Return one header row per block with the group-level columns of the packs and ``lookup``."""
        if lookup is None:
            return None
        label_cols = [
            name
            for name in self.groups.frame.columns
            if name in packs.columns and name not in CELL_COLUMNS
        ]
        groups = self.groups.frame.select(*label_cols).distinct()
        joined = attach(
            groups,
            lookup,
            [name for name in label_cols if name in lookup.frame.columns],
        )
        return joined.withColumn("slice", F.expr("explode(sequence(0L, slices - 1))"))

    def _sliced(self, cells: DataFrame) -> DataFrame:
        """Hash-partition cells into slices by time bucket, each bucket holding at most a fraction of a block.

        This balances block sizes even when timestamps are skewed, and keeps adjacent points together.
        """
        time_bucket = f"ts div greatest(1, {self.block_cells} div (16 * width))"
        slice_expr = (
            "0L" if self.most_slices == 1 else f"pmod(xxhash64({time_bucket}), slices)"
        )
        return cells.withColumn("slice", F.expr(slice_expr))


def lay_out(choose_rows: RowSelector, cells: Record) -> Record | None:
    """Pivot a block's latest cells into a matrix sorted by timestamp, with NaN for missing values."""
    times, row_indices = np.unique(cells.ts, return_inverse=True)
    flat_indices = row_indices * cells.width + cells.pos - 1
    values = cells.val
    matrix = np.full(len(times) * cells.width, np.nan)
    matrix[flat_indices] = np.where(np.isfinite(values), values, np.nan)
    matrix = matrix.reshape(len(times), cells.width)
    row_mask = choose_rows(~np.isnan(matrix))
    return (
        extend(cells, times=times[row_mask], rows=matrix[row_mask])
        if row_mask.any()
        else None
    )


def build_cell_blocks(
    cells: DataFrame, keys: Sequence[str], layout: Layout | None = None
) -> Blocks:
    """Build blocks from cells (keys, width, pos, ts, val). Duplicates per position and time need a ``write_id``.

    Without a ``layout``, the cells are counted first. The join is skipped if they already have a ``slices`` column.
    """
    layout = layout or Layout.of(
        cells.groupBy(*keys).agg(F.expr("count(*) AS n_cells"))
    )
    if "slices" not in cells.columns and layout.most_slices > 1:
        cells = layout.with_slices(keys, cells)
    return layout.gather(keys, cells, partial(lay_out, complete_rows), latest)


def build_list_blocks(
    log: DataFrame,
    lists: DataFrame,
    *,
    only: str = "true",
    carry: Sequence[str] = (),
    split_by: dict[str, str] | None = None,
    choose_rows: RowSelector = complete_rows,
    block_cells: int | None = None,
    counts: DataFrame | None = None,
    share: str = "1",
    lookup: Lookup = None,
) -> Blocks:
    """Build each list's matrix, one column per entry. Scans the write log twice: to count, then to assemble.

    ``only`` filters the points on ts and the list columns, and ``share`` is an optional upper bound on the fraction
    that passes. The list columns in ``carry`` are kept on the blocks. ``split_by`` maps extra grouping keys to
    expressions of ts, producing several matrices per list. Pass the output of ``count_writes`` as ``counts`` to skip
    the first scan. ``lookup`` has at most one row per list_id; its columns are added to the blocks and are null for
    unmatched lists.
    """
    split_keys = list(split_by or {})
    log = log.drop("written_at").selectExpr(
        "*", *(f"{split_by[key]} AS {key}" for key in split_keys)
    )
    counts = count_writes(log, split_keys) if counts is None else counts
    entries = join_entry_counts(counts, lists, split_keys)
    if choose_rows is complete_rows:
        # Trim long series to the time range covered by every series in the list.
        entries = entries.where(HAS_TIME_OVERLAP)
        only = f"({only}) AND {IN_TIME_OVERLAP}"
    layout = Layout.of(entries, block_cells, share)

    cell_cols = ["list_id", *split_keys, *carry, "width", "slices", "ts", "pos"]
    joined = attach_to_points(log, layout.groups, ["tsuid", *split_keys], weight=counts)
    writes = joined.where(only).select(*cell_cols, "write_id", "val")
    return layout.gather(
        ["list_id", *split_keys], writes, partial(lay_out, choose_rows), latest, lookup
    )


def count_writes(
    log: DataFrame, split_keys: Sequence[str] = (), also: Sequence[str] = ()
) -> DataFrame:
    """Compute the write count (``load``), time range and ``also`` aggregates by series and ``split_keys``."""
    aggregates = exprs(
        "count(*) AS load", "min(ts) AS first_ts", "max(ts) AS last_ts", *also
    )
    return checkpoint(log.groupBy("tsuid", *split_keys).agg(*aggregates))


def join_entry_counts(
    counts: DataFrame, lists: DataFrame, split_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the list entries that have writes, with one row per entry and value of ``split_keys``.

    Each row includes list-level statistics: the number of such entries (``n_written``), their total write count
    (``n_cells``), and the overlap of their time ranges (``shared_from`` to ``shared_to``).
    """
    spans = counts.select("tsuid", *split_keys, "load", "first_ts", "last_ts")
    list_window = f"OVER (PARTITION BY {', '.join(['list_id', *split_keys])})"
    return join_aggregates(explode_list_entries(lists), spans, ["tsuid"]).selectExpr(
        "* EXCEPT (load, first_ts, last_ts)",
        f"count(*) {list_window} AS n_written",
        f"sum(load) {list_window} AS n_cells",
        f"max(first_ts) {list_window} AS shared_from",
        f"min(last_ts) {list_window} AS shared_to",
    )
