"""Assemble each list's feature rows from independently arriving series, handling late data and corrections."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import HOUR_MS, bucket_start, exprs
from eigentide.functions.records import Record, extend, map_records
from eigentide.operators.assembly import Layout, Lookup, complete_rows, lay_out
from eigentide.operators.blocks import Blocks, pivot_to_matrices
from eigentide.operators.joins import attach, count_rows_per_key, measure
from eigentide.operators.lists import explode_list_entries
from eigentide.sources.store import Snapshot, Store, Transaction
from eigentide.sources.tables import LISTS
from eigentide.streaming.runner import StreamJob
from eigentide.streaming.state import (
    LiveTable,
    PackedWrites,
    AffectedKeys,
    pack_writes_by_day,
)

# Packed writes for each list entry.
LIVE_CELLS = PackedWrites("live_cells", dict(list_id="bigint", width="int", pos="int"))

FEATURE_ROWS = LiveTable(
    "feature_rows",
    dict(list_id="bigint", ts="bigint", features="array<double>", n_missing="int"),
    ("list_id", "ts"),
)

HOURLY_COMPLETENESS = LiveTable(
    "hourly_completeness",
    dict(
        list_id="bigint",
        hour_ts="bigint",
        n_timestamps="bigint",
        n_complete="bigint",
        n_silent="int",
    ),
    ("list_id", "hour_ts"),
)

DAY_KEY = ("list_id", "day_ts")


class ListJob(StreamJob):
    """Base class for jobs that maintain ``LIVE_CELLS``. The store's lists are assumed to be static."""

    def prepare(self, store: Store) -> None:
        self._entries = measure(
            explode_list_entries(self.lists(store)).where("tsuid IS NOT NULL")
        )

    def lists(self, store: Snapshot) -> DataFrame:
        return store.read(LISTS)

    def upsert_cells(self, txn: Transaction, df: DataFrame) -> AffectedKeys:
        """Store each write under every list entry that references its series, and return the affected day keys."""
        joined_df = attach(
            pack_writes_by_day(df),
            self._entries,
            ["tsuid"],
            weight=count_rows_per_key(df, ["tsuid"]),
        )
        return AffectedKeys(txn, LIVE_CELLS.append(txn, joined_df), *DAY_KEY)


def _read_current_cells(
    snapshot: Snapshot, days: AffectedKeys, lookup: Lookup = None
) -> tuple[Layout, DataFrame]:
    packed_df = LIVE_CELLS.scan(snapshot, days)
    layout = Layout.of(
        packed_df.groupBy(*DAY_KEY).agg(
            *exprs("max(width) AS width", "sum(n_cells) AS n_cells")
        )
    )
    return layout, layout.current_cells(DAY_KEY, packed_df, lookup).drop("write_id")


def _pivot_all_rows(cells: Record) -> Record:
    return lay_out(lambda present: np.ones(len(present), bool), cells)


def _pivot_changed_rows(cells: Record) -> Record | None:
    block = _pivot_all_rows(cells)
    is_changed = np.zeros(len(block.times), bool)
    is_changed[np.searchsorted(block.times, cells.ts[cells.fresh > 0])] = True
    return (
        extend(block, times=block.times[is_changed], rows=block.rows[is_changed])
        if is_changed.any()
        else None
    )


def read_daily_blocks(snapshot: Snapshot, days: AffectedKeys) -> Blocks:
    """Read a matrix of complete rows for each affected day."""
    layout, cells_df = _read_current_cells(snapshot, days)
    return layout.blocks(
        DAY_KEY, cells_df.drop("fresh"), partial(lay_out, complete_rows)
    )


def read_current_rows(
    snapshot: Snapshot,
    days: AffectedKeys,
    changed_only: bool = True,
    lookup: Lookup = None,
) -> DataFrame:
    """Read the affected days as blocks of ``times`` and ``rows``, with NaN for missing values.

    With ``changed_only``, return only the rows changed by the current batch.
    """
    return pivot_to_matrices(
        _read_current_cells(snapshot, days, lookup)[1],
        _pivot_changed_rows if changed_only else _pivot_all_rows,
    )


def _compute_hourly_counts(cells: Record) -> Record:
    """Compute each hour's first timestamp, non-empty and complete row counts, entries with data, and changed flag."""
    block = _pivot_all_rows(cells)
    present = ~np.isnan(block.rows)
    offsets = np.unique(block.times // HOUR_MS, return_index=True)[1]
    active_entries = np.logical_or.reduceat(present, offsets) * np.arange(
        1, block.width + 1
    )
    n_rows, n_complete = (
        np.add.reduceat(mask, offsets, dtype=np.int64)
        for mask in (present.any(1), present.all(1))
    )
    times = block.times[offsets]
    changed = np.isin(times // HOUR_MS, cells.ts[cells.fresh > 0] // HOUR_MS).astype(
        np.int32
    )
    return extend(
        block,
        times=times,
        n_timestamps=n_rows,
        n_complete=n_complete,
        heard=active_entries,
        changed=changed,
    )


class FeatureRows(ListJob):
    """Maintain one feature vector per list and timestamp at which any entry has a value."""

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        blocks_df = read_current_rows(txn, self.upsert_cells(txn, batch_df))
        df = blocks_df.selectExpr(
            "list_id", "width", "inline(arrays_zip(times, rows)) AS (ts, vals)"
        )
        df = df.selectExpr(
            "*", "width - size(array_remove(vals, double('NaN'))) AS n_missing"
        )
        df = df.selectExpr(
            "*",
            "if(n_missing = 0, vals, transform(vals, val -> nanvl(val, NULL))) AS features",
        )
        FEATURE_ROWS.upsert(txn, df, remove_if="n_missing = width")

    def result(self, store: Snapshot) -> DataFrame:
        return FEATURE_ROWS.read(store)


class HourlyCompleteness(ListJob):
    """Count timestamps, complete rows and entries with no data, per list and UTC hour."""

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        _, cells_df = _read_current_cells(txn, self.upsert_cells(txn, batch_df))
        count_fields = "times array<bigint>, n_timestamps array<bigint>, n_complete array<bigint>, heard array<array<bigint>>"
        partials_df = map_records(
            cells_df,
            _compute_hourly_counts,
            f"list_id bigint, width int, {count_fields}, changed array<int>",
        ).selectExpr(
            "list_id",
            "width",
            "inline(arrays_zip(times, n_timestamps, n_complete, heard, changed))",
        )
        hourly_df = partials_df.groupBy(
            "list_id", F.expr(f"{bucket_start('times', HOUR_MS)} AS hour_ts"), "width"
        ).agg(
            *exprs(
                "sum(n_timestamps) AS n_timestamps",
                "sum(n_complete) AS n_complete",
                "width - size(array_distinct(flatten(collect_set(array_remove(heard, 0L))))) AS n_silent",
                "max(changed) > 0 AS changed",
            )
        )
        HOURLY_COMPLETENESS.upsert(
            txn, hourly_df.where("changed"), remove_if="n_timestamps = 0"
        )

    def result(self, store: Snapshot) -> DataFrame:
        return HOURLY_COMPLETENESS.read(store)
