"""PCA models and scores maintained incrementally from the stream of writes.

Moments are stored per list and day. Each batch recomputes the affected days from their cells, so overwritten and
deleted values no longer contribute. A list's model is fitted by merging daily moments instead of rescanning rows.
"""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame

from eigentide.functions.expressions import DAY_MS
from eigentide.functions.linalg import MOMENTS_SCHEMA, merge_moments
from eigentide.functions.records import Record, extend, fold_records, map_records
from eigentide.operators.assembly import build_list_blocks
from eigentide.operators.estimators import Components, Moments
from eigentide.operators.joins import measure
from eigentide.operators.models import LEADING_SHARES, leading_shares
from eigentide.operators.variance import variance_rows
from eigentide.settings import MERGE_FAN_IN
from eigentide.sources.store import Snapshot, Store, Transaction
from eigentide.sources.tables import LISTS, POINTS, Table
from eigentide.streaming.rows import (
    DAY_KEY,
    ListJob,
    read_current_rows,
    read_daily_blocks,
)
from eigentide.streaming.state import BY_KEY, LiveTable, AffectedKeys

_MATRIX_TYPE = "array<array<double>>"
SCORE_COLUMNS = dict(list_id="bigint", ts="bigint", pc_1="double", pc_2="double")

FIXED_MODELS = Table(
    "fixed_models",
    dict(list_id="bigint", n_rows="bigint", axes=_MATRIX_TYPE),
    ("list_id",),
)
FIXED_SCORES = LiveTable("fixed_scores", SCORE_COLUMNS, ("list_id", "ts"))

DAILY_MOMENTS = LiveTable(
    "daily_moments",
    dict(
        list_id="bigint",
        day_ts="bigint",
        n_rows="bigint",
        mean="array<double>",
        factor=_MATRIX_TYPE,
        unit="double",
    ),
    DAY_KEY,
    partitioned=BY_KEY,
)
LIVE_VARIANCE = LiveTable(
    "live_variance",
    dict(list_id="bigint", n_rows="bigint", shares="array<double>"),
    ("list_id",),
)


def score_rows(blocks_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Project blocks onto their ``axes``, returning pc_1, pc_2 and a ``scored`` flag for each timestamp.

    Only complete rows are marked as scored. If the blocks have a ``mean``, the rows are centred on it.
    ``passthrough_cols`` names int columns to copy to the output.
    """

    def score_block(block: Record) -> Record:
        scored = np.zeros(len(block.times), np.int32)
        scores = np.zeros((2, len(block.times)))
        if len(block.axes):
            scored[:] = ~np.isnan(block.rows).any(axis=1)
            with np.errstate(over="ignore", invalid="ignore"):
                # cumsum adds the terms in entry order, so a score does not depend on the other rows in the block.
                terms = block.axes[:2, None] * (
                    block.rows - getattr(block, "mean", 0.0)
                )
                scores += terms.cumsum(axis=2)[:, :, -1]
        return extend(
            block, ts=block.times, pc_1=scores[0], pc_2=scores[1], scored=scored
        )

    scalar_fields = ", ".join(
        ["list_id bigint", *(f"{name} int" for name in passthrough_cols)]
    )
    array_fields = (
        "ts array<bigint>, pc_1 array<double>, pc_2 array<double>, scored array<int>"
    )
    scores_df = map_records(blocks_df, score_block, f"{scalar_fields}, {array_fields}")
    return scores_df.selectExpr(
        "list_id", *passthrough_cols, "inline(arrays_zip(ts, pc_1, pc_2, scored))"
    )


def refresh_daily_moments(txn: Transaction, days: AffectedKeys) -> DataFrame:
    """Recompute and upsert the moments of the affected days, and return them as stored."""
    moments_df = read_daily_blocks(txn, days).fit(
        [Moments()], lambda group: group.moments, MOMENTS_SCHEMA
    )
    return DAILY_MOMENTS.upsert(
        txn,
        days.frame.join(moments_df, list(DAY_KEY), "left"),
        remove_if="n_rows IS NULL",
    )


class FixedScores(ListJob):
    """Compute uncentred scores on two components that are fitted once on the store's points and never refitted."""

    def prepare(self, store: Store) -> None:
        if not store.folders(FIXED_MODELS):
            blocks = build_list_blocks(
                store.read(POINTS), store.read(LISTS).where("size(entries) >= 3")
            )
            models_df = blocks.fit(
                [Components(2)],
                lambda group: group.model,
                f"n_rows bigint, axes {_MATRIX_TYPE}",
            )
            with store.transaction() as txn:
                txn.replace(FIXED_MODELS, models_df)
        self._models = measure(store.read(FIXED_MODELS))
        super().prepare(store)

    def lists(self, store: Snapshot) -> DataFrame:
        return store.read(LISTS).join(store.read(FIXED_MODELS), "list_id", "left_semi")

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        blocks_df = read_current_rows(
            txn, self.upsert_cells(txn, batch_df), lookup=self._models
        )
        FIXED_SCORES.upsert(txn, score_rows(blocks_df), remove_if="scored = 0")

    def result(self, store: Snapshot) -> DataFrame:
        return FIXED_SCORES.read(store)


class ExplainedVariance(ListJob):
    """Maintain the explained variance ratios of each list's leading components, equivalent to a full refit."""

    def lists(self, store: Snapshot) -> DataFrame:
        """Exclude single-series lists (no ratio to report) and lists with a null entry (no complete rows)."""
        return store.read(LISTS).where(
            "size(entries) >= 2 AND forall(entries.tsuid, tsuid -> tsuid IS NOT NULL)"
        )

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        def combine(left: Record, right: Record) -> Record:
            return extend(left, **vars(merge_moments(left, right)))

        def finalize(moments: Record) -> Record | None:
            ratios = leading_shares(moments)
            return ratios and extend(ratios, list_id=moments.list_id)

        affected_lists = AffectedKeys(
            txn, refresh_daily_moments(txn, self.upsert_cells(txn, batch_df)), "list_id"
        )
        bucket_expr = f"day_ts div {MERGE_FAN_IN.get(txn.spark) * DAY_MS}L"
        daily_df = DAILY_MOMENTS.read(
            txn, affected_lists, grouped_by=["list_id", "season"], season=bucket_expr
        )
        schema = f"list_id bigint, season bigint, {MOMENTS_SCHEMA}"
        buckets_df = fold_records(
            daily_df,
            ["list_id", "season"],
            combine,
            lambda merged: merged,
            schema,
            ["day_ts"],
        )
        ratios_df = fold_records(
            buckets_df,
            ["list_id"],
            combine,
            finalize,
            f"list_id bigint, {LEADING_SHARES}",
            ["season"],
        )
        LIVE_VARIANCE.upsert(
            txn,
            affected_lists.frame.join(ratios_df, "list_id", "left"),
            remove_if="shares IS NULL",
        )

    def result(self, store: Snapshot) -> DataFrame:
        variance_df = variance_rows(LIVE_VARIANCE.read(store))
        return variance_df.select(
            "list_id",
            "pc_id",
            "n_rows",
            "explained_variance",
            "cumulative_explained_variance",
        )

    def catch_up(self, store: Store, before: datetime | None = None) -> Snapshot:
        """Process source writes newer than the high-water mark and return the resulting snapshot.

        ``before`` is an exclusive UTC cutoff. Repeating a cutoff returns the same snapshot, even after later commits.
        Raises ValueError if the store has advanced past the cutoff without recording a snapshot for it.
        """
        cutoff_key = f"state_before/{before}"
        if cutoff_key in store.marks:
            return store.at(store.marks[cutoff_key])
        writes_df = store.read(POINTS).where(
            f"written_at < TIMESTAMP_NTZ '{before}'" if before else "true"
        )
        if high_water_mark := store.marks.get("taken_until"):
            if before and before <= datetime.fromisoformat(high_water_mark):
                raise ValueError(
                    f"the store already holds writes up to {high_water_mark}"
                )
            writes_df = writes_df.where(
                f"written_at > TIMESTAMP_NTZ '{high_water_mark}'"
            )
        max_written_at = writes_df.selectExpr("string(max(written_at))").first()[0]
        if not max_written_at and not before:
            return store
        with store.transaction() as txn:
            if max_written_at:
                self.prepare(store)
                self.apply(txn, writes_df)
                txn.marks["taken_until"] = max_written_at
            if before:
                txn.marks[cutoff_key] = txn.version
        return store.at(store.version)
