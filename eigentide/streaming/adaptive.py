"""Adaptive PCA scores from models refitted daily. Results depend only on the writes, not on batch boundaries."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import DAY_MS
from eigentide.functions.linalg import decompose_covariance, merge_moments
from eigentide.functions.records import Record, extend, scan_records
from eigentide.operators.joins import measure
from eigentide.sources.store import Snapshot, Transaction
from eigentide.sources.tables import LISTS
from eigentide.streaming.models import (
    DAILY_MOMENTS,
    SCORE_COLUMNS,
    refresh_daily_moments,
    score_rows,
)
from eigentide.streaming.rows import DAY_KEY, ListJob, read_current_rows
from eigentide.streaming.state import BY_KEY, LiveTable, AffectedKeys

_MODEL_TYPE = (
    "struct<model_version: int, mean: array<double>, axes: array<array<double>>>"
)
_HISTORY_TYPE = "struct<n_rows: double, mean: array<double>, factor: array<array<double>>, unit: double>"

# The active model for each day with complete rows. ``history`` checkpoints the exponentially decayed moments up to
# that day so a later batch can resume from it. It is stored only for some days, and never before a list's first model.
ADAPTIVE_MODELS = LiveTable(
    "adaptive_models",
    dict(
        list_id="bigint",
        day_ts="bigint",
        n_rows="bigint",
        model=_MODEL_TYPE,
        history=_HISTORY_TYPE,
    ),
    DAY_KEY,
    partitioned=BY_KEY,
)
ADAPTIVE_SCORES = LiveTable(
    "adaptive_scores",
    dict(SCORE_COLUMNS, model_version="int"),
    ("list_id", "ts"),
    whole_days=True,
)

# The size of a history checkpoint is quadratic in the list's width, regardless of the day's row count. Store one only
# once the daily moments it covers total this multiple of its size. This also bounds how much a later batch re-merges.
_MOMENTS_PER_HISTORY = 4

# Minimum total row weight for a refit, and the explained variance ratio below which an axis's direction is undefined.
MIN_WEIGHT = 3.0
MIN_SHARE = 1e-12


class AdaptiveScores(ListJob):
    """Compute each complete row's centred scores on two principal components fitted on data through its UTC day.

    Once a list has a model, the weight of earlier rows halves every ``half_life_days``. Days with insufficient
    weight or zero variance reuse the previous model, and days before the first fit are backfilled with the first model.
    Each new axis takes the index and sign of the most similar previous axis to prevent sign flips and component swaps.
    ``model_version`` counts the fits per list. A write to a past day recomputes models and scores from that day on.
    """

    def __init__(self, half_life_days: float = 7.0):
        self.half_life_days = half_life_days

    def lists(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(LISTS).where("size(entries) >= 3")

    def apply(self, txn: Transaction, batch: DataFrame) -> None:
        changed_days = refresh_daily_moments(txn, self.upsert_cells(txn, batch)).select(
            *DAY_KEY
        )
        model_updates = self._refit(txn, changed_days).join(
            changed_days, list(DAY_KEY), "full"
        )
        models = ADAPTIVE_MODELS.upsert(txn, model_updates, remove_if="model IS NULL")

        lookup = measure(models.select(*DAY_KEY, "model.*"))
        blocks = read_current_rows(
            txn, AffectedKeys(txn, models, *DAY_KEY), changed_only=False, lookup=lookup
        )
        ADAPTIVE_SCORES.upsert(
            txn, score_rows(blocks, "model_version"), remove_if="scored = 0"
        )

    def result(self, snapshot: Snapshot) -> DataFrame:
        return ADAPTIVE_SCORES.read(snapshot)

    def _refit(self, txn: Transaction, changed_days: DataFrame) -> DataFrame:
        """Refit each list's models from its earliest changed day, resuming from the latest prior history checkpoint."""
        affected_lists = AffectedKeys(txn, changed_days, "list_id")
        first_changes = changed_days.groupBy("list_id").agg(
            F.min("day_ts").alias("changed_from")
        )
        stored_models = ADAPTIVE_MODELS.read(
            txn, affected_lists, grouped_by=["list_id"]
        ).join(first_changes, "list_id")
        checkpoints = stored_models.where(
            "day_ts < changed_from AND history IS NOT NULL"
        ).groupBy("list_id")
        initial_states = checkpoints.agg(
            F.expr("max_by(struct(day_ts, model, history), day_ts) AS seed")
        )
        moments = DAILY_MOMENTS.read(txn, affected_lists, grouped_by=["list_id"]).join(
            first_changes, "list_id"
        )
        days_to_refit = moments.join(initial_states, "list_id", "left").where(
            "seed IS NULL OR day_ts > seed.day_ts"
        )
        fit_models = partial(_fit_daily_models, self.half_life_days * DAY_MS)
        schema = f"list_id bigint, day_ts bigint, n_rows bigint, model array<{_MODEL_TYPE}>, history array<{_HISTORY_TYPE}>"
        fitted = scan_records(
            days_to_refit, ["list_id"], fit_models, schema, ["day_ts"]
        )
        return fitted.withColumns(
            {name: F.expr(f"get({name}, 0)") for name in ("model", "history")}
        )


def _fit_daily_models(half_life_ms: float, days: Iterator[Record]) -> Iterator[Record]:
    """Fit a model per day from one list's daily moments. ``model`` and ``history`` are lists of zero or one element."""
    state, pending_rows, size_since_checkpoint = None, [], 0
    for day in days:
        state = state or day.seed
        model, history = state and state.model, day
        if state:
            decay = (
                0.5 ** ((day.day_ts - state.day_ts) / half_life_ms) if model else 1.0
            )
            previous = state.history
            decayed = extend(
                previous,
                n_rows=previous.n_rows * decay,
                factor=previous.factor * np.sqrt(decay),
            )
            history = merge_moments(decayed, day)
        state = Record(
            day_ts=day.day_ts, model=_fit_next_model(model, history), history=history
        )
        output_row = Record(
            list_id=day.list_id,
            day_ts=day.day_ts,
            n_rows=day.n_rows,
            model=[],
            history=[],
        )
        size_since_checkpoint += day.factor.size
        if not state.model:
            pending_rows.append(output_row)
            continue
        if day.day_ts >= day.changed_from:
            if size_since_checkpoint >= _MOMENTS_PER_HISTORY * history.factor.size:
                output_row, size_since_checkpoint = (
                    extend(output_row, history=[history]),
                    0,
                )
            yield from (
                extend(row, model=[state.model]) for row in (*pending_rows, output_row)
            )
        pending_rows = []
    yield from pending_rows


def _fit_next_model(previous: Record | None, history: Record) -> Record | None:
    pca = (
        decompose_covariance(history, 2)
        if previous is None or history.n_rows >= MIN_WEIGHT
        else None
    )
    if pca is None:
        return previous
    axes = pca.axes * (pca.shares[:2, None] > MIN_SHARE)
    if previous is None:
        return Record(model_version=1, mean=pca.mean, axes=axes)
    return Record(
        model_version=previous.model_version + 1,
        mean=pca.mean,
        axes=match_axes(axes, previous.axes),
    )


def match_axes(axes: np.ndarray, previous_axes: np.ndarray) -> np.ndarray:
    """Align the order and signs of ``axes`` with ``previous_axes``, matching greedily by absolute cosine similarity."""
    cosines = previous_axes @ axes.T
    similarity = np.abs(cosines)
    matched = np.empty_like(axes)
    for _ in axes:
        prev_idx, new_idx = np.unravel_index(similarity.argmax(), similarity.shape)
        matched[prev_idx] = (
            -axes[new_idx] if cosines[prev_idx, new_idx] < 0 else axes[new_idx]
        )
        similarity[prev_idx, :] = similarity[:, new_idx] = -1
    return matched
