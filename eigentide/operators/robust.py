"""Robust PCA: missing-value imputation and outlier trimming.

Both fit iteratively. Their models record the steps applied so far, and each block replays them to rebuild
its current state, so no pass has to rewrite the data.
"""

import numpy as np
from pyspark.sql import DataFrame

from eigentide.functions.linalg import decompose_covariance, squared_residuals
from eigentide.functions.records import Record
from eigentide.operators.assembly import build_list_blocks
from eigentide.operators.estimators import ColumnScales, Moments

_SUBSPACE_SCHEMA = "mean array<double>, axes array<array<double>>"


class _ImputableScales(ColumnScales):
    """Column scales for groups with missing values, enough rows, and at least one value in every column."""

    MIN_ROWS = 10

    def update(
        self, group: Record, model: Record | None, total: Record
    ) -> Record | None:
        imputable = (
            total.n_rows >= self.MIN_ROWS and 0 < total.counts.min() < total.n_rows
        )
        return super().update(group, model, total) if imputable else None


class Imputation(Moments):
    """Iterative PCA imputation: each pass fits the current z-normalised rows, then reconstructs missing values."""

    name = "imputation"
    model_schema = f"steps array<struct<{_SUBSPACE_SCHEMA}>>"

    def __init__(self, n_components: int, passes: int):
        self.n_components = n_components
        self.passes = passes

    def rows_to_fit(self, block: Record, model: Record | None) -> np.ndarray:
        return _impute_block(block, model.steps if model else []).rows

    def update(
        self, group: Record, model: Record | None, total: Record
    ) -> Record | None:
        steps = model.steps if model else []
        subspace = decompose_covariance(total, self.n_components)
        if subspace is None:
            return Record(steps=steps, done=True)
        return Record(steps=[*steps, subspace], done=len(steps) + 1 == self.passes)


def _impute_block(block: Record, steps: list[Record]) -> Record:
    """Apply ``steps`` to the block's normalised rows. The state is cached on the block while it is in memory."""
    if not hasattr(block, "filling"):
        scales = block.scales
        missing_mask = np.isnan(block.rows)
        scale = np.where(
            scales.squares > 0,
            np.sqrt(scales.squares / scales.counts) * scales.unit,
            1.0,
        )
        rows = np.where(missing_mask, 0.0, (block.rows - scales.mean) / scale)
        block.filling = Record(rows=rows, scale=scale, holes=missing_mask, n_steps=0)
    state = block.filling
    for step in steps[state.n_steps :]:
        np.copyto(
            state.rows,
            (state.rows - step.mean) @ step.axes.T @ step.axes + step.mean,
            where=state.holes,
        )
    state.n_steps = len(steps)
    return state


def impute(
    log: DataFrame, lists: DataFrame, n_components: int = 2, passes: int = 10
) -> DataFrame:
    """Impute missing values, in their original units, at timestamps where most of a list's entries have a value."""

    def is_majority_present(present_mask: np.ndarray) -> np.ndarray:
        return 2 * present_mask.sum(axis=1) > present_mask.shape[1]

    def get_imputed_values(block: Record) -> Record:
        state = _impute_block(block, block.imputation.steps)
        row_idx, col_idx = np.nonzero(state.holes)
        values = (
            state.rows[row_idx, col_idx] * state.scale[col_idx]
            + block.scales.mean[col_idx]
        )
        return Record(pos=col_idx + 1, ts=block.times[row_idx], val=values)

    blocks = build_list_blocks(
        log,
        lists.where(f"size(entries) > {n_components}"),
        choose_rows=is_majority_present,
    )
    estimators = [_ImputableScales(), Imputation(n_components, passes)]
    imputed = blocks.transform(
        estimators,
        get_imputed_values,
        "pos array<int>, ts array<bigint>, val array<double>",
    )
    return imputed.selectExpr("list_id", "inline(arrays_zip(pos, ts, val))")


class OutlierTrimming(Moments):
    """Iteratively fit the remaining rows and drop those whose squared residual exceeds ``factor`` times the mean."""

    name = "trimming"
    model_schema = f"n_rows bigint, n_kept bigint, shares array<double>, cuts array<struct<{_SUBSPACE_SCHEMA}, limit double>>"

    # Residuals below this fraction of the total variance are rounding noise, regardless of the mean residual.
    NOISE = 1e-9

    def __init__(self, n_components: int, factor: float, max_cuts: int):
        self.n_components = n_components
        self.factor = factor
        self.max_cuts = max_cuts

    def rows_to_fit(self, block: Record, model: Record | None) -> np.ndarray:
        rows = block.rows
        for trim_step in model.cuts if model else []:
            rows = rows[
                squared_residuals(rows - trim_step.mean, trim_step.axes)
                <= trim_step.limit
            ]
        return rows

    def update(
        self, group: Record, model: Record | None, total: Record
    ) -> Record | None:
        subspace = decompose_covariance(total, self.n_components)
        if model is None and subspace is None:
            return None
        n_rows, trim_steps = (model.n_rows, model.cuts) if model else (total.n_rows, [])
        variance_ratios = (
            subspace.shares[: self.n_components]
            if subspace
            else np.full(self.n_components, np.nan)
        )
        done = (
            subspace is None
            or len(trim_steps) == self.max_cuts
            or (model is not None and total.n_rows == model.n_kept)
        )
        if not done:
            mean_residual = subspace.eigenvalues[self.n_components :].sum() * (
                1 - 1 / subspace.n_rows
            )
            threshold = max(
                self.factor * mean_residual, self.NOISE * subspace.eigenvalues.sum()
            )
            trim_steps = [
                *trim_steps,
                Record(mean=subspace.mean, axes=subspace.axes, limit=threshold),
            ]
        return Record(
            n_rows=n_rows,
            n_kept=total.n_rows,
            shares=variance_ratios,
            cuts=trim_steps,
            done=done,
        )


def fit_trimmed_components(
    log: DataFrame,
    lists: DataFrame,
    n_components: int = 2,
    factor: float = 12,
    max_cuts: int = 5,
) -> DataFrame:
    """Return the leading components' explained variance ratios after trimming rows with high reconstruction error."""
    blocks = build_list_blocks(log, lists.where(f"size(entries) > {n_components}"))
    schema = "n_rows bigint, n_kept bigint, shares array<double>"
    trimmed = blocks.fit(
        [OutlierTrimming(n_components, factor, max_cuts)],
        lambda group: group.trimming,
        schema,
    )
    return trimmed.selectExpr("*", "posexplode(shares) AS (index, share)").selectExpr(
        "list_id",
        "index + 1 AS pc_id",
        "n_rows",
        "n_kept",
        "nanvl(share, NULL) AS explained_variance",
    )
