"""Common estimators: moments, principal components, column scales and time splits."""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil, floor

import numpy as np

from eigentide.errors import FitFailed
from eigentide.functions.linalg import (
    COMPONENTS_SCHEMA,
    MOMENTS_SCHEMA,
    decompose_covariance,
    merge_moments,
    moments_of,
    compute_scale_factor,
)
from eigentide.functions.records import Record, extend
from eigentide.operators.blocks import Estimator

# Maximum number of series in an exact fit. At this width a task may hold a few N x N matrices of 200 MB each.
MAX_EXACT_WIDTH = 5000


def require_exact_width(block: Record) -> None:
    if block.width > MAX_EXACT_WIDTH:
        subject = f"list {block.list_id}" if hasattr(block, "list_id") else "the input"
        raise FitFailed(
            f"{subject} has {block.width} series, but an exact fit takes {MAX_EXACT_WIDTH} at most"
        )


class Moments(Estimator):
    """Compute the row count, column means and covariance factor of the training rows.

    Raises ``FitFailed`` if a group is wider than ``MAX_EXACT_WIDTH``.
    """

    name = "moments"
    partial_schema = model_schema = MOMENTS_SCHEMA

    def measure(self, block: Record, model: Record | None) -> Record:
        require_exact_width(block)
        return moments_of(self.rows_to_fit(block, model))

    def rows_to_fit(self, block: Record, model: Record | None) -> np.ndarray:
        """Return all rows of a block, or only those up to the cutoff if a ``TimeSplit`` was fitted earlier."""
        return (
            block.rows[block.times <= block.split.last_ts]
            if hasattr(block, "split")
            else block.rows
        )

    def merge(self, left: Record, right: Record) -> Record:
        return merge_moments(left, right)

    def update(
        self, group: Record, model: Record | None, total: Record
    ) -> Record | None:
        return extend(total, done=True)


@dataclass(frozen=True)
class Components(Moments):
    """Compute the principal components of the training rows. Groups whose rows are all equal are dropped.

    If ``n_axes`` is None, the number of axes comes from each group's ``n_components`` column.
    """

    n_axes: int | None = None
    standardise: bool = False

    name = "model"
    model_schema = COMPONENTS_SCHEMA

    def update(
        self, group: Record, model: Record | None, total: Record
    ) -> Record | None:
        components = decompose_covariance(
            total,
            group.n_components if self.n_axes is None else self.n_axes,
            self.standardise,
        )
        return components and extend(components, done=True)


class ColumnScales(Estimator):
    """Compute the count, mean and sum of squared deviations of each column's non-missing values; no cross terms.

    Deviations are divided by the column's scale factor ``unit`` so that their squares cannot overflow.
    """

    name = "scales"
    partial_schema = (
        model_schema
    ) = """n_rows bigint, counts array<bigint>, mean array<double>,
        squares array<double>, unit array<double>"""

    def measure(self, block: Record, model: Record | None) -> Record:
        present = ~np.isnan(block.rows)
        scale = compute_scale_factor(block.rows, axis=0)
        counts = present.sum(axis=0)
        scaled = block.rows / scale
        shift = np.nan_to_num(np.fmax.reduce(scaled, axis=0))
        shifted = np.where(present, scaled - shift, 0.0)
        mean_delta = shifted.sum(axis=0) / np.maximum(counts, 1)
        sum_sq = ((shifted - mean_delta) ** 2).sum(axis=0, where=present)
        return Record(
            n_rows=len(present),
            counts=counts,
            mean=(shift + mean_delta) * scale,
            squares=sum_sq,
            unit=scale,
        )

    def merge(self, left: Record, right: Record) -> Record:
        counts = left.counts + right.counts
        scale = np.maximum(left.unit, right.unit)
        mean_delta = right.mean / scale - left.mean / scale
        right_weight = right.counts / np.maximum(counts, 1)
        within_sum_sq = (
            left.squares * (left.unit / scale) ** 2
            + right.squares * (right.unit / scale) ** 2
        )
        return Record(
            n_rows=left.n_rows + right.n_rows,
            counts=counts,
            mean=(left.mean / scale + mean_delta * right_weight) * scale,
            squares=within_sum_sq + mean_delta**2 * right_weight * left.counts,
            unit=scale,
        )

    def update(
        self, group: Record, model: Record | None, total: Record
    ) -> Record | None:
        return extend(total, done=True)


@dataclass(frozen=True)
class DistinctRows(Estimator):
    """Drop groups that have fewer than ``at_least`` distinct rows."""

    at_least: int

    name = "variety"
    partial_schema = "examples array<array<double>>"
    model_schema = "at_least int"

    def measure(self, block: Record, model: Record | None) -> Record:
        return self._examples(block.rows)

    def merge(self, left: Record, right: Record) -> Record:
        return self._examples(np.vstack([left.examples, right.examples]))

    def update(
        self, group: Record, model: Record | None, total: Record
    ) -> Record | None:
        return (
            Record(at_least=self.at_least, done=True)
            if len(total.examples) == self.at_least
            else None
        )

    def _examples(self, rows: np.ndarray) -> Record:
        seen = set()
        for row in rows:
            seen.add(tuple(row.tolist()))
            if len(seen) == self.at_least:
                break
        return Record(examples=np.array(list(seen)))


@dataclass(frozen=True)
class TimeSplit(Estimator):
    """Find the cutoff ``last_ts``, the last timestamp in the earliest fraction ``share`` of a group's rows.

    No rows are sorted or shuffled: each pass builds an equal-width histogram over the candidate range and
    keeps the bin containing the cutoff. Three passes narrow two years down to the millisecond.
    """

    share: Fraction
    round_up: bool = False
    min_rows: int = 2

    name = "split"
    partial_schema = "first_ts bigint, last_ts bigint, counts array<bigint>"
    model_schema = "first_ts bigint, last_ts bigint, rank bigint"
    _PARTS = 4096

    def measure(self, block: Record, model: Record | None) -> Record:
        counts = np.array([len(block.times)])
        if model:
            times_in_range = block.times[
                (block.times >= model.first_ts) & (block.times <= model.last_ts)
            ]
            bin_indices = (times_in_range - model.first_ts).view(
                np.uint64
            ) // self._part_width(model)
            counts = np.bincount(bin_indices.astype(np.int64), minlength=self._PARTS)
        return Record(
            first_ts=int(block.times[0]), last_ts=int(block.times[-1]), counts=counts
        )

    def merge(self, left: Record, right: Record) -> Record:
        return Record(
            first_ts=min(left.first_ts, right.first_ts),
            last_ts=max(left.last_ts, right.last_ts),
            counts=left.counts + right.counts,
        )

    def update(
        self, group: Record, model: Record | None, total: Record
    ) -> Record | None:
        if model is None:
            n_rows = int(total.counts[0])
            rank = (ceil if self.round_up else floor)(self.share * n_rows)
            if n_rows < self.min_rows or not rank:
                return None
            return Record(
                first_ts=total.first_ts, last_ts=total.last_ts, rank=rank, done=False
            )
        width = self._part_width(model)
        bin_index = int(np.searchsorted(total.counts.cumsum(), model.rank))
        first_ts = model.first_ts + bin_index * width
        rank = model.rank - int(total.counts[:bin_index].sum())
        return Record(
            first_ts=first_ts,
            last_ts=min(first_ts + width - 1, model.last_ts),
            rank=rank,
            done=width == 1,
        )

    def _part_width(self, model: Record) -> int:
        return (model.last_ts - model.first_ts) // self._PARTS + 1
