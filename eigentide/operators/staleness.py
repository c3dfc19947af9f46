"""Measure how each request's data has changed since submission, and the resulting loss of explained variance.

Each distinct submission time of a list defines a *view*, a point-in-time snapshot of the log; the current state is
the last view. Each row version is visible in a range of views. Its moments are added to the few segment tree nodes
that cover that range, and a view merges the nodes from its leaf to the root. One pass over a list therefore handles
up to ``MAX_VIEWS`` submission times. Moments are never subtracted, so a corrected outlier leaves no rounding error.
"""

from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import exprs
from eigentide.functions.linalg import (
    MOMENTS_SCHEMA,
    TIE_TOLERANCE,
    decompose_covariance,
    merge_moments,
    moments_of,
)
from eigentide.functions.records import Record, extend
from eigentide.operators.alignment import filter_aligned_lists
from eigentide.operators.assembly import (
    HAS_TIME_OVERLAP,
    IN_TIME_OVERLAP,
    Layout,
    join_entry_counts,
    count_writes,
)
from eigentide.operators.blocks import Estimator
from eigentide.operators.estimators import require_exact_width
from eigentide.operators.joins import attach, join_aggregates
from eigentide.operators.lists import IN_DECLARED_RANGE
from eigentide.operators.ordering import add_row_number_by_value
from eigentide.operators.points import get_latest_writes
from eigentide.operators.requests import VALID_COUNT_CONDITION
from eigentide.sources.scratch import checkpoint

MAX_VIEWS = 255

# Wide lists get fewer views per pass, so that the N x N moments of all of them stay within this many values.
_MAX_MOMENT_VALUES = 1 << 21

# Change type of a row version relative to the current version.
_SAME, _CHANGED, _REMOVED = range(3)
_PASS_KEYS = ["list_id", "pass_no"]
_STALENESS_SCHEMA = "n_added bigint, n_removed bigint, n_changed bigint, n_same bigint, losses array<double>"


def compute_request_staleness(
    log: DataFrame, requests: DataFrame, lists: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Count the rows added, removed, changed and unchanged since each request was submitted.

    Only requests with a valid component count on an aligned list are included. ``variance_lost`` is the fraction of
    current variance explained by the current components minus that explained by the request's. It is null if either
    view has no variance, or if tied eigenvalues leave the request's components undefined.
    """
    aligned = checkpoint(filter_aligned_lists(lists, metadata))
    valid_requests = requests.join(
        aligned.selectExpr("list_id", "size(entries) AS width"), "list_id"
    ).where(VALID_COUNT_CONDITION)
    submissions = valid_requests.groupBy("list_id", "width", "submitted_at").agg(
        F.expr("max(n_components) AS n_axes")
    )
    views_per_pass = (
        f"greatest(1, least({MAX_VIEWS}, {_MAX_MOMENT_VALUES} div width div width))"
    )
    numbered = add_row_number_by_value(submissions, ["list_id"], "submitted_at")
    views = numbered.selectExpr("*", f"(row_no - 1) div {views_per_pass} AS pass_no")
    pass_aggs = exprs(
        "sort_array(collect_list(submitted_at)) AS cuts",
        "int(count(*)) AS n_views",
        "max(n_axes) AS n_axes",
    )
    passes = checkpoint(views.groupBy(*_PASS_KEYS).agg(*pass_aggs))

    counts = count_writes(log)
    layout = Layout.of(
        join_entry_counts(counts, aligned)
        .where(HAS_TIME_OVERLAP)
        .join(passes, "list_id")
    )
    writes = attach(log, layout.groups, ["tsuid"], weight=counts).where(
        f"{IN_DECLARED_RANGE} AND {IN_TIME_OVERLAP}"
    )
    binary_search_steps = ", ".join(
        str(1 << bit) for bit in reversed(range(MAX_VIEWS.bit_length()))
    )
    first_view = f"aggregate(array({binary_search_steps}), 0, (n, step) -> if(get(cuts, n + step - 1) < written_at, n + step, n))"
    cell_keys = [
        *_PASS_KEYS,
        "n_views",
        "n_axes",
        "width",
        "slices",
        "ts",
        "pos",
        "first_view",
    ]
    cells = get_latest_writes(
        writes.withColumn("first_view", F.expr(first_view)), cell_keys
    )
    fitted = layout.gather(_PASS_KEYS, cells, _build_row_versions).fit(
        [_ViewStatistics()], lambda group: group.views, _ViewStatistics.model_schema
    )

    staleness = fitted.join(passes.select(*_PASS_KEYS, "cuts"), _PASS_KEYS).selectExpr(
        "list_id", "inline(arrays_zip(cuts, verdicts)) AS (submitted_at, verdict)"
    )
    return join_aggregates(
        valid_requests, staleness, ["list_id", "submitted_at"], "left"
    ).selectExpr(
        "request_id",
        *(
            f"coalesce(verdict.{column}, 0) AS {column}"
            for column in ("n_added", "n_removed", "n_changed", "n_same")
        ),
        "nanvl(verdict.losses[n_components - 1], NULL) AS variance_lost",
    )


def _build_row_versions(cells: Record) -> Record | None:
    """Build a block's complete row versions, appending each one's first view, exclusive end view and change type."""
    times, row_idx = np.unique(cells.ts, return_inverse=True)
    n_views = cells.n_views + 1
    version_keys, version_idx = np.unique(
        row_idx * n_views + cells.first_view, return_inverse=True
    )
    row_idx, first_view = np.divmod(version_keys, n_views)

    # Rank writes by row and write ID so a running maximum forward-fills each cell's latest write to later versions.
    sort_order = np.lexsort((cells.write_id, cells.ts))
    write_ranks = np.zeros((len(version_keys), cells.width), np.int64)
    write_ranks[version_idx[sort_order], cells.pos[sort_order] - 1] = np.arange(
        1, len(sort_order) + 1
    )
    write_ranks = np.maximum.accumulate(write_ranks, axis=0)
    write_idx = sort_order[write_ranks - 1]
    values = np.where(
        (write_ranks > 0) & (cells.ts[write_idx] == times[row_idx, None]),
        cells.val[write_idx],
        np.nan,
    )

    is_complete = np.isfinite(values).all(axis=1)
    is_latest = np.append(row_idx[1:] != row_idx[:-1], True)
    latest_idx = np.flatnonzero(is_latest)[row_idx]
    change_type = np.where(
        is_complete[latest_idx],
        np.where((values == values[latest_idx]).all(axis=1), _SAME, _CHANGED),
        _REMOVED,
    )
    versions = np.column_stack(
        [
            values,
            first_view,
            np.where(is_latest, n_views, np.roll(first_view, -1)),
            change_type,
        ]
    )
    return (
        extend(cells, times=times[row_idx[is_complete]], rows=versions[is_complete])
        if is_complete.any()
        else None
    )


class _ViewStatistics(Estimator):
    """Compute counts and moments for every view in a pass. Segment tree node n has children 2n and 2n + 1."""

    name = "views"
    partial_schema = (
        f"steps array<array<bigint>>, nodes array<struct<node int, {MOMENTS_SCHEMA}>>"
    )
    model_schema = f"verdicts array<struct<{_STALENESS_SCHEMA}>>"

    def measure(self, block: Record, model: Record | None) -> Record:
        require_exact_width(block)
        first_view, end_view, change_type = block.rows[:, block.width :].T.astype(
            np.int64
        )
        n_leaves = block.n_views + 1
        count_deltas = np.zeros((3, n_leaves + 1), np.int64)
        np.add.at(count_deltas, (change_type, first_view), 1)
        np.add.at(count_deltas, (change_type, end_view), -1)

        low, high, covering_nodes = first_view + n_leaves, end_view + n_leaves, []
        while (is_active := low < high).any():
            covering_nodes += [
                np.where(is_active & (low % 2 == 1), low, 0),
                np.where(is_active & (high % 2 == 1), high - 1, 0),
            ]
            low, high = (low + 1) // 2, high // 2
        covering_nodes = np.array(covering_nodes)
        nodes = [
            extend(
                moments_of(
                    block.rows[(covering_nodes == node).any(axis=0), : block.width]
                ),
                node=node,
            )
            for node in np.unique(covering_nodes[covering_nodes > 0]).tolist()
        ]
        return Record(steps=count_deltas, nodes=nodes)

    def merge(self, left: Record, right: Record) -> Record:
        nodes = {moments.node: moments for moments in left.nodes}
        for moments in right.nodes:
            merged = (
                merge_moments(nodes[moments.node], moments)
                if moments.node in nodes
                else moments
            )
            nodes[moments.node] = extend(merged, node=moments.node)
        return Record(steps=left.steps + right.steps, nodes=list(nodes.values()))

    def update(
        self, group: Record, model: Record | None, total: Record
    ) -> Record | None:
        nodes = {moments.node: moments for moments in total.nodes}
        empty_moments = moments_of(np.empty((0, group.width)))

        @cache
        def merge_path_moments(node: int) -> Record:
            return (
                merge_moments(
                    merge_path_moments(node // 2), nodes.get(node, empty_moments)
                )
                if node
                else empty_moments
            )

        n_same, n_changed, n_removed = total.steps.cumsum(axis=1)[
            [_SAME, _CHANGED, _REMOVED]
        ]
        current_moments = merge_path_moments(2 * group.n_views + 1)
        current_pca = decompose_covariance(current_moments)
        view_stats = [
            Record(
                n_added=current_moments.n_rows - n_same[view] - n_changed[view],
                n_removed=n_removed[view],
                n_changed=n_changed[view],
                n_same=n_same[view],
                losses=_compute_variance_losses(
                    merge_path_moments(group.n_views + 1 + view),
                    current_moments,
                    current_pca,
                    group.n_axes,
                ),
            )
            for view in range(group.n_views)
        ]
        return Record(verdicts=view_stats, done=True)


def _compute_variance_losses(
    old_moments: Record,
    current_moments: Record,
    current_pca: Record | None,
    n_axes: int,
) -> np.ndarray:
    """Return the fraction of current variance lost by using the old PCA, for 1 to ``n_axes`` components."""
    old_pca = decompose_covariance(old_moments, n_axes)
    if old_pca is None or current_pca is None:
        return np.full(n_axes, np.nan)
    factor = current_moments.factor / np.abs(current_moments.factor).max()
    explained_by_old = ((factor @ old_pca.axes.T) ** 2).sum(axis=0) / (factor**2).sum()
    is_defined = -np.diff(old_pca.shares)[:n_axes] > TIE_TOLERANCE
    return np.where(
        is_defined,
        np.maximum(0, (current_pca.shares[:n_axes] - explained_by_old).cumsum()),
        np.nan,
    )
