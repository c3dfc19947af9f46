"""Align time series by resampling, forward fill or row number."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import bucket_start, exprs
from eigentide.functions.names import END_DATE, PERIOD, START_DATE
from eigentide.functions.packs import (
    Cells,
    pick,
    reduce_by_time,
    runs,
    get_merge_window_ms,
)
from eigentide.operators.assembly import (
    Layout,
    build_cell_blocks,
    join_entry_counts,
    count_writes,
)
from eigentide.operators.blocks import Blocks
from eigentide.operators.joins import attach, measure
from eigentide.operators.lists import (
    IN_DECLARED_RANGE,
    assemble_features_with_age,
    assemble_features,
    get_list_cells,
    explode_list_entries,
    get_list_writes,
)
from eigentide.operators.metadata import parse_timing_items
from eigentide.operators.ordering import as_of_lookup, add_row_number_by_time
from eigentide.sources.scratch import checkpoint

_BUCKET_START_EXPR = bucket_start("ts", "period_ms", "start_ts")


def compute_common_grids(lists: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return lists whose entries all have valid timing metadata, with their overlapping range and longest period."""
    valid_timings = parse_timing_items(metadata).where(
        f"number IS NOT NULL AND (md_name != '{PERIOD}' OR number > 0)"
    )
    grids = (
        explode_list_entries(lists)
        .join(valid_timings, "tsuid")
        .groupBy("list_id", "width")
        .agg(
            *exprs(
                "count(*) AS n_items",
                f"max(if(md_name = '{START_DATE}', number, NULL)) AS start_ts",
                f"min(if(md_name = '{END_DATE}', number, NULL)) AS end_ts",
                f"max(if(md_name = '{PERIOD}', number, NULL)) AS period_ms",
            )
        )
    )
    return lists.join(
        grids.where("n_items = 3 * width AND start_ts <= end_ts").drop(
            "width", "n_items"
        ),
        "list_id",
    )


def resample(log: DataFrame, grids: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Compute the mean ``val`` and ``nb_points`` per list entry and grid bucket; ``ts`` is the bucket start."""
    is_small_bucket = f"period_ms <= {get_merge_window_ms(log)}"
    measured = measure(
        grids.drop("list_name"), n_long=f"count_if(NOT {is_small_bucket})"
    )
    means = _resample_small_buckets(log, measured.frame.where(is_small_bucket), carry)
    if not measured.figures["n_long"]:
        return means
    return means.unionByName(
        _resample_large_buckets(
            log, measured.frame.where(f"NOT {is_small_bucket}"), carry
        )
    )


def _resample_small_buckets(
    log: DataFrame, grids: DataFrame, carry: Sequence[str]
) -> DataFrame:
    """Resample buckets that fit in one merge window, deduplicating and averaging writes in a single shuffle."""
    keys = ["list_id", *carry, "width", "pos"]
    writes = (
        get_list_writes(log, grids)
        .where(IN_DECLARED_RANGE)
        .withColumn("edge", F.expr(_BUCKET_START_EXPR))
    )
    bucketed = writes.selectExpr(
        *keys, "edge AS ts", "ts - edge AS offset_ms", "write_id", "val"
    )
    return reduce_by_time(
        bucketed,
        keys,
        _select_latest_cells,
        _average_current_points,
        "ts bigint, val double, nb_points bigint",
    )


def _resample_large_buckets(
    log: DataFrame, grids: DataFrame, carry: Sequence[str]
) -> DataFrame:
    """Resample buckets of any size by deduplicating writes first, then merging partial means."""
    cells = get_list_cells(
        log, grids, only=IN_DECLARED_RANGE, carry=["start_ts", "period_ms", *carry]
    )
    bucketed = cells.withColumn("ts", F.expr(_BUCKET_START_EXPR))
    keys = ["list_id", *carry, "width", "pos"]
    return reduce_by_time(
        bucketed.selectExpr(*keys, "ts", "val", "1L AS nb_points"), keys, _merge_means
    )


def _select_latest_cells(cells: Cells) -> Cells:
    return pick(cells, runs(cells, "ts", "offset_ms")[1:] - 1)


def _average_current_points(cells: Cells) -> Cells:
    writes = _select_latest_cells(cells)
    points = pick(writes, np.isfinite(writes["val"]))
    return _merge_means({**points, "nb_points": np.ones(len(points["val"]), np.int64)})


def _merge_means(cells: Cells) -> Cells:
    """Merge partial means per timestamp. Constant values stay exact so rounding cannot add spurious variance."""
    starts = runs(cells, "ts")[:-1]
    values = cells["val"]
    counts = np.add.reduceat(cells["nb_points"], starts)
    min_values = np.minimum.reduceat(values, starts)
    with np.errstate(over="ignore", invalid="ignore"):
        means = np.add.reduceat(values * cells["nb_points"], starts) / counts
    exact_means = np.where(
        min_values == np.maximum.reduceat(values, starts), min_values, means
    )
    return {**pick(cells, starts), "val": exact_means, "nb_points": counts}


def build_resampled_blocks(
    log: DataFrame, lists: DataFrame, metadata: DataFrame
) -> Blocks:
    """Build each list's matrix on its common grid, with one row per bucket in which every entry has points."""
    sizes = (
        join_entry_counts(count_writes(log), lists)
        .where("pos = 1")
        .select("list_id", "n_cells")
    )
    layout = Layout.of(compute_common_grids(lists, metadata).join(sizes, "list_id"))
    return build_cell_blocks(
        resample(log, layout.groups.frame, carry=["slices"]).drop("nb_points"),
        ["list_id"],
        layout,
    )


def align_with_forward_fill(log: DataFrame, lists: DataFrame) -> DataFrame:
    """Build feature rows by forward-filling every entry to the timestamps of its list's first series."""
    # Each point of the first series also emits an as-of lookup row for every entry, including itself.
    exploded = get_list_cells(log, lists).selectExpr(
        "*", "explode(sequence(0, if(pos = 1, width, 0))) AS asked"
    )
    timeline = exploded.selectExpr(
        "list_id",
        "width",
        "ts",
        "if(asked = 0, pos, asked) AS pos",
        "if(asked = 0, val, NULL) AS val",
    )
    return assemble_features_with_age(
        as_of_lookup(timeline, ["list_id", "width", "pos"])
    )


def align_by_row_number(log: DataFrame, lists: DataFrame) -> DataFrame:
    """Build feature rows by matching points on row number, for lists whose series all have the same length."""
    cells = checkpoint(get_list_cells(log, lists))
    lengths = cells.groupBy("list_id", "width", "pos").agg(F.expr("count(*) AS length"))
    equal_length_lists = (
        lengths.groupBy("list_id", "width", "length")
        .count()
        .where("count = width")
        .select("list_id")
    )
    numbered = add_row_number_by_time(
        attach(cells, equal_length_lists, ["list_id"], "left_semi"), ["list_id", "pos"]
    )
    spread_expr = "try_subtract(max(ts), min(ts)) AS spread_ms"
    rows = assemble_features(
        numbered, ["list_id", "row_no"], "min_by(ts, pos) AS ts", spread_expr
    )
    return rows.select("list_id", "row_no", "ts", "features", "spread_ms")
