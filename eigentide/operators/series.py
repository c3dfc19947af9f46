"""Per-series operations: statistics, normalisation, period inference, gap handling and chunked export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import (
    exact_mean,
    exprs,
    finite_or_null,
    first_match,
)
from eigentide.functions.names import DEFAULT_CHUNK_POINTS
from eigentide.functions.packs import merge_to_arrays, pack, get_merge_window_ms
from eigentide.operators.joins import attach
from eigentide.operators.metadata import get_declared_periods
from eigentide.operators.ordering import with_previous_point
from eigentide.operators.points import get_latest_writes
from eigentide.sources.scratch import checkpoint
from eigentide.sources.tables import Table

PIECES = Table(
    "series_pieces",
    dict(
        tsuid="string",
        func_id="string",
        piece_no="int",
        nb_points="int",
        times="array<bigint>",
        vals="array<double>",
    ),
    ("tsuid", "piece_no"),
)

_STDDEV_EXPR = "if(min(val) = max(val), 0, stddev_pop(val))"


def compute_series_stats(log: DataFrame) -> DataFrame:
    """Count each series' finite, null and non-finite current values, and compute statistics over the finite ones."""
    values = get_latest_writes(log).selectExpr(
        "tsuid", "val IS NULL AS is_null", f"{finite_or_null('val')} AS val"
    )
    return values.groupBy("tsuid").agg(
        *exprs(
            "count(val) AS nb_points",
            "count_if(is_null) AS n_null",
            "count_if(val IS NULL AND NOT is_null) AS n_nonfinite",
            "min(val) AS min_val",
            "max(val) AS max_val",
            f"{exact_mean('val')} AS mean_val",
            f"{_STDDEV_EXPR} AS std_val",
            "min(val) = max(val) AS is_constant",
        )
    )


def estimate_quartiles(points: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate the median and quartiles with a mergeable sketch; rank error is at most about nb_points / accuracy."""
    quartiles_expr = f"percentile_approx(val, array(0.25, 0.5, 0.75), {accuracy}) AS q"
    quartiles = points.groupBy("tsuid").agg(
        *exprs("count(*) AS nb_points", quartiles_expr)
    )
    return quartiles.selectExpr(
        "tsuid", "nb_points", "q[0] AS q1", "q[1] AS median_val", "q[2] AS q3"
    )


def znormalise(points: DataFrame) -> DataFrame:
    """Compute z-scores per series using the population standard deviation; ``z`` is 0 for a constant series."""
    points = checkpoint(points)
    stats = points.groupBy("tsuid").agg(
        *exprs(
            "count(*) AS nb_points", "avg(val) AS mean", f"{_STDDEV_EXPR} AS deviation"
        )
    )
    with_stats = attach(points, stats, ["tsuid"], weight="nb_points")
    return with_stats.selectExpr(
        "tsuid", "ts", "if(deviation > 0, (val - mean) / deviation, 0) AS z"
    )


def infer_periods(
    points: DataFrame, catalog: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return each registered series' time delta statistics and period (declared, or else the most frequent delta)."""
    delta_counts = (
        _with_time_deltas(points)
        .where("step IS NOT NULL")
        .groupBy("tsuid", "step")
        .agg(F.expr("count(*) AS uses"))
    )
    delta_stats = delta_counts.groupBy("tsuid").agg(
        *exprs(
            "min(step) AS min_step",
            "max(step) AS max_step",
            "min(struct(-uses, step)).step AS usual_step",
        )
    )
    origin = first_match(
        {"declared": "period_ms IS NOT NULL", "calculated": "usual_step IS NOT NULL"},
        "unknown",
    )
    return (
        catalog.join(delta_stats, "tsuid", "left")
        .join(get_declared_periods(metadata), "tsuid", "left")
        .selectExpr(
            "tsuid",
            "min_step",
            "max_step",
            "usual_step",
            "min_step = max_step AS regular",
            "coalesce(period_ms, usual_step) AS period_ms",
            f"{origin} AS origin",
        )
    )


def holes(points: DataFrame, metadata: DataFrame) -> DataFrame:
    """Find gaps longer than 1.5 declared periods and count the missing points in each."""
    gaps = _with_time_deltas(points, get_declared_periods(metadata)).where(
        "step - period_ms > period_ms div 2"
    )
    return gaps.selectExpr(
        "tsuid",
        "previous_ts AS before_ts",
        "ts AS after_ts",
        "period_ms",
        "(step - period_ms + period_ms div 2) div period_ms AS n_missing",
    )


def interpolate_gaps(
    points: DataFrame, metadata: DataFrame, max_gap_periods: int = 6
) -> DataFrame:
    """Return all points, adding one linearly interpolated point per period in gaps of up to ``max_gap_periods``.

    No point is added within half a period of the gap's end.
    """
    n_added = f"if((step - 1) div period_ms < {max_gap_periods}, (step - 1 - period_ms div 2) div period_ms, 0)"
    gaps = _with_time_deltas(points, get_declared_periods(metadata))
    return gaps.selectExpr("*", f"explode(sequence(0L, {n_added})) AS j").selectExpr(
        "tsuid",
        "if(j = 0, ts, previous_ts + j * period_ms) AS ts",
        "if(j = 0, val, previous_val + (val - previous_val) * (j * period_ms / step)) AS val",
        "j > 0 AS filled",
    )


def pieces(
    points: DataFrame, catalog: DataFrame, chunk_size: int = DEFAULT_CHUNK_POINTS
) -> DataFrame:
    """Split each series into chunks of up to ``chunk_size`` points, as time-ordered ``times`` and ``vals`` arrays."""
    window_keys = ["tsuid", "stretch"]
    window_expr = f"ts div {get_merge_window_ms(points)} AS stretch"
    bucketed = points.where("ts IS NOT NULL").selectExpr(
        "tsuid", window_expr, "ts", "val"
    )
    windows = checkpoint(
        merge_to_arrays(
            pack(bucketed, window_keys, ["ts", "val"]),
            window_keys,
            "ts bigint, val double",
        )
    )

    # Only a series' window sizes are shuffled to a single task. They give the split offsets for multi-chunk series.
    sizes = windows.selectExpr(*window_keys, "size(ts) AS size")
    offsets = sizes.selectExpr(
        "struct(tsuid, stretch) AS place",
        "sum(size) OVER (PARTITION BY tsuid ORDER BY stretch ROWS UNBOUNDED PRECEDING) - size AS n_earlier",
        "sum(size) OVER (PARTITION BY tsuid) AS n_points",
    )
    with_sizes = windows.selectExpr(
        "*", "struct(tsuid, stretch) AS place", "size(ts) AS size"
    )
    with_offsets = attach(
        with_sizes, offsets.where(f"n_points > {chunk_size}"), ["place"], "left", "1"
    ).fillna(0, "n_earlier")
    chunk_ids_expr = f"explode(sequence(n_earlier div {chunk_size}, (n_earlier + size - 1) div {chunk_size})) AS piece_no"
    low, high = (
        f"int(least(size, greatest(0, (piece_no + {end}) * {chunk_size} - n_earlier)))"
        for end in (0, 1)
    )
    slice_exprs = ", ".join(
        f"slice({name}, {low} + 1, {high} - {low}) AS {name}" for name in ("ts", "val")
    )
    parts = with_offsets.selectExpr("*", chunk_ids_expr).selectExpr(
        "tsuid", "piece_no", f"struct(stretch, {slice_exprs}) AS part"
    )

    # Join names on the chunk keys to avoid another shuffle of the points.
    chunk_keys = ["tsuid", "piece_no"]
    chunks = (
        parts.repartition(*chunk_keys)
        .groupBy(*chunk_keys)
        .agg(F.expr("sort_array(collect_list(part)) AS parts"))
    )
    totals = (
        sizes.groupBy("tsuid")
        .agg(F.expr("sum(size) AS n_points"))
        .join(catalog, "tsuid")
    )
    all_chunk_ids_expr = (
        f"explode(sequence(0L, (n_points - 1) div {chunk_size})) AS piece_no"
    )
    with_names = chunks.join(
        totals.selectExpr("tsuid", "func_id", all_chunk_ids_expr).hint("shuffle_hash"),
        chunk_keys,
        "left",
    )
    flattened = with_names.selectExpr(
        "*", "flatten(parts.ts) AS times", "flatten(parts.val) AS vals"
    )
    return flattened.selectExpr(
        "tsuid",
        "func_id",
        "int(piece_no) AS piece_no",
        "size(times) AS nb_points",
        "times",
        "vals",
    )


def _with_time_deltas(
    points: DataFrame, series_metadata: DataFrame | None = None
) -> DataFrame:
    return with_previous_point(points, series_metadata).selectExpr(
        "*", "try_subtract(ts, previous_ts) AS step"
    )
