"""Load series lists over their declared date ranges as points, chunks or feature vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import chunk_index, exprs
from eigentide.functions.names import DEFAULT_CHUNK_POINTS
from eigentide.operators.alignment import TIMING_COLUMNS, filter_aligned_lists
from eigentide.operators.joins import attach, repartition_for_fanout
from eigentide.operators.lists import (
    IN_DECLARED_RANGE,
    assemble_features,
    get_list_cells,
)
from eigentide.operators.metadata import DECLARED_TIMING, parse_timing_items
from eigentide.sources.scratch import checkpoint

DEFAULT_CHUNK_INDEX = (
    f"{chunk_index('ts', 'start_ts', 'period_ms', DEFAULT_CHUNK_POINTS)} AS chunk_index"
)


def scan_range(log: DataFrame, lists: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return each entry's points within the date range declared by the first series in its list."""
    date_ranges = (
        lists.selectExpr("list_id", "get(entries.tsuid, 0) AS tsuid")
        .join(parse_timing_items(metadata), "tsuid")
        .groupBy("list_id")
        .agg(*exprs(*DECLARED_TIMING))
        .where("start_ts <= end_ts")
        .select("list_id", "start_ts", "end_ts")
    )
    cells = get_list_cells(
        log, lists.join(date_ranges, "list_id"), only=IN_DECLARED_RANGE, carry=["tsuid"]
    )
    return cells.select("list_id", "pos", "tsuid", "ts", "val")


def load_aligned_rows(
    log: DataFrame, lists: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return one feature vector per aligned list and timestamp at which every entry has a value."""
    cells = get_list_cells(
        log,
        filter_aligned_lists(lists, metadata),
        only=IN_DECLARED_RANGE,
        carry=["start_ts", "period_ms"],
    )
    rows = assemble_features(cells, ["list_id", "ts", "start_ts", "period_ms"])
    return rows.selectExpr("list_id", DEFAULT_CHUNK_INDEX, "ts", "features")


def chunk_plan(
    log: DataFrame, requests: DataFrame, lists: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return the time range and counts of every non-empty chunk, for each request on an aligned list.

    Counts are computed once for requests that share a list and a chunk size.
    """
    valid_requests = requests.selectExpr(
        "request_id",
        "list_id",
        f"coalesce(nb_points_by_chunk, {DEFAULT_CHUNK_POINTS}) AS chunk_points",
    ).where("chunk_points > 0")
    chunk_sizes = valid_requests.select("list_id", "chunk_points").distinct()
    requested_lists = checkpoint(
        filter_aligned_lists(lists, metadata)
        .where("period_ms > 0")
        .join(chunk_sizes, "list_id", "left_semi")
    )
    chunk_specs = chunk_sizes.join(
        requested_lists.select("list_id", *TIMING_COLUMNS), "list_id"
    )

    point_counts = checkpoint(
        get_list_cells(log, requested_lists, only=IN_DECLARED_RANGE)
        .groupBy("list_id", "ts")
        .count()
    )
    index_expr = F.expr(
        f"{chunk_index('ts', 'start_ts', 'period_ms', 'chunk_points')} AS chunk_index"
    )
    chunks = (
        attach(point_counts, chunk_specs, ["list_id"])
        .groupBy("list_id", "chunk_points", *TIMING_COLUMNS, index_expr)
        .agg(*exprs("count(*) AS n_timestamps", "sum(count) AS nb_points"))
    )
    duration_expr = "CAST(period_ms AS decimal(19)) * chunk_points"
    chunk_ranges = chunks.selectExpr(
        "list_id",
        "chunk_points",
        "chunk_index",
        f"bigint(start_ts + {duration_expr} * chunk_index) AS from_ts",
        f"bigint(least(start_ts + {duration_expr} * (chunk_index + 1) - 1, end_ts)) AS to_ts",
        "n_timestamps",
        "nb_points",
    )
    return attach(
        repartition_for_fanout(valid_requests, "request_id"),
        chunk_ranges,
        ["list_id", "chunk_points"],
    ).drop("list_id", "chunk_points")
