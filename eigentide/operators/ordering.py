"""Window operations that scale to series of any length: lag, row numbering and as-of lookups.

A window over a whole series would run in a single task, so these operators sort only within time buckets. State
that crosses bucket boundaries is computed from one summary row per bucket and passed to each bucket as a header:
an extra row that sorts first.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import bucket_start, exprs
from eigentide.functions.packs import Cells, merge, pack, pick, get_merge_window_ms
from eigentide.settings import BUCKET_MILLIS
from eigentide.sources.scratch import checkpoint


def _repartition_by_time_bucket(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    bucket_expr = bucket_start("ts", BUCKET_MILLIS.get(frame.sparkSession))
    return frame.withColumn("bucket", F.expr(bucket_expr)).repartition(*keys, "bucket")


def _union_bucket_headers(
    bucketed: DataFrame, headers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union headers with the bucketed rows, co-partitioning them so the bucketed rows are not shuffled again."""
    return bucketed.unionByName(
        headers.repartition(*keys, "bucket"), allowMissingColumns=True
    )


def with_previous_point(
    points: DataFrame, series_attributes: DataFrame | None = None
) -> DataFrame:
    """Add ``previous_ts`` and ``previous_val`` to each (tsuid, ts, val). Both are null for a series' first point.

    ``series_attributes`` must have at most one row per tsuid, and its columns are added as in a left join. They are
    propagated through the bucket headers to avoid a join that would put a long series in a single partition.
    """
    bucketed = _repartition_by_time_bucket(
        points.select("tsuid", "ts", "val"), ["tsuid"]
    )
    last_points = bucketed.groupBy("tsuid", "bucket").agg(
        *exprs("max(ts) AS last_ts", "max_by(val, ts) AS last_val")
    )
    series_window = "OVER (PARTITION BY tsuid ORDER BY bucket)"
    headers = last_points.selectExpr(
        "tsuid",
        "bucket",
        f"lag(last_ts) {series_window} AS last_ts",
        f"lag(last_val) {series_window} AS val",
    )
    attribute_columns = []
    if series_attributes is not None:
        headers, attribute_columns = (
            headers.join(series_attributes, "tsuid", "left"),
            series_attributes.drop("tsuid").columns,
        )

    bucket_window = "PARTITION BY tsuid, bucket ORDER BY ts NULLS FIRST"
    lagged = _union_bucket_headers(bucketed, headers, ["tsuid"]).selectExpr(
        "tsuid",
        "ts",
        "val",
        f"lag(coalesce(ts, last_ts)) OVER ({bucket_window}) AS previous_ts",
        f"lag(val) OVER ({bucket_window}) AS previous_val",
        *(
            f"first({column}) OVER ({bucket_window} ROWS UNBOUNDED PRECEDING) AS {column}"
            for column in attribute_columns
        ),
    )
    return lagged.where("ts IS NOT NULL")


def add_row_number_by_time(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a 1-based ``row_no`` in ascending ts order within each key, and the key's row count as ``n_rows``.

    The DataFrame must not contain nulls.
    """
    return _add_row_number(_repartition_by_time_bucket(frame, keys), keys, "ts")


def add_row_number_by_value(
    frame: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Like ``add_row_number_by_time`` for any sortable column, using range partitions as buckets."""
    bucketed = frame.repartitionByRange(*keys, order_by).withColumn(
        "bucket", F.spark_partition_id()
    )
    # Range boundaries are sampled, so checkpoint to keep them consistent across both reads.
    return _add_row_number(checkpoint(bucketed), keys, order_by)


def _add_row_number(
    bucketed: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    partition_by = ", ".join(keys)
    # Count over all columns to prevent column pruning, so that both branches of the plan reuse one shuffle.
    bucket_sizes = bucketed.groupBy(*keys, "bucket").agg(
        F.expr(f"count({', '.join(bucketed.columns)}) AS size")
    )
    headers = bucket_sizes.selectExpr(
        *keys,
        "bucket",
        f"sum(size) OVER (PARTITION BY {partition_by} ORDER BY bucket) - size AS n_earlier",
        f"sum(size) OVER (PARTITION BY {partition_by}) AS n_rows",
    )
    bucket_window = f"OVER (PARTITION BY {partition_by}, bucket ORDER BY {order_by} NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    numbered = _union_bucket_headers(bucketed, headers, keys).selectExpr(
        *bucketed.columns,
        f"first(n_earlier) {bucket_window} + count({order_by}) {bucket_window} AS row_no",
        f"first(n_rows) {bucket_window} AS n_rows",
    )
    return numbered.where(f"{order_by} IS NOT NULL").drop("bucket")


def as_of_lookup(timeline: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each row (keys, ts, val) with a null ``val``, return its key's latest value at or before ``ts``.

    ``point_ts`` is the timestamp of the matched value. Query rows that precede all values of their key are dropped.
    """
    group_keys = [*keys, "stretch"]
    columns = ["ts", "asks", "val"]
    bucket_expr = f"ts div {get_merge_window_ms(timeline)} AS stretch"
    bucketed = timeline.where("ts IS NOT NULL").selectExpr(
        *keys, bucket_expr, "ts", "val IS NULL AS asks", "val"
    )
    last_points = bucketed.groupBy(*group_keys).agg(
        *exprs(
            "max(if(asks, NULL, ts)) AS ts",
            "max_by(val, if(asks, NULL, ts)) AS val",
            "bool_or(asks) AS needed",
        )
    )
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY stretch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    previous_points = last_points.selectExpr(
        *group_keys,
        "needed",
        f"max(ts) {window} AS ts",
        f"last(val, true) {window} AS val",
    )
    headers = previous_points.where("needed AND ts IS NOT NULL").selectExpr(
        *group_keys, "ts", "false AS asks", "val"
    )
    packs = pack(bucketed.unionByName(headers), group_keys, columns)
    return merge(
        packs,
        group_keys,
        columns,
        _resolve_as_of_values,
        "ts bigint, point_ts bigint, val double",
    ).drop("stretch")


def _resolve_as_of_values(cells: Cells) -> Cells:
    is_query = cells["asks"] > 0
    group_ids = cells["group"]
    source_indices = np.maximum.accumulate(
        np.where(is_query, -1, np.arange(len(is_query)))
    )
    is_matched = (
        is_query & (source_indices >= 0) & (group_ids[source_indices] == group_ids)
    )
    return pick(
        {
            **cells,
            "point_ts": cells["ts"][source_indices],
            "val": cells["val"][source_indices],
        },
        is_matched,
    )
