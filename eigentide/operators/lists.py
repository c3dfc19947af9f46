"""Explode series lists into entries, load their points and assemble feature vectors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigentide.functions.expressions import exprs, first_match
from eigentide.functions.packs import (
    Cells,
    merge,
    pack,
    pick,
    runs,
    get_merge_window_ms,
)
from eigentide.operators.joins import attach_to_points, join_aggregates
from eigentide.operators.points import get_current_points

IN_DECLARED_RANGE = "ts BETWEEN start_ts AND end_ts"


def explode_list_entries(lists: DataFrame) -> DataFrame:
    """Return one row per entry with its 1-based ``pos``, ``tsuid``, list length (``width``) and other list columns."""
    other_columns = [
        column for column in lists.columns if column not in ("entries", "list_name")
    ]
    entries = lists.selectExpr(
        *other_columns,
        "size(entries) AS width",
        "posexplode(entries.tsuid) AS (pos, tsuid)",
    )
    return entries.withColumn("pos", F.expr("pos + 1"))


def get_list_writes(log: DataFrame, lists: DataFrame) -> DataFrame:
    """Return all writes for each entry, including superseded ones, with the columns of ``explode_list_entries``."""
    return attach_to_points(
        log.drop("written_at"),
        explode_list_entries(lists).where("tsuid IS NOT NULL"),
        ["tsuid"],
    )


def get_list_cells(
    log: DataFrame, lists: DataFrame, *, only: str = "true", carry: Sequence[str] = ()
) -> DataFrame:
    """Return the current points of each entry as (list_id, width, pos, ts, val) plus the columns in ``carry``.

    The join runs before deduplication, so unlisted series and points that fail the ``only`` predicate are never
    aggregated, and the remaining points are grouped by numeric keys instead of strings.
    """
    return get_current_points(
        get_list_writes(log, lists).where(only),
        ["list_id", *carry, "width", "pos", "ts"],
    )


def assemble_features(
    cells: DataFrame, keys: Sequence[str], *aggregates: str
) -> DataFrame:
    """Collect each key's values into a ``features`` array in entry order, dropping keys with missing values."""
    features_expr = "sort_array(collect_list(struct(pos, val))).val AS features"
    return (
        cells.groupBy(*keys, "width")
        .agg(*exprs(features_expr, *aggregates))
        .where("size(features) = width")
    )


def assemble_features_with_age(cells: DataFrame) -> DataFrame:
    """Like ``assemble_features`` by list and timestamp, adding the age of the oldest ``point_ts`` as ``max_age_ms``."""

    def assemble_complete_rows(cells: Cells) -> Cells:
        run_lengths = np.diff(runs(cells, "ts"))
        cells = pick(cells, np.repeat(run_lengths, run_lengths) == cells["width"])
        offsets = runs(cells, "ts")
        features = pa.ListArray.from_arrays(offsets.astype(np.int32), cells["val"])
        min_point_ts = np.minimum.reduceat(cells["point_ts"], offsets[:-1])
        return {
            **pick(cells, offsets[:-1]),
            "features": features,
            "point_ts": min_point_ts,
        }

    group_keys = ["list_id", "stretch"]
    columns = ["ts", "pos", "width", "point_ts", "val"]
    bucketed = cells.selectExpr(
        "list_id",
        f"ts div greatest(1, {get_merge_window_ms(cells)} div width) AS stretch",
        *columns,
    )
    schema = "ts bigint, features array<double>, point_ts bigint"
    rows = merge(
        pack(bucketed, group_keys, columns),
        group_keys,
        columns,
        assemble_complete_rows,
        schema,
    )
    return rows.selectExpr(
        "list_id", "ts", "features", "try_subtract(ts, point_ts) AS max_age_ms"
    )


def get_registered_ids(catalog: DataFrame, alias: str) -> DataFrame:
    """Return the tsuid registered for each func_id as column ``alias``, taking the smallest if there are several."""
    return catalog.groupBy("func_id").agg(F.expr(f"min(tsuid) AS {alias}"))


def resolve_entries(lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare each entry's tsuid with the one registered for its func_id in the catalog."""
    entries = lists.selectExpr(
        "list_id", "posexplode(entries) AS (index, entry)"
    ).selectExpr("list_id", "index + 1 AS pos", "entry.tsuid", "entry.func_id")
    status_expr = first_match(
        {
            "no_name": "func_id IS NULL",
            "unknown_name": "resolved_tsuid IS NULL",
            "recovered": "tsuid IS NULL",
            "mismatch": "tsuid != resolved_tsuid",
        },
        "match",
    )
    resolved = join_aggregates(
        entries, get_registered_ids(catalog, "resolved_tsuid"), ["func_id"], "left"
    )
    return resolved.selectExpr(
        "list_id",
        "pos",
        "tsuid",
        "func_id",
        "resolved_tsuid",
        f"{status_expr} AS status",
    )
