"""Deduplicate the write log to the current value of each point, and append new writes."""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from eigentide.functions.expressions import NOW_UTC, exprs, first_match, is_finite
from eigentide.functions.packs import Cells, latest, pick, reduce_by_time, runs
from eigentide.operators.joins import measure
from eigentide.settings import BUCKET_MILLIS
from eigentide.sources.store import Store, Transaction
from eigentide.sources.tables import POINTS, Table

CLEAN_POINTS = Table(
    "clean_points",
    dict(
        tsuid="string", ts="bigint", write_id="bigint", val="double", n_writes="bigint"
    ),
    ("tsuid", "ts"),
)
QUARANTINED_POINTS = Table(
    "quarantined_points", dict(CLEAN_POINTS.columns, reason="string"), CLEAN_POINTS.key
)

# Aggregates for the count and time range of a set of points.
SPAN_AGGREGATES = ("count(ts) AS nb_points", "min(ts) AS start_ts", "max(ts) AS end_ts")


def get_latest_writes(
    log: DataFrame, keys: Sequence[str] = ("tsuid", "ts")
) -> DataFrame:
    """Return the write with the highest id for each key, regardless of its value. ``keys`` must include ts."""
    series_keys = [key for key in keys if key != "ts"]
    columns = [*keys, "write_id", "val"]
    return reduce_by_time(log.select(*columns), series_keys, latest).select(*columns)


def get_current_points(
    log: DataFrame, keys: Sequence[str] = ("tsuid", "ts")
) -> DataFrame:
    """Return each key's latest ``val`` if it is finite, without falling back to an older write."""
    return get_latest_writes(log, keys).where(is_finite("val")).drop("write_id")


def get_current_points_sql(log: DataFrame) -> DataFrame:
    """Like ``get_current_points``, but without Python workers. Writes are shuffled by series and time bucket."""
    bucketed = log.selectExpr(
        "tsuid",
        f"ts div {BUCKET_MILLIS.get(log.sparkSession)} AS stretch",
        "ts",
        "write_id",
        "val",
    )
    grouped = bucketed.repartition("tsuid", "stretch").groupBy("tsuid", "stretch", "ts")
    return (
        grouped.agg(*exprs("max_by(val, write_id) AS val"))
        .where(is_finite("val"))
        .drop("stretch")
    )


def compute_series_spans(points: DataFrame) -> DataFrame:
    """Compute ``nb_points``, ``start_ts`` and ``end_ts`` for each series."""
    return points.groupBy("tsuid").agg(*exprs(*SPAN_AGGREGATES))


def _deduplicate_writes(cells: Cells) -> Cells:
    return pick(cells, runs(cells, "ts", "write_id")[:-1])


def _get_latest_writes_with_counts(cells: Cells) -> Cells:
    writes = _deduplicate_writes(cells)
    return {**latest(writes), "n_writes": np.diff(runs(writes, "ts"))}


def compact_points(store: Store) -> DataFrame:
    """Store each point's latest write in ``CLEAN_POINTS`` if it is finite, or in ``QUARANTINED_POINTS`` otherwise."""
    log = store.read(POINTS).select("tsuid", "ts", "write_id", "val")
    schema = "ts bigint, write_id bigint, val double, n_writes bigint"
    latest_writes = reduce_by_time(
        log, ["tsuid"], _deduplicate_writes, _get_latest_writes_with_counts, schema
    )
    reason_expr = first_match(
        {
            "null": "val IS NULL",
            "nan": "isnan(val)",
            "infinite": f"NOT {is_finite('val')}",
        }
    )
    with store.transaction() as txn:
        txn.split(
            latest_writes.selectExpr("*", f"{reason_expr} AS reason"),
            "reason IS NULL",
            CLEAN_POINTS,
            QUARANTINED_POINTS,
        )
    return store.read(CLEAN_POINTS)


def append_writes(
    txn: Transaction, points: DataFrame, extra_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Append points (tsuid, ts, val) with unique write ids above all existing ones, and return the stored rows.

    The highest id is committed with them as a high-water mark, so the log is rescanned only if its source changes.
    ``extra_columns`` optionally declares additional columns of ``points`` to store.
    """
    source_bytes = txn.source_bytes(POINTS)
    if txn.marks.get("log_source_bytes") == source_bytes:
        last_id = txn.marks["last_write_id"]
    else:
        last_id = txn.read(POINTS).selectExpr("coalesce(max(write_id), 0)").first()[0]
    write_id_expr = f"{last_id + 1}L + monotonically_increasing_id()"
    columns = ["tsuid", "ts", "val", *(extra_columns or {})]
    writes = points.selectExpr(
        *columns, f"{write_id_expr} AS write_id", f"{NOW_UTC} AS written_at"
    )
    append = partial(txn.append, POINTS, extra=extra_columns)
    stored = measure(writes, append, last_id=f"coalesce(max(write_id), {last_id}L)")
    txn.marks.update(
        log_source_bytes=source_bytes, last_write_id=stored.figures["last_id"]
    )
    return stored.frame
