"""Incrementally maintain the point store and each series' extent from the stream of writes.

A write may correct a point of any age, so state cannot be evicted by a watermark. It is therefore kept
in tables rather than in Spark's state store, and each batch rereads only the affected keys.
"""

from pyspark.sql import DataFrame

from eigentide.functions.expressions import exprs, finite_or_null
from eigentide.functions.packs import unpack
from eigentide.operators.points import get_latest_writes
from eigentide.sources.store import Snapshot, Transaction
from eigentide.streaming.runner import StreamJob
from eigentide.streaming.state import (
    BY_KEY,
    DAY_OF_TS,
    WRITE_SCHEMA,
    LiveTable,
    PackedWrites,
    AffectedKeys,
    pack_writes_by_day,
)

# A deleted point is kept as a tombstone (null value), so that a late-arriving older write cannot restore it.
LIVE_POINTS = LiveTable(
    "live_points",
    dict(tsuid="string", day_ts="bigint", ts="bigint", write_id="bigint", val="double"),
    ("tsuid", "day_ts", "ts"),
    precedence="write_id",
)
POINTS_BY_DAY = PackedWrites("points_by_day", dict(tsuid="string"))

_EXTENT_COLUMNS = dict(
    nb_points="bigint", start_ts="bigint", end_ts="bigint", last_write_id="bigint"
)
DAILY_EXTENTS = LiveTable(
    "daily_extents",
    dict(tsuid="string", day_ts="bigint", **_EXTENT_COLUMNS),
    ("tsuid", "day_ts"),
    partitioned=BY_KEY,
)
SERIES_EXTENTS = LiveTable(
    "series_extents", dict(tsuid="string", **_EXTENT_COLUMNS), ("tsuid",)
)


class PointStore(StreamJob):
    """Maintain the latest write for every point. Non-finite values are stored as null."""

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        LIVE_POINTS.upsert(txn, _deduplicate_batch(batch_df))

    def result(self, store: Snapshot) -> DataFrame:
        return get_latest_writes(LIVE_POINTS.scan(store))


class SeriesExtents(StreamJob):
    """Maintain each series' point count, first and last timestamps, and highest write id.

    A deletion can change the first or last timestamp, so running aggregates are not enough. Each batch
    recomputes the affected days, then rolls up the daily aggregates per series.
    """

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        affected_days = AffectedKeys(
            txn,
            POINTS_BY_DAY.append(txn, pack_writes_by_day(batch_df)),
            "tsuid",
            "day_ts",
        )
        points_df = _deduplicate_batch(
            unpack(POINTS_BY_DAY.scan(txn, affected_days), WRITE_SCHEMA)
        )
        daily_df = points_df.groupBy("tsuid", "day_ts").agg(
            *exprs(
                "count(val) AS nb_points",
                "min(if(val IS NULL, NULL, ts)) AS start_ts",
                "max(if(val IS NULL, NULL, ts)) AS end_ts",
                "max(write_id) AS last_write_id",
            )
        )
        changed_df = DAILY_EXTENTS.upsert(txn, daily_df)
        daily_df = DAILY_EXTENTS.read(
            txn, AffectedKeys(txn, changed_df, "tsuid"), grouped_by=["tsuid"]
        )
        series_df = daily_df.groupBy("tsuid").agg(
            *exprs(
                "sum(nb_points) AS nb_points",
                "min(start_ts) AS start_ts",
                "max(end_ts) AS end_ts",
                "max(last_write_id) AS last_write_id",
            )
        )
        SERIES_EXTENTS.upsert(txn, series_df)

    def result(self, store: Snapshot) -> DataFrame:
        return SERIES_EXTENTS.read(store)


def _deduplicate_batch(df: DataFrame) -> DataFrame:
    return get_latest_writes(df).selectExpr(
        "tsuid", DAY_OF_TS, "ts", "write_id", f"{finite_or_null('val')} AS val"
    )
