"""Tests that packing points is lossless and that jobs shuffle packs instead of one row per point."""

import numpy as np
import pytest

from eigentide import Store
from eigentide.__main__ import get_jobs
from eigentide.functions import packs
from eigentide.operators.joins import attach_to_points
from eigentide.settings import BROADCAST_BYTES
from eigentide.sources.tables import LISTS, METADATA, POINTS, REQUESTS
from eigentide.streaming import adaptive, models, points, rows
from tests.support import NOON, configured, create_df, collect_rows, write_table

SERIES, N_TIMES = "abcdefgh", 2500

STREAMS = {
    "stream_component_scores": models.FixedScores,
    "stream_feature_rows": rows.FeatureRows,
    "stream_adaptive_scores": adaptive.AdaptiveScores,
    "stream_hourly_completeness": rows.HourlyCompleteness,
    "stream_explained_variance": models.ExplainedVariance,
    "stream_series_metadata": points.SeriesExtents,
    "stream_point_store": points.PointStore,
}


def _count_shuffled_rows(spark, description):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    total = 0
    recent = status_store.executionsList(
        max(0, status_store.executionsCount() - 400), 400
    )
    executions = [
        e
        for e in map(recent.apply, range(recent.size()))
        if e.description() == description
    ]
    for execution in executions:
        raw_values = status_store.executionMetrics(execution.executionId())
        metrics = {
            line
            for line in execution.metrics().mkString("\n").splitlines()
            if "shuffle records written" in line
        }
        values_by_id = dict(
            line.split(" -> ", 1)
            for line in raw_values.mkString("\0").split("\0")
            if line
        )
        total += sum(
            int(values_by_id.get(line.split(",")[1], "0").replace(",", ""))
            for line in metrics
        )
    return total


def test_packed_join_preserves_duplicates_nulls_and_extreme_values(spark):
    timestamps = [-(2**63), 2**63 - 1, 0, 0, None, -1, 5]
    values = [None, float("nan"), -0.0, -0.0, float("inf"), 5e-324, 1.5]
    writes = [
        (ts or 0, tsuid, ts, val, NOON)
        for tsuid in ("a", "b", None)
        for ts, val in zip(timestamps, values)
    ]
    points_df = create_df(spark, POINTS, writes).drop("written_at").coalesce(1)
    lookup_df = spark.sql("SELECT 'a' AS tsuid, explode(array(1, 2)) AS pos")
    expected_df = points_df.join(lookup_df, "tsuid", "left")
    with configured(spark, {BROADCAST_BYTES.key: -1}):
        actual_df = attach_to_points(points_df, lookup_df, ["tsuid"], "left").select(
            *expected_df.columns
        )
    assert sorted(map(repr, collect_rows(actual_df))) == sorted(
        map(repr, collect_rows(expected_df))
    )


def test_reduce_by_time_merges_keys_across_arrow_batches_and_buffers(
    spark, monkeypatch
):
    monkeypatch.setattr(packs, "_CELLS_AT_ONCE", 16)
    points_df = spark.range(0, 600, 1, 2).selectExpr(
        "id % 3 AS key", "id % 50 AS ts", "id AS write_id", "id / 2 AS val"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        latest_rows = sorted(
            map(tuple, packs.reduce_by_time(points_df, ["key"], packs.latest).collect())
        )
    assert latest_rows == sorted((i % 3, i % 50, i, i / 2) for i in range(450, 600))


def test_batch_is_applied_when_it_triggers_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("eigentide.sources.store._FOLDERS_PER_MERGE", 2)
    write_table(tmp_path, LISTS, [(1, "pair", [{"tsuid": tsuid} for tsuid in "ab"])])
    store = Store(spark, str(tmp_path))
    job = rows.FeatureRows()
    job.prepare(store)
    first_batch = [(5, "a", 1, 1.0), (6, "a", 2, 2.0), (7, "b", 3, 3.0)]
    for batch in (first_batch, [(4, "a", 1, 9.0), (8, "a", 2, None), (9, "b", 1, 4.0)]):
        with store.transaction() as txn:
            job.apply(
                txn, create_df(spark, POINTS, [(*write, NOON) for write in batch])
            )
    assert len(store.folders(rows.LIVE_CELLS.stored)) == 1
    assert {row["ts"]: row["features"] for row in collect_rows(job.result(store))} == {
        1: [1.0, 4.0],
        3: [None, 3.0],
    }
