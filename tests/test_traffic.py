"""Tests that jobs keep shuffle and storage bytes per write low. All readings are synthetic."""

import uuid
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eigentide import Store
from eigentide.functions.expressions import DAY_MS, HOUR_MS
from eigentide.functions.pack_bytes import decode, encode
from eigentide.operators.joins import attach_to_points
from eigentide.plans import analysis, preparation, reduction
from eigentide.settings import BROADCAST_BYTES
from eigentide.sources.tables import LISTS, METADATA, POINTS, REQUESTS
from eigentide.streaming import adaptive, models, rows
from tests.support import (
    NOON,
    assert_same_rows,
    configured,
    create_df,
    collect_rows,
    write_table,
)

SERIES, N_TIMES = "abcdefgh", 5000
READINGS = np.random.default_rng(11).normal(20, 5, size=(N_TIMES, len(SERIES))).round(3)


@pytest.fixture(scope="module")
def readings_dir(tmp_path_factory):
    """Write source tables for one aligned list of ``READINGS`` and a request for two components."""
    data_dir = tmp_path_factory.mktemp("readings")
    time_metadata = {
        "start_date": "0",
        "end_date": str(100 * (N_TIMES - 1)),
        "qual_ref_period": "100",
    }
    writes = [
        (i, SERIES[i % 8], i // 8 * 100, val, NOON)
        for i, val in enumerate(READINGS.ravel())
    ]
    write_table(data_dir, POINTS, writes)
    write_table(data_dir, LISTS, [(1, "dense", [{"tsuid": tsuid} for tsuid in SERIES])])
    write_table(
        data_dir,
        METADATA,
        [
            (tsuid, *item, "number")
            for tsuid in SERIES
            for item in time_metadata.items()
        ],
    )
    write_table(data_dir, REQUESTS, [(1, 1, 2, "variance", "dense", None, NOON)])
    return str(data_dir)


@contextmanager
def shuffles(spark):
    """Disable broadcast joins and yield a list, populated on exit with each stage's shuffle write bytes per reading."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    shuffle_sizes = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with configured(
            spark, {BROADCAST_BYTES.key: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
        ):
            yield shuffle_sizes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_ids = filter(tracker.getStageInfo, stage_ids)
    shuffle_sizes += [
        status_store.lastStageAttempt(stage_id).shuffleWriteBytes() / READINGS.size
        for stage_id in tracked_ids
    ]


def _apply_batches(job, store, *batches):
    job.prepare(store)
    for batch_df in batches:
        with store.transaction() as txn:
            job.apply(txn, batch_df)


@pytest.mark.parametrize("seed", range(20))
def test_pack_encoding_round_trip_is_bit_exact(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.choice([1, 2, 3, 9, 200], 60)
    offsets = np.append(0, np.cumsum(sizes))
    scales = 10.0 ** rng.integers(-3, 17, 60)
    decimals = rng.integers(0, 16, 60)
    doubles = np.concatenate(
        [
            rng.normal(0, scale, n).round(d)
            for scale, n, d in zip(scales, sizes, decimals)
        ]
    )
    integers = np.concatenate(
        [np.cumsum(rng.integers(-2, 2 ** rng.integers(1, 63), size)) for size in sizes]
    )
    double_edge_cases = [
        np.nan,
        np.int64(0x7FF8000000000001).view(np.float64),
        np.inf,
        -np.inf,
        -0.0,
        5e-324,
        1.7e308,
    ]
    for values, edge_cases in (
        (doubles, double_edge_cases),
        (integers, [-(2**63), 2**63 - 1, 0]),
    ):
        values[rng.integers(len(values), size=30)] = rng.choice(edge_cases, 30)
        packed = encode(values, offsets)
        assert all(
            len(pack) <= 8 * size for pack, size in zip(packed.to_pylist(), sizes)
        )
        assert decode(packed, sizes, values is integers).tobytes() == values.tobytes()


def test_decode_supports_stored_packs_with_eight_bytes_per_cell():
    assert decode(
        pa.array([np.array([7, 1, 1]).tobytes()]), np.array([3]), whole=True
    ).tolist() == [7, 8, 9]
    assert decode(
        pa.array([np.array([0.5, 2.0]).tobytes()]), np.array([2]), whole=False
    ).tolist() == [0.5, 2.0]


def test_feature_rows_are_assembled_from_compact_packs(spark, readings_dir):
    job = rows.FeatureRows()
    store = Store(spark, readings_dir)
    with shuffles(spark) as shuffle_sizes:
        _apply_batches(job, store, store.read(POINTS))
    assert [
        row["features"] for row in collect_rows(job.result(store).orderBy("ts"))
    ] == READINGS.tolist()
    # Packs are shuffled four times (join, partition, deduplicate, group), each at just over two bytes per write.
    assert 0 < sum(shuffle_sizes) < 4 * 2.2


def _make_daily_writes(spark, values, first_day=0, first_write_id=0):
    """Build a DataFrame of point writes from one row of ``values`` per day."""
    cells = [
        (SERIES[pos], (first_day + day) * DAY_MS, val, NOON)
        for (day, pos), val in np.ndenumerate(values)
    ]
    return create_df(
        spark, POINTS, [(first_write_id + i, *cell) for i, cell in enumerate(cells)]
    )


def test_adaptive_models_resume_from_sparse_history_checkpoints(spark, readings_dir):
    job = adaptive.AdaptiveScores()
    incremental_store = Store(spark, readings_dir)
    single_batch_store = Store(spark, readings_dir)
    initial_df = _make_daily_writes(spark, READINGS[:80])
    late_df = _make_daily_writes(spark, READINGS[99:100], 50, 1000)
    _apply_batches(job, incremental_store, initial_df, late_df)
    _apply_batches(job, single_batch_store, initial_df.union(late_df))
    assert_same_rows(
        collect_rows(job.result(incremental_store)),
        collect_rows(job.result(single_batch_store)),
        ["list_id", "ts"],
    )
    assert (
        0
        < adaptive.ADAPTIVE_MODELS.read(incremental_store)
        .where("history IS NOT NULL")
        .count()
        <= 4
    )
    assert (
        adaptive.ADAPTIVE_SCORES.scan(incremental_store).where("version = 2").count()
        == 30
    )


def test_adaptive_scores_do_not_shuffle_matrices(spark, readings_dir):
    job = adaptive.AdaptiveScores()
    store = Store(spark, readings_dir)
    with shuffles(spark) as shuffle_sizes:
        _apply_batches(job, store, store.read(POINTS))
    assert job.result(store).count() == N_TIMES
    # Packs are joined and partitioned once, then deduplicated and grouped for the moments and again for the scores.
    assert 0 < sum(shuffle_sizes) < 6 * 2.2


def test_late_write_updates_only_affected_hour(spark, readings_dir):
    job = rows.HourlyCompleteness()
    store = Store(spark, readings_dir)
    initial_df = create_df(
        spark, POINTS, [(hour, "a", hour * HOUR_MS, 1.0, NOON) for hour in range(24)]
    )
    _apply_batches(
        job,
        store,
        initial_df,
        create_df(spark, POINTS, [(99, "b", 5 * HOUR_MS + 1, 2.0, NOON)]),
    )
    hourly_counts = [
        (row["n_timestamps"], row["n_silent"])
        for row in collect_rows(job.result(store).orderBy("hour_ts"))
    ]
    assert hourly_counts == [(2, 6) if hour == 5 else (1, 7) for hour in range(24)]
    assert rows.HOURLY_COMPLETENESS.scan(store).count() == 25


def test_refit_stores_no_writes_for_lists_ineligible_for_explained_variance(
    spark, tmp_path
):
    list_members = {1: ["a", "b"], 2: ["a"], 3: ["a", "b", None]}
    write_table(
        tmp_path,
        LISTS,
        [
            (list_id, "few", [{"tsuid": tsuid} for tsuid in tsuids])
            for list_id, tsuids in list_members.items()
        ],
    )
    write_table(
        tmp_path,
        POINTS,
        [(i, "ab"[i % 2], i // 2, val, NOON) for i, val in enumerate(READINGS[0])],
    )
    job = models.ExplainedVariance()
    state_store = job.catch_up(Store(spark, str(tmp_path)))
    assert [
        (row["list_id"], row["n_rows"]) for row in collect_rows(job.result(state_store))
    ] == [(1, 4)]
    assert {
        row["list_id"] for row in collect_rows(state_store.read(rows.LIVE_CELLS.stored))
    } == {1}


def test_unmatched_series_are_filtered_before_shuffle(spark, readings_dir):
    points_df = Store(spark, readings_dir).read(POINTS)
    lookup_df = spark.createDataFrame([("c", N_TIMES)], ["tsuid", "load"])
    with shuffles(spark) as shuffle_sizes:
        matched_rows = collect_rows(
            attach_to_points(points_df, lookup_df, ["tsuid"], weight="load")
        )
    assert sorted(row["val"] for row in matched_rows) == sorted(READINGS[:, 2])
    assert 0 < sum(shuffle_sizes) < 1


def test_join_with_large_lookup_preserves_all_matches(spark):
    points_df = spark.range(30_000).selectExpr(
        "string(id) AS tsuid", "id AS ts", "id / 4 AS val"
    )
    with configured(spark, {BROADCAST_BYTES.key: -1}):
        matched_rows = collect_rows(
            attach_to_points(
                points_df, points_df.where("ts % 3 = 0").select("tsuid"), ["tsuid"]
            )
        )
    assert sorted(row["ts"] for row in matched_rows) == list(range(0, 30_000, 3))


def test_daily_moments_are_deduplicated_and_merged_in_one_shuffle(spark, readings_dir):
    job = models.ExplainedVariance()
    store = Store(spark, readings_dir)
    _apply_batches(
        job,
        store,
        store.read(POINTS).withColumn("ts", F.expr(f"ts * {DAY_MS // 1000}L")),
    )
    with shuffles(spark) as shuffle_sizes:
        _apply_batches(
            job, store, _make_daily_writes(spark, READINGS[:2], N_TIMES, READINGS.size)
        )
    assert {row["n_rows"] for row in collect_rows(job.result(store))} == {N_TIMES + 2}
    # The extra shuffle filters to the affected lists, since broadcast joins are disabled here.
    assert sum(size > 1 for size in shuffle_sizes) == 2


def test_projection_with_saved_model_does_not_shuffle_blocks(spark, readings_dir):
    with shuffles(spark) as shuffle_sizes:
        assert (
            len(collect_rows(analysis.project_with_saved_model(spark, readings_dir)))
            == N_TIMES // 2
        )
    assert 0 < sum(shuffle_sizes) < 8.5


def test_znormalised_reduction_stays_within_shuffle_budget(spark, readings_dir):
    with shuffles(spark) as shuffle_sizes:
        points = collect_rows(reduction.reduce_znormalised(spark, readings_dir))
    assert len(points) == 2 * N_TIMES
    assert 0 < sum(shuffle_sizes) < 12


def test_centred_reduction_stays_within_shuffle_budget(spark, readings_dir):
    with shuffles(spark) as shuffle_sizes:
        points = collect_rows(reduction.reduce_centred(spark, readings_dir))
    first_pc_scores = [row["val"] for row in points if row["pc_id"] == 1]
    assert np.var(first_pc_scores, ddof=1) == pytest.approx(
        np.linalg.eigvalsh(np.cov(READINGS.T))[-1]
    )
    assert 0 < sum(shuffle_sizes) < 12


def test_resampling_deduplicates_and_averages_points_in_one_shuffle(
    spark, readings_dir
):
    with shuffles(spark) as shuffle_sizes:
        means = collect_rows(preparation.resample_to_common_grid(spark, readings_dir))
    assert {(row["ts"] // 100, row["pos"] - 1): row["val"] for row in means} == dict(
        np.ndenumerate(READINGS)
    )
    assert sum(size > 1 for size in shuffle_sizes) == 2
