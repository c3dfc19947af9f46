"""Tests for per-batch streaming results, failure recovery, and state across many batches."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from eigentide import Store
from eigentide.plans import get_equivalent_sql
from eigentide.plans.streams import refit_after_new_writes
from eigentide.settings import STATE_BUCKETS
from eigentide.sources.tables import LISTS, METADATA, POINTS
from eigentide.streaming.adaptive import ADAPTIVE_MODELS, AdaptiveScores, match_axes
from eigentide.streaming.alignment import AlignmentStatus
from eigentide.streaming.models import LIVE_VARIANCE, ExplainedVariance, FixedScores
from eigentide.streaming.points import PointStore, SeriesExtents
from eigentide.streaming.rows import FeatureRows, HourlyCompleteness
from eigentide.streaming.runner import start_stream, replay
from eigentide.streaming.state import LiveTable
from tests import brute_force
from tests.brute_force import DAY_MS
from tests.support import (
    NOON,
    create_arrow_table,
    assert_same_rows,
    configured,
    create_df,
    collect_rows,
    run_sql,
    write_table,
)

ROW_KEY = ("list_id", "ts")


def _make_sql_oracle(job_name):
    return lambda snapshot_dir, whole: run_sql(
        snapshot_dir, get_equivalent_sql(job_name)
    ).to_pylist()


def _make_brute_force_oracle(compute_expected):
    def oracle(snapshot_dir, whole):
        write_log = (
            pq.read_table(snapshot_dir / "ts_points.parquet")
            .sort_by("write_id")
            .to_pylist()
        )
        return list(compute_expected(whole, whole.current(write_log)))

    return oracle


def _expected_fixed_scores(whole, points):
    for list_id, _, all_rows in whole.matrices(3):
        timestamps, rows = whole.matrix(list_id, points=points)
        scores = (
            brute_force.compute_scores(brute_force.fit(all_rows), rows, pc)
            for pc in range(2 if timestamps else 0)
        )
        yield from (
            dict(list_id=list_id, ts=ts, pc_1=pc_1, pc_2=pc_2)
            for ts, pc_1, pc_2 in zip(timestamps, *scores)
        )


STREAMS = {
    PointStore: (_make_sql_oracle("stream_point_store"), ("tsuid", "ts")),
    SeriesExtents: (_make_sql_oracle("stream_series_metadata"), ("tsuid",)),
    FeatureRows: (_make_sql_oracle("stream_feature_rows"), ROW_KEY),
    HourlyCompleteness: (
        _make_sql_oracle("stream_hourly_completeness"),
        ("list_id", "hour_ts"),
    ),
    AlignmentStatus: (_make_sql_oracle("stream_alignment_status"), ("list_id",)),
    FixedScores: (_make_brute_force_oracle(_expected_fixed_scores), ROW_KEY),
    ExplainedVariance: (
        _make_brute_force_oracle(brute_force.stream_explained_variance),
        ("list_id", "pc_id"),
    ),
    AdaptiveScores: (
        _make_brute_force_oracle(brute_force.stream_adaptive_scores),
        ROW_KEY,
    ),
}


@pytest.fixture(scope="module")
def stream_runs(spark, awkward_dir, tmp_path_factory):
    """Run every stream on three out-of-order batches, capturing its result and an input snapshot after each batch."""

    def run_stream(job, work_dir):
        store = Store(spark.newSession(), awkward_dir, str(work_dir / "store"))
        snapshots = []
        rows = pq.read_table(f"{awkward_dir}/{job.source.name}.parquet")
        input_dir = work_dir / "tables" / f"{job.source.name}.parquet"
        input_dir.mkdir(parents=True)
        for table in (LISTS, METADATA):
            shutil.copytree(
                f"{awkward_dir}/{table.name}.parquet", input_dir.with_stem(table.name)
            )
        for start, end in pairwise(
            len(rows) * tenths // 10 for tenths in (0, 7, 9, 10)
        ):
            pq.write_table(rows[start:end], input_dir / f"{start}.parquet")
            start_stream(job, store, str(input_dir)).awaitTermination()
            snapshots.append(
                (
                    collect_rows(job.result(store)),
                    shutil.copytree(input_dir.parent, work_dir / f"until_{end}"),
                )
            )
        return snapshots

    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(run_stream, job(), tmp_path_factory.mktemp("stream"))
            for job in reversed(STREAMS)
        }


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_oracle_after_each_batch(stream_runs, awkward_dir, job):
    oracle, key_columns = STREAMS[job]
    for result, snapshot_dir in stream_runs[job].result():
        assert result
        assert_same_rows(
            result,
            oracle(snapshot_dir, brute_force.load_tables(awkward_dir)),
            key_columns,
        )


def _apply_batch(job, store, writes):
    with store.transaction() as txn:
        job.apply(txn, create_df(store.spark, POINTS, writes))


def _make_writes(rows, tsuids="xyz", written_at=NOON):
    return [
        (3 * ts + pos, tsuids[pos], ts, row[pos], written_at)
        for ts, row in rows.items()
        for pos in range(3)
    ]


def _write_batch_file(directory, name, writes):
    directory.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(POINTS, [(*write, NOON) for write in writes]),
        directory / f"{name}.parquet",
    )


def test_delete_shrinks_series_extent_and_stale_write_does_not_restore_it(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    store = Store(spark, target=str(tmp_path / "store"))
    job = SeriesExtents()
    steps = [
        (
            [(1, "a", 10, 1.0), (2, "a", 20, 2.0), (3, "a", 90_000_000, 3.0)],
            ("a", 3, 10, 90_000_000, 3),
        ),
        ([(6, "a", 90_000_000, None), (5, "a", 20, 2.5)], ("a", 2, 10, 20, 6)),
        ([(4, "a", 90_000_000, 4.0), (1, "a", 10, 1.0)], ("a", 2, 10, 20, 6)),
    ]
    for batch_id, (writes, expected) in enumerate(steps):
        _write_batch_file(input_dir, batch_id, writes)
        start_stream(job, store, str(input_dir)).awaitTermination()
        assert [tuple(row) for row in job.result(store).collect()] == [expected]


def test_stream_resumes_from_failed_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "store")
    for batch_id in range(3):
        _write_batch_file(input_dir, batch_id, [(batch_id, "a", batch_id, 1.0)])
    written_tables = []

    def fail_in_second_batch(table):
        written_tables.append(table)
        if len(written_tables) == 2:
            raise OSError("made-up failure")

    failing_store = Store(spark, target=target, after_write=fail_in_second_batch)
    with pytest.raises(StreamingQueryException):
        start_stream(
            PointStore(), failing_store, str(input_dir), files_per_batch=1
        ).awaitTermination()
    store = Store(spark, target=target)
    assert PointStore().result(store).count() == 1

    start_stream(
        PointStore(), store, str(input_dir), files_per_batch=1
    ).awaitTermination()
    assert sorted(row["ts"] for row in collect_rows(PointStore().result(store))) == [
        0,
        1,
        2,
    ]
    assert store.version == 3


@pytest.mark.parametrize("n_files", [1, 6])
def test_replay_is_idempotent_and_batches_are_independent_of_file_count(
    spark, tmp_path, n_files
):
    write_table(
        tmp_path,
        POINTS,
        [(10 - i, "a", i // 3, float(i), NOON) for i in range(6)],
        n_files,
    )
    for _ in range(2):
        store = Store(spark, str(tmp_path), str(tmp_path / "store"))
        assert sorted(map(tuple, replay(PointStore(), store).collect())) == [
            ("a", 0, 10, 0.0),
            ("a", 1, 7, 3.0),
        ]
        batch_sizes = {
            path.name: len(pq.read_table(path))
            for path in tmp_path.glob("store/streams/*/landing/*")
        }
        assert (store.version, batch_sizes) == (
            3,
            {"until_6": 2, "until_8": 2, "until_10": 2},
        )

    _write_batch_file(tmp_path / "ts_points.parquet", "later", [(11, "a", 1, 9.0)])
    assert replay(PointStore(), store).where("ts = 1").first().val == 9.0
    assert store.version == 4


def test_batch_reads_only_affected_partitions(spark, tmp_path):
    write_table(
        tmp_path,
        LISTS,
        [(list_id, str(list_id), [{"tsuid": str(list_id)}]) for list_id in range(20)],
    )
    store = Store(spark, str(tmp_path), str(tmp_path / "store"))
    job = FeatureRows()
    job.prepare(store)
    with configured(spark, {STATE_BUCKETS.key: 4}):
        _apply_batch(
            job,
            store,
            [
                (1, str(list_id), days * DAY_MS, 1.0, NOON)
                for list_id in range(20)
                for days in (0, 100, 200)
            ],
        )

    # Corrupt the files in all other partitions so that reading any of them fails the test.
    cell_files = list(
        Path(store.target).glob("live_cells/*/bucket=*/period=*/*.parquet")
    )
    cell_filter = [("list_id", "=", 7), ("ts", "=", 0)]
    unaffected_files = [
        file for file in cell_files if not len(pq.read_table(file, filters=cell_filter))
    ]
    assert (len(cell_files), len(unaffected_files)) == (12, 11)
    for file in unaffected_files:
        file.write_bytes(b"unreadable")
    _apply_batch(job, store, [(2, "7", 0, 5.0, NOON)])
    assert job.result(store).where("list_id = 7 AND ts = 0").first().features == [5.0]


def test_new_writes_refit_only_affected_lists(spark, tmp_path):
    rng = np.random.default_rng(6)
    store_dir = str(tmp_path / "store")
    lists = [
        (list_id, tsuids, [{"tsuid": tsuid} for tsuid in tsuids])
        for list_id, tsuids in enumerate(("abc", "xyz"))
    ]
    write_table(tmp_path, LISTS, lists)
    initial_rows = dict(enumerate(rng.normal(size=(20, 3))))
    write_table(
        tmp_path, POINTS, _make_writes(initial_rows, "abc") + _make_writes(initial_rows)
    )
    refit_after_new_writes(spark, str(tmp_path), store_dir)

    new_writes = _make_writes({100: [9.0, -9.0, 0.0]}, written_at=datetime(2024, 8, 2))
    pq.write_table(
        create_arrow_table(POINTS, new_writes),
        tmp_path / "ts_points.parquet" / "later.parquet",
    )
    result = collect_rows(
        refit_after_new_writes(
            spark, str(tmp_path), store_dir, delivered_at="2024-08-01"
        )
    )
    row_counts = {(row["stage"], row["list_id"]): row["n_rows"] for row in result}
    assert row_counts == {
        ("first", 0): 20,
        ("first", 1): 20,
        ("updated", 0): 20,
        ("updated", 1): 21,
    }
    variance_df = LIVE_VARIANCE.scan(Store(spark, str(tmp_path), f"{store_dir}/refit"))
    assert sorted(row["list_id"] for row in collect_rows(variance_df)) == [0, 1, 1]
    with pytest.raises(ValueError, match="already holds"):
        refit_after_new_writes(
            spark, str(tmp_path), store_dir, delivered_at="2024-07-15"
        )


def test_retried_batch_is_applied_exactly_once(spark, tmp_path):
    class FailAfterCommitStore(Store):
        @contextmanager
        def transaction(self):
            with super().transaction() as txn:
                yield txn
            raise OSError("made-up failure")

    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "store")
    _write_batch_file(input_dir, 0, [(1, "a", 1, 1.0)])
    with pytest.raises(StreamingQueryException):
        start_stream(
            PointStore(), FailAfterCommitStore(spark, target=target), str(input_dir)
        ).awaitTermination()

    store = Store(spark, target=target)
    query = start_stream(PointStore(), store, str(input_dir), every="1 second")
    query.processAllAvailable()
    query.stop()
    assert (store.version, PointStore().result(store).count()) == (1, 1)


def test_compaction_preserves_latest_values_and_deletes(spark, tmp_path):
    table = LiveTable("t", dict(k="int", v="int"), ("k",))
    store = Store(spark, target=str(tmp_path))
    expected = {}
    for step in range(18):
        key = step % 7 if step < 12 else step
        is_deleted = step % 4 == 0
        with store.transaction() as txn:
            table.upsert(
                txn,
                spark.sql(f"SELECT {key} AS k, {step} AS v"),
                remove_if=str(is_deleted),
            )
        expected[key] = None if is_deleted else step
    assert dict(map(tuple, table.read(store).collect())) == {
        k: v for k, v in expected.items() if v is not None
    }
    assert (
        len({file.rpartition("/")[0] for file in table.read(store).inputFiles()}) == 4
    )


def test_adaptive_scores_track_rotating_signal_without_sign_flips(spark, tmp_path):
    write_table(
        tmp_path, LISTS, [(1, "turning", [{"tsuid": tsuid} for tsuid in "xyz"])]
    )
    store = Store(spark, str(tmp_path))
    job = AdaptiveScores(half_life_days=1)
    rng = np.random.default_rng(4)
    job.prepare(store)
    all_rows = {}
    for batch_id, (degrees, n_rows) in enumerate(
        [(0, 1), (-30, 60), (-65, 60), (-100, 60)]
    ):
        cos = np.cos(np.radians(degrees))
        sin = np.sin(np.radians(degrees))
        values = (
            rng.normal(size=(n_rows, 3))
            * [5, 1, 0.01]
            @ [[cos, sin, 0], [-sin, cos, 0], [0, 0, 1]]
        )
        batch_rows = {batch_id * 20 * DAY_MS + i: row for i, row in enumerate(values)}
        _apply_batch(job, store, _make_writes(batch_rows))
        all_rows |= batch_rows
        if batch_id == 0:
            assert job.result(store).isEmpty()
            continue
        (model,) = collect_rows(
            ADAPTIVE_MODELS.read(store)
            .where(f"day_ts = {min(batch_rows)}")
            .select("model.*")
        )
        assert np.dot(model["axes"][0], [cos, sin, 0]) > 0.98
        scores = {row["ts"]: row for row in collect_rows(job.result(store))}
        assert scores.keys() == all_rows.keys()
        assert scores[0]["model_version"] == 1
        for ts, row in batch_rows.items():
            assert scores[ts]["model_version"] == batch_id
            assert [scores[ts]["pc_1"], scores[ts]["pc_2"]] == pytest.approx(
                model["axes"] @ (row - model["mean"])
            )


def test_isolated_row_after_long_gap_is_scored_by_latest_model(spark, tmp_path):
    write_table(tmp_path, LISTS, [(1, "stray", [{"tsuid": tsuid} for tsuid in "xyz"])])
    store = Store(spark, str(tmp_path))
    job = AdaptiveScores()
    values = np.random.default_rng(5).normal(size=(51, 3))
    job.prepare(store)
    _apply_batch(
        job, store, _make_writes(dict(zip([*range(50), 730 * DAY_MS], values)))
    )
    scores = [
        [row["pc_1"], row["pc_2"]]
        for row in collect_rows(job.result(store).orderBy("ts"))
    ]
    assert scores == pytest.approx(
        (values - values[:50].mean(axis=0)) @ brute_force.fit(values[:50]).axes[:2].T
    )


def test_match_axes_preserves_order_and_sign_when_variances_cross():
    previous_axes = np.eye(3)[:2]
    swapped_axes = np.array([[0.1, -0.99, 0], [-0.99, -0.1, 0]])
    assert match_axes(swapped_axes, previous_axes).tolist() == [
        [0.99, 0.1, 0],
        [-0.1, 0.99, 0],
    ]
