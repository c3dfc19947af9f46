"""Tests for the guarantees of approximate jobs, which have no unique expected result."""

from collections import defaultdict

import numpy as np
import pytest
from eigentide.operators import approximate, supervised
from eigentide.plans import analysis, preparation
from eigentide.sources.tables import LABELS, LISTS, POINTS, REQUESTS
from tests.brute_force import centred, fit, load_tables, znormalised
from tests.support import NOON, create_df, collect_rows


def _collect_groups(df, key_column):
    groups = defaultdict(list)
    for row in collect_rows(df):
        groups[row[key_column]].append(row)
    return groups


def _create_runs(spark, matrices):
    """Create the points and lists DataFrames with one run per matrix, numbered from 0."""
    points = [
        (f"{run}/{column}", ts, val)
        for run, rows in enumerate(matrices)
        for (ts, column), val in np.ndenumerate(rows)
    ]
    lists = [
        (
            run,
            str(run),
            [{"tsuid": f"{run}/{column}"} for column in range(rows.shape[1])],
        )
        for run, rows in enumerate(matrices)
    ]
    points_df = create_df(
        spark,
        POINTS,
        [(write_id, *point, NOON) for write_id, point in enumerate(points)],
    )
    return points_df, create_df(spark, LISTS, lists)


def test_approximate_components_capture_nearly_as_much_variance_as_exact_pca(
    spark, data_dir
):
    actual = _collect_groups(
        analysis.approximate_components(spark, data_dir).orderBy("pc_id", "pos"),
        "request_id",
    )
    expected = load_tables(data_dir).request_matrices()
    assert set(actual) == {request["request_id"] for request, _ in expected}
    for request, matrix in expected:
        n_components, loading_rows = (
            request["n_components"],
            actual[request["request_id"]],
        )
        axes = np.array([row["loading"] for row in loading_rows]).reshape(
            n_components, -1
        )
        variances = np.array(
            [row["score_variance"] for row in loading_rows if row["pos"] == 1]
        )
        eigenvalues = fit(matrix).values
        assert axes @ axes.T == pytest.approx(np.eye(n_components), abs=1e-9)
        assert variances == pytest.approx(
            (centred(matrix) @ axes.T).var(axis=0, ddof=1), abs=1e-7 * eigenvalues.sum()
        )
        assert (np.diff(variances) <= 0).all()
        assert (variances.cumsum() >= 0.999 * eigenvalues[:n_components].cumsum()).all()


def test_short_lists_are_not_sampled(spark, data_dir):
    actual = _collect_groups(
        analysis.sampled_explained_variance(spark, data_dir).orderBy("pc_id"), "list_id"
    )
    expected = {
        list_id: matrix for list_id, _, matrix in load_tables(data_dir).matrices()
    }
    assert set(actual) == set(expected)
    for list_id, matrix in expected.items():
        n_sampled = actual[list_id][0]["n_sampled"]
        ratios = [row["explained_variance"] for row in actual[list_id]]
        assert min(len(matrix), 1000) <= n_sampled <= len(matrix)
        assert ratios == pytest.approx(
            fit(matrix).shares[:-1][:3], abs=1e-6 if n_sampled == len(matrix) else 0.05
        )


def test_sample_size_adapts_to_outliers_and_missing_values(spark):
    baseline = np.random.default_rng(1).normal(size=(16_000, 2)) * [2, 1]
    with_outlier = baseline.copy()
    with_missing = baseline.copy()
    with_outlier[777, 1] = 400
    with_missing[1500:, 0] = np.nan
    points_df, lists_df = _create_runs(spark, [baseline, with_outlier, with_missing])
    estimates = collect_rows(
        approximate.estimate_variance_ratios(points_df, lists_df).orderBy("list_id")
    )
    assert 1000 <= estimates[0]["n_rows"] < 8000
    assert [estimate["n_rows"] for estimate in estimates[1:]] == [16_000, 1500]
    for estimate, matrix in zip(
        estimates, [baseline, with_outlier, with_missing[:1500]]
    ):
        assert estimate["shares"] == pytest.approx(fit(matrix).shares[:1], abs=0.02)


def test_superseded_writes_do_not_mask_outlier_when_sampling(spark):
    matrix = np.random.default_rng(1).normal(size=(40_000, 2)) * [2, 1]
    matrix[777, 1] = 1300
    points_df, lists_df = _create_runs(spark, [matrix])
    stale_df = points_df.where("tsuid = '0/0'").selectExpr(
        "-1 - write_id", "tsuid", "ts", "1000 * val", "written_at"
    )
    (estimate,) = collect_rows(
        approximate.estimate_variance_ratios(points_df.union(stale_df), lists_df)
    )
    assert estimate["shares"] == pytest.approx(fit(matrix).shares[:1], abs=0.05)


def test_quartiles_are_series_values_within_rank_tolerance(spark, data_dir):
    series = {
        tsuid: sorted(points.values())
        for tsuid, points in load_tables(data_dir).points.items()
        if points
    }
    rows = collect_rows(preparation.approximate_series_quartiles(spark, data_dir))
    assert {row["tsuid"]: row["nb_points"] for row in rows} == {
        tsuid: len(values) for tsuid, values in series.items()
    }
    for row in rows:
        values = np.array(series[row["tsuid"]])
        for column, quantile in (("q1", 0.25), ("median_val", 0.5), ("q3", 0.75)):
            ranks = np.flatnonzero(values == row[column]) + 1
            assert np.abs(ranks - quantile * len(values)).min() <= len(values) / 100 + 1


def test_operating_mode_clusters_converge_and_are_no_worse_than_baseline(
    spark, data_dir
):
    def compute_inertia(points, labels):
        return sum(
            (centred(points[labels == label]) ** 2).sum() for label in set(labels)
        )

    actual = _collect_groups(
        analysis.cluster_operating_modes(spark, data_dir).orderBy("ts"), "list_id"
    )
    expected = list(load_tables(data_dir).matrices(min_width=3, min_distinct=30))
    assert set(actual) == {list_id for list_id, *_ in expected}
    for list_id, timestamps, matrix in expected:
        assert [row["ts"] for row in actual[list_id]] == timestamps
        mode_ids = np.array([row["mode_id"] for row in actual[list_id]])
        assert list(dict.fromkeys(mode_ids)) == [1, 2, 3]
        points = znormalised(matrix) @ fit(znormalised(matrix)).axes[:2].T
        centroids = np.array(
            [points[mode_ids == mode].mean(axis=0) for mode in (1, 2, 3)]
        )
        nearest_mode_ids = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(
            axis=1
        ) + 1
        assert (nearest_mode_ids == mode_ids).mean() >= 0.99
        baseline_labels = np.digitize(
            points[:, 0], np.array([-0.5, 0.5]) * points[:, 0].std()
        )
        assert (
            compute_inertia(points, mode_ids)
            <= compute_inertia(points, baseline_labels) + 1e-9
        )


def test_wear_is_scored_for_every_run_with_enough_rows(spark, data_dir):
    data = load_tables(data_dir)
    folds = {label["list_id"]: label["fold"] for label in data.read("list_labels")}
    actual = {
        row["list_id"]: row
        for row in collect_rows(analysis.predict_wear(spark, data_dir))
    }
    expected = {
        list_id: matrix
        for list_id, _, matrix in data.matrices(min_width=3, min_distinct=10)
    }
    assert set(actual) == set(expected)
    for list_id, row in actual.items():
        assert row["fold"] == folds.get(list_id)
        assert row["unexplained"] == pytest.approx(
            fit(znormalised(expected[list_id])).shares[2:].sum(), abs=1e-6
        )
        assert 0 <= row["p_worn"] <= 1


def test_wear_model_is_fitted_on_training_fold_only(spark):
    rng = np.random.default_rng(2)
    worn = np.arange(80) % 2
    held_out = np.arange(80) >= 50
    matrices = [
        rng.normal(size=(30, 2)) @ rng.normal(size=(2, 6))
        + rng.normal(size=(30, 6)) * (0.1 + 0.5 * is_worn)
        for is_worn in worn
    ]
    features_df = supervised.extract_run_features(
        *_create_runs(spark, matrices)
    ).cache()

    def predict(labels):
        rows = [
            (run, int(label), "test" if held_out[run] else "train")
            for run, label in enumerate(labels)
        ]
        scored_df = supervised.score_wear(
            features_df, create_df(spark, LABELS, rows)
        ).orderBy("list_id")
        return np.array([row["p_worn"] for row in collect_rows(scored_df)])

    p_worn = predict(worn)
    assert (
        p_worn[held_out & (worn == 1)][:, None] > p_worn[held_out & (worn == 0)]
    ).mean() > 0.9
    assert predict(np.where(held_out, 1 - worn, worn)) == pytest.approx(p_worn)
    assert predict(np.zeros(80)) == pytest.approx(np.full(80, 1 / 52))
