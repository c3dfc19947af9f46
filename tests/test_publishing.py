"""Tests that component points are written and read back without a shuffle. All readings are synthetic."""

import numpy as np
import pytest
from eigentide.plans import reduction
from eigentide.sources.tables import LISTS, METADATA, POINTS, REQUESTS
from tests import brute_force
from tests.support import NOON, assert_same_rows, collect_rows, write_table
from tests.test_traffic import N_TIMES, READINGS, SERIES, shuffles


def _write_input_tables(input_dir, requests, n_times=N_TIMES):
    """Write inputs for list 1 (all series) and list 2 (first three). Requests are (request_id, list_id, n_components)."""
    metadata = {
        "start_date": "0",
        "end_date": str(100 * (n_times - 1)),
        "qual_ref_period": "100",
    }
    writes = [
        (i, SERIES[i % 8], i // 8 * 100, val, NOON)
        for i, val in enumerate(READINGS[:n_times].ravel())
    ]
    lists = [
        (list_id, names, [{"tsuid": name} for name in names])
        for list_id, names in ((1, SERIES), (2, SERIES[:3]))
    ]
    write_table(input_dir, POINTS, writes)
    write_table(input_dir, LISTS, lists)
    write_table(
        input_dir,
        METADATA,
        [(name, *item, "number") for name in SERIES for item in metadata.items()],
    )
    write_table(
        input_dir,
        REQUESTS,
        [(*request, "variance", f"r{request[0]}", None, NOON) for request in requests],
    )
    return str(input_dir), str(input_dir / "store")


def _collect_sorted_rows(df):
    return sorted(map(repr, collect_rows(df)))


def test_centred_scores_are_published_without_a_shuffle(spark, tmp_path):
    dirs = _write_input_tables(tmp_path, [(1, 1, 7), (2, 1, 3)])
    with shuffles(spark) as shuffle_sizes:
        points_df = reduction.reduce_centred(spark, *dirs)
    assert points_df.count() == 10 * N_TIMES
    # Joining and grouping shuffle about two bytes per write. Shuffling seven scores per row would add seven more.
    assert 0 < sum(shuffle_sizes) < 7


def test_reduce_centred_handles_skewed_requests_per_list(spark, as_if_huge, tmp_path):
    requests = [(0, 2, 2), *((i, 1, 1 + i % 3) for i in range(1, 41))]
    points = collect_rows(
        reduction.reduce_centred(
            spark, *_write_input_tables(tmp_path, requests, n_times=200)
        )
    )
    expected = []
    for request_id, list_id, n_components in requests:
        matrix = READINGS[:200, : 8 if list_id == 1 else 3]
        for pc in range(n_components):
            series = dict(
                request_id=request_id, pc_id=pc + 1, func_id=f"r{request_id}_PC{pc + 1}"
            )
            scores = brute_force.compute_scores(
                brute_force.fit(matrix), brute_force.centred(matrix), pc
            )
            expected += [
                dict(series, ts=100 * i, val=val) for i, val in enumerate(scores)
            ]
    assert_same_rows(points, expected, ["request_id", "pc_id", "ts"])
