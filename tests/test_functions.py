"""Tests for number parsing, time arithmetic and numeric helpers."""

from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from eigentide.functions import expressions, linalg
from eigentide.functions.records import map_records
from tests.support import collect_rows

INT64_MAX = 2**63 - 1


def _evaluate_expr(spark, expression, texts):
    return [
        row[0]
        for row in spark.createDataFrame(zip(texts), "text string")
        .selectExpr(expression)
        .collect()
    ]


def test_parse_integer_accepts_only_int64_literals(spark):
    valid_cases = {
        " 12 ": 12,
        "+7": 7,
        "-007": -7,
        str(INT64_MAX): INT64_MAX,
        str(-INT64_MAX - 1): -INT64_MAX - 1,
    }
    cases = valid_cases | dict.fromkeys(
        [None, "", "1.0", "1e3", "12\n", "1 2", "١٢", "2024-01-01", str(INT64_MAX + 1)]
    )
    assert _evaluate_expr(spark, expressions.parse_integer("text"), cases) == list(
        cases.values()
    )


def test_parse_truncated_rounds_decimals_toward_zero(spark):
    cases = {
        "1000.7": 1000,
        " 10e2 ": 1000,
        "-1.9": -1,
        ".7": 0,
        "5.": 5,
        "+1E-999999999": 0,
        f"{INT64_MAX}.9": INT64_MAX,
    }
    cases |= {
        f"0.{'9' * 20}": 0,
        f"-1.{'9' * 40}": -1,
        f"{'9' * 30}e-29": 9,
        "0.00123e+5": 123,
        f"{'0' * 50}7.5": 7,
    }
    cases |= dict.fromkeys(
        [
            None,
            ".",
            "NaN",
            "Infinity",
            "1d",
            "0x10",
            "1,5",
            "1e19",
            "1e999999999",
            f"{2**63}",
        ]
    )
    assert _evaluate_expr(spark, expressions.parse_truncated("text"), cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    "ts, start, period",
    [(-1, -10_000, 7), (5, -INT64_MAX, 3), (10**12, 0, INT64_MAX), (9, 9, 1)],
)
def test_time_arithmetic_is_exact_for_boundary_values(spark, ts, start, period):
    chunk_index_expr = expressions.chunk_index(f"{ts}L", f"{start}L", f"{period}L", 50)
    bucket_start_expr = expressions.bucket_start(f"{ts}L", f"{period}L", f"{start}L")
    expected = (ts - start) // (period * 50), ts - (ts - start) % period
    assert (
        tuple(spark.sql(f"SELECT {chunk_index_expr}, {bucket_start_expr}").first())
        == expected
    )


@settings(deadline=None, database=None)
@given(
    rows=arrays(
        float,
        st.tuples(st.integers(1, 30), st.integers(1, 6)),
        elements=st.integers(-50, 50),
    ),
    cuts=st.lists(st.integers(0, 30), max_size=4),
    offset=st.sampled_from([0, 0.1, 1e9]),
)
def test_merged_moments_match_full_dataset_moments(rows, cuts, offset):
    merged = reduce(
        linalg.merge_moments,
        map(linalg.moments_of, np.split(rows + offset, sorted(cuts))),
    )
    deviations = rows - rows.mean(axis=0)
    assert merged.n_rows == len(rows)
    assert merged.mean - offset == pytest.approx(rows.mean(axis=0), abs=1e-5)
    assert merged.factor.T @ merged.factor == pytest.approx(
        deviations.T @ deviations, abs=1e-2
    )
    assert (
        (linalg.compute_stddevs(merged) == 0) == (rows == rows[0]).all(axis=0)
    ).all()


@pytest.mark.parametrize("scale", [1e-200, 1.0, 1e150, 5e307])
def test_explained_variance_ratios_are_scale_invariant(scale):
    rows = np.array([[3.0, 0], [-3, 0], [0, 1], [0, -1]]) * scale
    for moments in (
        linalg.moments_of(rows),
        reduce(linalg.merge_moments, map(linalg.moments_of, rows[:, None])),
    ):
        assert linalg.decompose_covariance(moments).shares == pytest.approx([0.9, 0.1])
        assert linalg.decompose_covariance(
            moments, standardise=True
        ).shares == pytest.approx([0.5, 0.5])


def test_near_ties_resolve_to_lowest_index():
    assert np.sign(
        linalg.fix_axis_signs(np.array([[-0.5, 0.5 + 1e-12], [0.1, -0.9]]))
    ).tolist() == [[1, -1], [-1, 1]]
    assert linalg.top_k_indices(np.array([1.0, 2.0, 2.0 + 1e-12, 3.0]), 3).tolist() == [
        3,
        1,
        2,
    ]


def test_map_records_round_trips_through_numpy(spark):
    schema = "id int, name string, v array<bigint>, m array<array<double>>, s array<struct<x: array<int>, y: boolean>>"
    rows = [
        (1, "é", [2**62 + 1], [[1.0, 2.0], [3.0, 4.0]], [([1], True), ([], False)]),
        (2, None, [], [], []),
        (3, "", [1, 2], [[5.0]], [([7, 8], None)]),
    ]
    df = spark.createDataFrame(rows, schema).coalesce(1)
    assert collect_rows(map_records(df, lambda record: record, schema)) == collect_rows(
        df
    )
