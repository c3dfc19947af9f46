"""Tests for a single reduction call: results, persisted output and validation errors."""

import json
import re

import numpy as np
import pytest

from eigentide import (
    Refusal,
    Store,
    extend_series,
    reduce_series,
    store_vector_variance,
)
from eigentide.__main__ import main
from eigentide.operators.estimators import MAX_EXACT_WIDTH
from eigentide.operators.points import append_writes
from eigentide.operators.vectors import fit_vectors
from eigentide.plans import reduction
from eigentide.sources.tables import (
    CATALOG,
    EMBEDDINGS,
    METADATA,
    POINTS,
    STORED_TABLES,
)
from tests.support import NOON, executed_plans, create_df, collect_rows, write_table

START_TS = 14_879_030_000
RAW_VALUES = np.array(
    [[1, 2, 3, 4, 4], [4, 5, 6, 7, 7], [7, 8, 9, 10, 10], [4, 3, 2, 1, 1]], float
)
SMALL_TS_LIST = [{"tsuid": f"small{i}"} for i in range(4)]
SMALL_SCORES = np.array(
    [
        [1.10114624, 0.35795251, -0.23239786, -0.61335045, -0.61335045],
        [-0.08380735, 0.11892963, 0.07394809, -0.05453519, -0.05453519],
    ]
)
NOISE = [{"tsuid": f"noise{i}"} for i in range(30)]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    series = {
        f"small{i}": (START_TS, 1000, row)
        for i, row in enumerate(
            (RAW_VALUES - RAW_VALUES.mean(axis=0)) / RAW_VALUES.std(axis=0)
        )
    }
    series |= {
        f"noise{i}": (START_TS, 1000, row)
        for i, row in enumerate(np.random.RandomState(0).rand(30, 50) * 5)
    }
    series |= {
        "later": (START_TS + 1000, 1000, RAW_VALUES[0]),
        "longer": (START_TS, 1010, RAW_VALUES[0]),
        "coarser": (START_TS, 2000, RAW_VALUES[0, :3]),
        "flat": (START_TS, 1000, np.ones(5)),
    }
    points = [
        (tsuid, start + i * step, val)
        for tsuid, (start, step, row) in series.items()
        for i, val in enumerate(row)
    ]
    metadata_rows = [
        (tsuid, name, str(value), None)
        for tsuid, (start, step, row) in series.items()
        for name, value in dict(
            start_date=start,
            end_date=start + step * (len(row) - 1),
            qual_ref_period=step,
        ).items()
    ]
    metadata_rows += [
        ("undated", "qual_ref_period", "1000", None),
        ("aperiodic", "start_date", "1", None),
    ]
    metadata_rows += [("small0", "metric", "speed", "string")]
    source_dir = tmp_path_factory.mktemp("call")
    write_table(
        source_dir,
        POINTS,
        [(write_id, *point, NOON) for write_id, point in enumerate(points)],
    )
    write_table(source_dir, METADATA, metadata_rows)
    write_table(source_dir, CATALOG, [("old", "used2", NOON)])
    write_table(source_dir, STORED_TABLES, [("used", None, NOON)])
    return str(source_dir)


@pytest.fixture
def store(spark, source, tmp_path):
    return Store(spark, source, str(tmp_path / "store"))


def test_subsequent_call_pushes_down_series_and_time_filters(spark, store):
    reduce_series(store, SMALL_TS_LIST, 1, "first", "first")
    with executed_plans(spark) as plans:
        reduce_series(store, SMALL_TS_LIST, 1, "second", "second")
    scans = [
        scan
        for plan in plans
        for scan in re.findall(r"Location: [^\n]*ts_points\.parquet.*\n.*", plan)
    ]
    assert scans and all(
        "In(tsuid" in scan and f"GreaterThanOrEqual(ts,{START_TS})" in scan
        for scan in scans
    )
    assert (
        store.read(POINTS).select("write_id").distinct().count()
        == store.read(POINTS).count()
    )


def test_extend_series_scores_each_new_row_once_with_saved_model(spark, store):
    series, _ = reduce_series(store, SMALL_TS_LIST, 2, "kept", centre=True)
    input_df = store.read(POINTS).where("tsuid LIKE 'small%'")
    for row_index, ts_offset in ((1, 9000), (0, 7000)):
        with store.transaction() as txn:
            repeated_df = input_df.where(f"ts = {START_TS + 1000 * row_index}")
            append_writes(
                txn,
                repeated_df.selectExpr(
                    "tsuid", f"{START_TS + ts_offset}L AS ts", "val"
                ),
            )
        assert extend_series(store) == 2
    version = store.version
    assert (extend_series(store), store.version) == (0, version)

    pc1_filter = f"tsuid = '{series[0]['tsuid']}'"
    values = [
        row["val"]
        for row in collect_rows(store.read(POINTS).where(pc1_filter).orderBy("ts"))
    ]
    assert values == pytest.approx([*SMALL_SCORES[0], *SMALL_SCORES[0, :2]], abs=1e-7)
    metadata = {
        row["md_name"]: int(row["md_value"])
        for row in collect_rows(store.read(METADATA).where(pc1_filter))
    }
    assert metadata == dict(
        start_date=START_TS,
        end_date=START_TS + 9000,
        qual_ref_period=1000,
        qual_nb_points=7,
    )


@pytest.mark.parametrize(
    "vector, arguments, message",
    [
        ("array(id, 1)", {"table_name": "a b"}, "table_malformed"),
        ("array(id, 1)", {"table_name": "used"}, "table_exists"),
        ("array(id, 1)", {"n_components": 3}, "count_high"),
        ("array(1, 1)", {}, "no_variance"),
        ("array_repeat(id, 65536)", {}, "too_wide: the vectors have 65536"),
    ],
)
def test_store_vector_variance_rejects_invalid_input_before_writing(
    spark, store, vector, arguments, message
):
    vectors_df = spark.range(5).selectExpr(
        f"CAST({vector} AS array<double>) AS features"
    )
    with pytest.raises(ValueError, match=message):
        store_vector_variance(
            store, vectors_df, "features", **{"table_name": "free", **arguments}
        )
    assert store.version == 0


def _args_with_extra_series(tsuid):
    return {"ts_list": [*SMALL_TS_LIST, {"tsuid": tsuid}]}


@pytest.mark.parametrize(
    "arguments, error, message",
    [
        ({"ts_list": tuple(SMALL_TS_LIST), "n_components": 0}, TypeError, "no_list"),
        ({"ts_list": []}, ValueError, "empty_list"),
        (
            {"ts_list": [*SMALL_TS_LIST, "small0"], "n_components": None},
            ValueError,
            "no_tsuid: entry 5",
        ),
        ({"n_components": True}, TypeError, "count_missing"),
        ({"n_components": -100, "table_name": 2}, ValueError, "count_low"),
        ({"n_components": 4}, ValueError, "count_high"),
        ({"n_components": 10**30}, ValueError, "count_high"),
        ({"table_name": 2}, TypeError, "table_missing"),
        ({"table_name": "a\n"}, ValueError, "table_malformed"),
        (
            {"table_name": "used", "nb_points_by_chunk": "a"},
            ValueError,
            "table_exists: table used",
        ),
        ({"nb_points_by_chunk": -100, "fid_pattern": 2}, TypeError, "chunk_invalid"),
        ({"fid_pattern": None}, TypeError, "pattern_missing"),
        (
            {"fid_pattern": "used{pc_id}", **_args_with_extra_series("later")},
            NameError,
            "name_taken: .* used2",
        ),
        (
            _args_with_extra_series("undated"),
            ValueError,
            r"no_dates: series undated \(entry 5\)",
        ),
        (_args_with_extra_series("aperiodic"), ValueError, "no_period"),
        (
            _args_with_extra_series("later"),
            ValueError,
            f"start_differs: .* {START_TS + 1000}, .* {START_TS}",
        ),
        (_args_with_extra_series("longer"), ValueError, "end_differs"),
        (
            _args_with_extra_series("coarser"),
            ValueError,
            "period_differs: .* 2000, .* 1000",
        ),
        (
            {"ts_list": SMALL_TS_LIST[:1] * (MAX_EXACT_WIDTH + 1)},
            ValueError,
            "too_wide: the list has 5001 series",
        ),
        ({"ts_list": [{"tsuid": "flat"}] * 3}, ValueError, "no_variance"),
    ],
)
def test_reduce_series_raises_first_validation_error_before_writing(
    store, tmp_path, arguments, error, message
):
    with pytest.raises(error, match=message) as exc_info:
        reduce_series(
            store,
            **{
                "ts_list": SMALL_TS_LIST,
                "n_components": 2,
                "table_name": "a",
                **arguments,
            },
        )
    assert isinstance(exc_info.value, Refusal)
    assert not (tmp_path / "store").exists()


def test_rejected_saved_list_returns_no_rows_and_logs_reason(
    spark, awkward_dir, caplog
):
    result_df = reduction.reduce_series_list(
        spark, awkward_dir, list_name="shifted", n_components=1
    )
    assert (result_df.columns, result_df.count()) == (
        ["pc_id", "func_id", "ts", "val"],
        0,
    )
    assert "start_differs: series late0" in caplog.text


def test_centred_vector_scores_match_series_scores(spark):
    rows = ((RAW_VALUES - RAW_VALUES.mean(axis=0)) / RAW_VALUES.std(axis=0)).T.tolist()
    df = create_df(spark, EMBEDDINGS, list(enumerate(rows)))
    scores_df = (
        fit_vectors(df, "embedding", 2, centre=True)
        .project(df, "embedding")
        .orderBy("pc_id", "vec_id")
    )
    assert [row["score"] for row in collect_rows(scores_df)] == pytest.approx(
        SMALL_SCORES.ravel(), abs=1e-7
    )


def test_cli_passes_options_and_writes_output(spark, awkward_dir, tmp_path):
    main(
        [
            "reduce_event_series",
            awkward_dir,
            "--n-components",
            "3",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert {
        row["pc_id"] for row in collect_rows(spark.read.parquet(str(tmp_path / "out")))
    } == {1, 2, 3}
