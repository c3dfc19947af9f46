"""Tests for request batches: statuses, name conflicts, queue order and recovery."""

from datetime import timedelta

import numpy as np
import pytest

from eigentide import Store
from eigentide.operators.admission import resolve_claims
from eigentide.plans import reduction
from eigentide.sources.tables import CATALOG, METADATA, STORED_TABLES
from tests import brute_force
from tests.support import NOON, assert_same_rows, collect_rows


def _values(df, column):
    return [row[column] for row in collect_rows(df.select(column))]


def test_jobs_sharing_a_store_return_independent_results(spark, awkward_dir, tmp_path):
    data = brute_force.Tables(awkward_dir)
    for job in (
        "reduce_znormalised",
        "publish_variance_tables",
        "publish_output_series",
        "reduce_znormalised",
    ):
        compute_expected, key = brute_force.EXPECTED[job]
        assert_same_rows(
            collect_rows(getattr(reduction, job)(spark, awkward_dir, str(tmp_path))),
            list(compute_expected(data)),
            key,
        )
    table_names = _values(
        Store(spark, awkward_dir, str(tmp_path)).read_changes(STORED_TABLES),
        "table_name",
    )
    assert sorted(table_names) == sorted(
        request["table_name"] for request, *_ in data.served(table=True)
    )


def test_request_queue_matches_sequential_processing(spark, data_dir, tmp_path):
    data = brute_force.load_tables(data_dir)
    viable_ids = {request["request_id"] for request, *_ in data.served(chunk=True)}
    well_formed = [
        r
        for r in data.fitting()
        if brute_force.valid_table(r) and None not in data.lists[r["list_id"]]
    ]
    steps = brute_force.process_sequentially(data, well_formed, viable_ids.__contains__)
    status_map = {
        "admitted": "ok",
        "table_taken": "table_exists",
        "name_taken": "name_taken",
    }
    expected = {
        step["request_id"]: (status_map[step["status"]], step["blocked_by"])
        for step in steps
    }

    report = {
        row["request_id"]: row
        for row in collect_rows(
            reduction.run_request_queue(spark, data_dir, str(tmp_path))
        )
    }
    assert len(report) == len(data.requests)
    for request_id, row in report.items():
        if row["status"] in status_map.values() or expected.get(request_id, [None])[
            0
        ] in ("ok", "table_exists"):
            assert (row["status"], row["blocked_by"]) == expected[request_id]

    store = Store(spark, data_dir, str(tmp_path))
    successful_requests = [
        request
        for request in data.requests
        if report[request["request_id"]]["status"] == "ok"
    ]
    output_names = [
        name
        for request in successful_requests
        for name in brute_force.output_names(request)
    ]
    assert sorted(_values(store.read(CATALOG), "func_id")) == sorted(
        [*data.names.values(), *output_names]
    )
    assert sum(row["n_series"] for row in report.values()) == len(output_names)


def test_resolve_claims_handles_conflict_chains_and_hot_keys(spark, as_if_huge):
    rng = np.random.default_rng(3)
    name_lists = [[f"link{i}", f"link{i + 1}"] for i in range(15)] + [
        ["popular", f"own{i}"] for i in range(200)
    ]
    name_lists += [
        [f"any{name}" for name in rng.choice(25, 3, replace=False)] for _ in range(40)
    ]
    expected = {}
    for request_id, names in enumerate(name_lists):
        if expected.keys().isdisjoint(names):
            expected.update(dict.fromkeys(names, request_id))

    claims = [
        ((NOON + timedelta(seconds=i // 4), i), name)
        for i, names in enumerate(name_lists)
        for name in names
    ]
    df = spark.createDataFrame(
        claims,
        "turn struct<submitted_at: timestamp_ntz, request_id: bigint>, claim string",
    )
    assert {
        row["claim"]: row["holder"]["request_id"]
        for row in collect_rows(resolve_claims(df))
    } == expected
