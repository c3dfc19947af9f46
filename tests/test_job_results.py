"""Compare every job that has an exact result with its SQL equivalent or a brute-force reference."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pyarrow as pa
import pytest

from eigentide.__main__ import get_jobs
from eigentide.plans import get_equivalent_sql
from eigentide.sources import tables
from tests import awkward_store
from tests.brute_force import EXPECTED, load_tables
from tests.support import (
    LOW_LIMIT_CONF,
    assert_same_rows,
    configured,
    run_sql,
    write_table,
)

SQL_JOBS = sorted(
    file.name.removesuffix(".sql")
    for file in (resources.files("eigentide.plans") / "sql").iterdir()
)

EDGE_CASE_CONF = {**LOW_LIMIT_CONF, "spark.sql.session.timeZone": "Pacific/Auckland"}


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    extreme_dir = tmp_path_factory.mktemp("extreme")
    awkward_store.build_store(extreme_dir, extremes=True)
    for table in vars(tables).values():
        if isinstance(table, tables.Table):
            write_table(empty_dir, table, [])
    return {
        "sample": sample_dir,
        "awkward": awkward_dir,
        "empty": str(empty_dir),
        "extreme": str(extreme_dir),
    }


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected tests' jobs concurrently, since query planning dominates runtime on small inputs."""

    def run_job(job, data):
        session = spark.newSession()
        with configured(session, EDGE_CASE_CONF if data == "awkward" else {}):
            return get_jobs()[job](session, folders[data]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {(case["job"], case["data"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


def _get_column_types(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


@pytest.mark.parametrize("job", SQL_JOBS)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_job_matches_equivalent_sql(runs, folders, job, data):
    actual = runs[job, data].result()
    expected = run_sql(folders[data], get_equivalent_sql(job))
    assert expected.num_rows
    assert _get_column_types(actual) == _get_column_types(expected)
    keys = [
        field.name
        for field in expected.schema
        if field.type != pa.float64() and not pa.types.is_list(field.type)
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist(), keys)


@pytest.mark.parametrize("job", EXPECTED)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_job_matches_brute_force(runs, folders, job, data):
    compute_expected, keys = EXPECTED[job]
    expected = list(compute_expected(load_tables(folders[data])))
    assert expected
    assert_same_rows(runs[job, data].result().to_pylist(), expected, keys)


@pytest.mark.parametrize("job", get_jobs())
@pytest.mark.parametrize("data", ["empty"])
def test_job_returns_no_rows_for_empty_input(runs, job, data):
    assert not runs[job, data].result().num_rows


@pytest.mark.parametrize("job", get_jobs())
@pytest.mark.parametrize("data", ["extreme"])
def test_job_tolerates_corrupt_series(runs, job, data):
    assert runs[job, data].result().num_rows
