"""Shared test helpers for writing input tables, running DuckDB queries and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from eigentide import settings
from eigentide.sources import tables

NOON = datetime(2024, 3, 1, 12)
TOLERANCE = 1e-6

# Wildcard for expected values that are not uniquely determined, such as a score on one of two tied components.
ANY = object()

# Low thresholds that force small test datasets through the code paths for large data.
LOW_LIMIT_CONF = {
    settings.BROADCAST_BYTES.key: -1,
    settings.BLOCK_CELLS.key: 400,
    settings.MERGE_FAN_IN.key: 8,
    settings.BUCKET_MILLIS.key: 7_000,
    settings.SEQUENTIAL_REQUESTS.key: 3,
    settings.STATE_PERIOD_DAYS.key: 4,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    tables.LISTS.columns["entries"]: pa.list_(
        pa.struct({"tsuid": pa.string(), "func_id": pa.string()})
    ),
    tables.UPLOADS.columns["points"]: pa.list_(
        pa.struct({"ts": pa.int64(), "val": pa.float64()})
    ),
}


def create_arrow_table(table, rows):
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def write_table(data_dir, table, rows, n_files=1):
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir()
    for file_index in range(n_files):
        pq.write_table(
            create_arrow_table(table, rows[file_index::n_files]),
            table_dir / f"{file_index}.parquet",
        )


def create_df(spark, table, rows):
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def collect_rows(df):
    return df.toArrow().to_pylist()


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


@contextmanager
def configured(spark, options):
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plans of the queries executed in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(0, status_store.executionsCount() - 100), 100
        )
        return [executions.apply(index) for index in range(executions.size())]

    last_execution_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_execution_id
    ]


def matches(actual, expected):
    if expected is ANY:
        return True
    if isinstance(expected, list):
        return (
            isinstance(actual, list)
            and len(actual) == len(expected)
            and all(map(matches, actual, expected))
        )
    if isinstance(expected, float) and actual is not None:
        return math.isclose(actual, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return actual == expected


def assert_same_rows(actual, expected, key_columns):
    """Assert that two lists of row dicts match by key. Keys must be unique; floats are compared within TOLERANCE."""
    actual_by_key = {
        tuple(row[column] for column in key_columns): row for row in actual
    }
    expected_by_key = {
        tuple(row[column] for column in key_columns): row for row in expected
    }
    assert len(actual_by_key) == len(actual), "the key is not unique"
    assert (
        not actual_by_key.keys() - expected_by_key.keys()
    ), f"unexpected: {list(actual_by_key.keys() - expected_by_key.keys())[:5]}"
    assert (
        not expected_by_key.keys() - actual_by_key.keys()
    ), f"missing: {list(expected_by_key.keys() - actual_by_key.keys())[:5]}"
    for key, row in expected_by_key.items():
        assert list(actual_by_key[key]) == list(row), "the columns differ"
        assert matches(
            list(actual_by_key[key].values()), list(row.values())
        ), f"{actual_by_key[key]} != {row}"
