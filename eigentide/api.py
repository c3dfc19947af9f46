"""Public API for running PCA on a single list of series or a single table of feature vectors."""

import re
from dataclasses import replace
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eigentide.errors import BadArgumentType, BadArgumentValue, NameTaken
from eigentide.functions.names import (
    DEFAULT_CHUNK_POINTS,
    DEFAULT_PATTERN,
    TABLE_NAME_PATTERN,
)
from eigentide.operators.outputs import OUTPUT_SERIES, as_stored_tables
from eigentide.operators.reduction import Options, compute, publish, screen
from eigentide.operators.requests import ALL_CHECKS, ValidationCheck
from eigentide.operators.variance import document_rows
from eigentide.operators.vectors import fit_vectors, usable_vectors
from eigentide.settings import BLOCK_CELLS
from eigentide.sources.store import Store
from eigentide.sources.tables import (
    LISTS,
    METADATA,
    POINTS,
    REQUESTS,
    STORED_TABLES,
    Table,
)

_ERROR_TYPES = {
    "TypeError": BadArgumentType,
    "ValueError": BadArgumentValue,
    "NameError": NameTaken,
}
_MAX_INT32 = 2**31 - 1

# A null pattern means the default in a stored request, but is an error in an API call. Check it before the names.
_PATTERN_CHECK = ValidationCheck(
    "pattern_missing", "TypeError", "fid_pattern IS NULL", "'fid_pattern must be text'"
)
_CALL_CHECKS = (*ALL_CHECKS[:-1], _PATTERN_CHECK, ALL_CHECKS[-1])


class ReductionResult(NamedTuple):
    """Output series in component order, as dicts with ``tsuid`` and ``func_id``, and the variance table name."""

    series: list[dict[str, str]]
    table_name: str


def reduce_series(
    store: Store,
    ts_list: list[dict],
    n_components: int,
    table_name: str,
    fid_pattern: str = DEFAULT_PATTERN,
    nb_points_by_chunk: int = DEFAULT_CHUNK_POINTS,
    *,
    centre: bool = False,
    standardise: bool = False,
) -> ReductionResult:
    """Reduce aligned series to ``n_components`` new series, and store these with a table of explained variance.

    ``ts_list`` holds one dict with a ``tsuid`` per series, so the result of one call can feed the next. The
    outputs are named by ``fid_pattern``, with ``{pc_id}`` counting from 1. ``nb_points_by_chunk`` limits how
    many timestamps are handled in one piece. With ``centre`` the column means are subtracted before
    projecting; with ``standardise`` the series are z-normalised first.

    A call that fails a check raises a ``Refusal``, which is also a TypeError, ValueError or NameError, and
    writes nothing. Calls are on record under negative request ids, apart from the stored requests.
    """
    tsuids = [_get_tsuid(entry) for entry in ts_list] if type(ts_list) is list else []
    lists_df = _create_single_row_df(
        store, LISTS, list_id=0, entries=[{"tsuid": tsuid} for tsuid in tsuids]
    )
    request_id = -(store.version + 1)
    request_df = _create_single_row_df(
        store,
        REQUESTS,
        request_id=request_id,
        list_id=0 if type(ts_list) is list else None,
        n_components=_clamped_int_or_none(n_components),
        table_name=_str_or_none(table_name),
        fid_pattern=_str_or_none(fid_pattern),
        nb_points_by_chunk=_clamped_int_or_none(nb_points_by_chunk) or 0,
    )
    is_requested = F.col("tsuid").isin(sorted(set(tsuids) - {None}))

    options = Options(
        _CALL_CHECKS, centre, standardise, independent=False, label="call"
    )
    validated_df = screen(
        store, request_df, lists_df, store.read(METADATA).where(is_requested), options
    )
    date_range = _get_date_range_or_raise(validated_df)
    points_df = store.read(POINTS).where(
        is_requested & F.col("ts").between(date_range.start_ts, date_range.end_ts)
    )
    block_cells = min(BLOCK_CELLS.get(store.spark), nb_points_by_chunk * len(tsuids))
    reduction = compute(
        validated_df, lists_df, points_df, replace(options, block_cells=block_cells)
    )
    _get_date_range_or_raise(reduction.requests)

    publish(store, reduction)
    outputs_df = (
        store.read(OUTPUT_SERIES)
        .where(F.col("request_id") == request_id)
        .orderBy("pc_id")
    )
    return ReductionResult(
        [
            row.asDict()
            for row in outputs_df.select("tsuid", "func_id").take(n_components)
        ],
        table_name,
    )


def store_vector_variance(
    store: Store,
    vectors: DataFrame,
    column: str,
    table_name: str,
    n_components: int | None = None,
) -> DataFrame:
    """Fit PCA on an array ``column`` of feature vectors, store the variance table, and return its stored rows.

    Only finite vectors of the most common length are used. ``n_components`` defaults to the smaller of the vector
    count and the vector length. Raises a ``Refusal`` before fitting or writing if the component count is invalid,
    the table name is malformed or already exists, or the vectors are too long or have zero variance.
    """
    if type(table_name) is not str:
        raise BadArgumentType("table_missing", "table_name must be given as text")
    if not re.fullmatch(TABLE_NAME_PATTERN, table_name):
        raise BadArgumentValue(
            "table_malformed",
            f'table name "{table_name}" does not match {TABLE_NAME_PATTERN}',
        )
    is_target_table = F.col("table_name") == table_name
    if not store.read(STORED_TABLES).where(is_target_table).isEmpty():
        raise BadArgumentValue("table_exists", f"table {table_name} exists already")
    if n_components is not None and type(n_components) is not int:
        raise BadArgumentType(
            "count_missing", "n_components must be an integer or None"
        )
    valid_vectors = usable_vectors(vectors, column)
    max_components = min(valid_vectors.n_rows, valid_vectors.length)
    if n_components is not None and not 1 <= n_components <= max_components:
        raise BadArgumentValue(
            "count_low" if n_components < 1 else "count_high",
            f"n_components must be 1 to {max_components}",
        )

    variance_ratios = fit_vectors(
        valid_vectors.rows, column, n_components or max_components
    ).shares
    variance_df = _create_single_row_df(
        store, STORED_TABLES, table_name=table_name
    ).withColumn("shares", F.lit(variance_ratios))
    with store.transaction() as txn:
        txn.merge(STORED_TABLES, as_stored_tables(variance_df))
    return document_rows(store.read(STORED_TABLES).where(is_target_table))


def _get_date_range_or_raise(request_df: DataFrame) -> Row:
    """Return the date range of the request's series list, or raise a ``Refusal`` if it failed validation."""
    validation = request_df.select(
        "status", "error_class", "cause", "start_ts", "end_ts"
    ).first()
    if validation.status != "ok":
        raise _ERROR_TYPES[validation.error_class](validation.status, validation.cause)
    return validation


def _create_single_row_df(store: Store, table: Table, **values) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    return store.spark.createDataFrame(pa.Table.from_pylist([values], schema))


def _str_or_none(value: object) -> str | None:
    return value if type(value) is str else None


def _clamped_int_or_none(value: object) -> int | None:
    return max(-_MAX_INT32, min(value, _MAX_INT32)) if type(value) is int else None


def _get_tsuid(entry: object) -> str | None:
    return _str_or_none(entry.get("tsuid")) if isinstance(entry, dict) else None
