"""Jobs that reduce series to principal components and store the results.

Jobs may share a ``store_dir``. Each resumes and reports only its own work, and cannot reuse names that other jobs
have published.
"""

import contextlib
import itertools
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigentide.api import reduce_series, store_vector_variance
from eigentide.errors import Refusal
from eigentide.functions.expressions import exprs
from eigentide.functions.names import DEFAULT_CHUNK_POINTS
from eigentide.operators import housekeeping, projection, regridding
from eigentide.operators.estimators import Components
from eigentide.operators.events import build_daily_event_blocks
from eigentide.operators.extension import extend_series
from eigentide.operators.joins import union_by_name
from eigentide.operators.metadata import apply_changes
from eigentide.operators.outputs import (
    OUTCOMES,
    OUTPUT_SERIES,
    PUBLISHED_MODELS,
    VARIANCE_TABLES,
    component_points,
    of_runs,
    points_of_runs,
    stored_points,
)
from eigentide.operators.reduction import (
    QUEUE,
    Options,
    compute_all,
    run_queue,
    run_requests,
)
from eigentide.operators.requests import COUNT_CHECKS, SERIES_CHECKS, TABLE_CHECKS
from eigentide.operators.variance import document_rows, variance_documents
from eigentide.operators.vectors import reduce_vectors
from eigentide.sources.documents import read_documents, write_documents
from eigentide.sources.scratch import new_scratch_path
from eigentide.sources.store import Store
from eigentide.sources.tables import (
    DELETIONS,
    EMBEDDINGS,
    EVENTS,
    LISTS,
    METADATA,
    METADATA_CHANGES,
    POINTS,
    REQUESTS,
    STORED_TABLES,
    TABLE_DELETIONS,
    Table,
)

LOG = logging.getLogger(__name__)

_EXPLAINED_VARIANCE_EXPR = "least(1D, aggregate(shares, 0D, (sum, share) -> sum + share)) AS explained_variance"


def reduce_series_list(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    list_name: str = "plant_wide",
    n_components: int = 5,
    table_name: str = "variance_plant",
    fid_pattern: str = "plant",
    nb_points_by_chunk: int = DEFAULT_CHUNK_POINTS,
) -> DataFrame:
    """Reduce one saved list with ``reduce_series`` and return its stored component points.

    Returns one row per component and timestamp: pc_id, func_id, ts, uncentred val. If the request is rejected,
    logs a warning and returns an empty DataFrame.
    """
    store = Store(spark, data_dir, store_dir)
    list_row = (
        store.read(LISTS)
        .where(F.col("list_name") == list_name)
        .orderBy("list_id")
        .select("entries.tsuid")
        .first()
    )
    ts_list = list_row and [{"tsuid": tsuid} for tsuid in list_row.tsuid]
    try:
        reduce_series(
            store, ts_list, n_components, table_name, fid_pattern, nb_points_by_chunk
        )
        request_filter = f"request_id = {-store.version}"
    except Refusal as exc:
        LOG.warning("List %s was not reduced: %s", list_name, exc)
        request_filter = "false"
    return stored_points(store, store.read(OUTPUT_SERIES).where(request_filter)).drop(
        "request_id", "appended"
    )


def reduce_all_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process each request independently and return the stored, uncentred component points.

    A rejected request does not block the others; its cause is recorded in request_outcomes. Returns one row per
    successful request, component and timestamp: request_id, pc_id, func_id, ts, val.
    """
    return _publish_and_read_points(Store(spark, data_dir, store_dir), Options())


def reduce_centred(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process every request on mean-centred columns, so that each component series has zero mean.

    Validation, writes and output columns are the same as in ``reduce_all_requests``.
    """
    return _publish_and_read_points(
        Store(spark, data_dir, store_dir), Options(centre=True)
    )


def reduce_znormalised(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reduce z-normalised series, so that none dominates due to its scale. Outputs are unnamed and keyed by request.

    Only the component count and alignment are validated. Columns are scaled over the complete rows, and constant
    columns become 0. Returns one row per request, component and timestamp: request_id, pc_id, ts, val.
    """
    options = Options(COUNT_CHECKS, standardise=True)
    return _publish_and_read_points(Store(spark, data_dir, store_dir), options).drop(
        "func_id"
    )


def _publish_and_read_points(store: Store, options: Options) -> DataFrame:
    run_requests(store, options)
    return component_points(store, options.run)


def extend_published_series(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish as in ``reduce_all_requests``, then extend each series with the rows after its declared end date.

    The later rows are projected with the stored model, without refitting it. Returns one row per request, component
    and timestamp in the final store; appended flags the later rows.
    """
    options = Options()
    initial_store = Store(spark, data_dir, store_dir)
    run_requests(initial_store, options)
    store = Store(spark, data_dir, initial_store.target)
    extend_series(
        store, store.read(PUBLISHED_MODELS).where(F.col("run") == options.run)
    )
    return points_of_runs(store, options.run)


def publish_variance_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store only each request's table of explained and cumulative variance, and return the stored tables.

    Output names and chunk size are not validated. Ratios are relative to the total variance of all series, so they
    sum to at most 1 over the retained components. Returns one row per request and component.
    """
    store = Store(spark, data_dir, store_dir)
    options = Options(TABLE_CHECKS, store_series=False)
    run_requests(store, options)
    return of_runs(store, VARIANCE_TABLES, options.run)


def publish_variance_documents(
    spark: SparkSession, data_dir: str, *, json_dir: str | None = None
) -> DataFrame:
    """Export each request's variance table as a nested JSON document, and return the files' contents.

    Returns one row per request: the document's title, table_name and description, its col_headers and row_headers,
    and cells with the explained and cumulative variance ratios of each component.
    """
    store = Store(spark, data_dir)
    reduction = compute_all(
        store, store.read(REQUESTS), Options(TABLE_CHECKS, store_series=False)
    )
    json_dir = json_dir or new_scratch_path(spark, "documents")
    write_documents(variance_documents(reduction.served), json_dir)
    return read_documents(spark, json_dir).selectExpr(
        "request_id",
        "table_desc.title",
        "table_desc.name AS table_name",
        "table_desc.desc AS description",
        "headers.col.data AS col_headers",
        "headers.row.data AS row_headers",
        "content.cells",
    )


def publish_output_series(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store and register only each request's component series, and return their metadata.

    Table name and chunk size are not validated. Each series gets a new tsuid and four metadata items: its list's
    start date, end date and period, and its stored point count. It inherits nothing else from its inputs. Existing
    and new metadata are compacted into one directory, which later jobs can use in place of the original table.
    """
    store = Store(spark, data_dir, store_dir)
    options = Options(SERIES_CHECKS, store_variance=False)
    run_requests(store, options)
    if len(store.folders(METADATA)) > 1:
        with store.transaction() as txn:
            txn.replace(METADATA, txn.read(METADATA))
    output_metadata = of_runs(store, OUTPUT_SERIES, options.run).join(
        store.read(METADATA), "tsuid"
    )
    return output_metadata.select("request_id", "func_id", *METADATA.columns)


def reduce_with_restart(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Simulate a failure after a batch's second half writes its points, then resume and summarise the result.

    Only the component count and alignment are validated. Returns one row per request and component, with the count,
    time range and value range of the final stored points, which match those of an uninterrupted run.
    """

    class SimulatedFailure(Exception):
        pass

    write_counter = itertools.count(1)

    def fail_on_second_points_write(table: Table) -> None:
        if table is POINTS and next(write_counter) == 2:
            raise SimulatedFailure

    options = Options(COUNT_CHECKS)
    interrupted_store = Store(
        spark, data_dir, store_dir, after_write=fail_on_second_points_write
    )
    with contextlib.suppress(SimulatedFailure):
        run_requests(interrupted_store, options, waves=2)
    resumed_store = Store(spark, data_dir, interrupted_store.target)
    run_requests(resumed_store, options)
    finished_version = resumed_store.version
    run_requests(resumed_store, options)
    if resumed_store.version != finished_version:
        raise RuntimeError("a restart of a finished batch changed the store")
    agg_exprs = exprs(
        "count(*) AS nb_points",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
        "min(val) AS min_val",
        "max(val) AS max_val",
    )
    return (
        component_points(resumed_store, options.run)
        .groupBy("request_id", "pc_id")
        .agg(*agg_exprs)
    )


def run_request_queue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process requests in submission order against a shared store, and report each outcome.

    Returns one row per request. status is ok or the first failed check, with its error_class and cause; blocked_by
    is the earlier request that claimed a conflicting name; n_series and explained_variance describe the output of
    a successful request.
    """
    store = Store(spark, data_dir, store_dir)
    run_queue(store, store.read(REQUESTS))
    models = of_runs(store, PUBLISHED_MODELS, QUEUE.run)
    results = models.selectExpr(
        "request_id", "size(shares) AS n_series", _EXPLAINED_VARIANCE_EXPR
    )
    requests = store.read(REQUESTS).select(
        "request_id", "submitted_at", "list_id", "table_name"
    )
    outcomes = requests.join(of_runs(store, OUTCOMES, QUEUE.run), "request_id")
    return outcomes.join(results, "request_id", "left").fillna(0, "n_series")


def retry_refused_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the queue, apply the pending metadata changes, deletions and table drops, and retry rejected requests.

    Returns one row per request. first_status and status refer to its first and last attempts, as in
    ``run_request_queue``. nb_points is its final stored point count, and has_table indicates whether the table
    it wrote still exists.
    """
    store = Store(spark, data_dir, store_dir)
    retry_options = replace(QUEUE, label="retry")
    run_queue(store, store.read(REQUESTS))
    # The retry may reuse freed names, so repeating the drops after it has run would delete its tables.
    if of_runs(store, OUTCOMES, retry_options.run).isEmpty():
        apply_changes(store, store.read(METADATA_CHANGES))
        housekeeping.delete(store, store.read(DELETIONS))
        housekeeping.drop_tables(store, store.read(TABLE_DELETIONS))
    first_outcomes = of_runs(store, OUTCOMES, QUEUE.run)
    run_queue(
        store,
        store.read(REQUESTS).join(
            first_outcomes.where("status != 'ok'"), "request_id", "left_semi"
        ),
        retry_options,
    )

    runs = QUEUE.run, retry_options.run
    combined_results = union_by_name(
        first_outcomes.selectExpr("request_id", "status AS first_status"),
        of_runs(store, OUTCOMES, retry_options.run).select("request_id", "status"),
        of_runs(store, PUBLISHED_MODELS, *runs).selectExpr(
            "request_id", _EXPLAINED_VARIANCE_EXPR
        ),
        of_runs(store, STORED_TABLES, *runs).select("request_id", "table_name"),
        points_of_runs(store, *runs).groupBy("request_id").count(),
    )
    return combined_results.groupBy("request_id").agg(
        *exprs(
            "max(first_status) AS first_status",
            "coalesce(max(status), max(first_status)) AS status",
            "max(explained_variance) AS explained_variance",
            "coalesce(sum(count), 0) AS nb_points",
            "count(table_name) > 0 AS has_table",
        )
    )


def publish_vector_variance(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    table_name: str = "variance_vectors",
) -> DataFrame:
    """Store and return the variance table of precomputed feature vectors, using ``store_vector_variance``.

    Returns one row per component; all components are retained. If the request is rejected, logs a warning and
    returns an empty DataFrame.
    """
    store = Store(spark, data_dir, store_dir)
    try:
        return store_vector_variance(
            store, store.read(EMBEDDINGS), "embedding", table_name
        )
    except Refusal as exc:
        LOG.warning("Table %s was not stored: %s", table_name, exc)
        return document_rows(store.read(STORED_TABLES).where("false"))


def reduce_prepared_vectors(
    spark: SparkSession, data_dir: str, *, n_components: int = 8
) -> DataFrame:
    """Project precomputed feature vectors onto their leading components, without any time series processing.

    Only finite vectors of the most frequent length are included. Returns one row per vec_id and pc_id, with the
    uncentred score and the component's explained_variance.
    """
    return reduce_vectors(
        Store(spark, data_dir).read(EMBEDDINGS), "embedding", n_components
    )


def reduce_resampled(
    spark: SparkSession, data_dir: str, *, n_components: int = 2
) -> DataFrame:
    """Resample possibly unaligned lists to a common grid and compute their centred component series.

    Uses the same grid and averaging as ``resample_to_common_grid``, dropping buckets in which any entry has no
    points. Returns one row per list, component and bucket: list_id, pc_id, ts, val.
    """
    store = Store(spark, data_dir)
    lists = store.read(LISTS).where(f"size(entries) > {n_components}")
    blocks = regridding.build_resampled_blocks(
        store.read(POINTS), lists, store.read(METADATA)
    )
    scored_blocks = projection.score_blocks(
        blocks, Components(n_components), centre=True
    )
    return projection.to_long_scores(scored_blocks, "list_id").drop(
        "explained_variance"
    )


def reduce_event_series(
    spark: SparkSession, data_dir: str, *, n_components: int = 2
) -> DataFrame:
    """Aggregate a raw event log into one daily series per event type, and reduce those series.

    Each series holds the mean of the finite values per UTC day. Only days present in every series are used. Returns
    one row per component and day: pc_id, ts_ms, the centred val and the component's explained_variance.
    """
    blocks = build_daily_event_blocks(
        Store(spark, data_dir).read(EVENTS), min_types=n_components + 1
    )
    scored_blocks = projection.score_blocks(
        blocks, Components(n_components), centre=True
    )
    return projection.to_long_scores(scored_blocks).withColumnRenamed("ts", "ts_ms")


def scores_wide(
    spark: SparkSession, data_dir: str, *, n_components: int = 3
) -> DataFrame:
    """Return the uncentred scores of every aligned list, with one row per timestamp and one column per component.

    chunk_index identifies consecutive chunks of 50000 periods, counted from the list's start date.
    """
    store = Store(spark, data_dir)
    return projection.compute_aligned_scores(
        store.read(POINTS), store.read(LISTS), store.read(METADATA), n_components
    )
