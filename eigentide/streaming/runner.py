"""Run a streaming job on a folder of Parquet files, or replay a stored table through a landing folder."""

import uuid
from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eigentide.settings import BATCH_BYTES
from eigentide.sources import files
from eigentide.sources.store import PARQUET_OPTIONS, Snapshot, Store, Transaction
from eigentide.sources.tables import POINTS, Table

_DELIVERY_PREFIX = "until_"


class StreamJob(ABC):
    """Base class for jobs that incrementally update a store's tables from a stream of ``source`` rows."""

    source: Table = POINTS
    arrival_order: str = "write_id"

    @property
    def name(self) -> str:
        """The job's identifier, used to track progress separately for jobs that share a store."""
        return type(self).__name__

    def prepare(self, store: Store) -> None:
        """Load or persist state shared by all batches. Called before the stream starts or resumes."""

    @abstractmethod
    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self, store: Snapshot) -> DataFrame:
        """Return the job's output as of the last committed batch."""


def start_stream(
    job: StreamJob,
    store: Store,
    input_path: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start ``job`` on the files in ``input_path``, resuming from its checkpoint if one exists.

    ``every`` is a trigger interval, such as "30 seconds". Without it, the query processes available data and stops.
    A batch's writes and id are committed in one transaction, so a batch that Spark retries is applied exactly once.
    """
    job.prepare(store)
    return _start_query(job, store, input_path, every, files_per_batch)


def _start_query(
    job: StreamJob,
    store: Store,
    input_path: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    last_batch_key = f"{job.name}/batch_id"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.marks.get(last_batch_key, -1):
            with store.transaction() as txn:
                job.apply(txn, batch_df)
                txn.marks[last_batch_key] = batch_id

    reader = store.spark.readStream.schema(job.source.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES.get(store.spark))
    writer = reader.parquet(input_path).writeStream.foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{store.target}/streams/{job.name}/checkpoint"
    ).start()


def replay(job: StreamJob, store: Store, n_chunks: int = 3) -> DataFrame:
    """Backfill a store by streaming the job's source table, and return the result.

    Regardless of its file layout, the table is copied to a landing folder in equal ranges of ``arrival_order``,
    and the stream stops and resumes after each chunk. Chunks are published atomically and named after their last id,
    so a rerun finishes processing those that have landed and adds only rows with higher ids.
    """
    spark = store.spark
    order_col = F.col(job.arrival_order)
    job_dir = f"{store.target}/streams/{job.name}"
    source_df = store.read(job.source)
    landed_ids = [
        int(name.removeprefix(_DELIVERY_PREFIX))
        for name in files.list_folder(spark, f"{job_dir}/landing")
    ]

    def process_available() -> None:
        _start_query(job, store, f"{job_dir}/landing/*").awaitTermination()

    job.prepare(store)
    if landed_ids:
        process_available()
        source_df = source_df.where(order_col > max(landed_ids))
    min_id, max_id, n_rows = source_df.select(
        F.min(order_col), F.max(order_col), F.count("*")
    ).first()
    boundary_indices = range(n_chunks + 1 if n_rows else 0)
    rows_per_file = min(
        max(50_000, n_rows // (n_chunks * spark.sparkContext.defaultParallelism)),
        10_000_000,
    )
    for low, high in pairwise(
        sorted(
            {min_id + (max_id + 1 - min_id) * i // n_chunks for i in boundary_indices}
        )
    ):
        staging_path = f"{job_dir}/drafts/{uuid.uuid4().hex}"
        writer = source_df.where(order_col.between(low, high - 1)).write.options(
            **PARQUET_OPTIONS
        )
        writer.option("maxRecordsPerFile", rows_per_file).parquet(staging_path)
        files.rename(
            spark, staging_path, f"{job_dir}/landing/{_DELIVERY_PREFIX}{high - 1}"
        )
        process_available()
    return job.result(store)
