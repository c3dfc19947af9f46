"""Materialise intermediate results in the cluster's shared directory so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or checkpoint_dir
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="eigentide-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{_get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory and return the checkpointed DataFrame."""
    _get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialise ``frame`` as Parquet and read it back. Every iterative computation must include this step.

    Unlike a Parquet table, which is planned from its actual size, ``checkpoint`` retains the planner's size
    estimate. Joins multiply estimates, so in a loop their digit count grows exponentially until planning hangs.
    """
    path = new_scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
