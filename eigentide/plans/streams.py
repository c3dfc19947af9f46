"""Jobs that backfill a live table by replaying stored writes through its stream, and return its final state.

To keep a table up to date as new files arrive, pass the same job to ``streaming.runner.start_stream``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eigentide.sources.store import Store
from eigentide.streaming.adaptive import AdaptiveScores
from eigentide.streaming.alignment import AlignmentStatus
from eigentide.streaming.models import ExplainedVariance, FixedScores
from eigentide.streaming.points import PointStore, SeriesExtents
from eigentide.streaming.rows import FeatureRows, HourlyCompleteness
from eigentide.streaming.runner import replay


def stream_point_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain the latest write for each point, handling late, duplicate and out-of-order writes.

    Returns one row per series and timestamp ever written; val is null if the latest write has no finite value.
    """
    return replay(PointStore(), Store(spark, data_dir, store_dir))


def stream_series_metadata(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain each series' start, end and point count as points are updated and deleted.

    Returns one row per series seen, with the highest write id so far as last_write_id.
    """
    return replay(SeriesExtents(), Store(spark, data_dir, store_dir))


def stream_feature_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assemble feature vectors from series that arrive separately, tracking each vector's missing value count.

    Returns one row per list and timestamp with at least one value. features holds null for each missing entry;
    n_missing = 0 means the row is complete.
    """
    return replay(FeatureRows(), Store(spark, data_dir, store_dir))


def stream_hourly_completeness(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track hourly completeness: whether the series of each list arrive together and without gaps.

    Returns one row per list and non-empty UTC hour: n_timestamps, how many are complete, and the entries with no data.
    """
    return replay(HourlyCompleteness(), Store(spark, data_dir, store_dir))


def stream_component_scores(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Score each timestamp on saved components once it is complete, and rescore it when its values change.

    Two components per list are first fitted on the whole log and saved. Returns one row of uncentred scores per
    list and timestamp.
    """
    return replay(FixedScores(), Store(spark, data_dir, store_dir))


def stream_adaptive_scores(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Score rows on components that adapt to recent data while keeping their order and signs stable.

    Returns one row per list and complete timestamp, with centred scores from that day's model and its model_version.
    """
    return replay(AdaptiveScores(), Store(spark, data_dir, store_dir))


def stream_explained_variance(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain the explained variance of each list's leading components, refreshing the lists changed by each batch.

    Returns up to three rows per list, which always match a full refit on all writes so far.
    """
    return replay(ExplainedVariance(), Store(spark, data_dir, store_dir))


def stream_alignment_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track each list's alignment status as metadata changes arrive.

    Returns one row per list: was_aligned based only on the stored metadata, and is_aligned after all changes.
    """
    return replay(AlignmentStatus(), Store(spark, data_dir, store_dir))


def refit_after_new_writes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    delivered_at: str = "2024-07-01",
) -> DataFrame:
    """Compute explained variance from writes before a UTC cutoff, then update it incrementally with later writes.

    Each stage reads the saved state and the unprocessed writes, and recomputes only the affected days and lists.
    For the next delivery, pass the same store_dir and that delivery's time. Returns up to three rows per list for
    each stage (first and updated).
    """
    store = Store(spark, data_dir, store_dir and f"{store_dir}/refit")
    job = ExplainedVariance()
    states = {
        "first": job.catch_up(store, datetime.fromisoformat(delivered_at)),
        "updated": job.catch_up(store),
    }
    first, updated = (
        job.result(state).selectExpr(f"'{stage}' AS stage", "*")
        for stage, state in states.items()
    )
    return first.union(updated).drop("cumulative_explained_variance")
