"""Jobs that profile, clean and assemble series before dimensionality reduction."""

from pyspark.sql import DataFrame, SparkSession

from eigentide.operators import loading, regridding, series
from eigentide.operators.points import get_current_points, get_current_points_sql
from eigentide.sources.store import Store
from eigentide.sources.tables import CATALOG, LISTS, METADATA, POINTS, REQUESTS


def profile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and invalid value counts, to identify series that are constant or need scaling.

    Returns one row per series in the write log. Statistics cover its finite current values; std_val is the
    population standard deviation.
    """
    return series.compute_series_stats(Store(spark, data_dir).read(POINTS))


def approximate_series_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' median and quartiles, for scaling that is robust to outliers.

    Returns one row per non-empty series. Each estimate is an observed value, with a rank error of at most 1%.
    """
    return series.estimate_quartiles(
        get_current_points(Store(spark, data_dir).read(POINTS))
    )


def znormalise_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every series to mean 0 and standard deviation 1.

    Returns one row per point: tsuid, ts, z. Uses the population standard deviation; a constant series gets z = 0.
    """
    return series.znormalise(get_current_points(Store(spark, data_dir).read(POINTS)))


def infer_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered series' declared sampling period, falling back to one inferred from its points.

    Steps are the intervals between consecutive points. origin is declared, calculated (the most frequent step, with
    ties going to the smallest) or unknown.
    """
    store = Store(spark, data_dir)
    return series.infer_periods(
        get_current_points(store.read(POINTS)),
        store.read(CATALOG),
        store.read(METADATA),
    )


def find_series_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in series that declare a period.

    Returns one row per gap longer than 1.5 periods, with the points on either side and n_missing between them.
    """
    store = Store(spark, data_dir)
    return series.holes(
        get_current_points_sql(store.read(POINTS)), store.read(METADATA)
    )


def fill_short_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps by linear interpolation so that a reduction drops fewer timestamps.

    Gaps of up to six declared periods are filled. Returns one row per original or interpolated point: tsuid, ts,
    val, and whether it was interpolated.
    """
    store = Store(spark, data_dir)
    return series.interpolate_gaps(
        get_current_points(store.read(POINTS)), store.read(METADATA)
    )


def scan_list_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of each list's series within the date range of its first series.

    Both bounds are inclusive, and the list need not be aligned. The result has one row per entry and point.
    """
    store = Store(spark, data_dir)
    return loading.scan_range(
        store.read(POINTS), store.read(LISTS), store.read(METADATA)
    )


def plan_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request's time range into chunks of the requested size and count the points in each.

    Returns one row per request and non-empty chunk, for aligned lists only: the range from_ts to to_ts,
    n_timestamps, and nb_points across all entries.
    """
    store = Store(spark, data_dir)
    return loading.chunk_plan(
        store.read(POINTS),
        store.read(REQUESTS),
        store.read(LISTS),
        store.read(METADATA),
    )


def assemble_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the series of each aligned list into one feature vector per timestamp.

    Only includes timestamps within the declared date range at which every entry has a value.
    """
    store = Store(spark, data_dir)
    return loading.load_aligned_rows(
        store.read(POINTS), store.read(LISTS), store.read(METADATA)
    )


def resample_to_common_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim each list's series to their common time range and downsample them to their coarsest period.

    Returns one row per entry and non-empty bucket: the bucket start ts, the mean val and the point count.
    """
    store = Store(spark, data_dir)
    grids = regridding.compute_common_grids(
        store.read(LISTS).where("size(entries) >= 2"), store.read(METADATA)
    )
    return regridding.resample(store.read(POINTS), grids).drop("width")


def align_to_first_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors at the timestamps of each list's first series, forward-filling the other series.

    The fill has no age limit and never uses future values; max_age_ms is the age of the oldest value in the row.
    """
    store = Store(spark, data_dir)
    return regridding.align_with_forward_fill(store.read(POINTS), store.read(LISTS))


def stack_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors by aligning points on row number instead of timestamp, for loggers with clock offsets.

    Only includes lists whose series have equal length. ts is the first series' timestamp, and spread_ms is the
    time span of the aligned points.
    """
    store = Store(spark, data_dir)
    return regridding.align_by_row_number(store.read(POINTS), store.read(LISTS))
