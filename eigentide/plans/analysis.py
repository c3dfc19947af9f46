"""PCA analysis jobs for series lists. Most use all complete rows, regardless of the declared metadata."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from eigentide.operators import (
    anomalies,
    approximate,
    models,
    modes,
    projection,
    redundancy,
    robust,
    saved_models,
    staleness,
    supervised,
)
from eigentide.operators.assembly import build_list_blocks
from eigentide.operators.variance import variance_rows
from eigentide.sources.store import Store
from eigentide.sources.tables import CATALOG, LABELS, LISTS, METADATA, POINTS, REQUESTS


def covariance_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each list's covariance and correlation matrices, which indicate how far it can be reduced.

    Returns one row per upper-triangle cell, for lists with at least two rows. Correlation is undefined for a
    constant column.
    """
    store = Store(spark, data_dir)
    return models.covariances(store.read(POINTS), store.read(LISTS))


def fit_component_loadings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit and save a PCA model for each request, and return the saved loadings.

    Returns one row per request, component and entry, with the loading, the component's eigenvalue and the entry's mean.
    """
    store = Store(spark, data_dir, store_dir)
    fitted_models = models.request_models(
        store.read(POINTS), store.read(REQUESTS), store.read(LISTS)
    )
    with store.transaction() as txn:
        txn.replace(models.REQUEST_MODELS, fitted_models)
    return models.loading_rows(store.read(models.REQUEST_MODELS))


def approximate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate loadings for each request, at a cost linear in the number of series.

    Returns one row per request, component and entry. The components are orthonormal and capture over 99% of the
    variance that exact components would; score_variance is the variance of the rows along each component.
    """
    store = Store(spark, data_dir)
    fitted_models = approximate.fit_approximate_models(
        store.read(POINTS), store.read(REQUESTS), store.read(LISTS)
    )
    return (
        models.loading_rows(fitted_models)
        .drop("mean_val")
        .withColumnRenamed("eigenvalue", "score_variance")
    )


def sampled_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each list's explained variance ratios from a sample of its timestamps.

    Returns up to three rows per list, each within 0.05 of the true ratio. n_sampled is at least 1000, or the full
    row count for smaller lists.
    """
    store = Store(spark, data_dir)
    ratios = approximate.estimate_variance_ratios(store.read(POINTS), store.read(LISTS))
    return variance_rows(ratios).selectExpr(
        "list_id", "pc_id", "n_rows AS n_sampled", "explained_variance"
    )


def choose_component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of components each list needs to retain 80%, 90%, 95% or 99% of its variance.

    Returns one row per list, target and scaling (raw or znorm); reducible is true if the list needs fewer
    components than it has series.
    """
    store = Store(spark, data_dir)
    return models.component_counts(store.read(POINTS), store.read(LISTS))


def top_series_per_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three contributing series for each of a list's first two components.

    A series' contribution is its squared loading, on z-normalised columns. Returns one row per list, component and
    rank.
    """
    store = Store(spark, data_dir)
    return models.top_contributors(
        store.read(POINTS), store.read(LISTS), store.read(CATALOG)
    )


def series_retained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each input series' variance the requested reduction retains.

    Returns one row per request and entry, with the reconstruction rms_error and the retained variance ratio,
    which is null for a constant series.
    """
    store = Store(spark, data_dir)
    return models.retained_variance(
        store.read(POINTS), store.read(REQUESTS), store.read(LISTS)
    )


def daily_component_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of each list's first component, to detect stale models.

    Returns one row per list and UTC day with non-zero variance. similarity is the absolute cosine similarity to
    the previous such day's component, where 1 means no drift.
    """
    store = Store(spark, data_dir)
    return models.daily_drift(store.read(POINTS), store.read(LISTS))


def denoise_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each list's series from the components that explain 90% of their variance.

    The fit uses z-normalised columns and always drops at least one component. Returns one row per entry and
    timestamp, with the denoised value in the series' original unit.
    """
    store = Store(spark, data_dir)
    return projection.denoise(store.read(POINTS), store.read(LISTS))


def rank_abnormal_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten timestamps per list at which the sensors deviate most from their usual correlation structure.

    residual is a z-normalised row's squared distance from the plane of the first two components; t_squared
    (Hotelling's T-squared) measures its distance from the centre within that plane.
    """
    store = Store(spark, data_dir)
    return anomalies.abnormal_moments(store.read(POINTS), store.read(LISTS))


def project_with_saved_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Fit two components on the earlier half of each list, save them, and project the later half onto them.

    Returns one row per later timestamp, with the scores pc_1 and pc_2, centred on the training means, and the
    squared residual.
    """
    store = Store(spark, data_dir, store_dir)
    lists = store.read(LISTS).where("size(entries) >= 3")
    fitted_models = saved_models.fit_on_early_rows(
        build_list_blocks(store.read(POINTS), lists), lists, Fraction(1, 2), 2
    )
    with store.transaction() as txn:
        txn.replace(saved_models.SAVED_MODELS, fitted_models)
    return saved_models.project_later_rows(
        store.read(POINTS), store.read(saved_models.SAVED_MODELS), 2
    )


def pooled_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score lists with one model per set of metrics, so that different runs of the same sensors are comparable.

    Lists whose entries declare the same metrics in the same order form a pool, identified by its lowest list_id.
    Returns one row per list and timestamp, with the centred scores pc_1 and pc_2.
    """
    store = Store(spark, data_dir)
    return projection.compute_pooled_scores(
        store.read(POINTS), store.read(LISTS), store.read(METADATA)
    )


def impute_by_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values from the other series in the list.

    Returns one row per missing value at timestamps where most entries have a value. Imputation runs ten iterations
    of a two-component reconstruction.
    """
    store = Store(spark, data_dir)
    return robust.impute(store.read(POINTS), store.read(LISTS))


def trimmed_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the explained variance ratios of each list's first two components after trimming outliers.

    Rows with more than twelve times the mean residual are dropped, for up to five iterations; n_kept rows remain.
    """
    store = Store(spark, data_dir)
    return robust.fit_trimmed_components(store.read(POINTS), store.read(LISTS))


def redundant_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of highly correlated series that are candidates for replacement by one principal component.

    Two series are linked if their absolute correlation is at least 0.95 in any list with ten or more rows. Links
    are transitive. Returns one row per linked series, with its group's minimum tsuid and size.
    """
    store = Store(spark, data_dir)
    return redundancy.redundant_groups(store.read(POINTS), store.read(LISTS))


def cluster_operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each timestamp of each list to one of three operating modes.

    Modes are k-means clusters on the first two components, for lists with at least 30 distinct rows.
    """
    store = Store(spark, data_dir)
    return modes.operating_modes(store.read(POINTS), store.read(LISTS))


def component_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each list's first series from the others using principal component regression.

    The model is linear in two components and trained on the earliest 80% of the rows. Returns one row per held-out
    timestamp, with the observed and predicted values.
    """
    store = Store(spark, data_dir)
    return supervised.predict_first_series(store.read(POINTS), store.read(LISTS))


def predict_wear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each run's unit is worn, using a model trained on labelled runs.

    Returns one row per list with at least three series and ten distinct rows: its fold, the fraction of variance
    unexplained by two components, and p_worn. Only labels in the train fold are used.
    """
    store = Store(spark, data_dir)
    return supervised.score_wear(
        supervised.extract_run_features(store.read(POINTS), store.read(LISTS)),
        store.read(LABELS),
    )


def find_stale_reductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reductions that are stale because writes after their submission changed rows in their date range.

    Returns one row per request with a valid component count on an aligned list: the added, removed, changed and
    unchanged row counts, and variance_lost, the fraction of the current variance that its components miss
    compared with a refit.
    """
    store = Store(spark, data_dir)
    return staleness.compute_request_staleness(
        *map(store.read, (POINTS, REQUESTS, LISTS, METADATA))
    )
