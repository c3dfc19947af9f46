"""Approximate PCA for lists with very many series or very many rows."""

import numpy as np
from pyspark.sql import DataFrame

from eigentide.errors import FitFailed
from eigentide.functions.expressions import exprs, finite_or_null
from eigentide.functions.linalg import compute_stddevs, fix_axis_signs
from eigentide.functions.records import Record, extend
from eigentide.operators.assembly import build_list_blocks, count_writes
from eigentide.operators.blocks import Estimator
from eigentide.operators.estimators import ColumnScales, Moments
from eigentide.operators.joins import join_aggregates, measure
from eigentide.operators.lists import explode_list_entries
from eigentide.operators.models import (
    LEADING_SHARES,
    leading_shares,
    per_request,
    requested_blocks,
)

# Per-series statistics over all writes. The fourth powers of tiny values would underflow and fail the job.
_DISPERSION_AGGREGATES = (
    "avg(val) AS centre",
    "var_pop(val) AS variance",
    "greatest(max(val) - avg(val), avg(val) - min(val)) AS reach",
    "(kurtosis(if(abs(val) < 1e-50, 0, val)) + 3) * pow(var_pop(val), 2) * count(val) AS fourth_powers",
)


class KrylovComponents(Estimator):
    """Estimate leading components by randomised, restarted block Krylov iteration (Musco and Musco, 2015).

    The covariance matrix is never materialised. Each pass multiplies it by a few probe vectors, so cost and
    output size grow linearly with the number of series. The top Ritz vectors in the span of all probes so far
    are retained, and their orthonormalised residuals become the next probes.
    """

    name = "krylov"
    partial_schema = "products array<array<double>>"
    model_schema = """eigenvalues array<double>, axes array<array<double>>,
        images array<array<double>>, probes array<array<double>>, passes int"""

    SPARE_PROBES = 12
    TOLERANCE = 1e-3

    def __init__(self, max_passes: int):
        self.max_passes = max_passes

    def measure(self, block: Record, model: Record | None) -> Record:
        scale = block.scales.unit.max()
        centred = block.rows / scale - block.scales.mean / scale
        return Record(products=self._probes(block, model) @ centred.T @ centred)

    def merge(self, left: Record, right: Record) -> Record:
        return Record(products=left.products + right.products)

    def update(
        self, group: Record, model: Record | None, total: Record
    ) -> Record | None:
        if not group.scales.squares.any():
            return None
        basis = self._probes(group, model)
        images = total.products / (group.scales.n_rows - 1)
        if model:
            basis = np.vstack([model.axes, basis])
            images = np.vstack([model.images, images])
        n_probes = group.n_components + self.SPARE_PROBES
        eigvals, eigvecs = np.linalg.eigh(images @ basis.T)
        eigvals = np.maximum(eigvals[::-1][: 3 * n_probes], 0)
        eigvecs = eigvecs.T[::-1][: 3 * n_probes]
        axes, images = eigvecs @ basis, eigvecs @ images

        residuals = (images - eigvals[:, None] * axes)[:n_probes]
        residual_norms = np.linalg.norm(residuals[: group.n_components], axis=1)
        running_mean = eigvals[: group.n_components].cumsum() / np.arange(
            1, group.n_components + 1
        )
        converged = (
            residual_norms <= self.TOLERANCE * running_mean / np.sqrt(group.width)
        ).all()
        passes = model.passes + 1 if model else 1
        done = bool(converged or len(basis) == group.width)
        if passes >= self.max_passes and not done:
            raise FitFailed(
                f"the components of list {group.list_id} have not converged in {passes} passes"
            )
        probes = (
            axes[:0]
            if done
            else np.linalg.qr(np.vstack([axes, residuals]).T).Q.T[len(axes) :]
        )
        return Record(
            eigenvalues=eigvals,
            axes=axes,
            images=images,
            probes=probes,
            passes=passes,
            done=done,
        )

    def _probes(self, group: Record, model: Record | None) -> np.ndarray:
        if model:
            return model.probes
        n_probes = group.n_components + self.SPARE_PROBES
        if group.width <= n_probes:
            return np.eye(group.width)
        return np.linalg.qr(
            np.random.default_rng(0).standard_normal((group.width, n_probes))
        ).Q.T


def fit_approximate_models(
    log: DataFrame, requests: DataFrame, lists: DataFrame, max_passes: int = 200
) -> DataFrame:
    """Fit like ``models.request_models``, with approximate axes; ``eigenvalues`` are the exact variances along them.

    The job fails with ``FitFailed`` if any list does not converge within ``max_passes``.
    """

    def extract_model(group: Record) -> Record:
        axes = fix_axis_signs(group.krylov.axes[: group.n_components])
        scale = group.scales.unit.max()
        return Record(
            mean=group.scales.mean,
            eigenvalues=group.krylov.eigenvalues * scale * scale,
            axes=axes,
        )

    schema = "mean array<double>, eigenvalues array<double>, axes array<array<double>>"
    estimators = [ColumnScales(), KrylovComponents(max_passes)]
    return per_request(
        requested_blocks(log, requests, lists).fit(estimators, extract_model, schema),
        requests,
        lists,
    )


def estimate_variance_ratios(
    log: DataFrame, lists: DataFrame, error: float = 0.05, min_rows: int = 1000
) -> DataFrame:
    """Estimate each list's leading explained variance ratios (``shares``) to within about ``error``.

    A uniform sample of ``n_rows`` rows is selected by timestamp hash during the log scan, so sampling is
    deterministic and only the sample is shuffled. The sample size is estimated from all writes, then validated
    against the variance of the latest sampled values; superseded writes can only make this check stricter.
    Lists that fail the check are recomputed without sampling.
    """
    counts = count_writes(
        log.selectExpr("tsuid", "ts", f"{finite_or_null('val')} AS val"),
        also=_DISPERSION_AGGREGATES,
    )
    entries_expr = "sort_array(collect_list(struct(pos, tsuid, centre, reach, fourth_powers))) AS entries"
    stats = join_aggregates(
        explode_list_entries(lists.where("size(entries) >= 2")), counts, ["tsuid"]
    )
    stats = stats.groupBy("list_id", "width").agg(
        *exprs(entries_expr, "sum(variance) AS total", "min(load) AS most")
    )
    estimated_size = _required_sample_size(
        error, min_rows, mean="entries.centre", variance="total", n_rows="most"
    )
    sample_sizes = stats.where("size(entries) = width").selectExpr(
        "*", f"{estimated_size} AS guess"
    )
    rate_expr = "if(2 * guess < most, 1.5 * guess / most, 1D) AS rate"
    plans = measure(
        sample_sizes.selectExpr("list_id", "entries", rate_expr),
        n_sampled="count_if(rate < 1)",
    )

    estimates = _compute_sample_variance_ratios(log, plans.frame, counts)
    if not plans.figures["n_sampled"]:
        return estimates.select("list_id", "n_rows", "shares")
    required_size = _required_sample_size(
        error, min_rows, mean="mean", variance="variance", n_rows="n_rows / rate"
    )
    validated = plans.frame.join(estimates, "list_id", "left").selectExpr(
        "list_id",
        "entries",
        "n_rows",
        "shares",
        f"rate < 1 AND (n_rows >= {required_size}) IS NOT TRUE AS short",
    )
    first_pass = measure(validated, n_short="count_if(short)")
    accepted = first_pass.frame.where("n_rows IS NOT NULL AND NOT short").select(
        "list_id", "n_rows", "shares"
    )
    if not first_pass.figures["n_short"]:
        return accepted
    retry_plans = first_pass.frame.where("short").selectExpr(
        "list_id", "entries", "1D AS rate"
    )
    return accepted.union(
        _compute_sample_variance_ratios(log, retry_plans, counts).select(
            *accepted.columns
        )
    )


def _compute_sample_variance_ratios(
    log: DataFrame, plans: DataFrame, counts: DataFrame
) -> DataFrame:
    """Compute the leading variance ratios, means and total variance of rows sampled at each list's ``rate``."""

    def summarise_sample(group: Record) -> Record | None:
        ratios = leading_shares(group.moments)
        return ratios and extend(
            ratios,
            mean=group.moments.mean,
            variance=(compute_stddevs(group.moments) ** 2).sum(),
        )

    sample_filter = (
        "rate = 1 OR shiftrightunsigned(xxhash64(list_id, ts), 11) < rate * pow(2, 53)"
    )
    blocks = build_list_blocks(
        log, plans, only=sample_filter, counts=counts, share="least(1, 1.5 * rate)"
    )
    return blocks.fit(
        [Moments()],
        summarise_sample,
        f"{LEADING_SHARES}, mean array<double>, variance double",
    )


def _required_sample_size(
    error: float, min_rows: int, mean: str, variance: str, n_rows: str
) -> str:
    """Build a SQL expression for the sample size a list needs, given its row count, means and total variance.

    A variance ratio estimated from s rows has a variance of about kurtosis / 8s, with series weighted by variance.
    Five standard deviations must stay within ``error``, and no row may contribute more than that fraction of the
    sample variance. Heavy-tailed lists therefore get large samples or are read in full, since a fixed size would
    miss or overweight their outliers. Extremes and fourth powers are bounded by those of all writes, recentred
    on the given means.
    """

    def normalised_squares(deviation: str) -> str:
        squares = f"zip_with(entries, {mean}, (entry, own) -> pow({deviation} + abs(entry.centre - own), 2))"
        return f"coalesce(try_divide(aggregate({squares}, 0D, (sum, term) -> sum + term), {variance}), double('NaN'))"

    sqrt_kurt = normalised_squares(
        f"pow(coalesce(entry.fourth_powers, 0) / ({n_rows}), 0.25)"
    )
    return f"greatest({min_rows}, pow(5 * {sqrt_kurt} / {error}, 2) / 8, {normalised_squares('entry.reach')} / {error})"
